"""Serving layer: data marts, dashboard datasets and CSV exports."""
