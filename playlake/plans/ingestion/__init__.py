"""Ingestion of the host's captured API responses into raw JSON files, run logs and checkpoints."""
