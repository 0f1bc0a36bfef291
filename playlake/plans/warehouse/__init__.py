"""Loads from raw documents into the bronze, silver and gold tables, and merges that maintain current-state views."""
