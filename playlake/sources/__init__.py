"""Readers and writers: input tables, raw JSON files, lake tables, CSV and the SQL catalog."""
