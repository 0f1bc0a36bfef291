"""Structured Streaming jobs.

Each job reads a streaming DataFrame and incrementally updates lake tables. Spark replays any uncommitted micro-batch,
and every sink here is idempotent, so a restart neither loses nor duplicates rows.
"""
