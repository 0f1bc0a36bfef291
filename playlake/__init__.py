"""A Spark lakehouse for video engagement statistics: ingestion, layered tables, marts and reports."""

from playlake.session import build_session
from playlake.sources.lake import Lake

__all__ = ["Lake", "build_session"]
