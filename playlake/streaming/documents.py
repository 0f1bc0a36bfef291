"""Streaming jobs for parsed documents.

Both jobs must retain late rows, which rules out watermarks. They are stateless: each micro-batch is checked against
only the existing partitions for its dates, so the cost per batch does not grow with table history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.keys import surrogate_key
from playlake.operators.dedupe import get_daily_snapshots
from playlake.operators.joins import lookup, union_all
from playlake.plans.warehouse.entities import project
from playlake.schemas import SNAPSHOT_KEY
from playlake.sources.lake import Lake
from playlake.sources.tables import Table
from playlake.streaming.runner import start_stream

_DOCUMENT_KEY = (*SNAPSHOT_KEY, "ingested_at_utc")
_MART_FACT_COLUMNS = (*_DOCUMENT_KEY, "play_count", "visitors", "hours_watched")
_MART_METADATA_COLUMNS = {
    "media_title": "name",
    "duration": "duration",
    "media_type": "type",
}


def snapshot_table(lake: Lake) -> Table:
    """Return the output table of `start_snapshot_dedup`, with one stats document per media and load date."""
    return lake.table("silver", "streamed_media_stats")


def live_mart_table(lake: Lake) -> Table:
    """Return the main mart table maintained by `start_live_mart`."""
    return lake.table("gold", "live_main_mart")


def start_snapshot_dedup(
    lake: Lake, stats_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate by media and load date, keeping the latest document from the first batch that contains the key."""
    table = snapshot_table(lake)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        snapshots_df = get_daily_snapshots(batch_df).withColumn(
            "surrogate_key", surrogate_key(*SNAPSHOT_KEY)
        )
        table.insert_missing(snapshots_df, SNAPSHOT_KEY, table.days_of(batch_df))

    return start_stream(lake, "snapshot_dedup", stats_df, process_batch, every)


def start_live_mart(
    lake: Lake, stats_df: DataFrame, metadata_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the main mart from stats and metadata arriving in any order.

    Metadata is stored in its own table so it can be joined to facts that arrive later. A batch from either stream
    rebuilds the mart rows for its keys from the latest fact and metadata records.
    """
    mart_table = live_mart_table(lake)
    metadata_table = lake.table("silver", "live_descriptions")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days = mart_table.days_of(batch_df)
        keys_df = batch_df.select(*SNAPSHOT_KEY).distinct()
        batch_metadata_df = batch_df.filter(~col("is_fact")).select(
            *_DOCUMENT_KEY, *_MART_METADATA_COLUMNS
        )
        metadata_table.upsert(
            get_daily_snapshots(batch_metadata_df),
            SNAPSHOT_KEY,
            ["ingested_at_utc"],
            days,
        )
        dimension_df = lookup(
            metadata_table.read(days), keys_df, SNAPSHOT_KEY, "left_semi"
        ).drop("ingested_at_utc")

        def build_mart_rows(*existing_dfs: DataFrame) -> DataFrame:
            facts_df = union_all(
                df.select(*_MART_FACT_COLUMNS)
                for df in (batch_df.filter("is_fact"), *existing_dfs)
            )
            return get_daily_snapshots(facts_df).join(
                dimension_df, [*SNAPSHOT_KEY], "left"
            )

        def merge_mart_rows(existing_df: DataFrame) -> DataFrame:
            matched_df, unmatched_df = (
                lookup(existing_df, keys_df, SNAPSHOT_KEY, how)
                for how in ("left_semi", "left_anti")
            )
            return union_all([build_mart_rows(matched_df), unmatched_df])

        mart_table.merge(build_mart_rows(), keys_df, merge_mart_rows, days)

    combined_df = union_all(
        [
            stats_df.select(*_MART_FACT_COLUMNS, lit(True).alias("is_fact")),
            metadata_df.select(
                *_DOCUMENT_KEY,
                *project(_MART_METADATA_COLUMNS),
                lit(False).alias("is_fact")
            ),
        ]
    )
    return start_stream(lake, "live_mart", combined_df, process_batch, every)
