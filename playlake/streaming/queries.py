"""Run each streaming job to completion over the input tables, writing to a scratch lake in the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlake.operators.joins import union_all
from playlake.plans.warehouse.raw_zone import FILE_KEY
from playlake.schemas import (
    DATASETS,
    EVENTS,
    LAKE_FILES,
    METADATA,
    RESPONSES,
    SNAPSHOT_KEY,
    STATS,
)
from playlake.sources.inputs import stream_input
from playlake.sources.lake import Lake
from playlake.streaming import alerts, documents, engagement, files


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into bronze and return the keys of all loaded documents."""
    lake = Lake.scratch(spark)
    files.start_bronze(
        lake, stream_input(spark, data_dir, LAKE_FILES)
    ).awaitTermination()
    return union_all(
        lake.table("bronze", dataset)
        .read()
        .select(
            *FILE_KEY,
            lit(dataset).alias("dataset"),
            "load_date",
            "media_id",
            "ingested_at_utc"
        )
        for dataset in DATASETS
    )


def stream_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stats into silver and return the deduplicated snapshots, one per media and load date."""
    lake = Lake.scratch(spark)
    documents.start_snapshot_dedup(
        lake, stream_input(spark, data_dir, STATS)
    ).awaitTermination()
    snapshots_df = documents.snapshot_table(lake).read()
    return snapshots_df.select(
        *SNAPSHOT_KEY,
        "surrogate_key",
        "ingested_at_utc",
        "play_count",
        "visitors",
        "hours_watched"
    )


def stream_main_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stats and metadata into the live main mart and return its rows."""
    lake = Lake.scratch(spark)
    stats_df, metadata_df = (
        stream_input(spark, data_dir, dataset) for dataset in (STATS, METADATA)
    )
    documents.start_live_mart(lake, stats_df, metadata_df).awaitTermination()
    return documents.live_mart_table(lake).read()


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream play events and return the daily totals per media, excluding late events."""
    lake = Lake.scratch(spark)
    engagement.start_daily_engagement(
        lake, stream_input(spark, data_dir, EVENTS)
    ).awaitTermination()
    return engagement.daily_totals_table(lake).read()


def stream_fetch_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses and return the hourly failure counts and alerts."""
    lake = Lake.scratch(spark)
    alerts.start_failure_alerts(
        lake, stream_input(spark, data_dir, RESPONSES)
    ).awaitTermination()
    return alerts.failure_table(lake).read().drop("fetch_date")
