"""Warehouse jobs that run on a folder of input tables. Jobs that write use a new scratch lake in the shared folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from playlake.functions.json_values import variant_to_array, cast_variant
from playlake.functions.paths import CHECKPOINT_PATH
from playlake.operators.dedupe import get_daily_snapshots, get_earliest_records
from playlake.operators.joins import lookup
from playlake.operators.ordering import get_latest_dates
from playlake.plans.warehouse import (
    archive,
    evolution,
    loads,
    merges,
    raw_zone,
    transform,
    workflow,
)
from playlake.plans.warehouse.entities import DAILY_MEASURES
from playlake.plans.warehouse.parsing import EXTRA_FIELDS
from playlake.schemas import (
    AGGREGATED,
    COUNT,
    CURVE,
    DAILY,
    INVENTORY,
    LAKE_FILES,
    METADATA,
    SNAPSHOT_KEY,
    STATS,
)
from playlake.session import materialize
from playlake.sources.inputs import read_runs_and_responses, read_input
from playlake.sources.lake import Lake
from playlake.sources.tables import Table


def load_fact_media_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-media totals into the engagement fact: one row per media and load date."""
    return _load_dataset(spark, data_dir, STATS)


def load_dim_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the media metadata into the snapshot dimension: one row per media and load date."""
    return _load_dataset(spark, data_dir, METADATA)


def load_fact_engagement_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the engagement and rewatch arrays into a fact with one row per second."""
    return _load_dataset(spark, data_dir, CURVE)


def load_fact_media_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily records into the daily fact: one row per media, load date and day."""
    return _load_dataset(spark, data_dir, DAILY)


def load_media_aggregated_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nested aggregated statistics into a flat silver table."""
    return _load_dataset(spark, data_dir, AGGREGATED)


def load_dim_media_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts' listings into the inventory dimension: one row per media and load date."""
    return _load_dataset(spark, data_dir, INVENTORY)


def load_whole_row_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the aggregated statistics, keeping every run's snapshot and dropping only exact duplicates."""
    gold_df = loads.append_run_snapshots(
        Lake.scratch(spark), read_input(spark, data_dir, AGGREGATED)
    )
    return gold_df.drop(*loads.LAYER_TIMESTAMP_COLUMNS.values())


def reload_replace_dates(
    spark: SparkSession, data_dir: str, reloaded_dates: int = 3
) -> DataFrame:
    """Load each day's first run, overwrite the latest dates with their last run, and return the stored fact."""
    lake = Lake.scratch(spark)
    documents_df = read_input(spark, data_dir, STATS)
    loads.reload_engagement(
        lake,
        get_earliest_records(documents_df, SNAPSHOT_KEY, ["ingested_at_utc"]),
        load_number=1,
    )
    recent_df = documents_df.filter(
        col("load_date").isin(get_latest_dates(documents_df, reloaded_dates))
    )
    return loads.reload_engagement(
        lake, get_daily_snapshots(recent_df), load_number=2
    ).read()


def upsert_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping loads into one current row per media and day."""
    merged_df = _backfill_and_merge_latest(
        merges.merge_daily_stats, read_input(spark, data_dir, DAILY)
    )
    return merged_df.select(
        "media_id",
        "stat_date",
        "load_date",
        "first_load_date",
        *DAILY_MEASURES,
        "daily_surrogate_key",
    )


def upsert_current_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loads into each media's current description. A failed fetch never overwrites it with nulls."""
    merged_df = _backfill_and_merge_latest(
        merges.merge_current_media, read_input(spark, data_dir, METADATA)
    )
    return merged_df.select(
        "media_id",
        "hashed_id",
        *merges.TRACKED_FIELDS,
        "first_load_date",
        "last_load_date",
        "media_surrogate_key",
    )


def media_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the loads into SCD Type 2 versions of each media's description, with validity ranges."""
    return _backfill_and_merge_latest(
        merges.merge_media_history, read_input(spark, data_dir, METADATA)
    )


def latest_load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest load date per dataset, and whether the dataset has the transform's target date."""
    return raw_zone.get_latest_load_dates(read_input(spark, data_dir, LAKE_FILES))


def pending_load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw loads dated after each account's checkpoint."""
    return raw_zone.find_pending_loads(read_input(spark, data_dir, LAKE_FILES))


def transform_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each account's latest raw files into all 17 tables and return their row counts."""
    lake = Lake.scratch(spark)
    transform.transform_latest(lake, read_input(spark, data_dir, LAKE_FILES))
    return transform.count_stored_rows(lake)


def transform_pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform every date after each account's checkpoint and return row counts per dataset and date."""
    lake = Lake.scratch(spark)
    transform.transform_pending(lake, read_input(spark, data_dir, LAKE_FILES))
    return transform.count_stored_rows_by_date(lake)


def transform_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw zones as of their checkpoints, then the late-arriving files, and return row counts per folder."""
    lake = Lake.scratch(spark)
    files_df = read_input(spark, data_dir, LAKE_FILES)
    checkpoints_df = files_df.filter(col("path") == CHECKPOINT_PATH).selectExpr(
        "account_id", "modified_at AS committed_at"
    )
    on_time_df = (
        lookup(files_df, checkpoints_df, transform.ACCOUNT_KEY)
        .filter("modified_at <= committed_at")
        .drop("committed_at")
    )
    transform.transform_late(lake, on_time_df)
    first_run_df = transform.count_stored_rows_by_folder(lake)
    first_run_df = materialize(
        first_run_df.selectExpr("account_id", "folder", "path AS previous_path")
    )
    transform.transform_late(lake, files_df)
    return (
        transform.count_stored_rows_by_folder(lake)
        .join(first_run_df, ["account_id", "folder"], "left")
        .select(
            "account_id",
            "dataset",
            "load_date",
            "path",
            "previous_path",
            "bronze_rows",
            "silver_rows",
        )
    )


def transform_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all dates, the latest in a separate run, and return the undeclared fields in bronze and silver."""
    lake = Lake.scratch(spark)
    files_df = read_input(spark, data_dir, LAKE_FILES)
    dates = sorted(
        row.load_date
        for row in raw_zone.select_data_files(files_df)
        .select("load_date")
        .distinct()
        .collect()
    )
    for run_dates in (dates[:-1], dates[-1:]):
        transform.transform_dates(lake, run_dates, files_df)
    return evolution.read_extra_fields(lake)


def workflow_ingest_then_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the captured responses, transform the successful runs, record alerts, and return the main mart."""
    lake = Lake.scratch(spark)
    workflow.run_workflow(lake, *read_runs_and_responses(spark, data_dir))
    return workflow.build_workflow_mart(lake).select(
        *transform.LOAD_KEY,
        "media_id",
        "run_id",
        "media_title",
        "play_count",
        "visitors",
        "hours_watched",
        "surrogate_key",
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw statistics to bronze with schema evolution; return its rows with two fields the source added later."""
    table = evolution.append_with_schema_evolution(
        Lake.scratch(spark), STATS, read_input(spark, data_dir, LAKE_FILES)
    )
    return table.read().select(
        *raw_zone.FILE_KEY,
        *SNAPSHOT_KEY,
        "play_count",
        "hours_watched",
        cast_variant(f"{EXTRA_FIELDS}['load_count']", COUNT).alias("load_count"),
        array_size(variant_to_array(f"{EXTRA_FIELDS}['actions']")).alias(
            "action_count"
        ),
    )


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw files into a Parquet archive and return a summary per dataset and date."""
    return archive.summarize_archive(
        archive.archive_files(
            Lake.scratch(spark), read_input(spark, data_dir, LAKE_FILES)
        )
    )


def _load_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    loaded_df = loads.load_documents(
        Lake.scratch(spark), dataset, read_input(spark, data_dir, dataset)
    )
    return loaded_df.drop(*loads.LAYER_TIMESTAMP_COLUMNS.values())


def _backfill_and_merge_latest(
    merge_fn: Callable[[Lake, DataFrame], Table], documents_df: DataFrame
) -> DataFrame:
    """Backfill a new table with the earlier loads, then merge the latest load date as a daily run would."""
    lake = Lake.scratch(documents_df.sparkSession)
    is_latest = col("load_date").isin(get_latest_dates(documents_df, 1))
    merge_fn(lake, documents_df.filter(~is_latest))
    return merge_fn(lake, documents_df.filter(is_latest)).read()
