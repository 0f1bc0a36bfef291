"""Merge loads into current-state gold tables. The merges are idempotent and independent of load order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, lead, row_number, struct

from playlake.functions.keys import surrogate_key
from playlake.operators.dedupe import get_daily_snapshots
from playlake.operators.joins import union_all
from playlake.plans.warehouse.entities import (
    DAILY_MEASURES,
    DAILY_RECORD_ORDER,
    daily_records,
    project,
)
from playlake.schemas import SNAPSHOT_KEY
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

# Media attributes tracked for changes, mapped to their source fields.
TRACKED_FIELDS = {
    "media_title": "name",
    "duration": "duration",
    "status": "status",
    "media_type": "type",
}


def merge_daily_stats(lake: Lake, documents: DataFrame) -> Table:
    """Upsert daily records into one row per media and day, taking all measures from the latest record.

    The table is partitioned by `stat_date`, so a load reads only the partitions it has records for. Records with an
    unparseable date are quarantined.
    """

    def get_latest_per_day(df: DataFrame) -> DataFrame:
        latest_record = F.max(struct(*DAILY_RECORD_ORDER, *DAILY_MEASURES))
        latest_df = df.groupBy("media_id", "stat_date").agg(
            latest_record.alias("winner"),
            F.min("first_load_date").alias("first_load_date"),
        )
        key = surrogate_key("media_id", "stat_date")
        return latest_df.select(
            "media_id",
            "stat_date",
            "first_load_date",
            "winner.*",
            key.alias("daily_surrogate_key"),
        )

    records_df = daily_records(documents)
    valid_df = records_df.filter(isnotnull("stat_date")).withColumn(
        "first_load_date", col("load_date")
    )
    invalid_df = records_df.filter(isnull("stat_date")).drop("stat_date").distinct()
    table = lake.table("gold", "current_daily_stats", ["stat_date"])
    quarantine = lake.table("quarantine", "daily_records")

    def merge_valid_records() -> None:
        keys_df = valid_df.select("media_id", "stat_date")
        table.merge(
            get_latest_per_day(valid_df),
            keys_df,
            lambda existing_df: get_latest_per_day(union_all([existing_df, valid_df])),
        )

    run_concurrently(
        lake.spark,
        merge_valid_records,
        lambda: quarantine.insert_missing(
            invalid_df, ["media_id", *DAILY_RECORD_ORDER]
        ),
    )
    return table


def merge_current_media(lake: Lake, documents: DataFrame) -> Table:
    """Upsert metadata into one row per media with its latest description. Failed fetches are ignored."""

    def get_latest_per_media(df: DataFrame) -> DataFrame:
        latest_record = F.max(
            struct("last_load_date", "ingested_at_utc", "hashed_id", *TRACKED_FIELDS)
        )
        latest_df = df.groupBy("media_id").agg(
            latest_record.alias("winner"),
            F.min("first_load_date").alias("first_load_date"),
        )
        flattened_df = latest_df.select("media_id", "first_load_date", "winner.*")
        return flattened_df.withColumn(
            "media_surrogate_key", surrogate_key("media_id", "hashed_id")
        )

    load_date = col("load_date")
    incoming_df = _extract_descriptions(documents).withColumns(
        {"first_load_date": load_date, "last_load_date": load_date}
    )
    table = lake.table("gold", "dim_current_media", [])
    keys_df = incoming_df.select("media_id")
    table.merge(
        get_latest_per_media(incoming_df),
        keys_df,
        lambda existing_df: get_latest_per_media(union_all([existing_df, incoming_df])),
    )
    return table


def merge_media_history(lake: Lake, documents: DataFrame) -> Table:
    """Merge metadata into a table of versions with validity ranges (SCD Type 2).

    Versions that began before the earliest date in `documents` are kept. From that date on, versions are recomputed
    from the stored daily descriptions, so a typical load reads one day and late-arriving data is still handled
    correctly. Only media whose versions changed are written.
    """
    snapshots_df = get_daily_snapshots(_extract_descriptions(documents))
    descriptions_table = lake.table("silver", "media_descriptions")
    history_table = lake.table("gold", "dim_media_history", [])
    load_dates = descriptions_table.days_of(documents)
    descriptions_table.upsert(
        snapshots_df, SNAPSHOT_KEY, ["ingested_at_utc"], load_dates
    )
    descriptions_df = descriptions_table.read().withColumn(
        "valid_from", col("load_date").cast("date")
    )
    if not history_table.exists():
        history_table.overwrite(_build_versions(descriptions_df))
    elif load_dates:
        recent_df = descriptions_df.filter(col("load_date") >= min(load_dates))
        history_table.recover()
        existing_df = history_table.read()
        versions_df = materialize(
            _build_versions(
                union_all(
                    [existing_df.filter(col("valid_from") < min(load_dates)), recent_df]
                )
            )
        )
        symmetric_diff_df = (
            union_all([existing_df, versions_df])
            .groupBy(*existing_df.columns)
            .count()
            .filter("count = 1")
        )
        changed_ids_df = materialize(symmetric_diff_df.select("media_id").distinct())
        if not changed_ids_df.isEmpty():
            history_table.replace_within(
                versions_df.join(changed_ids_df, "media_id", "left_semi"),
                changed_ids_df,
            )
    return history_table


def _extract_descriptions(documents: DataFrame) -> DataFrame:
    fetched_df = documents.filter(isnull("metadata_error"))
    return fetched_df.select(
        *SNAPSHOT_KEY, "ingested_at_utc", "hashed_id", *project(TRACKED_FIELDS)
    )


def _build_versions(snapshots_df: DataFrame) -> DataFrame:
    """Collapse snapshots into SCD Type 2 versions. Expects at most one snapshot per media and day."""
    media_window = Window.partitionBy("media_id").orderBy("valid_from")
    tracked_values = struct(*TRACKED_FIELDS)
    flagged_df = snapshots_df.withColumn(
        "changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(media_window))
    )
    versions_df = flagged_df.filter("changed").select(
        "media_id",
        row_number().over(media_window).alias("version"),
        *TRACKED_FIELDS,
        "valid_from",
        lead("valid_from").over(media_window).alias("valid_to"),
    )
    return versions_df.withColumn("is_current", isnull("valid_to"))
