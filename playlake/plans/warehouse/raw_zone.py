"""Read the raw zone: identify data files, parse their content and discover load dates.

`files_df` has one row per file: `account_id`, `path`, `modified_at` and `content`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull

from playlake.functions.json_values import is_object, with_parsed_json
from playlake.functions.measures import is_true
from playlake.functions.paths import (
    RAW_PREFIX,
    is_in_date_partition,
    is_data_file,
    parse_partition_keys,
)
from playlake.operators.joins import lookup
from playlake.plans.ingestion.checkpoints import with_checkpoint_state
from playlake.plans.ingestion.control import manifest_table
from playlake.schemas import STATS
from playlake.sources.lake import Lake

FILE_KEY = ("account_id", "path")

# Metadata available without reading the file. Values from the path take precedence over those in the content.
FILE_COLUMNS = (*FILE_KEY, "modified_at", "load_date", "media_id")


class NoLoadDateError(LookupError):
    """Raised when the raw zone has no load date folder to process."""


def select_data_files(files_df: DataFrame) -> DataFrame:
    """Return the files whose path matches the data file layout, adding `dataset`, `load_date` and `media_id`."""
    path = col("path")
    return files_df.filter(
        path.startswith(RAW_PREFIX) & is_data_file(path)
    ).withColumns(parse_partition_keys(path))


def select_landed_data_files(lake: Lake, listing_df: DataFrame) -> DataFrame:
    """Select data files from a listing of the lake's raw zones, preferring the manifest's `media_id` over the path's.

    Ingestion does not URL-encode ids, so parsing the path alone would turn `a%20b` into `a b` and miss `a/b` entirely.
    """
    manifest = manifest_table(lake)
    path = col("path")
    if not manifest.exists():
        return select_data_files(listing_df)
    keyed_df = listing_df.filter(is_in_date_partition(path)).withColumns(
        parse_partition_keys(path)
    )
    manifest_df = manifest.read(manifest.days_of(keyed_df)).select(
        *FILE_KEY, col("media_id").alias("landed_id")
    )
    data_files_df = keyed_df.join(manifest_df, [*FILE_KEY], "left").filter(
        is_data_file(path) | isnotnull("landed_id")
    )
    return data_files_df.withColumn("media_id", coalesce("landed_id", "media_id")).drop(
        "landed_id"
    )


def parse_json_documents(files_df: DataFrame) -> DataFrame:
    """Return the files that contain a single JSON object, parsed into the `json` column."""
    return with_parsed_json(files_df, "content").filter(is_object("content"))


def get_load_folders(files_df: DataFrame) -> DataFrame:
    """Return the distinct `account_id`, `dataset` and `load_date` of the date folders, regardless of their contents."""
    path = col("path")
    keyed_df = files_df.filter(is_in_date_partition(path)).withColumns(
        parse_partition_keys(path)
    )
    return keyed_df.select("account_id", "dataset", "load_date").distinct()


def get_latest_stats_dates(folders_df: DataFrame) -> DataFrame:
    """Return each account's maximum `load_date` in the statistics dataset, which defines its latest load."""
    return (
        folders_df.filter(col("dataset") == STATS)
        .groupBy("account_id")
        .agg(F.max("load_date").alias("load_date"))
    )


def get_latest_load_dates(files_df: DataFrame) -> DataFrame:
    """Return each account's latest date per dataset, and whether the dataset has the account's latest stats date."""
    if files_df.filter(is_in_date_partition(col("path"))).isEmpty():
        raise NoLoadDateError(
            "No file lies in a raw/<dataset>/load_date=yyyy-MM-dd/ folder"
        )
    folders_df = get_load_folders(files_df)
    stats_dates_df = get_latest_stats_dates(folders_df).withColumnRenamed(
        "load_date", "stats_load_date"
    )
    return (
        lookup(folders_df, stats_dates_df, ["account_id"])
        .groupBy("account_id", "dataset")
        .agg(
            F.max("load_date").alias("latest_load_date"),
            count("*").alias("date_count"),
            F.max("stats_load_date").alias("stats_load_date"),
            is_true(bool_or(col("load_date") == col("stats_load_date"))).alias(
                "has_stats_date"
            ),
        )
    )


def find_pending_loads(files_df: DataFrame) -> DataFrame:
    """Return loads with data files dated after the account's checkpoint, per dataset. Reads only checkpoint files."""
    loads_df = (
        select_data_files(files_df)
        .groupBy("account_id", "dataset", "load_date")
        .agg(
            count("*").alias("file_count"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    checkpoints_df = with_checkpoint_state(
        files_df, files_df.select("account_id").distinct()
    ).select(
        "account_id", col("last_load_date").alias("checkpoint_date"), "used_default"
    )
    pending_df = lookup(loads_df, checkpoints_df, ["account_id"]).filter(
        col("load_date") > col("checkpoint_date")
    )
    return pending_df.select(
        "account_id",
        "dataset",
        "load_date",
        "checkpoint_date",
        "used_default",
        "file_count",
        "last_modified_at",
    )
