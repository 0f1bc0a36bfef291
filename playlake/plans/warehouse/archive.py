"""Compact many small raw files into a few large Parquet files, and restore them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    octet_length,
)

from playlake.functions.paths import parse_partition_keys
from playlake.plans.warehouse.raw_zone import FILE_KEY, select_data_files
from playlake.sources.lake import Lake
from playlake.sources.raw_files import write_files
from playlake.sources.tables import Days, Table


def archive_table(lake: Lake) -> Table:
    """Return the archive table: one row per file, with its account, path, modification time and exact content."""
    return lake.table("archive", "raw_files", ["dataset", "load_date"])


def archive_files(lake: Lake, files: DataFrame) -> Table:
    """Upsert the latest version of each data file, even if malformed, into the archive. Source files are not deleted."""
    table = archive_table(lake)
    table.upsert(select_data_files(files).drop("media_id"), FILE_KEY, ["modified_at"])
    return table


def archive_raw_zone(lake: Lake, dates: Sequence[str] | None = None) -> Table:
    """Archive the lake's raw data files. If `dates` is given, only files in those load date partitions are listed."""
    date_filter = (
        lit(True)
        if dates is None
        else parse_partition_keys(col("path"))["load_date"].isin(list(dates))
    )
    with lake.outline() as folders, lake.listing(
        folders.filter(date_filter)
    ) as listing:
        return archive_files(lake, lake.open(listing))


def restore_files(archive: Table, target: Lake, dates: Days = None) -> None:
    """Restore the archived files for `dates` (all by default) to each account's root in `target`."""
    write_files(archive.read(dates), target.root)


def summarize_archive(archive: Table, dates: Days = None) -> DataFrame:
    """Summarize the archive per dataset and load date, including the number of Parquet files."""
    return (
        archive.read(dates)
        .withColumn("archive_file", input_file_name())
        .groupBy("dataset", "load_date")
        .agg(
            count("*").alias("file_count"),
            count_distinct("account_id").alias("account_count"),
            F.sum(octet_length("content")).alias("content_bytes"),
            F.max("modified_at").alias("last_modified_at"),
            count_distinct("archive_file").alias("archive_files"),
        )
    )
