"""Distributed listing, reading and writing of each account's raw JSON files.

Each account has its own root, `<lake>/account_id=N`, and a file is identified by `account_id` and its relative
`path`. With one file per media item, dataset and day, there are too many to index on the driver, as Spark's file
sources do. Those sources also skip empty files, and Spark's writers cannot control file names. Instead, Spark
distributes the paths and the tasks perform concurrent file I/O through PyArrow.

A listing has the columns `account_id`, `path` and `modified_at`. Directory paths end with a slash.
"""

import re
import time
import uuid
from collections import deque
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, groupby, islice
from typing import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    pandas_udf,
    raise_error,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from playlake.operators.partitioning import get_cluster_parallelism, estimate_task_count
from playlake.sources.storage import HadoopStorage

# Target number of files per read task, and the maximum a task holds in memory at once.
FILES_PER_TASK = 2_000
MAX_FILES_IN_MEMORY = 100

# Maximum in-flight file system requests per task. Object store requests mostly wait on I/O.
MAX_CONCURRENT_REQUESTS = 16

# Backoff before each retry of a failed read, e.g. after throttling.
RETRY_DELAYS_SECONDS = (0.2, 1.0)

# Object stores, where writes are already atomic and a rename would require a copy.
_ATOMIC_PUT_FILESYSTEMS = ("s3", "gcs")
_LISTING_BATCH_SIZE = 10_000

# Directory levels above the date partitions: account root, raw zone and dataset.
_DATE_PARTITION_DEPTH = 3
_ENTRY_SCHEMA = "location string, modified_micros bigint"
_ACCOUNT_FILE_PATTERN = r"(?s)/account_id=(-?\d+)/((?:raw|state)/.*)"


def list_date_partitions(spark: SparkSession, root: str) -> DataFrame:
    """List all accounts' date partitions and any files above that level, without descending into the partitions."""
    lake_root = spark.range(1, numPartitions=1).selectExpr(
        "'/' AS location", "0L AS modified_micros"
    )
    entries = _expand_directories(lake_root, root, recursive=False).where(
        col("location").startswith("/account_id=")
    )
    for _ in range(_DATE_PARTITION_DEPTH):
        entries = _expand_directories(
            _repartition_by_location(entries), root, recursive=False
        )
    return _entries_to_listing(entries)


def list_files(listing: DataFrame, root: str) -> DataFrame:
    """Recursively expand each directory in `listing` into its files. Missing directories are treated as empty."""
    modified_micros = (
        unix_micros("modified_at") if "modified_at" in listing.columns else lit(0)
    )
    entries = listing.select(
        _validated_location().alias("location"),
        modified_micros.alias("modified_micros"),
    )
    # List direct children first and repartition them, so no single task has to traverse a large directory.
    for recursive in (False, True):
        entries = _expand_directories(
            _repartition_by_location(entries), root, recursive
        )
    return _entries_to_listing(entries)


def list_account_root(spark: SparkSession, root: str, account_id: int) -> DataFrame:
    """List the files of one account whose `raw` and `state` directories are under `root`, outside any lake.

    The result has an extra `location` column that `with_content` uses to find the files under `root`.
    """
    entries = spark.sql(
        "SELECT explode(array('/raw/', '/state/')) AS location, 0L AS modified_micros"
    )
    for recursive in (*[False] * _DATE_PARTITION_DEPTH, True):
        entries = _expand_directories(
            _repartition_by_location(entries), root, recursive
        )
    listing = _entries_to_listing(
        entries.withColumn(
            "location", concat(lit(f"/account_id={account_id}"), "location")
        )
    )
    return listing.withColumn("location", concat(lit("/"), "path"))


def repartition_listing(listing: DataFrame, range_cols: Sequence[str]) -> DataFrame:
    """Range-partition a listing by `range_cols`, sized by file count since its byte size doesn't reflect read cost."""
    spark = listing.sparkSession
    num_partitions = max(
        estimate_task_count(spark, listing.count(), FILES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return listing.repartitionByRange(num_partitions, *range_cols)


def with_content(
    listing: DataFrame, root: str, tolerate: type[OSError] = FileNotFoundError
) -> DataFrame:
    """Add each listed file's exact `content`, or null if the file is missing or the last retry raises `tolerate`.

    Files are read lazily, only when a job needs their content and after any path filters are applied.
    """
    filesystem, base_path = _resolve_filesystem(listing.sparkSession, root)

    def read_with_retry(
        location: str, retry_delays: Sequence[float] = RETRY_DELAYS_SECONDS
    ) -> bytes | None:
        try:
            with filesystem.open_input_stream(
                base_path + location, compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None
        except OSError as error:
            if retry_delays:
                time.sleep(retry_delays[0])
                return read_with_retry(location, retry_delays[1:])
            if isinstance(error, tolerate):
                return None
            raise

    @pandas_udf("binary")
    def read_files(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            for locations in batches:
                for start in range(0, len(locations), MAX_FILES_IN_MEMORY):
                    yield pd.Series(
                        pool.map(
                            read_with_retry,
                            locations.iloc[start : start + MAX_FILES_IN_MEMORY],
                        ),
                        dtype=object,
                    )

    location = (
        col("location") if "location" in listing.columns else _validated_location()
    )
    return listing.withColumn("content", read_files(location).cast("string"))


def write_files(df: DataFrame, root: str) -> None:
    """Write `content` to the file identified by `account_id` and `path`, overwriting any existing file.

    A large file may be split across rows ordered by a `piece` column; these chunks are streamed without buffering
    the whole file. Each file is written atomically, so task failures and retries are safe.
    """
    filesystem, base_path = _resolve_filesystem(df.sparkSession, root)

    def write_direct(path: str, chunks) -> None:
        with filesystem.open_output_stream(path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def write_via_temp_file(path: str, chunks) -> None:
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(parent_dir)
        write_direct(temp_path, chunks)
        filesystem.move(temp_path, path)

    def write_partition(batches):
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        pending_writes = deque()
        write_atomically = (
            write_direct
            if filesystem.type_name in _ATOMIC_PUT_FILESYSTEMS
            else write_via_temp_file
        )
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            for location, file_rows in groupby(rows, key=lambda row: row.location):
                chunks = (file_row.content for file_row in file_rows)
                first_chunks = list(islice(chunks, 2))
                if len(first_chunks) == 1:
                    pending_writes.append(
                        pool.submit(
                            write_atomically, base_path + location, first_chunks
                        )
                    )
                else:
                    write_via_temp_file(
                        base_path + location, chain(first_chunks, chunks)
                    )
                if len(pending_writes) > MAX_FILES_IN_MEMORY:
                    pending_writes.popleft().result()
        for future in pending_writes:
            future.result()
        yield from ()

    chunk_index = col("piece") if "piece" in df.columns else lit(0)
    chunks_df = df.select(
        _validated_location().alias("location"),
        chunk_index.alias("piece"),
        col("content").cast("binary"),
    )
    sorted_df = _repartition_by_location(chunks_df).sortWithinPartitions(
        "location", "piece"
    )
    sorted_df.mapInPandas(write_partition, "location string").write.format("noop").mode(
        "append"
    ).save()


def _resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and base path for `root`."""
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", HadoopStorage(spark, root).uri(root))
    )


def _validated_location() -> Column:
    """Build a file's location relative to the lake root. Path traversal (a `..` segment) fails the job."""
    has_traversal = col("path").rlike(r"(^|/)\.\.(/|$)")
    traversal_error = raise_error(
        concat(lit("Path leaves its account's root: "), "path")
    )
    return when(has_traversal, traversal_error).otherwise(
        format_string("/account_id=%d/%s", "account_id", "path")
    )


def _repartition_by_location(df: DataFrame) -> DataFrame:
    return df.repartition(get_cluster_parallelism(df.sparkSession), "location")


def _entries_to_listing(entries: DataFrame) -> DataFrame:
    """Convert file system entries to a listing, dropping those that don't belong to an account."""
    return entries.select(
        regexp_extract("location", _ACCOUNT_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("account_id"),
        regexp_extract("location", _ACCOUNT_FILE_PATTERN, 2).alias("path"),
        timestamp_micros("modified_micros").alias("modified_at"),
    ).where(isnotnull("account_id"))


def _expand_directories(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each directory in `entries` with its direct children, or with all files under it if `recursive`."""
    filesystem, base_path = _resolve_filesystem(entries.sparkSession, root)

    def list_directory(directory: str) -> list[tuple[str, int]]:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(
                base_path + directory[:-1], allow_not_found=True, recursive=recursive
            )
        )
        subdirs = (
            []
            if recursive
            else [
                (info.path.removeprefix(base_path) + "/", 0)
                for info in file_infos
                if not info.is_file
            ]
        )
        return subdirs + [
            (info.path.removeprefix(base_path), info.mtime_ns // 1000)
            for info in file_infos
            if info.is_file
        ]

    def expand(batches):
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            for batch in batches:
                is_dir = batch.location.str.endswith("/")
                yield batch[~is_dir]
                dirs = list(batch.location[is_dir])
                dir_batches = (
                    dirs[start : start + MAX_CONCURRENT_REQUESTS]
                    for start in range(0, len(dirs), MAX_CONCURRENT_REQUESTS)
                )
                child_entries = (
                    entry
                    for dir_batch in dir_batches
                    for children in pool.map(list_directory, dir_batch)
                    for entry in children
                )
                while entry_batch := list(islice(child_entries, _LISTING_BATCH_SIZE)):
                    yield pd.DataFrame(entry_batch, columns=batch.columns)

    return entries.mapInPandas(expand, _ENTRY_SCHEMA)
