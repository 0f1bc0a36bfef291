"""Readers for input tables, each stored as a file or directory named `<table>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.partitioning import (
    MAX_TASK_WAVES,
    ROW_GROUP_BYTES,
    get_cluster_parallelism,
)
from playlake.schemas import LAKE_FILES, RESPONSES, RUNS, SCHEMAS
from playlake.session import apply_variant_settings

_JSON_TABLES = (LAKE_FILES, RESPONSES)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if table in _JSON_TABLES:
        apply_variant_settings(spark)
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, table) for table in tables]


def read_runs_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ingestion runs and their captured API responses."""
    return read_input(spark, data_dir, RUNS), read_input(spark, data_dir, RESPONSES)


def read_datasets(
    spark: SparkSession, data_dir: str, *datasets: str
) -> dict[str, DataFrame]:
    """Read multiple input tables into a dict keyed by dataset name."""
    return {dataset: read_input(spark, data_dir, dataset) for dataset in datasets}


def file_stream_options(
    spark: SparkSession, files_per_batch: int | None = None
) -> dict[str, int | str]:
    """Return file stream options that include files of any age and process a backlog in bounded micro-batches.

    By default, a batch is limited to the bytes the cluster can scan in a few task waves.
    """
    byte_limit = {
        "maxBytesPerTrigger": MAX_TASK_WAVES
        * get_cluster_parallelism(spark)
        * ROW_GROUP_BYTES
    }
    return {
        "maxFileAge": "36500d",
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else byte_limit),
    }


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **file_stream_options(spark, files_per_batch)
    )
    # A file stream treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
