"""Stream raw files into bronze as they arrive.

The raw zone has too many files for a file stream source to index. The stream reads the arrival log instead (a few
Parquet files per ingestion run), and its tasks open the raw files listed there. As a result, empty and overwritten
files are processed like any other.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.dates import get_run_timestamp
from playlake.functions.paths import parse_partition_keys
from playlake.operators.dedupe import latest
from playlake.plans.ingestion.control import ARRIVAL_COLUMNS, arrival_log_table
from playlake.plans.warehouse.loads import LAYER_TIMESTAMP_COLUMNS
from playlake.plans.warehouse.parsing import parsed_files
from playlake.plans.warehouse.raw_zone import (
    FILE_KEY,
    select_data_files,
    select_landed_data_files,
)
from playlake.plans.warehouse.transform import quarantine_table
from playlake.schemas import DATASETS
from playlake.session import run_concurrently
from playlake.sources.inputs import file_stream_options
from playlake.sources.lake import Lake
from playlake.streaming.runner import start_stream


def log_arrivals(lake: Lake, since: str = "") -> None:
    """Log data files added or modified by external tools, for load dates on or after `since`.

    The ingestion job logs its own files as it writes them.
    """
    arrival_log = arrival_log_table(lake)
    partition_keys = parse_partition_keys(col("path"))
    partition_filter = partition_keys["dataset"].isin(*DATASETS) & (
        partition_keys["load_date"] >= since
    )
    with lake.outline() as dirs_df, lake.listing(
        dirs_df.filter(partition_filter)
    ) as listing_df:
        files_df = select_landed_data_files(lake, listing_df).select(*ARRIVAL_COLUMNS)
        if arrival_log.exists():
            logged_df = (
                arrival_log.read(arrival_log.days_of(files_df))
                .groupBy(*FILE_KEY)
                .agg(F.max("modified_at").alias("logged_at"))
            )
            files_df = files_df.join(logged_df, [*FILE_KEY], "left").filter(
                "logged_at IS NULL OR modified_at > logged_at"
            )
        arrival_log.append(arrival_log.clustered(files_df.select(*ARRIVAL_COLUMNS)))


def start_bronze_from_log(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Stream the lake's raw zones into bronze. Requires an arrival log created by ingestion or `log_arrivals`."""
    arrival_log = arrival_log_table(lake)
    arrivals_df = (
        lake.spark.readStream.schema(arrival_log.schema())
        .options(**file_stream_options(lake.spark))
        .parquet(arrival_log.path)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _upsert_bronze(lake, latest(batch_df, FILE_KEY, ["modified_at"]))

    return start_stream(lake, "bronze_from_log", arrivals_df, process_batch, every)


def poll_arrivals(
    lake: Lake, query: StreamingQuery, interval_seconds: float, since: str = ""
) -> None:
    """Call `log_arrivals` periodically until `query` terminates, so it picks up new files from external tools.

    The log does not support concurrent writers, so use this only while no ingestion job is writing to this lake.
    """
    while not query.awaitTermination(interval_seconds):
        log_arrivals(lake, since)


def start_bronze(
    lake: Lake, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream each document in `files_df` into its dataset's bronze table exactly once; quarantine other data files."""
    data_files_df = select_data_files(files_df).filter(col("dataset").isin(*DATASETS))
    return start_stream(
        lake,
        "bronze",
        data_files_df,
        lambda batch_df, _: _upsert_bronze(lake, batch_df),
        every,
    )


def _upsert_bronze(lake: Lake, files_df: DataFrame) -> None:
    """Load the files, replacing any rows previously loaded from them so that batch replays are idempotent."""
    quarantine = quarantine_table(lake)
    run_timestamp = get_run_timestamp()
    with parsed_files(lake, files_df) as batch:
        days = quarantine.days_of(batch.files())
        file_keys_df = batch.files().select(*FILE_KEY)

        def upsert_dataset(dataset: str) -> None:
            bronze_df = batch.bronze_rows(dataset).withColumn(
                LAYER_TIMESTAMP_COLUMNS["bronze"], run_timestamp
            )
            lake.table("bronze", dataset).replace_within(bronze_df, file_keys_df, days)

        run_concurrently(
            lake.spark,
            *(partial(upsert_dataset, dataset) for dataset in DATASETS),
            lambda: quarantine.replace_within(batch.rejected(), file_keys_df, days),
        )
