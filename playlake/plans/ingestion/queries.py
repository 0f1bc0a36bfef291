"""Ingestion jobs over a directory of input tables. Jobs that write use a scratch lake in the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.dates import utc_day
from playlake.plans.ingestion import (
    checkpoints,
    landing,
    pages,
    responses,
    runs,
    tolerant,
)
from playlake.schemas import LAKE_FILES, RESPONSES, RUNS, SNAPSHOT_KEY, STATS
from playlake.session import materialize
from playlake.sources.inputs import read_runs_and_responses, read_input, read_inputs
from playlake.sources.lake import Lake


def ingest_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all runs' responses as raw files with ingestion metadata, commit checkpoints and return one row per file."""
    files = landing.ingest(
        Lake.scratch(spark), *read_runs_and_responses(spark, data_dir)
    )
    return files.select(
        "account_id", "path", "run_id", "ingested_at_utc", "record_count"
    )


def ingest_visitor_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the results of the visitor-level endpoints and return one log row per run, media and endpoint."""
    log = tolerant.explore_visitors(
        Lake.scratch(spark), *read_runs_and_responses(spark, data_dir)
    )
    return log.select(
        "run_id",
        "media_id",
        "source",
        "load_date",
        "status",
        "record_count",
        "kept_count",
        "failed_page",
        "error",
    )


def ingest_metadata_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the metadata responses, writing failures as error documents, and return one row per run and media."""
    documents = tolerant.ingest_metadata(
        Lake.scratch(spark), *read_runs_and_responses(spark, data_dir)
    )
    return documents.select(
        "run_id",
        *SNAPSHOT_KEY,
        "ingested_at_utc",
        "failed",
        "hashed_id",
        "media_title",
        "duration",
        "metadata_error"
    )


def ingest_tolerant_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each media's statistics, metadata (or its error) and visitor log, and return one row per landed media."""
    return tolerant.ingest_tolerant(
        Lake.scratch(spark), *read_runs_and_responses(spark, data_dir)
    )


def ingestion_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's state and, for failed runs, the request that caused the failure."""
    outcomes = runs.compute_run_outcomes(*read_runs_and_responses(spark, data_dir))
    return outcomes.drop("started_at", "failed_step", "load_date", "ingested_at_utc")


def account_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's data lag relative to the latest run overall, and its consecutive failure count."""
    outcomes = materialize(
        runs.compute_run_outcomes(*read_runs_and_responses(spark, data_dir)).drop(
            "response"
        )
    )
    return runs.compute_freshness(
        outcomes, today=outcomes.agg(utc_day(F.max("started_at"))).first()[0]
    )


def commit_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each account's checkpoint to its last successful run and return the persisted state."""
    outcomes = runs.compute_run_outcomes(*read_runs_and_responses(spark, data_dir))
    state = checkpoints.commit_runs(
        Lake.scratch(spark), outcomes, read_input(spark, data_dir, LAKE_FILES)
    )
    return state.select(
        "account_id", "last_successful_run_utc", "last_load_date", "advanced"
    )


def requested_media_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for the media in the runs' comma-separated `media_ids` lists."""
    snapshots = runs.get_requested_snapshots(*read_inputs(spark, data_dir, STATS, RUNS))
    return snapshots.select(
        *SNAPSHOT_KEY, "play_count", "visitors", "hours_watched", "run_count"
    )


def unwrap_response_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of the paginated responses and return each response's envelope and record count."""
    return pages.write_unwrapped_records(
        Lake.scratch(spark), read_input(spark, data_dir, RESPONSES)
    )


def assemble_inventory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each run's inventory into one ordered list, from page 1 through the first partial page."""
    return pages.assemble_inventories(
        Lake.scratch(spark), read_input(spark, data_dir, RESPONSES)
    )


def quarantine_failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate valid responses from failed ones and return the quarantined failures."""
    _, quarantine_table = responses.split_responses(
        Lake.scratch(spark), read_input(spark, data_dir, RESPONSES)
    )
    return quarantine_table.read().select(
        *responses.REQUEST_KEY, "http_status", "reason", "response", "fatal"
    )
