"""Control tables that record ingestion progress for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playlake.operators.joins import lookup
from playlake.plans.ingestion.runs import with_run_metadata
from playlake.session import materialize
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

ARRIVAL_COLUMNS = (
    "account_id",
    "path",
    "modified_at",
    "dataset",
    "media_id",
    "load_date",
)


def manifest_table(lake: Lake) -> Table:
    """Return the manifest: one row per landed file, with its keys and the run that wrote it."""
    return lake.table("control", "landed_files")


def arrival_log_table(lake: Lake) -> Table:
    """Return the log with one `ARRIVAL_COLUMNS` row per raw file write. It is append-only, so it can be streamed."""
    return lake.table("control", "arrivals")


def run_log_table(lake: Lake) -> Table:
    """Return the run log, which holds the outcome of every run whose files have all been landed."""
    return lake.table("control", "ingestion_runs")


def queue_table(lake: Lake) -> Table:
    """Return the queue of ingested loads (`account_id`, `load_date`) awaiting transformation."""
    return lake.table("control", "queued_loads", [])


def get_unprocessed_runs(
    lake: Lake, runs: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the runs missing from the run log, including late-arriving ones, and their responses."""
    run_log = run_log_table(lake)
    if not run_log.exists():
        return runs, responses
    run_log.recover()
    new_runs = materialize(
        runs.join(
            run_log.read(run_log.days_of(with_run_metadata(runs))),
            "run_id",
            "left_anti",
        )
    )
    # Unlike the join, a lower bound on `run_id` is pushed down to the scan, which can then skip older runs' files.
    min_run_id = new_runs.agg(F.min("run_id")).first()[0]
    recent_responses = responses.filter(col("run_id") >= lit(min_run_id))
    return new_runs, lookup(
        recent_responses, new_runs.select("run_id"), ["run_id"], "left_semi"
    )
