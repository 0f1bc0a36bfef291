"""End-to-end workflow: ingest, transform the successful runs, and record an alert for every run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, count, format_string, lit

from playlake.operators.joins import lookup
from playlake.plans.ingestion.control import manifest_table, queue_table, run_log_table
from playlake.plans.ingestion.landing import ingest
from playlake.plans.ingestion.runs import FAILED, SUCCEEDED, is_successful_run
from playlake.plans.warehouse.entities import GOLD
from playlake.plans.warehouse.transform import (
    LOAD_KEY,
    ACCOUNT_KEY,
    dequeue,
    quarantine_table,
    transform_loads,
)
from playlake.schemas import METADATA, SNAPSHOT_KEY, STATS
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

_ALERT_KEY = ("run_id", "job", "state")


def alert_table(lake: Lake) -> Table:
    """Return the alerts table, with one row per alert for a notification service to deliver."""
    return lake.table("control", "alerts")


def run_workflow(
    lake: Lake, runs: DataFrame, responses: DataFrame, run_at: datetime | None = None
) -> None:
    """Land and transform the successful runs. Failed runs produce an alert but land no data."""
    ingest(lake, runs, responses, land_failed_runs=False)
    transform_landed(lake, run_at)


def transform_landed(lake: Lake, run_at: datetime | None = None) -> None:
    """Run the second stage: transform the queued loads and record an alert for each of their runs that lacks one.

    The queue is cleared last. This stage depends only on the lake, so it also picks up runs from a workflow that
    stopped after ingestion. On failure, it records one alert per run.
    """
    alerts = alert_table(lake)
    queue = queue_table(lake)
    queue.recover()
    queued_loads = materialize(queue.read())
    load_dates = alerts.days_of(queued_loads)
    pending_runs = lookup(
        run_log_table(lake).read(load_dates), queued_loads, LOAD_KEY, "left_semi"
    )
    if alerts.exists():
        pending_runs = pending_runs.join(
            alerts.read(load_dates), ["run_id", "state"], "left_anti"
        )
    pending_runs = materialize(pending_runs)
    failed_runs = pending_runs.filter(~is_successful_run())
    successful_runs = pending_runs.filter(is_successful_run())
    failed_request = format_string(
        "%s of %s failed", "failed_source", "failed_media_id"
    )
    failure_message = concat_ws(": ", failed_request, "http_status", "response")

    def transform_queued_loads() -> None:
        landed_loads = (
            manifest_table(lake).read(load_dates).select(*LOAD_KEY).distinct()
        )
        transform_loads(
            lake,
            materialize(landed_loads.join(queued_loads, [*LOAD_KEY], "left_semi")),
            run_at=run_at,
        )

    def write_alerts(runs: DataFrame, job: str, state: str, message: Column) -> None:
        alerts.insert_missing(
            _build_alerts(runs, job, state, message), _ALERT_KEY, load_dates
        )

    try:
        run_concurrently(
            lake.spark,
            transform_queued_loads,
            lambda: write_alerts(failed_runs, "ingestion", FAILED, failure_message),
        )
    except Exception as error:
        write_alerts(successful_runs, "transform", FAILED, lit(repr(error)))
        raise
    quarantine_counts = (
        quarantine_table(lake)
        .read(load_dates)
        .groupBy(*LOAD_KEY)
        .agg(count("*").alias("quarantined"))
    )
    warning = concat(lit("files in quarantine: "), "quarantined")
    success_message = concat_ws("; ", lit("all tables are written"), warning)
    write_alerts(
        lookup(successful_runs, quarantine_counts, LOAD_KEY),
        "transform",
        SUCCEEDED,
        success_message,
    )
    dequeue(lake, queued_loads)


def build_workflow_mart(lake: Lake) -> DataFrame:
    """Join the gold engagement facts to their media titles and ingestion run IDs."""
    join_keys = [*ACCOUNT_KEY, *SNAPSHOT_KEY]
    facts, dimension = (
        lake.table("gold", GOLD[dataset].name).read() for dataset in (STATS, METADATA)
    )
    stats_manifest = (
        manifest_table(lake)
        .read()
        .filter(col("source") == STATS)
        .select(*join_keys, "run_id")
    )
    return facts.join(
        dimension.select(*join_keys, "media_title"), join_keys, "left"
    ).join(stats_manifest, join_keys, "left")


def _build_alerts(runs: DataFrame, job: str, state: str, message: Column) -> DataFrame:
    return runs.select(
        "run_id",
        *LOAD_KEY,
        lit(job).alias("job"),
        lit(state).alias("state"),
        message.alias("message")
    )
