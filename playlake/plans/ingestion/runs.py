"""Request plans, outcomes and freshness metrics for ingestion runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from playlake.functions.dates import utc_day, utc_stamp
from playlake.functions.json_values import is_object
from playlake.functions.measures import is_true
from playlake.functions.text import list_entries
from playlake.operators.dedupe import get_daily_snapshots
from playlake.operators.joins import lookup
from playlake.plans.ingestion.responses import body_excerpt, parse_responses
from playlake.schemas import DAILY, MEDIA_DATASETS

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"

# Sort key for runs; later runs take precedence.
RUN_ORDER = ("started_at", "run_id")


def with_run_metadata(runs: DataFrame) -> DataFrame:
    """Add the ingestion metadata attached to everything a run lands: its UTC load date and start timestamp."""
    return runs.withColumns(
        {
            "load_date": utc_day("started_at").cast("string"),
            "ingested_at_utc": utc_stamp("started_at"),
        }
    )


def is_successful_run() -> Column:
    """Return a predicate matching successful runs in the output of `compute_run_outcomes`."""
    return col("state") == SUCCEEDED


def explode_requested_media(runs: DataFrame) -> DataFrame:
    """Explode comma-separated `media_ids` into one row per run and distinct `media_id`, with its index in `entry`."""
    return runs.select(
        "*", posexplode(list_entries("media_ids")).alias("entry", "media_id")
    ).drop("media_ids")


def build_request_plan(
    runs: DataFrame, sources: Sequence[str] = MEDIA_DATASETS
) -> DataFrame:
    """Return one row per run, media and `source`, numbered by `step` in request order."""
    indexed_sources = posexplode(lit(list(sources))).alias("turn", "source")
    step = col("entry").cast("bigint") * len(sources) + col("turn")
    return (
        explode_requested_media(runs)
        .select("*", indexed_sources)
        .withColumn("step", step)
        .drop("entry", "turn")
    )


def get_completed_requests(
    runs: DataFrame, outcomes: DataFrame, sources: Sequence[str] = MEDIA_DATASETS
) -> DataFrame:
    """Return the planned requests of each run in `outcomes` that precede its first failure, if any."""
    requests = build_request_plan(
        outcomes.join(runs.select("run_id", "media_ids"), "run_id"), sources
    )
    return requests.filter(~is_true(col("step") >= col("failed_step")))


def compute_run_outcomes(
    runs: DataFrame, responses: DataFrame, sources: Sequence[str] = MEDIA_DATASETS
) -> DataFrame:
    """Return each run's metadata, `state` and, if it failed, its first request to `sources` without a valid response.

    A valid response has status 200 and a JSON object body; daily stats accept any JSON. Bodies are validated
    map-side, so only the validation results and failure excerpts are shuffled.
    """
    is_valid = when(col("source") == DAILY, isnotnull("json")).otherwise(
        is_object("body")
    )
    validation_results = (
        parse_responses(responses.filter(col("source").isin(*sources)))
        .withColumn("good", is_valid)
        .withColumn("response", when(~col("good"), body_excerpt()))
        .select("run_id", "source", "media_id", "good", "http_status", "response")
        .distinct()
    )
    failure = struct(
        col("step").alias("failed_step"),
        col("media_id").alias("failed_media_id"),
        col("source").alias("failed_source"),
        "http_status",
        "response",
    )
    per_run = (
        build_request_plan(runs, sources)
        .join(validation_results, ["run_id", "source", "media_id"], "left")
        .groupBy("run_id", "account_id", "started_at")
        .agg(
            ((F.max("step") + 1) / len(sources)).cast("int").alias("requested_count"),
            F.min(when(~is_true(col("good")), failure)).alias("failure"),
        )
    )
    state = when(isnull("failure"), SUCCEEDED).otherwise(FAILED)
    return with_run_metadata(
        per_run.select("*", state.alias("state"), "failure.*").drop("failure")
    )


def compute_freshness(outcomes: DataFrame, today: date | None) -> DataFrame:
    """Return each account's last successful run, its age in days as of `today`, and the number of failures since."""
    sort_key = struct(*RUN_ORDER)
    last_successes = (
        outcomes.filter(is_successful_run())
        .groupBy("account_id")
        .agg(F.max(sort_key).alias("last_success"))
    )
    last_success_at = F.max("last_success.started_at")
    return (
        lookup(outcomes, last_successes, ["account_id"])
        .groupBy("account_id")
        .agg(
            count("*").alias("run_count"),
            count_if(~is_successful_run()).alias("failed_count"),
            count_if(~is_true(sort_key <= col("last_success"))).alias(
                "failures_in_a_row"
            ),
            when(last_success_at.isNotNull(), utc_stamp(last_success_at)).alias(
                "last_successful_run_utc"
            ),
            datediff(lit(today), utc_day(last_success_at)).alias("days_behind"),
        )
    )


def get_requested_snapshots(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Return daily snapshots of the media requested by any run, with the number of requesting runs in `run_count`."""
    run_counts = (
        explode_requested_media(runs)
        .groupBy("media_id")
        .agg(count("*").alias("run_count"))
    )
    return get_daily_snapshots(documents).join(run_counts, "media_id")
