"""Hourly failure rates per host API endpoint, with an alert when the rate reaches a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, when
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.dates import utc_day, utc_hour
from playlake.plans.ingestion.responses import HTTP_OK, REQUEST_KEY
from playlake.sources.lake import Lake
from playlake.sources.tables import Table
from playlake.streaming.runner import start_stream

HTTP_TOO_MANY_REQUESTS = 429

# Alert when the hourly failure rate is at least 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 10


def failure_table(lake: Lake) -> Table:
    """Return the table of failure counts and alert flags per source and UTC hour."""
    return lake.table("gold", "hourly_fetch_failures", ["fetch_date"])


def aggregate_hourly_failures(requests_df: DataFrame) -> DataFrame:
    """Count requests and failures per source and hour. `requests_df` must already be deduplicated."""
    is_failed = ~col("http_status").eqNullSafe(HTTP_OK)
    hourly_df = requests_df.groupBy(
        "source", utc_hour("fetched_at").alias("hour_start"), "fetch_date"
    ).agg(
        count("*").alias("request_count"),
        count_if(is_failed).alias("failed_count"),
        count_if(col("http_status") == HTTP_TOO_MANY_REQUESTS).alias("throttled_count"),
        count_distinct(when(is_failed, col("run_id"))).alias("failed_runs"),
    )
    return hourly_df.withColumn(
        "alert", col("failed_count") * ALERT_RATE_DENOMINATOR >= col("request_count")
    )


def start_failure_alerts(
    lake: Lake, responses_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the hourly counts, handling late and duplicate responses.

    Distinct run counts are not additive across batches, so each request is logged once, without its body, and the
    partitions affected by a batch are recomputed from the log.
    """
    request_log = lake.table("silver", "request_log", ["fetch_date"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days = request_log.days_of(batch_df)
        request_log.insert_missing(batch_df.distinct(), REQUEST_KEY, days)
        failure_table(lake).overwrite(aggregate_hourly_failures(request_log.read(days)))

    requests_df = responses_df.select(
        *REQUEST_KEY,
        "http_status",
        "fetched_at",
        utc_day("fetched_at").alias("fetch_date")
    )
    return start_stream(lake, "failure_alerts", requests_df, process_batch, every)
