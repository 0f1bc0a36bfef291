"""Validate API responses and quarantine failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    substring,
    when,
)

from playlake.functions.dates import utc_day
from playlake.functions.json_values import with_parsed_json
from playlake.schemas import MEDIA_DATASETS
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

# Unique key of a response. Rows with the same key are duplicates.
REQUEST_KEY = ("run_id", "source", "media_id", "page")

HTTP_OK = 200
EXCERPT_LENGTH = 1_000


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body as `json` and a failure `reason` for invalid responses. Exactly one of the two is null."""
    status = col("http_status")
    reason = (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(isnull("json"), "invalid_json")
    )
    return with_parsed_json(
        responses, f"CASE WHEN http_status = {HTTP_OK} THEN body END"
    ).withColumn("reason", reason)


def body_excerpt() -> Column:
    """Truncate the response body to `EXCERPT_LENGTH` characters for error reporting."""
    return substring("body", 1, EXCERPT_LENGTH)


def failure_message() -> Column:
    """Build an error message from a parsed response's failure reason, HTTP status and body excerpt."""
    status = concat(lit("HTTP "), col("http_status").cast("string"))
    return concat_ws(
        ": ", coalesce("reason", lit("not_object")), status, body_excerpt()
    )


def split_responses(lake: Lake, responses: DataFrame) -> tuple[Table, Table]:
    """Write each distinct response to either the valid or the quarantine table, and return both tables.

    A failure is `fatal` if it aborts its run, which is the case for the per-media sources.
    """
    validated = materialize(
        parse_responses(responses.distinct()).drop("json")
    ).withColumn("fetch_date", utc_day("fetched_at"))
    failures = validated.filter(isnotnull("reason")).withColumns(
        {"response": body_excerpt(), "fatal": col("source").isin(*MEDIA_DATASETS)}
    )
    valid_table = lake.table("bronze", "usable_responses", ["fetch_date"])
    quarantine_table = lake.table("quarantine", "failed_responses", ["fetch_date"])
    run_concurrently(
        lake.spark,
        lambda: valid_table.insert_missing(
            validated.filter(isnull("reason")).drop("reason"), REQUEST_KEY
        ),
        lambda: quarantine_table.insert_missing(failures.drop("body"), REQUEST_KEY),
    )
    return valid_table, quarantine_table
