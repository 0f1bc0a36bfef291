"""Fault-tolerant ingestion: metadata falls back to an error document, and visitor endpoints are best-effort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    format_string,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from playlake.functions.json_values import (
    is_object,
    merge_json_objects,
    json_field_sql,
    get_string_field,
    cast_variant,
)
from playlake.functions.measures import sum_or_zero
from playlake.functions.paths import build_raw_path
from playlake.operators.joins import lookup, union_all
from playlake.plans.ingestion import landing
from playlake.plans.ingestion.landing import FILE_KEY, RUN_COLUMNS
from playlake.plans.ingestion.pages import (
    LISTING_KEY,
    get_complete_listing_pages,
    count_listing_records,
    get_listing_status,
    parsed_pages,
    with_offsets,
)
from playlake.plans.ingestion.responses import failure_message, parse_responses
from playlake.plans.ingestion.runs import (
    get_completed_requests,
    compute_run_outcomes,
    with_run_metadata,
    is_successful_run,
)
from playlake.schemas import METADATA, NUMBER, STATS, VISITOR_SOURCES
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.raw_files import write_files

VISITOR_DATASET = "visitor_stats"

# Maximum number of sample records logged per visitor endpoint.
MAX_SAMPLE_RECORDS = 500

_RUN_MEDIA_KEY = ("run_id", "media_id")


def ingest_tolerant(lake: Lake, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Land the statistics, metadata (or its fetch error) and visitor log for each requested media.

    Only a missing or invalid statistics response aborts a run, and only successful runs advance the checkpoint. The
    latest run per day wins. Returns one row per landed account, date and media, with its metadata and visitor results.
    """
    checkpoint_state, outcomes = run_concurrently(
        lake.spark,
        lambda: landing.read_checkpoint_state(lake, runs),
        lambda: materialize(compute_run_outcomes(runs, responses, [STATS])),
    )
    sources = explode(lit([STATS, METADATA, VISITOR_DATASET]))
    candidates = get_completed_requests(runs, outcomes, [STATS]).withColumn(
        "source", sources
    )
    files = landing.select_latest_files(lake, candidates, outcomes)
    stats_files, metadata_files, visitor_files = (
        files.filter(col("source") == name)
        for name in (STATS, METADATA, VISITOR_DATASET)
    )

    metadata_responses = (
        responses.filter(col("source") == METADATA)
        .select(*_RUN_MEDIA_KEY, "http_status", "body")
        .distinct()
    )
    endpoints = visitor_files.select(
        *_RUN_MEDIA_KEY, explode(lit(list(VISITOR_SOURCES))).alias("source")
    )
    metadata, log = run_concurrently(
        lake.spark,
        lambda: _build_metadata_documents(
            lookup(metadata_files, metadata_responses, _RUN_MEDIA_KEY)
        ),
        lambda: _build_visitor_log(
            lake,
            outcomes,
            lookup(responses, endpoints, LISTING_KEY, "left_semi"),
            endpoints,
        ),
    )
    documents = [
        landing.build_media_documents(stats_files, responses),
        metadata.select(*FILE_KEY, "content"),
        _build_log_documents(log, lit(VISITOR_DATASET)),
    ]
    write_files(union_all(documents), lake.root)
    landing.commit_ingestion(lake, files, outcomes, checkpoint_state)

    success_count = count("record_count").cast("int").alias("succeeded_sources")
    visitor_summary = log.groupBy(*_RUN_MEDIA_KEY).agg(
        success_count, sum_or_zero("record_count").alias("record_count")
    )
    return lookup(
        metadata.join(visitor_summary, [*_RUN_MEDIA_KEY]),
        outcomes.select("run_id", "state"),
        ["run_id"],
    ).select(
        "account_id",
        "load_date",
        "media_id",
        "run_id",
        is_successful_run().alias("run_succeeded"),
        col("failed").alias("metadata_failed"),
        "succeeded_sources",
        "record_count",
    )


def ingest_metadata(lake: Lake, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Land only the metadata responses, writing failures as error documents, and return one row per response.

    Error documents hold only `metadata_error` and ingestion metadata. The latest run per day wins, even across calls.
    """
    metadata_responses = responses.filter(col("source") == METADATA).distinct()
    documents = _build_metadata_documents(
        lookup(
            metadata_responses,
            with_run_metadata(runs).select(*RUN_COLUMNS),
            ["run_id"],
            "inner",
        )
    )
    files = landing.select_latest_files(lake, documents, documents)
    write_files(
        documents.join(
            files.select("run_id", *FILE_KEY), ["run_id", *FILE_KEY], "left_semi"
        ),
        lake.root,
    )
    landing.record_files(lake, files)
    return documents


def explore_visitors(lake: Lake, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Build and land a log of each visitor-level endpoint's result per run and media. Failures are non-fatal.

    Each run writes its own file in the media's directory, with one entry per endpoint.
    """
    log = _build_visitor_log(lake, with_run_metadata(runs), responses)
    write_files(_build_log_documents(log, format_string("run_%d", "run_id")), lake.root)
    return log


def _build_metadata_documents(responses: DataFrame) -> DataFrame:
    """Build documents from responses joined to run metadata, with a `failed` flag, main fields, path and content."""
    failed = col("failed")
    error_document = to_json(struct("metadata_error"))
    return materialize(
        parse_responses(responses)
        .withColumn("failed", ~is_object("body"))
        .withColumn("metadata_error", when(failed, failure_message()))
        .select(
            *RUN_COLUMNS,
            "source",
            "media_id",
            "failed",
            get_string_field("json", "hashed_id").alias("hashed_id"),
            get_string_field("json", "name").alias("media_title"),
            cast_variant(json_field_sql("json", "duration"), NUMBER).alias("duration"),
            "metadata_error",
            build_raw_path(col("source"), col("source")).alias("path"),
            landing.add_ingestion_metadata(
                when(failed, error_document).otherwise(col("body"))
            ).alias("content"),
        )
    )


def _build_visitor_log(
    lake: Lake, runs: DataFrame, responses: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per responding or `expected` endpoint. Successes include their first records as a sample."""
    with parsed_pages(
        lake, responses.filter(col("source").isin(*VISITOR_SOURCES))
    ) as page_index:
        listing_status = materialize(get_listing_status(page_index, expected=expected))
        pages = get_complete_listing_pages(page_index, listing_status)
        page_sample = F.slice(
            "records", 1, (MAX_SAMPLE_RECORDS - col("records_before")).cast("int")
        ).alias("records")
        sample_records = (
            with_offsets(pages)
            .filter(col("records_before") < MAX_SAMPLE_RECORDS)
            .groupBy(*LISTING_KEY)
            .agg(
                flatten(
                    sort_array(collect_list(struct("page", page_sample)))["records"]
                ).alias("records")
            )
        )
        failed = isnotnull("error")
        status_columns = {
            "status": when(failed, "failed").otherwise("success"),
            "kept_count": array_size("records").cast("bigint"),
            "failed_page": when(failed, col("last_page")),
        }
        endpoints = lookup(
            listing_status, runs.select(*RUN_COLUMNS), ["run_id"], "inner"
        )
        endpoints_with_counts = lookup(
            endpoints, count_listing_records(pages), LISTING_KEY
        )
        return materialize(
            lookup(endpoints_with_counts, sample_records, LISTING_KEY).withColumns(
                status_columns
            )
        )


def _build_log_documents(log: DataFrame, file_name: Column) -> DataFrame:
    fields = struct(
        "source",
        *_RUN_MEDIA_KEY,
        "ingested_at_utc",
        "status",
        "record_count",
        "failed_page",
        "error",
    )
    records = concat(lit('{"records":['), array_join("records", ","), lit("]}"))
    entries = sort_array(collect_list(merge_json_objects(to_json(fields), records)))
    files = log.groupBy(
        "account_id", build_raw_path(lit(VISITOR_DATASET), file_name).alias("path")
    )
    return files.agg(format_string("[%s]", array_join(entries, ",\n")).alias("content"))
