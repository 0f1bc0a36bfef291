"""Extract records from paginated API responses and assemble the pages into listings.

A listing is the result set that one run fetched from one paginated source, scoped to one media where applicable. It
spans page 1 through the first partial page. Pagination logic uses one narrow row per page; bodies are joined in last.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    try_add,
    try_variant_get,
    when,
)

from playlake.functions.dates import utc_day
from playlake.functions.json_values import (
    has_type,
    is_array,
    json_field_sql,
    get_string_field,
)
from playlake.functions.measures import is_true, sum_columns
from playlake.operators.joins import lookup, union_all
from playlake.plans.ingestion.responses import (
    HTTP_OK,
    REQUEST_KEY,
    failure_message,
    parse_responses,
)
from playlake.schemas import INVENTORY, VISITOR_SOURCES
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake

PAGE_SIZE = 100

# Envelope keys under which the API may return a page's records, in order of precedence.
INVENTORY_ENVELOPES = ("data", "items", "results", "medias")
VISITOR_ENVELOPES = ("data", "items", "visitors", "events")

LISTING_KEY = ("run_id", "source", "media_id")


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Parse the paginated responses and add `envelope`, `records` and `record_count`.

    The envelope is `list` for a top-level array, otherwise the first key holding a non-empty array, or `none` if there
    is no such key. Invalid responses get the envelope `invalid`, with null records and count.
    """

    def first_non_empty_key(keys: Sequence[str]) -> Column:
        first_items = {
            key: try_variant_get("json", f"$.{key}[0]", "variant") for key in keys
        }
        return coalesce(
            *(when(item.isNotNull(), key) for key, item in first_items.items()),
            lit("none"),
        )

    envelope = col("envelope")
    json_path = when(envelope == "list", "$").otherwise(concat(lit("$."), envelope))
    records = when(envelope == "none", array()).otherwise(
        try_variant_get("json", json_path, "array<variant>")
    )
    return (
        parse_responses(
            responses.filter(col("source").isin(INVENTORY, *VISITOR_SOURCES))
        )
        .withColumn(
            "envelope",
            when(isnull("json"), "invalid")
            .when(is_array("body"), "list")
            .otherwise(_map_envelopes_by_source(first_non_empty_key)),
        )
        .withColumn("records", records)
        .withColumn("record_count", array_size("records"))
    )


@contextmanager
def parsed_pages(lake: Lake, responses: DataFrame) -> Iterator[DataFrame]:
    """Yield the page index with each page's `records` as JSON strings, staged so that bodies are parsed only once."""
    json_records = transform("records", lambda record: to_json(record)).alias("records")
    unwrapped = unwrap_responses(
        responses.select(*REQUEST_KEY, "http_status", "body").distinct()
    )
    with lake.staged(
        unwrapped.select(*REQUEST_KEY, "record_count", _error_column(), json_records)
    ) as staged:
        yield staged.read()


def build_page_index(responses: DataFrame) -> DataFrame:
    """Return one row per distinct paginated response, with a `record_count` if it is valid and an `error` if not."""
    return (
        unwrap_responses(responses)
        .select(*REQUEST_KEY, "record_count", _error_column())
        .distinct()
    )


def get_listing_status(
    page_index: DataFrame, page_size: int = PAGE_SIZE, expected: DataFrame | None = None
) -> DataFrame:
    """Return each listing's `last_page` (its first non-full page) and an `error` if that page is missing or invalid.

    Page 1 is always required, as is the page after each full page. A listing ends at the lowest required or present
    page that is not full, so two aggregations find it without iterating over pages. An endpoint that repeats a full
    page indefinitely ends in a missing page, as does a listing in `expected` that has no responses.
    """
    if expected is not None:
        page_index = union_all([page_index, expected.withColumn("page", lit(1))])
    is_full = is_true(col("record_count") >= page_size)
    required_pages = array_compact(
        array(lit(1), when(is_full, try_add("page", lit(1))))
    )
    pages = (
        union_all(
            [
                page_index,
                page_index.select(*LISTING_KEY, explode(required_pages).alias("page")),
            ]
        )
        .groupBy(*REQUEST_KEY)
        .agg(F.max("record_count").alias("record_count"), F.max("error").alias("error"))
    )
    error = when(
        isnull("record_count"), coalesce("error", lit("no answer was captured"))
    )
    last_page = F.min(struct(col("page").alias("last_page"), error.alias("error")))
    return (
        pages.filter((col("page") >= 1) & ~is_full)
        .groupBy(*LISTING_KEY)
        .agg(last_page.alias("end"))
        .select(*LISTING_KEY, "end.*")
    )


def get_complete_listing_pages(
    page_index: DataFrame, listing_status: DataFrame
) -> DataFrame:
    """Return the pages of complete listings, each with its listing's `last_page`."""
    complete = listing_status.filter(isnull("error")).drop("error")
    return lookup(page_index.drop("error"), complete, LISTING_KEY, "inner").filter(
        col("page").between(1, col("last_page"))
    )


def count_listing_records(pages: DataFrame) -> DataFrame:
    """Return the total `record_count` for each listing."""
    return pages.groupBy(*LISTING_KEY).agg(*sum_columns("record_count"))


def with_offsets(pages: DataFrame, block_pages: int = 16_384) -> DataFrame:
    """Add `records_before`, the number of records on the listing's preceding pages.

    The cumulative sum is computed within blocks of pages and then across blocks, so it scales to very long listings.
    """

    def exclusive_cumsum(partition_keys: Sequence[str], order_col: str) -> Column:
        return F.sum("record_count").over(
            Window.partitionBy(*partition_keys).orderBy(order_col)
        ) - col("record_count")

    block_key = (*LISTING_KEY, "block")
    pages = pages.withColumn("block", expr(f"page div {block_pages}"))
    block_sizes = pages.groupBy(*block_key).agg(*sum_columns("record_count"))
    block_offsets = block_sizes.select(
        *block_key, exclusive_cumsum(LISTING_KEY, "block").alias("block_start")
    )
    return (
        lookup(pages, block_offsets, block_key)
        .withColumn(
            "records_before", col("block_start") + exclusive_cumsum(block_key, "page")
        )
        .drop("block", "block_start")
    )


def with_records(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each page's `records`, parsed from the matching response body."""
    distinct_responses = responses.select(
        *REQUEST_KEY, "http_status", "body"
    ).distinct()
    return unwrap_responses(
        lookup(distinct_responses, pages, REQUEST_KEY, "inner")
    ).select(*pages.columns, "records")


def write_unwrapped_records(lake: Lake, responses: DataFrame) -> DataFrame:
    """Write the records of all paginated HTTP 200 responses and return each response's envelope and record count.

    Invalid bodies are quarantined, as are bodies with an object under an envelope key, since it may contain a record.
    """

    def has_object_envelope(keys: Sequence[str]) -> Column:
        return array_contains(
            array(*(has_type(json_field_sql("json", key), "object") for key in keys)),
            True,
        )

    quarantine_reason = coalesce(
        "reason", when(_map_envelopes_by_source(has_object_envelope), "object_envelope")
    )
    unwrapped = materialize(
        unwrap_responses(responses.filter(col("http_status") == HTTP_OK).distinct())
        .withColumns({"reason": quarantine_reason, "fetch_date": utc_day("fetched_at")})
        .withColumn("body", when(isnotnull("reason"), col("body")))
        .drop("json")
    )
    records = unwrapped.select(
        *REQUEST_KEY, "fetch_date", posexplode("records").alias("position", "record")
    )
    quarantined_pages = unwrapped.filter(isnotnull("reason")).select(
        *REQUEST_KEY, "fetch_date", "reason", "body"
    )
    records_table = lake.table("bronze", "page_records", ["fetch_date"])
    quarantine_table = lake.table("quarantine", "pages", ["fetch_date"])
    run_concurrently(
        lake.spark,
        lambda: records_table.insert_missing(
            records.withColumn("record", to_json("record")), [*REQUEST_KEY, "position"]
        ),
        lambda: quarantine_table.insert_missing(quarantined_pages, REQUEST_KEY),
    )
    return unwrapped.select(*REQUEST_KEY, "envelope", "record_count")


def assemble_inventories(
    lake: Lake, responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each run's inventory records, indexed in page order. Incomplete inventories are audited and excluded."""
    inventory_responses = responses.filter(col("source") == INVENTORY)
    page_index = materialize(build_page_index(inventory_responses))
    listing_status = materialize(get_listing_status(page_index, page_size))
    audit_incomplete_inventories(lake, listing_status)
    records = with_records(
        with_offsets(get_complete_listing_pages(page_index, listing_status)),
        inventory_responses,
    ).select(
        "run_id",
        "page",
        "records_before",
        posexplode("records").alias("position", "record"),
    )
    return records.select(
        "run_id",
        (col("records_before") + col("position")).alias("record_index"),
        "page",
        get_string_field("record", "hashed_id").alias("media_id"),
        get_string_field("record", "name").alias("media_title"),
    )


def audit_incomplete_inventories(lake: Lake, listing_status: DataFrame) -> None:
    """Refresh `audit/incomplete_inventories` for the runs in `listing_status`."""
    failed = listing_status.filter(isnotnull("error")).select(
        "run_id", col("last_page").alias("failed_page"), "error"
    )
    lake.table("audit", "incomplete_inventories", []).replace_within(
        failed, listing_status.select("run_id")
    )


def _error_column() -> Column:
    return when(isnotnull("reason"), failure_message()).alias("error")


def _map_envelopes_by_source(build_expr: Callable[[Sequence[str]], Column]) -> Column:
    """Apply `build_expr` to the envelope keys for the row's source."""
    return when(col("source") == INVENTORY, build_expr(INVENTORY_ENVELOPES)).otherwise(
        build_expr(VISITOR_ENVELOPES)
    )
