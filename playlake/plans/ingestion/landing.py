"""Land captured API responses in each account's raw zone as JSON files with ingestion metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    struct,
    to_json,
    when,
)

from playlake.functions.dates import get_run_timestamp
from playlake.functions.json_values import merge_json_objects
from playlake.functions.paths import build_raw_path
from playlake.operators.dedupe import latest
from playlake.operators.joins import lookup, union_all
from playlake.plans.ingestion.checkpoints import (
    advance_ingestion_checkpoints,
    read_checkpoints,
    write_checkpoints,
)
from playlake.plans.ingestion.control import (
    ARRIVAL_COLUMNS,
    arrival_log_table,
    manifest_table,
    queue_table,
    run_log_table,
)
from playlake.plans.ingestion.pages import (
    LISTING_KEY,
    get_complete_listing_pages,
    count_listing_records,
    get_listing_status,
    parsed_pages,
    audit_incomplete_inventories,
)
from playlake.plans.ingestion.runs import (
    RUN_ORDER,
    get_completed_requests,
    compute_run_outcomes,
    is_successful_run,
)
from playlake.schemas import DAILY, DATASETS, INVENTORY, MEDIA_DATASETS
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.raw_files import write_files

FILE_KEY = ("account_id", "path")
RUN_METADATA_COLUMNS = ("load_date", "ingested_at_utc")
RUN_COLUMNS = ("run_id", "account_id", "started_at", *RUN_METADATA_COLUMNS)


def ingest(
    lake: Lake, runs: DataFrame, responses: DataFrame, land_failed_runs: bool = True
) -> DataFrame:
    """Write the runs' responses as raw files, advance the checkpoints and return the files' manifest rows.

    A run lands its per-media responses up to the first missing or invalid one, and its inventory if complete.
    If `land_failed_runs` is false, failed runs land nothing. When several runs target the same path, the latest
    wins, even across calls. Files are written first, then the manifest, run log and checkpoints, so each write
    implies that the earlier ones completed and an interrupted call is safe to retry.
    """
    with parsed_pages(lake, responses.filter(col("source") == INVENTORY)) as page_index:
        inventories = runs.select("run_id", lit(INVENTORY).alias("source"))
        state, outcomes, status = run_concurrently(
            lake.spark,
            lambda: read_checkpoint_state(lake, runs),
            lambda: materialize(compute_run_outcomes(runs, responses)),
            lambda: materialize(get_listing_status(page_index, expected=inventories)),
        )
        eligible_runs = (
            outcomes if land_failed_runs else outcomes.filter(is_successful_run())
        )
        pages = get_complete_listing_pages(page_index, status)
        candidates = union_all(
            [
                get_completed_requests(runs, eligible_runs),
                eligible_runs.join(count_listing_records(pages), "run_id"),
            ]
        )
        files, _ = run_concurrently(
            lake.spark,
            lambda: select_latest_files(lake, candidates, outcomes, "record_count"),
            lambda: audit_incomplete_inventories(lake, status),
        )
        write_files(
            union_all(
                [
                    build_media_documents(files, responses),
                    _build_inventory_chunks(files, pages),
                ]
            ),
            lake.root,
        )
    commit_ingestion(lake, files, outcomes, state)
    return files


def read_checkpoint_state(lake: Lake, runs: DataFrame) -> DataFrame:
    """Read and materialize the current checkpoints of the accounts in `runs`."""
    return materialize(read_checkpoints(lake, runs.select("account_id").distinct()))


def select_latest_files(
    lake: Lake, candidates: DataFrame, runs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the latest candidate per account and `path`, unless a later run has already landed that file.

    `runs` must include the run metadata columns.
    """
    manifest = manifest_table(lake)
    path = build_raw_path(col("source"), col("source"))
    files = candidates.select(
        *RUN_COLUMNS, "source", "media_id", path.alias("path"), *extra_cols
    )
    file_versions = files.withColumn("fresh", lit(True))
    if manifest.exists():
        manifest.recover()
        file_versions = union_all(
            [file_versions, manifest.read(manifest.days_of(runs))]
        )
    return materialize(
        latest(file_versions, FILE_KEY, [*RUN_ORDER, "fresh"])
        .filter("fresh")
        .select(*files.columns)
    )


def record_files(lake: Lake, files: DataFrame) -> None:
    """Upsert the written `files` into the manifest and append those in `DATASETS` to the arrival log."""
    arrivals = files.withColumns(
        {"dataset": col("source"), "modified_at": get_run_timestamp()}
    )
    run_concurrently(
        lake.spark,
        lambda: manifest_table(lake).upsert(files, FILE_KEY),
        lambda: arrival_log_table(lake).append(
            arrivals.filter(col("dataset").isin(*DATASETS)).select(*ARRIVAL_COLUMNS)
        ),
    )


def commit_ingestion(
    lake: Lake, files: DataFrame, outcomes: DataFrame, state: DataFrame
) -> None:
    """Record the written `files`, queue the runs' loads for the transform, log the runs and advance the checkpoints."""
    queue = queue_table(lake)
    loads = outcomes.select("account_id", "load_date").distinct()
    run_concurrently(
        lake.spark,
        lambda: record_files(lake, files),
        lambda: queue.insert_missing(loads, loads.columns),
    )
    run_log_table(lake).upsert(outcomes, ["run_id"])
    write_checkpoints(
        lake,
        advance_ingestion_checkpoints(state, outcomes, forward_only=True).filter(
            "advanced"
        ),
    )


def add_ingestion_metadata(document: Column) -> Column:
    """Merge the row's `media_id` and run metadata into the JSON object `document`."""
    return merge_json_objects(
        document,
        to_json(
            struct("media_id", *RUN_METADATA_COLUMNS), {"ignoreNullFields": "false"}
        ),
    )


def build_media_documents(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Build per-media files from the verbatim body plus ingestion metadata. Daily arrays are nested under `records`."""
    bodies = (
        responses.filter(col("source").isin(*MEDIA_DATASETS))
        .select(*LISTING_KEY, "body")
        .dropDuplicates([*LISTING_KEY])
    )
    wrapped_body = concat(lit('{"records":'), "body", lit("}"))
    document = when(col("source") == DAILY, wrapped_body).otherwise(col("body"))
    return files.join(bodies, [*LISTING_KEY]).select(
        *FILE_KEY, add_ingestion_metadata(document).alias("content")
    )


def _build_inventory_chunks(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Build inventory files as one chunk per page, so that a whole library never has to fit in a single row."""
    header = format_string(
        '{"load_date":"%s","ingested_at_utc":"%s","record_count":%d,"records":[\n',
        *RUN_METADATA_COLUMNS,
        "record_count"
    )
    file_headers = files.filter(col("source") == INVENTORY).select(
        "run_id", *FILE_KEY, header.alias("opening")
    )
    content = concat_ws(
        "",
        when(col("page") == 1, col("opening")).when(col("record_count") > 0, ",\n"),
        array_join("records", ",\n"),
        when(col("page") == col("last_page"), "\n]}"),
    )
    file_pages = lookup(pages, file_headers, ["run_id"], "inner")
    return file_pages.select(
        *FILE_KEY, col("page").alias("piece"), content.alias("content")
    )
