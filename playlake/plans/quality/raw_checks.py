"""Validation and profiling of raw files before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    transform_values,
    try_element_at,
    when,
)

from playlake.functions.dates import utc_day
from playlake.functions.json_values import (
    NUMERIC_TYPES,
    has_type,
    is_object,
    json_type,
    json_field_sql,
    variant_to_map,
    get_string_field,
    with_parsed_json,
)
from playlake.functions.large_json import outline
from playlake.functions.measures import is_true
from playlake.functions.paths import (
    RAW_PREFIX,
    extract_dataset,
    is_data_file,
    parse_partition_keys_lenient,
)
from playlake.operators.dedupe import top_n_per_key
from playlake.operators.joins import lookup
from playlake.plans.warehouse.raw_zone import (
    FILE_KEY,
    select_data_files,
    parse_json_documents,
)
from playlake.schemas import DATASETS
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

# Allowed JSON types for these top-level fields in any dataset. The fields may also be absent or null.
EXPECTED_TYPES = {
    "play_count": NUMERIC_TYPES,
    "play_rate": NUMERIC_TYPES,
    "engagement": NUMERIC_TYPES,
    "hours_watched": NUMERIC_TYPES,
    "visitors": NUMERIC_TYPES,
    "duration": NUMERIC_TYPES,
    "engagement_data": ("array",),
    "rewatch_data": ("array",),
    "records": ("array",),
    "stats": ("object",),
}


def extract_path_keys(files: DataFrame) -> DataFrame:
    """Extract partition keys from every raw file path, valid or not, and flag content with a different media ID."""
    path = col("path")
    parsed_files = with_parsed_json(
        files.filter(path.startswith(RAW_PREFIX)), "content"
    )
    key_exprs = {
        **parse_partition_keys_lenient(path),
        "file_media_id": get_string_field("json", "media_id"),
    }
    file_keys = parsed_files.withColumns(key_exprs).select(*FILE_KEY, *key_exprs)
    return file_keys.withColumn(
        "differs", is_true(col("file_media_id") != col("media_id"))
    )


def find_late_arrivals(files: DataFrame) -> DataFrame:
    """Find the loads, per dataset, with data files that landed on a UTC day after their load date."""
    days_late = datediff(utc_day("modified_at"), col("load_date").try_cast("date"))
    files_by_load = select_data_files(files).groupBy(
        "account_id", "dataset", "load_date"
    )
    return files_by_load.agg(
        count("*").alias("file_count"),
        count_if(days_late > 0).alias("late_count"),
        F.max(days_late).alias("max_days_late"),
    ).filter(col("late_count") > 0)


def with_rejection_reason(files: DataFrame) -> DataFrame:
    """Return the raw JSON files with a rejection `reason` (null if valid) and the first `bad_field`."""
    path = col("path")
    is_valid_path = is_data_file(path) & extract_dataset(path).isin(*DATASETS)
    invalid_fields = (
        when(
            ~has_type(json_field_sql("json", field), *EXPECTED_TYPES[field], "null"),
            field,
        )
        for field in sorted(EXPECTED_TYPES)
    )
    reason = (
        when(~col("well_placed"), "bad_path")
        .when(isnull("json"), "corrupt")
        .when(~is_object("content"), "not_object")
        .when(isnotnull("bad_field"), "off_schema")
    )
    json_files = files.filter(
        path.startswith(RAW_PREFIX) & path.endswith(".json")
    ).withColumn("well_placed", is_valid_path)
    unparsed_content = when(col("well_placed") & isnull("json"), col("content"))
    return (
        with_parsed_json(json_files, "CASE WHEN well_placed THEN content END")
        .withColumn("json", coalesce("json", outline(unparsed_content)))
        .withColumn("bad_field", coalesce(*invalid_fields))
        .withColumn("reason", reason)
        .drop("json", "well_placed")
    )


def validate_files(lake: Lake, files: DataFrame) -> tuple[Table, Table]:
    """Write each raw JSON file, with its content, to the accepted or rejected table, and return both tables.

    A redelivered file has a new modification time, so it is validated and stored as a separate record.
    """
    validated_files = materialize(with_rejection_reason(files)).withColumn(
        "modified_date", utc_day("modified_at")
    )
    accepted_table = lake.table("bronze", "accepted_files", ["modified_date"])
    rejected_table = lake.table("quarantine", "rejected_files", ["modified_date"])
    key_columns = (*FILE_KEY, "modified_at")
    run_concurrently(
        lake.spark,
        lambda: accepted_table.insert_missing(
            validated_files.filter(isnull("reason")).drop("reason", "bad_field"),
            key_columns,
        ),
        lambda: rejected_table.insert_missing(
            validated_files.filter(isnotnull("reason")), key_columns
        ),
    )
    return accepted_table, rejected_table


def profile_field_types(files: DataFrame) -> DataFrame:
    """Count documents by dataset, top-level field and JSON type, with the first and last load date of each.

    Every document is also counted under a null field, which gives the dataset totals in the same pass.
    """
    field_types = map_entries(transform_values(variant_to_map("json"), _raw_json_type))
    counts = materialize(
        parse_json_documents(select_data_files(files))
        .select(
            "dataset",
            "load_date",
            inline(array_append(field_types, lit(None))).alias("field", "json_type"),
        )
        .groupBy("dataset", "field", "json_type")
        .agg(
            count("*").alias("document_count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    dataset_totals = counts.filter(isnull("field")).select(
        "dataset", col("document_count").alias("documents")
    )
    share = col("document_count") / col("documents")
    return lookup(
        counts.filter(isnotnull("field")), dataset_totals, ["dataset"]
    ).select(
        "dataset",
        "field",
        "json_type",
        "document_count",
        share.alias("share"),
        "first_load_date",
        "last_load_date",
    )


def preview_documents(files: DataFrame, limit: int = 5) -> DataFrame:
    """Return the `limit` most recently landed documents in each dataset."""
    documents = parse_json_documents(select_data_files(files)).select(
        "dataset", *FILE_KEY, "modified_at", "content"
    )
    return top_n_per_key(
        documents, ["dataset"], [desc("modified_at"), *FILE_KEY], limit, "preview_rank"
    )


def report_schemas(lake: Lake, files: DataFrame) -> DataFrame:
    """Return the result of `profile_field_types` and write a document preview to `audit/document_preview`."""
    preview_table = lake.table("audit", "document_preview", [])
    return run_concurrently(
        lake.spark,
        lambda: profile_field_types(files),
        lambda: preview_table.overwrite(preview_documents(files)),
    )[0]


def _raw_json_type(field: Column, value: Column) -> Column:
    """Return the JSON type as written in the source. Beyond 64 bits, only the raw text distinguishes integers."""
    raw_entries = F.filter(
        map_entries(from_json("content", "map<string,string>")),
        lambda entry: entry.key == field,
    )
    exceeds_int64 = is_true(F.abs(value.try_cast("double")) >= 2.0**63) & (
        json_type(value) == "decimal"
    )
    is_integer = try_element_at(raw_entries, lit(-1))["value"].rlike(r"^-?\d+$")
    return when(exceeds_int64 & is_integer, "integer").otherwise(json_type(value))
