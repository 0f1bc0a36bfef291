"""Parse a batch of raw files once and stage it for all downstream tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    desc,
    expr,
    forall,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    map_filter,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructField

from playlake.functions.json_values import (
    is_object,
    json_field_sql,
    variant_to_map,
    cast_variant,
    cast_variant_chunks,
    with_parsed_json,
)
from playlake.functions.large_json import parse_json_chunks
from playlake.functions.measures import is_true
from playlake.functions.paths import get_parent_dir
from playlake.plans.warehouse.raw_zone import FILE_COLUMNS
from playlake.schemas import DATASETS, SCHEMAS
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

# Map column of the top-level fields not declared in a dataset's schema, keyed by name. Values are VARIANTs because
# their types are not guaranteed to be stable: `extra_fields['pageLoads']::bigint`.
EXTRA_FIELDS = "extra_fields"

_REJECTED_PARTITION = "rejected"

# Files are range-partitioned by these columns, so each task writes few dates and an account's rows span few files.
_FOLDER_KEY = ("dataset", "load_date", "account_id", "folder")


@dataclass(frozen=True)
class ParsedFiles:
    """A staged batch, with one partition per dataset and one for rejected files."""

    staged: Table

    def files(self) -> DataFrame:
        """Return the key columns and `dataset` of every file."""
        return self.staged.read().select(*FILE_COLUMNS, "dataset")

    def bronze_rows(self, dataset: str) -> DataFrame:
        """Return all documents of a dataset in its declared schema, with their extra fields and raw `content`."""
        return self.staged.read([dataset]).select(
            *FILE_COLUMNS, f"{dataset}.*", EXTRA_FIELDS, "content"
        )

    def newest_documents(self, dataset: str) -> DataFrame:
        """Return the latest document in each folder by modification time, breaking ties by path."""
        return (
            self.staged.read([dataset])
            .filter("is_newest")
            .select(*FILE_COLUMNS, f"{dataset}.*", EXTRA_FIELDS)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected files with their `content`.

        The `reason` is `no_object`, or `too_large` for an object with a single field or record beyond Spark's limits.
        """
        return self.staged.read([_REJECTED_PARTITION]).select(
            *FILE_COLUMNS, "dataset", "content", "reason"
        )


@contextmanager
def parsed_files(lake: Lake, data_files: DataFrame) -> Iterator[ParsedFiles]:
    """Parse and stage the keyed `data_files` of the six datasets, reading `content` from the lake if it is absent."""
    keyed_df = data_files.withColumn("folder", get_parent_dir(col("path")))
    files_df = (
        keyed_df.repartitionByRange(*_FOLDER_KEY)
        if "content" in keyed_df.columns
        else lake.open(keyed_df, _FOLDER_KEY)
    )

    all_chunks_parsed = is_true(forall("pieces", lambda chunk: chunk.isNotNull()))
    rejection_reason = when(isnotnull("pieces"), "too_large").otherwise("no_object")
    validated_df = (
        with_parsed_json(files_df, "content")
        .withColumn("pieces", parse_json_chunks(when(isnull("json"), col("content"))))
        .withColumn(
            "reason", when(~is_object("content") & ~all_chunks_parsed, rejection_reason)
        )
    )
    folder_window = Window.partitionBy(*_FOLDER_KEY).orderBy(
        isnotnull("reason"), desc("modified_at"), desc("path")
    )
    staging_df = validated_df.withColumns(
        {
            "is_newest": row_number().over(folder_window) == 1,
            "part": when(isnull("reason"), col("dataset")).otherwise(
                _REJECTED_PARTITION
            ),
            "json": coalesce("json", get("pieces", 0)),
        }
    )
    columns = [*FILE_COLUMNS, "dataset", "content", "reason", "is_newest", "part"]
    with lake.staged(
        staging_df.select(*columns, *map(_declared_fields, DATASETS), _extra_fields()),
        "part",
    ) as staging_table:
        yield ParsedFiles(staging_table)


def _declared_fields(dataset: str) -> Column:
    def extract_field(field: StructField) -> Column:
        direct_value = cast_variant(json_field_sql("json", field.name), field.dataType)
        if field.name != "records":
            return direct_value
        chunked_value = cast_variant_chunks(
            "slice(pieces, 2, array_size(pieces))", field.dataType
        )
        return when(array_size("pieces") > 1, chunked_value).otherwise(direct_value)

    fields = (
        extract_field(field).alias(field.name)
        for field in SCHEMAS[dataset]
        if field.name not in FILE_COLUMNS
    )
    return when(col("part") == dataset, struct(*fields)).alias(dataset)


def _extra_fields() -> Column:
    map_entries = (
        f"'{dataset}', array{tuple(SCHEMAS[dataset].names)}" for dataset in DATASETS
    )
    declared_names = expr(f"map({', '.join(map_entries)})[dataset]")

    def is_extra(name: Column, value: Column) -> Column:
        return ~array_contains(declared_names, name) & ~is_variant_null(value)

    return map_filter(variant_to_map("json"), is_extra).alias(EXTRA_FIELDS)
