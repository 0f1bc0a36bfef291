"""Schema evolution for undeclared source fields.

All undeclared fields are stored in one map column, regardless of their number, name or type. This prevents schema
explosion if the source embeds IDs in field names, and older rows read a new field as null without being rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, to_json, when

from playlake.functions.json_values import NUMERIC_TYPES, json_type, cast_variant
from playlake.operators.joins import union_all
from playlake.plans.warehouse.parsing import EXTRA_FIELDS, parsed_files
from playlake.plans.warehouse.raw_zone import FILE_KEY, select_data_files
from playlake.schemas import DATASETS, METADATA, NUMBER, STATS
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

# Datasets, by layer, that store whole documents and therefore retain their extra fields.
_UNFLATTENED_DATASETS = {"bronze": DATASETS, "silver": (STATS, METADATA)}


def append_with_schema_evolution(lake: Lake, dataset: str, files: DataFrame) -> Table:
    """Append a dataset's documents to bronze, including undeclared fields. Files already loaded are skipped."""
    table = lake.table("bronze", dataset)
    with parsed_files(
        lake, select_data_files(files.filter(col("path").startswith(f"raw/{dataset}/")))
    ) as batch:
        table.insert_missing(batch.bronze_rows(dataset), FILE_KEY)
    return table


def read_extra_fields(lake: Lake) -> DataFrame:
    """Return one row per layer, document and undeclared `field`, with its JSON type and value."""
    fields = union_all(
        lake.table(layer, dataset)
        .read()
        .select(*FILE_KEY, "load_date", explode(EXTRA_FIELDS).alias("field", "value"))
        .withColumns({"layer": lit(layer), "dataset": lit(dataset)})
        for layer, datasets in _UNFLATTENED_DATASETS.items()
        for dataset in datasets
    )
    value_type = json_type(col("value"))
    return fields.select(
        "layer",
        *FILE_KEY,
        "field",
        "dataset",
        "load_date",
        when(value_type.isin(*NUMERIC_TYPES), "number")
        .otherwise(value_type)
        .alias("json_type"),
        cast_variant("value", NUMBER).alias("number_value"),
        to_json("value").alias("value_json"),
    )
