"""The four marts: three gold fact tables joined to the media dimension by media and load date, plus the inventory.

Each can be computed directly from parsed documents or served as a SQL view over the lake's registered tables.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, expr, lit

from playlake.functions.dates import iso_timestamp_sql
from playlake.operators.dedupe import get_daily_snapshots
from playlake.operators.joins import union_all
from playlake.plans.warehouse.entities import (
    CURVE_MEASURES,
    DAILY_MEASURES,
    STATS_MEASURES,
    explode_curve_seconds,
    build_gold_rows,
    build_gold_view,
)
from playlake.plans.warehouse.loads import layer_tables
from playlake.schemas import CURVE, DAILY, INVENTORY, METADATA, SNAPSHOT_KEY, STATS
from playlake.sources.catalog import count_rows, register_tables, quote_identifier
from playlake.sources.lake import Lake

DESCRIPTION_COLUMNS = ("media_title", "duration", "status", "media_type")

# Gold stores these columns as source strings; the marts parse them to timestamps.
_TIMESTAMP_EXPRESSIONS = {
    name: iso_timestamp_sql(name) for name in ("created_at", "updated_at")
}

# Maps each analyst-facing catalog table name to its layer and dataset.
CATALOG_NAMES = {
    "bronze_media_stats": ("bronze", STATS),
    "silver_media_stats": ("silver", STATS),
    "gold_fact_media_engagement": ("gold", STATS),
    "dim_media": ("gold", METADATA),
    "gold_fact_engagement_curve": ("gold", CURVE),
    "gold_fact_media_daily_stats": ("gold", DAILY),
    "gold_dim_media_inventory": ("gold", INVENTORY),
}
_GOLD_NAMES = {
    dataset: name for name, (layer, dataset) in CATALOG_NAMES.items() if layer == "gold"
}


@dataclass(frozen=True)
class Mart:
    """A mart definition: view name, source dataset, columns and sort order. Nulls sort last."""

    view: str
    dataset: str
    columns: tuple[str, ...]
    descending: tuple[str, ...] = ()
    then_ascending: tuple[str, ...] = ()

    def order(self) -> list[Column]:
        return [
            *map(desc_nulls_last, self.descending),
            *map(asc_nulls_last, self.then_ascending),
        ]

    def present(self, df: DataFrame) -> DataFrame:
        """Select the mart's columns and apply its sort order. Spark eliminates the sort if the result is aggregated."""
        return df.select(*self.columns).orderBy(*self.order())

    def view_sql(self, database: str, join_keys: Sequence[str]) -> str:
        """Return the DDL for the mart's view over the gold tables registered in `database`.

        The curve and daily facts are much larger than the media dimension, and a sort-merge join would sort and
        spill them. Their views hint a shuffle hash join instead, with the dimension as the build side.
        """
        from_clause = quote_identifier(database, _GOLD_NAMES[self.dataset])
        if self.dataset != INVENTORY:
            from_clause += f" LEFT JOIN {quote_identifier(database, _GOLD_NAMES[METADATA])} USING ({', '.join(join_keys)})"
        fact_table = _GOLD_NAMES[self.dataset]
        overrides = {
            **_TIMESTAMP_EXPRESSIONS,
            **{name: name for name in DESCRIPTION_COLUMNS},
        }
        columns = ", ".join(
            f"{overrides.get(name, f'{fact_table}.{name}')} AS {name}"
            for name in self.columns
        )
        hint = (
            f"/*+ SHUFFLE_HASH({_GOLD_NAMES[METADATA]}) */ "
            if self.dataset in (CURVE, DAILY)
            else ""
        )
        return f"CREATE OR REPLACE VIEW {quote_identifier(database, self.view)} AS SELECT {hint}{columns} FROM {from_clause}"


MAIN_MART = Mart(
    "main_mart",
    STATS,
    (
        "media_id",
        *DESCRIPTION_COLUMNS,
        *STATS_MEASURES,
        "load_date",
        "engagement_date",
        "surrogate_key",
        "load_timestamp",
    ),
    descending=("load_date",),
    then_ascending=("media_id",),
)
CURVE_MART = Mart(
    "curve_mart",
    CURVE,
    ("media_id", "media_title", "load_date", "second_index", *CURVE_MEASURES),
    then_ascending=("media_id", "second_index"),
)
DAILY_MART = Mart(
    "daily_mart",
    DAILY,
    ("media_id", "media_title", "load_date", "stat_date", *DAILY_MEASURES),
    descending=("stat_date",),
    then_ascending=("media_id",),
)
# Break ties by key so that the many media without a parseable timestamp don't skew the sort's range partitions.
INVENTORY_MART = Mart(
    "inventory_mart",
    INVENTORY,
    (
        "media_id",
        *DESCRIPTION_COLUMNS,
        "archived",
        "folder_name",
        "section",
        "created_at",
        "updated_at",
        "load_date",
    ),
    descending=("updated_at", "load_date"),
    then_ascending=("media_id",),
)
MARTS = (MAIN_MART, CURVE_MART, DAILY_MART, INVENTORY_MART)


def with_description(facts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join the description columns by media and load date. Unmatched facts get nulls; the row count is unchanged.

    The dimension grows with media and dates, so it is not broadcast. Deduplication leaves both sides
    partitioned by the join key, so the join needs no additional shuffle.
    """
    return facts.join(
        build_gold_view(METADATA, metadata).select(*SNAPSHOT_KEY, *DESCRIPTION_COLUMNS),
        [*SNAPSHOT_KEY],
        "left",
    )


def with_parsed_timestamps(inventory: DataFrame) -> DataFrame:
    """Parse the inventory's `created_at` and `updated_at` strings to timestamps."""
    return inventory.withColumns(
        {name: expr(expression) for name, expression in _TIMESTAMP_EXPRESSIONS.items()}
    )


def build_main_mart(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the unsorted main mart: engagement snapshots with descriptions. `load_timestamp` is the run's start time."""
    facts = build_gold_rows(STATS, get_daily_snapshots(stats), keep=["ingested_at_utc"])
    timestamped = facts.withColumn(
        "load_timestamp", col("ingested_at_utc").cast("timestamp")
    ).drop("ingested_at_utc")
    return with_description(timestamped, metadata)


def build_sorted_curve_mart(curves: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the curve mart, sorted by media and second.

    Curves are joined to their titles and range-partitioned by media before they are exploded. The per-second rows
    are then sorted within partitions and never shuffled.
    """
    enriched = with_description(get_daily_snapshots(curves), metadata)
    seconds = explode_curve_seconds(
        enriched.repartitionByRange("media_id").sortWithinPartitions("media_id")
    )
    return seconds.select(*CURVE_MART.columns).sortWithinPartitions(*CURVE_MART.order())


def build_daily_mart(daily: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the unsorted daily mart, with one row per media, load date and `stat_date`."""
    return with_description(build_gold_view(DAILY, daily), metadata)


def publish_catalog(
    lake: Lake,
    database: str,
    names: Iterable[str] = tuple(CATALOG_NAMES),
    replace: bool = True,
) -> None:
    """Register the named lake tables in `database`. By default, register all seven and replace existing entries."""
    tables = {
        name: layer_tables(lake, dataset)[layer]
        for name, (layer, dataset) in CATALOG_NAMES.items()
    }
    register_tables(lake, database, {name: tables[name] for name in names}, replace)


def count_catalog_rows(lake: Lake, database: str) -> DataFrame:
    """Return the `row_count` of each registered `table_name`, queried through the catalog."""
    return count_rows(
        {
            name: lake.spark.table(quote_identifier(database, name))
            for name in CATALOG_NAMES
        },
        "table_name",
    )


def define_marts(lake: Lake, database: str) -> dict[Mart, DataFrame]:
    """Define the marts as views over the gold tables registered in `database`, and return the views."""
    spark = lake.spark
    dimension_schema = layer_tables(lake, METADATA)["gold"].schema()
    join_keys = [
        name for name in ("account_id", *SNAPSHOT_KEY) if name in dimension_schema.names
    ]
    for mart in MARTS:
        spark.sql(mart.view_sql(database, join_keys))
    return {mart: spark.table(quote_identifier(database, mart.view)) for mart in MARTS}


def publish_marts(lake: Lake, database: str) -> dict[Mart, DataFrame]:
    """Register any gold tables missing from the catalog, then create and return the mart views."""
    publish_catalog(lake, database, _GOLD_NAMES.values(), replace=False)
    return define_marts(lake, database)


def compute_mart_coverage(lake: Lake, database: str) -> DataFrame:
    """Compute the current row count, non-null title count and latest load date of each `mart` view."""
    return union_all(
        lake.spark.table(quote_identifier(database, mart.view)).agg(
            lit(mart.view.removesuffix("_mart")).alias("mart"),
            count("*").alias("row_count"),
            count("media_title").alias("titled_rows"),
            F.max("load_date").alias("newest_load_date"),
        )
        for mart in MARTS
    )
