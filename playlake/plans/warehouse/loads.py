"""Load parsed documents through the bronze, silver and gold layers.

Downstream layers are built from the stored upstream layers, so the input is read once. All share one run timestamp.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from playlake.functions.dates import get_run_timestamp
from playlake.functions.keys import surrogate_key
from playlake.operators.partitioning import has_hot_key, range_partition_and_sort
from playlake.plans.warehouse.entities import (
    GOLD,
    select_silver_documents,
    daily_records,
    build_gold_rows,
    build_silver_daily_rows,
    build_silver_rows,
    build_snapshot_rows,
    with_surrogate_key,
)
from playlake.schemas import CURVE, DAILY, INVENTORY, SNAPSHOT_KEY
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.tables import Days, Table

# The column in each layer that holds the timestamp of the run that wrote the row.
LAYER_TIMESTAMP_COLUMNS = {
    "bronze": "ingestion_timestamp",
    "silver": "processed_timestamp",
    "gold": "load_timestamp",
    "audit": "audit_timestamp",
}

# Approximate size multiplier when a curve's two arrays are exploded into one keyed row per second.
CURVE_EXPANSION_FACTOR = 25

# Takes (layer, table name, rows), writes the rows, and returns the input for the next layer.
LayerWriter = Callable[[str, str, DataFrame], DataFrame]


def layer_tables(lake: Lake, dataset: str) -> dict[str, Table]:
    """Return a dataset's tables keyed by layer, starting with bronze."""
    tables = {layer: lake.table(layer, dataset) for layer in ("bronze", "silver")}
    if dataset in GOLD:
        tables["gold"] = lake.table("gold", GOLD[dataset].name)
    return tables


def write_downstream_layers(
    dataset: str,
    documents: DataFrame,
    write_layer: LayerWriter,
    account_cols: Sequence[str] = (),
    lineage_cols: Sequence[str] = (),
    ranged: bool = False,
    gold_only: bool = False,
) -> DataFrame:
    """Write the selected documents to the layers downstream of bronze and return the final layer's rows.

    Silver also retains `lineage_cols` and does not deduplicate across documents that differ in them. Set `ranged` if
    the documents are already range-partitioned by date and media. Set `gold_only` if `write_layer` writes only gold,
    in which case the documents are read once and need not be materialized.
    """
    spark = documents.sparkSession

    def write_gold(silver_df: DataFrame) -> DataFrame:
        return (
            write_layer(
                "gold",
                GOLD[dataset].name,
                build_gold_rows(dataset, silver_df, account_cols),
            )
            if dataset in GOLD
            else silver_df
        )

    def write_silver_and_gold(silver_df: DataFrame) -> DataFrame:
        return write_gold(write_layer("silver", dataset, silver_df))

    if dataset == CURVE:
        # Per-second rows compress so well that reading them back would create a few oversized tasks. Explode both
        # layers from the same balanced range partitions instead, which also gives few files per date, sorted by media.
        sort_cols = ["load_date", *account_cols, "media_id"]
        curves_df = (
            documents.sortWithinPartitions(*sort_cols)
            if ranged
            else range_partition_and_sort(documents, sort_cols, CURVE_EXPANSION_FACTOR)
        )
        per_second_df = build_silver_rows(
            CURVE,
            curves_df if gold_only else materialize(curves_df),
            (*account_cols, *lineage_cols),
        )
        return run_concurrently(
            spark,
            partial(write_gold, per_second_df),
            partial(write_layer, "silver", CURVE, per_second_df),
        )[0]
    if dataset == DAILY:
        write_audit = partial(
            write_layer,
            "audit",
            "unreadable_dates",
            _count_invalid_dates(documents, account_cols),
        )
        return run_concurrently(
            spark,
            partial(
                write_silver_and_gold,
                build_silver_daily_rows(documents, (*account_cols, *lineage_cols)),
            ),
            write_audit,
        )[0]
    return write_silver_and_gold(
        build_silver_rows(dataset, documents, (*account_cols, *lineage_cols))
    )


def load_documents(
    lake: Lake, dataset: str, documents: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Load one dataset and return the final layer's rows for the affected load dates.

    Documents missing from bronze are inserted, including their duplicates. Downstream layers are rebuilt from bronze
    for the affected dates only, so a rerun adds no rows and a late-arriving document does not displace the other
    documents of its date.
    """
    stamp = get_run_timestamp(run_at)
    bronze_table = lake.table("bronze", dataset)
    if bronze_table.exists() and "path" in bronze_table.schema().names:
        raise ValueError(
            f"{bronze_table.path} is fed from raw files; parsed documents would displace the accounts' rows"
        )
    load_dates = bronze_table.days_of(documents) if bronze_table.exists() else None
    key_cols = [
        "account_id" if dataset == INVENTORY else "media_id",
        "load_date",
        "ingested_at_utc",
    ]
    bronze_table.insert_missing(
        documents.withColumn(LAYER_TIMESTAMP_COLUMNS["bronze"], stamp),
        key_cols,
        load_dates,
    )

    def write_layer(layer: str, name: str, rows: DataFrame) -> DataFrame:
        table = lake.table(layer, name)
        _overwrite_date_partitions(table, layer, dataset, rows, stamp, load_dates)
        return table.read(load_dates)

    bronze_df = bronze_table.read(load_dates)
    partitioned_df, ranged = (
        _repartition_by_date_range(dataset, bronze_df)
        if dataset == CURVE
        else (bronze_df, False)
    )
    return write_downstream_layers(
        dataset,
        select_silver_documents(dataset, partitioned_df),
        write_layer,
        ranged=ranged,
    )


def load_gold(
    lake: Lake, dataset: str, documents: DataFrame, run_at: datetime | None = None
) -> None:
    """Overwrite the dates of `documents` in the gold table only. Bronze is bypassed, so each date must be complete."""
    partitioned_df, ranged = _repartition_by_date_range(dataset, documents)

    def write_layer(layer: str, name: str, rows: DataFrame) -> DataFrame:
        if layer == "gold":
            table = lake.table(layer, name)
            load_dates = table.days_of(documents) if table.exists() else None
            _overwrite_date_partitions(
                table,
                layer,
                dataset,
                rows,
                get_run_timestamp(run_at),
                load_dates,
                ranged,
            )
        return rows

    write_downstream_layers(
        dataset,
        select_silver_documents(dataset, partitioned_df),
        write_layer,
        ranged=ranged,
        gold_only=True,
    )


def load_datasets(
    lake: Lake,
    documents: Mapping[str, DataFrame],
    run_at: datetime | None = None,
    gold_only: Collection[str] = (),
) -> None:
    """Load several datasets concurrently with one run timestamp. Datasets in `gold_only` skip bronze and silver."""
    run_at = run_at or datetime.now(UTC)
    loaders = {
        name: load_gold if name in gold_only else load_documents for name in documents
    }
    run_concurrently(
        lake.spark,
        *(
            partial(loader, lake, name, documents[name], run_at)
            for name, loader in loaders.items()
        ),
    )


def append_documents(
    lake: Lake, dataset: str, documents: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Load one dataset in append-only mode and return the rows added to the final layer.

    Rows are deduplicated only within this call, so every rerun adds its own snapshot and joins on the key fan out.
    """
    write_layer = partial(_append_to_layer, lake, get_run_timestamp(run_at))
    return write_downstream_layers(
        dataset,
        select_silver_documents(dataset, write_layer("bronze", dataset, documents)),
        write_layer,
    )


def append_run_snapshots(
    lake: Lake, aggregated_df: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Append the aggregated statistics, keeping every run of a day, and return the gold rows added.

    Only exact duplicates are dropped. The surrogate key is built from `hashed_id`, `name` and `load_date`, so it may
    not be unique.
    """
    write_layer = partial(_append_to_layer, lake, get_run_timestamp(run_at))
    silver_df = write_layer(
        "silver",
        "run_snapshots",
        write_layer("bronze", "run_snapshots", aggregated_df).distinct(),
    )
    gold_df = silver_df.select(
        *SNAPSHOT_KEY,
        "ingested_at_utc",
        "hashed_id",
        "name",
        "stats.plays",
        "stats.visitors",
        col("load_date").cast("date").alias("engagement_date"),
        surrogate_key("hashed_id", "name", "load_date").alias("surrogate_key"),
    )
    return write_layer("gold", "fact_run_snapshots", gold_df)


def reload_engagement(lake: Lake, snapshots_df: DataFrame, load_number: int) -> Table:
    """Overwrite the dates of `snapshots_df` in the reloadable engagement fact, tagging each row with `load_number`.

    Other date partitions are not touched, and an empty reload is a no-op.
    """
    table = lake.table("gold", "fact_engagement_reloads")
    facts_df = snapshots_df.select(
        *SNAPSHOT_KEY, "ingested_at_utc", "play_count", "visitors", "hours_watched"
    )
    keyed_df = facts_df.withColumns(
        {"load_number": lit(load_number), "surrogate_key": surrogate_key(*SNAPSHOT_KEY)}
    )
    table.overwrite(table.clustered(keyed_df))
    return table


def _repartition_by_date_range(
    dataset: str, documents: DataFrame
) -> tuple[DataFrame, bool]:
    """Range-partition the documents so that one shuffle serves both deduplication and the output file layout.

    Return the DataFrame and whether it was repartitioned. Input with a hot key is returned unchanged, so that each
    task can deduplicate locally before any shuffle.
    """
    snapshots_df = build_snapshot_rows(dataset, documents)
    range_cols = ["load_date", "media_id"]
    if has_hot_key(snapshots_df, SNAPSHOT_KEY):
        return documents, False
    return (
        range_partition_and_sort(snapshots_df, range_cols, CURVE_EXPANSION_FACTOR)
        if dataset == CURVE
        else snapshots_df.repartitionByRange(*range_cols)
    ), True


def _overwrite_date_partitions(
    table: Table,
    layer: str,
    dataset: str,
    rows: DataFrame,
    stamp: Column,
    load_dates: Days,
    ranged: bool = False,
) -> None:
    """Overwrite date partitions with few files each. Curve rows are already range-partitioned and never shuffled."""
    rows = rows if ranged or dataset == CURVE else table.clustered(rows, load_dates)
    rows = with_surrogate_key(dataset, rows) if layer == "gold" else rows
    table.overwrite(rows.withColumn(LAYER_TIMESTAMP_COLUMNS[layer], stamp), load_dates)


def _append_to_layer(
    lake: Lake, stamp: Column, layer: str, name: str, rows: DataFrame
) -> DataFrame:
    table = lake.table(layer, name)
    table.append(rows.withColumn(LAYER_TIMESTAMP_COLUMNS[layer], stamp))
    return table.read().filter(col(LAYER_TIMESTAMP_COLUMNS[layer]) == stamp)


def _count_invalid_dates(
    documents: DataFrame, account_cols: Sequence[str]
) -> DataFrame:
    return (
        daily_records(documents)
        .groupBy(*account_cols, "load_date")
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("stat_date")).alias("unreadable_count"),
        )
    )
