"""Sorted CSV exports of the marts, with a leading row index column."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, expr

from playlake.functions.dates import iso_timestamp_sql
from playlake.operators.ordering import with_global_row_number
from playlake.plans.serving.dashboard import Selection, get_filtered_marts
from playlake.plans.serving.marts import DAILY_MART, INVENTORY_MART, MAIN_MART
from playlake.plans.warehouse.loads import layer_tables
from playlake.schemas import INVENTORY
from playlake.session import run_concurrently
from playlake.sources.csv_files import read_csv, write_csv
from playlake.sources.lake import Lake


def export_main_mart(main: DataFrame, folder: str) -> DataFrame:
    """Export the main mart to a new `folder`, latest load date first, and read it back."""
    return _export_csv(
        main.select(*MAIN_MART.columns), MAIN_MART.columns, MAIN_MART.order(), folder
    )


def export_daily_mart(daily: DataFrame, folder: str) -> DataFrame:
    """Export the daily mart to a new `folder`, latest `stat_date` first, and read it back."""
    order_by = [*DAILY_MART.order(), desc("load_date")]
    return _export_csv(
        daily.select(*DAILY_MART.columns), DAILY_MART.columns, order_by, folder
    )


def export_inventory(inventory: DataFrame, folder: str) -> DataFrame:
    """Export the inventory to a new `folder`, most recently updated first, and read it back.

    Timestamps are written as the original source strings, but sorted by their parsed values.
    """
    df = inventory.select(
        *INVENTORY_MART.columns, expr(iso_timestamp_sql("updated_at")).alias("instant")
    )
    return _export_csv(
        df,
        INVENTORY_MART.columns,
        [desc_nulls_last("instant"), *INVENTORY_MART.order()[1:]],
        folder,
    )


def export_tables(
    lake: Lake, database: str, folder: str, selection: Selection
) -> dict[str, DataFrame]:
    """Export the three dashboard tables to `<folder>/<mart>` and read them back, keyed by mart name."""
    # The inventory is never filtered. Read it from gold, since the mart view loses the source timestamp strings.
    mart_dfs = get_filtered_marts(lake, database, selection) | {
        INVENTORY_MART: layer_tables(lake, INVENTORY)["gold"].read()
    }
    exporters = {
        MAIN_MART: export_main_mart,
        DAILY_MART: export_daily_mart,
        INVENTORY_MART: export_inventory,
    }
    jobs = {
        mart.view: partial(export, mart_dfs[mart], f"{folder}/{mart.view}")
        for mart, export in exporters.items()
    }
    return dict(zip(jobs, run_concurrently(lake.spark, *jobs.values()), strict=True))


def _export_csv(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[Column], folder: str
) -> DataFrame:
    indexed = with_global_row_number(df, order_by, "row_index").select(
        "row_index", *columns
    )
    write_csv(indexed, folder)
    return read_csv(df.sparkSession, folder, indexed.schema)
