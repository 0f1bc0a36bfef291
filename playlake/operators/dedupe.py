"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from playlake.schemas import SNAPSHOT_KEY


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    Spark plans a filtered `row_number` as a group limit before the shuffle, so each task emits at most `n` rows
    per key regardless of skew. Unlike an aggregate over a struct, this still allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Null is treated as a single key value."""
    return top_n_per_key(df, keys, [desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key."""
    return top_n_per_key(
        df, keys, [asc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")


def get_daily_snapshots(documents: DataFrame) -> DataFrame:
    """Return each media's document from the last run of each load date."""
    return latest(documents, SNAPSHOT_KEY, ["ingested_at_utc"])


def get_latest_snapshots(documents: DataFrame) -> DataFrame:
    """Return each media's latest document across all load dates."""
    return latest(documents, ["media_id"], ["load_date", "ingested_at_utc"])
