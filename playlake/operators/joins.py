"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, last, lit, struct

# Keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_KEYS = 500_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `df`, whose keys may be skewed or null, to `lookup_df`, which has one row per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise splits skewed
    partitions across tasks. Skew handling requires both sides to come directly from a shuffle, which is not true
    of a plain join to an aggregate on the same keys. The null-safe condition gives each side its own shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to the narrow `keys_df` if its measured `row_count` is at most `MAX_BROADCAST_KEYS`.

    AQE would also choose a broadcast, but only after it has started shuffling the large side of the join.
    """
    return broadcast(keys_df) if row_count <= MAX_BROADCAST_KEYS else keys_df


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row to its key's latest version on or before its date. Unmatched rows get null version columns.

    Both sides must have at most one row per key and date, so the date range bounds each window partition.
    A single forward-fill pass avoids joining each row to all earlier versions.
    """
    value_cols = [name for name in versions.columns if name not in (key, date_col)]
    timeline = union_all(
        [
            df.withColumn("_wanted", lit(True)),
            versions.select(
                key,
                date_col,
                struct(*value_cols).alias("_version"),
                lit(False).alias("_wanted"),
            ),
        ]
    )
    w = (
        Window.partitionBy(key)
        .orderBy(date_col, "_wanted")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn("_version", last("_version", ignorenulls=True).over(w))
    return filled.filter("_wanted").select(*df.columns, "_version.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
