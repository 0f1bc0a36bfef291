"""Global ordering operators that avoid moving all rows into a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
)

from playlake.session import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start`, sorted by `order_by`. Output partitions follow the same order.

    Rows are range-partitioned, sorted and materialized so that retried tasks see the same partitions. A row's number
    is its index within its partition plus the partition's offset. Only per-partition counts reach the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    partition_offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return sorted_df.withColumn(
        name, partition_offset + col(name).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_previous_row(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "previous",
    block_rows: int = 16_384,
) -> DataFrame:
    """Add the previous row in the global `order_by` order as a struct column, which is null for the first row.

    The window is partitioned into blocks of `block_rows` consecutive rows, regardless of key. Each block's last row
    is copied into the next block so that `lag` works across block boundaries.
    """
    block_id = expr(f"_position div {block_rows}")
    target_blocks = sequence(block_id, expr(f"(_position + 1) div {block_rows}"))
    previous_row = lag(struct(*df.columns)).over(
        Window.partitionBy("_block").orderBy("_position")
    )
    return (
        with_global_row_number(df, order_by, "_position")
        .withColumn("_block", explode(target_blocks))
        .withColumn(name, previous_row)
        .filter(col("_block") == block_id)
        .drop("_position", "_block")
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, ranked from 1. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def get_latest_dates(df: DataFrame, n: int, date_col: str = "load_date") -> list:
    """Return the `n` latest distinct values of `date_col`, newest first."""
    return [
        row[0] for row in df.select(date_col).distinct().orderBy(desc(date_col)).take(n)
    ]


def explode_rolling_window(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Replicate each row for its own date and the following `days` dates, with the offset in `days_ago`.

    Grouping the result by date gives rolling totals without a window over the full date range.
    """
    exploded = df.withColumn("days_ago", explode(sequence(lit(0), lit(days))))
    return exploded.withColumn(date_col, date_add(date_col, "days_ago"))
