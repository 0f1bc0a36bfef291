"""Deterministic shuffling into shards, using a Feistel permutation of the global row numbers with cycle walking.

Only built-in functions are used. The permutation follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains".
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from playlake.llm.columns import get_unique_column_name
from playlake.operators.ordering import with_global_row_number

FEISTEL_ROUNDS = 6


def assign_shards(
    df: DataFrame, num_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and `slot`, its consecutive 0-based index in the shard. Shard sizes differ by at most one.

    Rows are numbered by `order`, nulls first, and the permuted numbers are assigned to shards round-robin. The result
    therefore depends only on `order` and `seed`, not on files or partitions. Rows that tie on `order`, such as
    duplicates, get distinct positions in an unspecified order; add more columns to break ties. Other columns of any
    type pass through unchanged, but existing `shard` and `slot` columns are overwritten. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    partition_col = get_unique_column_name(df, "origin")
    index_col = get_unique_column_name(df, "number")
    # Break ties by input partition id so that a hot key can spread across many range partitions.
    numbered = with_global_row_number(
        df.withColumn(partition_col, spark_partition_id()),
        [*order, partition_col],
        index_col,
    )
    permuted = numbered.withColumn(
        index_col, permute_index(col(index_col), numbered.count(), seed)
    )
    shard_columns = {
        "shard": (col(index_col) % num_shards).cast("int"),
        "slot": expr(f"{index_col} div {num_shards}"),
    }
    return permuted.withColumns(shard_columns).drop(partition_col, index_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new `path`, as `shard=N` partitions whose file names sort in slot order.

    Rows are range-partitioned by shard and slot, so no shard has to be written by a single task.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute_index(index: Column, domain_size: int, seed: int) -> Column:
    """Map `index` through a pseudo-random permutation of 0 to `domain_size - 1`.

    The Feistel network permutes the smallest near-square grid with at least `domain_size` cells. An out-of-range result
    is permuted again until it is in range (cycle walking). This takes at most one step per surplus cell, and the number
    of surplus cells is less than the grid width.
    """
    width = isqrt(max(domain_size - 1, 0)) + 1
    height = max(-(-domain_size // width), 1)

    def encrypt(value: Column) -> Column:
        halves = [
            (call_function("div", value, lit(width)), height),
            (value % width, width),
        ]
        for round_index in range(FEISTEL_ROUNDS):
            (left_value, modulus), right_half = halves
            shift = pmod(
                xxhash64(lit(seed).cast("bigint"), lit(round_index), right_half[0]),
                lit(modulus),
            )
            halves = [right_half, ((left_value + shift) % modulus, modulus)]
        return halves[0][0] * width + halves[1][0]

    def cycle_walk(value: Column, _step: Column) -> Column:
        return when(value < domain_size, value).otherwise(encrypt(value))

    permuted = encrypt(index.cast("bigint"))
    steps = array_repeat(lit(0), width * height - domain_size)
    return when(permuted < domain_size, permuted).otherwise(
        aggregate(steps, permuted, cycle_walk)
    )
