"""Tests for the generic DataFrame operators against plain Python reference results."""

from random import Random

import pytest
from pyspark.sql.functions import collect_list, desc, sort_array, spark_partition_id

from playlake.operators import partitioning
from playlake.operators.components import connected_components
from playlake.operators.dedupe import get_earliest_records, latest, top_n_per_key
from playlake.operators.joins import join_as_of, lookup, union_all
from playlake.operators.ordering import (
    get_latest_dates,
    top_n_rows,
    with_global_row_number,
    with_previous_row,
)
from tests.builders import collect_rows, collect_sorted_rows, values


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_deduplication_keeps_one_whole_row_per_key(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        (None, 1, "x"),
        (None, 3, "y"),
    ]
    df = values(spark, "key string, time int, value string", rows)
    assert collect_sorted_rows(latest(df, ["key"], ["time"])) == [
        (None, 3, "y"),
        ("a", 2, None),
    ]
    assert collect_sorted_rows(get_earliest_records(df, ["key"], ["time"])) == [
        (None, 1, "x"),
        ("a", 1, "old"),
    ]


def test_top_n_ranks_rows_per_key_or_globally(spark):
    df = values(spark, "key string, size int", [("a", 1), ("a", 5), ("a", 3), ("b", 4)])
    assert collect_sorted_rows(top_n_per_key(df, ["key"], [desc("size")], 2)) == [
        ("a", 3, 2),
        ("a", 5, 1),
        ("b", 4, 1),
    ]
    assert collect_sorted_rows(top_n_rows(df, [desc("size")], 2, "rank")) == [
        ("a", 5, 1),
        ("b", 4, 2),
    ]
    assert get_latest_dates(df, 5, "key") == ["b", "a"]


def test_lookup_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    df = values(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = values(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"])) == [
        (None, 2),
        ("", None),
        ("a", 1),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"], "left_anti")) == [("",)]


def test_as_of_join_uses_latest_effective_version_including_nulls(spark):
    df = values(
        spark, "key string, day int", [("a", 1), ("a", 2), ("a", 4), ("a", 6), ("b", 9)]
    )
    versions_df = values(
        spark,
        "key string, day int, title string",
        [("a", 2, "first"), ("a", 5, None), ("c", 1, "x")],
    )
    expected = [
        ("a", 1, None),
        ("a", 2, "first"),
        ("a", 4, "first"),
        ("a", 6, None),
        ("b", 9, None),
    ]
    assert collect_sorted_rows(join_as_of(df, versions_df, "key", "day")) == expected


def test_union_matches_columns_by_name(spark):
    dfs = [
        values(spark, "a int, b int", [(1, 2)]),
        values(spark, "c int, a int", [(3, 4)]),
    ]
    assert collect_sorted_rows(union_all(dfs)) == [(1, 2, None), (4, None, 3)]


@pytest.mark.parametrize("count", [0, 3, 1000])
def test_global_row_numbers_are_consecutive_across_partitions(
    spark, many_partitions, count
):
    numbers = Random(count).sample(range(10_000), count)
    ranked_df = with_global_row_number(
        values(spark, "number int", zip(numbers)), [desc("number")], "place", start=1
    )
    assert collect_rows(ranked_df, "place", "number") == list(
        enumerate(sorted(numbers, reverse=True), start=1)
    )


@pytest.mark.parametrize("block_rows", [1, 7])
def test_previous_row_is_found_across_block_boundaries(
    spark, many_partitions, block_rows
):
    df = values(spark, "number int", zip(Random(0).sample(range(50), 50)))
    lagged_df = with_previous_row(df, ["number"], block_rows=block_rows)
    assert collect_sorted_rows(lagged_df, "number", "previous.number") == [
        (0, None),
        *((n, n - 1) for n in range(1, 50)),
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = Random(2).sample(range(1000), 150)
    chain = nodes[:100]
    star = nodes[100:146]
    cycle = nodes[146:149]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    components_df = connected_components(
        values(spark, "left int, right int", [*edges, *edges[:9], (nodes[-1],) * 2])
    )
    components = collect_sorted_rows(
        components_df.groupBy("component").agg(sort_array(collect_list("node")))
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, [chain, star, cycle, nodes[-1:]])
    )
    assert all(component_id in members for component_id, members in components)


def test_task_count_scales_with_table_size(spark, tmp_path):
    def count_nonempty_partitions(df) -> int:
        return df.select(spark_partition_id()).distinct().count()

    spark.range(5000, numPartitions=1).write.parquet(str(tmp_path / "table"))
    source_df = spark.read.parquet(str(tmp_path / "table"))
    parallelism = spark.sparkContext.defaultParallelism
    scan_bytes = partitioning.estimate_scan_bytes(source_df)
    partitioned_df = partitioning.range_partition_and_sort(
        source_df, ["id"], growth=20 * partitioning.ROW_GROUP_BYTES // scan_bytes + 1
    )
    assert count_nonempty_partitions(partitioned_df) == min(
        20, partitioning.MAX_TASK_WAVES * parallelism
    )
    assert (
        partitioning.estimate_task_count(spark, 10**15, 1)
        == partitioning.MAX_TASK_WAVES * parallelism
    )
    assert collect_rows(partitioned_df) == list(zip(range(5000)))
