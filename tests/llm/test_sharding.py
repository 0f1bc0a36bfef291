"""Tests for shard assignment using a Feistel permutation."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from playlake.llm import queries
from playlake.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import make_documents_df, with_conflicting_columns


def assert_contiguous_and_balanced(rows, num_shards):
    positions = sorted(row.slot * num_shards + row.shard for row in rows)
    assert positions == list(range(len(rows))) and all(
        0 <= row.shard < num_shards for row in rows
    )


@pytest.mark.parametrize("count", [1, 2, 3, 5, 17, 100, 1025])
def test_permute_index_is_a_bijection(spark, count):
    rows = spark.range(count).select(permute_index(col("id"), count, seed=7)).collect()
    assert sorted(index for (index,) in rows) == list(range(count))


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(0, 6000, 3).toDF("doc_id")
    baseline = sorted(assign_shards(docs, 7).collect())
    assert baseline == sorted(assign_shards(docs.repartition(5), 7).collect())
    assert baseline != sorted(assign_shards(docs, 7, seed=1).collect())
    assert_contiguous_and_balanced(baseline, 7)
    slots = [row.slot for row in baseline]
    assert abs(np.corrcoef(slots, range(len(slots)))[0, 1]) < 0.1
    assert abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.1


def test_null_and_duplicate_ids_get_unique_positions(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["x", "x", None, "y", ""], [1, 1, None, None, 2]),
        "shard",
        "number",
        "origin",
    )
    rows = assign_shards(docs, 3).collect()
    assert_contiguous_and_balanced(rows, 3)
    assert Counter(row.doc_id for row in rows) == {1: 2, None: 2, 2: 1} and {
        row.number for row in rows
    } == {"clutter"}


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 4), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))


def test_sample_is_sharded_without_python_udfs(spark, medium_data):
    result_df = queries.shuffled_shards(spark, medium_data)
    assert_contiguous_and_balanced(result_df.collect(), 40)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
