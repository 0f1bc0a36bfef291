"""Tests for the Voronoi-partitioned k-NN join against brute-force search."""

import numpy as np
import pytest

from playlake.llm import neighbours, queries
from playlake.llm.neighbours import quantize_vectors, find_top_k_neighbours
from playlake.specs import build_spec_sql
from tests.comparison import assert_same_result, run_sql
from tests.llm.corpus import with_conflicting_columns


def search(spark, vectors, query_stride, **options):
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, vector array<bigint>"
    )
    return sorted(
        find_top_k_neighbours(
            vectors_df.filter(f"vec_id % {query_stride} = 0"), vectors_df, **options
        ).collect()
    )


def brute_force_neighbours(vectors, query_stride, k=10):
    results = []
    for query_id in range(0, len(vectors), query_stride):
        scores = [
            sum(a * b for a, b in zip(vectors[query_id], vector, strict=False))
            for vector in vectors
        ]
        top_k = sorted(
            (-score, neighbour_id)
            for neighbour_id, score in enumerate(scores)
            if neighbour_id != query_id
        )[:k]
        results += [
            (query_id, rank, neighbour_id, -neg_score)
            for rank, (neg_score, neighbour_id) in enumerate(top_k, 1)
        ]
    return results


def test_clustered_vector_search_is_exact_with_low_replication(spark, monkeypatch):
    rng = np.random.default_rng(1)
    replicated_dfs = []
    original_replicated = neighbours.replicated
    vectors = (
        (
            1000 * np.eye(12)[rng.integers(12, size=1200)]
            + rng.integers(-9, 9, (1200, 12))
        )
        .astype(int)
        .tolist()
    )
    monkeypatch.setattr(
        neighbours,
        "replicated",
        lambda *args: replicated_dfs.append(original_replicated(*args))
        or replicated_dfs[0],
    )
    assert search(spark, vectors, 3, block_rows=40) == brute_force_neighbours(
        vectors, 3
    )
    candidates_df = (
        replicated_dfs[0].filter("NOT is_query").select("group", "vec_id").distinct()
    )
    assert (
        candidates_df.count()
        < 0.4 * len(vectors) * candidates_df.select("group").distinct().count()
    )


def test_handles_ties_mixed_dimensions_and_skew(spark):
    rng = np.random.default_rng(2)
    vectors = [
        [2, 1, 0] if vec_id % 3 else rng.integers(-3, 4, rng.integers(5)).tolist()
        for vec_id in range(400)
    ]
    assert search(spark, vectors, 2, block_rows=50) == brute_force_neighbours(
        vectors, 2
    )


@pytest.mark.parametrize(
    "vectors",
    [[[1, 2]], [[], []], [[0, 0]] * 3, [[2**30 + 1, last] for last in (1, 0, 2)]],
)
def test_handles_single_empty_zero_and_large_magnitude_vectors(spark, vectors):
    assert search(spark, vectors, 1) == brute_force_neighbours(vectors, 1)


def test_invalid_vectors_are_excluded(spark):
    vectors = [
        (1, [0.5, -0.0001]),
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [float("nan")]),
    ]
    vectors += [(5, [float("-inf")]), (6, [1e30]), (None, [1.0])]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>"),
        "vector",
        "rank",
    )
    assert quantize_vectors(embeddings_df).collect() == [(1, [512, -1])]
    assert (
        find_top_k_neighbours(
            quantize_vectors(embeddings_df).limit(0), quantize_vectors(embeddings_df)
        ).collect()
        == []
    )


def test_sample_neighbours_match_spec_sql(spark, large_data):
    expected = run_sql(large_data, build_spec_sql(queries.nearest_vectors))
    assert_same_result(queries.nearest_vectors(spark, large_data).toArrow(), expected)
