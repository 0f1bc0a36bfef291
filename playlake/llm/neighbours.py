"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

Candidates are projected onto a sphere by adding a dimension and queries are normalized onto it, so the nearest
neighbour has the highest score. Pivots partition both sides into Voronoi cells. Per-cell statistics bound the distance
from a cell's queries to their neighbours, and a candidate is replicated only to the cell groups whose bound it meets.
Each group is split into blocks of bounded size, which tasks score by matrix multiplication.

Pruning never changes the result. It has little effect on unclustered data, where every query block scans all rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from playlake.llm.columns import apply_in_slices, with_struct_fields
from playlake.llm.ragged import flatten_values, batch_by_size
from playlake.llm.staging import materialize
from playlake.operators.dedupe import top_n_per_key
from playlake.operators.partitioning import get_cluster_parallelism

# Cell statistics and bounds are collected and routes are broadcast; each has at most MAX_PIVOTS squared rows.
MAX_PIVOTS = 1024

# Approximate number of rows per side (queries and candidates) that a task holds in memory.
BLOCK_ROWS = 16_384

_SAMPLES_PER_PIVOT = 8
_MIN_BLOCK_ROWS = 512
_SCORES_PER_BATCH = 2**21
_MAX_SQUARED_NORM = 2.0**62

# Distance tolerance relative to the sphere's radius, well above floating-point rounding error.
_EPSILON = 1e-6

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize_vectors(
    df: DataFrame,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x quantized to floor(scale * x) as a long.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm so large that a score could
    overflow a long. Deduplicates by id, keeping the vector that sorts first. Other columns are ignored.
    """
    scaled = transform(vector_col, lambda component: component.cast("double") * scale)
    scaled_df = df.select(
        col(id_col).cast("bigint").alias("vec_id"), scaled.alias("vector")
    )
    valid_df = scaled_df.filter(
        isnotnull("vec_id") & (_squared_norm("vector") < _MAX_SQUARED_NORM)
    )
    quantized_df = valid_df.withColumn(
        "vector", transform("vector", lambda component: floor(component))
    )
    return top_n_per_key(quantized_df, ["vec_id"], ["vector"], 1).drop("rank")


def find_top_k_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize_vectors`. Self-matches by id are excluded and ties go to
    the smaller id. If there are fewer than `k` candidates, all are returned. Shorter vectors, including empty ones,
    are zero-padded. The result is empty if either input is empty.
    """
    spark = queries.sparkSession
    tagged_dfs = queries.withColumn("is_query", lit(True)), candidates.withColumn(
        "is_query", lit(False)
    )
    points = materialize(tagged_dfs[0].unionByName(tagged_dfs[1]), "vectors")
    diagram = _choose_pivots(points)
    if diagram is None:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    cell_assignment = apply_in_slices(
        diagram.locate,
        "cell int, distance double",
        col("vector"),
        col("is_query"),
        limit=2**18,
    )
    cells = materialize(with_struct_fields(points, cell_assignment), "cells")

    def score_block(block: pa.Table) -> pa.Table:
        return pa.concat_tables(_top_k_in_block(block, diagram.dimensions, k))

    blocks = replicated(cells, diagram, k, block_rows).groupBy(
        "group", "query_part", "candidate_part"
    )
    ranked_df = top_n_per_key(
        blocks.applyInArrow(score_block, _SCORES_SCHEMA),
        ["query_id"],
        [desc("score"), "vec_id"],
        k,
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class VoronoiDiagram:
    """Voronoi pivots on the unit sphere, onto which vectors with a norm of up to `radius` are projected."""

    dimensions: int
    radius: float
    pivots: np.ndarray

    def locate(self, vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        """Return each vector's `cell` and its `distance` from that cell's pivot."""
        points = _project_to_sphere(
            _to_matrix(vectors, self.dimensions),
            is_query.to_numpy(zero_copy_only=False),
            self.radius,
        )
        distances = _pairwise_distances(points, self.pivots)
        columns = [
            pa.array(distances.argmin(axis=1), pa.int32()),
            pa.array(distances.min(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, ["cell", "distance"])


def replicated(
    cells: DataFrame, diagram: VoronoiDiagram, k: int, block_rows: int
) -> DataFrame:
    """Replicate each vector in `cells` to every block (`group`, `query_part`, `candidate_part`) that needs it.

    Rows are hash-partitioned by id, so even a heavily skewed cell is spread evenly.
    """
    spark = cells.sparkSession
    pivot_distances = _pairwise_distances(diagram.pivots, diagram.pivots)
    stats = _compute_cell_stats(cells, len(pivot_distances), k)
    bounds = _compute_pruning_bounds(stats, pivot_distances, k)
    groups = _group_cells(stats.queries, pivot_distances, block_rows)
    routes = []
    for group, query_cells in enumerate(groups):
        lower_bounds = bounds[query_cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (stats.candidates > 0) & (stats.candidate_radius >= lower_bounds)
        )
        num_candidates = int(stats.candidates[candidate_cells].sum())
        min_partitions = min(
            get_cluster_parallelism(spark) // len(groups),
            num_candidates // _MIN_BLOCK_ROWS,
        )
        partition_counts = -(-int(stats.queries[query_cells].sum()) // block_rows), max(
            -(-num_candidates // block_rows), min_partitions
        )
        routes += [
            (True, cell, 0.0, group, *partition_counts) for cell in query_cells.tolist()
        ]
        routes += [
            (False, cell, float(lower_bounds[cell]), group, *partition_counts)
            for cell in candidate_cells.tolist()
        ]

    routes_schema = "is_query boolean, cell int, least double, group int, query_parts int, candidate_parts int"
    routed_df = cells.join(
        broadcast(spark.createDataFrame(routes, routes_schema)), ["is_query", "cell"]
    )

    def explode_partition_ids(is_own_side: Column, count_col: str) -> Column:
        hash_partition = array(pmod(F.hash("vec_id"), col(count_col)))
        return explode(
            when(is_own_side, hash_partition).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    return (
        routed_df.filter("distance >= least")
        .withColumn("query_part", explode_partition_ids(col("is_query"), "query_parts"))
        .withColumn(
            "candidate_part", explode_partition_ids(~col("is_query"), "candidate_parts")
        )
        .select("group", "query_part", "candidate_part", "is_query", "vec_id", "vector")
    )


@dataclass(frozen=True)
class _CellStats:
    """Per-cell vector count and maximum pivot distance for each side, plus the smallest candidate distances."""

    queries: np.ndarray
    query_radius: np.ndarray
    candidates: np.ndarray
    candidate_radius: np.ndarray
    closest: np.ndarray


def _choose_pivots(points: DataFrame) -> VoronoiDiagram | None:
    """Pick up to sqrt(n) of the n candidates as pivots, farthest-first to keep cells small. Return None if n is 0."""
    is_candidate = ~col("is_query")
    num_candidates, dimensions, max_squared_norm = points.agg(
        count_if(is_candidate),
        F.max(size("vector")),
        F.max(when(is_candidate, _squared_norm("vector"))),
    ).first()
    if not num_candidates:
        return None
    num_pivots = min(isqrt(num_candidates), MAX_PIVOTS)
    radius = max(max_squared_norm**0.5, 1.0)
    sample_table = (
        points.filter(is_candidate)
        .orderBy(xxhash64("vec_id"))
        .limit(num_pivots * _SAMPLES_PER_PIVOT)
        .toArrow()
    )
    sample = _project_to_sphere(
        _to_matrix(sample_table["vector"].combine_chunks(), dimensions),
        np.zeros(len(sample_table), bool),
        radius,
    )
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < num_pivots and min_distances.max() > _EPSILON:
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pairwise_distances(sample, sample[pivot_indices[-1:]])[:, 0]
        )
    return VoronoiDiagram(dimensions, radius, sample[pivot_indices])


def _compute_cell_stats(cells: DataFrame, num_pivots: int, k: int) -> _CellStats:
    counts = np.zeros((2, num_pivots), np.int64)
    radii = np.zeros((2, num_pivots))
    stats_df = cells.groupBy(col("is_query").cast("int"), "cell").agg(
        F.count("*"), F.max("distance")
    )
    for side, cell, count, radius in stats_df.collect():
        counts[side, cell], radii[side, cell] = count, radius
    closest = np.full((num_pivots, k + 1), np.inf)
    distances_df = cells.filter("NOT is_query").select("cell", "distance")
    for cell, distance, rank in top_n_per_key(
        distances_df, ["cell"], ["distance"], k + 1
    ).collect():
        closest[cell, rank - 1] = distance
    return _CellStats(counts[1], radii[1], counts[0], radii[0], closest)


def _compute_pruning_bounds(
    stats: _CellStats, pivot_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the minimum distance from its pivot at which a candidate in cell j can match a query in cell i.

    By the triangle inequality, every query in cell i has k + 1 candidates (possibly including itself) within
    `search_radius`.
    """
    kth_distances = [
        np.partition((distances[:, None] + stats.closest).ravel(), k)[k]
        for distances in pivot_distances
    ]
    search_radius = stats.query_radius + kth_distances
    return pivot_distances - (stats.query_radius + search_radius + _EPSILON)[:, None]


def _group_cells(
    query_counts: np.ndarray, pivot_distances: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Group neighbouring cells, with at most `block_rows` queries per group. A larger cell forms its own group."""
    groups = []
    remaining = np.flatnonzero(query_counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        batch = next(batch_by_size(query_counts[remaining], block_rows))
        groups.append(remaining[batch])
        remaining = remaining[batch.stop :]
    return groups


def _top_k_in_block(block: pa.Table, dimensions: int, k: int) -> Iterator[pa.Table]:
    """Select each query's top `k` + 1 candidates in the block and yield those that are not self-matches."""
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    is_query = block["is_query"].to_numpy()
    vectors = _to_matrix(block["vector"].combine_chunks(), dimensions)
    # Doubles multiply much faster, and are exact as long as every sum stays below 2^53.
    if int(np.abs(vectors).max(initial=0)) ** 2 * dimensions < 2**53:
        vectors = vectors.astype(np.float64)
    query_ids = ids[is_query]
    queries = vectors[is_query]
    ids = ids[~is_query]
    candidates = vectors[~is_query]
    to_table = partial(pa.table, names=["query_id", "vec_id", "score"])
    yield to_table([ids[:0]] * 3)
    if not len(ids):
        return
    top_n = min(k + 1, len(ids))
    for batch in batch_by_size(np.full(len(queries), len(ids)), _SCORES_PER_BATCH):
        scores = queries[batch] @ candidates.T
        cutoff = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
        is_above_cutoff = scores > cutoff
        is_tied = scores == cutoff
        remaining_slots = top_n - is_above_cutoff.sum(axis=1, keepdims=True)
        is_selected = is_above_cutoff | is_tied & (
            is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots
        )
        rows, columns = np.nonzero(is_selected & (query_ids[batch, None] != ids))
        yield to_table(
            [
                query_ids[batch][rows],
                ids[columns],
                scores[rows, columns].astype(np.int64),
            ]
        )


def _squared_norm(vector_col: str) -> Column:
    return aggregate(
        vector_col,
        lit(0.0),
        lambda acc, component: acc + component.cast("double") * component,
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values, offsets = flatten_values(vectors)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def _project_to_sphere(
    vectors: np.ndarray, is_query: np.ndarray, radius: float
) -> np.ndarray:
    """Project vectors onto the unit sphere.

    Queries are normalized, which preserves their ranking of candidates. Candidates are all divided by `radius` and
    given an extra coordinate that brings them to unit norm.
    """
    norms = np.linalg.norm(vectors, axis=1)
    extra_coordinate = np.where(
        is_query, 0, np.sqrt(np.maximum(1 - (norms / radius) ** 2, 0))
    )
    return np.column_stack(
        [
            vectors / np.where(is_query, np.maximum(norms, 1), radius)[:, None],
            extra_coordinate,
        ]
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
