"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, SODA 2016).

For a radius r, each bit position gets a non-zero label of r + 1 bits. Every non-zero vector v of r + 1 bits defines a
mask: the positions whose label has an odd dot product with v. Any r labels are orthogonal to some v, so two
fingerprints that differ in r bits are equal under some mask, and there are no false negatives.

Only distinct fingerprints are bucketed, so exact duplicates add no work. An oversized bucket is split recursively by
covering its unmasked bits, which halves their number each time. Small buckets are compared within tasks, which emit a
spanning forest instead of all pairs.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from playlake.llm.columns import (
    apply_in_slices,
    get_unique_column_name,
    iter_slices,
    sanitize_text,
)
from playlake.llm.ragged import WINDOW, flatten_values
from playlake.llm.staging import materialize
from playlake.operators.components import connected_components
from playlake.operators.dedupe import top_n_per_key
from playlake.operators.joins import lookup, union_all

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3

# A bucket with more distinct fingerprints than this is split further instead of being compared in one task.
MAX_BUCKET_SIZE = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
_WORD_END_PATTERN = re.compile(rb"\s|\Z")


def compute_simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle is joined with spaces and hashed with XXH64
    (seed 42). A fingerprint bit is set if it is set in more than half of the hashes. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _fingerprint_bytes(content, shingle_words) for content in texts.to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return apply_in_slices(
        fingerprint_texts, "bigint", sanitize_text(text).cast("binary")
    )


def near_duplicate_groups(
    docs: DataFrame,
    radius: int = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `radius` bits. Texts are not truncated. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. `component_id` is null only
    if every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        col(doc_id).alias("key"),
        compute_simhash(text, shingle_words).alias("fingerprint"),
    )
    # Salt the final join with the input partition id so that large groups of duplicates do not cause skew.
    fingerprints = materialize(
        fingerprints.withColumn("salt", spark_partition_id()), "fingerprints"
    )
    labels = lookup(
        fingerprints.select("fingerprint", "salt").distinct(),
        _get_component_min_keys(fingerprints, radius),
        ["fingerprint"],
    )
    labelled = fingerprints.join(labels, ["fingerprint", "salt"])
    return labelled.select(
        col("key").alias("doc_id"),
        "fingerprint",
        col("least_key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest id (nulls last) from each group of `near_duplicate_groups`, unchanged.

    Ties on id are broken by the text's hash. If several rows have the same id and text, only one is kept.
    """
    key = struct(
        isnull(doc_id).alias("unnamed"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("hash"),
    )
    fingerprints = docs.select(
        key.alias("key"), compute_simhash(text, shingle_words).alias("fingerprint")
    )
    key_col = get_unique_column_name(docs, "key")
    rank_col = get_unique_column_name(docs, "place")
    representatives = _get_component_min_keys(
        materialize(fingerprints, "fingerprints"), radius
    ).filter("own_key = least_key")
    # Cast to the exact type of the stored keys so that the join reuses the deduplication shuffle.
    keyed = docs.withColumn(
        key_col, key.cast(representatives.schema["least_key"].dataType)
    )
    deduplicated = top_n_per_key(keyed, [key_col], [doc_id], 1, rank_col)
    return deduplicated.join(
        representatives.select(col("least_key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col, rank_col)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks (signed longs) extending `base_mask`, so that any `radius` bits outside it are clear in some mask."""
    labels = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    unmasked_bits = [
        bit for bit in range(_FINGERPRINT_BITS) if not base_mask >> bit & 1
    ]
    masks = set()
    for vector in labels:
        selected_bits = (
            bit
            for i, bit in enumerate(unmasked_bits)
            if (labels[i % len(labels)] & vector).bit_count() % 2
        )
        mask = base_mask % 2**_FINGERPRINT_BITS | sum(1 << bit for bit in selected_bits)
        masks.add(mask - (mask >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS))
    return sorted(masks)


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`left`, `right`) that connect the distinct `fingerprint`s as all pairs within `radius` would."""
    if max_bucket_size < 2**radius:
        raise ValueError(
            f"Buckets of up to {2**radius} fingerprints cannot be split at radius {radius}"
        )
    bucket_cols, edge_dfs = ["mask", "bits"], []
    masked = fingerprints.select(
        "fingerprint",
        explode(_bigint_array(build_covering_masks(radius))).alias("mask"),
    )
    while True:
        hashed = masked.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = (
            hashed.groupBy(*bucket_cols)
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        candidates = materialize(
            lookup(hashed, bucket_sizes, bucket_cols, "inner"), "buckets"
        )
        small_buckets, large_buckets = candidates.filter(
            col("size") <= max_bucket_size
        ), candidates.filter(col("size") > max_bucket_size)
        members = (
            small_buckets.groupBy(*bucket_cols)
            .agg(collect_list("fingerprint").alias("members"))
            .select("members")
        )
        edge_dfs.append(
            members.mapInArrow(
                partial(_build_spanning_forests, radius=radius),
                "left bigint, right bigint",
            )
        )

        # Safe to collect: the number of masks depends only on the radius and the split depth.
        masks_to_refine = [
            row.mask for row in large_buckets.select("mask").distinct().collect()
        ]
        if not masks_to_refine:
            return union_all(edge_dfs).distinct()
        refined_masks = [
            (mask, refined)
            for mask in masks_to_refine
            for refined in build_covering_masks(radius, mask)
        ]
        refined_masks = broadcast(
            fingerprints.sparkSession.createDataFrame(
                refined_masks, "mask bigint, finer bigint"
            )
        )
        masked = (
            large_buckets.join(refined_masks, "mask")
            .select("fingerprint", col("finer").alias("mask"))
            .distinct()
        )


def _fingerprint_bytes(content: bytes, shingle_words: int) -> bytes:
    """Compute one text's fingerprint window by window, carrying the last words of each window over to the next."""
    bit_counts, num_shingles, words, start = 0, 0, [], 0
    while start < len(content):
        end = _WORD_END_PATTERN.search(
            content, min(start + WINDOW, len(content))
        ).start()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + content[start:end].lower().split()
        )
        shingles = zip(*(words[shift:] for shift in range(shingle_words)), strict=False)
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(shingle, _SEED)
                for shingle in map(b" ".join, shingles)
            ],
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles = num_shingles + len(hashes)
        start = end
    if num_shingles:
        return np.packbits(bit_counts > num_shingles // 2).tobytes()
    return np.uint64(
        xxhash.xxh64_intdigest(b" ".join(words), _SEED) if words else 0
    ).tobytes()


def _get_component_min_keys(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct fingerprint with its minimum key (`own_key`) and its component's minimum (`least_key`)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct_fingerprints",
    )
    labels = connected_components(
        find_spanning_edges(distinct, radius)
    ).withColumnRenamed("node", "fingerprint")
    labelled = lookup(distinct, labels, ["fingerprint"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )
    labelled = materialize(labelled, "components")
    min_keys = labelled.groupBy("component").agg(F.min("key").alias("least_key"))
    return lookup(labelled, min_keys, ["component"]).select(
        "fingerprint", col("key").alias("own_key"), "least_key"
    )


def _bigint_array(values: list[int]) -> Column:
    return array(*(lit(value).cast("bigint") for value in values))


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each bucket's pairs within `radius`, and emit an edge from each non-root node to its root."""
    for batch in batches:
        for row_slice in iter_slices(batch["members"]):
            members, offsets = flatten_values(batch["members"][row_slice])
            nodes, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            bits = members.view(np.uint64)
            left = np.arange(len(members))
            bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
            for shift in range(1, np.diff(offsets).max()):
                left = left[left + shift < bucket_ends[left]]
                matched = left[
                    np.bitwise_count(bits[left] ^ bits[left + shift]) <= radius
                ]
                roots = _union_trees(
                    roots, node_ids[matched], node_ids[matched + shift]
                )
            has_parent = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"left": nodes[roots[has_parent]], "right": nodes[has_parent]}
            )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the trees at both ends of every edge and return each node's root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
