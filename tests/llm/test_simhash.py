"""Tests for SimHash near-duplicate clustering against brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from playlake.llm import queries
from playlake.llm.ragged import WINDOW
from playlake.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    make_documents_df,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return [min(components[node]) for node in nodes]


def brute_force_simhash_clusters(texts):
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (left, right)
        for left, right in combinations(ids, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3
    ]
    return list(
        zip(ids, fingerprints, reference_connected_components(ids, edges), strict=True)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_differing_bits(radius):
    masks = build_covering_masks(radius)
    for bits in combinations([1 << pos for pos in range(64)], radius):
        assert any(not mask & sum(bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(63)
    flippable_bits = [1 << pos for pos in rng.sample(range(63), 26)]
    fingerprints = sorted(
        {
            base_fingerprint ^ sum(rng.sample(flippable_bits, rng.randint(3, 6)))
            for _ in range(500)
        }
    )
    edges = find_spanning_edges(
        spark.createDataFrame(
            [[fingerprint] for fingerprint in fingerprints], "fingerprint bigint"
        ),
        3,
        8,
    ).collect()
    reference_edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= 3
    ]
    expected = reference_connected_components(fingerprints, reference_edges)
    assert (
        reference_connected_components(fingerprints, edges) == expected
        and 1 < len(set(expected)) < 400
    )


def test_handles_edge_case_texts(spark):
    rows = near_duplicate_groups(
        with_conflicting_columns(
            make_documents_df(spark, ODD_TEXTS), "fingerprint", "component_id"
        )
    ).collect()
    assert sorted(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ) == brute_force_simhash_clusters(ODD_TEXTS)


def test_shingles_span_window_boundaries(spark):
    gap = " " * WINDOW
    texts = [
        random_text(1, 120_000),
        gap.join("abcdef"),
        gap.join("ab"),
        f"{'X' * WINDOW * 2} y\x0bz w",
        gap * 2,
    ]
    rows = near_duplicate_groups(make_documents_df(spark, texts)).collect()
    assert sorted(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ) == brute_force_simhash_clusters(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = random_text(1, 3000)
    short_text = random_text(2, 50)
    texts = [
        long_text + " end",
        long_text,
        long_text,
        long_text.upper(),
        short_text,
        short_text,
        None,
        "",
    ]
    ids = [7, 3, 3, None, None, None, 3, 9]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "place", "least_key"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(3, long_text), (None, short_text), (3, None)]
    )


def test_sample_clusters_match_brute_force(spark, medium_data):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_simhash_clusters(
            read_sample_texts(medium_data)
        )
    ]
    assert sorted(queries.near_duplicates(spark, medium_data).collect()) == expected
