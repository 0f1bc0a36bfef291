"""Tests for the suffix index against brute-force substring deduplication."""

import hashlib
import random
import re

import pytest

from playlake.llm import queries, repeats, suffix_index
from playlake.llm.suffix_index import SuffixIndex, deduplicate_substrings
from tests.llm.corpus import (
    ODD_TEXTS,
    make_documents_df,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)


def brute_force_substring_dedup(texts, min_length):
    """Return the size in bytes, removed spans and retained bytes for each text."""
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(content[start : start + min_length])
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                len(content),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                retained_bytes,
            )
        )
    return results


def sorted_results_without_ids(rows):
    return [row[1:] for row in sorted(rows)]


def make_overlapping_texts(seed, count):
    """Build texts from random-length slices of a few shared sources to produce varied overlapping duplicates and near misses."""
    rng = random.Random(seed)
    sources = [random_text(1, 60, "abé"), random_text(2, 60), "ab" * 150, "z" * 300]

    def make_fragment():
        start = rng.randrange(150)
        return rng.choice(sources)[start : start + rng.randint(1, 160)] + random_text(
            rng.random(), rng.randint(0, 6)
        )

    return [
        "".join(make_fragment() for _ in range(rng.randint(0, 5))) for _ in range(count)
    ]


def test_handles_edge_case_rows_and_duplicates_near_min_length(spark):
    passage = random_text(5, 60)
    boundary_texts = [
        passage,
        f"<{passage[:99]}>",
        f"<{passage[100:200]}>",
        passage[:60],
        passage[60:130],
    ]
    texts = [*ODD_TEXTS, *boundary_texts, *make_overlapping_texts(1, 150)]
    extra_rows = [(len(texts) - 1, texts[-1]), (0, passage), (None, passage)]
    docs = make_documents_df(spark, texts).union(
        make_documents_df(
            spark,
            [text for _, text in extra_rows],
            [doc_id for doc_id, _ in extra_rows],
        )
    )
    rows = deduplicate_substrings(
        with_conflicting_columns(docs, "content", "kept", "rank").repartition(3),
        batches=3,
    ).collect()
    assert sorted_results_without_ids(
        row for row in rows if row.doc_id is not None
    ) == brute_force_substring_dedup(texts, 100)
    assert [row[1:] for row in rows if row.doc_id is None] == [
        (len(passage), [], passage.encode())
    ]


def test_deduplication_is_exact_when_hot_passage_is_split_across_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "GROUP_PASSAGES", 16)
    monkeypatch.setattr(suffix_index, "_STRINGS_AT_ONCE", 700)
    monkeypatch.setattr(suffix_index, "_SUFFIXES_PER_RUN", 100)
    texts = [
        f"{random_text(doc_id % 70, 8, 'ab')} {random_text(0, 25)} {random_text(doc_id % 90, 8, 'ab')}"
        for doc_id in range(300)
    ]
    assert sorted_results_without_ids(
        deduplicate_substrings(make_documents_df(spark, texts), batches=1).collect()
    ) == brute_force_substring_dedup(texts, 100)


def test_levels_merge_like_binary_counter_across_restarts_with_unordered_ids(
    spark, tmp_path
):
    texts = make_overlapping_texts(2, 80)
    level_sizes = []
    for remainder in (2, 0, 4, 3, 1):
        index = SuffixIndex(spark, str(tmp_path), min_length=30)
        index.add(make_documents_df(spark, texts).filter(f"doc_id % 5 = {remainder}"))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert sorted_results_without_ids(
        index.deduplicated().collect()
    ) == brute_force_substring_dedup(texts, 30)
    assert (
        sorted_results_without_ids(index.deduplicated(first_batch=4).collect())
        == brute_force_substring_dedup(texts, 30)[1::5]
    )
    index.seal()
    with pytest.raises(ValueError, match="sealed"):
        SuffixIndex(spark, str(tmp_path)).add(make_documents_df(spark, texts))


def test_rejects_min_length_below_sampling_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 24"):
        SuffixIndex(spark, str(tmp_path), min_length=23)


def test_sample_deduplication_matches_brute_force(spark, medium_data):
    expected = [
        (
            num_bytes,
            num_bytes - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for num_bytes, removed_spans, retained_bytes in brute_force_substring_dedup(
            read_sample_texts(medium_data), 100
        )
    ]
    assert (
        sorted_results_without_ids(
            queries.repeated_passages(spark, medium_data).collect()
        )
        == expected
    )
