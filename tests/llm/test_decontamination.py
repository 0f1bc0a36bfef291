"""Tests for pigeonhole-based approximate matching against a full edit-distance table."""

import random
import re

import pyarrow as pa
import pytest

from playlake.llm import folding, queries
from playlake.llm.decontamination import (
    ItemMatcher,
    drop_contaminated,
    with_benchmark_leaks,
)
from tests.event_log import logged_events, rows_written
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_rows,
    read_sample_texts,
    with_conflicting_columns,
)


def plain(text):
    return re.sub(r"[\W_]+", " ", text.casefold()).strip()


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_char in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_char != text_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", " "])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def make_benchmark_df(spark, *items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


@pytest.mark.parametrize("window", [folding.WINDOW, 23])
@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.3])
def test_matcher_agrees_with_reference_edit_distance(monkeypatch, error_rate, window):
    monkeypatch.setattr(folding, "WINDOW", window)
    rng = random.Random(1)
    items = [
        random_text(seed, num_words, "abcé")
        for seed, num_words in enumerate([1, 2, 5, 12, 25, 40])
    ]
    texts = [
        random_text(seed, rng.randint(0, 3), "abc")
        + apply_random_edits(item, rng.randint(0, int(len(item) * error_rate * 2)), rng)
        for seed, item in enumerate(items * 8)
    ]
    results = (
        ItemMatcher(list(enumerate(items)), error_rate)
        .search(pa.array(texts))
        .to_pylist()
    )
    for text, leaks in zip(texts, results, strict=True):
        distances = {
            item_id: reference_edit_distance(plain(item), plain(text))
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: distance
            for item_id, distance in distances.items()
            if distance <= int(len(items[item_id]) * error_rate)
        }
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected


def test_matches_at_max_edit_distance_but_not_beyond():
    item = random_text(3, 40).replace(" ", "")[:110]
    edited_texts = [
        re.sub("(.{4}).(.{4})", r"\1é\2", item, count=num_edits)
        for num_edits in (11, 12)
    ]
    assert ItemMatcher([(5, item)], 0.1).search(pa.array(edited_texts)).to_pylist() == [
        [{"item_id": 5, "edits": 11}],
        [],
    ]


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_handles_edge_case_rows_across_block_sizes(spark, block_chars):
    item_a = random_text(1, 20)
    item_b = random_text(2, 20)
    benchmark_df = make_benchmark_df(
        spark,
        (1, item_a),
        (1, item_a),
        (2, item_b),
        (3, item_b.upper()),
        (4, None),
        (5, " ?! "),
        (None, item_a),
    )
    texts = [
        *ODD_TEXTS,
        f"{ODD_TEXTS[-1]} {item_b.replace(' ', '!! ')}",
        item_a[:60],
        item_a[60:],
        f"{item_a}\n{item_b}",
    ]
    leaks = collect_by_doc_id(
        with_benchmark_leaks(
            with_conflicting_columns(make_documents_df(spark, texts), "leaks"),
            benchmark_df,
            block_chars=block_chars,
        ),
        "leaks",
    )
    assert leaks == [
        *[[]] * len(ODD_TEXTS),
        [(2, 0), (3, 0)],
        [],
        [],
        [(None, 0), (1, 0), (2, 0), (3, 0)],
    ]


def test_additional_blocks_materialize_only_leaks(spark):
    items = [random_text(seed, 20) for seed in range(4)]
    docs = make_documents_df(
        spark, [*items, *(random_text(seed, 20) for seed in range(4, 500))]
    )
    with logged_events(spark) as events:
        leaks = collect_by_doc_id(
            with_benchmark_leaks(
                docs, make_benchmark_df(spark, *enumerate(items)), block_chars=1
            ),
            "leaks",
        )
    assert leaks == [[(item_id, 0)] for item_id in range(4)] + [[]] * 496
    assert rows_written(events) == 6


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [random_text(1, 30), None, random_text(2, 30)]),
        "leaks",
    )
    assert (
        sorted(
            drop_contaminated(
                docs, make_benchmark_df(spark, (1, random_text(1, 20)))
            ).collect()
        )
        == sorted(docs.collect())[1:]
    )
    assert drop_contaminated(docs, make_benchmark_df(spark)).count() == 3


def test_flags_sample_documents_containing_benchmark_items(spark, medium_data):
    items = [plain(item["text"]) for item in read_sample_rows(medium_data, "benchmark")]
    expected = [
        any(item in text for item in items)
        for text in map(plain, read_sample_texts(medium_data))
    ]
    assert (
        any(expected)
        and collect_by_doc_id(
            queries.benchmark_leaks(spark, medium_data), "contaminated"
        )
        == expected
    )
