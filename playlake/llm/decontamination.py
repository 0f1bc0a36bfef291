"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

To match an item within k edits, it is split into k + 1 segments, at least one of which must match exactly. An
Aho-Corasick automaton finds the segments, and Myers' bit-parallel algorithm verifies each hit in two stages (Navarro
and Baeza-Yates' hierarchical verification). The first stage is vectorized across hits and checks a run of adjacent
segments that fits in one machine word: in a true match, some run of g segments has fewer than g edits. The second
stage checks the full item.

The benchmark is sent to the executors in blocks of bounded size. A single block requires no shuffle. Each additional
block rescans the corpus and materializes only its matches, which are joined back once on the text hash.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    sha2,
    size,
    sort_array,
    unhex,
)

from playlake.llm.columns import apply_in_slices, get_unique_column_name, sanitize_text
from playlake.llm.folding import NormalizedWindow, iter_normalized_windows
from playlake.llm.ragged import (
    to_code_points,
    lengths_to_offsets,
    batch_by_size,
    concat_ranges,
)
from playlake.llm.staging import materialize
from playlake.operators.joins import lookup, union_all

ERROR_RATE = 0.1

# Maximum benchmark characters to match in one pass over the corpus. A task needs about 60 bytes per character.
BLOCK_CHARS = 2_000_000

_LEAKS_SCHEMA = "array<struct<item_id:bigint,edits:int>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])
)
_WORD_PATTERN = re.compile(r"[^\W_]+")
_HITS_PER_BATCH = 2**15
_WORD_BITS = 64

# The first verification stage buckets characters into this many classes. Collisions never increase the edit distance.
_NUM_CHAR_CLASSES = 64

BenchmarkItem = tuple[int | None, str]


def with_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    text_col: str = "text",
    output_col: str = "leaks",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add or replace `output_col` with the items of `benchmark` (`item_id`, `text`) found in each document.

    Documents and items are case-folded, and each run of non-alphanumeric characters is collapsed to one space. An item
    of n characters matches if some substring is within Levenshtein distance floor(n * error_rate) of it. The output is
    a sorted array of each matching `item_id` and its minimum edit distance, `edits`.

    Null or empty documents, items that are null or have no alphanumeric characters, and an empty benchmark produce no
    matches. Duplicate items are reported once, while distinct IDs with the same text are all reported. Every row of
    `docs`, including duplicates, is searched in full and keeps its other columns.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    blocks = _iter_benchmark_blocks(benchmark, block_chars)
    search_exprs = (
        apply_in_slices(
            ItemMatcher(block, error_rate).search,
            _LEAKS_SCHEMA,
            sanitize_text(text_col),
        )
        for block in blocks
    )
    no_leaks = array().cast(_LEAKS_SCHEMA)
    first_block_leaks = next(search_exprs, no_leaks)
    extra_leak_dfs = [
        _materialize_leaks(docs, search_expr, text_col) for search_expr in search_exprs
    ]
    if not extra_leak_dfs:
        return docs.withColumn(
            output_col, sort_array(array_distinct(first_block_leaks))
        )

    digest_col = get_unique_column_name(docs, f"{output_col}_digest")
    extra_leaks_col = get_unique_column_name(docs, f"{output_col}_found")
    leaks_by_text = (
        union_all(extra_leak_dfs)
        .groupBy(col("digest").alias(digest_col))
        .agg(collect_set("leak").alias(extra_leaks_col))
    )
    joined_df = lookup(
        docs.withColumn(digest_col, _hash_text(text_col)),
        materialize(leaks_by_text, "leaks_by_text"),
        [digest_col],
    )
    return joined_df.withColumn(
        output_col,
        sort_array(array_union(first_block_leaks, coalesce(extra_leaks_col, no_leaks))),
    ).drop(digest_col, extra_leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `with_benchmark_leaks` finds no match."""
    leaks_col = get_unique_column_name(docs, "leaks")
    return (
        with_benchmark_leaks(docs, benchmark, error_rate, text_col, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _hash_text(text_col: str) -> Column:
    return unhex(sha2(sanitize_text(text_col), 256))


def _materialize_leaks(
    docs: DataFrame, search_expr: Column, text_col: str
) -> DataFrame:
    """Materialize one block's (`digest`, `leak`) rows in a separate pass, so no task loads two blocks at once."""
    matched_df = docs.select(
        sanitize_text(text_col).alias("text"), search_expr.alias("leaks")
    ).filter(size("leaks") > 0)
    return materialize(
        matched_df.select(
            _hash_text("text").alias("digest"), explode("leaks").alias("leak")
        ),
        "leaks",
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[BenchmarkItem]]:
    """Stream items in blocks of at most `block_chars` characters. An oversized item gets its own block."""
    block, num_chars = [], 0
    for item_id, item_text in benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text")
    ).toLocalIterator():
        if block and num_chars + len(item_text) > block_chars:
            yield block
            block, num_chars = [], 0
        if any(map(str.isalnum, item_text)):
            block.append((item_id, item_text))
            num_chars += len(item_text)
    if block:
        yield block


class ItemMatcher:
    """Approximate matcher for a block of items. Maps each segment occurrence to the run of segments to verify first."""

    def __init__(self, items: list[BenchmarkItem], error_rate: float):
        ids_by_text = defaultdict(set)
        for item_id, item in items:
            ids_by_text[" ".join(_WORD_PATTERN.findall(item.casefold()))].add(item_id)
        self._items = [
            (item, int(len(item) * error_rate), list(item_ids))
            for item, item_ids in ids_by_text.items()
        ]
        # Add 2 because the search excludes the first and last character of each window.
        self._overlap = (
            max(len(item) + max_edits for item, max_edits, _ in self._items) + 2
        )

        postings, runs = defaultdict(list), []
        for item_idx, (item, max_edits, _) in enumerate(self._items):
            bounds = [
                len(item) * segment // (max_edits + 1)
                for segment in range(max_edits + 2)
            ]
            segments_per_run = max(_WORD_BITS // -(-len(item) // (max_edits + 1)), 1)
            for segments in np.array_split(
                np.arange(max_edits + 1), -(-(max_edits + 1) // segments_per_run)
            ):
                start = bounds[segments[0]]
                end = bounds[segments[-1] + 1]
                for segment in segments:
                    last_pos = bounds[segment + 1] - 1
                    postings[item[bounds[segment] : last_pos + 1]].append(
                        (
                            item_idx,
                            last_pos,
                            len(runs),
                            last_pos - start,
                            len(segments) - 1,
                        )
                    )
                runs.append(item[start:end][:_WORD_BITS])

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_idx, segment in enumerate(postings):
            self._automaton.add_word(segment, item_idx)
        self._automaton.make_automaton()
        self._use_offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        self._run_lengths = np.array([len(run) for run in runs], np.uint64)
        self._run_masks = np.concatenate(
            [_build_top_aligned_masks(run) for run in runs]
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matching item IDs and their minimum edit distances for each text."""
        min_edits: dict[tuple[int, int], int] = {}
        for window in iter_normalized_windows(
            texts.to_pylist(), str.isalnum, self._overlap
        ):
            for row, item_idx, edits in self._verified(window):
                min_edits[row, item_idx] = min(
                    edits, min_edits.get((row, item_idx), edits)
                )
        leaks = [[] for _ in range(len(texts))]
        for (row, item_idx), edits in min_edits.items():
            _, _, item_ids = self._items[item_idx]
            leaks[row] += [(item_id, edits) for item_id in item_ids]
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _verified(self, window: NormalizedWindow) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item index, edit distance) for each item found in the window within its edit threshold."""
        codes = window.codes
        window_text = window.joined()
        offsets = window.offsets
        candidate_starts = defaultdict(set)
        for ends, (item, last_pos, run, last_pos_in_run, run_max_edits) in self._hits(
            window_text
        ):
            num_steps = _WORD_BITS + 2 * int(run_max_edits.max())
            is_candidate = (
                self._run_edits(
                    codes, ends - last_pos_in_run - run_max_edits, run, num_steps
                )
                <= run_max_edits
            )
            rows = np.searchsorted(offsets, ends[is_candidate], side="right") - 1
            for row, item_idx, start in np.column_stack(
                [rows, item[is_candidate], (ends - last_pos)[is_candidate]]
            ).tolist():
                candidate_starts[row, item_idx].add(start)

        for (row, item_idx), positions in candidate_starts.items():
            item, max_edits, _ = self._items[item_idx]
            spans = _merged(
                (start - max_edits, start + len(item) + max_edits)
                for start in sorted(positions)
            )
            passages = (
                window_text[
                    max(start, offsets[row] + 1) : min(end, offsets[row + 1] - 1)
                ]
                for start, end in spans
            )
            if (
                edits := min(
                    min_substring_edit_distance(item, passage) for passage in passages
                )
            ) <= max_edits:
                yield row, item_idx, edits

    def _hits(self, window_text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of exact segment hits as inclusive end positions and the matching `_uses` columns."""
        hits = self._automaton.iter(window_text)
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, _HITS_PER_BATCH)), np.int64
            )
        ):
            ends = hit_batch[0::2]
            posting_starts = self._use_offsets[hit_batch[1::2]]
            counts = self._use_offsets[hit_batch[1::2] + 1] - posting_starts
            for chunk in batch_by_size(counts, _HITS_PER_BATCH):
                yield np.repeat(ends[chunk], counts[chunk]), self._uses[
                    concat_ranges(posting_starts[chunk], counts[chunk])
                ].T

    def _run_edits(
        self, codes: np.ndarray, starts: np.ndarray, runs: np.ndarray, num_steps: int
    ) -> np.ndarray:
        """Compute `min_substring_edit_distance` over `num_steps` characters from each start, one uint64 per run."""
        edits = self._run_lengths[runs]
        min_edits = edits.copy()
        vp = ~np.uint64(0) << (_WORD_BITS - edits)
        vn = np.zeros_like(edits)
        for step in range(num_steps):
            eq = self._run_masks.take(
                runs * _NUM_CHAR_CLASSES
                + codes.take(starts + step, mode="clip") % _NUM_CHAR_CLASSES
            )
            d0 = ((eq & vp) + vp ^ vp) | eq | vn
            hp, hn = vn | ~(d0 | vp), vp & d0
            edits = edits + (hp >> 63) - (hn >> 63)
            np.minimum(min_edits, edits, out=min_edits)
            vp, vn = hn << 1 | ~(d0 | hp << 1), hp << 1 & d0
        return min_edits.astype(np.int64)


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text` (Myers, JACM 1999).

    The bit vectors `vp`/`vn` and `hp`/`hn` mark positive/negative vertical and horizontal deltas in the distance
    matrix, and `d0` marks zero diagonal deltas.
    """
    masks: dict[str, int] = defaultdict(int)
    for pos, char in enumerate(pattern):
        masks[char] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    vp, vn, edits = full_mask, 0, len(pattern)
    min_edits = edits
    for char in text:
        eq = masks.get(char, 0)
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp, hn = (vn | ~(d0 | vp)) & full_mask, vp & d0
        edits += (hp >> top_bit) - (hn >> top_bit)
        min_edits = min(min_edits, edits)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_edits


def _build_top_aligned_masks(run: str) -> np.ndarray:
    """Build a position bitmask per character class, with `run` ending at the top bit. Unused low bits are wildcards."""
    unused_bits = _WORD_BITS - len(run)
    masks = np.full(_NUM_CHAR_CLASSES, (1 << unused_bits) - 1, np.uint64)
    np.bitwise_or.at(
        masks,
        to_code_points(run) % _NUM_CHAR_CLASSES,
        np.uint64(1) << np.arange(unused_bits, _WORD_BITS, dtype=np.uint64),
    )
    return masks


def _merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping spans. The input spans must be sorted and of equal length."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
