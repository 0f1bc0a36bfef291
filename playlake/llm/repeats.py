"""Resolve suffix index matches to exact duplicate byte ranges, and remove those ranges from the texts.

Each match represents a passage: all `min_length`-byte substrings that selected its suffix as their minimizer. Equal
substrings belong to matches with the same `key` and start at the same distance before their suffixes, so only those
need to be compared. The comparison uses bytes, not hashes.

A key with too many passages for one task is salted across several. Each task flags the duplicates it sees and passes
the remaining substrings on in shorter runs, keyed by the longer byte range that all substrings of a run share. Each
pass removes duplicates and separates the different contexts of a common passage, until no key is too large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from playlake.llm.columns import SLICE_BYTES, apply_in_slices, with_struct_fields
from playlake.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    batch_by_size,
    concat_ranges,
    segment_sums,
)
from playlake.llm.staging import materialize
from playlake.operators.joins import lookup, union_all
from playlake.operators.partitioning import get_cluster_parallelism

# Approximate number of passages a task compares at once. Keys with more passages are salted across groups.
GROUP_PASSAGES = 2**14

_SMALL_GROUP_THRESHOLD = 2**8

# Maximum number of substrings per run after each pass. Later passes use a run length of 1.
_RUN_LENGTHS = (16, 4)

_PASSAGES_SCHEMA = (
    "doc_id bigint, start int, before int, key bigint, parts int, content binary"
)
_FINDINGS_SCHEMA = "doc_id bigint, start int, end int, before int, content binary"


def find_duplicate_spans(
    texts: DataFrame, matches: DataFrame, min_length: int
) -> DataFrame:
    """Return byte ranges (`doc_id`, `start`, `end`) that cover exactly the substrings with an earlier occurrence."""
    num_pending = matches.count()
    parallelism = get_cluster_parallelism(matches.sparkSession)
    group_size = min(
        max(num_pending // (4 * parallelism), _SMALL_GROUP_THRESHOLD), GROUP_PASSAGES
    )
    match = struct("position", "before", "after", "key", "parts")
    matches_by_doc = (
        _with_salt_bucket_count(matches, group_size)
        .groupBy("doc_id")
        .agg(collect_set(match).alias("matches"))
    )
    passages = texts.join(matches_by_doc, "doc_id").mapInArrow(
        _extract_passages, _PASSAGES_SCHEMA
    )

    spans, run_lengths = [], iter(_RUN_LENGTHS)
    while num_pending or not spans:
        run_length = next(run_lengths, 1)
        findings = materialize(
            _compare_passages(
                passages, num_pending // group_size + 1, min_length, run_length
            ),
            "repeats",
        )
        spans.append(
            findings.filter(isnull("content")).select("doc_id", "start", "end")
        )
        run_index = expr(f"before div {run_length}")
        shared_bytes = substring(
            "content", col("before") % run_length + 1, min_length - run_length + 1
        )
        unresolved = findings.filter(isnotnull("content")).withColumn(
            "key", xxhash64(run_index, shared_bytes)
        )
        if num_pending := unresolved.count():
            passages = _with_salt_bucket_count(unresolved, group_size)
    return union_all(spans)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` from each text, returning `doc_id`, `n_bytes`, the merged `removed` ranges and `kept` bytes."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    removal_struct = apply_in_slices(
        _remove_byte_ranges,
        "removed array<struct<start:int,end:int>>, kept binary",
        col("content"),
        col("spans"),
    )
    result = with_struct_fields(
        texts.join(spans_by_doc, "doc_id", "left"), removal_struct
    )
    return result.select(
        "doc_id", F.length("content").cast("bigint").alias("n_bytes"), "removed", "kept"
    )


def _with_salt_bucket_count(df: DataFrame, group_size: int) -> DataFrame:
    """Add `parts`, the number of salt buckets needed for each row's key."""
    num_salt_buckets = ceil(count("*") / group_size).cast("int").alias("parts")
    hot_keys = materialize(
        df.groupBy("key").agg(num_salt_buckets).filter("parts > 1"), "large_keys"
    )
    return lookup(df, hot_keys, ["key"]).fillna({"parts": 1})


def _compare_passages(
    passages: DataFrame, num_groups: int, min_length: int, run_length: int
) -> DataFrame:
    """Compare passages by group, returning duplicate spans (null `content`) and runs of unresolved substrings."""

    def compare(group: pa.Table) -> pa.Table:
        return _compare_group(group, min_length, run_length)

    salt = pmod(F.hash("doc_id", "start"), col("parts"))
    salted = passages.withColumn("key", pmod(xxhash64("key", salt), lit(num_groups)))
    return salted.groupBy("key").applyInArrow(compare, _FINDINGS_SCHEMA)


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["content"])
        matches, row_idx = (
            batch["matches"].flatten(),
            batch["matches"].value_parent_indices().to_numpy(),
        )
        position, before, after = (
            matches.field(name).to_numpy() for name in ("position", "before", "after")
        )
        start, length = position - before, before + after
        for chunk in batch_by_size(length, SLICE_BYTES):
            content = data.take(
                concat_ranges(offsets[row_idx[chunk]] + start[chunk], length[chunk])
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_idx[chunk]),
                "start": start[chunk],
                **{
                    name: matches.field(name)[chunk]
                    for name in ("before", "key", "parts")
                },
                "content": to_binary_array(content, lengths_to_offsets(length[chunk])),
            }
            yield pa.record_batch(columns)


def _compare_group(group: pa.Table, min_length: int, run_length: int) -> pa.Table:
    group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = flatten_bytes(group["content"].combine_chunks())
    doc_id, start, before, num_salt_buckets = (
        group[name].to_numpy() for name in ("doc_id", "start", "before", "parts")
    )

    # One row per distance from a substring's start to its suffix, and one column per passage.
    shifts = before - np.arange(before.max() + 1, dtype=np.int32)[:, None]
    in_bounds = (shifts >= 0) & (shifts <= np.diff(offsets) - min_length)
    is_duplicate = np.zeros_like(in_bounds)
    substrings = sliding_window_view(data, min_length)
    for distance, passage_mask in enumerate(in_bounds):
        is_duplicate[distance, passage_mask] = _is_duplicate(
            substrings[offsets[:-1][passage_mask] + shifts[distance, passage_mask]]
        )

    def build_spans(
        mask: np.ndarray, min_distance: int, with_content: bool
    ) -> pa.Table:
        """Return the range covered by each passage's substrings in `mask`. They all overlap, so they form one span."""
        row_idx = np.flatnonzero(mask.any(axis=0))
        distance = (
            min_distance + len(mask) - 1 - mask[::-1, row_idx].argmax(axis=0)
        ).astype(np.int32)
        shift = before[row_idx] - distance
        length = distance - min_distance - mask[:, row_idx].argmax(axis=0) + min_length
        content = pa.nulls(len(row_idx), pa.binary())
        if with_content:
            content = to_binary_array(
                data.take(concat_ranges(offsets[row_idx] + shift, length)),
                lengths_to_offsets(length),
            )
        columns = [
            doc_id[row_idx],
            start[row_idx] + shift,
            (start[row_idx] + shift + length).astype(np.int32),
            distance,
            content,
        ]
        return pa.table(columns, ["doc_id", "start", "end", "before", "content"])

    is_unresolved = in_bounds & ~is_duplicate & (num_salt_buckets > 1)
    runs = (
        build_spans(is_unresolved[distance : distance + run_length], distance, True)
        for distance in range(0, len(in_bounds), run_length)
    )
    return pa.concat_tables(
        [build_spans(is_duplicate, 0, False), *runs]
    ).combine_chunks()


def _is_duplicate(substrings: np.ndarray) -> np.ndarray:
    """Flag rows equal to an earlier row. Dictionary codes follow first appearance, so only new values raise the max."""
    values = to_binary_array(
        substrings.ravel(), np.arange(len(substrings) + 1) * substrings.shape[1]
    )
    return (
        np.diff(
            np.maximum.accumulate(values.dictionary_encode().indices.to_numpy()),
            prepend=-1,
        )
        == 0
    )


def _remove_byte_ranges(contents: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(contents)
    row_idx = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        offsets[row_idx] + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    end, is_range_start = np.maximum.accumulate(end), np.ones(len(row_idx), bool)
    is_range_start[1:] = (start[1:] > end[:-1]) | (row_idx[1:] != row_idx[:-1])
    row_idx, start, end = (
        row_idx[is_range_start],
        start[is_range_start],
        end[np.roll(is_range_start, -1)],
    )

    range_bounds = [
        pa.array(bound - offsets[row_idx], pa.int32()) for bound in (start, end)
    ]
    range_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    segment_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    columns = [
        pa.ListArray.from_arrays(
            range_offsets, pa.StructArray.from_arrays(range_bounds, ["start", "end"])
        ),
        to_binary_array(
            kept_bytes,
            offsets - lengths_to_offsets(segment_sums(end - start, range_offsets)),
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
