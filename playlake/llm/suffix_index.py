"""Exact substring deduplication using a log-structured index of sparse suffix arrays.

Each new batch of documents gets a suffix array, which is merge-joined with every stored level to find suffixes with a
common prefix. It then becomes a level itself. Before the next batch, levels of equal size are merged using Bentley and
Saxe's logarithmic method. So n batches produce about log n levels, and each suffix is rewritten log n times.

The arrays are sparse but have no false negatives. Every substring of `min_length` bytes selects one of its positions,
its minimizer, based only on its content and with at least a third of its length remaining. Equal substrings therefore
select suffixes that share that many leading bytes, which is the prefix length used to sort the suffixes.
`playlake.llm.repeats` then compares the text around the matched suffixes exactly.

Each level is a bucketed table with sorted files, so neither scans nor merges need to shuffle it.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from playlake.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from playlake.llm.repeats import find_duplicate_spans, remove_spans
from playlake.llm.staging import shuffles_released, new_staging_path
from playlake.operators.dedupe import top_n_per_key
from playlake.operators.joins import lookup
from playlake.operators.partitioning import get_cluster_parallelism
from playlake.sources.storage import ScratchDirectory, HadoopStorage

MIN_LENGTH = 100

_TEXTS_SCHEMA = "doc_id bigint, content binary"

# `before` and `after` are how far the substrings that selected the suffix extend from its `position`. `copy` numbers
# equal suffixes within a sorted run; it salts the bucket key to avoid skew from passages found in most documents.
_SUFFIXES_SCHEMA = "prefix binary, copy int, doc_id bigint, position int, before int, after int, repeated boolean"
_LEVEL_SCHEMA = f"{_SUFFIXES_SCHEMA}, is_first boolean"
_SUFFIX_KEY = ("prefix", "copy")
_MATCHES_SCHEMA = "key bigint, doc_id bigint, position int, before int, after int"

_STRINGS_AT_ONCE = 2**16
_SUFFIXES_PER_RUN = 2**18
_HASHED_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)


@dataclass(frozen=True)
class _IndexState:
    """Index settings and data folders. `levels` holds a (batch count, folder) pair per level, largest first."""

    min_length: int
    buckets: int
    texts: list[str] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)
    levels: list[tuple[int, str]] = field(default_factory=list)


class SuffixIndex:
    """An incremental suffix index stored in `folder`.

    A new index uses `min_length` and the cluster's parallelism; an existing index keeps its stored settings.
    A batch is committed only once its manifest is written, so an interrupted `add` is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str, min_length: int = MIN_LENGTH):
        if min_length // 3 < _HASHED_BYTES:
            raise ValueError(f"Repeats must be at least {3 * _HASHED_BYTES} bytes long")
        self._spark = spark
        self._storage = HadoopStorage(spark, folder)
        self._folder = self._storage.full_path(folder)
        self._own_folders: dict[str, ScratchDirectory] = {}
        self._state = _IndexState(min_length, get_cluster_parallelism(spark))
        if manifests := [
            name
            for name in self._storage.names(f"{folder}/manifests")
            if name.endswith(".json")
        ]:
            self._state = _IndexState(
                **json.loads(
                    self._storage.read_text(f"{folder}/manifests/{manifests[-1]}")
                )
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level."""
        return [size for size, _ in self._state.levels]

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        """Index a batch of documents. Ids must be new to the index, but need not be greater than existing ids.

        Null texts are treated as empty, rows with a null id are dropped, and duplicate ids keep the minimum text.
        """
        state, levels = self._state, self._carried()
        valid_texts = _prepare_texts(docs, doc_id, text).filter(isnotnull("doc_id"))
        deduplicated = top_n_per_key(
            valid_texts.repartition(state.buckets, "doc_id"), ["doc_id"], ["content"], 1
        ).drop("rank")
        texts_folder = self._write(deduplicated, ["doc_id"])
        select_suffixes = partial(_iter_sorted_runs, min_length=state.min_length)
        suffixes = self._read([texts_folder], _TEXTS_SCHEMA).mapInArrow(
            select_suffixes, _SUFFIXES_SCHEMA
        )
        array_folder = self._write(
            _flag_duplicate_suffixes(suffixes.repartition(state.buckets, *_SUFFIX_KEY)),
            _SUFFIX_KEY,
        )
        matches_folder = self._write(
            self._scan(array_folder, [folder for _, folder in levels]), []
        )
        folders = {
            "texts": [*state.texts, texts_folder],
            "matches": [*state.matches, matches_folder],
        }
        self._commit(replace(state, levels=[*levels, (1, array_folder)], **folders))

    def seal(self) -> None:
        """Drop the levels, which are only needed to add more batches."""
        self._commit(replace(self._state, levels=[]))

    def deduplicated(self, first_batch: int = 0) -> DataFrame:
        """Return documents from `first_batch` on, deduplicated against all batches as in `deduplicate_substrings`."""
        state = self._state
        if not state.texts[first_batch:]:
            raise ValueError(f"The index has no batch {first_batch}")
        matches = self._read(state.matches, _MATCHES_SCHEMA)
        if first_batch:
            new_keys = (
                self._read(state.matches[first_batch:], _MATCHES_SCHEMA)
                .select("key")
                .distinct()
            )
            matches = lookup(matches, new_keys, ["key"], "left_semi")
        spans = find_duplicate_spans(
            self._read(state.texts, _TEXTS_SCHEMA, ["doc_id"]),
            matches,
            state.min_length,
        )
        return remove_spans(
            self._read(state.texts[first_batch:], _TEXTS_SCHEMA, ["doc_id"]), spans
        )

    def _carried(self) -> list[tuple[int, str]]:
        """Compact the trailing levels in a single pass and return the resulting levels.

        Starting from the last level, each preceding level is included as long as its size equals the running total.
        A merged level has one row per prefix. The suffixes this drops are already recorded in the matches.
        """
        levels = list(self._state.levels)
        if self._state.texts and not levels:
            raise ValueError("A sealed index takes no further batch")
        merged_size, folders_to_merge = 0, []
        while levels and merged_size in (0, levels[-1][0]):
            merged_size += levels[-1][0]
            folders_to_merge.append(levels.pop()[1])
        if len(folders_to_merge) < 2:
            return self._state.levels
        return [
            *levels,
            (
                merged_size,
                self._write(
                    _flag_duplicate_suffixes(self._distinct(folders_to_merge)).filter(
                        "is_first"
                    ),
                    _SUFFIX_KEY,
                ),
            ),
        ]

    def _scan(self, array: str, levels: Sequence[str]) -> DataFrame:
        """Return the suffixes in `array` that share a prefix with another suffix, and their matches in `levels`."""
        location = struct("doc_id", "position", "before", "after")
        matches = (
            self._read([array], _LEVEL_SCHEMA, _SUFFIX_KEY)
            .filter("repeated")
            .select("prefix", location.alias("place"))
        )
        if levels:
            unrecorded_location = when(~col("repeated"), location)
            new_suffixes = self._distinct([array]).select(
                *_SUFFIX_KEY, unrecorded_location.alias("new")
            )
            existing_suffixes = self._distinct(levels).select(
                *_SUFFIX_KEY, unrecorded_location.alias("old")
            )
            pairs = new_suffixes.join(
                existing_suffixes.hint("merge"), list(_SUFFIX_KEY)
            )
            matches = matches.union(
                pairs.select("prefix", explode(F.array("new", "old"))).dropna()
            )
        return matches.select(xxhash64("prefix").alias("key"), "place.*")

    def _distinct(self, levels: Sequence[str]) -> DataFrame:
        return self._read(levels, _LEVEL_SCHEMA, _SUFFIX_KEY).filter("is_first")

    def _commit(self, state: _IndexState) -> None:
        """Write the next manifest, then delete any folders written by this instance that are no longer referenced."""
        manifests_path = f"{self._folder}/manifests"
        version = len(self._storage.names(manifests_path))
        self._storage.create_text(
            f"{manifests_path}/{version:09}.json", json.dumps(asdict(state))
        )
        self._state = state
        for unreferenced in self._own_folders.keys() - {
            *state.texts,
            *state.matches,
            *(level for _, level in state.levels),
        }:
            self._own_folders.pop(unreferenced).remove()

    def _write(self, df: DataFrame, key: Sequence[str]) -> str:
        """Write `df` to a new folder, bucketed and sorted by `key` if non-empty, and return the folder name."""
        folder = ScratchDirectory(self._spark, self._folder)
        folder_name = folder.path.rpartition("/")[2]
        self._own_folders[folder_name] = folder
        writer = df.write.format("parquet").options(
            path=folder.path, compression="zstd"
        )
        with shuffles_released(self._spark):
            if key:
                table_name = _generate_temp_name()
                writer.bucketBy(self._state.buckets, *key).sortBy(*key).saveAsTable(
                    table_name
                )
                self._spark.sql(f"DROP TABLE {table_name}")
            else:
                writer.save()
        return folder_name

    def _read(
        self, folders: Sequence[str], columns: str, key: Sequence[str] = ()
    ) -> DataFrame:
        """Read `folders` as one DataFrame.

        Spark only gets bucketing metadata from the catalog, so bucketed reads use a short-lived external table.
        """
        path_glob = f"{self._folder}/{{{','.join(folders)}}}"
        if not key:
            return self._spark.read.schema(columns).parquet(path_glob)
        table_name = _generate_temp_name()
        key = ", ".join(key)
        layout = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._state.buckets} BUCKETS LOCATION :pattern"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet {layout}",
            {"pattern": path_glob},
        )
        df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return df


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings may overlap,
    never cross documents and are matched against the original input. The result has `doc_id`, `n_bytes`, the merged
    `removed` ranges (`start`, `end`) and the `kept` bytes, which may split a multi-byte character. The corpus is
    indexed in `batches` id ranges, which does not affect the result.

    Null texts are treated as empty, and texts shorter than `min_length` are unchanged. Rows with the same id are
    deduplicated, keeping the minimum text. Rows with a null id cannot be ordered, so they pass through unchanged and do
    not affect other documents. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = _prepare_texts(docs, doc_id, text)
    index = SuffixIndex(spark, new_staging_path(spark, "suffix_index"), min_length)
    quantiles = texts.approxQuantile(
        "doc_id", [i / batches for i in range(batches)], 0.01
    )
    for low, high in pairwise([None, *sorted(set(quantiles[1:])), None]):
        batch = (
            texts
            if low is None
            else texts.filter(col("doc_id") >= lit(low).cast("bigint"))
        )
        index.add(
            (
                batch
                if high is None
                else batch.filter(col("doc_id") < lit(high).cast("bigint"))
            ),
            text="content",
        )
    index.seal()
    result = index.deduplicated()
    empty_ranges = F.array().cast(result.schema["removed"].dataType)
    return result.union(
        texts.filter(isnull("doc_id")).select(
            "doc_id", length("content"), empty_ranges, "content"
        )
    )


def _prepare_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    content = coalesce(col(text).cast("binary"), lit(b""))
    return docs.select(
        col(doc_id).cast("bigint").alias("doc_id"), content.alias("content")
    )


def _generate_temp_name() -> str:
    return f"suffix_index_{uuid.uuid4().hex}"


def _flag_duplicate_suffixes(suffixes: DataFrame) -> DataFrame:
    """Compare adjacent sorted suffixes to flag duplicates (`repeated`) and the first row per prefix (`is_first`)."""
    window = Window.partitionBy(*_SUFFIX_KEY).orderBy("copy")
    has_previous = lag("copy").over(window).isNotNull()
    has_next = lead("copy").over(window).isNotNull()
    flags = {
        "repeated": col("repeated") | has_previous | has_next,
        "is_first": (col("copy") == 0) & ~has_previous,
    }
    return suffixes.withColumns(flags)


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the minimizer suffixes of a partition's texts in sorted runs of bounded length."""
    run: list[pa.RecordBatch] = []
    for batch in batches:
        for suffixes in _select_minimizer_suffixes(batch, min_length):
            run.append(suffixes)
            if sum(map(len, run)) >= _SUFFIXES_PER_RUN:
                yield _build_sorted_run(run)
                run = []
    if sum(map(len, run)):
        yield _build_sorted_run(run)


def _build_sorted_run(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    run = pa.concat_batches(parts).sort_by("prefix")
    prefix_counts = np.diff(
        pc.run_end_encode(run["prefix"]).run_ends.to_numpy(), prepend=0
    )
    copy_idx = concat_ranges(
        np.zeros(len(prefix_counts), np.int64), prefix_counts
    ).astype(np.int32)
    return run.add_column(1, "copy", pa.array(copy_idx)).append_column(
        "repeated", pa.array(np.repeat(prefix_counts > 1, prefix_counts))
    )


def _select_minimizer_suffixes(
    batch: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(batch["content"])
    prefix_length = min_length // 3
    doc_ids = batch["doc_id"].to_numpy()
    for chunk_start in range(0, len(data) - min_length + 1, _STRINGS_AT_ONCE):
        chunk = data[chunk_start : chunk_start + _STRINGS_AT_ONCE + min_length - 1]
        position, first_start, last_start = chunk_start + _find_minimizers(
            chunk, min_length, prefix_length
        )
        row_idx = np.searchsorted(offsets, position, side="right") - 1
        first_start = np.maximum(first_start, offsets[row_idx])
        last_start = np.minimum(last_start, offsets[row_idx + 1] - min_length)
        position, first_start, last_start, row_idx = np.stack(
            [position, first_start, last_start, row_idx]
        )[:, first_start <= last_start]
        prefixes = sliding_window_view(data, prefix_length)[position]
        columns = {
            "prefix": to_binary_array(
                prefixes.ravel(),
                lengths_to_offsets(np.full(len(row_idx), prefix_length)),
            ),
            "doc_id": doc_ids[row_idx],
            "position": (position - offsets[row_idx]).astype(np.int32),
            "before": (position - first_start).astype(np.int32),
            "after": (last_start + min_length - position).astype(np.int32),
        }
        yield pa.record_batch(columns)


def _find_minimizers(
    data: np.ndarray, min_length: int, prefix_length: int
) -> np.ndarray:
    """Return three rows: each minimizer position, and the starts of the first and last substrings that select it.

    A substring's minimizer is its leftmost minimum-hash position among those with at least `prefix_length` bytes left.
    """
    words = np.ndarray(len(data) - prefix_length + 1, "<u8", data, strides=(1,))
    min_hashes = words * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    window_size = 1
    num_candidates = min_length - prefix_length + 1
    while window_size < num_candidates:
        step = min(window_size, num_candidates - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step
    boundaries = np.concatenate(
        [[0], np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1, [len(min_hashes)]]
    )
    return np.stack(
        [
            (min_hashes[boundaries[:-1]] & _POSITION_MASK).astype(np.int64),
            boundaries[:-1],
            boundaries[1:] - 1,
        ]
    )
