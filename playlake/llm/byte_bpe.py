"""Byte-level BPE encoding and decoding using length-bucketed padded matrices.

The distinct pre-tokens in a slice of texts become the rows of a few matrices, one per length bucket. In each round,
every row merges its leftmost lowest-ranked pair, found by hash table lookup. The matrix is then compacted by dropping
one column and all finished rows. No shuffle is required.
"""

import base64
from collections.abc import Sequence
from itertools import chain, pairwise, zip_longest
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playlake.llm.columns import (
    SLICE_BYTES,
    apply_in_slices,
    sanitize_text,
    with_struct_fields,
)
from playlake.llm.merges import MAX_ROUNDS, PairTable
from playlake.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from playlake.llm.ragged import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_BUCKET_EDGES = (0, 4, 6, 8, 10, 12, 16, 24, 32, 64, MAX_ROUNDS)


class ByteVocabulary:
    """A byte-level BPE vocabulary and its pre-tokenization pattern. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pad = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._pad + 1)], pa.binary()
        )
        self._by_byte = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pairs = PairTable(ranks, ranks, self._pad)
        self._splitter = PreTokenizer(pattern)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteVocabulary":
        """Read a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        windows = [
            self._encode_matches(matches)
            for matches in zip_longest(*self._splitter.split(texts), fillvalue=[])
        ]
        text_order = (
            np.arange(len(windows) * len(texts))
            .reshape(len(windows), len(texts))
            .T.ravel()
        )
        segments = pa.concat_arrays(windows).take(text_order)
        return pa.ListArray.from_arrays(
            segments.offsets.to_numpy()[:: len(windows)], segments.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes; null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(self._pad).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < self._pad), flat_ids, self._pad)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_matches(self, matches: Sequence[list[str]]) -> pa.Array:
        """Encode each list of pre-tokens as a list of token ids."""
        pre_tokens = (
            pa.array(list(chain.from_iterable(matches)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids, offsets = self._encode_distinct(pre_tokens.dictionary)
        dict_indices = pre_tokens.indices.to_numpy()
        lengths = np.diff(offsets).take(dict_indices)
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets([len(text_matches) for text_matches in matches])
        ]
        return pa.ListArray.from_arrays(
            text_offsets, ids.take(concat_ranges(offsets.take(dict_indices), lengths))
        )

    def _encode_distinct(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat ids and offsets. Ids are written at each pre-token's byte offset, then padding is removed."""
        data, offsets = flatten_bytes(pre_tokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        symbols = self._by_byte.take(data)
        ids = np.full(len(data), self._pad, np.int32)

        # A pre-token already in the vocabulary is encoded as one token, even if no sequence of merges produces it.
        exact_match_ids = (
            pc.index_in(pre_tokens, self._tokens).fill_null(self._pad).to_numpy()
        )
        ids[starts[lengths > 0]] = exact_match_ids[lengths > 0]
        lengths = np.where(exact_match_ids == self._pad, lengths, 0)

        for lower_bound, width in pairwise(_BUCKET_EDGES):
            rows = np.flatnonzero((lengths > lower_bound) & (lengths <= width))
            mask = np.arange(width) < lengths[rows, None]
            positions = concat_ranges(starts[rows], lengths[rows])
            matrix = np.full(mask.shape, self._pad, np.int32)
            matrix[mask] = symbols[positions]
            ids[positions] = self._merge_rows(matrix)[mask]

        rows = np.flatnonzero(lengths > MAX_ROUNDS)
        long_sequences = [
            symbols[offsets[row] : offsets[row + 1]].tolist() for row in rows
        ]
        for start, merged in zip(
            starts[rows],
            self._pairs.merge_long(long_sequences, np.arange(self._pad)),
            strict=True,
        ):
            ids[start : start + len(merged)] = merged

        is_token = ids != self._pad
        return ids[is_token], lengths_to_offsets(
            segment_sums(is_token, offsets, np.int64)
        )

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row and pad the result to the original width."""
        result, active_rows = np.full_like(matrix, self._pad), np.arange(len(matrix))
        # Pad one column on each side so that every pair has two neighbours.
        symbols = np.pad(matrix, ((0, 0), (1, 1)), constant_values=self._pad)
        ranks = self._pairs.lookup(symbols[:, :-1], symbols[:, 1:])
        while len(active_rows):
            merge_pos = ranks.argmin(axis=1)
            token = ranks[np.arange(len(active_rows)), merge_pos]
            can_merge = token != self._pad
            result[active_rows[~can_merge], : symbols.shape[1] - 2] = symbols[
                ~can_merge, 1:-1
            ]
            symbols, ranks, active_rows, merge_pos, token = (
                array[can_merge]
                for array in (symbols, ranks, active_rows, merge_pos, token)
            )

            rows = np.arange(len(active_rows))
            prefix_mask = np.arange(ranks.shape[1]) <= merge_pos[:, None]
            symbols = np.where(prefix_mask, symbols[:, :-1], symbols[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            symbols[rows, merge_pos] = token
            ranks[rows, merge_pos - 1] = self._pairs.lookup(
                symbols[rows, merge_pos - 1], token
            )
            ranks[rows, merge_pos] = self._pairs.lookup(
                token, symbols[rows, merge_pos + 1]
            )
        return result


def encode(
    docs: DataFrame, vocabulary: ByteVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids`, matching tiktoken's encoding of the full text without special tokens.

    Null and empty texts produce no ids, and ties between pairs merge leftmost first. All rows, including duplicates,
    keep their other columns; an existing `token_ids` column is replaced. The letter and number classes in the split
    pattern follow the Unicode version of the installed tiktoken.
    """
    return docs.withColumn(
        "token_ids",
        apply_in_slices(
            vocabulary.encode,
            "array<int>",
            sanitize_text(text_col),
            limit=2 * SLICE_BYTES,
        ),
    )


def decode(
    df: DataFrame, vocabulary: ByteVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace `decoded` with the ids decoded to bytes. A null list, null id or unknown id produces null."""
    return df.withColumn(
        "decoded",
        apply_in_slices(
            vocabulary.decode, "binary", col(ids_col).cast("array<bigint>")
        ),
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: ByteVocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF to avoid sending the ids to the JVM and back."""
    result_schema = "token_ids array<int>, decoded binary"
    return with_struct_fields(
        docs,
        apply_in_slices(
            vocabulary.round_trip,
            result_schema,
            sanitize_text(text_col),
            limit=2 * SLICE_BYTES,
        ),
    )
