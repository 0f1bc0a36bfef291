"""Token counting for SentencePiece BPE models, using vectorized rank-ordered merges on ragged arrays.

Each slice of texts is split into pre-tokens, and the distinct pre-tokens are stored in one flat array. Each round
merges the lowest-rank pair of every pre-token at once. A pre-token with no mergeable pair is removed from the array,
and its remaining symbols are counted. No shuffle is needed.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from playlake.llm.columns import SLICE_BYTES, apply_in_slices, sanitize_text
from playlake.llm.merges import MAX_ROUNDS, PairTable
from playlake.llm.ragged import (
    to_binary_array,
    to_code_points,
    flatten_bytes,
    lengths_to_offsets,
    segment_sums,
)

# The character SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"

_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_NO_RANK = 2**30


def with_token_counts(
    docs: DataFrame, model_path: str | Path, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count of each full text, excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens, strings such as `<s>` are treated as plain text, and pairs with equal scores
    merge leftmost first. Duplicate rows and other columns are preserved; an existing `n_tokens` column is overwritten.
    Raises ValueError unless the model is BPE with byte fallback and no normalisation.
    """
    content = sanitize_text(text)
    model_input = when(content == "", content).otherwise(concat(lit(" "), content))
    model_input = replace(model_input, lit(WORD_BOUNDARY_MARKER), lit(" "))
    return docs.withColumn(
        "n_tokens",
        apply_in_slices(
            SentencePieceCounter(model_path).count,
            "bigint",
            model_input,
            limit=2 * SLICE_BYTES,
        ),
    )


class SentencePieceCounter:
    """A token counter that stores a SentencePiece model's vocabulary as arrays.

    Symbols 1 to 4 represent out-of-vocabulary characters of that many bytes. A symbol's weight is the number of tokens
    it produces: one for a piece, otherwise one per byte.
    """

    def __init__(self, model_path: str | Path):
        scores = _read_scores(model_path)
        characters = sorted(set("".join(scores)))
        symbol_ids = {
            symbol: symbol_id
            for symbol_id, symbol in enumerate(dict.fromkeys([*characters, *scores]), 5)
        }
        self._end = len(symbol_ids) + 5
        self._pairs = PairTable(
            symbol_ids, {piece: symbol_ids[piece] for piece in scores}, self._end
        )
        self._weights = np.array(
            [
                *range(5),
                *(
                    1 if symbol in scores else len(symbol.encode())
                    for symbol in symbol_ids
                ),
                0,
            ]
        )

        self._ranks = np.full(self._end + 1, _NO_RANK, np.int64)
        _, ranks = np.unique([-score for score in scores.values()], return_inverse=True)
        self._ranks[[symbol_ids[piece] for piece in scores]] = ranks

        code_points = np.arange(
            max(ord(characters[-1]), _UTF8_LENGTH_THRESHOLDS[-1]) + 2
        )
        self._by_code = (
            1 + np.searchsorted(_UTF8_LENGTH_THRESHOLDS, code_points, side="right")
        ).astype(np.int32)
        self._by_code[[ord(char) for char in characters]] = [
            symbol_ids[char] for char in characters
        ]

        data, offsets = flatten_bytes(pa.array(list(scores)))
        self._cuts = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        self._cuts[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = False

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Texts must already start with the model's leading space."""
        data, offsets = flatten_bytes(texts)
        # Split pre-tokens between characters whose adjacent bytes form a pair found in no piece, as they cannot merge.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(_byte_pairs(data))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = to_binary_array(data, boundaries).dictionary_encode()
        counts = self._count_distinct(pre_tokens.dictionary)
        return pa.array(
            segment_sums(
                counts.take(pre_tokens.indices.to_numpy()),
                np.searchsorted(boundaries, offsets),
            )
        )

    def _count_distinct(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(pre_tokens)
        lengths = segment_sums(data & 0xC0 != 0x80, offsets, np.int64)
        symbols = self._by_code.take(
            to_code_points(data.tobytes().decode()), mode="clip"
        )
        counts = np.zeros(len(lengths), np.int64)
        is_short = lengths <= MAX_ROUNDS
        starts = lengths_to_offsets(lengths)
        counts[is_short] = self._merge_in_rounds(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        long_sequences = [
            symbols[starts[i] : starts[i + 1]].tolist()
            for i in np.flatnonzero(~is_short)
        ]
        counts[~is_short] = [
            self._weights[merged].sum()
            for merged in self._pairs.merge_long(long_sequences, self._ranks)
        ]
        return counts

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges until no mergeable pair remains, and return each sequence's token count."""
        counts = np.zeros(len(lengths), np.int64)
        active_idx = np.arange(len(lengths))
        symbols = np.insert(symbols, lengths_to_offsets(lengths)[1:], self._end)
        lengths = lengths + 1
        merged = self._pairs.lookup(symbols, np.roll(symbols, -1))
        while len(active_idx):
            starts = lengths_to_offsets(lengths)[:-1]
            best_pairs = np.minimum.reduceat(
                self._ranks.take(merged) << 32 | np.arange(len(merged)), starts
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            counts[active_idx] = np.add.reduceat(self._weights.take(symbols), starts)

            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[merge_idx] = merged[merge_idx]
            merged[merge_idx] = self._pairs.lookup(
                symbols[merge_idx], symbols[merge_idx + 2]
            )
            merged[merge_idx - 1] = self._pairs.lookup(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = False
            symbols = symbols[keep_mask]
            merged = merged[keep_mask]
            active_idx = active_idx[can_merge]
            lengths = lengths[can_merge] - 1
        return counts


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _read_scores(model_path: str | Path) -> dict[str, float]:
    """Return the score of each non-special piece, with word boundary markers replaced by spaces."""
    processor = SentencePieceProcessor(model_file=str(model_path))
    piece_ids = range(processor.get_piece_size())
    special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
    scores = {
        processor.id_to_piece(piece_id).replace(
            WORD_BOUNDARY_MARKER, " "
        ): processor.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    }
    probe = " ﬁ  é\t"
    preserves_text = processor.normalize(probe) == f" {probe}".replace(
        " ", WORD_BOUNDARY_MARKER
    )
    has_bpe_ranks = all(score.is_integer() for score in scores.values()) and not any(
        map(processor.is_unused, piece_ids)
    )
    if not (
        preserves_text and has_bpe_ranks and any(map(processor.is_byte, piece_ids))
    ):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and without normalisation"
        )
    return scores
