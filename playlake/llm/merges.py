"""Merge table shared by both byte-pair encoding (BPE) tokenizers."""

import heapq
from collections.abc import Mapping

import numpy as np

# Merging one pair per round is quadratic in sequence length, so longer sequences fall back to a heap.
MAX_ROUNDS = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


class PairTable:
    """An open-addressing hash table that maps a pair of adjacent symbols to their merged token.

    `symbols` and `tokens` map their text to IDs below `sentinel_id`, which marks padding and unmergeable pairs.
    """

    def __init__(self, symbols: Mapping, tokens: Mapping, sentinel_id: int):
        pairs = {
            symbols[token[:split]] << 32 | symbols[token[split:]]: token_id
            for token, token_id in tokens.items()
            for split in range(1, len(token))
            if token[:split] in symbols and token[split:] in symbols
        }
        bits = (3 * len(pairs) + 1).bit_length()
        self.none = sentinel_id
        self._shift = np.uint64(64 - bits)
        self._mask = 2**bits - 1
        keys = [_EMPTY_SLOT] * 2**bits
        merged_ids = [sentinel_id] * 2**bits
        for key, slot in zip(
            pairs, self._slots(np.array(list(pairs), np.int64)).tolist(), strict=True
        ):
            while keys[slot] != _EMPTY_SLOT:
                slot = (slot + 1) & self._mask
            keys[slot], merged_ids[slot] = key, pairs[key]
        self._keys = np.array(keys, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or `self.none` if the pair cannot be merged."""
        query_keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(query_keys)
        stored_keys = self._keys.take(slots)
        collisions = np.flatnonzero(
            (stored_keys != query_keys) & (stored_keys != _EMPTY_SLOT)
        )
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & self._mask
            stored_keys = self._keys.take(slots[collisions])
            collisions = collisions[
                (stored_keys != query_keys[collisions]) & (stored_keys != _EMPTY_SLOT)
            ]
        return self._merged.take(slots).reshape(left.shape)

    def merge_long(
        self, sequences: list[list[int]], ranks: np.ndarray
    ) -> list[list[int]]:
        """Apply all BPE merges to each sequence in O(n log n), lowest rank first and leftmost on ties."""
        if not sequences:
            return []
        occupied = self._keys != _EMPTY_SLOT
        merged_ids = self._merged[occupied]
        ranked_tokens = zip(
            ranks[merged_ids].tolist(), merged_ids.tolist(), strict=True
        )
        merge_rules = dict(
            zip(self._keys[occupied].tolist(), ranked_tokens, strict=True)
        )
        return [
            _merge_by_heap(sequence, merge_rules, self.none) for sequence in sequences
        ]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH_MULTIPLIER >> self._shift).view(np.int64)


def _merge_by_heap(
    sequence: list[int], merge_rules: dict[int, tuple[int, int]], sentinel_id: int
) -> list[int]:
    symbols = [sentinel_id, *sequence, sentinel_id]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    heap: list[tuple[int, int, int]] = []

    def get_pair_key(pos: int) -> int:
        return symbols[pos] << 32 | symbols[next_pos[pos]]

    def push_candidate(pos: int) -> None:
        if (key := get_pair_key(pos)) in merge_rules:
            heapq.heappush(heap, (merge_rules[key][0], pos, key))

    for pos in range(1, len(sequence)):
        push_candidate(pos)
    while heap:
        _, pos, key = heapq.heappop(heap)
        if get_pair_key(pos) == key:
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = merge_rules[key][1], sentinel_id
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return [symbol for symbol in symbols if symbol != sentinel_id]
