"""Normalize texts into bounded, overlapping windows of case-folded code points."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from playlake.llm.ragged import WINDOW, to_code_points, lengths_to_offsets, segment_sums

_SPACE = ord(" ")


class NormalizedWindow(NamedTuple):
    """One chunk per text, delimited by `offsets`. Its first `repeated` code points overlap the previous window."""

    codes: np.ndarray
    offsets: np.ndarray
    repeated: np.ndarray

    def joined(self) -> str:
        return self.codes.tobytes().decode("utf-32-le")


def iter_normalized_windows(
    texts: Sequence[str], keep: Callable[[str], bool], overlap: int
) -> Iterator[NormalizedWindow]:
    """Yield windows of case-folded, space-padded texts, collapsing runs of characters that fail `keep` to one space.

    Each window contains the last `overlap` code points of the previous one, then the next `WINDOW` characters of each
    text. Any substring of up to `overlap` + 1 code points is therefore fully contained in some window. `overlap` must
    be at least 1.
    """
    window, tails = None, [""] * len(texts)
    for start in range(0, max(map(len, texts), default=0) + 1, WINDOW):
        if window:
            previous_text = window.joined()
            tails = [
                previous_text[max(begin, end - overlap) : end]
                for begin, end in pairwise(window.offsets)
            ]
        chunks = [
            f"{tail or ' '}{text[start : start + WINDOW].casefold()}{' ' if start + WINDOW > len(text) else ''}"
            for tail, text in zip(tails, texts, strict=True)
        ]
        window = NormalizedWindow(
            *_collapse_separators(chunks, keep),
            np.array([len(tail) for tail in tails], np.int64),
        )
        yield window


def _collapse_separators(
    texts: Sequence[str], keep: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets([len(text) for text in texts])
    codes = to_code_points("".join(texts))
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup_table = np.zeros(unique_codes.max(initial=0) + 1, np.uint32)
    lookup_table[unique_codes] = [
        code if keep(chr(code)) else _SPACE for code in unique_codes.tolist()
    ]
    codes = lookup_table.take(codes)
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return codes[keep_mask], lengths_to_offsets(
        segment_sums(keep_mask, offsets, np.int64)
    )
