"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from playlake.llm.ragged import WINDOW

# The split pattern used by GPT-2 and the vocabularies based on it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each class that grows between Unicode versions uses one of its oldest members as a placeholder.
# The unclassified placeholder belongs to none of these classes.
_CLASS_PLACEHOLDERS = {
    r"\p{L}": chr(0x4E00),
    r"\p{M}": chr(0x0301),
    r"\p{N}": chr(0x00B2),
}
_UNCLASSIFIED_PLACEHOLDER = chr(0xE000)

# The planes in which Unicode adds characters to those classes, excluding surrogates.
_VERSION_DEPENDENT_RANGES = (range(0xD800), range(0xE000, 0x40000))


class PreTokenizer:
    """Regex pre-tokenizer that produces the same matches as tiktoken.

    The `regex` module and tiktoken may use different Unicode versions. During matching, any character they classify
    differently is replaced with a placeholder from the class that tiktoken assigns to it.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()
        self._any_disputed = _build_character_class(sorted(self._stand_ins))

    def split(self, texts: pa.Array) -> list[Iterator[list[str]]]:
        """Return an iterator per text that yields one or more batches of at most `WINDOW` pre-tokens."""
        needs_placeholders = pc.match_substring_regex(texts, self._any_disputed)
        return list(
            map(self._matches, texts.to_pylist(), needs_placeholders.to_pylist())
        )

    def _matches(self, text: str, needs_placeholders: bool) -> Iterator[list[str]]:
        if len(text) <= WINDOW and not needs_placeholders:
            yield self._pattern.findall(text)
            return
        matches = self._pattern.finditer(
            text.translate(self._stand_ins) if needs_placeholders else text
        )
        while (
            len(
                batch := [
                    text[match.start() : match.end()]
                    for match in islice(matches, WINDOW)
                ]
            )
            == WINDOW
        ):
            yield batch
        yield batch


def _stand_ins() -> dict[int, str]:
    """Build a `str.translate` table of placeholders that make `regex` classify every character as tiktoken does."""
    characters = "".join(map(chr, chain(*_VERSION_DEPENDENT_RANGES)))
    byte_ranks = {bytes([value]): value for value in range(256)}
    unclassified_map = {_UNCLASSIFIED_PLACEHOLDER: _UNCLASSIFIED_PLACEHOLDER}
    classified_map = {}
    for class_pattern, placeholder in _CLASS_PLACEHOLDERS.items():
        # An encoding without merges returns the bytes of whatever its pattern matches.
        probe = tiktoken.Encoding(
            "probe",
            pat_str=class_pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(bytes(probe.encode_ordinary(characters)).decode())
        regex_chars = set(regex.findall(class_pattern, characters))
        unclassified_map |= dict.fromkeys(
            regex_chars - tiktoken_chars, _UNCLASSIFIED_PLACEHOLDER
        )
        classified_map |= dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return str.maketrans(unclassified_map | classified_map)


def _build_character_class(code_points: list[int]) -> str:
    """Build an RE2 character class from sorted code points, merging consecutive ones into ranges."""
    runs = (
        [code for _, code in run]
        for _, run in groupby(
            enumerate(code_points), key=lambda pair: pair[1] - pair[0]
        )
    )
    return "[" + "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs) + "]"
