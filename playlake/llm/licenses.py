"""License detection using dictionary compression.

Blocks of words around license keywords are compressed with zstandard, once without a dictionary and once with each
template as a raw dictionary. If a block contains the template, its compressed size drops by nearly the template's
length. Templates are ranked by bytes saved, and candidates are verified by word-level alignment, which also gives the
exact differences in wording.

Blocks come in a few sizes and overlap by half, so each notice is fully contained in some block. No shuffle is needed.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from playlake.llm.columns import SLICE_BYTES, apply_in_slices, sanitize_text
from playlake.llm.license_templates import (
    LICENSE_KEYWORDS,
    SIGNIFICANT_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

# Maximum fraction of a template's words that may differ in a match.
TOLERANCE = 0.1

# A template is a candidate for a block if it saves at least this fraction of the bytes it saves on its own text.
MIN_SAVINGS_RATIO = 0.4

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MIN_STRIDE = 16
_STEPS_AT_ONCE = 64

# Keeps every block compressible. Otherwise zstandard may store a block uncompressed, which hides small savings.
_PADDING = bytes(64)

_FINDINGS_SCHEMA = """array<struct<
    license:string, terms:string, start:int, end:int, saved_bytes:int, missing:array<string>, added:array<string>
>>"""


class Finding(NamedTuple):
    """A license match at code points `start` to `end`, with the words `missing` from and `added` to its template."""

    license: str
    terms: str
    start: int
    end: int
    saved_bytes: int
    missing: list[str]
    added: list[str]


_FINDING_TYPES = (*[pa.string()] * 2, *[pa.int32()] * 3, *[pa.list_(pa.string())] * 2)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(zip(Finding._fields, _FINDING_TYPES, strict=True))
)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    tolerance: float = TOLERANCE,
    text: str = "text",
) -> DataFrame:
    """Add or replace `licenses` with a `Finding` for each template match in the full text, ordered by position.

    Matching ignores case, punctuation and line breaks. Up to a `tolerance` fraction of a template's words may differ,
    excluding `SIGNIFICANT_WORDS` and the template's numbers. When matches overlap, the one matching the most words is
    kept; ties are broken by most bytes saved, then by license name. Null and empty texts have no findings. All rows,
    including duplicates, and all other columns are preserved. Raises ValueError if a template has no word starting
    with one of the lowercase keyword prefixes in `cues`.
    """
    for template in templates:
        if not any(word.startswith(tuple(cues)) for word in _tokenize(template.text)):
            raise ValueError(
                f"A template of {template.license} has no cue and could never be found"
            )
    keyword_pattern = rf"(?:^|[^\p{{L}}\p{{N}}])(?:{'|'.join(map(re.escape, cues))})"

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _LicenseScanner(templates, tuple(cues), tolerance)
        findings = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, keyword_pattern, ignore_case=True)
        ).to_pylist():
            findings[row] = scanner.findings(texts[row].as_py())
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    return docs.withColumn(
        "licenses",
        apply_in_slices(
            scan_batch, _FINDINGS_SCHEMA, sanitize_text(text), limit=16 * SLICE_BYTES
        ),
    )


def align_words(
    pattern: list[str], words: list[str]
) -> tuple[int, int, int, list[str], list[str]]:
    """Align `pattern` to the closest span of `words`. Return (edit distance, start, end, missing, added)."""
    word_ids = {word: idx for idx, word in enumerate(pattern)}
    encoded = np.array([word_ids.get(word, -1) for word in words])
    positions = np.arange(len(words) + 1)
    distances = np.zeros((len(pattern) + 1, len(words) + 1), np.int64)
    for row, word in enumerate(pattern):
        costs = distances[row] + 1
        costs[1:] = np.minimum(
            costs[1:], distances[row, :-1] + (encoded != word_ids[word])
        )
        distances[row + 1] = np.minimum.accumulate(costs - positions) + positions

    end = int(distances[-1].argmin())
    row = len(pattern)
    column = end
    missing = []
    added = []
    while row:
        is_mismatch = not column or pattern[row - 1] != words[column - 1]
        is_aligned = (
            column > 0
            and distances[row, column] == distances[row - 1, column - 1] + is_mismatch
        )
        is_deletion = (
            not is_aligned and distances[row, column] == distances[row - 1, column] + 1
        )
        if is_aligned or is_deletion:
            row -= 1
            missing += [pattern[row]] if is_mismatch or is_deletion else []
        if not is_deletion:
            column -= 1
            added += [words[column]] if is_mismatch or not is_aligned else []
    return int(distances[-1, end]), column, end, missing[::-1], added[::-1]


class _TemplateDictionary:
    """Wraps a license template as a raw zstandard dictionary."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.template = template
        self.words = _tokenize(template.text)
        template_block = _encode_block(self.words)
        self._compressor = _compressor(template_block.removesuffix(_PADDING))
        self.own_saving = self.saving(
            template_block, len(baseline_compressor.compress(template_block))
        )

    def saving(self, block: bytes, baseline_size: int) -> int:
        return baseline_size - len(self._compressor.compress(block))


class _LicenseScanner:
    """Scans text for licenses, grouping template dictionaries by the block stride that their length requires."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: tuple[str, ...],
        tolerance: float,
    ):
        self._cues = cues
        self._tolerance = tolerance
        self._plain = _compressor(None)
        self._by_step: dict[int, list[_TemplateDictionary]] = {}
        for template in templates:
            dictionary = _TemplateDictionary(template, self._plain)
            stride = _MIN_STRIDE
            while stride < len(dictionary.words) * (1 + tolerance):
                stride *= 4
            self._by_step.setdefault(stride, []).append(dictionary)

    def findings(self, text: str) -> list[Finding]:
        """Return non-overlapping matches in `text`. Words are read in chunks, with lookahead for the final blocks."""
        max_stride = max(self._by_step, default=_MIN_STRIDE)
        chunk_size = max_stride * _STEPS_AT_ONCE
        span_iter = (match.span() for match in _WORD_PATTERN.finditer(text))
        spans = list(islice(span_iter, max_stride))
        matches = []
        while spans:
            spans += islice(span_iter, chunk_size)
            matches += self._scan(text, spans, chunk_size)
            spans = spans[chunk_size:]

        selected, covered = [], np.zeros(len(text), bool)
        for _, finding in sorted(
            matches, key=lambda pair: (-pair[0], -pair[1].saved_bytes, pair[1])
        ):
            if not covered[finding.start : finding.end].any():
                covered[finding.start : finding.end] = True
                selected.append(finding)
        return sorted(selected, key=lambda finding: finding.start)

    def _scan(
        self, text: str, spans: list[tuple[int, int]], chunk_size: int
    ) -> Iterator[tuple[int, Finding]]:
        """Yield verified matches from blocks that contain a keyword and start in the first `chunk_size` word spans."""
        words = [text[start:end].lower() for start, end in spans]
        keyword_indices = [
            idx for idx, word in enumerate(words) if word.startswith(self._cues)
        ]
        for stride, dictionaries in self._by_step.items():
            for block_start in {
                max(idx // stride - lookback, 0) * stride
                for idx in keyword_indices
                for lookback in (0, 1)
            }:
                if block_start < chunk_size:
                    block = slice(block_start, block_start + 2 * stride)
                    yield from self._confirmed(words[block], spans[block], dictionaries)

    def _winners(
        self, words: list[str], dictionaries: list[_TemplateDictionary]
    ) -> list[tuple[int, _TemplateDictionary]]:
        block = _encode_block(words)
        baseline_size = len(self._plain.compress(block))
        savings = (
            (dictionary.saving(block, baseline_size), dictionary)
            for dictionary in dictionaries
        )
        candidates = (
            pair
            for pair in savings
            if pair[0] >= MIN_SAVINGS_RATIO * pair[1].own_saving
        )
        return sorted(candidates, key=lambda pair: -pair[0])

    def _confirmed(
        self,
        words: list[str],
        spans: list[tuple[int, int]],
        dictionaries: list[_TemplateDictionary],
    ) -> Iterator[tuple[int, Finding]]:
        """Verify a block's candidates and yield (score, finding), scored as template words minus twice the edits."""
        for saved_bytes, dictionary in self._winners(words, dictionaries):
            (license_id, category, _), template_words, unmatched_words = (
                dictionary.template,
                dictionary.words,
                list(words),
            )
            while True:
                edits, start, end, missing, added = align_words(
                    template_words, unmatched_words
                )
                if edits > self._tolerance * len(template_words) or edits == len(
                    template_words
                ):
                    break
                unmatched_words[start:end] = [""] * (end - start)
                if SIGNIFICANT_WORDS.isdisjoint([*missing, *added]) and not any(
                    map(str.isdigit, missing)
                ):
                    finding = Finding(
                        license_id,
                        category,
                        spans[start][0],
                        spans[end - 1][1],
                        saved_bytes,
                        missing,
                        added,
                    )
                    yield len(template_words) - 2 * edits, finding


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _encode_block(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode() + _PADDING


def _compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    """Build a compressor with an optional raw dictionary.

    The fast strategy with a target length disables literal compression, so each matched byte saves a full byte.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=6,
        hash_log=12,
        window_log=15,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)
