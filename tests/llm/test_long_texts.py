"""Tests that windowed processing of long texts preserves results and uses little memory beyond the text itself."""

import re
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import folding, language, licenses, simhash
from playlake.llm.decontamination import ERROR_RATE, ItemMatcher
from playlake.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES
from tests.llm.corpus import random_text

TEXTS = st.lists(st.text("aBß İ.1\n語", max_size=40), min_size=1)


def scan_licenses(text):
    return licenses._LicenseScanner(
        TEMPLATES, tuple(LICENSE_KEYWORDS), licenses.TOLERANCE
    ).findings(text)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 9), st.integers(1, 9))
def test_windows_minus_overlap_reconstruct_normalized_text(texts, window_size, overlap):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folding, "WINDOW", window_size)
        windows = list(folding.iter_normalized_windows(texts, str.isalnum, overlap))
    for i, text in enumerate(texts):
        parts = (
            window.joined()[
                window.offsets[i] + window.repeated[i] : window.offsets[i + 1]
            ]
            for window in windows
        )
        assert "".join(parts) == re.sub(r"[\W_]+", " ", f" {text.casefold()} ")


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 9))
def test_ngram_counts_are_independent_of_window_size(texts, window_size):
    def compute_ngram_counts():
        vectors, lengths = language._count_ngrams(texts)
        return [
            array.tolist()
            for array in (vectors.features, vectors.weights, vectors.offsets, lengths)
        ]

    expected = compute_ngram_counts()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folding, "WINDOW", window_size)
        assert compute_ngram_counts() == expected


def test_detects_licenses_across_chunk_boundaries(monkeypatch):
    text = " ".join(
        f"{random_text(seed, 37)} {template.text}"
        for seed, template in enumerate(TEMPLATES)
    )
    monkeypatch.setattr(licenses, "_STEPS_AT_ONCE", len(text))
    expected = scan_licenses(text)
    monkeypatch.setattr(licenses, "_STEPS_AT_ONCE", 1)
    assert scan_licenses(text) == expected and len(expected) >= len(TEMPLATES)


@pytest.mark.parametrize(
    "work",
    [
        lambda text: language._count_ngrams([text]),
        lambda text: ItemMatcher([(1, random_text(2, 30))], ERROR_RATE).search(
            pa.array([text])
        ),
        lambda text: simhash._fingerprint_bytes(text.encode(), simhash.SHINGLE_WORDS),
        scan_licenses,
    ],
    ids=["languages", "leaks", "fingerprints", "licenses"],
)
def test_peak_memory_growth_per_character_is_bounded(work):
    def measure_peak_memory(text):
        tracemalloc.start()
        try:
            work(text)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    text = random_text(1, 1000) * 100
    assert measure_peak_memory(text * 2) - measure_peak_memory(text) < 4 * len(text)
