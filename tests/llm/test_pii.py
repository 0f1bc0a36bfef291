"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import queries
from playlake.llm.pii import (
    estimate_reliabilities,
    fit_span_model,
    redact,
    with_pii_spans,
)
from playlake.llm.pii_patterns import find_base_spans
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    read_sample_texts,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    doubled = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(extract_digits(doubled)) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

TEXT_FRAGMENTS = [
    *"a@._+- (0é",
    "a@b.c",
    "1.",
    "255",
    "256",
    "4111",
    "1111",
    "+1",
    "0000",
]

REDACTIONS = {
    "write to jo.ann+x@mail.example.org today": "write to [EMAIL] today",
    "😀 from 10.0.0.255, card 4111 1111 1111 1111.": "😀 from [IP], card [CARD].",
    "ring +1 (555) 010-0199": "ring [PHONE]",
    "+1 (555) 010-0199 190.137.223.204": "[TELEPHONE] [IP]",
    "contact jo [at] example [dot] org": "contact [MAILBOX]",
    "server 2a00:1450:4001:81b::200e is down": "server [HOST] is down",
    "card number 4111111111111112 was mistyped": "card number [ACCOUNT] was mistyped",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
    "call (555) 010-0199 or 555-010-0198": "call [TELEPHONE] or [TELEPHONE]",
    "SSN 123-45-6789": "SSN [SSN]",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "with AKIA" + "EXAMPLEX" * 2: "with [SECRET]",
    "Ask Mary Smith at 12 Example Street.": "Ask [NAME] at [ADDRESS].",
}
PII_FREE_TEXTS = [
    "order 1700000000001 shipped at 12:30:45 on 2025-03-01",
    "version 1.2.3.400 of Open Office, see page 12 Final Remarks",
    "Donaudampfschifffahrtsgesellschaft counted 1 234 567 guests",
]


def find_reference_spans(text):
    spans = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40))
def test_base_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert sorted(span[:3] for span in find_base_spans(text)) == sorted(
        find_reference_spans(text)
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracy, true_labels, -true_labels) * (
        rng.random((20_000, 4)) < 0.8
    )
    assert estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))[
        0
    ] == pytest.approx(accuracy, abs=0.02)


def test_redacts_only_pii(spark):
    clean_texts = [*PII_FREE_TEXTS, *ODD_TEXTS, "x" * 300_000 + " @", "7" * 100_000]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*REDACTIONS, *clean_texts]), "spans"
    )
    redacted_df = redact(docs, fit_span_model(docs))
    assert redacted_df.columns == docs.columns and collect_by_doc_id(
        redacted_df, "text"
    ) == [*REDACTIONS.values(), *clean_texts]


def test_preserves_overlapping_base_spans_at_end_of_long_text(spark):
    offset = len(ODD_TEXTS[-1])
    docs = with_conflicting_columns(
        make_documents_df(spark, [ODD_TEXTS[-1] + "1.2.3.4@5.6.7.8", None]), "spans"
    )
    spans = collect_by_doc_id(with_pii_spans(docs, fit_span_model(docs)), "spans")
    assert [
        [(kind, start - offset, end - offset) for kind, start, end, *_ in doc_spans]
        for doc_spans in spans
    ] == [
        [("email", 0, 15), ("ip", 0, 7), ("ip", 8, 15)],
        [],
    ]


def test_sample_spans_match_reference_patterns(spark, medium_data):
    rows = sorted(queries.personal_data(spark, medium_data).collect())
    for row, text in zip(rows, read_sample_texts(medium_data), strict=True):
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == len(
            re.findall('"[0-9a-f]{40}"', text.lower())
        )
        assert re.search("[0-9@]", text) or not row.spans
