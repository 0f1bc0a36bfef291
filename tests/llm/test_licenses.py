"""Tests for detecting license statements embedded in synthetic text."""

import pytest

from playlake.llm import queries
from playlake.llm.license_templates import TEMPLATES, LicenseTemplate
from playlake.llm.licenses import align_words, with_licenses
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def scan_licenses(spark, texts, **options):
    return collect_by_doc_id(
        with_licenses(
            with_conflicting_columns(make_documents_df(spark, texts), "licenses"),
            **options,
        ),
        "licenses",
    )


def test_identifies_each_template_at_any_offset(spark):
    cases = [
        (template, num_words)
        for template in TEMPLATES
        for num_words in (0, 3, 15, 16, 60, 250)
    ]
    texts = [
        f"{random_text(num_words, num_words)} {template.text} {random_text(1, num_words % 7 * 20)}"
        for template, num_words in cases
    ]
    actual = [
        [(finding.license, finding.missing, finding.added) for finding in findings]
        for findings in scan_licenses(spark, texts)
    ]
    assert actual == [[(template.license, [], [])] for template, _ in cases]


def test_differences_in_wording_are_reported(spark):
    reworded = MIT.replace("any person", "anybody").replace(
        "furnished", "duly furnished"
    )
    reworded = reworded.upper().replace("\n", "\n # ")
    ((finding,),) = scan_licenses(spark, [reworded])
    assert (finding.license, finding.missing, finding.added) == (
        "MIT",
        ["any", "person"],
        ["anybody", "duly"],
    )
    assert (
        reworded[finding.start : finding.end].startswith("PERMISSION")
        and finding.saved_bytes > 300
    )


def test_ignores_negated_truncated_and_incidental_matches(spark):
    texts = [
        MIT.replace("hereby", "hereby not"),
        MIT[:200],
        "under the GNU General Public License, version 7",
    ]
    assert (
        scan_licenses(spark, [*texts, "a driving license is reserved for adults"])
        == [[]] * 4
    )


def test_handles_edge_case_texts_and_repeated_statements(spark):
    notice = "All rights reserved. "
    *edge_case_findings, long_text_findings = scan_licenses(
        spark,
        [*ODD_TEXTS, f"😀 {notice * 2}{ODD_TEXTS[-1]} Released under CC BY-SA 4.0"],
    )
    assert edge_case_findings == [[]] * len(ODD_TEXTS)
    assert [(finding.terms, finding.start) for finding in long_text_findings[:2]] == [
        ("reserved", 2),
        ("reserved", 23),
    ]
    assert [finding.license for finding in long_text_findings[2:]] == ["CC-BY-SA-4.0"]


def test_custom_templates_require_a_keyword(spark):
    custom_templates = [
        LicenseTemplate("House", "reserved", "for internal reading in this house")
    ]
    ((finding,),) = scan_licenses(
        spark,
        ["For internal reading in this house!"],
        templates=custom_templates,
        cues=["internal"],
    )
    assert finding.license == "House"
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(spark, [""], templates=custom_templates)


def test_word_alignment():
    assert align_words(list("abcde"), list("xxabzcexx")) == (
        2,
        2,
        7,
        ["c", "d"],
        ["z", "c"],
    )
    assert align_words(list("abc"), list("bc")) == (1, 0, 2, ["a"], [])


def test_sample_licenses_match_substring_search(spark, large_data):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    expected = [
        ",".join(name for name, phrase in notices.items() if phrase in text)
        for text in read_sample_texts(large_data)
    ]
    assert (
        collect_by_doc_id(queries.license_scan(spark, large_data), "licenses")
        == expected
    )
