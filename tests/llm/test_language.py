"""Tests for language identification on held-out documents and edge cases."""

import zlib

import pytest
from pyspark.sql.functions import col, lit, when

from playlake.llm import queries
from playlake.llm.inputs import read_table
from playlake.llm.language import drop_rejected, fit_language_model, with_language
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_rows,
    read_sample_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return fit_language_model(
        read_table(spark, medium_data, "documents"), sample_size=100
    )


def test_held_out_documents_are_identified_and_kept(spark, medium_data):
    rows = sorted(queries.document_languages(spark, medium_data).collect())
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows
    ]
    pairs = list(zip(rows, read_sample_rows(medium_data), strict=True))
    is_correct = [
        row.lang_pred == document["lang"] for row, document in pairs if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97 and all(
        0 < row.score <= 1 for row in rows
    )
    # Only the sample's junk documents, which repeat a handful of words, may be rejected.
    assert all(
        len(set(document["text"].split())) < 20
        for row, document in pairs
        if row.rejected
    )


def test_each_language_has_several_centroids(model):
    assert all(
        list(model.labels).count(language) > 1 for language in ("de", "en", "es", "fr")
    )


def test_model_is_independent_of_partitioning(spark, medium_data, model):
    refit_model = fit_language_model(
        read_table(spark, medium_data, "documents").repartition(5), sample_size=100
    )
    assert (
        refit_model.centroids == model.centroids
    ).all() and refit_model.usual == model.usual


def test_unknown_languages_are_rejected(spark, medium_data, model):
    texts = [
        read_sample_texts(medium_data)[0],
        random_text(1, 200, "абвгдежзиклмн"),
        random_text(2, 200, "kwzyqxvjp"),
        None,
        "42",
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "prediction")
    assert drop_rejected(docs, model).collect() == docs.filter("doc_id = 0").collect()


def test_handles_edge_case_texts(spark, model):
    rows = with_language(
        with_conflicting_columns(make_documents_df(spark, ODD_TEXTS), "score", "lang"),
        model,
    ).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.labels and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_prediction_uses_full_text(spark, medium_data, model):
    rows = read_sample_rows(medium_data)
    german, french = (
        " ".join(row["text"] for row in rows if row["lang"] == language)
        for language in ("de", "fr")
    )
    text = german[:3000] + french
    assert collect_by_doc_id(
        with_language(make_documents_df(spark, [text]), model), "lang_pred"
    ) == ["fr"]


def test_model_is_robust_to_mislabeled_cluster(spark):
    texts = [
        random_text(doc_id, 80, "abcdef" if doc_id < 100 else "uvwxyz")
        for doc_id in range(200)
    ]
    docs = make_documents_df(spark, texts).withColumn(
        "lang", when(col("doc_id") < 110, "first").otherwise("second")
    )
    assert (
        collect_by_doc_id(
            with_language(docs, fit_language_model(docs, centroids=8)), "lang_pred"
        ).count("second")
        >= 90
    )


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    docs = make_documents_df(spark, ["some words", "123"]).withColumn(
        "lang", lit(None).cast("string")
    )
    rows = (
        with_language(docs, fit_language_model(docs))
        .orderBy("doc_id")
        .select("lang_pred", "rejected")
        .collect()
    )
    assert rows == [("und", False), ("und", True)]
