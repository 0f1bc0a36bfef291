"""Tests for the corpus pipeline on injected test documents, and for every query on empty tables."""

import inspect

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from playlake.llm import queries
from playlake.llm.byte_bpe import ByteVocabulary, decode
from playlake.llm.inputs import BYTE_BPE_RANKS_FILE, read_table, resolve_vocabulary_path
from playlake.llm.staging import materialize
from tests.llm.corpus import (
    ODD_TEXTS,
    make_documents_df,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_corpus(spark, small_data, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "embeddings", "benchmark"):
        read_table(spark, small_data, table).limit(0).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_handles_its_injected_document(spark, small_data):
    english = " ".join(
        row["text"] for row in read_sample_rows(small_data) if row["lang"] == "en"
    )
    words = [word for word in english.lower().split() if word.isalpha()]
    clean_text, leak_prefix, pii_prefix = (
        " ".join(words[start::3][:3000]) for start in range(3)
    )
    benchmark_text = read_sample_rows(small_data, "benchmark")[0]["text"]
    # The email address is synthetic.
    texts = [
        clean_text,
        random_text(1, 300, "абвгдежз"),
        f"{clean_text} too",
        f"{leak_prefix} {benchmark_text}",
        f"{pii_prefix} jo@example.org",
        None,
    ]
    injected_df = make_documents_df(spark, texts, range(1000, 1006)).withColumn(
        "n_chars", length("text")
    )
    docs = read_table(spark, small_data, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    docs = with_conflicting_columns(docs, "spans", "leaks", "score")

    retained_ids_by_stage = {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
        docs = materialize(stage(spark, docs, small_data), name)
        retained_ids_by_stage[name] = sorted(
            row.doc_id - 1000 for row in docs.filter("doc_id >= 1000").collect()
        )
    assert list(retained_ids_by_stage.values()) == [
        [0, 2, 3, 4],
        [0, 3, 4],
        [0, 4],
        [0, 4],
        [0, 4],
    ]

    decoded_df = decode(
        docs.filter("doc_id >= 1000"),
        ByteVocabulary.read(resolve_vocabulary_path(BYTE_BPE_RANKS_FILE)),
    )
    assert [row.decoded.decode() for row in sorted(decoded_df.collect())] == [
        clean_text,
        f"{pii_prefix} [EMAIL]",
    ]
    assert docs.filter("round_trip").count() == docs.count() > 150


def test_pipeline_handles_edge_case_rows(spark, small_data, tmp_path):
    edge_case_df = make_documents_df(
        spark, ODD_TEXTS * 2, [None, *range(len(ODD_TEXTS) - 1)][::-1] * 2
    )
    labelled_df = edge_case_df.withColumn("lang", when(col("doc_id") % 2 == 0, "xx"))
    labelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, small_data, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (
        rows
        and all(row.round_trip for row in rows)
        and len({row.doc_id for row in rows}) == len(rows)
    )
