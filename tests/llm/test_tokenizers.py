"""Parity tests for the two BPE tokenizers against SentencePiece and tiktoken."""

import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playlake.llm import queries
from playlake.llm.byte_bpe import ByteVocabulary, decode, encode
from playlake.llm.inputs import (
    BYTE_BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_vocabulary_path,
)
from playlake.llm.pre_tokens import SPLIT_PATTERN
from playlake.llm.ragged import WINDOW
from playlake.llm.token_counts import SentencePieceCounter, with_token_counts
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)

TEXTS = st.lists(st.text(" aent'h=\n1é語", max_size=300) | st.text(), min_size=1)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def counter():
    return SentencePieceCounter(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.read(resolve_vocabulary_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library_encode():
    lines = map(
        bytes.split,
        resolve_vocabulary_path(BYTE_BPE_RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_counts_match_sentencepiece_on_edge_cases(spark, pieces):
    counts_df = with_token_counts(
        with_conflicting_columns(make_documents_df(spark, ODD_TEXTS), "n_tokens"),
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE),
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        len(pieces.encode(text or "")) for text in ODD_TEXTS
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_token_counts_match_sentencepiece_on_arbitrary_texts(counter, pieces, texts):
    counts = counter.count(pa.array([text and f" {text}" for text in texts]))
    assert counts.to_pylist() == [len(pieces.encode(text)) for text in texts]


def test_sample_token_counts_are_not_truncated(spark, medium_data, pieces):
    expected = [
        (len(text.encode()), len(pieces.encode(text)))
        for text in read_sample_texts(medium_data)
    ]
    rows = sorted(queries.token_counts(spark, medium_data).collect())
    assert [row[1:] for row in rows] == [
        (num_bytes, num_tokens, num_tokens > 4096) for num_bytes, num_tokens in expected
    ]


def test_encoding_matches_tiktoken_and_round_trips_on_edge_cases(
    spark, vocabulary, library_encode
):
    docs = with_conflicting_columns(
        make_documents_df(spark, ODD_TEXTS), "token_ids", "decoded"
    )
    rows = sorted(
        decode(encode(docs, vocabulary), vocabulary).collect(),
        key=lambda row: row.doc_id,
    )
    assert [row.token_ids for row in rows] == [
        library_encode(text or "") for text in ODD_TEXTS
    ]
    assert [row.decoded for row in rows] == [
        (text or "").encode() for text in ODD_TEXTS
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_encoding_matches_tiktoken_on_arbitrary_texts(
    vocabulary, library_encode, texts
):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library_encode(text) for text in texts
    ]


def test_character_classes_match_tiktoken(vocabulary, library_encode):
    # A contraction is a separate token after a letter or number; otherwise its apostrophe attaches to the preceding character.
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(probes[start : start + 256]) for start in range(0, len(probes), 256)
    ]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text[0]
        for text, ids in zip(texts, encoded, strict=True)
        if ids != library_encode(text)
    ] == []


def test_encoding_matches_tiktoken_across_window_boundaries(vocabulary, library_encode):
    texts = ["before", random_text(1, 3000) * 200, "", " a" * WINDOW, "after"]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert all(
        ids == library_encode(text) for text, ids in zip(texts, encoded, strict=True)
    )


def test_exact_match_uses_token_unreachable_by_merges():
    vocabulary = ByteVocabulary(
        {bytes([value]): value for value in range(256)} | {b"abc": 256}
    )
    assert vocabulary.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        list(b"abcd"),
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[], None, [None], [-1], [0, 10**9], [0]]
    tokens_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id int, token_ids array<int>"
    )
    assert collect_by_doc_id(decode(tokens_df, vocabulary), "decoded") == [
        b"",
        None,
        None,
        None,
        None,
        b"!",
    ]


def test_sample_round_trips(spark, medium_data, library_encode):
    rows = sorted(queries.byte_bpe_round_trip(spark, medium_data).collect())
    for row, text in zip(rows, read_sample_texts(medium_data), strict=True):
        ids = library_encode(text)
        digests = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        ]
        assert row[1:] == (len(ids), *digests)
