"""Tests that intermediate tables are cleaned up once they are no longer needed, and not before."""

from pathlib import Path

import pytest

import corpus_pipeline
from playlake.llm.staging import scratch_scope, materialize
from playlake.llm.suffix_index import deduplicate_substrings
from playlake.session import get_shared_dir
from tests.llm.corpus import collect_by_doc_id, make_documents_df, random_text


@pytest.fixture
def new_tables(spark):
    """Return a function that lists the tables added to the shared directory since the test started."""

    def list_table_dirs() -> set[Path]:
        shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
        return {file.parent for file in shared_dir.rglob("*.parquet")}

    initial_dirs = list_table_dirs()
    return lambda: sorted(
        table_dir.name for table_dir in list_table_dirs() - initial_dirs
    )


def test_scope_removes_only_its_own_tables_even_on_error(spark, new_tables):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope():
        materialize(unscoped_df, "outer")
        with pytest.raises(KeyError), scratch_scope():
            materialize(unscoped_df, "inner")
            raise KeyError
        materialize(unscoped_df, "later")
        assert new_tables() == ["later", "outer", "outside"]
    assert new_tables() == ["outside"] and unscoped_df.count() == 3


def test_temporary_suffix_index_is_removed_on_scope_exit(spark, new_tables):
    text = random_text(1, 50)
    with scratch_scope():
        assert collect_by_doc_id(
            deduplicate_substrings(make_documents_df(spark, [text, text]), batches=1),
            "kept",
        ) == [text.encode(), b""]
        assert new_tables()
    assert new_tables() == []


def test_pipeline_retains_only_final_table(spark, small_data, new_tables):
    result_df = corpus_pipeline.run(spark, small_data)
    assert new_tables() == ["byte_bpe"] and result_df.filter("round_trip").count() > 150
