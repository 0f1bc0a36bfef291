"""Tests for lake tables, raw file and CSV I/O, catalog registration and the shared directory."""

import os
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import format_string, rand

from playlake import Lake
from playlake.session import run_concurrently, new_scratch_dir, get_shared_dir
from playlake.sources.catalog import register_tables
from playlake.sources.csv_files import read_csv, write_csv
from playlake.sources.raw_files import write_files
from playlake.sources.storage import HadoopStorage
from tests.builders import (
    account_root,
    read_file_contents,
    make_lake_file,
    write_lake_files,
    make_raw_file,
    collect_sorted_rows,
    values,
)
from tests.odd_rows import TITLES

ROW_SCHEMA = "key string, value int, load_date string"
FILE_SCHEMA = "account_id bigint, path string, content string"


@pytest.fixture
def table(spark, lake):
    table = lake.table("gold", "things")
    table.append(
        values(spark, ROW_SCHEMA, [("a", 1, "01"), (None, 2, "01"), ("a", 3, "02")])
    )
    return table


class TestTables:
    def test_overwrite_preserves_files_in_other_partitions(self, spark, table):
        files_before = read_file_contents(f"{table.path}/load_date=01")
        table.overwrite(values(spark, ROW_SCHEMA, [("b", 4, "02")]))
        table.overwrite(values(spark, ROW_SCHEMA, []))
        assert collect_sorted_rows(table.read()) == [
            (None, 2, "01"),
            ("a", 1, "01"),
            ("b", 4, "02"),
        ]
        assert read_file_contents(f"{table.path}/load_date=01") == files_before

    def test_overwrite_with_empty_input_clears_specified_partition(self, spark, table):
        table.overwrite(values(spark, ROW_SCHEMA, []), days=["01"])
        assert collect_sorted_rows(table.read()) == [("a", 3, "02")]

    def test_only_missing_keys_are_inserted(self, spark, table):
        for _ in range(2):
            table.insert_missing(
                values(spark, ROW_SCHEMA, [(None, 9, "01"), ("b", 9, "01")]),
                ["key", "load_date"],
            )
        assert collect_sorted_rows(table.read(["01"])) == [
            (None, 2, "01"),
            ("a", 1, "01"),
            ("b", 9, "01"),
        ]

    def test_upsert_keeps_newer_rows(self, spark, table):
        updates_df = values(
            spark, ROW_SCHEMA, [("a", 5, "01"), (None, 0, "01"), ("c", 0, "03")]
        )
        table.upsert(updates_df, ["key", "load_date"], newest_by=["value"])
        assert collect_sorted_rows(table.read()) == [
            (None, 2, "01"),
            ("a", 3, "02"),
            ("a", 5, "01"),
            ("c", 0, "03"),
        ]

    @pytest.mark.parametrize("moves", range(3))
    def test_upsert_interrupted_between_file_moves_loses_no_data(
        self, spark, lake, monkeypatch, moves
    ):
        table = lake.table("gold", "it's 50%")
        allowed_moves = [HadoopStorage.move] * moves
        table.append(
            values(spark, ROW_SCHEMA, [("a", 1, "01"), (None, 2, "01")]).coalesce(1)
        )
        with monkeypatch.context() as patch, pytest.raises(IndexError):
            patch.setattr(
                HadoopStorage, "move", lambda *args: allowed_moves.pop()(*args)
            )
            table.upsert(
                values(spark, ROW_SCHEMA, [("a", 5, "01")]), ["key", "load_date"]
            )
        table.upsert(values(spark, ROW_SCHEMA, [("a", 6, "01")]), ["key", "load_date"])
        table.append(values(spark, ROW_SCHEMA, []))
        assert collect_sorted_rows(table.read()) == [(None, 2, "01"), ("a", 6, "01")]

    def test_upsert_rewrites_only_matching_file_and_archives_original(
        self, spark, lake, table
    ):
        unrelated_files = read_file_contents(table.path, "*.parquet")
        table.upsert(values(spark, ROW_SCHEMA, [("b", 1, "01")]), ["key", "load_date"])
        (original_content,) = set(
            read_file_contents(table.path, "*.parquet").values()
        ) - set(unrelated_files.values())
        table.upsert(values(spark, ROW_SCHEMA, [("b", 2, "01")]), ["key", "load_date"])
        assert (
            unrelated_files.items()
            < read_file_contents(table.path, "*.parquet").items()
        )
        assert list(
            read_file_contents(f"{lake.root}/gold/_replaced", "*.parquet").values()
        ) == [original_content]

    def test_compaction_merges_small_partition_into_one_file(self, spark, table):
        table.append(values(spark, ROW_SCHEMA, [("a", 1, "01")]))
        rows_before = collect_sorted_rows(table.read())
        table.compact(["01"])
        assert collect_sorted_rows(table.read()) == rows_before
        assert len(read_file_contents(f"{table.path}/load_date=01", "*.parquet")) == 1

    def test_schema_evolution_allows_new_columns_and_nested_fields(self, spark, table):
        table.append(
            values(spark, "load_date string, extra struct<x: int>", [("03", {"x": 1})])
        )
        table.append(
            values(
                spark,
                "load_date string, extra struct<x: int, y: int>",
                [("04", {"x": 2, "y": 3})],
            )
        )
        stored_rows = collect_sorted_rows(
            table.read(["02", "03", "04"]), "load_date", "value", "extra"
        )
        assert stored_rows == [
            ("02", 3, None),
            ("03", None, {"x": 1, "y": None}),
            ("04", None, {"x": 2, "y": 3}),
        ]

    def test_column_type_change_is_rejected(self, spark, table):
        with pytest.raises(TypeError, match="value is stored as int"):
            table.append(values(spark, "value string, load_date string", [("x", "03")]))

    def test_overwrite_rejects_directory_with_non_table_files(self, spark, lake):
        directory = Path(lake.root, "gold", "theirs")
        directory.mkdir(parents=True)
        (directory / "notes.txt").write_text("keep")
        with pytest.raises(FileExistsError):
            lake.table("gold", "theirs", []).overwrite(spark.range(1))
        assert read_file_contents(directory) == {"notes.txt": b"keep"}

    def test_staging_table_is_deleted_on_context_exit(self, spark, lake):
        with lake.staged(spark.range(3)) as staging_table:
            assert staging_table.path.startswith(get_shared_dir(spark))
            assert staging_table.read().count() == 3
        assert not Path(staging_table.path).exists()


class TestRawFiles:
    def test_files_round_trip_with_special_characters_in_paths(self, spark, tmp_path):
        lake = Lake(spark, str(tmp_path / "a lake 50%"))
        files = [
            (-2, "raw/x/load_date=1/media_id=a%20b +é/_SUCCESS", ""),
            (1, "raw/stray.json.gz", "line\r\n😀"),
            (1, "state/checkpoint.json", "{}"),
        ]
        write_files(
            values(
                spark,
                FILE_SCHEMA,
                [(1, "state/checkpoint.json", "an older, longer text")],
            ),
            lake.root,
        )
        write_files(values(spark, FILE_SCHEMA, files), lake.root)
        scratch_entries_before = set(os.listdir(get_shared_dir(spark)))
        with lake.outline() as outline_df, lake.listing(outline_df) as listing_df:
            assert (
                collect_sorted_rows(
                    lake.open(listing_df), "account_id", "path", "content"
                )
                == files
            )
        assert set(os.listdir(get_shared_dir(spark))) == scratch_entries_before

    def test_chunks_are_written_in_order(self, spark, lake):
        chunks_df = (
            spark.range(30)
            .orderBy(rand(1))
            .selectExpr("1 account_id", "'raw/f' path", "id piece")
        )
        write_files(
            chunks_df.withColumn("content", format_string("%d,", "piece")), lake.root
        )
        assert read_file_contents(account_root(lake)) == {
            "raw/f": "".join(f"{n}," for n in range(30)).encode()
        }

    def test_path_traversal_outside_account_root_is_rejected(self, spark, lake):
        with pytest.raises(Exception, match="leaves its account's root"):
            write_files(
                values(spark, FILE_SCHEMA, [(1, "raw/../../account_id=2/x", "")]),
                lake.root,
            )

    def test_outline_does_not_recurse_into_date_partitions(self, lake):
        with lake.outline() as empty_df:
            assert empty_df.isEmpty()
        write_lake_files(
            lake,
            [
                make_raw_file("x", 1, "a", {}),
                make_raw_file("x", 1, "b", {}),
                make_lake_file("state/checkpoint.json", {}),
            ],
        )
        with lake.outline() as outline_df:
            assert collect_sorted_rows(outline_df, "path") == [
                ("raw/x/load_date=2025-03-01/",),
                ("state/checkpoint.json",),
            ]


class TestCsv:
    def test_arbitrary_text_round_trips(self, spark, tmp_path):
        texts = [
            *TITLES,
            "NaN",
            "0012",
            *map("".join, product(["", *'a", \\\n\r\t\0#'], repeat=4)),
        ]
        df = values(
            spark,
            "number int, inner string, last string",
            [(n, text, text) for n, text in enumerate(texts)],
        )
        write_csv(df, str(tmp_path / "out"))
        assert collect_sorted_rows(
            read_csv(spark, str(tmp_path / "out"), df.schema)
        ) == collect_sorted_rows(df)

    def test_read_accepts_byte_order_mark_and_unnamed_index(self, spark, tmp_path):
        (tmp_path / "in.csv").write_bytes(
            '\ufeff,media_id\r\n0,0012\r\n1,"a,b"\r\n'.encode()
        )
        df = read_csv(
            spark,
            str(tmp_path / "in.csv"),
            "row_index bigint, media_id string",
            line_end="\r\n",
        )
        assert collect_sorted_rows(df) == [(0, "0012"), (1, "a,b")]

    def test_write_fails_if_directory_exists(self, spark, tmp_path):
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write_csv(spark.range(1), str(tmp_path))


class TestCatalog:
    def test_reregistering_preserves_data_and_discovers_new_partitions(
        self, spark, lake, table
    ):
        register_tables(lake, "again", {"things": table})
        table.append(values(spark, ROW_SCHEMA, [("b", 4, "03")]))
        register_tables(lake, "again", {"things": table})
        assert collect_sorted_rows(spark.table("again.things")) == collect_sorted_rows(
            table.read()
        )
        spark.sql("DROP TABLE again.things")
        assert table.read().count() == 4

    def test_later_writes_are_visible_without_recreating_catalog_entry(
        self, spark, lake, table
    ):
        register_tables(lake, "once", {"things": table})
        spark.sql("COMMENT ON TABLE once.things IS 'the first entry'")
        assert spark.table("once.things").count() == 3
        lake.table("gold", "things").upsert(
            values(spark, ROW_SCHEMA, [("a", 9, "01"), ("b", 4, "03")]),
            ["key", "load_date"],
        )
        assert collect_sorted_rows(spark.table("once.things")) == [
            (None, 2, "01"),
            ("a", 3, "02"),
            ("a", 9, "01"),
            ("b", 4, "03"),
        ]
        register_tables(lake, "once", {"things": table}, replace=False)
        assert spark.catalog.getTable("once.things").description == "the first entry"

    def test_supports_relative_lake_path_with_special_characters(self, spark, tmp_path):
        lake = Lake(spark, os.path.relpath(tmp_path / "it's 50%"))
        table = lake.table("gold", "things")
        table.append(values(spark, ROW_SCHEMA, [("a", 1, "01")]))
        register_tables(lake, "relative", {"things": table})
        assert collect_sorted_rows(spark.table("relative.things")) == [("a", 1, "01")]

    def test_managed_table_is_never_dropped(self, spark, lake, table):
        spark.range(2).write.saveAsTable("default.theirs")
        with pytest.raises(RuntimeError, match="not an external table"):
            register_tables(lake, "default", {"theirs": table})
        assert spark.table("default.theirs").count() == 2


class TestSession:
    def test_scratch_dirs_are_under_configured_checkpoint_dir(self, spark):
        assert new_scratch_dir(spark, "x").startswith(
            spark.conf.get("spark.checkpoint.dir") + "/x_"
        )

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_shared_checkpoint_dir(self, master):
        spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

    def test_concurrent_jobs_all_finish_before_failure_is_raised(self, spark):
        results = []
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
            )
        assert results == [5]
