"""End-to-end CLI tests, from captured API responses to dashboard exports."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from playlake import Lake
from playlake.cli import main
from playlake.plans.ingestion.queries import ingest_raw_documents, ingest_tolerant_runs
from playlake.plans.serving.queries import main_mart
from playlake.plans.warehouse.archive import archive_table
from playlake.plans.warehouse.queries import workflow_ingest_then_transform
from playlake.reports import all_queries
from playlake.schemas import DATASETS, STATS
from playlake.specs import build_spec_sql
from tests.builders import (
    account_root,
    iso_date,
    read_file_contents,
    make_lake_file,
    write_lake_files,
    make_raw_file,
    collect_sorted_rows,
)
from tests.comparison import run_sql


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


@pytest.mark.parametrize(
    "argv",
    [
        ["query", "nothing", "--data", "x"],
        ["transform"],
        ["--conf", "no value", "list"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(argv):
    with pytest.raises(SystemExit, match="2"):
        main(argv)


def test_query_prints_results_or_writes_parquet(spark, small_data, tmp_path, capsys):
    main(["query", "top_videos", "--data", small_data], spark)
    assert "play_rank" in capsys.readouterr().out
    main(
        [
            "query",
            "top_videos",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "top"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_query_accepts_filter_only_if_supported(spark, small_data, tmp_path):
    main(
        [
            "query",
            "load_date_trend",
            "--data",
            small_data,
            "--dates",
            iso_date(20),
            "--output",
            f"{tmp_path}/trend",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/trend").count() == 1
    with pytest.raises(SystemExit, match="2"):
        main(["query", "top_videos", "--data", small_data, "--dates", iso_date(20)])


def test_pipeline_builds_dashboard_from_captured_responses(
    spark, small_data, lake, tmp_path, capsys
):
    commands = [
        ["workflow", "--data", small_data],
        ["audit"],
        ["dashboard", "--database", "from_cli"],
        ["export", "--database", "from_cli", "--output", str(tmp_path / "csv")],
    ]
    for command in commands:
        main([*command, "--lake", lake.root], spark)

    expected = (
        run_sql(small_data, build_spec_sql(workflow_ingest_then_transform))
        .to_pandas()
        .dropna(subset="media_title")
    )
    assert (
        lake.table("dashboard", "kpis", []).read().first().total_plays
        == expected.play_count.sum()
    )
    assert {folder.name for folder in (tmp_path / "csv").iterdir()} == {
        "main_mart",
        "daily_mart",
        "inventory_mart",
    }
    assert "SUCCEEDED" in capsys.readouterr().out


def test_transform_reads_external_raw_zone_for_single_account(spark, lake, tmp_path):
    source_lake = Lake(spark, str(tmp_path / "raw" / "old bucket"))
    files = [make_raw_file(STATS, day, "a%20b", {"play_count": day}) for day in (1, 2)]
    checkpoint_file = make_lake_file(
        "state/checkpoint.json", {"last_load_date": iso_date(1)}
    )
    write_lake_files(
        source_lake, [*files, make_raw_file(STATS, 2, "empty", ""), checkpoint_file]
    )
    files_before = read_file_contents(source_lake.root)
    main(
        [
            "transform",
            "--lake",
            lake.root,
            "--raw",
            f"{account_root(source_lake)}/",
            "--account",
            "7",
        ],
        spark,
    )

    fact_df = lake.table("gold", "fact_media_engagement").read()
    assert collect_sorted_rows(fact_df, "account_id", "media_id", "play_count") == [
        (7, "a b", 2)
    ]
    assert collect_sorted_rows(
        lake.table("quarantine", "raw_files").read(), "media_id"
    ) == [("empty",)]
    assert read_file_contents(source_lake.root) == files_before


def test_default_transform_loads_tolerant_ingestion_then_late_file(
    spark, small_data, lake
):
    main(["ingest", "--tolerant", "--data", small_data, "--lake", lake.root], spark)
    main(["transform", "--lake", lake.root], spark)
    ingested_rows = run_sql(
        small_data, build_spec_sql(ingest_tolerant_runs)
    ).to_pylist()
    account_id, load_date = next(
        (row["account_id"], row["load_date"])
        for row in ingested_rows
        if row["run_succeeded"]
    )
    write_lake_files(
        lake,
        [
            make_lake_file(
                f"raw/{STATS}/load_date={load_date}/media_id=late/x.json",
                {},
                account_id,
            )
        ],
    )
    main(["transform", "--lake", lake.root], spark)
    assert (
        lake.table("gold", "fact_media_engagement").read().count()
        == len(ingested_rows) + 1
    )


def test_landed_files_can_be_streamed_and_archived(spark, small_data, lake):
    for command in (
        ["stream"],
        ["ingest", "--data", small_data, "--incremental"],
        ["stream"],
        ["archive"],
    ):
        main([*command, "--lake", lake.root], spark)

    expected_count = run_sql(small_data, build_spec_sql(ingest_raw_documents)).num_rows
    assert (
        sum(lake.table("bronze", dataset).read().count() for dataset in DATASETS)
        == expected_count
    )
    assert archive_table(lake).read().count() == expected_count


def test_running_stream_discovers_externally_written_files(spark, lake):
    bronze_table = lake.table("bronze", STATS)

    def wait_for_rows(count: int) -> None:
        deadline = time.monotonic() + 120
        while not bronze_table.exists() or bronze_table.read().count() < count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    write_lake_files(lake, [make_raw_file(STATS, 1, "early", {})])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            main,
            ["stream", "--lake", lake.root, "--every", "1 second", "--relist", "1"],
            spark,
        )
        try:
            wait_for_rows(1)
            write_lake_files(lake, [make_raw_file(STATS, 1, "late", {})])
            wait_for_rows(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for stream in spark.streams.active:
                stream.stop()
    stream_future.result()
    assert collect_sorted_rows(bronze_table.read(), "media_id") == [
        ("early",),
        ("late",),
    ]


def test_parsed_documents_can_be_loaded_and_published(spark, small_data, lake):
    main(["load", "--data", small_data, "--lake", lake.root], spark)
    main(["publish", "--database", "parsed", "--lake", lake.root], spark)
    assert (
        spark.table("parsed.main_mart").count()
        == run_sql(small_data, build_spec_sql(main_mart)).num_rows
    )
