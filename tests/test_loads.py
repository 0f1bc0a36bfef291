"""Tests for loading and merging parsed documents, including reruns and out-of-order loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playlake import Lake
from playlake.plans.warehouse import loads, merges
from playlake.plans.warehouse.evolution import append_with_schema_evolution
from playlake.schemas import (
    AGGREGATED,
    CURVE,
    DAILY,
    DATASETS,
    LAKE_FILES,
    METADATA,
    STATS,
)
from playlake.sources.inputs import read_datasets, read_input
from tests.builders import (
    make_timestamp,
    iso_date,
    make_document,
    read_file_contents,
    make_input_df,
    make_raw_file,
    collect_sorted_rows,
)
from tests.stops import stop_at


def test_bronze_keeps_all_rows_and_rerun_adds_no_duplicates(spark, lake, odd_data):
    def get_row_counts() -> dict:
        tables = {
            (name, layer): table
            for name in DATASETS
            for layer, table in loads.layer_tables(lake, name).items()
        }
        return {key: table.read().count() for key, table in tables.items()}

    input_dfs = read_datasets(spark, odd_data, *DATASETS)
    loads.load_datasets(lake, input_dfs)
    initial_counts = get_row_counts()
    loads.load_datasets(lake, input_dfs)
    assert get_row_counts() == initial_counts
    assert all(
        initial_counts[name, "bronze"] == df.count() for name, df in input_dfs.items()
    )


def test_all_layers_record_run_timestamp(spark, lake):
    loads.load_documents(
        lake,
        STATS,
        make_input_df(spark, STATS, [make_document("a", 1)]),
        run_at=make_timestamp(5, 7),
    )
    for layer, table in loads.layer_tables(lake, STATS).items():
        assert collect_sorted_rows(
            table.read(), loads.LAYER_TIMESTAMP_COLUMNS[layer]
        ) == [(make_timestamp(5, 7),)]
        assert read_file_contents(f"{table.path}/load_date={iso_date(1)}", "*.parquet")


def test_late_arriving_documents_merge_into_partition_with_schema_evolution(
    spark, lake
):
    initial_documents = [
        make_document("a", 1, 18, play_count=2),
        make_document("b", 1, play_count=3),
        make_document("a", 2, play_count=4),
    ]
    loads.load_documents(lake, STATS, make_input_df(spark, STATS, initial_documents))
    late_df = make_input_df(
        spark,
        STATS,
        [make_document("a", 1, 6, play_count=1), make_document("c", 1, play_count=5)],
    )
    loads.load_documents(lake, STATS, late_df.withColumn("shares", lit(9)))

    silver_rows = collect_sorted_rows(
        lake.table("silver", STATS).read(), "media_id", "play_count", "shares"
    )
    assert silver_rows == [("a", 2, None), ("a", 4, None), ("b", 3, None), ("c", 5, 9)]


def test_lake_loaded_from_raw_files_rejects_parsed_documents(spark, lake):
    append_with_schema_evolution(
        lake,
        STATS,
        make_input_df(spark, LAKE_FILES, [make_raw_file(STATS, 1, "a", {})]),
    )
    with pytest.raises(ValueError, match="fed from raw files"):
        loads.load_documents(
            lake, STATS, make_input_df(spark, STATS, [make_document("a", 1)])
        )


def test_newer_empty_curve_deletes_stale_silver_and_gold_rows(spark, lake):
    for hour, views in ((6, [3.0, 2.0]), (18, [])):
        loads.load_documents(
            lake,
            CURVE,
            make_input_df(
                spark, CURVE, [make_document("a", 1, hour, engagement_data=views)]
            ),
        )
    assert [
        table.read().count() for table in loads.layer_tables(lake, CURVE).values()
    ] == [2, 0, 0]


def test_gold_only_load_matches_layered_load_and_is_idempotent(spark, lake, odd_data):
    documents_df = read_input(spark, odd_data, DAILY)
    for _ in range(2):
        loads.load_gold(lake, DAILY, documents_df, run_at=make_timestamp(1))
    bronze, silver, gold = loads.layer_tables(lake, DAILY).values()
    assert collect_sorted_rows(gold.read()) == collect_sorted_rows(
        loads.load_documents(
            Lake.scratch(spark), DAILY, documents_df, run_at=make_timestamp(1)
        )
    )
    assert not bronze.exists() and not silver.exists()


def test_retry_completes_load_interrupted_between_layers(spark, lake):
    documents_df = make_input_df(
        spark,
        DAILY,
        [
            make_document(
                "a", 2, records=[{"date": iso_date(1)}, {"date": "soon"}, None]
            )
        ],
    )
    with stop_at("gold/fact_media_daily_stats"):
        loads.load_documents(lake, DAILY, documents_df)
    assert collect_sorted_rows(
        loads.load_documents(lake, DAILY, documents_df), "stat_date"
    ) == [(None,), (date(2025, 3, 1),)]
    assert collect_sorted_rows(
        lake.table("audit", "unreadable_dates").read(),
        "record_count",
        "unreadable_count",
    ) == [(3, 2)]


def test_run_snapshots_keep_duplicates_in_bronze_and_one_row_per_run_in_gold(
    spark, lake
):
    gold_df = loads.append_run_snapshots(
        lake,
        make_input_df(
            spark, AGGREGATED, [make_document("a", 1, hour) for hour in (6, 6, 18)]
        ),
    )
    assert (lake.table("bronze", "run_snapshots").read().count(), gold_df.count()) == (
        3,
        2,
    )


def test_reload_overwrites_only_input_date_partitions(spark, lake):
    table = loads.reload_engagement(
        lake,
        make_input_df(spark, STATS, [make_document("a", 1), make_document("a", 2)]),
        1,
    )
    original_files = read_file_contents(f"{table.path}/load_date={iso_date(1)}")
    loads.reload_engagement(
        lake, make_input_df(spark, STATS, [make_document("b", 2)]), 2
    )
    loads.reload_engagement(lake, make_input_df(spark, STATS, []), 3)

    assert collect_sorted_rows(
        table.read(), "media_id", "load_date", "load_number"
    ) == [("a", iso_date(1), 1), ("b", iso_date(2), 2)]
    assert read_file_contents(f"{table.path}/load_date={iso_date(1)}") == original_files


@pytest.mark.parametrize(
    ("merge", "dataset"),
    [
        (merges.merge_daily_stats, DAILY),
        (merges.merge_current_media, METADATA),
        (merges.merge_media_history, METADATA),
    ],
)
def test_merge_is_order_independent_and_idempotent(
    spark, lake, odd_data, merge, dataset
):
    documents_df = read_input(spark, odd_data, dataset)
    is_evening_run = col("ingested_at_utc").contains("T18")
    is_early_load = col("load_date") < iso_date(6)
    for batch_filter in (
        ~is_early_load & is_evening_run,
        is_early_load,
        ~is_early_load & ~is_evening_run,
        is_early_load,
    ):
        merged_table = merge(lake, documents_df.filter(batch_filter))
    assert collect_sorted_rows(merged_table.read()) == collect_sorted_rows(
        merge(Lake.scratch(spark), documents_df).read()
    )


def test_interrupted_daily_stats_merge_can_be_retried(spark, lake):
    def make_batch(load_day, plays_by_day):
        records = [
            {"date": iso_date(day), "play_count": plays}
            for day, plays in plays_by_day.items()
        ]
        return make_input_df(
            spark,
            DAILY,
            [make_document("a", load_day, records=[*records, {"date": "2025-02-30"}])],
        )

    merges.merge_daily_stats(lake, make_batch(2, {1: 10, 2: 1}))
    with stop_at("current_daily_stats"):
        merges.merge_daily_stats(lake, make_batch(3, {2: 20, 3: 2}))
    table = merges.merge_daily_stats(lake, make_batch(3, {2: 20, 3: 2}))

    assert collect_sorted_rows(table.read(), "play_count", "first_load_date") == [
        (2, iso_date(3)),
        (10, iso_date(2)),
        (20, iso_date(2)),
    ]
    assert collect_sorted_rows(
        lake.table("quarantine", "daily_records").read(), "load_date"
    ) == [(iso_date(2),), (iso_date(3),)]


def test_reverting_to_previous_title_creates_new_version(spark, lake):
    titles_by_day = {1: "Old", 2: "Old", 4: "New", 5: "Old"}
    documents = [
        *(make_document("a", day, name=title) for day, title in titles_by_day.items()),
        make_document("a", 3, metadata_error="timeout"),
    ]
    history_df = merges.merge_media_history(
        lake, make_input_df(spark, METADATA, documents)
    ).read()
    versions = collect_sorted_rows(
        history_df,
        "version",
        "media_title",
        F.day("valid_from"),
        F.day("valid_to"),
        "is_current",
    )
    assert versions == [
        (1, "Old", 1, 4, False),
        (2, "New", 4, 5, False),
        (3, "Old", 5, None, True),
    ]
