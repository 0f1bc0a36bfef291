"""Tests for shuffle and storage size. Titles and curves are synthetic random data so that they compress poorly."""

from datetime import date, timedelta
from random import Random

import pytest

from playlake.plans.serving import marts
from playlake.plans.warehouse import loads, transform
from playlake.plans.warehouse.entities import GOLD
from playlake.schemas import CURVE, DAILY, INVENTORY, LAKE_FILES, METADATA, STATS
from playlake.session import OPEN_FILES_SETTING, unsorted_writes
from tests.builders import (
    iso_date,
    make_document,
    read_file_contents,
    make_input_df,
    listing,
    make_raw_file,
    collect_rows,
    collect_sorted_rows,
)
from tests.event_log import (
    bytes_shuffled,
    bytes_written,
    logged_events,
    max_shuffle_rows_read,
    task_metrics,
)

KEY_BYTES = 64


def make_daily_records(count: int, **measures: int) -> list[dict]:
    return [
        {"date": str(date(1950, 1, 1) + timedelta(offset)), **measures}
        for offset in range(count)
    ]


def peak_memory(events: list[dict]) -> int:
    """Return the peak memory any task used for sorts and aggregations. Sort memory grows with row count."""
    return max(task["Peak Execution Memory"] for task in task_metrics(events))


def test_table_write_compresses_hex_keys_without_sorting(spark, lake):
    keys_df = spark.range(20_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) key", "string(id % 3) load_date"
    )
    with logged_events(spark) as events:
        lake.table("gold", "keys").append(keys_df)
    assert bytes_written(events) < 0.6 * KEY_BYTES * 20_000
    assert not any(task["Peak Execution Memory"] for task in task_metrics(events))
    assert collect_sorted_rows(
        lake.table("gold", "keys").read()
    ) == collect_sorted_rows(keys_df)


def test_unsorted_writes_preserves_session_config(spark, configure):
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            max_open_files = spark.conf.get(OPEN_FILES_SETTING)
        assert spark.conf.get(OPEN_FILES_SETTING) == max_open_files != "0"
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    configure({OPEN_FILES_SETTING: "0"})
    with unsorted_writes(spark):
        assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_gold_load_shuffles_each_record_once(spark, lake):
    records = [
        {"hashed_id": f"m{i}", "name": Random(i).randbytes(1000).hex()}
        for i in range(200)
    ]
    with logged_events(spark) as events:
        listings = [listing(1, 1, records[:100]), listing(1, 2, records[100:])]
        loads.load_gold(lake, INVENTORY, make_input_df(spark, INVENTORY, listings))
    assert bytes_shuffled(events) < 1.5 * 2000 * len(records)
    stored_rows = collect_sorted_rows(
        lake.table("gold", "dim_media_inventory").read(), "media_id", "media_title"
    )
    assert stored_rows == sorted(tuple(record.values()) for record in records)


def test_gold_load_avoids_shuffle_skew_on_hot_key(spark, lake):
    documents = [make_document("a", 1, i / 1000, play_count=i) for i in range(3000)]
    with logged_events(spark) as events:
        loads.load_gold(lake, STATS, make_input_df(spark, STATS, documents))
    assert max_shuffle_rows_read(events) < len(documents) / 3
    assert collect_sorted_rows(
        lake.table("gold", "fact_media_engagement").read(), "play_count"
    ) == [(2999,)]


def test_curves_are_shuffled_once_across_all_layers(spark, lake):
    views = [[rng.random() for _ in range(1000)] for rng in map(Random, range(80))]
    curves = [
        make_document(f"m{i}", 1 + i % 2, engagement_data=curve)
        for i, curve in enumerate(views)
    ]
    with logged_events(spark) as events:
        gold_df = loads.load_documents(lake, CURVE, make_input_df(spark, CURVE, curves))
    assert gold_df.count() == 80_000 and bytes_shuffled(events) < 1.5 * 8 * 80_000


def test_incremental_curve_load_limits_io_and_writes_only_its_partition(spark, lake):
    def load_day(day: int) -> None:
        loads.load_gold(
            lake,
            CURVE,
            make_input_df(
                spark, CURVE, [make_document("a", day, engagement_data=[1] * 5000)]
            ),
        )

    gold_table = lake.table("gold", "fact_engagement_curve")
    load_day(1)
    files_before = read_file_contents(f"{gold_table.path}/load_date={iso_date(1)}")
    with logged_events(spark) as events:
        load_day(2)
    assert bytes_written(events) + bytes_shuffled(events) < 0.7 * KEY_BYTES * 5000
    assert (
        gold_table.read().count() == 10_000
        and read_file_contents(f"{gold_table.path}/load_date={iso_date(1)}")
        == files_before
    )


def test_gold_only_load_does_not_checkpoint_curves(spark, lake):
    curves = [make_document(media_id, 1, engagement_data=[3, 2]) for media_id in "ba"]
    with logged_events(spark) as events:
        loads.load_gold(lake, CURVE, make_input_df(spark, CURVE, curves))
    stage_names = [
        stage["Stage Name"]
        for event in events
        for stage in event.get("Stage Infos", ())
    ]
    assert stage_names and not any(
        name.startswith("checkpoint") for name in stage_names
    )
    stored_rows = collect_rows(
        lake.table("gold", "fact_engagement_curve").read(),
        "media_id",
        "engagement_value",
    )
    assert stored_rows == [("a", 3), ("a", 2), ("b", 3), ("b", 2)]


def test_daily_load_keeps_last_record_per_day_without_full_sort(spark, lake):
    def measure_load_memory(day: int, length: int) -> int:
        invalid_records = [{"date": "soon", "play_count": 1}, None, {"play_count": 2}]
        records = [
            *make_daily_records(length, play_count=1),
            *invalid_records,
            *make_daily_records(length, play_count=2),
        ]
        with logged_events(spark) as events:
            loads.load_gold(
                lake,
                DAILY,
                make_input_df(spark, DAILY, [make_document("a", day, records=records)]),
            )
        stored_df = lake.table("gold", "fact_media_daily_stats").read([iso_date(day)])
        assert collect_sorted_rows(stored_df.groupBy("play_count").count()) == [
            (2, length + 1)
        ]
        return peak_memory(events)

    baseline_memory = measure_load_memory(1, 10)
    assert measure_load_memory(2, 10_000) <= baseline_memory


@pytest.mark.parametrize(
    "mart", [marts.CURVE_MART, marts.DAILY_MART], ids=lambda mart: mart.view
)
def test_published_mart_does_not_sort_per_second_or_daily_rows(
    spark, configure, lake, mart
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    database = f"long_{mart.view}"

    def load(length: int) -> None:
        fields = {
            CURVE: {"engagement_data": [1] * length},
            DAILY: {"records": make_daily_records(length)},
        }[mart.dataset]
        rows_by_dataset = {
            METADATA: [make_document("a", 1, name="Film")],
            mart.dataset: [make_document(media_id, 1, **fields) for media_id in "ab"],
        }
        loads.load_datasets(
            lake,
            {
                name: make_input_df(spark, name, rows_by_dataset.get(name, []))
                for name in GOLD
            },
            gold_only=GOLD,
        )

    def measure_query_memory(length: int) -> int:
        with logged_events(spark) as events:
            counts = collect_sorted_rows(
                spark.sql(
                    f"SELECT count(*), count(media_title) FROM {database}.{mart.view}"
                )
            )
        assert counts == [(2 * length, length)]
        return peak_memory(events)

    load(10)
    marts.publish_marts(lake, database)
    baseline_memory = measure_query_memory(10)
    load(20_000)
    assert measure_query_memory(20_000) <= baseline_memory


def test_surrogate_keys_are_not_shuffled(spark, lake):
    stats = [make_document(f"m{i}", 1 + i % 2) for i in range(10_000)]
    with logged_events(spark) as events:
        gold_df = loads.load_documents(lake, STATS, make_input_df(spark, STATS, stats))
    assert bytes_shuffled(events) < KEY_BYTES * len(stats)
    assert gold_df.select("surrogate_key").distinct().count() == len(stats)


def test_late_file_does_not_shuffle_rows_of_other_accounts(spark, configure, lake):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    gold_table = lake.table("gold", "fact_engagement_curve")
    other_account_file = make_raw_file(
        CURVE, 1, "b", {"engagement_data": [1] * 20_000}, account_id=2
    )
    initial_file, late_file = (
        make_raw_file(CURVE, 1, "a", {"engagement_data": [hour]}, hour=hour)
        for hour in (6, 7)
    )
    transform.transform_dates(
        lake,
        [iso_date(1)],
        make_input_df(spark, LAKE_FILES, [other_account_file, initial_file]),
    )
    other_account_rows = collect_sorted_rows(gold_table.read().filter("account_id = 2"))
    with logged_events(spark) as events:
        transform.transform_dates(
            lake, [iso_date(1)], make_input_df(spark, LAKE_FILES, [late_file])
        )
    assert bytes_shuffled(events) < 0.1 * KEY_BYTES * len(other_account_rows)
    assert (
        collect_sorted_rows(gold_table.read().filter("account_id = 2"))
        == other_account_rows
    )
    assert collect_sorted_rows(
        gold_table.read().filter("account_id = 1"), "engagement_value"
    ) == [(7,)]
