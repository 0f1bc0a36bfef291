"""Tests for streaming queries across multiple micro-batches, failures and restarts. The malformed file is synthetic."""

from datetime import timedelta

from pyspark.sql.functions import length

from playlake.plans.warehouse.transform import quarantine_table
from playlake.schemas import CURVE, EVENTS, METADATA, RESPONSES, STATS
from playlake.sources.inputs import stream_input
from playlake.specs import build_spec_sql
from playlake.streaming import alerts, documents, engagement, files, queries
from tests.builders import (
    make_timestamp,
    iso_date,
    append_input_file,
    make_document,
    read_file_contents,
    write_lake_files,
    make_play_event,
    make_raw_file,
    collect_sorted_rows,
)
from tests.comparison import assert_same_result, run_sql
from tests.odd_rows import make_edge_case_tables
from tests.stops import stop_at

EDGE_CASE_TABLES = make_edge_case_tables()


def split_into_thirds(rows: list) -> list[list]:
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def assert_matches_spec(result_df, query, data_dir: str) -> None:
    assert_same_result(result_df.toArrow(), run_sql(data_dir, build_spec_sql(query)))


def test_raw_files_are_ingested_into_bronze_exactly_once(lake):
    def process_available() -> None:
        files.log_arrivals(lake)
        files.start_bronze_from_log(lake).awaitTermination()

    write_lake_files(
        lake,
        [
            make_raw_file(STATS, 2, "a%20b+%2541", {"play_count": 1, "media_id": "x"}),
            make_raw_file(CURVE, 2, "a", "{"),
        ],
    )
    with stop_at(f"bronze/{STATS}", after_writing=True):
        process_available()
    write_lake_files(
        lake, [make_raw_file(STATS, 1, "late", {"play_count": "2"}, hour=-24 * 400)]
    )
    process_available()

    bronze_rows = collect_sorted_rows(
        lake.table("bronze", STATS).read(),
        "load_date",
        "media_id",
        "play_count",
        length("content") > 0,
    )
    assert bronze_rows == [
        (iso_date(1), "late", None, True),
        (iso_date(2), "a b+%41", 1, True),
    ]
    assert collect_sorted_rows(quarantine_table(lake).read(), "dataset", "content") == [
        (CURVE, "{")
    ]
    files_before = read_file_contents(lake.root, "*.parquet")
    process_available()
    assert read_file_contents(lake.root, "*.parquet") == files_before

    write_lake_files(
        lake,
        [
            make_raw_file(STATS, 1, "late", "", hour=9),
            make_raw_file(CURVE, 2, "a", {"engagement": 0.5}, hour=9),
        ],
    )
    process_available()
    assert collect_sorted_rows(lake.table("bronze", STATS).read(), "load_date") == [
        (iso_date(2),)
    ]
    assert collect_sorted_rows(lake.table("bronze", CURVE).read(), "engagement") == [
        (0.5,)
    ]
    assert collect_sorted_rows(quarantine_table(lake).read(), "dataset", "content") == [
        (STATS, "")
    ]


def test_snapshot_dedup_emits_one_unmodified_row_per_key(spark, lake, tmp_path):
    for rows in split_into_thirds(EDGE_CASE_TABLES[STATS]):
        append_input_file(tmp_path, STATS, rows)
    stats_stream = stream_input(spark, str(tmp_path), STATS, files_per_batch=1)
    with stop_at("streamed_media_stats", after_writing=True):
        documents.start_snapshot_dedup(lake, stats_stream).awaitTermination()
    documents.start_snapshot_dedup(lake, stats_stream).awaitTermination()

    columns = (
        "media_id",
        "load_date",
        "ingested_at_utc",
        "play_count",
        "visitors",
        "hours_watched",
    )
    input_rows = {
        tuple(row[name] for name in columns) for row in EDGE_CASE_TABLES[STATS]
    }
    output_rows = collect_sorted_rows(documents.snapshot_table(lake).read(), *columns)
    assert [row[:2] for row in output_rows] == sorted({row[:2] for row in input_rows})
    assert set(output_rows) <= input_rows


def test_stream_with_processing_time_trigger_keeps_running(spark, lake, tmp_path):
    append_input_file(tmp_path, STATS, [make_document("a", 2)])
    query = documents.start_snapshot_dedup(
        lake, stream_input(spark, str(tmp_path), STATS), every="1 second"
    )
    try:
        query.processAllAvailable()
        append_input_file(
            tmp_path, STATS, [make_document("a", 2), make_document("a", 1)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(documents.snapshot_table(lake).read(), "load_date") == [
        (iso_date(1),),
        (iso_date(2),),
    ]


def test_live_mart_is_independent_of_arrival_order(spark, lake, tmp_path, odd_data):
    def process_available() -> None:
        streams = (
            stream_input(spark, str(tmp_path), table) for table in (STATS, METADATA)
        )
        documents.start_live_mart(lake, *streams).awaitTermination()

    stats_batches = split_into_thirds(EDGE_CASE_TABLES[STATS])
    metadata_batches = split_into_thirds(EDGE_CASE_TABLES[METADATA])
    append_input_file(tmp_path, STATS, stats_batches[0])
    append_input_file(tmp_path, METADATA, [])
    process_available()
    append_input_file(tmp_path, METADATA, metadata_batches[0] + metadata_batches[1])
    with stop_at("live_main_mart"):
        process_available()
    for table, rows in (
        (STATS, stats_batches[1] + stats_batches[2]),
        (METADATA, metadata_batches[2]),
    ):
        append_input_file(tmp_path, table, rows)
        process_available()
    assert_matches_spec(
        documents.live_mart_table(lake).read(), queries.stream_main_mart, odd_data
    )


def test_failure_counts_handle_late_and_duplicate_responses(
    spark, lake, tmp_path, odd_data
):
    for rows in split_into_thirds(EDGE_CASE_TABLES[RESPONSES]):
        append_input_file(tmp_path, RESPONSES, rows)
    responses_stream = stream_input(spark, str(tmp_path), RESPONSES, files_per_batch=1)
    with stop_at("hourly_fetch_failures"):
        alerts.start_failure_alerts(lake, responses_stream).awaitTermination()
    alerts.start_failure_alerts(lake, responses_stream).awaitTermination()
    assert_matches_spec(
        alerts.failure_table(lake).read().drop("fetch_date"),
        queries.stream_fetch_failure_alerts,
        odd_data,
    )


class TestDailyEngagement:
    @staticmethod
    def catch_up(lake, input_dir):
        engagement.start_daily_engagement(
            lake, stream_input(lake.spark, str(input_dir), EVENTS, 1)
        ).awaitTermination()

    def test_duplicate_events_and_replayed_batches_are_counted_once(
        self, lake, tmp_path, odd_data
    ):
        first_batch, second_batch, third_batch = split_into_thirds(
            sorted(EDGE_CASE_TABLES[EVENTS], key=lambda event: event["received_at"])
        )
        append_input_file(tmp_path, EVENTS, first_batch)
        self.catch_up(lake, tmp_path)
        append_input_file(tmp_path, EVENTS, first_batch[-5:] + second_batch)
        append_input_file(tmp_path, EVENTS, second_batch[-5:] + third_batch)
        with stop_at("live_daily_engagement", after_writing=True):
            self.catch_up(lake, tmp_path)
        self.catch_up(lake, tmp_path)

        assert_matches_spec(
            engagement.daily_totals_table(lake).read(),
            queries.stream_daily_engagement,
            odd_data,
        )
        expected_dropped_ids = {
            event["event_id"]
            for event in EDGE_CASE_TABLES[EVENTS]
            if not event["occurred_at"]
            or event["received_at"] - event["occurred_at"] > timedelta(hours=48)
        }
        assert collect_sorted_rows(
            engagement.dropped_events_table(lake).read(), "event_id"
        ) == sorted(zip(expected_dropped_ids))

    def test_out_of_order_events_are_counted_once_across_restart(self, lake, tmp_path):
        for day in (9, 10, 1, 9):
            append_input_file(
                tmp_path, EVENTS, [make_play_event(day, make_timestamp(day))]
            )
        with stop_at("counted_plays", after_writing=True):
            self.catch_up(lake, tmp_path)
        self.catch_up(lake, tmp_path)
        counts = collect_sorted_rows(
            engagement.daily_totals_table(lake).read(), "view_date", "play_count"
        )
        assert counts == [(make_timestamp(day).date(), 1) for day in (1, 9, 10)]
