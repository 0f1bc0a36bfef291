"""Tests for the visitor tables and the accuracy of approximate distinct counts."""

from collections import defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from playlake.plans.audience import journeys, queries, reach, visitors
from playlake.schemas import EVENTS, METADATA
from playlake.sources.inputs import read_input
from tests.builders import (
    make_timestamp,
    make_document,
    read_file_contents,
    make_input_df,
    make_play_event,
    collect_sorted_rows,
)


def assert_within_five_percent(estimates: dict, visitor_sets: dict) -> None:
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in visitor_sets.items()}, rel=0.05, abs=2
    )


def read_events_with_visitor_id(data_dir: str) -> list[dict]:
    columns = ["visitor_id", "media_id", "occurred_at", "country"]
    events = pq.read_table(f"{data_dir}/{EVENTS}.parquet", columns=columns).to_pylist()
    return [event for event in events if event["visitor_id"] is not None]


def visitors_by_country_and_day(data_dir: str) -> dict[tuple, set]:
    visitor_sets = defaultdict(set)
    for event in read_events_with_visitor_id(data_dir):
        if event["occurred_at"]:
            visitor_sets[
                event["country"] and event["country"].upper(),
                event["occurred_at"].date(),
            ].add(event["visitor_id"])
    return dict(visitor_sets)


def test_session_spans_midnight_and_gap_of_exactly_thirty_minutes(spark):
    timestamps = [
        make_timestamp(1, 23, 45),
        make_timestamp(2, 0, 15),
        make_timestamp(2, 0, 15),
        make_timestamp(2, 0, 45) + timedelta(microseconds=1),
    ]
    events_df = make_input_df(
        spark,
        EVENTS,
        2
        * [
            make_play_event(event_id, ts, "abcd"[event_id])
            for event_id, ts in enumerate(timestamps)
        ],
    )
    sessions = collect_sorted_rows(
        journeys.sessionize(events_df),
        "session_number",
        "play_count",
        "entry_media_id",
        "exit_media_id",
    )
    assert sessions == [(1, 3, "a", "c"), (2, 1, "d", "d")]
    assert collect_sorted_rows(
        journeys.rank_next_media(events_df), "media_id", "next_media_id"
    ) == [("a", "b"), ("b", "c")]


def test_visitor_dimension_load_is_idempotent(spark, lake):
    events_df = make_input_df(
        spark,
        EVENTS,
        [
            make_play_event(
                1, make_timestamp(1), country="de", device={"platform": "iOS"}
            ),
            make_play_event(2, make_timestamp(2), "b"),
        ],
    )
    for _ in range(2):
        table = visitors.load_visitor_dimension(lake, events_df)
    assert collect_sorted_rows(table.read()) == [
        (1, make_timestamp(1), make_timestamp(2), 2, 2, "a", "DE", "iOS")
    ]


def test_late_events_update_only_affected_partitions(spark, lake):
    metadata_df = make_input_df(
        spark,
        METADATA,
        [make_document("a", 1, duration=100.0), make_document("a", 2, duration=None)],
    )
    initial_events = [
        make_play_event(1, make_timestamp(1), percent_viewed=0.5),
        make_play_event(2, make_timestamp(2), percent_viewed=7.0),
        make_play_event(3, make_timestamp(2), visitor_id=None),
    ]
    late_events = [
        initial_events[0],
        initial_events[2],
        make_play_event(
            4, make_timestamp(1, 23), percent_viewed=1.0, received_at=make_timestamp(6)
        ),
        make_play_event(5, None),
    ]
    fact_table = visitors.load_visitor_engagement(
        lake, make_input_df(spark, EVENTS, initial_events), metadata_df
    )
    files_before = read_file_contents(f"{fact_table.path}/view_date=2025-03-02")
    for _ in range(2):
        visitors.load_visitor_engagement(
            lake, make_input_df(spark, EVENTS, late_events), metadata_df
        )

    assert collect_sorted_rows(
        fact_table.read(), F.day("view_date"), "play_count", "watched_seconds"
    ) == [(1, 2, 150.0), (2, 1, None)]
    assert read_file_contents(f"{fact_table.path}/view_date=2025-03-02") == files_before
    quarantined_df = lake.table(
        "quarantine", "unattributable_events", ["received_week"]
    ).read()
    assert collect_sorted_rows(quarantined_df, "event_id") == [(3,), (5,)]


def test_updated_duration_backfills_previously_loaded_days(spark, lake):
    for day, duration in ((1, 10.0), (3, 100.0), (2, 20.0)):
        events_df = make_input_df(
            spark,
            EVENTS,
            [make_play_event(day, make_timestamp(day), percent_viewed=0.5)],
        )
        metadata_df = make_input_df(
            spark, METADATA, [make_document("a", day, duration=duration)]
        )
        fact_table = visitors.load_visitor_engagement(lake, events_df, metadata_df)
    assert collect_sorted_rows(fact_table.read(), "watched_seconds") == [(50.0,)] * 3


@pytest.mark.parametrize("data", ["odd_data", "empty_data", "large_data"])
def test_unique_visitors_are_close_to_exact_counts(request, spark, data):
    data_dir = request.getfixturevalue(data)
    visitor_sets = defaultdict(set, {("all", None): set()})
    for event in read_events_with_visitor_id(data_dir):
        visitor_sets["all", None].add(event["visitor_id"])
        visitor_sets["media", event["media_id"]].add(event["visitor_id"])
    rows = collect_sorted_rows(queries.approx_unique_visitors(spark, data_dir))
    assert_within_five_percent({row[:2]: row[2] for row in rows}, visitor_sets)


@pytest.mark.parametrize("data", ["odd_data", "large_data"])
def test_rolling_reach_is_close_to_exact_counts(request, spark, data):
    data_dir = request.getfixturevalue(data)
    daily_visitors = visitors_by_country_and_day(data_dir)
    weekly_visitors = {
        (country, day): set().union(
            *(
                daily_visitors.get((country, day - timedelta(offset)), ())
                for offset in range(7)
            )
        )
        for country, day in daily_visitors
    }
    rows = collect_sorted_rows(queries.approx_rolling_reach(spark, data_dir))
    assert_within_five_percent({row[:2]: row[2] for row in rows}, daily_visitors)
    assert_within_five_percent({row[:2]: row[3] for row in rows}, weekly_visitors)


def test_sketches_merge_across_loads_and_support_arbitrary_date_ranges(
    spark, lake, odd_data
):
    events_df = read_input(spark, odd_data, EVENTS)
    for batch_filter in (col("event_id") > 300, col("event_id") < 500):
        table = reach.upsert_daily_sketches(lake, events_df.filter(batch_filter))

    start_date = date(2025, 3, 4)
    end_date = date(2025, 3, 15)
    visitor_sets = defaultdict(set)
    for (country, day), ids in visitors_by_country_and_day(odd_data).items():
        if start_date <= day <= end_date:
            visitor_sets[country] |= ids
    estimates = dict(
        collect_sorted_rows(
            reach.estimate_reach_between(table.read(), start_date, end_date)
        )
    )
    assert estimates == {key: len(ids) for key, ids in visitor_sets.items()}


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark, lake):
    events_df = spark.range(2_000_000).selectExpr(
        "id AS visitor_id", "'us' AS country", "timestamp_seconds(9) occurred_at"
    )
    for batch_filter in (col("visitor_id") < 1_500_000, col("visitor_id") > 500_000):
        sketches_df = reach.upsert_daily_sketches(
            lake, events_df.filter(batch_filter)
        ).read()
    assert sketches_df.select(length("sketch")).first()[0] < 17_000
    assert reach.estimate_rolling_reach(
        sketches_df
    ).first().visitors_7d == pytest.approx(2_000_000, rel=0.025)
