"""Write cost tests: incremental updates write few rows, and bulk loads write few files."""

import pytest

from playlake.plans.audience.visitors import load_visitor_engagement
from playlake.plans.warehouse import loads, merges, queries, transform
from playlake.schemas import DAILY, EVENTS, LAKE_FILES, METADATA, STATS
from playlake.sources.inputs import read_input, read_inputs, stream_input
from playlake.streaming.documents import live_mart_table, start_live_mart
from tests.builders import (
    iso_date,
    append_input_file,
    make_document,
    read_file_contents,
    make_input_df,
    make_raw_file,
)
from tests.event_log import job_count, logged_events, rows_written

NUM_STORED_ROWS = 2_000


def make_documents(count: int, prefix: str = "m", hour: float = 6) -> list[dict]:
    fields = {
        "name": f"Cut {hour}",
        "play_count": 1,
        "records": [{"date": iso_date(1), "play_count": 1}],
    }
    return [make_document(f"{prefix}{i}", 1, hour, **fields) for i in range(count)]


def test_live_mart_limits_write_amplification_for_inserts_and_updates(
    spark, lake, tmp_path
):
    def ingest_and_count_rows_written(table: str, rows: list[dict]) -> int:
        append_input_file(tmp_path, table, rows)
        with logged_events(spark) as events:
            streams = (
                stream_input(spark, str(tmp_path), name) for name in (STATS, METADATA)
            )
            start_live_mart(lake, *streams).awaitTermination()
        return rows_written(events)

    append_input_file(tmp_path, METADATA, make_documents(NUM_STORED_ROWS))
    assert (
        ingest_and_count_rows_written(STATS, make_documents(NUM_STORED_ROWS))
        == 2 * NUM_STORED_ROWS
    )
    assert ingest_and_count_rows_written(STATS, make_documents(1, "new")) == 1
    assert ingest_and_count_rows_written(METADATA, make_documents(1, "new")) == 2
    assert (
        ingest_and_count_rows_written(STATS, make_documents(1, hour=7))
        <= NUM_STORED_ROWS
    )
    assert (
        live_mart_table(lake).read().filter("media_title IS NOT NULL").count()
        == NUM_STORED_ROWS + 1
    )


@pytest.mark.parametrize(
    ("merge", "table", "tables_written"),
    [
        (merges.merge_daily_stats, DAILY, 1),
        (merges.merge_current_media, METADATA, 1),
        (merges.merge_media_history, METADATA, 2),
    ],
)
def test_merge_rewrites_only_files_with_matching_keys(
    spark, lake, merge, table, tables_written
):
    merge(lake, make_input_df(spark, table, make_documents(NUM_STORED_ROWS)))
    for hour in (6, 7):
        with logged_events(spark) as events:
            merged_table = merge(
                lake, make_input_df(spark, table, make_documents(1, "new", hour))
            )
        assert rows_written(events) == tables_written
    assert merged_table.read().count() == NUM_STORED_ROWS + 1


def test_transform_writes_rows_only_for_changed_account(spark, lake):
    files = [
        make_raw_file(STATS, 1, f"m{i}", {"play_count": 1})
        for i in range(NUM_STORED_ROWS)
    ]
    transform.transform_latest(lake, make_input_df(spark, LAKE_FILES, files))
    for hour in (6, 7):
        late_file = make_raw_file(
            STATS, 1, "a", {"play_count": hour}, account_id=2, hour=hour
        )
        with logged_events(spark) as events:
            transform.transform_latest(
                lake, make_input_df(spark, LAKE_FILES, [*files, late_file])
            )
        # Expected rows: 1 staged file + 3 layers + 5 missing datasets + 1 record marking the file as loaded.
        assert rows_written(events) == 10
    assert (
        lake.table("gold", "fact_media_engagement").read().count()
        == NUM_STORED_ROWS + 1
    )


def test_transform_of_all_tables_stays_within_spark_job_limit(spark, small_data):
    with logged_events(spark) as events:
        queries.transform_latest_load(spark, small_data).collect()
    assert job_count(events) <= 42


def test_multi_date_load_writes_one_file_per_date_partition(
    spark, configure, lake, small_data
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    loads.load_documents(lake, STATS, read_input(spark, small_data, STATS))
    visitor_fact = load_visitor_engagement(
        lake, *read_inputs(spark, small_data, EVENTS, METADATA)
    )
    for table in (*loads.layer_tables(lake, STATS).values(), visitor_fact):
        assert (
            len(read_file_contents(table.path, "*.parquet")) == len(table.days()) > 10
        )
