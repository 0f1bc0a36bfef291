"""Scalability tests: column and partition pruning, shuffle counts, data skew and recovery from executor loss."""

import re
from datetime import timedelta

import pytest

from playlake.plans.serving import marts
from playlake.plans.serving.dashboard import Selection
from playlake.plans.warehouse.entities import GOLD
from playlake.plans.warehouse.loads import load_datasets
from playlake.reports import all_queries
from playlake.schemas import (
    AGGREGATED,
    CURVE,
    DAILY,
    EVENTS,
    INVENTORY,
    LAKE_FILES,
    METADATA,
    RESPONSES,
    RUNS,
    STATS,
)
from playlake.session import DEFAULT_SETTINGS
from playlake.sources.inputs import read_datasets
from playlake.specs import build_spec_sql
from tests.builders import (
    make_response,
    make_timestamp,
    iso_date,
    make_document,
    listing,
    make_play_event,
    make_raw_file,
    make_run,
    write_tables,
)
from tests.comparison import assert_same_result, run_sql
from tests.event_log import (
    EXCLUDED_RULES,
    SCALED_DOWN_CONF,
    logged_events,
    max_shuffle_rows_read,
)

QUERIES = all_queries()
NUM_ROWS = 12_000


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("main_mart", 3),
        ("curve_mart", 3),
        ("daily_mart", 3),
        ("inventory_mart", 2),
        ("dashboard_kpis", 3),
        ("viewer_retention", 1),
        ("rewatch_hotspots", 1),
        ("rewatch_segments", 1),
        ("retention_decay_fit", 1),
        ("load_completeness", 1),
        ("raw_path_keys", 0),
    ],
)
def test_reports_avoid_python_udfs_and_have_expected_shuffle_count(
    spark, configure, small_data, plan_of, name, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(QUERIES[name](spark, small_data))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("viewer_retention", "rewatch_data"),
        ("dashboard_kpis", "duration"),
        ("viewing_sessions", "embed_url"),
        ("latest_load_dates", "content"),
    ],
)
def test_unused_columns_are_pruned(spark, small_data, plan_of, name, unread):
    scans = re.findall(
        "^ReadSchema: .*", plan_of(QUERIES[name](spark, small_data)), re.MULTILINE
    )
    assert scans and not any(unread in scan for scan in scans)


def test_selection_filters_are_pushed_down_to_both_join_sides(
    spark, lake, small_data, plan_of
):
    load_datasets(lake, read_datasets(spark, small_data, *GOLD))
    view_df = marts.publish_marts(lake, "pruning")[marts.CURVE_MART]
    plan = plan_of(
        Selection(["One", "Two"], [iso_date(19), iso_date(20)]).apply(view_df)
    )
    assert (
        len(
            re.findall(
                r"^PartitionFilters: .*IN \(2025-03-19,2025-03-20\)", plan, re.MULTILINE
            )
        )
        >= 2
    )
    assert "In(media_title, [One,Two])" in plan


@pytest.fixture(scope="module")
def skewed_data(tmp_path_factory) -> str:
    """Write skewed tables of up to `NUM_ROWS` rows: a third duplicate one row and another third share a hot key."""
    tables = {
        table: [] for table in (STATS, INVENTORY, EVENTS, LAKE_FILES, RESPONSES, RUNS)
    }
    for row_index in range(NUM_ROWS):
        record_id = max(row_index, NUM_ROWS // 3)
        key = record_id if record_id >= 2 * NUM_ROWS // 3 else 0
        metadata = {
            "hashed_id": f"m{record_id}",
            "name": "Same",
            "duration": 9.0,
            "folder": {"hashed_id": "f"},
        }
        metrics = {
            "play_count": 5,
            "visitors": 5,
            "play_rate": 0.5,
            "engagement": 0.5,
            "engagement_data": [2.0],
        }
        records = [{"date": iso_date(1), "play_count": 5}]
        tables[STATS].append(
            make_document(
                f"m{key}", 2, record_id / 3600, **metadata, **metrics, records=records
            )
        )
        tables[INVENTORY].append(listing(key, 2, [metadata], record_id / 3600))
        tables[EVENTS].append(
            make_play_event(
                record_id, make_timestamp(1) + timedelta(seconds=key), f"m{key}", key
            )
        )
        tables[LAKE_FILES].append(
            make_raw_file(STATS, 2, f"m{row_index}", {"play_count": 5}, account_id=key)
        )
        tables[RESPONSES].append(make_response(key, STATS, f"m{record_id}", {}))
        tables[RUNS].append(make_run(row_index, f"m{key}", account_id=key))
    tables[RUNS] = tables[RUNS][::5]
    tables |= dict.fromkeys((METADATA, CURVE, DAILY, AGGREGATED), tables[STATS])
    return write_tables(
        tmp_path_factory.mktemp("skewed"), tables, rows_per_group=NUM_ROWS // 24
    )


@pytest.fixture
def busiest_task(spark, configure):
    """Run a query and return the maximum number of shuffle rows read by any single task."""
    configure(SCALED_DOWN_CONF)

    def measure_max_shuffle_rows(query_name: str, data_dir: str) -> int:
        with logged_events(spark) as events:
            QUERIES[query_name](spark, data_dir).write.format("noop").mode(
                "append"
            ).save()
        return max_shuffle_rows_read(events)

    return measure_max_shuffle_rows


@pytest.mark.parametrize(
    "name",
    [
        "main_mart",
        "daily_mart",
        "inventory_mart",
        "plays_and_visitors_by_title",
        "media_performance",
        "main_mart_as_of",
        "play_spike_days",
        "folder_rollup",
        "inventory_changes",
        "duplicate_key_audit",
        "append_rerun_fanout",
        "ingestion_run_outcomes",
        "pending_load_dates",
        "raw_schema_report",
        "load_dim_visitor",
        "viewing_sessions",
        "duplicate_media_groups",
    ],
)
def test_hot_key_rows_are_not_all_shuffled_to_one_task(busiest_task, skewed_data, name):
    assert 0 < busiest_task(name, skewed_data) < NUM_ROWS / 3


def test_hot_key_is_split_when_other_join_side_is_empty(
    configure, busiest_task, tmp_path
):
    configure({EXCLUDED_RULES: DEFAULT_SETTINGS[EXCLUDED_RULES]})
    stats_without_metrics = [make_document(f"m{i}", 1) for i in range(NUM_ROWS)]
    assert (
        0
        < busiest_task(
            "media_performance", write_tables(tmp_path, {STATS: stats_without_metrics})
        )
        < NUM_ROWS / 3
    )


def test_play_pairing_for_skewed_visitor_is_distributed_across_tasks(
    spark, busiest_task, tmp_path
):
    # Plays are paired in fixed-size blocks of rows, so the input must be large enough to span many blocks.
    num_plays = 600_000
    events_df = spark.range(num_plays).selectExpr(
        "id AS event_id",
        "if(id % 3 = 0, id, -1) AS visitor_id",
        "string(id % 7) AS media_id",
        "timestamp_seconds(9) AS occurred_at",
    )
    events_df.write.parquet(str(tmp_path / f"{EVENTS}.parquet"))
    assert 0 < busiest_task("next_media_paths", str(tmp_path)) < num_plays / 3


@pytest.mark.parametrize(
    "name",
    ["plays_and_visitors_by_title", "media_performance", "duplicate_media_groups"],
)
def test_intermediate_results_survive_executor_loss(spark, configure, odd_data, name):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = QUERIES[name](spark, odd_data)

    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_result(
        result_df.toArrow(), run_sql(odd_data, build_spec_sql(QUERIES[name]))
    )
