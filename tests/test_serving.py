"""Tests for mart sort order, dashboard panels and CSV exports."""

import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from playlake import Lake
from playlake.plans.serving import dashboard, exports, marts, queries
from playlake.plans.serving.dashboard import Selection
from playlake.plans.warehouse import loads
from playlake.plans.warehouse.entities import GOLD
from playlake.schemas import METADATA, STATS
from playlake.sources.inputs import read_datasets, read_inputs
from tests.builders import iso_date, collect_rows, collect_sorted_rows, values
from tests.comparison import assert_same_result


@pytest.fixture(scope="module")
def loaded_lake(spark, odd_data):
    lake = Lake.scratch(spark)
    loads.load_datasets(lake, read_datasets(spark, odd_data, *GOLD))
    return lake


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.main_mart, {"load_date": "descending", "media_id": "ascending"}),
        (queries.curve_mart, {"media_id": "ascending", "second_index": "ascending"}),
        (queries.daily_mart, {"stat_date": "descending", "media_id": "ascending"}),
        (queries.inventory_mart, {"updated_at": "descending"}),
        (queries.load_date_trend, {"load_date": "ascending"}),
    ],
)
def test_rows_are_sorted_with_nulls_last(spark, configure, odd_data, query, order):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sort_keys = query(spark, odd_data).toArrow().select(list(order))
    assert sort_keys.equals(sort_keys.sort_by(list(order.items())))


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), [1, 2, 3]),
        (Selection(titles=["A", "a "]), [1, 2]),
        (Selection(titles=["A", ""], dates=[date(2025, 3, 2)]), [2, 3]),
        (Selection(titles=[]), []),
        (Selection(dates=[]), []),
    ],
)
def test_selection_filters_by_both_title_and_date(spark, selection, expected):
    rows = [
        (1, "A", iso_date(1)),
        (2, "A", iso_date(2)),
        (3, "", iso_date(2)),
        (4, None, iso_date(2)),
    ]
    mart_df = values(spark, "number int, media_title string, load_date string", rows)
    assert collect_sorted_rows(selection.apply(mart_df), "number") == list(
        zip(expected)
    )


def test_materialized_panels_match_queries_on_source_documents(
    spark, odd_data, loaded_lake
):
    panels = dashboard.refresh_dashboard(loaded_lake, "panels")
    query_by_panel = {
        "kpis": queries.dashboard_kpis,
        "metadata": queries.selected_media_metadata,
        "trend": queries.load_date_trend,
        "plays_by_title": queries.plays_and_visitors_by_title,
        "visitors_by_title": queries.plays_and_visitors_by_title,
        "inventory": queries.inventory_mart,
    }
    for panel, query in query_by_panel.items():
        assert_same_result(
            panels[panel].read().toArrow(), query(spark, odd_data).toArrow()
        )
    for query in (
        queries.main_mart,
        queries.curve_mart,
        queries.daily_mart,
        queries.inventory_mart,
    ):
        view_df = spark.sql(f"SELECT * FROM panels.{query.__name__}")
        expected_df = query(spark, odd_data)
        assert_same_result(
            view_df.drop("load_timestamp").toArrow(),
            expected_df.drop("load_timestamp").toArrow(),
        )


def test_refresh_overwrites_panels(loaded_lake):
    panels = dashboard.refresh_dashboard(
        loaded_lake, "panels", titles=["Intro"], dates=[iso_date(2)]
    )
    for panel in ("preview", "curve", "daily"):
        assert set(
            collect_sorted_rows(panels[panel].read(), "media_title", "load_date")
        ) == {("Intro", iso_date(2))}

    counts = dict(
        collect_sorted_rows(
            dashboard.count_panel_rows(
                dashboard.refresh_dashboard(loaded_lake, "panels", titles=[])
            )
        )
    )
    assert (counts.pop("kpis"), counts.pop("inventory") > 0) == (1, True)
    assert set(counts.values()) == {0}


def test_panel_queries_apply_selection(spark, odd_data):
    selection = Selection(["Intro"], [iso_date(2)])
    filtered_df = queries.main_mart(spark, odd_data).filter(
        f"media_title = 'Intro' AND load_date = '{iso_date(2)}'"
    )
    expected = collect_sorted_rows(filtered_df, F.sum("play_count"))
    assert (
        collect_sorted_rows(
            queries.dashboard_kpis(spark, odd_data, selection), "total_plays"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            queries.load_date_trend(spark, odd_data, selection), "play_count"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            queries.dashboard_selection_panels(spark, odd_data, selection, ["bars"]),
            "play_count",
        )
        == expected
    )
    empty_selection_df = queries.dashboard_selection_panels(
        spark, odd_data, Selection(titles=[])
    )
    assert collect_sorted_rows(
        empty_selection_df, "panel", "play_count", "play_rate"
    ) == [("kpis", 0, None)]


def test_csv_part_files_have_header_and_are_ordered_by_row_index(
    spark, configure, odd_data, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mart_df = Selection().apply(
        marts.build_main_mart(*read_inputs(spark, odd_data, STATS, METADATA))
    )
    expected = collect_rows(marts.MAIN_MART.present(mart_df), "media_id", "media_title")
    exports.export_main_mart(mart_df, str(tmp_path / "out"))

    exported_rows = []
    for part_path in sorted((tmp_path / "out").glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["row_index", *marts.MAIN_MART.columns]
        exported_rows += [(int(row[0]), (row[1], row[2])) for row in rows]
    assert exported_rows == list(enumerate(expected))
