"""Tests for the retention, performance and audit reports, using small inputs and hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from playlake.plans.performance import queries as performance
from playlake.plans.quality import audits
from playlake.plans.quality import queries as quality
from playlake.plans.retention import queries as retention
from playlake.schemas import AGGREGATED, CURVE, DAILY, INVENTORY, METADATA, STATS
from tests.builders import (
    iso_date,
    make_document,
    make_input_df,
    listing,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    """Run a query over the given tables and return its sorted rows, optionally selecting specific columns."""
    return lambda query, tables, *columns: collect_sorted_rows(
        query(spark, write_tables(tmp_path, tables)), *columns
    )


def make_curve_document(
    media_id: str,
    views: list,
    rewatches: list | None = None,
    day_number: int = 1,
    hour: float = 6,
) -> dict:
    return make_document(
        media_id, day_number, hour, engagement_data=views, rewatch_data=rewatches
    )


def make_daily_document(
    media_id: str, day_number: int, plays_by_day: dict[int, int | None], **extra_fields
) -> dict:
    records = [
        {"date": iso_date(day), "play_count": count, **extra_fields}
        for day, count in plays_by_day.items()
    ]
    return make_document(media_id, day_number, records=records)


def make_inventory_record(
    media_id: str | None, folder_id: str | None = "f", **fields
) -> dict:
    return {"hashed_id": media_id, "folder": {"hashed_id": folder_id}, **fields}


class TestRetention:
    def test_retention_and_drop_off_propagate_nulls(self, report):
        curves = [
            make_curve_document("a", [1], hour=5),
            make_curve_document("a", [8, 10, None, 4, 2]),
            make_curve_document("b", [0, 3]),
            make_curve_document("c", []),
        ]
        columns = ("media_id", "second_index", "retention", "drop_off")
        assert report(retention.viewer_retention, {CURVE: curves}, *columns) == [
            ("a", 0, 1.0, None),
            ("a", 1, 1.25, -2.0),
            ("a", 2, None, None),
            ("a", 3, 0.5, None),
            ("a", 4, 0.25, 2.0),
            ("b", 0, None, None),
            ("b", 1, None, -3.0),
        ]

    def test_steepest_dropoff_skips_intro_and_breaks_ties_by_earliest_second(
        self, report
    ):
        views = [900] * 10 + [40, 50, 50, None, 40, 35, 30, 30]
        curves = [
            make_curve_document("a", views),
            make_curve_document("flat", [5] * 20),
            make_curve_document("short", views[:15]),
        ]
        assert report(retention.steepest_dropoffs, {CURVE: curves}) == [
            ("a", iso_date(1), 11, 50.0, 20.0, 0.4)
        ]

    def test_milestones_round_down_and_half_life_requires_retention_below_half(
        self, report
    ):
        curves = [
            make_curve_document("a", [8, 6, 4, None, 3, 2]),
            make_curve_document("a", [0, 1], day_number=2),
            make_curve_document("a", [4], day_number=4),
        ]
        assert report(retention.retention_trend, {CURVE: curves}) == [
            ("a", iso_date(1), 0.75, 0.5, None, 0.25, 4, None, None),
            ("a", iso_date(4), 1.0, 1.0, 1.0, 1.0, None, iso_date(1), 0.25),
        ]

    def test_length_bands_exclude_upper_bound_and_weight_by_viewers(self, report):
        curves = [
            make_curve_document("a", [10, 5]),
            make_curve_document("b", [30] * 58 + [0]),
            make_curve_document("c", [9, None]),
            make_curve_document("d", [2] * 60),
        ]
        rows = report(retention.retention_by_length, {CURVE: curves})
        assert [row for row in rows if row[1] == 100] == [
            ("medium", 100, 1, 1.0, 1.0),
            ("short", 100, 2, 0.25, 0.125),
        ]

    def test_hotspots_require_both_arrays_and_break_ties_by_earliest_second(
        self, report
    ):
        curves = [make_curve_document("a", [10, 0, None, 8, 8], [2, 5, 2, 2, None, 99])]
        hotspots = report(
            retention.rewatch_hotspots,
            {CURVE: curves},
            "hotspot_rank",
            "second_index",
            "rewatch_share",
        )
        assert hotspots == [(1, 1, None), (2, 0, 0.2), (3, 2, None)]

    def test_segment_requires_three_consecutive_seconds_of_at_least_ten_percent_rewatches(
        self, report
    ):
        curves = [make_curve_document("a", [20] * 9, [2, 5, 5, 1.9, 9, 9, None, 9, 9])]
        assert report(retention.rewatch_segments, {CURVE: curves}) == [
            ("a", iso_date(1), 0, 2, 12.0, 0.2, 1)
        ]

    def test_decay_fit_preserves_positions_and_requires_ten_points(self, report):
        halving_views = [2048, 1024, None, 256, 0, 64, 32, 16, 8, 4, 2, 1]
        fits = report(
            retention.retention_decay_fit,
            {
                CURVE: [
                    make_curve_document("a", halving_views),
                    make_curve_document("b", halving_views[:-1]),
                ]
            },
        )
        assert fits == [("a", iso_date(1), 10, pytest.approx(2048), pytest.approx(0.5))]


class TestPerformance:
    def test_watch_duration_is_a_ratio_of_sums(self, report):
        metrics = {"a": (10, 1.0), "b": (30, 1.0), "c": (5, None), "d": (0, 2.0)}
        stats = [
            make_document(media_id, 1, play_count=plays, hours_watched=hours)
            for media_id, (plays, hours) in metrics.items()
        ]
        tables = {
            STATS: stats,
            METADATA: [make_document(media_id, 1, type="Video") for media_id in "abc"],
        }
        assert report(performance.average_watch_duration, tables) == [
            (iso_date(1), None, 1, 0, 2.0, None),
            (iso_date(1), "Video", 2, 40, 2.0, 180.0),
        ]

    def test_top_videos_use_latest_total_and_break_ties_by_code_point(self, report):
        stats = [
            make_document("a", 1, play_count=99),
            make_document("n", 1, play_count=99),
            make_document("n", 2),
        ]
        stats += [
            make_document(media_id, 2, play_count=5) for media_id in "abcdefghijZ"
        ]
        ranks = report(performance.top_videos, {STATS: stats}, "play_rank", "media_id")
        assert ranks == list(enumerate("Zabcdefghi", 1))

    def test_top_videos_per_folder_use_dense_rank(self, report):
        plays = {"a": 9, "b": 9, "c": 7, "d": 5, "e": 4, "zero": 0, "loose": 99}
        inventory = [
            make_inventory_record(media_id, None if media_id == "loose" else "f")
            for media_id in plays
        ]
        stats = [
            make_document(media_id, 1, play_count=count)
            for media_id, count in plays.items()
        ]
        tables = {STATS: stats, INVENTORY: [listing(1, 1, inventory)]}
        ranks = report(
            performance.top_videos_per_folder, tables, "media_id", "play_rank"
        )
        assert ranks == [("a", 1), ("b", 1), ("c", 2), ("d", 3)]

    def test_computes_shares_weighted_rates_and_percentiles(self, report):
        metric_names = ("play_count", "visitors", "play_rate", "engagement")
        metrics = {
            "a": (2, 1, 1.0, 0.5),
            "b": (6, 3, 0.5, 0.5),
            "c": (None, 0, 0.1, 0.9),
            "d": (0, 9, None, 0.1),
        }
        stats = [
            make_document(media_id, 1, **dict(zip(metric_names, row, strict=True)))
            for media_id, row in metrics.items()
        ]
        columns = ("media_id", "play_share", "type_play_rate", "engagement_percentile")
        assert report(
            performance.media_performance,
            {STATS: [*stats, make_document("e", 1)]},
            *columns
        ) == [
            ("a", 0.25, 0.625, 0.75),
            ("b", 0.75, 0.625, 0.75),
            ("c", None, 0.625, 1.0),
            ("d", 0.0, 0.625, 0.25),
            ("e", None, 0.625, None),
        ]

    def test_funnel_ratios_require_positive_denominators(self, report):
        stats = {"pageLoads": 0, "visitors": 40, "plays": 50}
        stats |= {"percentOfVisitorsClickingPlay": 25.0, "averagePercentWatched": 120.0}
        rows = report(
            performance.audience_funnel,
            {AGGREGATED: [make_document("a", 1, stats=stats), make_document("b", 1)]},
        )
        assert rows == [
            ("a", iso_date(1), 0, 40, 50, None, 1.25, 10.0, 60.0),
            ("b", iso_date(1), *[None] * 7),
        ]

    def test_rolling_window_spans_seven_days_and_deduplicates_restated_days(
        self, report
    ):
        documents = [
            make_daily_document("a", 2, {1: 99}),
            make_daily_document("a", 9, {1: 1, 7: 2, 8: 4}, load_count=8),
            make_daily_document("b", 9, {8: None}),
        ]
        columns = (
            F.day("stat_date"),
            "media_count",
            "play_count",
            "plays_per_load",
            "plays_7d",
            "plays_week_before",
        )
        assert report(
            performance.daily_engagement_trend, {DAILY: documents}, *columns
        ) == [
            (1, 1, 1, 0.125, 1, None),
            (7, 1, 2, 0.25, 3, None),
            (8, 2, 4, 0.5, 6, 1),
        ]

    def test_snapshot_growth_spans_date_gaps_and_flags_decreases(self, report):
        stats = [
            make_document("a", day, play_count=plays)
            for day, plays in {1: 10, 5: 16, 6: 15, 7: None}.items()
        ]
        columns = ("load_date", "days_between", "plays_per_day", "went_backwards")
        assert report(performance.snapshot_growth, {STATS: stats}, *columns) == [
            (iso_date(5), 4, 1.5, False),
            (iso_date(6), 1, -1.0, True),
            (iso_date(7), 1, None, False),
        ]

    def test_spike_requires_week_of_history_twenty_plays_and_over_three_times_median(
        self, report
    ):
        cases = {
            "spike": (7, 6, 20),
            "thrice": (7, 7, 21),
            "few": (7, 1, 19),
            "young": (6, 1, 99),
        }
        documents = [
            make_daily_document(
                media_id,
                20,
                {**dict.fromkeys(range(1, history_days + 1), baseline), 15: peak},
            )
            for media_id, (history_days, baseline, peak) in cases.items()
        ]
        spikes = report(
            performance.play_spike_days,
            {DAILY: documents},
            "media_id",
            "history_days",
            "usual_plays",
        )
        assert spikes == [("spike", 7, 6.0)]

    def test_rollup_subtotals_sum_to_parent_level(self, report):
        inventory = [
            make_inventory_record("a", duration=1800.0, archived=True),
            make_inventory_record("b", None, duration=3600.0),
            make_inventory_record(None),
        ]
        stats = [
            make_document("a", 1, play_count=3),
            make_document("unlisted", 1, play_count=50),
        ]
        assert report(
            performance.folder_rollup,
            {STATS: stats, INVENTORY: [listing(1, 1, inventory)]},
        ) == [
            ("account", 1, None, 2, 1, 1, 1.5, 3, 0.0),
            ("all", None, None, 2, 1, 1, 1.5, 3, 0.0),
            ("folder", 1, None, 1, 0, 0, 1.0, 0, 0.0),
            ("folder", 1, "f", 1, 1, 1, 0.5, 3, 0.0),
        ]

    def test_as_of_join_uses_latest_non_null_title(self, report):
        metadata = [
            make_document("a", 2, name="Old"),
            make_document("a", 4),
            make_document("a", 5, name="New"),
        ]
        tables = {
            STATS: [make_document("a", day) for day in (1, 4, 5)],
            METADATA: metadata,
        }
        titles = report(
            performance.main_mart_as_of, tables, "load_date", "media_title", "age_days"
        )
        assert titles == [
            (iso_date(1), None, None),
            (iso_date(4), "Old", 2),
            (iso_date(5), "New", 0),
        ]

    def test_inventory_changes_list_changed_fields(self, report):
        before = [
            make_inventory_record("kept"),
            make_inventory_record("gone"),
            make_inventory_record("moved", name="A"),
        ]
        after = [
            make_inventory_record("kept", name="draft"),
            make_inventory_record("kept"),
            make_inventory_record("new"),
            make_inventory_record("moved", None, name="a"),
        ]
        tables = {INVENTORY: [listing(1, 1, before), listing(1, 3, after)]}
        changes = report(
            performance.inventory_changes,
            tables,
            "media_id",
            "change",
            "changed_fields",
        )
        assert changes == [
            ("gone", "removed", None),
            ("moved", "edited", "folder,name"),
            ("new", "added", None),
        ]


class TestAudits:
    def test_duplicate_keys_are_counted_per_table(self, report):
        tables = {
            STATS: [make_document("a", 1)] * 3 + [make_document("a", 2)],
            METADATA: [make_document("a", 1), make_document("a", 2)],
            CURVE: [
                make_curve_document("a", [1, None, 1]),
                make_curve_document("a", [1], hour=7),
            ],
        }
        assert report(quality.duplicate_key_audit, tables) == [
            ("dim_media", 2, 1, 1, 2),
            ("dim_media_inventory", 0, 0, 0, 0),
            ("fact_engagement_curve", 4, 3, 1, 2),
            ("fact_media_daily_stats", 0, 0, 0, 0),
            ("fact_media_engagement", 4, 2, 1, 3),
        ]

    def test_two_runs_cause_fourfold_join_fanout(self, report):
        reruns = [
            make_document("a", 1, 6, play_count=4),
            make_document("a", 1, 7, play_count=6),
        ]
        tables = {
            STATS: [*reruns, reruns[0], make_document("b", 1, play_count=2)],
            METADATA: reruns,
        }
        assert report(quality.append_rerun_fanout, tables) == [
            (iso_date(1), 3, 2, 5, 1, 22, 8, 2.75)
        ]

    def test_orphan_audit_treats_empty_title_as_present(self, report):
        metadata = [
            make_document("a", 1, name=""),
            make_document("b", 1, metadata_error="503"),
            make_document("c", 1),
        ]
        tables = {
            STATS: [make_document(media_id, 1) for media_id in "abcd"],
            METADATA: [*metadata, make_document("d", 2, name="D")],
        }
        assert report(
            quality.orphan_fact_audit, tables, "media_id", "reason", "titled_elsewhere"
        ) == [
            ("b", "metadata_error", False),
            ("c", "null_title", False),
            ("d", "no_metadata", True),
        ]

    def test_load_completeness_flags_missing_datasets_and_mixed_runs(self, report):
        base_documents = [make_document("whole", 1), make_document("mixed", 1)]
        tables = dict.fromkeys(
            (CURVE, DAILY, AGGREGATED), [*base_documents, make_document("half", 1)]
        )
        tables |= {
            STATS: [*base_documents, make_document("mixed", 1, 7)],
            METADATA: base_documents,
        }
        assert report(quality.load_completeness, tables) == [
            ("half", iso_date(1), 3, "media_metadata,media_stats", 1),
            ("mixed", iso_date(1), 5, "", 2),
        ]

    def test_curve_integrity_tolerates_one_second_duration_mismatch(self, report):
        curves = [
            make_curve_document("fine", [1, 1], [0, 0]),
            make_curve_document("off", [1, 1], [0, 0]),
            make_curve_document("ragged", [None], [1, None, 1]),
        ]
        tables = {
            CURVE: curves,
            METADATA: [
                make_document("fine", 1, duration=3.0),
                make_document("off", 1, duration=3.1),
            ],
        }
        assert report(quality.curve_integrity_audit, tables) == [
            ("off", iso_date(1), 2, 2, 0, 0, 3.1, True),
            ("ragged", iso_date(1), 1, 3, 2, 2, None, False),
        ]

    def test_reconciliation_prioritizes_mismatch_over_missing_metric(self, report):
        stats = [
            make_document(media_id, 1, play_count=5, visitors=2) for media_id in "abcd"
        ]
        aggregated_stats = {
            "a": {"plays": 5, "visitors": 2},
            "b": {"plays": 7},
            "c": {"plays": 5},
            "e": None,
        }
        tables = {
            STATS: stats,
            AGGREGATED: [
                make_document(media_id, 1, stats=metrics)
                for media_id, metrics in aggregated_stats.items()
            ],
        }
        assert report(
            quality.reconcile_stats_sources, tables, "media_id", "play_gap", "verdict"
        ) == [
            ("a", 0, "equal"),
            ("b", -2, "different"),
            ("c", 0, "incomplete"),
            ("d", None, "only_stats"),
            ("e", None, "only_aggregated"),
        ]

    def test_restatements_only_include_completed_days(self, report):
        documents = [
            make_daily_document("a", day, {1: plays})
            for day, plays in {1: 2, 2: 9, 3: None, 4: 9, 5: 6}.items()
        ]
        columns = ("load_date", "previous_load_date", "play_change")
        assert report(
            quality.daily_stats_restatements, {DAILY: documents}, *columns
        ) == [(iso_date(5), iso_date(4), -3)]

    def test_quarantined_record_is_removed_when_later_run_supplies_id(
        self, spark, lake
    ):
        keyless_documents = [make_document("a", 1), make_document("b", 1)]
        for documents in (
            keyless_documents,
            [make_document("a", 1, 7, hashed_id="a")],
            keyless_documents,
        ):
            audits.generate_strict_keys(lake, make_input_df(spark, METADATA, documents))
        assert collect_sorted_rows(
            lake.table("quarantine", "keyless_media").read(), "media_id"
        ) == [("b",)]
