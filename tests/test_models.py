"""Tests for models and approximations against brute-force results, synthetic patterns and holdout data."""

import math
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake import Lake
from playlake.plans.models import engagement, forecast, queries
from playlake.plans.retention.queries import approx_retention_percentiles
from playlake.plans.warehouse.entities import get_latest_daily_records
from playlake.schemas import CURVE, DAILY, METADATA, STATS
from tests.builders import (
    make_timestamp,
    iso_date,
    make_document,
    make_input_df,
    collect_sorted_rows,
)


def get_latest_watched_curves(data_dir: str, *key_columns: str) -> list[dict]:
    """Return the latest curve document per key, omitting keys whose latest curve has no views at second 0."""
    documents = pq.read_table(f"{data_dir}/{CURVE}.parquet").to_pylist()
    documents.sort(key=lambda row: (row["load_date"], row["ingested_at_utc"]))
    latest_by_key = {tuple(row[name] for name in key_columns): row for row in documents}
    return [
        row
        for row in latest_by_key.values()
        if row["engagement_data"] and (row["engagement_data"][0] or 0) > 0
    ]


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_retention_percentile_rank_error_is_within_one_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    retention_by_bucket = defaultdict(list)
    for curve in get_latest_watched_curves(data_dir, "media_id", "load_date"):
        views = curve["engagement_data"]
        for second, value in enumerate(views):
            if value is not None:
                retention_by_bucket[
                    curve["load_date"], 10 * second // len(views)
                ].append(value / views[0])

    percentile_rows = collect_sorted_rows(approx_retention_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in percentile_rows} == {
        key: len(rates) for key, rates in retention_by_bucket.items()
    }
    for load_date, decile, _, *estimates in percentile_rows:
        rates = np.array(retention_by_bucket[load_date, decile])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert (
                (rates < estimate).mean() - 0.01
                <= quantile
                <= (rates <= estimate).mean() + 0.01
            )


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_shape_clusters_match_reference_kmeans(request, spark, data):
    data_dir = request.getfixturevalue(data)
    profiles = {}
    for curve in sorted(
        get_latest_watched_curves(data_dir, "media_id"), key=lambda row: row["media_id"]
    ):
        views = curve["engagement_data"]
        decile_views = [
            views[(len(views) - 1) * decile // 10] for decile in range(1, 11)
        ]
        if None not in decile_views:
            profiles[curve["media_id"]] = np.array(decile_views) / views[0]
    features = np.array(list(profiles.values()))
    centroids = np.array([[0.6], [0.75], [0.85], [0.95]]) ** np.arange(1, 11)
    for _ in range(11):
        distances = np.linalg.norm(features[:, None] - centroids, axis=2)
        labels = distances.argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = features[labels == cluster].mean(axis=0)

    cluster_sizes = Counter(labels)
    assert collect_sorted_rows(queries.curve_shape_clusters(spark, data_dir)) == [
        (media_id, cluster, pytest.approx(distance, abs=1e-9), cluster_sizes[cluster])
        for media_id, cluster, distance in zip(
            profiles, labels, distances.min(axis=1), strict=True
        )
    ]


class TestForecast:
    @staticmethod
    def days(
        spark, plays_by_media: dict[str, dict[int, int | None]], load_day: int = 40
    ):
        documents = [
            make_document(
                media_id,
                load_day,
                records=[
                    {"date": iso_date(day), "play_count": count}
                    for day, count in plays.items()
                ],
            )
            for media_id, plays in plays_by_media.items()
        ]
        return get_latest_daily_records(make_input_df(spark, DAILY, documents))

    @pytest.mark.parametrize("data", ["medium_data", "large_data"])
    def test_beats_mean_baseline_by_20_percent_on_holdout_week(
        self, request, spark, data
    ):
        errors = forecast.compute_backtest_errors(
            queries.forecast_daily_plays(spark, request.getfixturevalue(data))
        ).first()
        assert errors.test_rows >= 500
        assert errors.model_error <= 0.8 * errors.baseline_error

    def test_backtest_covers_last_complete_week_for_media_with_enough_history(
        self, spark
    ):
        plays_by_media = {
            "steady": dict.fromkeys(range(1, 23), 10),
            "young": {**dict.fromkeys(range(2, 23), 10), 1: None},
            "silent": {**dict.fromkeys(range(-40_000, -39_980), 0), 16: 3},
            "struck": dict.fromkeys(range(1, 16), -5),
        }
        backtest_df = forecast.backtest(self.days(spark, plays_by_media))
        assert collect_sorted_rows(
            backtest_df.withColumn("stat_date", F.day("stat_date"))
        ) == [
            ("silent", 16, 3, 0.0, 0.0),
            *(("steady", day, 10, 10.0, pytest.approx(10)) for day in range(15, 22)),
            ("struck", 15, -5, -5.0, 0.0),
        ]

    def test_learns_weekly_seasonality_without_data_leakage(self, spark):
        seasonal_plays = {
            day: 20 if make_timestamp(day).weekday() >= 5 else 100
            for day in range(1, 37)
        }
        perturbed_plays = {**seasonal_plays, **dict.fromkeys(range(29, 37), 9999)}
        original_df, perturbed_df = (
            forecast.backtest(self.days(spark, {"a": plays}))
            for plays in (seasonal_plays, perturbed_plays)
        )
        assert collect_sorted_rows(
            original_df, "stat_date", "predicted_plays"
        ) == collect_sorted_rows(perturbed_df, "stat_date", "predicted_plays")
        assert all(
            row.predicted_plays == pytest.approx(row.actual_plays)
            for row in original_df.collect()
        )

        forecast_df = forecast.forecast_coming_week(
            self.days(spark, {"a": seasonal_plays}, load_day=36)
        )
        expected = [
            (make_timestamp(day).date(), pytest.approx(seasonal_plays[day - 7]))
            for day in range(36, 43)
        ]
        assert (
            collect_sorted_rows(forecast_df, "stat_date", "predicted_plays") == expected
        )

    def test_forecast_covers_media_with_short_history_and_ignores_future_dated_records(
        self, spark
    ):
        plays_by_media = {
            "old": {**dict.fromkeys(range(1, 21), 10), 9000: 5},
            "young": {18: 4, 19: 4},
            "new": {20: 3},
        }
        forecast_df = forecast.forecast_coming_week(
            self.days(spark, plays_by_media, load_day=20)
        )
        assert collect_sorted_rows(
            forecast_df, "media_id", F.day("stat_date"), "predicted_plays"
        ) == [
            (media_id, day, pytest.approx(level))
            for media_id, level in (("new", 3), ("old", 10), ("young", 4))
            for day in range(20, 27)
        ]


class TestExpectedEngagement:
    @pytest.mark.parametrize(
        ("data", "share_of_baseline"), [("medium_data", 1), ("large_data", 0.9)]
    )
    def test_beats_training_mean_baseline_on_holdout_media(
        self, request, spark, data, share_of_baseline
    ):
        predictions_df = queries.predict_media_engagement(
            spark, request.getfixturevalue(data)
        )
        predictions_pdf = predictions_df.toPandas()
        holdout_pdf = predictions_pdf[predictions_pdf.held_out]
        train_pdf = predictions_pdf[~predictions_pdf.held_out]
        model_rmse = math.sqrt(
            ((holdout_pdf.engagement - holdout_pdf.expected_engagement) ** 2).mean()
        )
        baseline_rmse = math.sqrt(
            ((holdout_pdf.engagement - train_pdf.engagement.mean()) ** 2).mean()
        )

        assert model_rmse < share_of_baseline * baseline_rmse
        metrics = engagement.compute_holdout_rmse(predictions_df).first()
        assert metrics[:3] == pytest.approx(
            (len(holdout_pdf), model_rmse, baseline_rmse)
        )

    def test_training_excludes_holdout_and_invalid_rows_and_saved_model_scores_new_media(
        self, spark, lake
    ):
        durations = {f"m{number}": 10.0 * number for number in range(1, 60)}
        holdout_ids = {
            media_id
            for media_id in durations
            if sha256(media_id.encode()).hexdigest()[0] in "0123"
        }
        true_rates = {
            media_id: 1 - math.log(duration) / 8
            for media_id, duration in durations.items()
        }
        all_durations = {
            **durations,
            "no length": 0.0,
            "overwatched": 9.0,
            "unrated": 9.0,
        }
        metadata_df = make_input_df(
            spark,
            METADATA,
            [
                make_document(media_id, 1, duration=duration)
                for media_id, duration in all_durations.items()
            ],
        )

        def train_and_score(target_lake: Lake, rates: dict):
            rates = {**rates, "no length": 0.5, "overwatched": 1.5, "unrated": None}
            stats_df = make_input_df(
                spark,
                STATS,
                [
                    make_document(media_id, 1, play_count=1, engagement=rates[media_id])
                    for media_id in rates
                ],
            )
            predictions_df = engagement.train_engagement_model(
                target_lake, stats_df, metadata_df, "v1"
            )
            return collect_sorted_rows(
                predictions_df, "media_id", "held_out", "expected_engagement"
            )

        predictions = train_and_score(lake, true_rates)
        assert predictions == [
            (
                media_id,
                media_id in holdout_ids,
                pytest.approx(true_rates[media_id], abs=0.02),
            )
            for media_id in sorted(true_rates)
        ]
        assert (
            train_and_score(
                Lake.scratch(spark), {**true_rates, **dict.fromkeys(holdout_ids, 0.0)}
            )
            == predictions
        )

        unseen_df = make_input_df(
            spark,
            METADATA,
            [
                make_document("endless", 2, duration=1e9),
                make_document("instant", 2, duration=1e-3),
            ],
        )
        unseen_predictions_df = engagement.score_media(
            engagement.load_engagement_model(lake, "v1"), unseen_df
        )
        assert collect_sorted_rows(
            unseen_predictions_df, "media_id", "expected_engagement"
        ) == [("endless", 0.0), ("instant", 1.0)]

    @pytest.mark.parametrize("rate", [0.0, 0.4])
    def test_trains_on_single_row(self, spark, lake, rate):
        row = make_document("a", 1, play_count=1, engagement=rate, duration=5.0)
        predictions_df = engagement.train_engagement_model(
            lake,
            make_input_df(spark, STATS, [row]),
            make_input_df(spark, METADATA, [row]),
            "1",
        )
        assert collect_sorted_rows(
            predictions_df, "held_out", "expected_engagement"
        ) == [(False, pytest.approx(rate))]
