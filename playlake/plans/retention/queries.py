"""Retention and rewatch reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.dedupe import get_latest_snapshots, get_daily_snapshots
from playlake.plans.retention import dropoff, rewatch
from playlake.schemas import CURVE
from playlake.sources.inputs import read_input


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second retention and drop-off for each curve."""
    return dropoff.compute_retention_by_second(_read_curve_snapshots(spark, data_dir))


def steepest_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-second window with the largest viewer loss in each curve, excluding the opening seconds."""
    return dropoff.find_steepest_dropoffs(_read_curve_snapshots(spark, data_dir))


def retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each media item's retention milestones and completion rate across loads."""
    return dropoff.compute_milestone_trend(_read_curve_snapshots(spark, data_dir))


def retention_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark retention curves by length band, using each media item's latest curve."""
    return dropoff.compute_length_benchmarks(
        get_latest_snapshots(read_input(spark, data_dir, CURVE))
    )


def approx_retention_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate retention percentiles per load date and timeline decile."""
    return dropoff.compute_retention_quantiles(_read_curve_snapshots(spark, data_dir))


def retention_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decay to each curve so that media of different lengths can be compared."""
    return dropoff.fit_exponential_decay(_read_curve_snapshots(spark, data_dir))


def curve_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per curve with its point count, average engagement and rewatch value."""
    return rewatch.compute_key_metrics(_read_curve_snapshots(spark, data_dir))


def rewatch_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most rewatched seconds of each curve."""
    return rewatch.find_rewatch_hotspots(_read_curve_snapshots(spark, data_dir))


def rewatch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous segments that viewers rewatch."""
    return rewatch.find_rewatched_segments(_read_curve_snapshots(spark, data_dir))


def _read_curve_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_snapshots(read_input(spark, data_dir, CURVE))
