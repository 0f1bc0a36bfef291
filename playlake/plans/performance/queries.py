"""Performance reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.dedupe import get_daily_snapshots
from playlake.plans.performance import library, media, trends
from playlake.plans.serving.marts import build_main_mart
from playlake.plans.warehouse.entities import (
    get_latest_daily_records,
    build_silver_view,
)
from playlake.schemas import AGGREGATED, DAILY, INVENTORY, METADATA, STATS
from playlake.sources.inputs import read_input, read_inputs


def average_watch_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total watch time and seconds watched per play, by media type and load date."""
    return media.aggregate_watch_duration(
        build_main_mart(*read_inputs(spark, data_dir, STATS, METADATA))
    )


def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played media by current lifetime totals."""
    return media.get_most_played_media(*read_inputs(spark, data_dir, STATS, METADATA))


def media_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each media item with the whole library and with its media type."""
    return media.compare_media(*read_inputs(spark, data_dir, STATS, METADATA))


def audience_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion funnel from page load to visitor to play, per media item and load date."""
    return media.build_interaction_funnel(
        build_silver_view(AGGREGATED, read_input(spark, data_dir, AGGREGATED))
    )


def main_mart_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to its last known metadata, filling gaps left by failed metadata fetches."""
    return media.with_last_known_description(
        *read_inputs(spark, data_dir, STATS, METADATA)
    )


def daily_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily loads, plays and hours, with rolling 7-day plays and the plays from a week earlier."""
    return trends.compute_calendar_trend(
        get_latest_daily_records(read_input(spark, data_dir, DAILY))
    )


def snapshot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deltas between consecutive loads, flagging totals that decreased."""
    return trends.compute_snapshot_deltas(
        get_daily_snapshots(read_input(spark, data_dir, STATS))
    )


def play_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a media item's plays spiked above its baseline."""
    return trends.detect_play_spikes(
        get_latest_daily_records(read_input(spark, data_dir, DAILY))
    )


def top_videos_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media with the three highest play counts in each folder, including ties."""
    return library.get_top_media_per_folder(
        *read_inputs(spark, data_dir, INVENTORY, STATS)
    )


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return library size, tracking coverage and plays per folder, per account and overall."""
    return library.build_library_rollup(*read_inputs(spark, data_dir, INVENTORY, STATS))


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media added, removed or edited in each library between consecutive loads."""
    return library.detect_library_changes(read_input(spark, data_dir, INVENTORY))
