"""Model jobs over a directory of input tables. Jobs that write use a scratch lake in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.dedupe import get_latest_snapshots
from playlake.plans.models import engagement, forecast, grouping
from playlake.plans.warehouse.entities import (
    get_latest_daily_records,
    get_latest_inventory_records,
)
from playlake.schemas import CURVE, DAILY, EVENTS, INVENTORY, METADATA, STATS
from playlake.session import materialize
from playlake.sources.inputs import read_input, read_inputs
from playlake.sources.lake import Lake


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign media to four clusters by the shape of their latest retention curve."""
    return grouping.cluster_curves_by_shape(
        get_latest_snapshots(read_input(spark, data_dir, CURVE))
    )


def duplicate_media_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each media in the inventory to its duplicate group of re-uploads and copies."""
    return grouping.find_duplicate_groups(
        get_latest_inventory_records(read_input(spark, data_dir, INVENTORY))
    )


def forecast_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last complete week and write the error metrics to `audit/forecast_errors`."""
    results = materialize(
        forecast.backtest(get_latest_daily_records(read_input(spark, data_dir, DAILY)))
    )
    Lake.scratch(spark).table("audit", "forecast_errors", []).overwrite(
        forecast.compute_backtest_errors(results)
    )
    return results


def forecast_coming_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each media's plays for the latest load date and the following six days."""
    return forecast.forecast_coming_week(
        get_latest_daily_records(read_input(spark, data_dir, DAILY))
    )


def predict_media_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an engagement model, and return each media's actual and predicted engagement."""
    inputs = read_inputs(spark, data_dir, STATS, METADATA)
    scored = engagement.train_engagement_model(
        Lake.scratch(spark), *inputs, version="1"
    )
    return scored.select(
        "media_id", "duration", "engagement", "held_out", "expected_engagement"
    )
