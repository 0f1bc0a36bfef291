"""Audience jobs over a directory of input tables. Jobs that write use a scratch lake in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.plans.audience import breakdowns, journeys, reach, visitors
from playlake.schemas import EVENTS, METADATA
from playlake.sources.inputs import read_input, read_inputs
from playlake.sources.lake import Lake


def load_dim_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor dimension from play events and return its rows."""
    return visitors.load_visitor_dimension(
        Lake.scratch(spark), read_input(spark, data_dir, EVENTS)
    ).read()


def load_fact_visitor_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of daily engagement per visitor and media, and return its rows."""
    return visitors.load_visitor_engagement(
        Lake.scratch(spark), *read_inputs(spark, data_dir, EVENTS, METADATA)
    ).read()


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each visitor's plays into sessions."""
    return journeys.sessionize(read_input(spark, data_dir, EVENTS))


def visitor_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rates for weekly cohorts of new visitors."""
    return journeys.compute_cohort_retention(read_input(spark, data_dir, EVENTS))


def next_media_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each media, return the three media that visitors most often play next."""
    return journeys.rank_next_media(read_input(spark, data_dir, EVENTS))


def embed_site_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play, visitor and completion metrics by media and embedding site."""
    return breakdowns.plays_by_site(read_input(spark, data_dir, EVENTS))


def audience_by_country_and_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play, visitor and completion metrics by country and device type."""
    return breakdowns.plays_by_country_and_device(read_input(spark, data_dir, EVENTS))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per media and across the whole library."""
    return reach.estimate_unique_visitors(read_input(spark, data_dir, EVENTS))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch per country and day, and return the estimated daily and seven-day unique visitors."""
    sketches = reach.upsert_daily_sketches(
        Lake.scratch(spark), read_input(spark, data_dir, EVENTS)
    )
    return reach.estimate_rolling_reach(sketches.read())
