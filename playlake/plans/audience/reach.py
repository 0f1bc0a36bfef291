"""Unique visitor estimates using HyperLogLog (HLL) sketches.

Sketches are bounded in size, insensitive to duplicates and mergeable, so events are read once and only
sketches are shuffled or stored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    upper,
    when,
)

from playlake.functions.dates import utc_day
from playlake.operators.joins import union_all
from playlake.operators.ordering import explode_rolling_window
from playlake.plans.audience.plays import is_attributable
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%. Low cardinalities are almost exact.
HLL_LG_CONFIG_K = 14


def estimate_unique_visitors(events: DataFrame) -> DataFrame:
    """Estimate unique visitors per media (scope `media`) and overall (scope `all`) from the same sketches."""
    sketches = (
        events.filter(isnotnull("visitor_id"))
        .groupBy("media_id")
        .agg(_build_visitor_sketch())
    )
    per_media = sketches.select(
        lit("media").alias("scope"),
        "media_id",
        hll_sketch_estimate("sketch").alias("unique_visitors"),
    )
    overall = sketches.agg(
        lit("all").alias("scope"),
        _estimate_cardinality(col("sketch")).alias("unique_visitors"),
    )
    return union_all([per_media, overall])


def upsert_daily_sketches(lake: Lake, events: DataFrame) -> Table:
    """Idempotently merge `events` into one stored sketch per upper-cased country and UTC date."""
    key_cols = {"country": upper("country"), "view_date": utc_day("occurred_at")}
    sketches = (
        events.filter(is_attributable())
        .withColumns(key_cols)
        .groupBy(*key_cols)
        .agg(_build_visitor_sketch())
    )

    def merge_sketches(existing: DataFrame) -> DataFrame:
        return (
            union_all([existing, sketches])
            .groupBy(*key_cols)
            .agg(hll_union_agg("sketch").alias("sketch"))
        )

    table = lake.table("gold", "daily_reach_sketches", ["view_date"])
    table.merge(sketches, sketches.select(*key_cols), merge_sketches)
    return table


def estimate_rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate unique visitors per country for each date with a sketch, and for the `days` days ending on it."""
    is_current_day = col("days_ago") == 0
    rolling_reach = (
        explode_rolling_window(sketches, "view_date", days - 1)
        .groupBy("country", "view_date")
        .agg(
            bool_or(is_current_day).alias("active"),
            _estimate_cardinality(when(is_current_day, col("sketch"))).alias(
                "visitors_1d"
            ),
            _estimate_cardinality(col("sketch")).alias(f"visitors_{days}d"),
        )
    )
    return rolling_reach.filter("active").drop("active")


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate unique visitors per country from `start_date` to `end_date`, inclusive."""
    in_range = sketches.filter(col("view_date").between(start_date, end_date))
    return in_range.groupBy("country").agg(
        _estimate_cardinality(col("sketch")).alias("unique_visitors")
    )


def _build_visitor_sketch() -> Column:
    return hll_sketch_agg("visitor_id", HLL_LG_CONFIG_K).alias("sketch")


def _estimate_cardinality(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))
