"""Rewatch analytics over curve snapshots with one row per media and load date.

All windows and aggregations are scoped to a single curve, so they reuse the snapshots' existing partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
)

from playlake.functions.measures import safe_divide, sum_or_zero
from playlake.operators.dedupe import top_n_per_key
from playlake.plans.warehouse.entities import explode_curve_seconds
from playlake.schemas import SNAPSHOT_KEY


def compute_key_metrics(curves: DataFrame) -> DataFrame:
    """Compute the point count, mean and peak views, and rewatch total and share for each non-empty curve."""
    rewatch_total = sum_or_zero("rewatch_value")
    return (
        explode_curve_seconds(curves)
        .groupBy(*SNAPSHOT_KEY, "engagement")
        .agg(
            count("*").cast("int").alias("curve_points"),
            avg("engagement_value").alias("avg_engagement_value"),
            F.max("engagement_value").alias("peak_engagement_value"),
            rewatch_total.alias("rewatch_total"),
            safe_divide(rewatch_total, F.sum("engagement_value")).alias(
                "rewatch_share"
            ),
        )
    )


def find_rewatch_hotspots(curves: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most rewatched seconds of each curve, breaking ties by the earlier second.

    The rewatch threshold is taken from the sorted array, so only candidate rows need to be ranked.
    """
    sorted_rewatches = sort_array(
        F.slice("rewatch_data", 1, array_size("engagement_data")), asc=False
    )
    seconds = explode_curve_seconds(
        curves.withColumn("bar", coalesce(get(sorted_rewatches, top_n - 1), lit(0)))
    )
    rewatches = col("rewatch_value")
    candidates = seconds.filter((rewatches > 0) & (rewatches >= col("bar")))
    ranked = top_n_per_key(
        candidates,
        SNAPSHOT_KEY,
        [rewatches.desc(), "second_index"],
        top_n,
        "hotspot_rank",
    )
    share = safe_divide(rewatches, "engagement_value").alias("rewatch_share")
    return ranked.select(
        *SNAPSHOT_KEY,
        "hotspot_rank",
        "second_index",
        "rewatch_value",
        "engagement_value",
        share
    )


def find_rewatched_segments(
    curves: DataFrame, max_views_per_rewatch: int = 10, min_seconds: int = 3
) -> DataFrame:
    """Find segments of at least `min_seconds` consecutive seconds with a rewatch share >= 1 / `max_views_per_rewatch`."""
    views = col("engagement_value")
    rewatches = col("rewatch_value")
    second = col("second_index")
    rewatched_seconds = explode_curve_seconds(curves).filter(
        (views > 0) & (rewatches * max_views_per_rewatch >= views)
    )
    # Gaps and islands: the second index minus its row number is constant across consecutive seconds.
    segment_id = second - row_number().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(second)
    )
    segments = (
        rewatched_seconds.withColumn("run", segment_id)
        .groupBy(*SNAPSHOT_KEY, "run")
        .agg(
            F.min(second).alias("start_second"),
            F.max(second).alias("end_second"),
            F.sum(rewatches).alias("rewatch_total"),
            (F.sum(rewatches) / F.sum(views)).alias("rewatch_share"),
            max_by(second, struct(rewatches, -second)).alias("peak_second"),
        )
    )
    return segments.filter(
        col("end_second") - col("start_second") + 1 >= min_seconds
    ).drop("run")
