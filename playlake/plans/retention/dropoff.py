"""Viewer retention metrics from the `engagement_data` array of curve snapshots (views per second, indexed from 0).

Every function expects one row per curve. Array size is bounded by the media duration, so adjacent seconds are
compared within the array to avoid shuffling per-second rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_prepend,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    ln,
    nullif,
    percentile_approx,
    posexplode,
    regr_intercept,
    regr_slope,
    transform,
    when,
    zip_with,
)

from playlake.functions.measures import safe_divide
from playlake.schemas import SNAPSHOT_KEY

MILESTONES = {
    "retention_25": 25,
    "retention_50": 50,
    "retention_75": 75,
    "completion": 100,
}

# Inclusive lower bound of each length band, in seconds.
LENGTH_BANDS = {"short": 0, "medium": 60, "long": 300, "extended": 1200}

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_VIEWS_COLUMN = "engagement_data"


def initial_views() -> Column:
    """Return the views at second 0, the baseline for retention."""
    return get(_VIEWS_COLUMN, 0)


def views_at(percent: Column | int) -> Column:
    """Return the views at `percent` of the timeline, rounding the position down to a whole second."""
    second = floor((array_size(_VIEWS_COLUMN).cast("bigint") - 1) * percent / 100)
    return get(_VIEWS_COLUMN, second.cast("int"))


def filter_watched_curves(curves: DataFrame) -> DataFrame:
    """Keep curves with a positive view count at second 0."""
    return curves.filter(initial_views() > 0)


def compute_retention_by_second(curves: DataFrame) -> DataFrame:
    """Compute each second's retention relative to the initial views, and its `drop_off` from the previous second."""
    previous_views = F.slice(
        array_prepend(_VIEWS_COLUMN, lit(None).cast("double")),
        1,
        array_size(_VIEWS_COLUMN),
    )
    view_pairs = arrays_zip(
        col(_VIEWS_COLUMN).alias("now"), previous_views.alias("before")
    )
    points = curves.select(
        *SNAPSHOT_KEY, initial_views().alias("opening"), view_pairs.alias("steps")
    ).select(
        *SNAPSHOT_KEY, "opening", posexplode("steps").alias("second_index", "step")
    )
    return points.select(
        *SNAPSHOT_KEY,
        "second_index",
        col("step.now").alias("engagement_value"),
        safe_divide("step.now", "opening").alias("retention"),
        (col("step.before") - col("step.now")).alias("drop_off"),
    )


def find_steepest_dropoffs(
    curves: DataFrame, window_seconds: int = 5, skip_seconds: int = 10
) -> DataFrame:
    """Find each curve's largest viewer loss over `window_seconds`, ignoring the first `skip_seconds`."""
    window_count = greatest(
        array_size(_VIEWS_COLUMN) - skip_seconds - window_seconds, lit(0)
    )
    start_views = F.slice(_VIEWS_COLUMN, skip_seconds + 1, window_count)
    end_views = F.slice(_VIEWS_COLUMN, skip_seconds + window_seconds + 1, window_count)
    max_loss = array_max("losses")
    start_second = (
        array_position("losses", col("viewers_lost")) + skip_seconds - 1
    ).cast("int")
    return (
        curves.withColumn(
            "losses", zip_with(start_views, end_views, lambda start, end: start - end)
        )
        .withColumn(
            "viewers_lost", explode(F.filter(array(max_loss), lambda loss: loss > 0))
        )
        .withColumn("start_second", start_second)
        .select(
            *SNAPSHOT_KEY,
            "start_second",
            get(_VIEWS_COLUMN, "start_second").alias("viewers_before"),
            "viewers_lost",
        )
        .withColumn("lost_share", safe_divide("viewers_lost", "viewers_before"))
    )


def compute_milestone_trend(curves: DataFrame) -> DataFrame:
    """Compute retention at each timeline quartile, the half-life, and the completion rate from the previous load."""
    half_life_position = array_position(
        transform(_VIEWS_COLUMN, lambda views: views < initial_views() / 2), True
    )
    milestones = filter_watched_curves(curves).select(
        *SNAPSHOT_KEY,
        *(
            (views_at(percent) / initial_views()).alias(name)
            for name, percent in MILESTONES.items()
        ),
        (nullif(half_life_position, lit(0)) - 1).cast("int").alias("half_life_second"),
    )
    media_window = Window.partitionBy("media_id").orderBy("load_date")
    lag_exprs = {
        f"previous_{name}": lag(name).over(media_window)
        for name in ("load_date", "completion")
    }
    return milestones.withColumns(lag_exprs)


def compute_length_benchmarks(
    curves: DataFrame, percents: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Compute unweighted and audience-weighted mean retention per length band on a normalized timeline."""
    length = array_size(_VIEWS_COLUMN)
    band = coalesce(
        *(
            when(length >= min_length, name)
            for name, min_length in reversed(LENGTH_BANDS.items())
        )
    )
    points = (
        filter_watched_curves(curves)
        .withColumn("percent", explode(lit(list(percents))))
        .withColumns(
            {
                "length_band": band,
                "opening": initial_views(),
                "point": views_at(col("percent")),
            }
        )
        .filter(isnotnull("point"))
    )
    return points.groupBy("length_band", "percent").agg(
        count("*").alias("media_count"),
        avg(col("point") / col("opening")).alias("avg_retention"),
        (F.sum("point") / F.sum("opening")).alias("weighted_retention"),
    )


def compute_retention_quantiles(curves: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate retention quantiles per load date and timeline decile, with rank error at most `1 / accuracy`.

    Each task partially aggregates its per-second rows into small quantile sketches, and only those are shuffled.
    """
    watched_curves = filter_watched_curves(curves).withColumns(
        {"opening": initial_views(), "length": array_size(_VIEWS_COLUMN)}
    )
    points = watched_curves.select(
        "load_date",
        "opening",
        "length",
        posexplode(_VIEWS_COLUMN).alias("second", "views"),
    )
    decile = floor(col("second").cast("bigint") * 10 / col("length")).cast("int")
    quantiles = percentile_approx(
        col("views") / col("opening"), list(QUANTILES.values()), accuracy
    )
    return (
        points.filter(isnotnull("views"))
        .groupBy("load_date", decile.alias("tenth"))
        .agg(
            count("*").alias("point_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def fit_exponential_decay(curves: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit `views = start_viewers * keep_rate ** second` to each curve's positive points by log-linear least squares."""
    points = curves.select(
        *SNAPSHOT_KEY, posexplode(_VIEWS_COLUMN).alias("second", "views")
    ).filter(col("views") > 0)
    log_views = ln("views")
    fits = points.groupBy(*SNAPSHOT_KEY).agg(
        count("*").cast("int").alias("point_count"),
        exp(regr_intercept(log_views, "second")).alias("start_viewers"),
        exp(regr_slope(log_views, "second")).alias("keep_rate"),
    )
    return fits.filter(col("point_count") >= min_points)
