"""Forecast daily plays as library-wide weekly seasonality multiplied by a per-media level and trend.

The model is fitted using only grouped aggregations, so it needs no iteration or per-media Python code. Each media's
history has one row per day, so group size is bounded by the date range.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from playlake.functions.measures import safe_divide
from playlake.session import materialize

HORIZON_DAYS = 7
MIN_TRAINING_DAYS = 14

# Observation weights decay exponentially, halving every two weeks.
HALF_LIFE_DAYS = 14

# Ridge penalty on the trend, in weighted squared days. With two weeks of history, the slope shrinks by about half.
TREND_PENALTY = 150

# Spikes and outages are clipped to a band around the median: this fraction of it plus this many Poisson std devs.
CLIP_SHARE, CLIP_DEVIATIONS = 0.3, 3


def compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return each weekday's seasonal factor relative to an average day, Monday first; 1 for weekdays without data.

    Each media's plays are normalized by its own mean, so a spike in one high-traffic media cannot skew the factors.
    """
    mean_plays = avg("play_count").over(Window.partitionBy("media_id"))
    daily_stats = history.withColumn("usual", mean_plays).filter(col("usual") > 0)
    weight = sqrt("usual")
    ratio = least(col("play_count") / col("usual"), lit(3))
    # Sum as decimals so that the factors are deterministic regardless of task order.
    weighted_sum, total_weight = (
        F.sum(term.cast("decimal(28,9)")).cast("double")
        for term in (ratio * weight, weight)
    )
    factors = dict(
        daily_stats.groupBy(F.weekday("stat_date"))
        .agg(safe_divide(weighted_sum, total_weight))
        .collect()
    )
    return [max(factors.get(weekday, 1.0), 0.01) for weekday in range(7)]


def fit_trends(history: DataFrame, factors: list[float], origin: date) -> DataFrame:
    """Fit each media's deseasonalized `level` at `origin` and daily `slope`.

    Days that were incomplete when last reported undercount plays, so they get near-zero weight.
    """
    deseasonalized = col("play_count") / _weekday_factor(factors)
    median = F.median("plain").over(Window.partitionBy("media_id"))
    margin = CLIP_SHARE * F.abs("median") + CLIP_DEVIATIONS * sqrt(F.abs("median") + 1)
    day_offset = datediff("stat_date", lit(origin))
    is_complete_day = col("stat_date") < col("load_date").cast("date")
    points = (
        history.withColumn("plain", deseasonalized)
        .withColumn("median", median)
        .withColumns(
            {
                "x": day_offset.cast("double"),
                "y": greatest(
                    least("plain", col("median") + margin), col("median") - margin
                ),
                "w": F.pow(2, day_offset / HALF_LIFE_DAYS)
                * when(is_complete_day, 1).otherwise(0.01),
            }
        )
    )
    x = col("x")
    y = col("y")
    total_weight = F.sum("w")

    def wmean(term: Column) -> Column:
        return coalesce(try_divide(F.sum(col("w") * term), total_weight), avg(term))

    slope = (
        total_weight
        * (wmean(x * y) - wmean(x) * wmean(y))
        / (total_weight * (wmean(x * x) - wmean(x) ** 2) + TREND_PENALTY)
    )
    return points.groupBy("media_id").agg(
        count("*").alias("training_days"),
        avg("play_count").alias("baseline_plays"),
        (wmean(y) - slope * wmean(x)).alias("level"),
        slope.alias("slope"),
    )


def forecast_week(daily_stats: DataFrame, origin: date) -> DataFrame:
    """Return `predicted_plays` for the week starting at `origin`, for each media with enough training days.

    Only data before `origin` is used. `baseline_plays` is the media's unweighted mean, included for comparison.
    """
    history = daily_stats.filter(col("stat_date") < origin)
    factors = compute_weekday_factors(history)
    trends = fit_trends(history, factors, origin).filter(
        col("training_days") >= MIN_TRAINING_DAYS
    )
    return _extrapolate_trends(trends, factors, origin)


def forecast_coming_week(
    daily_stats: DataFrame, as_of_date: date | None = None
) -> DataFrame:
    """Forecast each media's plays for `as_of_date` (by default the latest load date) and the following six days.

    Media with too little history for a trend fall back to their mean times the weekday factor. For media without any
    complete day, the play count on `as_of_date` is used as the mean, or zero if it is missing.
    """
    daily_stats = materialize(
        daily_stats.select("media_id", "stat_date", "load_date", "play_count")
    )
    origin = (
        as_of_date
        or daily_stats.agg(F.max("load_date").cast("date")).first()[0]
        or date.today()
    )
    history = daily_stats.filter((col("stat_date") < origin) & isnotnull("play_count"))
    factors = compute_weekday_factors(history)
    origin_plays = when(col("stat_date") == origin, col("play_count"))
    partial_day_counts = daily_stats.groupBy("media_id").agg(
        F.max(origin_plays).alias("so_far")
    )
    trends = partial_day_counts.join(
        fit_trends(history, factors, origin), "media_id", "left"
    )
    baseline = coalesce("baseline_plays", "so_far", lit(0.0))
    return _extrapolate_trends(
        trends.withColumn("baseline_plays", baseline), factors, origin
    )


def backtest(daily_stats: DataFrame) -> DataFrame:
    """Forecast the last complete week from the preceding history and return the predictions with `actual_plays`."""
    observed, latest_date = _get_observed_days(daily_stats)
    actuals = observed.select(
        "media_id", "stat_date", col("play_count").alias("actual_plays")
    )
    origin = latest_date - timedelta(HORIZON_DAYS)
    return actuals.filter(col("stat_date") >= origin).join(
        forecast_week(observed, origin), ["media_id", "stat_date"]
    )


def compute_backtest_errors(results: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the model and the baseline, and the relative improvement."""
    model_error, baseline_error = (
        F.sum(F.abs(col("actual_plays") - col(name)))
        for name in ("predicted_plays", "baseline_plays")
    )
    return results.agg(
        count("*").alias("test_rows"),
        model_error.alias("model_error"),
        baseline_error.alias("baseline_error"),
        (1 - safe_divide(model_error, baseline_error)).alias("improvement"),
    )


def _extrapolate_trends(
    trends: DataFrame, factors: list[float], origin: date
) -> DataFrame:
    horizon = trends.withColumn("ahead", explode(lit(list(range(HORIZON_DAYS)))))
    trend = when(
        col("training_days") >= MIN_TRAINING_DAYS,
        col("level") + col("slope") * col("ahead"),
    )
    predicted = greatest(
        trend.otherwise(col("baseline_plays")) * _weekday_factor(factors), lit(0.0)
    )
    return horizon.withColumn("stat_date", date_add(lit(origin), "ahead")).select(
        "media_id", "stat_date", "baseline_plays", predicted.alias("predicted_plays")
    )


def _weekday_factor(factors: list[float]) -> Column:
    return get(lit(factors), F.weekday("stat_date"))


def _get_observed_days(daily_stats: DataFrame) -> tuple[DataFrame, date]:
    """Return the rows with a non-null play count and their latest `stat_date`."""
    observed = materialize(
        daily_stats.select("media_id", "stat_date", "load_date", "play_count").dropna(
            subset="play_count"
        )
    )
    return observed, observed.agg(F.max("stat_date")).first()[0] or date.today()
