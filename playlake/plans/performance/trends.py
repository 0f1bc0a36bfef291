"""Play trends over time. Windows run over one row per media item and day, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    datediff,
    get,
    isnotnull,
    lag,
    least,
    shiftright,
    sort_array,
    unix_date,
    when,
)

from playlake.functions.measures import is_true, safe_divide, sum_or_zero, sum_columns
from playlake.operators.ordering import explode_rolling_window
from playlake.plans.warehouse.entities import DAILY_MEASURES
from playlake.schemas import SNAPSHOT_KEY

DAYS_PER_WEEK = 7

# Maps each load-over-load delta column to the lifetime total it is derived from.
DELTA_COLUMNS = {
    "new_plays": "play_count",
    "new_visitors": "visitors",
    "new_hours": "hours_watched",
}


def compute_calendar_trend(daily_stats: DataFrame) -> DataFrame:
    """Compute totals per calendar day, with rolling 7-day plays and the plays from a week earlier."""
    daily_totals = daily_stats.groupBy("stat_date").agg(
        count("*").alias("media_count"), *sum_columns(*DAILY_MEASURES)
    )
    days_ago = col("days_ago")

    def get_lagged_value(name: str, lag_days: int) -> Column:
        return F.max(when(days_ago == lag_days, col(name)))

    trend = (
        explode_rolling_window(daily_totals, "stat_date", DAYS_PER_WEEK)
        .groupBy("stat_date")
        .agg(
            *(
                get_lagged_value(name, 0).alias(name)
                for name in ("media_count", *DAILY_MEASURES)
            ),
            safe_divide(
                get_lagged_value("play_count", 0), get_lagged_value("load_count", 0)
            ).alias("plays_per_load"),
            sum_or_zero(when(days_ago < DAYS_PER_WEEK, col("play_count"))).alias(
                "plays_7d"
            ),
            get_lagged_value("play_count", DAYS_PER_WEEK).alias("plays_week_before"),
        )
    )
    return trend.filter(isnotnull("media_count"))


def compute_snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    """Compute the change in lifetime totals between each media item's consecutive daily snapshots."""
    media_window = Window.partitionBy("media_id").orderBy("load_date")
    previous_date = lag("load_date").over(media_window)
    deltas = snapshots.select(
        *SNAPSHOT_KEY,
        previous_date.alias("previous_load_date"),
        datediff("load_date", previous_date).alias("days_between"),
        *(
            (col(total) - lag(total).over(media_window)).alias(delta)
            for delta, total in DELTA_COLUMNS.items()
        ),
    )
    return deltas.filter(isnotnull("previous_load_date")).withColumns(
        {
            "plays_per_day": safe_divide("new_plays", "days_between"),
            "went_backwards": is_true(least("new_plays", "new_visitors") < 0),
        }
    )


def detect_play_spikes(
    daily_stats: DataFrame,
    lookback_days: int = 14,
    min_history_days: int = 7,
    min_plays: int = 20,
    factor: float = 3,
) -> DataFrame:
    """Find days when a media item's plays exceed `factor` times its median over the prior `lookback_days` calendar days."""
    lookback_window = (
        Window.partitionBy("media_id")
        .orderBy(unix_date("stat_date"))
        .rangeBetween(-lookback_days, -1)
    )
    history_days = array_size("history")
    middle_values = [
        get(sort_array("history"), shiftright(size, 1)).cast("double")
        for size in (history_days - 1, history_days)
    ]
    return (
        daily_stats.filter(isnotnull("play_count"))
        .withColumn("history", collect_list("play_count").over(lookback_window))
        .filter((history_days >= min_history_days) & (col("play_count") >= min_plays))
        .withColumns(
            {
                "history_days": history_days,
                "usual_plays": (middle_values[0] + middle_values[1]) / 2,
            }
        )
        .filter(col("play_count") > factor * col("usual_plays"))
        .select("media_id", "stat_date", "play_count", "history_days", "usual_plays")
    )
