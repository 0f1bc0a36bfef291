"""Daily play counts and engagement per media, updated incrementally from the play event stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, unix_micros
from pyspark.sql.streaming import StreamingQuery

from playlake.functions.dates import MICROS_PER_HOUR, monday_of, utc_day
from playlake.functions.measures import is_true, fraction_or_null
from playlake.session import run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.tables import Table
from playlake.streaming.runner import start_stream

# Events that reach the host with a longer delay are excluded from the daily totals.
MAX_DELAY_HOURS = 48

_DAY_KEY = ("media_id", "view_date")
_EVENT_COLUMNS = (
    "event_id",
    "media_id",
    "visitor_id",
    "occurred_at",
    "received_at",
    "percent_viewed",
)


def daily_totals_table(lake: Lake) -> Table:
    """Return the table of plays, completed plays and average fraction watched per media and UTC day."""
    return lake.table("gold", "live_daily_engagement", ["view_date"])


def dropped_events_table(lake: Lake) -> Table:
    """Return the quarantine table for events that are late or missing a timestamp, partitioned by week received."""
    return lake.table("quarantine", "late_events", ["received_week"])


def start_daily_engagement(
    lake: Lake, events_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates plays and aggregates them by event date, quarantining late events.

    Lateness depends only on an event's own `occurred_at` and `received_at`, so events may arrive in any order. The
    stream is stateless and needs no watermark: each batch inserts unseen event IDs into a narrow table of counted
    plays, and the affected days are recomputed from that table.
    """
    plays_table = lake.table("silver", "counted_plays", ["view_date"])
    totals_table = daily_totals_table(lake)

    def update_daily_totals(plays_df: DataFrame) -> None:
        days = plays_table.days_of(plays_df)
        plays_table.insert_missing(
            plays_table.clustered(plays_df.distinct(), days), ["event_id"], days
        )
        totals_table.overwrite(
            totals_table.clustered(
                _aggregate_daily_totals(plays_table.read(days)), days
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        dropped_df = (
            batch_df.filter(~_is_on_time())
            .distinct()
            .withColumn("received_week", monday_of(utc_day("received_at")))
        )
        run_concurrently(
            lake.spark,
            lambda: update_daily_totals(_select_on_time_plays(batch_df)),
            lambda: dropped_events_table(lake).insert_missing(dropped_df, ["event_id"]),
        )

    totals_table.declare(
        _aggregate_daily_totals(_select_on_time_plays(events_df)).schema
    )
    return start_stream(
        lake,
        "daily_engagement",
        events_df.select(*_EVENT_COLUMNS),
        process_batch,
        every,
    )


def _is_on_time() -> Column:
    return is_true(
        unix_micros("received_at") - unix_micros("occurred_at")
        <= MAX_DELAY_HOURS * MICROS_PER_HOUR
    )


def _select_on_time_plays(events_df: DataFrame) -> DataFrame:
    view_date = utc_day("occurred_at")
    share = fraction_or_null("percent_viewed")
    return events_df.filter(_is_on_time()).select(
        "event_id", "media_id", view_date.alias("view_date"), share.alias("share")
    )


def _aggregate_daily_totals(plays_df: DataFrame) -> DataFrame:
    return plays_df.groupBy(*_DAY_KEY).agg(
        count("*").alias("play_count"),
        count_if(col("share") == 1).alias("completed_plays"),
        avg("share").alias("avg_share"),
    )
