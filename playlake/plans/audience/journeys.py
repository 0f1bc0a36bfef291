"""Play sequence analysis. Kiosks and bots can cause heavy skew, so no window spans all of a visitor's events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    unix_micros,
    when,
)

from playlake.functions.dates import MICROS_PER_MINUTE, monday_of, time_bucket, utc_day
from playlake.operators.dedupe import top_n_per_key
from playlake.operators.joins import lookup
from playlake.operators.ordering import with_previous_row
from playlake.plans.audience.plays import (
    PLAY_ORDER,
    is_attributable,
    play_marker,
    visitor_plays,
)
from playlake.session import materialize

# An inactivity gap longer than this ends a session.
SESSION_GAP_MINUTES = 30


def sessionize(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Return one row per session: a visitor's consecutive plays with no gap longer than `gap_minutes`.

    Events are grouped into time buckets as wide as the gap. A bucket cannot span two sessions, so only each bucket's
    first and last timestamps are compared, and the time range bounds the number of buckets per visitor.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    bucket_key = ["visitor_id", "slot"]
    bucket = time_bucket("occurred_at", gap_micros).alias("slot")
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    is_same_session = (
        _micros_between(lag("closes").over(visitor_window), col("opens")) <= gap_micros
    )
    bucket_sessions = (
        events.filter(is_attributable())
        .groupBy("visitor_id", bucket)
        .agg(F.min("occurred_at").alias("opens"), F.max("occurred_at").alias("closes"))
        .withColumn("begins", when(is_same_session, 0).otherwise(1))
        .select(
            *bucket_key,
            F.sum("begins").over(visitor_window).cast("int").alias("session_number")
        )
    )
    first_play = F.min(play_marker())
    last_play = F.max(play_marker())
    return (
        lookup(visitor_plays(events, bucket), bucket_sessions, bucket_key)
        .groupBy("visitor_id", "session_number")
        .agg(
            first_play["occurred_at"].alias("started_at"),
            last_play["occurred_at"].alias("ended_at"),
            count("*").alias("play_count"),
            count_distinct("media_id").alias("media_count"),
            first_play["media_id"].alias("entry_media_id"),
            last_play["media_id"].alias("exit_media_id"),
        )
    )


def rank_next_media(
    events: DataFrame, n: int = 3, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """For each media, rank the `n` other media most often played immediately after it in the same session."""
    play_pairs = with_previous_row(visitor_plays(events), ["visitor_id", *PLAY_ORDER])
    transitions = play_pairs.filter(
        (col("previous.visitor_id") == col("visitor_id"))
        & (col("previous.media_id") != col("media_id"))
        & (
            _micros_between(col("previous.occurred_at"), col("occurred_at"))
            <= gap_minutes * MICROS_PER_MINUTE
        )
    ).select("visitor_id", "previous.media_id", col("media_id").alias("next_media_id"))
    pair_counts = materialize(
        transitions.groupBy("media_id", "next_media_id").agg(
            count("*").alias("move_count"),
            count_distinct("visitor_id").alias("visitor_count"),
        )
    )
    outgoing_totals = pair_counts.groupBy("media_id").agg(
        F.sum("move_count").alias("departures")
    )
    top_transitions = top_n_per_key(
        pair_counts, ["media_id"], [desc("move_count"), "next_media_id"], n, "next_rank"
    )
    share = col("move_count") / col("departures")
    return top_transitions.join(outgoing_totals, "media_id").select(
        "media_id",
        "next_rank",
        "next_media_id",
        "move_count",
        "visitor_count",
        share.alias("move_share"),
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each visitor's first play. Weeks start on Monday, in UTC."""
    active_weeks = (
        events.filter(is_attributable())
        .select("visitor_id", monday_of(utc_day("occurred_at")).alias("week"))
        .distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("visitor_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_visitors"))
        .withColumn(
            "cohort_size",
            F.max("active_visitors").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("return_rate", col("active_visitors") / col("cohort_size"))
    )


def _micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)
