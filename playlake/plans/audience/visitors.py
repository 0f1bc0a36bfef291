"""The visitor dimension and the fact table of daily engagement per visitor and media."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    struct,
    upper,
    when,
)

from playlake.functions.dates import monday_of, utc_day
from playlake.functions.keys import surrogate_key
from playlake.functions.measures import fraction_or_null
from playlake.operators.dedupe import get_latest_snapshots
from playlake.operators.joins import lookup, union_all
from playlake.plans.audience.plays import (
    PLAY_ORDER,
    is_attributable,
    play_marker,
    visitor_plays,
)
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake
from playlake.sources.tables import Table

_FACT_KEY = ("visitor_id", "media_id", "view_date")
_DURATION = ("media_id", "load_date", "ingested_at_utc", "duration")


def load_visitor_dimension(lake: Lake, events: DataFrame) -> Table:
    """Rebuild `dim_visitor` from all `events`, with each visitor's activity and last known country and platform."""

    def last_non_null(column: str) -> Column:
        return F.max(when(isnotnull(column), struct(*PLAY_ORDER, column)))[column]

    visitors = (
        visitor_plays(events, "country", "device.platform")
        .groupBy("visitor_id")
        .agg(
            F.min("occurred_at").alias("first_seen_at"),
            F.max("occurred_at").alias("last_seen_at"),
            count("*").alias("play_count"),
            count_distinct("media_id").alias("media_count"),
            F.min(play_marker())["media_id"].alias("first_media_id"),
            upper(last_non_null("country")).alias("country"),
            last_non_null("platform").alias("platform"),
        )
    )
    table = lake.table("gold", "dim_visitor", [])
    table.overwrite(visitors)
    return table


def load_visitor_engagement(
    lake: Lake, events: DataFrame, metadata: DataFrame
) -> Table:
    """Incrementally load `events` into `fact_visitor_engagement` by UTC event date, however late they arrive.

    Plays are deduplicated in silver, and the affected fact partitions are recomputed from it using each media's
    latest known duration. Partitions with plays of a media whose duration changed since the last load are also
    recomputed. Events without a visitor or timestamp are quarantined.
    """
    plays = visitor_plays(events, "percent_viewed").withColumn(
        "view_date", utc_day("occurred_at")
    )
    invalid = (
        events.filter(~is_attributable())
        .distinct()
        .withColumn("received_week", monday_of(utc_day("received_at")))
    )
    duration_table = lake.table("silver", "media_durations", [])
    silver = lake.table("silver", "visitor_plays", ["view_date"])
    fact = lake.table("gold", "fact_visitor_engagement", ["view_date"])
    quarantine = lake.table("quarantine", "unattributable_events", ["received_week"])

    def load_fact() -> None:
        durations = get_latest_snapshots(
            metadata.filter(isnotnull("duration")).select(*_DURATION)
        )
        duration_updates, dates = durations, None
        if duration_table.exists():
            duration_table.recover()
            durations = materialize(
                get_latest_snapshots(union_all([duration_table.read(), durations]))
            )
            duration_updates = materialize(durations.subtract(duration_table.read()))
            changed_media = duration_updates.join(
                duration_table.read(), ["media_id", "duration"], "left_anti"
            )
            dates = silver.days_of(
                union_all(
                    [
                        plays,
                        lookup(fact.read(), changed_media, ["media_id"], "left_semi"),
                    ]
                )
            )
        silver.insert_missing(silver.clustered(plays), ["event_id"], dates)
        fact.overwrite(
            fact.clustered(
                _aggregate_daily_engagement(silver.read(dates), durations), dates
            )
        )
        # Upsert durations last so that a retry after an interrupted load detects the same changes.
        duration_table.upsert(duration_updates, ["media_id"])

    run_concurrently(
        lake.spark, load_fact, lambda: quarantine.insert_missing(invalid, ["event_id"])
    )
    return fact


def _aggregate_daily_engagement(plays: DataFrame, durations: DataFrame) -> DataFrame:
    view_fraction = fraction_or_null("percent_viewed")
    daily_metrics = plays.groupBy(*_FACT_KEY).agg(
        count("*").alias("play_count"),
        F.max(view_fraction).alias("max_share"),
        F.sum(view_fraction).alias("shares"),
    )
    return lookup(daily_metrics, durations, ["media_id"]).select(
        *_FACT_KEY,
        "play_count",
        "max_share",
        (col("shares") * col("duration")).alias("watched_seconds"),
        surrogate_key(*_FACT_KEY).alias("surrogate_key"),
    )
