"""Media rankings and comparisons. Statistics are lifetime totals, so they are never summed across load dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    datediff,
    desc,
    isnotnull,
    lit,
    try_divide,
)

from playlake.functions.measures import SECONDS_PER_HOUR, safe_divide, sum_columns
from playlake.operators.dedupe import get_latest_snapshots, get_daily_snapshots
from playlake.operators.joins import join_as_of, lookup
from playlake.operators.ordering import top_n_rows, with_global_row_number
from playlake.plans.warehouse.entities import build_gold_rows, build_gold_view
from playlake.schemas import METADATA, SNAPSHOT_KEY
from playlake.session import materialize


def get_latest_descriptions(metadata: DataFrame, *columns: str) -> DataFrame:
    """Return the given dimension columns from the latest metadata for each media item."""
    return build_gold_rows(METADATA, get_latest_snapshots(metadata)).select(
        "media_id", *columns
    )


def aggregate_watch_duration(main_mart: DataFrame) -> DataFrame:
    """Aggregate the main mart into total watch time and seconds per play, by load date and media type."""
    valid_rows = main_mart.dropna(subset=["play_count", "hours_watched"])
    totals = valid_rows.groupBy("load_date", "media_type").agg(
        count("*").alias("media_count"), *sum_columns("play_count", "hours_watched")
    )
    return totals.withColumn(
        "avg_watch_seconds",
        safe_divide(col("hours_watched") * SECONDS_PER_HOUR, "play_count"),
    )


def get_most_played_media(
    stats: DataFrame, metadata: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` media by latest play count, breaking ties by ascending media ID.

    Only the selected IDs are broadcast, so all other metadata is filtered out before any shuffle.
    """
    latest_stats = get_latest_snapshots(stats).filter(isnotnull("play_count"))
    top_media = materialize(
        top_n_rows(
            latest_stats, [desc("play_count"), col("media_id")], limit, "play_rank"
        )
    )
    top_metadata = metadata.join(
        broadcast(top_media.select("media_id")), "media_id", "left_semi"
    )
    return top_media.join(
        get_latest_descriptions(top_metadata, "media_title"), "media_id", "left"
    ).select(
        "play_rank",
        "media_id",
        "media_title",
        "play_count",
        "visitors",
        "hours_watched",
        "engagement",
    )


def compare_media(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute each media item's share of plays, its type's visitor-weighted play rate, and its engagement percentile.

    The percentile uses a distributed global row number ordered by engagement. Ties take the highest row number.
    """
    descriptions = get_latest_descriptions(metadata, "media_title", "media_type")
    ranked_media = with_global_row_number(
        get_latest_snapshots(stats).join(descriptions, "media_id", "left"),
        [asc_nulls_last("engagement"), "media_id"],
        "place",
        start=1,
    )
    total_plays, engagement_count = ranked_media.agg(
        F.sum("play_count"), count("engagement")
    ).first()
    type_rates = (
        ranked_media.filter(isnotnull("play_rate") & (col("visitors") > 0))
        .groupBy("media_type")
        .agg(
            (F.sum(col("play_rate") * col("visitors")) / F.sum("visitors")).alias(
                "type_play_rate"
            )
        )
    )
    percentiles = (
        ranked_media.filter(isnotnull("engagement"))
        .groupBy("engagement")
        .agg((F.max("place") / engagement_count).alias("engagement_percentile"))
    )
    return lookup(
        lookup(ranked_media, type_rates, ["media_type"]), percentiles, ["engagement"]
    ).select(
        *descriptions.columns,
        "play_count",
        "visitors",
        "hours_watched",
        "play_rate",
        try_divide("play_count", lit(total_plays or 0)).alias("play_share"),
        "type_play_rate",
        "engagement_percentile",
    )


def build_interaction_funnel(aggregated_stats: DataFrame) -> DataFrame:
    """Build the conversion funnel from page load to visitor to play, using the silver aggregated statistics."""
    return aggregated_stats.select(
        *SNAPSHOT_KEY,
        "page_loads",
        "visitors",
        "plays",
        safe_divide("visitors", "page_loads").alias("visitors_per_load"),
        safe_divide("plays", "visitors").alias("plays_per_visitor"),
        (col("visitors") * col("percent_visitors_clicking_play") / 100).alias(
            "playing_visitors"
        ),
        (col("plays") * col("average_percent_watched") / 100).alias(
            "full_play_equivalents"
        ),
    )


def with_last_known_description(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join each daily snapshot to the latest titled metadata as of its load date, and add that metadata's age."""
    facts = get_daily_snapshots(stats).select(*SNAPSHOT_KEY, "play_count", "visitors")
    metadata_versions = build_gold_view(
        METADATA, metadata.filter(isnotnull("name"))
    ).select(
        *SNAPSHOT_KEY,
        "media_title",
        "duration",
        "media_type",
        col("load_date").alias("described_on"),
    )
    return join_as_of(facts, metadata_versions, *SNAPSHOT_KEY).withColumn(
        "age_days", datediff("load_date", "described_on")
    )
