"""Play and completion metrics by site, country and device. Anonymous plays are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    upper,
)

from playlake.functions.measures import safe_divide, fraction_or_null

# Captures the URL host, excluding user info, port and a leading `www.`.
_SITE_PATTERN = r"(?i)^https?://(?:[^/?#]*@)?(?:www\.)?([^/?#:]+)"


def plays_by_site(events: DataFrame) -> DataFrame:
    """Aggregate plays by media and embedding `site`. The site is null if the page has no HTTP(S) URL."""
    site = nullif(lower(regexp_extract("embed_url", _SITE_PATTERN, 1)), lit(""))
    return _aggregate_plays(events, media_id=col("media_id"), site=site)


def plays_by_country_and_device(events: DataFrame) -> DataFrame:
    """Aggregate plays by upper-cased `country`, `platform` and the `mobile` flag."""
    device = col("device")
    return _aggregate_plays(
        events,
        country=upper("country"),
        platform=device["platform"],
        mobile=device["mobile"],
    )


def _aggregate_plays(events: DataFrame, **dimensions: Column) -> DataFrame:
    """Count deduplicated plays and known visitors, and compute the mean and completion rate of valid view fractions."""
    enriched = events.withColumns(
        {**dimensions, "share": fraction_or_null("percent_viewed")}
    )
    plays = enriched.select("event_id", "visitor_id", "share", *dimensions).distinct()
    return plays.groupBy(*dimensions).agg(
        count("*").alias("play_count"),
        count_distinct("visitor_id").alias("visitor_count"),
        avg("share").alias("avg_share"),
        safe_divide(count_if(col("share") == 1), count("share")).alias(
            "completion_rate"
        ),
    )
