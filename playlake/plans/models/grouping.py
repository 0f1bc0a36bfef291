"""Cluster media by retention curve shape and detect groups of duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    forall,
    lit,
    lower,
    posexplode,
    transform,
    trim,
)

from playlake.operators.components import connected_components
from playlake.operators.joins import lookup
from playlake.operators.kmeans import move_centres, with_nearest_centre
from playlake.plans.retention.dropoff import (
    initial_views,
    views_at,
    filter_watched_curves,
)
from playlake.session import materialize

# The initial centroids are decay curves that retain these fractions of viewers per timeline decile.
INITIAL_RETENTION_RATES = (0.6, 0.75, 0.85, 0.95)

_TIMELINE_DECILES = range(1, 11)


def cluster_curves_by_shape(
    curves: DataFrame,
    retention_rates: Sequence[float] = INITIAL_RETENTION_RATES,
    iterations: int = 10,
) -> DataFrame:
    """Run k-means on the per-decile retention of one curve per media, from early drop-off to watched throughout."""
    profile = array(*(views_at(10 * decile) for decile in _TIMELINE_DECILES))
    sampled = filter_watched_curves(curves).select(
        "media_id", initial_views().alias("opening"), profile.alias("profile")
    )
    complete = sampled.filter(forall("profile", lambda views: views.isNotNull()))
    profiles = materialize(
        complete.withColumn(
            "profile", transform("profile", lambda v: v / col("opening"))
        )
    )
    initial_centroids = [
        [rate**decile for decile in _TIMELINE_DECILES] for rate in retention_rates
    ]
    centroids = move_centres(profiles, "profile", initial_centroids, iterations)
    assignments = with_nearest_centre(profiles, "profile", centroids).select(
        "media_id", "cluster", "distance"
    )
    cluster_sizes = assignments.groupBy("cluster").agg(count("*").alias("cluster_size"))
    return assignments.join(broadcast(cluster_sizes), "cluster", "left").select(
        *assignments.columns, "cluster_size"
    )


def find_duplicate_groups(inventory: DataFrame) -> DataFrame:
    """Group each account's media transitively by matching title or thumbnail. The minimum media ID is the group ID.

    Media that share a title or thumbnail are represented by their minimum ID, the anchor. Connected components then
    runs only on the anchors, with at most one edge per media regardless of how many share a title.
    """
    match_values = array(trim(lower("media_title")), "thumbnail_url")
    media = materialize(
        inventory.select("media_id", "account_id", match_values.alias("marks"))
    )
    edges = materialize(_build_anchor_edges(media))
    components = connected_components(
        edges.select("left", "right").distinct()
    ).withColumnRenamed("node", "left")

    assignments = lookup(edges, components, ["left"], "inner").select(
        "media_id", "component"
    )
    groups = assignments.groupBy("component").agg(
        F.min("media_id").alias("group_id"), count("*").alias("group_size")
    )
    return media.join(
        lookup(assignments, groups, ["component"], "inner"), "media_id", "left"
    ).select(
        "media_id",
        "account_id",
        coalesce("group_id", "media_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_anchor_edges(media: DataFrame) -> DataFrame:
    """Return a (`left`, `right`) anchor edge for each media that shares a value in `marks`. Edges may be self-loops."""
    exploded = media.select(
        "media_id", "account_id", posexplode("marks").alias("kind", "mark")
    ).filter("mark != ''")
    match_key = ["account_id", "kind", "mark"]
    anchors = exploded.groupBy(*match_key).agg(
        F.min("media_id").alias("anchor"), count("*").alias("sharers")
    )
    matched = lookup(exploded, anchors.filter(col("sharers") > 1), match_key, "inner")
    return matched.groupBy("media_id").agg(
        F.min("anchor").alias("left"), F.max("anchor").alias("right")
    )
