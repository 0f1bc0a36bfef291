"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from playlake.operators.joins import lookup
from playlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` label for the undirected `edges` (`left`, `right`).

    Two nodes share a label if and only if a path connects them. The label is one of the component's nodes.
    Each iteration maps every node to the minimum-hash node among itself and its neighbours. Reseeding the hash per
    iteration shrinks any graph, including long chains, by a constant factor on average, and fully contracted
    components drop out. Neighbourhoods are only aggregated, so high-degree nodes are not a bottleneck.
    """
    mappings = []
    edges = materialize(edges)
    while not mappings or not edges.isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        remapped = _relabel(_relabel(edges, "left", mapping), "right", mapping).filter(
            F.col("left") != F.col("right")
        )
        endpoints = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        edges = materialize(remapped.select(*endpoints).distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node among itself and its neighbours."""
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), col), F.col(col).alias("id"))
            for col in edges.columns
        )
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(F.min("target")["id"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup(df, label_lookup, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
