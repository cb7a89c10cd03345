"""Distributed and in-memory algorithms for finding the connected components of a graph."""

from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.sources.scratch import freeze, materialize_with_stats


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its component's minimum ID as ``component_id``.

    The minimum node of each component is omitted from the result.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    2014), which converges quickly even for long chains. The edge count never increases. Edges of
    high-degree nodes are only aggregated or joined to a materialized table, so that adaptive query
    execution can split skewed partitions.
    """
    edges = _build_canonical_edges(pairs, *map(F.col, pairs.columns))
    steps = cycle([_large_star, _small_star])
    while not (
        unconverged_nodes := materialize_with_stats(_find_unconverged_nodes(edges))
    ).isEmpty():
        edges = next(steps)(edges, unconverged_nodes)
    return edges.toDF("id", "component_id")


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components connected by edges between row indices. Each label is its component's minimum row index."""
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed_labels := labels[labels]):
            labels = compressed_labels
    return labels


def _build_canonical_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return freeze(oriented.filter("high > low").distinct())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and degree above one, along with their minimum neighbour."""
    node = F.explode(F.array("high", "low")).alias("node")
    nodes = (
        edges.select(node, "low")
        .groupBy("node")
        .agg(F.min("low").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").drop("degree")


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each unconverged node's larger neighbours to its minimum neighbour."""
    joined = edges.join(unsettled, F.col("low") == F.col("node"), "left")
    return _build_canonical_edges(joined, F.col("high"), F.coalesce("least", "low"))


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each unconverged node's other smaller neighbours to its minimum neighbour."""
    joined = edges.join(unsettled, F.col("high") == F.col("node"), "left")
    return _build_canonical_edges(
        joined,
        F.when(F.col("low") > F.col("least"), F.col("least")).otherwise(F.col("high")),
        F.col("low"),
    )
