"""Join points to the nearest site within a radius, using a spatial grid index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.partitioning import lookup_join, size_aware_join
from wardlight.sources.scratch import freeze

# Pad the radius by this factor so that floating-point rounding cannot exclude a point on the boundary.
_MARGIN = 1 + 1e-9


def nearest_join(
    points: DataFrame, sites: DataFrame, radius: float, ties: Sequence[Column]
) -> DataFrame:
    """Add each point's nearest ``site`` struct and its ``distance``, or nulls if none is within the radius.

    Both DataFrames must have ``x`` and ``y``, finite or null. Ties between equidistant sites are
    broken by ``ties`` in ascending order. Coordinates are deduplicated on both sides, so each location
    is looked up once and compared only with the sites whose search area overlaps its grid cell.
    """
    if not radius >= 0:
        raise ValueError("the radius must not be negative")

    def to_grid_index(coordinate: Column) -> Column:
        return F.rint(coordinate / (2 * radius * _MARGIN**2 or 1))

    def explode_grid_indices(axis: str) -> Column:
        indices = [
            to_grid_index(F.col(axis) + direction * radius * _MARGIN)
            for direction in (-1, 0, 1)
        ]
        return F.explode(F.array_distinct(F.array(*indices)))

    candidate = F.struct(*ties, F.struct(*sites.columns).alias("site"))
    indexed_sites = (
        sites.dropna(subset=["x", "y"])
        .groupBy("x", "y")
        .agg(F.min(candidate).alias("candidate"))
        .withColumn("column", explode_grid_indices("x"))
        .withColumn("row", explode_grid_indices("y"))
        .drop("x", "y")
    )
    distinct_points = points.select("x", "y").dropna().distinct()
    indexed_points = freeze(
        distinct_points.withColumns(
            {"column": to_grid_index(F.col("x")), "row": to_grid_index(F.col("y"))}
        )
    )

    dx = F.col("x") - F.col("candidate.site.x")
    dy = F.col("y") - F.col("candidate.site.y")
    nearest_sites = (
        lookup_join(indexed_points, indexed_sites, ["column", "row"], "inner")
        .withColumn("distance", F.sqrt(dx * dx + dy * dy))
        .filter(F.col("distance") <= radius)
        .groupBy("x", "y")
        .agg(F.min(F.struct("distance", "candidate")).alias("best"))
        .select("x", "y", "best.candidate.site", "best.distance")
    )
    return size_aware_join(points, nearest_sites, ["x", "y"])
