"""Extract hotspots and contour polygons from the grids built by :mod:`wardlight.operators.density`.

The input points are already aggregated to a grid. Each surface is processed in a single task,
whose input size depends on the number of grid nodes rather than the number of points.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.density import BANDS, GRID_SIZE
from wardlight.operators.partitioning import register_pickle_by_value

register_pickle_by_value(__name__)

Node = tuple[int, int]

# East, north, west, south: counterclockwise order, so incrementing the index turns left.
_NEIGHBOR_OFFSETS = ((1, 0), (0, 1), (-1, 0), (0, -1))

_POLYGON_SCHEMA = "surface int, level_no int, level double, region_id int, holes int, area double, geometry string"


def find_hotspot_regions(
    nodes_df: DataFrame, mean_multiples: Sequence[int], size: int = GRID_SIZE
) -> DataFrame:
    """Find the connected regions where a surface exceeds each multiple of its mean density.

    Regions are 4-connected (no diagonals). ``region_id`` is the minimum ``size * ix + iy`` in the
    region. Each row has the region's node count, peak density and bounding box.
    """
    hotspot_nodes_df = (
        nodes_df.withColumn(
            "mean", F.avg("density").over(Window.partitionBy("surface"))
        )
        .withColumn("mean_multiple", F.explode(F.lit(list(mean_multiples))))
        .where("density > mean_multiple * mean")
    )

    def assign_region_ids(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = list(zip(pdf["ix"], pdf["iy"], strict=True))
        roots = _find_connected_components(nodes)
        return pdf.assign(
            region_id=[size * roots[node][0] + roots[node][1] for node in nodes]
        )

    return (
        hotspot_nodes_df.groupBy("surface", "mean_multiple")
        .applyInPandas(
            assign_region_ids, f"{hotspot_nodes_df.schema.toDDL()}, region_id int"
        )
        .groupBy("surface", "mean_multiple", "region_id")
        .agg(
            F.count("*").alias("nodes"),
            F.max("density").alias("peak_density"),
            F.min("longitude").alias("west"),
            F.max("longitude").alias("east"),
            F.min("latitude").alias("south"),
            F.max("latitude").alias("north"),
        )
    )


def build_contour_polygons(nodes_df: DataFrame, bands: int = BANDS) -> DataFrame:
    """Build one polygon per region above each contour level (the boundaries between a surface's bands).

    ``level`` is ``level_no / bands`` of the surface's peak, ``area`` is in square degrees, and
    ``geometry`` is a GeoJSON polygon including any holes. Regions are defined as in
    :func:`find_hotspot_regions`.
    """

    def trace_contours(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values(["ix", "iy"])[["longitude", "latitude", "density"]]
        grid = sorted_pdf.to_numpy().reshape(pdf["ix"].max() + 1, -1, 3)
        rows = []
        for level_no in range(1, bands):
            level = pdf["density"].max() * level_no / bands
            for (ix, iy), rings in _trace_rings(grid, level).items():
                geometry = json.dumps({"type": "Polygon", "coordinates": rings})
                polygon_fields = (
                    grid.shape[1] * ix + iy,
                    len(rings) - 1,
                    sum(map(_area, rings)),
                    geometry,
                )
                rows.append((*key, level_no, level, *polygon_fields))
        return pd.DataFrame(rows)

    return nodes_df.groupBy("surface").applyInPandas(trace_contours, _POLYGON_SCHEMA)


def _get_neighbor(node: Node, direction: int) -> Node:
    return (
        node[0] + _NEIGHBOR_OFFSETS[direction % 4][0],
        node[1] + _NEIGHBOR_OFFSETS[direction % 4][1],
    )


def _find_connected_components(nodes: Sequence[Node]) -> dict[Node, Node]:
    """Map each node to its root, the smallest node in its connected component."""
    node_set, roots = set(nodes), {}
    for root in sorted(node_set):
        stack = [root]
        while stack:
            node = stack.pop()
            if node in node_set and node not in roots:
                roots[node] = root
                stack += (_get_neighbor(node, direction) for direction in range(4))
    return roots


def _trace_rings(grid: np.ndarray, level: float) -> dict[Node, list[list]]:
    """Return the closed rings of each region above ``level``: the exterior ring first, then the holes."""
    region_nodes = _find_connected_components(
        [tuple(node) for node in np.argwhere(grid[..., 2] > level).tolist()]
    )
    rings_by_root, visited = defaultdict(list), set()
    for node, root in region_nodes.items():
        for direction in range(4):
            if (
                _get_neighbor(node, direction) not in region_nodes
                and (node, direction) not in visited
            ):
                boundary = list(_trace_boundary(region_nodes, node, direction))
                visited.update(boundary)
                vertices = (
                    _interpolate_crossing(grid, level, *edge)
                    for edge in (*boundary, boundary[0])
                )
                rings_by_root[root].append([vertex for vertex, _ in groupby(vertices)])
    return {
        root: sorted(rings, key=_area, reverse=True)
        for root, rings in rings_by_root.items()
    }


def _trace_boundary(
    region_nodes: dict[Node, Node], node: Node, direction: int
) -> Iterator[tuple[Node, int]]:
    """Yield a region's outgoing grid edges along one closed boundary, keeping the region on the left."""
    start_edge = node, direction
    while True:
        yield node, direction
        next_node = _get_neighbor(node, direction + 1)
        if next_node not in region_nodes:
            direction = (direction + 1) % 4
        elif _get_neighbor(next_node, direction) not in region_nodes:
            node = next_node
        else:
            node = _get_neighbor(next_node, direction)
            direction = (direction - 1) % 4
        if (node, direction) == start_edge:
            return


def _interpolate_crossing(
    grid: np.ndarray, level: float, node: Node, direction: int
) -> list[float]:
    """Interpolate where the density crosses ``level`` on an edge; use the node if the edge leaves the grid."""
    point, (ix, iy) = grid[node], _get_neighbor(node, direction)
    if 0 <= ix < grid.shape[0] and 0 <= iy < grid.shape[1]:
        point = point + (grid[ix, iy] - point) * (point[2] - level) / (
            point[2] - grid[ix, iy, 2]
        )
    return point[:2].tolist()


def _area(ring: list) -> float:
    """Return the signed area of a closed ring (shoelace formula), positive if counterclockwise."""
    x, y = (np.array(ring) - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2
