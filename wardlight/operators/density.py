"""Gaussian kernel density estimation (KDE) on a grid.

The kernel is separable, so each task computes its points' contribution to every grid node with
one matrix multiplication, and Spark sums the partial grids. This avoids a cross join of points
and nodes, and each task's output size is independent of its point count.

Each axis uses the rule-of-thumb bandwidth ``1.06 * min(sd, IQR / 1.34) * n ** -0.2`` (Venables
and Ripley, "Modern Applied Statistics with S", 2002).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.city import LATITUDE_RANGE, LONGITUDE_RANGE
from wardlight.functions.evaluation import evaluate_once
from wardlight.functions.numbers import parse_number
from wardlight.operators.partitioning import register_pickle_by_value
from wardlight.operators.quantiles import (
    SeriesSummary,
    refine_quantiles,
    summarize_series,
)
from wardlight.sources.scratch import freeze

register_pickle_by_value(__name__)

GRID_SIZE = 100
BANDS = 10
MIN_DENSITY = 1e-6
AXES = ("longitude", "latitude")

_QUARTILES = (0.25, 0.75)

# Precision of the first-pass quartile estimates, in degrees (about three metres).
_RESOLUTION = 2.0**-15

# Kernel values below exp(_MIN_EXPONENT), about 1e-148, are flushed to 0 to avoid slow subnormals.
_MIN_EXPONENT = -340.0

# Relative error allowed per axis for each binned KDE approximation (bandwidth and binning).
_APPROXIMATION_TOLERANCE = 0.01


@dataclass(frozen=True)
class Axis:
    """A grid axis for column ``name``, with ``size`` evenly spaced nodes from ``low`` to ``high``."""

    name: str
    low: float
    high: float
    size: int

    @property
    def step(self) -> float:
        """The distance between neighboring nodes."""
        return (self.high - self.low) / (self.size - 1)

    def position(self, index: Column) -> Column:
        """Return the coordinate of the node at ``index``."""
        coordinate = self.low + index * self.step
        return (
            F.when(index == self.size - 1, self.high)
            .otherwise(coordinate)
            .alias(self.name)
        )

    def kernels(self, centers: np.ndarray, bandwidth: float) -> np.ndarray:
        """Evaluate a Gaussian kernel with peak 1 for each center (columns) at each node (rows)."""
        # This is the job's hot path. In-place operations make it three times as fast.
        matrix = np.subtract.outer(np.linspace(self.low, self.high, self.size), centers)
        matrix *= matrix
        matrix *= -0.5 / bandwidth**2
        np.exp(np.maximum(matrix, _MIN_EXPONENT, out=matrix), out=matrix)
        matrix -= np.exp(_MIN_EXPONENT)
        return matrix

    def reach(self, bandwidth: float) -> float:
        """Return the effective kernel radius in bandwidths: half a grid step and 3, added in quadrature."""
        return math.hypot(self.step / 2 / bandwidth, 3)


class SmoothingParams(NamedTuple):
    """The point count and bandwidths of one surface."""

    points: int
    x_bandwidth: float
    y_bandwidth: float

    @property
    def volume(self) -> float:
        """The integral of the summed kernels, used to normalize the density so it integrates to 1."""
        return math.tau * self.points * self.x_bandwidth * self.y_bandwidth


def located(requests_df: DataFrame) -> DataFrame:
    """Parse ``longitude`` and ``latitude`` and keep the requests inside the state's bounding box."""
    point = F.struct(*(parse_number(F.col(axis)).alias(axis) for axis in AXES))
    return (
        requests_df.withColumn("_point", evaluate_once(point))
        .withColumns({axis: F.col(f"_point.{axis}") for axis in AXES})
        .filter(F.col("longitude").between(*LONGITUDE_RANGE))
        .filter(F.col("latitude").between(*LATITUDE_RANGE))
        .drop("_point")
    )


def kernel_density(
    points_df: DataFrame, surfaces: Sequence[int], grid_size: int = GRID_SIZE
) -> DataFrame:
    """Compute the exact KDE per surface as ``(surface, ix, iy, longitude, latitude, density)``.

    ``points_df`` has ``longitude``, ``latitude`` and an integer group ID, ``surface``. The requested
    ``surfaces`` share one grid that spans all their points, but each has its own bandwidths. A
    surface with fewer than two points or a bandwidth of 0 produces no rows.
    """
    points_df = points_df.filter(F.col("surface").isin(list(surfaces)))
    weighted_df = freeze(
        points_df.groupBy("surface", *AXES).agg(F.count("*").alias("weight"))
    )
    series_df = _to_axis_series(weighted_df)
    summaries = refine_quantiles(
        series_df, summarize_series(series_df, _QUARTILES, _RESOLUTION)
    )
    return _sum_kernels(
        weighted_df,
        _build_grid(summaries, grid_size),
        _compute_smoothing_params(summaries),
    )


def binned_kernel_density(
    points_df: DataFrame, grid_size: int = GRID_SIZE
) -> DataFrame:
    """Approximate the KDE of all points as surface 0, to within a few percent, in two scans.

    The first scan bounds the quartiles, and therefore the bandwidths. The second aggregates the
    points in each small bin to their centroid, so only bins are shuffled. If the bandwidth bounds
    are too wide, additional scans refine them.
    """
    points_df = points_df.select(
        F.lit(0).alias("surface"), *AXES, F.lit(1).alias("weight")
    )
    series_df = _to_axis_series(points_df)
    summaries = summarize_series(series_df, _QUARTILES, _RESOLUTION)
    grid = _build_grid(summaries, grid_size)
    summaries = refine_quantiles(
        series_df,
        summaries,
        is_good_enough=partial(_is_bandwidth_within_tolerance, grid),
    )

    params_by_surface = _compute_smoothing_params(summaries)
    if params_by_surface:
        _, *bandwidths = params_by_surface[0]
        points_df = points_df.groupBy("surface", *map(_cell, grid, bandwidths)).agg(
            *(F.avg(axis).alias(axis) for axis in AXES), F.count("*").alias("weight")
        )
    return _sum_kernels(points_df, grid, params_by_surface)


def with_bands(nodes_df: DataFrame, bands: int = BANDS) -> DataFrame:
    """Set densities below :data:`MIN_DENSITY` to 0 and add each node's ``band``.

    Bands are equal-width bins from 0 to the surface's peak, numbered from 1. Density 0 is band 0.
    """
    density = F.col("density")
    peak = F.max(density).over(Window.partitionBy("surface"))
    band = F.when(
        density > 0, F.least(F.ceil(bands * density / peak), F.lit(bands))
    ).otherwise(0)
    thresholded_df = nodes_df.withColumn(
        "density", F.when(density >= MIN_DENSITY, density).otherwise(0.0)
    )
    return thresholded_df.withColumn("band", band.cast("int"))


def _to_axis_series(points_df: DataFrame) -> DataFrame:
    """Unpivot to one series per surface and axis: ``2 * surface`` for x, ``2 * surface + 1`` for y."""
    values_df = points_df.select(
        "surface", "weight", F.posexplode(F.array(*AXES)).alias("axis", "value")
    )
    return values_df.selectExpr("2 * surface + axis AS series", "value", "weight")


def _build_grid(summaries: Mapping[int, SeriesSummary], grid_size: int) -> list[Axis]:
    axes = []
    for index, name in enumerate(AXES):
        axis_summaries = [
            summary for series, summary in summaries.items() if series % 2 == index
        ]
        bounds = [
            bound for summary in axis_summaries for bound in (summary.low, summary.high)
        ] or [0.0]
        axes.append(Axis(name, min(bounds), max(bounds), grid_size))
    return axes


def _bandwidth_range(summary: SeriesSummary) -> tuple[float, float]:
    (q1_min, q1_max), (q3_min, q3_max) = map(summary.quantile_range, _QUARTILES)
    min_bandwidth, max_bandwidth = (
        1.06 * min(summary.sd, iqr / 1.34) * summary.weight**-0.2
        for iqr in (q3_min - q1_max, q3_max - q1_min)
    )
    return min_bandwidth, max_bandwidth


def _compute_smoothing_params(
    summaries: Mapping[int, SeriesSummary],
) -> dict[int, SmoothingParams]:
    """Return smoothing parameters for each surface with a positive bandwidth on both axes."""
    bandwidths = {
        series: sum(_bandwidth_range(summary)) / 2
        for series, summary in summaries.items()
    }
    return {
        series
        // 2: SmoothingParams(
            summary.weight, bandwidths[series], bandwidths[series + 1]
        )
        for series, summary in summaries.items()
        if series % 2 == 0 and bandwidths[series] > 0 and bandwidths[series + 1] > 0
    }


def _is_bandwidth_within_tolerance(
    grid: Sequence[Axis], summary: SeriesSummary
) -> bool:
    """Check whether the bandwidth bounds keep the density error within tolerance.

    A relative bandwidth error ``e`` causes a density error of ``e * z ** 2`` at ``z`` bandwidths.
    """
    lower, upper = _bandwidth_range(summary)
    axis = grid[summary.series % 2]
    return (
        lower > 0
        and (upper - lower) / (upper + lower) * axis.reach(lower) ** 2
        <= _APPROXIMATION_TOLERANCE
    )


def _cell(axis: Axis, bandwidth: float) -> Column:
    """Return each point's bin index along ``axis``, with bins sized to meet the error tolerance.

    A bin ``w`` bandwidths wide causes a density error of ``(w * z) ** 2 / 8`` at ``z`` bandwidths.
    """
    bin_width = (
        bandwidth * math.sqrt(8 * _APPROXIMATION_TOLERANCE) / axis.reach(bandwidth)
    )
    return F.rint((F.col(axis.name) - axis.low) / bin_width)


def _sum_kernels(
    points_df: DataFrame,
    grid: Sequence[Axis],
    params_by_surface: Mapping[int, SmoothingParams],
) -> DataFrame:
    x_axis, y_axis = grid

    def compute_partial_grids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kernel_sums = defaultdict(float)
        for batch in batches:
            surfaces, x, y, weight = (column.to_numpy() for column in batch.columns)
            for surface in np.unique(surfaces):
                params = params_by_surface[surface]
                mask = surfaces == surface
                x_kernels = x_axis.kernels(x[mask], params.x_bandwidth)
                y_kernels = y_axis.kernels(y[mask], params.y_bandwidth)
                kernel_sums[surface] += (x_kernels * weight[mask]) @ y_kernels.T
        for surface, kernel_sum in kernel_sums.items():
            densities = (
                kernel_sum.ravel().clip(min=0) / params_by_surface[surface].volume
            )
            yield pa.record_batch({"surface": np.int32([surface]), "grid": [densities]})

    coordinates = x_axis.position(F.col("ix")), y_axis.position(F.col("iy"))
    return (
        points_df.filter(F.col("surface").isin(list(params_by_surface)))
        .select("surface", *AXES, "weight")
        .mapInArrow(compute_partial_grids, "surface int, grid array<double>")
        .selectExpr("surface", "posexplode(grid) AS (node, density)")
        .groupBy("surface", "node")
        .agg(F.sum("density").alias("density"))
        .selectExpr(
            "*", f"int(node div {y_axis.size}) AS ix", f"node % {y_axis.size} AS iy"
        )
        .select("surface", "ix", "iy", *coordinates, "density")
    )
