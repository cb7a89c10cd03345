"""Jobs that compute complaint map data: density grids, hotspots and contour polygons."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.complaints import contains_keyword
from wardlight.functions.text import lookup_name
from wardlight.functions.times import MONTH_NAMES
from wardlight.operators.density import (
    binned_kernel_density,
    kernel_density,
    located,
    with_bands,
)
from wardlight.operators.map_shapes import build_contour_polygons, find_hotspot_regions
from wardlight.plans.seasons import created_month
from wardlight.sources.scratch import freeze, resolve_output_folder
from wardlight.sources.tables import REQUESTS

# Supported map periods. A surface ID is an index into this tuple, so month IDs match month numbers.
PERIODS = ("year", *MONTH_NAMES, "undated")
_WHOLE_YEAR = PERIODS.index("year")
_UNDATED = PERIODS.index("undated")


def heat_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density grid of heat complaints, with contour bands."""
    return _build_yearly_map(spark, data_dir, "heat").drop("surface")


def noise_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density grid of noise complaints, with contour bands."""
    return _build_yearly_map(spark, data_dir, "noise").drop("surface")


def heat_density_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heat complaint density per calendar month on a shared grid. Invalid dates get a null month."""
    return _build_monthly_maps(spark, data_dir, "heat")


def noise_density_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute noise complaint density per calendar month on a shared grid. Invalid dates get a null month."""
    return _build_monthly_maps(spark, data_dir, "noise")


def approx_request_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density of all requests as a baseline for the heat and noise maps."""
    return binned_kernel_density(located(REQUESTS.read(spark, data_dir))).drop(
        "surface"
    )


def heat_hotspot_regions(
    spark: SparkSession, data_dir: str, *, mean_multiples: Sequence[int] = (1, 2, 4, 8)
) -> DataFrame:
    """Find connected heat complaint hotspots, using multiples of the mean density as thresholds."""
    return find_hotspot_regions(
        _build_yearly_map(spark, data_dir, "heat"), mean_multiples
    ).drop("surface")


def density_contour_polygons(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] = ("heat", "noise"),
    output: str | None = None,
) -> DataFrame:
    """Build contour polygons for each topic's full-year and monthly density maps.

    The polygons are also written to ``contours`` as newline-delimited GeoJSON features for GIS tools.
    """
    surface_ids = F.explode(F.array(F.lit(_WHOLE_YEAR), _month_surface()))
    period_name = lookup_name(PERIODS, F.col("surface")).alias("period")
    layers = (
        build_contour_polygons(_build_density_maps(spark, data_dir, topic, surface_ids))
        .select(F.lit(topic).alias("topic"), period_name, "*")
        .drop("surface")
        for topic in topics
    )
    polygons = freeze(reduce(DataFrame.union, layers))
    properties = F.to_json(F.struct(*polygons.drop("geometry").columns))
    feature = F.format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}', properties, "geometry"
    )
    polygons.select(feature).write.text(
        f"{resolve_output_folder(spark, output)}/contours"
    )
    return polygons


def _build_density_maps(
    spark: SparkSession, data_dir: str, topic: str, surface: Column
) -> DataFrame:
    points = located(REQUESTS.read(spark, data_dir).filter(contains_keyword(topic)))
    return with_bands(
        kernel_density(points.withColumn("surface", surface), range(len(PERIODS)))
    )


def _build_yearly_map(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return _build_density_maps(spark, data_dir, topic, F.lit(_WHOLE_YEAR))


def _build_monthly_maps(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    month_no = F.nullif(F.col("surface"), F.lit(_UNDATED)).alias("month_no")
    return (
        _build_density_maps(spark, data_dir, topic, _month_surface())
        .select(month_no, "*")
        .drop("surface")
    )


def _month_surface() -> Column:
    return F.coalesce(created_month(), F.lit(_UNDATED))
