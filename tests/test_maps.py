"""Tests that compare densities, hotspots and contours with reference implementations."""

import json
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import create_df, run_sql
from wardlight.operators.density import binned_kernel_density, kernel_density
from wardlight.operators.map_shapes import build_contour_polygons, find_hotspot_regions
from wardlight.operators.quantiles import refine_quantiles, summarize_series
from wardlight.plans import maps, sql


def reference_density(points, extent):
    """Return the Gaussian KDE on a 100x100 grid over ``extent``, or None if a bandwidth is zero or undefined."""
    if len(points) < 2:
        return None
    iqr = np.subtract(*np.quantile(points, [0.75, 0.25], axis=0))
    bandwidths = (
        1.06 * np.minimum(points.std(axis=0, ddof=1), iqr / 1.34) * len(points) ** -0.2
    )
    if not bandwidths.all():
        return None
    centers, counts = np.unique(points, axis=0, return_counts=True)
    nodes = reference_grid_nodes(extent)
    kernels = (
        n * np.exp(-0.5 * (((nodes - center) / bandwidths) ** 2).sum(-1))
        for center, n in zip(centers, counts)
    )
    return sum(kernels) / (math.tau * len(points) * bandwidths.prod())


def reference_grid_nodes(extent):
    axes = np.linspace(extent.min(axis=0), extent.max(axis=0), 100).T
    return np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1)


def reference_region_labels(mask):
    """Label each connected component of ``mask`` with its minimum ``size * ix + iy`` using label propagation."""
    labels = np.where(mask, np.arange(mask.size).reshape(mask.shape), mask.size)
    while True:
        padded = np.pad(labels, 1, constant_values=mask.size)
        min_labels = np.minimum.reduce(
            [
                labels,
                padded[2:, 1:-1],
                padded[:-2, 1:-1],
                padded[1:-1, 2:],
                padded[1:-1, :-2],
            ]
        )
        if (min_labels[mask] == labels[mask]).all():
            return labels
        labels = np.where(mask, min_labels, mask.size)


def load_request_points(data_dir, keyword=""):
    """Return the coordinates and months (0 if missing) of in-bounds requests matching ``keyword``."""
    result = run_sql(
        f"""
        SELECT x, y, coalesce(month(created_at), 0) AS month FROM ({sql.build_statement("parsed_requests")})
        WHERE contains(lower(coalesce(complaint_type, '')), '{keyword}')
          AND x BETWEEN -79.76 AND -71.86 AND y BETWEEN 40.50 AND 45.01
        """,
        data_dir,
    )
    return np.column_stack([result["x"], result["y"]]), np.array(result["month"])


def create_points_df(spark, points, surfaces=0):
    surface_ids = np.broadcast_to(np.int32(surfaces), len(points)).copy()
    table = pa.table(
        {"surface": surface_ids, "longitude": points[:, 0], "latitude": points[:, 1]}
    )
    return spark.createDataFrame(table).repartition(4)


def create_nodes_df(spark, densities):
    rows = [
        (0, ix, iy, ix, iy, float(density))
        for (ix, iy), density in np.ndenumerate(densities)
    ]
    schema = (
        "surface int, ix int, iy int, longitude double, latitude double, density double"
    )
    return create_df(spark, rows, schema)


def nodes_to_grid(nodes, column):
    return nodes.sort_values(["ix", "iy"])[column].to_numpy().reshape(100, 100)


def assert_map_matches_reference(nodes, points, extent):
    expected = reference_density(points, extent)
    if expected is None:
        assert nodes.empty
        return
    expected[expected < 1e-6] = 0
    np.testing.assert_allclose(nodes_to_grid(nodes, "density"), expected, rtol=1e-9)
    np.testing.assert_array_equal(
        nodes_to_grid(nodes, "longitude"), reference_grid_nodes(extent)[..., 0]
    )
    np.testing.assert_array_equal(
        nodes_to_grid(nodes, "latitude"), reference_grid_nodes(extent)[..., 1]
    )
    bands = np.minimum(np.ceil(10 * expected / (expected.max() or 1)), 10)
    np.testing.assert_array_equal(nodes_to_grid(nodes, "band"), bands)


def assert_density_close(nodes, points):
    expected = reference_density(points, points)
    if expected is None:
        assert nodes.empty
    else:
        np.testing.assert_allclose(
            nodes_to_grid(nodes, "density"), expected, 0.05, 0.001 * expected.max()
        )
        assert (nodes["density"] >= 0).all()


@pytest.mark.parametrize("buckets", [8, 1 << 16])
def test_quantiles_and_standard_deviations_are_exact(spark, buckets):
    rng = np.random.default_rng(3)
    series = [
        rng.normal(-74, 0.1, 500),
        np.append(41 + rng.random(300) * 1e-6, [40.0, 45.0]),
        rng.integers(0, 3, 40).astype(float),
        np.array([1.0, np.nextafter(1.0, 2)]),
        np.array([5.0]),
    ]
    weights = [rng.integers(1, 9, len(values)) for values in series]
    rows = [
        (n, *pair)
        for n in range(len(series))
        for pair in zip(series[n], weights[n], strict=True)
    ]
    values_df = create_df(spark, rows, "series int, value double, weight bigint")
    probabilities = (0.0, 0.25, 0.5, 0.75, 1.0)
    approximate = summarize_series(values_df, probabilities, resolution=0.25)
    exact = refine_quantiles(values_df, approximate, buckets)
    for n, repeated in enumerate(map(np.repeat, series, weights)):
        assert exact[n].sd == pytest.approx(repeated.std(ddof=1), rel=1e-9)
        for p in probabilities:
            low, high = exact[n].quantile_range(p)
            assert low == high == pytest.approx(np.quantile(repeated, p), rel=1e-15)
            assert (
                approximate[n].quantile_range(p)[0]
                <= low
                <= approximate[n].quantile_range(p)[1]
            )


@pytest.mark.parametrize("topic", ["heat", "noise"])
def test_yearly_map_matches_reference(spark, data_dir, topic):
    points, _ = load_request_points(data_dir, topic)
    assert_map_matches_reference(
        getattr(maps, f"{topic}_density_grid")(spark, data_dir).toPandas(),
        points,
        points,
    )


@pytest.mark.parametrize("topic", ["heat", "noise"])
def test_monthly_maps_match_reference(spark, data_dir, topic):
    points, months = load_request_points(data_dir, topic)
    nodes = (
        getattr(maps, f"{topic}_density_by_month")(spark, data_dir).fillna(0).toPandas()
    )
    assert set(nodes["month_no"]) <= set(months) and not nodes.empty
    for month in set(months):
        assert_map_matches_reference(
            nodes[nodes["month_no"] == month], points[months == month], points
        )


def test_surfaces_without_bandwidth_have_no_rows_but_extend_grid_bounds(spark):
    points = np.array([[1, 1], [2, 3], [4, 2], [9, 9], [0, 1], [0, 2]], dtype=float)
    nodes = kernel_density(
        create_points_df(spark, points, [0, 0, 0, 1, 2, 2]), range(3)
    ).toPandas()
    assert set(nodes["surface"]) == {0}
    np.testing.assert_allclose(
        nodes_to_grid(nodes, "density"), reference_density(points[:3], points), 1e-9
    )


def test_approximate_map_is_close_to_reference(spark, data_dir):
    points, _ = load_request_points(data_dir)
    assert_density_close(
        maps.approx_request_density(spark, data_dir).toPandas(), points
    )


@pytest.mark.parametrize(
    "shape", ["cloud", "hot spot", "far outliers", "tiny", "quartile in a gap"]
)
def test_binned_density_is_within_error_bound(spark, shape):
    cloud = np.random.default_rng(5).normal(0, 0.05, (4_000, 2))
    offsets = {
        "cloud": cloud,
        "hot spot": np.vstack([cloud, np.full((2_000, 2), 0.01)]),
        "far outliers": np.vstack([cloud / 4, [[-1, -0.4], [2, 4]]]),
        "tiny": cloud / 10_000,
        "quartile in a gap": np.vstack([cloud[:3_000] / 5, cloud[3_000:] / 5 + 0.3]),
    }
    points = offsets[shape] + [-74, 41]
    assert_density_close(
        binned_kernel_density(create_points_df(spark, points)).toPandas(), points
    )


def test_heat_hotspot_regions_match_reference(spark, medium_data):
    nodes = maps.heat_density_grid(spark, medium_data).toPandas()
    density, x, y = (
        nodes_to_grid(nodes, column) for column in ("density", "longitude", "latitude")
    )
    expected = []
    for multiple in (1, 2, 4, 8):
        hotspot_mask = density > multiple * density.mean()
        labels = reference_region_labels(hotspot_mask)
        for region_id in np.unique(labels[hotspot_mask]):
            region_mask = labels == region_id
            bbox = (
                x[region_mask].min(),
                x[region_mask].max(),
                y[region_mask].min(),
                y[region_mask].max(),
            )
            expected.append(
                (
                    multiple,
                    region_id,
                    region_mask.sum(),
                    density[region_mask].max(),
                    *bbox,
                )
            )
    np.testing.assert_allclose(
        sorted(maps.heat_hotspot_regions(spark, medium_data).collect()), expected
    )


def test_hotspot_regions_are_four_connected_components(spark):
    mask = np.random.default_rng(2).random((40, 40)) < 0.58
    actual = (
        find_hotspot_regions(create_nodes_df(spark, mask), [1], size=40)
        .select("region_id", "nodes")
        .collect()
    )
    assert sorted(actual) == list(
        zip(*np.unique(reference_region_labels(mask)[mask], return_counts=True))
    )


def ring_contains_point(ring, x, y):
    (x0, y0), (x1, y1) = np.array(ring[:-1]).T, np.array(ring[1:]).T
    crosses_y = (y0 > y) != (y1 > y)
    x0 = x0[crosses_y]
    y0 = y0[crosses_y]
    x1 = x1[crosses_y]
    y1 = y1[crosses_y]
    return (x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)).sum() % 2 == 1


def test_polygon_contains_exactly_the_nodes_of_its_region(spark):
    densities = np.pad(np.random.default_rng(4).random((12, 12)), 1)
    polygons = build_contour_polygons(
        create_nodes_df(spark, densities), bands=4
    ).collect()
    assert any(polygon.holes for polygon in polygons)
    for level_no in (1, 2, 3):
        mask = densities > densities.max() * level_no / 4
        labels = reference_region_labels(mask)
        level_polygons = [
            polygon for polygon in polygons if polygon.level_no == level_no
        ]
        assert sorted(polygon.region_id for polygon in level_polygons) == list(
            np.unique(labels[mask])
        )
        for polygon in level_polygons:
            shell, *holes = json.loads(polygon.geometry)["coordinates"]
            for node, label in np.ndenumerate(labels):
                is_inside = ring_contains_point(shell, *node) and not any(
                    ring_contains_point(hole, *node) for hole in holes
                )
                assert is_inside == (label == polygon.region_id)


def test_contour_areas_for_annulus_and_peak_clipped_by_grid_boundary(spark):
    ix, iy = np.indices((80, 80))
    annulus = 1 - abs(np.hypot(ix - 50, iy - 50) - 15) / 8
    corner_peak = 1 - np.hypot(ix, iy) / 24
    polygons = build_contour_polygons(
        create_nodes_df(spark, np.maximum(annulus, corner_peak).clip(0)), bands=2
    ).collect()
    assert {polygon.holes: polygon.area for polygon in polygons} == pytest.approx(
        {0: math.pi * 12**2 / 4, 1: math.pi * (19**2 - 11**2)}, rel=0.01
    )


def test_flat_surface_has_no_contours(spark):
    assert build_contour_polygons(create_nodes_df(spark, np.zeros((3, 3)))).count() == 0


def test_contour_layer_is_written_as_geojson_for_every_map(
    spark, medium_data, tmp_path
):
    polygons_df = maps.density_contour_polygons(
        spark, medium_data, output=str(tmp_path)
    )
    geojson_lines = [
        line
        for part in tmp_path.glob("contours/part-*")
        for line in part.read_text().splitlines()
    ]
    features = list(map(json.loads, geojson_lines))
    assert len(features) == polygons_df.count()
    map_keys = {
        (feature["properties"]["topic"], feature["properties"]["period"])
        for feature in features
    }
    assert map_keys >= {
        (topic, period) for topic in ("heat", "noise") for period in ("year", "Jan")
    }
    rings = [
        ring for feature in features for ring in feature["geometry"]["coordinates"]
    ]
    assert all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
