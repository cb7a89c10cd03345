"""Tests for cross-field request validation, ZIP repair and nearest-building matching."""

import math
import random

import pytest

from tests.support import override_conf, collect_sorted_rows, write_tables
from wardlight.plans import consistency
from wardlight.plans.buildings import link_complaints_by_location
from wardlight.sources.tables import PLANE_COLUMNS


def requests(columns, rows):
    return [
        {"unique_key": key, **dict(zip(columns, row, strict=True))}
        for key, row in enumerate(rows)
    ]


def project_to_state_plane(latitude, longitude):
    """Convert degrees to State Plane feet using the forward Lambert conformal conic formulas."""
    e = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)
    lat_1, lat_2, lat_0, lat = map(
        math.radians, (40 + 2 / 3, 41 + 1 / 30, 40 + 1 / 6, latitude)
    )

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / (
            (1 - e * math.sin(phi)) / (1 + e * math.sin(phi))
        ) ** (e / 2)

    n = math.log(m(lat_1) / m(lat_2)) / math.log(t(lat_1) / t(lat_2))
    scale = 6378137 * m(lat_1) / (n * t(lat_1) ** n)
    angle = n * math.radians(longitude + 74)
    easting = 300_000 + scale * t(lat) ** n * math.sin(angle)
    northing = scale * (t(lat_0) ** n - t(lat) ** n * math.cos(angle))
    return str(easting * 3937 / 1200), str(northing * 3937 / 1200)


def test_date_order_is_validated_in_wall_clock_time(spark, tmp_path):
    created = "03/14/2010 01:30:00 AM"
    rows = [
        (created, "3/14/2010 3:30:00 am", created, "03/13/2010 01:30:00 AM"),
        ("soon", created, None, ""),
    ]
    data_dir = write_tables(
        tmp_path,
        service_requests=requests(["created_date", *consistency.LATER_DATES], rows),
    )
    actual = [
        row[-2:]
        for row in collect_sorted_rows(consistency.validate_date_order(spark, data_dir))
    ]
    assert actual == [
        (7200, "valid"),
        (0, "invalid"),
        (-86400, "invalid"),
        *[(None, "n/a")] * 3,
    ]


def test_address_must_contain_street_name(spark, tmp_path):
    cases = {
        ("12 MAIN STREET", "\tMain St "): "valid",
        ("12 élm st", "ÉLM"): "valid",
        ("12 MAIN ST", "MAIN STREET"): "invalid",
        ("12 MAIN ST", "M%_"): "invalid",
        ("12 MAIN ST", " n/a"): "n/a",
        (" ", "MAIN"): "n/a",
        (None, "MAIN"): "n/a",
    }
    data_dir = write_tables(
        tmp_path, service_requests=requests(["incident_address", "street_name"], cases)
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            consistency.validate_street_in_address(spark, data_dir)
        )
    ] == list(cases.values())


def test_state_plane_coordinates_round_trip_to_degrees(spark, tmp_path):
    in_bounds = [(40.75, -73.99), (45.0, -79.75), (40.51, -71.87)]
    out_of_bounds = [
        project_to_state_plane(40.49, -74),
        project_to_state_plane(41, -71.85),
        ("984250", "0"),
        ("1e308", "-1e308"),
        ("984250", "48000000"),
    ]
    rows = [
        *(project_to_state_plane(*point) for point in in_bounds),
        *out_of_bounds,
        ("nan", "1"),
        ("1", None),
        ("x", "1"),
    ]
    data_dir = write_tables(tmp_path, service_requests=requests(PLANE_COLUMNS, rows))
    assert [
        row[3:]
        for row in collect_sorted_rows(
            consistency.validate_state_plane(spark, data_dir)
        )
    ] == [
        *(pytest.approx((*point, "valid"), abs=1e-10) for point in in_bounds),
        *[(None, None, "invalid")] * 5,
        *[(None, None, "n/a")] * 3,
    ]


def test_expected_parent_category_is_most_frequent_non_missing_value(spark, tmp_path):
    rows = [
        ("Police", "b"),
        ("Police", "B"),
        *[("Police", "N/A")] * 3,
        (None, "B"),
        ("Fire", None),
    ]
    data_dir = write_tables(
        tmp_path, service_requests=requests(["agency_name", "agency"], rows)
    )
    assert collect_sorted_rows(
        consistency.validate_category_nesting(spark, data_dir)
    ) == [
        ("agency_name", None, "B", 1, None, "n/a"),
        ("agency_name", "Fire", None, 1, None, "n/a"),
        ("agency_name", "Police", "B", 1, "B", "valid"),
        ("agency_name", "Police", "N/A", 3, "B", "n/a"),
        ("agency_name", "Police", "b", 1, "B", "invalid"),
        ("complaint_descriptor", None, None, 7, None, "n/a"),
    ]


def test_zips_are_repaired_only_to_listed_codes(spark, tmp_path):
    cases = {
        "00401": ("00401", "kept"),
        **dict.fromkeys(["401", " 00401\t", "00401 -x-y"], ("00401", "repaired")),
        **dict.fromkeys([None, "", "N/A"], (None, "missing")),
        **dict.fromkeys(["-401", "+401", "000401", " ", "n/a"], (None, "unreadable")),
        "402": (None, "unlisted"),
    }
    rows = requests(["incident_zip"], zip(cases))
    data_dir = write_tables(
        tmp_path, service_requests=rows, state_zip_lines=enumerate(["zip", "00401"])
    )
    assert {
        row[1]: row[2:]
        for row in collect_sorted_rows(consistency.repair_zips(spark, data_dir))
    } == cases


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_nearest_building_matches_brute_force_search(spark, tmp_path, threshold):
    rng = random.Random(0)

    def generate_point():
        return 20 * rng.randint(-40, 40), 20 * rng.randint(-40, 40)

    lots = [
        (lot_id, rng.choice([1900, 1950]), *point)
        for lot_id, point in enumerate([generate_point() for _ in range(90)] * 2)
    ]
    points = [generate_point() for _ in range(300)] + [lots[0][2:]] * 150 + [(1e300, 0)]
    rows = [("HEATING", " 0 a st", str(x), str(y)) for x, y in points]
    rows += [("HEAT", None, "nan", "0"), ("Heat", None, "0", "0")]
    data_dir = write_tables(
        tmp_path,
        service_requests=requests(
            ["complaint_type", "incident_address", *PLANE_COLUMNS], rows
        ),
        tax_lots=[
            dict(
                lot_id=n,
                year_built=str(year),
                x_coord=str(x),
                y_coord=str(y),
                address=["0 A ST", None][n % 2],
            )
            for n, year, x, y in lots
        ],
    )

    def find_nearest_lot(point):
        distance, neg_year, lot_id = min(
            (math.dist(point, position), -year, lot_id)
            for lot_id, year, *position in lots
        )
        return (
            (lot_id, -neg_year, pytest.approx(distance), lot_id % 2 == 0)
            if distance <= 100
            else (None,) * 4
        )

    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        actual = [
            row[1:]
            for row in collect_sorted_rows(link_complaints_by_location(spark, data_dir))
        ]
    assert actual == [*map(find_nearest_lot, points), (None,) * 4]
    assert 100.0 in {row[2] for row in actual}
