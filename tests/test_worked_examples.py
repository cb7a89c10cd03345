"""Tests that run jobs on a small synthetic dataset and compare them with hand-computed results."""

import json
from datetime import UTC, datetime

import pytest

from tests.support import sort_rows, collect_sorted_rows, write_tables
from wardlight.catalog import discover_jobs
from wardlight.sources.tables import REQUEST_COLUMNS, RESIDENT_COUNTS

FIELDS = "unique_key created_date complaint_type incident_zip incident_address city borough latitude".split()
LEAP_MARCH = "03/01/2012 12:00:00 AM"
MARCH = "03/01/2011 01:30:00 PM"
JULY = "7/4/2011 11:00:00 PM"
REQUESTS = [
    *[
        (
            1,
            LEAP_MARCH,
            "HEATING",
            "10001",
            "1 main st ",
            "Chelsea",
            "Unspecified",
            "40.7",
        )
    ]
    * 4,
    *[(2, MARCH, "HEATING", "10002", "2 OAK ST", "sunnyside", "queens", "nan")] * 4,
    (
        3,
        "02/30/2011 01:00:00 AM",
        "HEATING",
        "10002",
        "2 OAK ST",
        "Nowhere",
        "BRONX",
        "x",
    ),
    (4, None, "HEATING", None, "", "Chelsea", None, None),
    (5, MARCH, "HEAT/HOT WATER", "10001", "1 MAIN ST", "New York", "BRONX", None),
    *[(6, JULY, "Noise", "10001", " ", "Chelsea", "Unspecified", None)] * 2,
    (7, JULY, "Noise - Residential", "10001", None, "Sunnyside", "queens", None),
    (8, LEAP_MARCH, "Noise - Residential", "10002", None, "Sunnyside", "queens", None),
    (9, None, "Noise", "99999", None, "Sunnyside", None, None),
    (10, JULY, "Noise", "10003", None, None, "N/A", None),
    *[(11, JULY, None, "1000x", None, " Chelsea", None, None)] * 3,
]
LOTS = [
    ("MN", "1 Main St", "1890"),
    ("MN", "1 MAIN ST", "1980"),
    ("QN", "2 OAK ST", "1950"),
    ("SI", "2 OAK ST", "1950"),
    ("QN", None, "1980"),
    ("QN", "9 ELM ST", "0"),
]
ZERO_RESIDENT_COUNTS = dict.fromkeys(RESIDENT_COUNTS, 0)
RESIDENTS = {
    "10001": {
        "total": 100,
        "male_20": 10,
        "female_25_29": 10,
        "male_30_34": 10,
        "female_85_up": 10,
    },
    "10002": {
        "total": 50,
        "female_18_19": 1,
        "male_50_54": 2,
        "male_55_59": 1,
        "male_15_17": 9,
    },
    "10003": {"total": 0, "female_21": None},
}

# Each example is (job name, columns to select, filter condition, expected rows).
EXAMPLES = [
    (
        "load_gazetteer",
        "*",
        "place != borough",
        [
            ("CHELSEA", "MANHATTAN", "MN", 3, True),
            ("CHELSEA", "STATEN ISLAND", "SI", 4, False),
            ("SUNNYSIDE", "QUEENS", "QN", 1, True),
            ("SUNNYSIDE", "STATEN ISLAND", "SI", 4, False),
            ("NEW YORK", "MANHATTAN", "MN", 3, True),
        ],
    ),
    (
        "compare_extract_profiles",
        "*",
        "column_name IN ('incident_zip', 'latitude')",
        [
            ("incident_zip", "int", "int", 0.5, 0.05, 0.3),
            ("latitude", "string", "string", 1.0, 0.55, 0.4),
        ],
    ),
    (
        "load_typed_requests",
        "unique_key created_at latitude failed_fields",
        "unique_key BETWEEN 2 AND 4",
        [
            *[(2, datetime(2011, 3, 1, 13, 30), None, 1)] * 4,
            (3, None, None, 2),
            (4, None, None, 0),
        ],
    ),
    (
        "off_type_cells",
        "*",
        "column_name != 'latitude'",
        [
            (3, "created_date", "02/30/2011 01:00:00 AM", "string", "datetime"),
            (4, "created_date", None, "string", "datetime"),
            (9, "created_date", None, "string", "datetime"),
            (4, "incident_zip", None, "string", "int"),
            *[(11, "incident_zip", "1000x", "string", "int")] * 3,
        ],
    ),
    (
        "column_null_fractions",
        "*",
        "ordinal IN (1, 3, 10)",
        [
            ("unique_key", 1, 20, 52, 0, 0.0),
            ("closed_date", 3, 20, 52, 20, 1.0),
            ("incident_address", 10, 20, 52, 7, 0.35),
        ],
    ),
    (
        "most_common_values",
        "*",
        "column_name IN ('unique_key', 'city', 'borough', 'agency')",
        [
            ("unique_key", "1", 4),
            ("city", "Chelsea", 7),
            ("borough", "Unspecified", 6),
        ],
    ),
    (
        "distinct_complaint_types",
        "*",
        "true",
        [
            (None, 3, False, False, False, False),
            ("HEATING", 10, True, True, True, False),
            ("HEAT/HOT WATER", 1, False, True, True, False),
            ("Noise", 4, False, False, False, True),
            ("Noise - Residential", 2, False, False, False, True),
        ],
    ),
    (
        "heating_complaint_sites",
        "latitude complaints",
        "true",
        [(None, 1), ("40.7", 4), ("nan", 4), ("x", 1)],
    ),
    ("heating_by_day_of_year", "*", "true", [(60, 4), (61, 4)]),
    ("requests_by_day_of_month", "*", "true", [(1, 10), (4, 7)]),
    (
        "requests_by_hour",
        "*",
        "true",
        [
            ("all", 0, 5),
            ("all", 13, 5),
            ("all", 23, 7),
            ("residential_noise", 23, 1),
            ("without_midnight", 13, 5),
            ("without_midnight", 23, 7),
        ],
    ),
    (
        "noise_filled_counts_by_hour",
        "*",
        "column_name IN ('unique_key', 'city', 'latitude')",
        [
            (23, "unique_key", 3),
            (23, "city", 2),
            (23, "latitude", 0),
        ],
    ),
    (
        "fill_missing_boroughs",
        "*",
        "unique_key IN (4, 5, 7, 10)",
        [
            (4, None, "MANHATTAN", "city"),
            (5, "BRONX", "BRONX", "stated"),
            (7, "queens", "QUEENS", "stated"),
            (10, "N/A", "None", "unresolved"),
        ],
    ),
    (
        "borough_crosstab",
        "*",
        "true",
        [
            ("MANHATTAN", "BRONX", 1),
            ("MANHATTAN", "Unspecified", 6),
            ("MANHATTAN", "queens", 0),
            ("QUEENS", "BRONX", 0),
            ("QUEENS", "Unspecified", 0),
            ("QUEENS", "queens", 6),
        ],
    ),
    (
        "borough_shares",
        "*",
        "true",
        [
            ("before", "Unspecified", 6, 0.3),
            ("before", "queens", 6, 0.3),
            ("before", "BRONX", 2, 0.1),
            ("before", "N/A", 1, 0.05),
            ("after", "MANHATTAN", 8, 0.4),
            ("after", "QUEENS", 7, 0.35),
            ("after", "None", 5, 0.25),
        ],
    ),
    (
        "top_addresses",
        "*",
        "true",
        [
            ("requests", 1, "1 MAIN ST", 5, 0.4),
            ("requests", 2, "2 OAK ST", 5, 0.4),
            ("requests", 3, "", 2, 0.4),
            ("buildings", 1, "1 MAIN ST", 2, 0.2),
            ("buildings", 2, "2 OAK ST", 2, 0.2),
        ],
    ),
    ("building_join_loss", "*", "true", [(10, 4, 8, -0.2)]),
    (
        "complaints_vs_newest_building",
        "*",
        "true",
        [(1950, 2, 4, 2.0), (1980, 2, 4, 2.0)],
    ),
    (
        "building_age_by_complaint_type",
        "*",
        "true",
        [
            (1890, "HEATING", 1, 4, 4.0),
            (1890, "HEAT/HOT WATER", 1, 1, 1.0),
            (1950, "HEATING", 2, 4, 2.0),
            (1980, "HEATING", 2, 4, 2.0),
            (1980, "HEAT/HOT WATER", 2, 1, 0.5),
        ],
    ),
    ("building_era_rates", "*", "true", [(4.0, 3.0, 2.0, 1.5, 1890)]),
    (
        "census_zip_sums",
        "*",
        "true",
        [("10001", "Total", 200.0), ("10001", "Young", 4.0), ("10001", "Babies", None)],
    ),
    (
        "complaint_rates_by_zip",
        "*",
        "complaint_type IN ('HEATING', 'Noise')",
        [
            ("HEATING", "10001", 4, 100, 0.04, 2),
            ("HEATING", "10002", 5, 50, 0.1, 1),
            ("Noise", "10001", 2, 100, 0.02, 1),
            ("Noise", "10003", 1, 0, None, None),
        ],
    ),
    (
        "age_cohorts",
        "*",
        "true",
        [
            ("10001", 20, 10, 10, 0.5, 1),
            ("10002", 1, 2, 1, 0.25, 2),
            ("10003", None, 0, 0, None, 3),
        ],
    ),
    (
        "noise_vs_age",
        "*",
        "true",
        [
            ("MANHATTAN", "10001", 2, 20, 10, 10, 0.5, 0.05),
            ("QUEENS", "10001", 1, 20, 10, 10, 0.5, 0.025),
            ("QUEENS", "10002", 1, 1, 2, 1, 0.25, 0.25),
        ],
    ),
    ("borough_population", "*", "true", [("MANHATTAN", 1, 100), ("QUEENS", 2, 150)]),
    (
        "noise_per_capita_by_month",
        "*",
        "true",
        [
            ("MANHATTAN", 7, "Jul", 2, 100, 0.02),
            ("QUEENS", None, None, 1, 150, 1 / 150),
            ("QUEENS", 3, "Mar", 1, 150, 1 / 150),
            ("QUEENS", 7, "Jul", 1, 150, 1 / 150),
        ],
    ),
    (
        "hypothesis_correlations",
        "*",
        "true",
        [
            ("income_vs_heat", 2, -1.0),
            ("population_vs_noise", 2, 1.0),
            ("year_built_vs_heat", 3, -130 / 21700**0.5),
            ("youth_vs_noise", 3, -17 / 292**0.5),
        ],
    ),
    (
        "complaint_trends",
        "*",
        "complaint_type = 'HEATING' OR complaints = 3",
        [
            ("HEATING", 2011, 3, 4, 1, 4.0, None, None),
            ("HEATING", 2011, 7, 0, 1, 0.0, None, None),
            ("HEATING", 2012, 3, 4, 1, 4.0, 4, 1.0),
            (None, 2011, 7, 3, 1, 3.0, None, None),
            ("Noise", 2011, 7, 3, 1, 3.0, None, None),
        ],
    ),
    ("lookup_requests", "unique_key city copies", "true", [(7, "Sunnyside", 1)]),
    (
        "validity_counts_without_nulls",
        "*",
        "column_name IN ('latitude', 'agency')",
        [
            ("latitude", "coordinate", 4, 0, 0),
            ("latitude", "undeterminable", 0, 0, 4),
            ("latitude", "unknown", 0, 0, 12),
            ("agency", "undeterminable", 0, 0, 20),
        ],
    ),
    (
        "zip_study_from_raw_sources",
        "*",
        "true",
        [("10001", 9.0, 200.0, 76.0, 20 / 76, 6, 3, 0.03, 3 / 76)],
    ),
]


def make_census_response():
    names = {1: "Total:", 3: "Babies", 7: "Young", 31: "Young"}
    metadata = {
        f"B01001{n:03d}": {"name": name, "indent": int(n > 1)}
        for n, name in names.items()
    }
    ages = {
        "estimate": {
            f"B01001{n:03d}": {1: 200, 3: None}.get(n, 2) for n in range(1, 50)
        }
    }
    area = {"B01001": ages, "B19013": {"estimate": {"B19013001": 9}}}
    return json.dumps(
        {
            "tables": {"B01001": {"columns": metadata}},
            "data": {"86000US10001": area, "1US3651000": area},
        }
    )


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    archive = [
        ",".join(REQUEST_COLUMNS),
        "90,,,,,Heat,,,10001" + "," * 43,
        "91" + "," * 51,
        "92,cut short",
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        service_requests=[
            dict(zip(FIELDS, request, strict=True)) for request in REQUESTS
        ],
        archive_lines=enumerate(archive),
        tax_lots=[
            dict(zip(("lot_id", "borough", "address", "year_built"), (n, *lot)))
            for n, lot in enumerate(LOTS)
        ],
        neighborhood_lines=enumerate(
            [
                "Staten Island,Chelsea, Sunnyside",
                "Manhattan,chelsea,,",
                "Queens,Sunnyside",
            ]
        ),
        census_income=[("10001", 90_000.0), ("10002", 30_000.0)],
        census_age=[
            {"zip_loc_code": code, **ZERO_RESIDENT_COUNTS, **counts}
            for code, counts in RESIDENTS.items()
        ],
        census_responses=[
            (
                1,
                datetime(2017, 1, 1, tzinfo=UTC),
                "B01001,B19013",
                make_census_response(),
            )
        ],
    )


@pytest.mark.parametrize(
    ("name", "columns", "condition", "wanted"),
    EXAMPLES,
    ids=[example[0] for example in EXAMPLES],
)
def test_job_output_matches_hand_computed_rows(
    spark, town, name, columns, condition, wanted
):
    actual = collect_sorted_rows(
        discover_jobs()[name](spark, town).filter(condition).select(columns.split())
    )
    assert actual == [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in sort_rows(wanted)
    ]


def test_era_rates_weight_each_year_equally(spark, tmp_path):
    lots = [
        dict(
            lot_id=n,
            borough="BX",
            address=f"{n} A ST",
            year_built="1950" if n else "1940",
        )
        for n in range(11)
    ]
    requests = [
        {
            "complaint_type": "HEATING",
            "city": "Bronx",
            "incident_address": f"{n % 2} A ST",
        }
        for n in range(20)
    ]
    data = write_tables(tmp_path, tax_lots=lots, service_requests=requests)
    assert collect_sorted_rows(discover_jobs()["building_era_rates"](spark, data)) == [
        (None, 5.5, None, None, 1940)
    ]
