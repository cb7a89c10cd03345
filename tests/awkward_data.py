"""A small dataset in which nearly every value is an edge case.

All data is synthetic, including the deliberately malformed lines and JSON bodies.
"""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

from tests.support import write_tables
from wardlight.sources.tables import REQUEST_COLUMNS, RESIDENT_COUNTS

MISSING_VALUES = [None, "", " ", "\t", "N/A", "n/a", "Unspecified"]
EDGE_CASE_STRINGS = [
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        "two\nlines",
        "cr\rlf\r\n",
        "#note",
        "\u00a0x",
    ),
    *(
        "Élan",
        "\U0001f3e0 1",
        "NaN",
        "-inf",
        "1e999",
        "1_000",
        "1__0",
        "9" * 25,
        "0",
        "-5",
        "7.",
    ),
    *(
        "Region 10",
        "Region 07",
        "Region 1\n",
        "District\t75",
        "Regional Desk",
        "M123",
        "M1234",
    ),
    *(
        "12A",
        "12é",
        "123 MAIN STREET",
        "2125550100",
        "6465550100",
        " 2125550100",
        "queens",
        "x" * 5000,
    ),
]
TIMESTAMPS = [
    *("01/01/2009 12:00:00 AM", "12/31/2008 11:59:59 PM", "01/01/2017 12:00:00 AM"),
    *(
        "01/01/2017 12:00:01 AM",
        "1/5/2009 3:4:5 pm",
        "03/14/2010 02:30:00 AM",
        "7/4/2009 12:00:00 Pm",
    ),
    *("02/29/2012 01:00:00 AM", "02/29/2011 01:00:00 AM", "02/29/1900 01:00:00 AM"),
    *("12/31/2016 11:00:00 PM", "04/31/2010 01:00:00 AM", "01/15/2010 00:04:05 PM"),
    *(
        "01/15/2010 03:04:60 PM",
        "01/15/2010 03:04:05 PM\n",
        "2010-01-15",
        "10/10/1582 01:00:00 AM",
    ),
]
ZIP_CODES = [
    "10001",
    "10002",
    "10003",
    "00211",
    "211",
    " 10001\v",
    "+10_001",
    "10001-1234",
    "90210-0000",
]
ADDRESSES = [
    "1 MAIN ST",
    " 1 main st\t",
    "1  MAIN ST",
    "2 ÉLM ST",
    "2 élm st\n",
    "3 OAK ST",
    "  ",
]
VALUES_BY_COLUMN = {
    "created_date": TIMESTAMPS,
    "closed_date": TIMESTAMPS,
    "complaint_type": [
        *(
            "HEATING",
            "HEATING",
            "HEATING",
            "HEATING ",
            "HEAT/HOT WATER",
            'HEAT, "none"\n',
            "Heating",
        ),
        *("Noise", "Noise - Residential", "Noise - Theater", "Vermin"),
    ],
    "incident_zip": ZIP_CODES,
    "incident_address": ADDRESSES,
    "city": [
        "Astoria",
        "ASTORIA",
        " Astoria",
        "chelsea",
        "New York",
        "staten island",
        "Côte",
        "Nowhere",
    ],
    "borough": ["QUEENS", "queens", "QUEENS ", "BRONX", "STATEN ISLAND"],
    "community_board": [
        "07 BRONX",
        "00 BRONX",
        "19 QUEENS",
        "18 QUEENS\n",
        "0 Unspecified",
        "01 ",
    ],
    "latitude": [
        "40.50",
        "40.7",
        " 40.65 ",
        "4.0712e1",
        "4_0.8",
        "45.01",
        "40.7d",
        "40,7",
        "nan",
        "41",
    ],
    "longitude": [
        "-73.9",
        "-74.0",
        "-73.95",
        "-79.76",
        "-71.86",
        "-71.85",
        "40.7",
        "-180.0",
        "inf",
    ],
}


def build_dataset(output_dir: Path) -> str:
    rng = random.Random(7)
    requests = [
        _generate_request(rng, key) for key in (-4, 0, 2**62, *range(10, 1500, 3))
    ]
    requests += [requests[5]] * 200 + requests[:40]
    rng.shuffle(requests)
    return write_tables(
        output_dir,
        service_requests=requests,
        archive_lines=_add_line_numbers(_generate_archive_lines(rng)),
        tax_lots=[_generate_tax_lot(rng, lot_id) for lot_id in range(150)],
        neighborhood_lines=_add_line_numbers(
            [
                "Queens,Astoria, Astoria,,\tCôte ,",
                "Staten Island,Chelsea",
                " manhattan , Chelsea",
                "Elsewhere,Nowhere",
                "",
            ]
        ),
        state_zip_lines=_add_line_numbers(
            ["10003\ttype", "10001\tA", " 00211 ", "211\tB", "", "123456", "end"]
        ),
        census_responses=_responses(),
        census_income=[
            ("10001", 5e4),
            ("10002", None),
            ("00211", 25e4),
            ("10003", 25e4),
            ("7", 1.0),
        ],
        census_age=[
            ("10001", *(rng.randrange(99) for _ in RESIDENT_COUNTS)),
            ("10002", *(0 for _ in RESIDENT_COUNTS)),
            ("10003", *(5 for _ in RESIDENT_COUNTS)),
            ("00211", *(10 for _ in RESIDENT_COUNTS)),
            ("211", *(None for _ in RESIDENT_COUNTS)),
        ],
    )


def _add_line_numbers(lines: list[str]) -> list[tuple[int, str]]:
    return [(3 * number, line) for number, line in enumerate(lines, 1)][::-1]


def _generate_request(rng: random.Random, key: int | str | None) -> dict:
    def sample_value(column: str) -> str | None:
        return rng.choice(
            MISSING_VALUES
            if rng.random() < 0.12
            else VALUES_BY_COLUMN.get(column, EDGE_CASE_STRINGS)
        )

    return {column: sample_value(column) for column in REQUEST_COLUMNS} | {
        "unique_key": key
    }


def _generate_archive_lines(rng: random.Random) -> list[str]:
    def format_csv_field(value: str | None) -> str:
        needs_quotes = value is not None and (
            value == "" or "," in value or value.startswith('"')
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    keys = [
        "10",
        "010",
        "13",
        "11",
        "11",
        "12",
        "x12",
        "",
        None,
        "1" * 19,
        " 14",
        *map(str, range(40)),
    ]
    records = [
        ",".join(map(format_csv_field, _generate_request(rng, key).values()))
        for key in keys
    ]
    header = ",".join(
        column.replace("_", " ").title() + " " for column in REQUEST_COLUMNS
    )
    malformed_lines = [
        "1,2,3",
        records[0] + ",extra",
        "," * 51 + '"open',
        "," * 51 + '"closed"late',
    ]
    return [
        header,
        *records,
        "",
        header,
        *malformed_lines,
        records[2],
        "," * 51,
        '"77"' + "," * 51,
    ]


def _generate_tax_lot(rng: random.Random, lot_id: int) -> dict:
    years = [
        "1880",
        "1899",
        " 1920\t",
        "1920",
        "1975",
        "2016",
        "0019",
        "0",
        "-1",
        "19x0",
        "12345",
        None,
    ]
    return {
        "lot_id": lot_id,
        "source_file": rng.choice(["QN.csv", "MN.csv", "007", "a b/c=d%20+.csv"]),
        "borough": rng.choice(["QN", "QN", "MN", "SI", "qn", "XX", None]),
        "address": rng.choice([*ADDRESSES, f"{lot_id} PINE ST", "", None]),
        "zip_code": rng.choice(ZIP_CODES),
        "year_built": rng.choice(years),
        "x_coord": rng.choice(["1", " 2 ", "N/A", "", "9223372036854775807"]),
        "y_coord": rng.choice(["1", "9223372036854775808"]),
        "units_res": rng.choice(EDGE_CASE_STRINGS),
    }


def _responses() -> list[tuple]:
    def build_response(table_id: str, column_specs: dict, stats_by_geoid: dict) -> str:
        columns = {
            key: {"name": name, "indent": indent}
            for key, (name, indent) in column_specs.items()
        }
        data = {geoid: {table_id: stats} for geoid, stats in stats_by_geoid.items()}
        return json.dumps(
            {"tables": {table_id: {"columns": columns}}, "data": data, "more": [1]}
        )

    def build_income_response(amounts: dict) -> str:
        stats_by_geoid = {
            geoid: {"estimate": {"B19013001": amount}}
            for geoid, amount in amounts.items()
        }
        return build_response("B19013", {"B19013001": ("Income", 0)}, stats_by_geoid)

    age_columns = {
        "B01001005": ("Female:", 3),
        "B01001001": (":Total:", 2),
        "B01001002": ("Male:", 3),
        "B01001003": ("Young: all", 5),
        "B01001004": ("Infant", 9),
        "B01001006": ("Young: all", 4),
    }
    counts = {
        "estimate": {"B01001003": 2, "B01001006": 3.5, "B01001004": None, "stray": 1}
    }
    bodies = [
        build_response(
            "B01001",
            {"B01001001": ("Old name", 0)},
            {"86000US00211": {"estimate": {"old": 1}}},
        ),
        build_response(
            "B01001",
            age_columns,
            {"86000US00211": counts | {"error": {"B01001003": 1}, "other": {}}},
        ),
        build_response(
            "B01001",
            age_columns,
            {"16000US3651000": counts, "86000US10001": {"error": {"stray": 2}}},
        ),
        build_income_response(
            {"86000US00211": 9, "86000US10001": 5, "14000USUS1": 5, "plain": 1}
        ),
        build_income_response({"86000US00211": None, "86000US10002": None}),
        build_income_response({"86000US10001": 77})[:-20],
        build_income_response({"86000US10001": 78}) + "}",
        *(
            '{"tables": {}, "data": {}, "error": "x"}',
            '{"tables": {}, "data": [], "error": {}}',
        ),
        *(
            '{"Tables": {}, "data": {}}',
            '{"error": null}',
            '{"error": "busy"} x',
            '{"error": false}',
        ),
        *("[]", '[{"tables": {}, "data": {}}]', "{'error': 'busy'}", "null", "", None),
    ]
    timestamp = datetime(2017, 4, 1, tzinfo=UTC)
    return [
        (response_id, timestamp, "B01001", body)
        for response_id, body in enumerate(bodies)
    ][::-1]
