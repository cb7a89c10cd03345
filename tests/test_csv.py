"""Tests for CSV file I/O and line parsing. All malformed input is synthetic."""

import csv
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    create_df,
    sort_rows,
    lines,
    collect_sorted_rows,
    texts,
    write_tables,
)
from wardlight.plans.lookups import load_building_files, read_building_folders
from wardlight.plans.profiles import profile_standalone_csv
from wardlight.sources.csv_files import store_csv, write_csv, write_csv_file
from wardlight.sources.csv_lines import CsvLines

CHARACTERS = [
    "",
    "a",
    ",",
    '"',
    "\\",
    " ",
    "\n",
    "\r",
    "#",
    "\0",
    "é",
    "\ufeff",
    "\uffff",
]
VALUES = [
    None,
    "text",
    "null",
    *sorted({"".join(chars) for chars in product(CHARACTERS, repeat=3)}),
]


def split_record(line):
    """Split a CSV line into fields with a sequential scan, or return None if its quoting is malformed."""
    fields, rest = [], line + ","
    while rest:
        if not rest.startswith('"'):
            field, rest = rest.split(",", 1)
        else:
            field, rest = "", rest[1:]
            while not rest.startswith('",'):
                if not rest or (rest[0] == '"' and not rest.startswith('""')):
                    return None
                field = field + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            rest = rest[2:]
        fields.append(field or None)
    return fields


@pytest.mark.parametrize("single_file", [False, True])
def test_round_trip_preserves_all_values(spark, tmp_path, single_file):
    df = texts(spark, VALUES).selectExpr("text AS first", "n", "text")
    stored_df = store_csv(df, f"{tmp_path}/out", single_file=single_file)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(df)


def test_empty_strings_can_be_read_as_null(spark, tmp_path):
    stored_df = store_csv(
        texts(spark, ["", None, " "]), f"{tmp_path}/out", keep_empty=False
    )
    assert collect_sorted_rows(stored_df) == [(0, None), (1, None), (2, " ")]


@pytest.mark.parametrize("values", [[], VALUES])
def test_single_file_output_is_standard_csv_with_one_header(spark, tmp_path, values):
    write_csv_file(texts(spark, values).repartition(5), f"{tmp_path}/one.csv", ["n"])
    with open(tmp_path / "one.csv", newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["n", "text"],
            *([str(n), v or ""] for n, v in enumerate(values)),
        ]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["one.csv"]


def test_wide_table_is_split_into_part_files_for_parallel_reads(spark, tmp_path):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "id", *(f"'x' AS c{n}" for n in range(51))
    )
    stored_df = store_csv(df, f"{tmp_path}/out")
    row_counts = [
        len(part.read_text().splitlines()) - 1 for part in tmp_path.glob("out/part-*")
    ]
    assert sum(row_counts) == stored_df.select("id").distinct().count() == 200_000
    assert max(row_counts) < 100_000


def test_writers_do_not_overwrite_existing_paths(spark, tmp_path):
    (tmp_path / "taken").write_text("mine")
    with pytest.raises(AnalysisException):
        write_csv(texts(spark, ["a"]), f"{tmp_path}/taken")
    with pytest.raises(FileExistsError):
        write_csv_file(texts(spark, ["a"]), f"{tmp_path}/taken")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


def test_parsed_and_malformed_lines_match_reference_parser(spark):
    data_lines = [
        "".join(chars)
        for size in range(1, 7)
        for chars in product('a,"\\\n', repeat=size)
    ]
    df = create_df(
        spark, enumerate(["x,y,z", *data_lines]), "line_no bigint, line_text string"
    )
    csv_lines = CsvLines(df, ["x", "y", "z"])
    expected = {
        line_no: split_record(line) or [] for line_no, line in enumerate(data_lines, 1)
    }
    assert collect_sorted_rows(csv_lines.records("line_no")) == [
        (n, *expected[n]) for n in expected if len(expected[n]) == 3
    ]
    assert collect_sorted_rows(csv_lines.malformed()) == [
        (n, data_lines[n - 1]) for n in expected if len(expected[n]) != 3
    ]


def test_headers_and_empty_lines_are_skipped(spark):
    long_text = 'say ""no"", ' * 50_000
    csv_lines = CsvLines(
        lines(spark, "A , b", "1,2", "", "A , b", "1,2", f'3,"{long_text}"'), ["a", "b"]
    )
    expected = [("1", "2"), ("1", "2"), ("3", long_text.replace('""', '"'))]
    assert collect_sorted_rows(csv_lines.records()) == sort_rows(expected)
    assert csv_lines.malformed().count() == 0
    assert collect_sorted_rows(csv_lines.header_fields()) == [
        (1, "A", "A"),
        (2, "b", "b"),
    ]


def test_standalone_csv_profile_uses_header_names(spark, tmp_path, caplog):
    archive = [
        (9, '0,"a,b"'),
        (1, " Zip ,Zip"),
        (4, "00501,"),
        (5, "1,2,3"),
        (6, " Zip ,Zip"),
        (7, "x,bronx"),
    ]
    cells_df = profile_standalone_csv(
        spark, write_tables(tmp_path, archive_lines=archive), output=f"{tmp_path}/out"
    )
    assert collect_sorted_rows(cells_df) == [
        (0, 1, "Zip", "00501", "int", "zip", "n/a"),
        (0, 2, "Zip", None, "string", "undeterminable", "n/a"),
        (1, 1, "Zip", "x", "string", "unknown", "n/a"),
        (1, 2, "Zip", "bronx", "string", "borough", "valid"),
        (2, 1, "Zip", "0", "int", "undeterminable", "n/a"),
        (2, 2, "Zip", "a,b", "string", "address_name", "valid"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/malformed")) == [
        (5, "1,2,3")
    ]
    assert "Set 1 lines aside" in caplog.text and "not judged" in caplog.text


def test_tax_lot_file_with_mismatched_header_is_rejected(spark, small_data, tmp_path):
    load_building_files(spark, small_data, output=str(tmp_path))
    part = next(tmp_path.glob("tax_lots/*/*.csv"))
    part.with_name("swapped.csv").write_text(
        part.read_text().replace("borough,address", "address,borough")
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_building_folders(spark, f"{tmp_path}/tax_lots").collect()
