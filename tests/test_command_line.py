"""Tests for running the CLI on user-supplied files. All input files are synthetic."""

import json
import math
import os
from datetime import datetime

import pytest

from tests.support import TABLES, override_conf, collect_sorted_rows
from wardlight import cli
from wardlight.sources.raw_files import read_lines, read_lots
from wardlight.sources.tables import REQUEST_COLUMNS, RESIDENT_COUNTS

LOT_HEADER = (
    "Borough,Block,ZipCode,Address,UnitsRes,NumFloors,YearBuilt,XCoord,YCoord\n"
)


@pytest.fixture
def run(spark):
    parser = cli.build_parser()
    return lambda *args: cli.run(spark, parser.parse_args(list(map(str, args))))


@pytest.fixture
def files(tmp_path):
    def make_csv_row(key, **fields):
        return ",".join(
            {"unique_key": key, **fields}.get(name, "") for name in REQUEST_COLUMNS
        )

    header = ",".join(REQUEST_COLUMNS).replace("complaint_descriptor", "descriptor")
    heating_fields = {
        "complaint_type": "HEATING",
        "city": "Astoria",
        "incident_zip": "00501",
    }
    export_lines = [
        header.replace("_", " ").title(),
        make_csv_row("7", incident_address='"1 main st, rear"', **heating_fields),
        make_csv_row("5", incident_address="2 Oak St", **heating_fields),
    ]
    contents = {
        "requests.csv": "\n".join(export_lines),
        "archive.csv": "\r\n".join([",".join(REQUEST_COLUMNS), *export_lines[1:]]),
        "QN.csv": LOT_HEADER
        + 'QN,1,00501,"1 MAIN ST, REAR",1,2,1920,1,1\nQN,2,,9 ELM ST,1,2,1920,,\n',
        "BX.csv": LOT_HEADER + "BX,1,10451,2 OAK ST,1,2,1990,1,1\n",
        "places.csv": "Queens, Astoria,,\n",
        "zips.tsv": "zip\ttype\n00501\tUNIQUE\n",
        "zips.txt": "00501\n10001\n",
        "income.csv": "ZIP/Loc Code,Median income\n00501,51000.0\n",
        "age.csv": f"ZIP,{','.join(RESIDENT_COUNTS)}\n00501{',8.0' * len(RESIDENT_COUNTS)}\n",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "answers").mkdir()
    for name, income in (("z.json", 1), ("a.json", 2)):
        data = {"86000US00501": {"B19013": {"estimate": {"B19013001": income}}}}
        path = tmp_path / "answers" / name
        path.write_text(json.dumps({"tables": {"B19013": {}}, "data": data}, indent=1))
        os.utime(path, (income, income))
    return tmp_path


def test_profile_lists_columns_when_none_are_specified(run, files):
    columns_df = run("profile", files / "requests.csv", "--output", files / "out")
    assert collect_sorted_rows(columns_df)[:2] == [
        (1, "Unique Key", "Unique_Key"),
        (2, "Created Date", "Created_Date"),
    ]
    assert not (files / "out").exists()


@pytest.mark.parametrize("zips", ["zips.tsv", "zips.txt"])
def test_profiles_csv_and_generates_report(run, files, zips):
    options = ("--zips", files / zips, "--output", files / "out")
    profile_df = run(
        "profile", files / "requests.csv", "Incident Zip", "Unique Key", "zip", *options
    )
    assert collect_sorted_rows(profile_df) == [
        (0, "Incident Zip", "00501", "int", "zip", "valid"),
        (0, "Unique Key", "7", "int", "zip", "invalid"),
        (1, "Incident Zip", "00501", "int", "zip", "valid"),
        (1, "Unique Key", "5", "int", "zip", "invalid"),
    ]
    report_df = run("report", files / "out/profile", "--output", files / "reports")
    assert (
        "column-statistics",
        "Incident Zip",
        "zip",
        "count_valid_semantic",
        2,
    ) in collect_sorted_rows(report_df)


@pytest.mark.parametrize(
    ("options", "key"), [((), "5"), (("--order-by", "Unique Key"), "7")]
)
def test_trace_resolves_profile_id_to_source_row(run, files, options, key):
    assert [
        row[:2]
        for row in collect_sorted_rows(
            run("trace", files / "requests.csv", 1, 9, *options)
        )
    ] == [(1, key)]


def test_row_order_is_preserved_across_input_splits(spark, run, files):
    path = files / "long.csv"
    path.write_text("n\n" + "".join(f"{n}\n" for n in range(5_000)))
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        profile_df = run(
            "profile",
            path,
            "n",
            "--zips",
            files / "zips.txt",
            "--output",
            files / "out",
        )
        assert collect_sorted_rows(profile_df.select("id", "value")) == [
            (n, str(n)) for n in range(5_000)
        ]
        assert [
            text for _, text in collect_sorted_rows(read_lines(spark, str(path)))
        ] == path.read_text().split()


@pytest.mark.parametrize("order", [(), ("--order-by", "same")])
def test_profile_and_trace_ids_match_across_file_and_partition_sizes(
    spark, run, files, order
):
    (files / "parts").mkdir()
    for name, numbers in (("a", range(700)), ("b", range(700, 3000))):
        (files / f"parts/{name}.csv").write_text(
            "n,same\n" + "".join(f"{n},x\n" for n in numbers)
        )
    for partition_size in ("3k", "128m"):
        with override_conf(spark, "spark.sql.files.maxPartitionBytes", partition_size):
            profile_df = run(
                "profile",
                files / "parts",
                "n",
                *order,
                "--output",
                files / partition_size,
            )
            assert collect_sorted_rows(profile_df.select("id", "value")) == [
                (n, str(n)) for n in range(3000)
            ]
            assert collect_sorted_rows(
                run("trace", files / "parts", 5, 2900, *order)
            ) == [(5, "5", "x"), (2900, "2900", "x")]


def test_typed_table_is_written_and_can_be_profiled_without_zip_list(
    run, files, caplog
):
    (files / "raw.csv").write_text(
        "Incident Zip,n,x.y,at\n00501, 1_0,-nan,1/2/2010 3:04:05 PM\n10001,N/A,2,\n"
    )
    typed_df = run("load_typed", files / "raw.csv", "--output", files / "typed")
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "timestamp_ntz",
    ]
    nan = pytest.approx(math.nan, nan_ok=True)
    assert collect_sorted_rows(typed_df) == [
        ("00501", 10, nan, datetime(2010, 1, 2, 15, 4, 5)),
        ("10001", None, 2.0, None),
    ]
    profile_df = run(
        "profile", files / "typed/inferred", "Incident Zip", "--output", files / "out"
    )
    assert [row[2:] for row in collect_sorted_rows(profile_df)] == [
        ("00501", "int", "zip", "n/a"),
        ("10001", "int", "zip", "n/a"),
    ]
    assert "not judged" in caplog.text


def test_rejects_unknown_file_format(spark, run, files):
    spark.range(3).write.orc(f"{files}/other")
    with pytest.raises(ValueError, match="name the file format"):
        run("profile", files / "other")


@pytest.mark.parametrize(
    ("options", "kept", "rejected"), [((), 2, 6), (("--line-breaks",), 3, 4)]
)
def test_ingest_counts_and_quarantines_malformed_lines_and_invalid_keys(
    spark, run, files, options, kept, rejected
):
    malformed_records = [
        "8,cut short",
        "9" + "," * 52,
        "x10" + "," * 51,
        "," * 51,
        '11,"two\nlines"' + "," * 50,
    ]
    (files / "dirty.csv").write_text(
        "\n".join([(files / "requests.csv").read_text(), *malformed_records])
    )
    counts_df = run(
        "ingest", files / "data", "--requests", files / "dirty.csv", *options
    )
    assert collect_sorted_rows(counts_df) == [
        ("rejected/service_requests", rejected),
        ("service_requests", kept),
    ]
    rejected_df = spark.read.parquet(f"{files}/data/rejected/service_requests").filter(
        "source_file LIKE '%dirty.csv'"
    )
    assert {row.line_text for row in rejected_df.collect()} >= set(
        malformed_records[:4]
    )


def test_write_commands_require_output_directory(run, files, capsys):
    with pytest.raises(SystemExit):
        run("load_typed_requests", files)
    assert "--output" in capsys.readouterr().err
    with pytest.raises(ValueError, match="output"):
        run("profile", files / "requests.csv", ":all")


def test_building_age_from_files(run, files):
    input_paths = (
        files / name for name in ("requests.csv", "places.csv", "QN.csv", "BX.csv")
    )
    rates_df = run("building_age", *input_paths, "--output", files / "out")
    assert collect_sorted_rows(rates_df) == [(1920, 2, 1, 0.5)]


def test_read_lots_ignores_path_order_but_requires_matching_headers(spark, files):
    paths = [str(files / name) for name in ("QN.csv", "BX.csv")]
    lots = collect_sorted_rows(read_lots(spark, paths).drop("lot_id"))
    assert [lot[:2] for lot in lots] == [
        ("BX.csv", "BX"),
        ("QN.csv", "QN"),
        ("QN.csv", "QN"),
    ]
    assert lots == collect_sorted_rows(read_lots(spark, paths[::-1]).drop("lot_id"))

    (files / "SI.csv").write_text(
        LOT_HEADER.replace("XCoord,YCoord", "YCoord,XCoord") + "SI,1,,,,,,1,2\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_lots(spark, [*paths, str(files / "SI.csv")]).collect()


def test_jobs_run_on_ingested_data(spark, run, files):
    data_dir = files / "data"
    sources = {
        "--requests": "requests.csv",
        "--archive": "archive.csv",
        "--neighborhoods": "places.csv",
        "--zips": "zips.tsv",
        "--census-responses": "answers",
        "--census-income": "income.csv",
        "--census-age": "age.csv",
    }
    options = [arg for flag, name in sources.items() for arg in (flag, files / name)]
    counts_df = run(
        "ingest", data_dir, *options, "--lots", files / "QN.csv", files / "BX.csv"
    )
    assert dict(collect_sorted_rows(counts_df))["tax_lots"] == 3
    for table in TABLES:
        assert (
            spark.read.parquet(table.path(data_dir)).dtypes
            == table.read(spark, data_dir).dtypes
        )
    assert collect_sorted_rows(run("heat_vs_income", data_dir)) == [
        ("00501", 51000.0, 8, 2, 0.25)
    ]
    output_args = ("--output", files / "out")
    assert collect_sorted_rows(run("census_income_table", data_dir, *output_args)) == [
        ("86000US00501", "00501", 2.0, 1)
    ]
    assert run("append_request_extracts", data_dir, *output_args).count() == 4


def test_job_parameters_are_exposed_as_cli_options(run, small_data, tmp_path):
    assert (
        run(
            "preview_requests_of_year", small_data, "--year", 2012, "--count", 2
        ).count()
        == 2
    )
    assert (
        run("validate_dates", small_data, "--start", "2030-01-01")
        .filter("is_valid = 'valid'")
        .isEmpty()
    )
    run("census_flatten", small_data, "--no-margins", "--save", tmp_path / "flat")
    saved_csv = "".join(part.read_text() for part in tmp_path.glob("flat/*.csv"))
    assert "B01001001" in saved_csv and "_moe" not in saved_csv


def test_saves_sorted_result_to_single_file(run, awkward_data, tmp_path):
    run(
        "heat_vs_income",
        awkward_data,
        "--sort",
        "income:desc",
        "zip_code",
        "--save",
        tmp_path / "a.csv",
    )
    first_fields = [
        line.split(",")[0] for line in (tmp_path / "a.csv").read_text().splitlines()
    ]
    assert first_fields == ["zip_code", "00211", "10003", "10001", "10002"]


def test_help_does_not_require_spark(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "heat_vs_income" in capsys.readouterr().out
