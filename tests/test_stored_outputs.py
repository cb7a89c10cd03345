"""Tests for job outputs, idempotent reruns and failure recovery."""

import gzip
import shutil
import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import (
    assert_same_rows,
    override_conf,
    run_reference_query,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from wardlight.operators.extracts import FieldMismatchError, union_by_name, upsert
from wardlight.plans import extracts, profiles
from wardlight.plans.buildings import complaints_vs_building_age
from wardlight.plans.lookups import load_zip_domain
from wardlight.plans.validation import (
    quarantine_invalid_requests,
    read_validated_requests,
)
from wardlight.sources.scratch import (
    materialize_compressed,
    resolve_output_folder,
    get_checkpoint_folder,
)
from wardlight.sources.tables import REQUEST_COLUMNS, REQUESTS
from wardlight.sources.versions import VersionedFolder

HEADER = (1, ",".join(REQUEST_COLUMNS))
PROFILE_HEADER = "id,column_name,value,base_type,semantic_type,is_valid"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_after(function):
    def wrapper(*args, **kwargs):
        function(*args, **kwargs)
        raise SimulatedJobFailure

    return wrapper


def get_commit_statuses(folder):
    """Return whether each version in the folder is committed, oldest first."""
    return [(version / "_COMMITTED").exists() for version in sorted(folder.iterdir())]


def write_exports(folder, *requests):
    archive = [HEADER, *((key + 1, f"{key},old" + "," * 50) for key in (1, 2))]
    updates = [{"unique_key": key, "created_date": text} for key, text in requests]
    return write_tables(folder, archive_lines=archive, service_requests=updates)


def test_latest_ignores_uncommitted_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.latest() is None
    first = folder.commit("a", Mock())
    with pytest.raises(SimulatedJobFailure):
        folder.commit("b", fail_after(lambda path: Path(path, "half").touch()))
    assert (
        folder.latest() == folder.ensure("a", Mock(side_effect=AssertionError)) == first
    )
    assert folder.ensure("b", Mock()) == folder.latest() != first
    assert get_commit_statuses(tmp_path) == [True, False, True]


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).commit("earlier", Mock())
    folder = VersionedFolder(spark, str(tmp_path), retain=2)
    for label in "abcd":
        folder.commit(label, Mock())
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "000001-earlier",
        "000004-c",
        "000005-d",
    ]


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_materialize_compressed_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    materialized_df = materialize_compressed(spark.range(1000).repartition(4))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert collect_sorted_rows(materialized_df) == [(n,) for n in range(1000)]
    assert all(file.endswith(".zstd.parquet") for file in materialized_df.inputFiles())


def test_cluster_requires_checkpoint_folder():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)


@pytest.mark.parametrize("columns", [REQUEST_COLUMNS[::-1], REQUEST_COLUMNS[:-1]])
def test_export_schema_mismatch_raises_before_any_write(spark, tmp_path, columns):
    data = write_tables(tmp_path / "data", archive_lines=[(1, ",".join(columns))])
    with pytest.raises(FieldMismatchError):
        extracts.append_request_extracts(spark, data, output=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_append_is_idempotent_until_an_export_changes(spark, tmp_path):
    data = write_exports(tmp_path / "data", (2, "new"))
    output = f"{tmp_path}/out"
    for _ in range(2):
        assert extracts.append_request_extracts(spark, data, output=output).count() == 3
    write_exports(tmp_path / "data", (2, "new"), (3, "new"))
    assert extracts.append_request_extracts(spark, data, output=output).count() == 4
    count_files = sorted(tmp_path.glob("out/combined/*/row_count.txt"))
    assert [path.read_text() for path in count_files] == ["3\n", "4\n"]


def test_union_by_name_fills_missing_columns_with_nulls(spark):
    left_df = create_df(spark, [(1, 2)], "a int, b int")
    right_df = create_df(spark, [(3, 4)], "c int, a int")
    assert collect_sorted_rows(union_by_name(left_df, right_df, left_df)) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]


@pytest.mark.parametrize("copies", [1, 3, 1500])
def test_upsert_deduplicates_updates_and_sorts_by_key(spark, copies):
    existing = [
        (None, "archive"),
        (1, "archive"),
        (2, "archive"),
        (3, "inserted"),
        (4, "replaced"),
    ]
    target_df = create_df(
        spark,
        [(key, "old", origin) for key, origin in existing],
        "key int, text string, origin string",
    )
    updates = [(key, "new") for key in (None, 0, 2, 3) * copies + (4, 5)]
    merged_df = upsert(
        target_df, create_df(spark, updates, "key int, text string"), "key"
    )
    assert list(map(tuple, merged_df.collect())) == [
        (None, "old", "archive"),
        (None, "new", "inserted"),
        (0, "new", "inserted"),
        (1, "old", "archive"),
        (2, "new", "replaced"),
        (3, "new", "inserted"),
        (4, "new", "replaced"),
        (5, "new", "inserted"),
    ]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    data = write_exports(tmp_path / "data", (2, None), (3, "new"), (3, "new"))
    output = f"{tmp_path}/out"

    def collect_requests(df):
        return collect_sorted_rows(df.select("unique_key", "created_date", "origin"))

    expected = [(1, "old", "archive"), (2, None, "replaced"), (3, "new", "inserted")]
    assert (
        collect_requests(extracts.upsert_request_extracts(spark, data, output=output))
        == expected
    )

    newer_data = write_exports(
        tmp_path / "newer", (2, "newer"), (3, "new"), (4, "newer")
    )
    shutil.copyfile(REQUESTS.path(newer_data), REQUESTS.path(data))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(extracts, "upsert", fail_after(extracts.upsert))
        extracts.upsert_request_extracts(spark, data, output=output)
    latest_version = VersionedFolder(spark, f"{output}/requests").latest()
    assert (
        collect_requests(extracts.read_keyed_version(spark, latest_version)) == expected
    )

    expected = [
        expected[0],
        (2, "newer", "replaced"),
        expected[2],
        (4, "newer", "inserted"),
    ]
    for _ in range(2):
        assert (
            collect_requests(
                extracts.upsert_request_extracts(spark, data, output=output)
            )
            == expected
        )
    assert get_commit_statuses(tmp_path / "out/requests") == [True, True, False, True]


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    expected = {key: "first" for key in range(0, 60, 2)} | {1: "first"}
    data = write_exports(tmp_path / "data", *expected.items())
    output = f"{tmp_path}/out"
    with override_conf(spark, "spark.sql.files.maxRecordsPerFile", "4"):
        extracts.upsert_request_extracts(spark, data, output=output)

    for updates, max_rows_written in [
        ({30: "second", 99: "second"}, 5),
        ({11: "third"}, 1),
        ({}, 0),
        ({30: None}, 5),
    ]:
        shutil.copyfile(
            REQUESTS.path(write_exports(tmp_path / "newer", *updates.items())),
            REQUESTS.path(data),
        )
        merged_df = extracts.upsert_request_extracts(spark, data, output=output)
        expected |= updates
        assert collect_sorted_rows(
            merged_df.select("unique_key", "created_date")
        ) == sorted(expected.items())
        written_df = spark.read.parquet(
            f"{VersionedFolder(spark, f'{output}/requests').latest().path}/rows"
        )
        assert len(updates) <= written_df.count() <= max_rows_written

    copy_path = shutil.copytree(f"{output}/requests", f"{tmp_path}/copy")
    copied_df = extracts.read_keyed_version(
        spark, VersionedFolder(spark, copy_path).latest()
    )
    assert copied_df.count() == len(expected) and all(
        copy_path in file for file in copied_df.inputFiles()
    )


def test_later_exports_take_precedence_over_changed_archive(spark, tmp_path):
    data = write_exports(tmp_path / "data", (2, "new"), (3, "new"))
    output = f"{tmp_path}/out"
    extracts.upsert_request_extracts(spark, data, output=output)
    archive = [HEADER, *((key, f"{key},revised" + "," * 50) for key in (3, 5))]
    write_tables(
        tmp_path / "data", archive_lines=archive, service_requests=[{"unique_key": 4}]
    )
    merged_df = extracts.upsert_request_extracts(spark, data, output=output)
    assert collect_sorted_rows(
        merged_df.select("unique_key", "created_date", "origin")
    ) == [
        (2, "new", "inserted"),
        (3, "new", "replaced"),
        (4, None, "inserted"),
        (5, "revised", "archive"),
    ]


def test_read_raises_on_missing_schema_column(spark, small_data, tmp_path):
    REQUESTS.read(spark, small_data).drop("city").write.parquet(
        REQUESTS.path(str(tmp_path))
    )
    with pytest.raises(ValueError, match="lacks the columns city"):
        REQUESTS.read(spark, str(tmp_path))


def test_malformed_and_keyless_archive_lines_are_quarantined(
    spark, awkward_data, tmp_path
):
    extracts.upsert_request_extracts(spark, awkward_data, output=str(tmp_path))
    extracts.read_archive_csv(spark, awkward_data, output=str(tmp_path))
    version_path = f"{tmp_path}/requests/000001-archive"
    keyless_df = spark.read.parquet(f"{version_path}/without_key").select("unique_key")
    assert collect_sorted_rows(keyless_df) == [
        (None,),
        (None,),
        (None,),
        (" 14",),
        ("1" * 19,),
        ("x12",),
    ]
    malformed = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/malformed"))
    assert len(malformed) == 4 and malformed[0][1] == "1,2,3"
    assert malformed == collect_sorted_rows(
        spark.read.parquet(f"{version_path}/malformed")
    )


def read_stored_cells(spark, folder):
    return profiles.read_profile(
        spark, f"{VersionedFolder(spark, f'{folder}/profile').latest().path}/cells"
    )


@pytest.fixture(scope="module")
def undisturbed_cells(spark, small_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("undisturbed")
    profiles.profile_and_report_extracts(spark, small_data, output=str(folder))
    return read_stored_cells(spark, folder).toArrow()


@pytest.mark.parametrize(
    ("module", "step", "stopped_in"),
    [
        (extracts, "write_csv", "combined"),
        (profiles, "write_csv", "profile"),
        (profiles, "store_csv", "reports"),
    ],
)
def test_quality_pipeline_resumes_from_failed_stage_with_same_output(
    spark,
    small_data,
    undisturbed_cells,
    tmp_path,
    monkeypatch,
    module,
    step,
    stopped_in,
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(module, step, fail_after(getattr(module, step)))
        profiles.profile_and_report_extracts(spark, small_data, output=str(tmp_path))
    for _ in range(2):
        with override_conf(spark, "spark.sql.files.maxPartitionBytes", "16k"):
            report_df = profiles.profile_and_report_extracts(
                spark, small_data, output=str(tmp_path)
            )
        assert_same_rows(
            report_df, run_reference_query("profile_and_report_extracts", small_data)
        )
    for stage in ("combined", "profile", "reports"):
        assert get_commit_statuses(tmp_path / stage) == (
            [False, True] if stage == stopped_in else [True]
        )
    assert_same_rows(read_stored_cells(spark, tmp_path), undisturbed_cells)


def test_new_zip_list_rebuilds_profile_but_not_combined_rows(
    spark, tmp_path, small_data
):
    data = write_exports(tmp_path / "data", (2, "new"))
    output = tmp_path / "out"
    profiles.profile_and_report_extracts(spark, data, output=str(output))
    shutil.copyfile(
        f"{small_data}/state_zip_lines.parquet", f"{data}/state_zip_lines.parquet"
    )
    profiles.profile_and_report_extracts(spark, data, output=str(output))
    assert [
        len(get_commit_statuses(output / stage))
        for stage in ("combined", "profile", "reports")
    ] == [1, 2, 2]


@pytest.mark.parametrize(
    ("compression", "suffix"), [(None, "csv"), ("gzip", "csv.gz"), ("lz4", "csv.lz4")]
)
def test_stored_profile_round_trips_every_cell(
    spark, awkward_data, tmp_path, compression, suffix
):
    profiles.profile_all_columns(
        spark, awkward_data, compression=compression, output=str(tmp_path)
    )
    assert any(tmp_path.glob(f"profile/part-*.{suffix}"))
    stored_df = profiles.read_profile(spark, f"{tmp_path}/profile")
    assert_same_rows(
        stored_df, run_reference_query("profile_all_columns", awkward_data)
    )


def read_gzipped_headers(folder):
    return {
        gzip.decompress(part.read_bytes()).decode().split("\n")[0]
        for part in folder.glob("part-*")
    }


@pytest.mark.parametrize(
    "job", [profiles.profile_all_columns, profiles.profile_requested_columns]
)
def test_profile_is_gzipped_by_default(spark, tmp_path, job):
    cells_df = job(
        spark, write_exports(tmp_path / "data", (2, "new")), output=str(tmp_path)
    )
    assert read_gzipped_headers(tmp_path / "profile") == {PROFILE_HEADER}
    assert collect_sorted_rows(
        profiles.read_profile(spark, f"{tmp_path}/profile")
    ) == collect_sorted_rows(cells_df)


def test_quality_pipeline_compresses_combined_rows_and_profile(spark, tmp_path):
    profiles.profile_and_report_extracts(
        spark, write_exports(tmp_path / "data", (2, "new")), output=str(tmp_path)
    )
    assert read_gzipped_headers(next(tmp_path.glob("combined/*/rows"))) == {
        ",".join(REQUEST_COLUMNS)
    }
    assert read_gzipped_headers(next(tmp_path.glob("profile/*/cells"))) == {
        PROFILE_HEADER
    }
    assert read_stored_cells(spark, tmp_path).count() == 3 * len(REQUEST_COLUMNS)


def test_uncompressed_reports_are_published_from_compressed_profile(spark, tmp_path):
    data = write_exports(tmp_path / "data", (2, 'a,"b"\nc'), (3, None))
    report_df = profiles.publish_profile_reports(spark, data, output=str(tmp_path))
    assert read_gzipped_headers(tmp_path / "profile") == {PROFILE_HEADER}
    assert {part.suffix for part in tmp_path.glob("reports/*/part-*")} == {".csv"}
    assert_same_rows(report_df, run_reference_query("publish_profile_reports", data))


def test_accepted_and_quarantined_rows_reconcile_with_source(
    spark, small_data, tmp_path
):
    quarantine_invalid_requests(spark, small_data, output=str(tmp_path))
    validated = read_validated_requests(spark, str(tmp_path))
    accepted = collect_sorted_rows(validated.accepted)
    quarantined = collect_sorted_rows(
        validated.quarantined.drop("failed_columns", "failures")
    )
    assert accepted and quarantined
    assert Counter(accepted + quarantined) == Counter(
        collect_sorted_rows(REQUESTS.read(spark, small_data))
    )


def test_reduced_extract_exports_to_single_file(spark, awkward_data, tmp_path):
    exported_df = extracts.export_reduced_requests(
        spark, awkward_data, single_file=True, output=str(tmp_path)
    )
    assert_same_rows(
        exported_df, run_reference_query("export_reduced_requests", awkward_data)
    )
    assert (tmp_path / "reduced_requests.csv").read_text().count("unique_key") == 1


def test_building_age_csv_is_sorted_by_year(spark, small_data, tmp_path):
    rates_df = complaints_vs_building_age(spark, small_data, output=str(tmp_path))
    header, *lines = (
        (tmp_path / "complaints_vs_building_age.csv").read_text().splitlines()
    )
    assert header == "year_built,total,complaints,complaints_per_building"
    assert [int(line.split(",")[0]) for line in lines] == [
        row[0] for row in collect_sorted_rows(rates_df)
    ]


def test_zip_list_has_one_code_per_line(spark, awkward_data, tmp_path):
    load_zip_domain(spark, awkward_data, output=str(tmp_path))
    contents = "".join(part.read_text() for part in tmp_path.glob("zip_codes/part-*"))
    assert sorted(contents.splitlines()) == ["00211", "10001"]
