"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tests.support import (
    override_conf,
    get_physical_plan,
    recorded_plans,
    get_scanned_columns,
)
from wardlight.catalog import discover_jobs


def get_job_plan(spark, data_dir, job_name):
    return get_physical_plan(discover_jobs()[job_name](spark, data_dir))


def get_request_scan_columns(plan):
    """Return the set of columns read by each ``service_requests`` scan in the plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*?(\w+)\.parquet", plan, re.DOTALL)
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns, table in scans
        if table == "service_requests"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "validity_counts",
        "base_type_distribution",
        "dominant_base_types",
        "value_semantic_types",
        "most_common_values",
        "column_null_fractions",
        "infer_column_types",
        "approx_distinct_per_column",
        "approx_frequent_values",
        "requests_by_hour",
        "validate_date_order",
        "validate_street_in_address",
        "validate_state_plane",
        "repair_zips",
    ],
)
def test_reports_scan_once_without_python_udfs_or_cross_joins(spark, small_data, name):
    plan = get_job_plan(spark, small_data, name)
    assert len(get_request_scan_columns(plan)) == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("heat_vs_income", {"complaint_type", "incident_zip"}),
        ("heat_seasonality", {"complaint_type", "created_date", "city"}),
        (
            "complaints_vs_newest_building",
            {"complaint_type", "incident_address", "city"},
        ),
        ("validate_zips", {"unique_key", "incident_zip", "school_zip"}),
        ("approx_request_density", {"latitude", "longitude"}),
    ],
)
def test_unused_columns_are_pruned(spark, small_data, name, columns):
    assert get_request_scan_columns(get_job_plan(spark, small_data, name)) == [columns]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("clean_heat_complaints", "StringContains(complaint_type,HEAT)"),
        ("heating_by_day_of_year", "EqualTo(complaint_type,HEATING)"),
        ("lookup_requests", "In(unique_key"),
        ("preview_requests_of_year", "LessThanOrEqual(unique_key"),
    ],
)
def test_filters_are_pushed_down(spark, small_data, name, pushed):
    assert pushed in get_job_plan(spark, small_data, name)


@pytest.mark.parametrize(
    "name", ["complaints_vs_newest_building", "building_join_loss"]
)
def test_address_join_shuffles_each_side_once(spark, small_data, name):
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*?)\)", get_job_plan(spark, small_data, name)
        )
    assert sum("address" in keys for keys in shuffles) == 2


def run(spark, data_dir, job_name):
    with recorded_plans(spark) as plans:
        discover_jobs()[job_name](spark, data_dir)
    return plans


def test_profile_scans_only_key_column_for_range_bounds(spark, small_data):
    key_columns, all_columns = get_scanned_columns(
        run(spark, small_data, "profile_all_columns"), "service_requests"
    )
    assert key_columns == ["unique_key"] and len(all_columns) == 52


def test_data_quality_job_infers_cell_types_twice(spark, small_data):
    assert (
        sum(
            "infinity|inf|nan" in plan
            for plan in run(spark, small_data, "profile_and_report_extracts")
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    ["quarantine_invalid_requests", "validate_category_nesting", "complaint_trends"],
)
def test_jobs_that_reuse_requests_scan_them_once(spark, small_data, name):
    assert (
        len(get_scanned_columns(run(spark, small_data, name), "service_requests")) == 1
    )


def test_quarantine_writes_both_tables_without_sorting(spark, awkward_data):
    (write_plan,) = (
        plan
        for plan in run(spark, awkward_data, "quarantine_invalid_requests")
        if "WriteFiles" in plan
    )
    assert not re.search(r"\bSort\b", write_plan)


def test_upsert_validates_each_archive_line_once(spark, small_data):
    assert (
        sum(
            plan.count("{51}")
            for plan in run(spark, small_data, "upsert_request_extracts")
        )
        == 1
    )


def test_upsert_avoids_broadcast_and_shuffles_merged_rows_once(spark, awkward_data):
    plans = run(spark, awkward_data, "upsert_request_extracts")
    assert not any("BroadcastExchange" in plan for plan in plans)
    assert plans[-1].count("rangepartitioning") == 1


def test_name_lookup_tables_are_constant_folded(spark, small_data):
    assert "from_json" not in get_job_plan(spark, small_data, "value_semantic_types")


@pytest.mark.parametrize("name", ["census_flatten", "census_labels"])
def test_census_json_is_parsed_once(spark, small_data, name):
    assert get_job_plan(spark, small_data, name).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    ["borough_crosstab", "borough_shares", "top_addresses", "coordinate_histograms"],
)
def test_totals_and_empty_combinations_avoid_cross_joins(spark, small_data, name):
    assert not re.search("Cartesian|NestedLoop", get_job_plan(spark, small_data, name))
