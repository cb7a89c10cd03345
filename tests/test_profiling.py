"""Tests for profiling rules, dominant type inference and stored profiles."""

import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import override_conf, create_df, collect_sorted_rows, texts
from wardlight.functions.base_types import BaseType
from wardlight.operators import profiling
from wardlight.operators.city_rules import city_rules, date_rule
from wardlight.operators.columns import resolve_requested_columns, select_ranges
from wardlight.operators.reports import REPORTS
from wardlight.operators.rules import Rule, RuleSet, label_columns
from wardlight.plans.profiles import publish_reports, store_profile

VALUES_BY_LABEL = {
    ("int", "zip", "valid"): ["10001", "00501", "501", " +5_01\t", "0" * 30 + "501"],
    ("int", "zip", "invalid"): ["90210", "1", "99999"],
    ("int", "phone_num", "valid"): ["2125550100", "7185550100", "9175550100"],
    ("int", "phone_num", "invalid"): ["6465550100"],
    ("int", "undeterminable", "n/a"): [
        "0",
        "-5",
        "100000",
        "0125550100",
        "9" * 25,
        "2125550100 ",
    ],
    ("float", "coordinate", "valid"): ["40.50", "45.01", "-79.76", "-71.86", "4.1e1"],
    ("float", "coordinate", "invalid"): ["40.49", "0.0", "180.0", "-180.0"],
    ("float", "undeterminable", "n/a"): ["180.01", "1e5", "nan", "-inf", "-nan"],
    ("datetime", "date", "valid"): [
        "01/01/2009 12:00:00 AM",
        "1/1/2017 12:0:0 am",
        "1/5/2010 3:4:5 pm",
    ],
    ("datetime", "date", "invalid"): [
        "12/31/2008 11:59:59 PM",
        "01/01/2017 12:00:01 AM",
        "02/29/0000 01:00:00 AM",
    ],
    ("string", "borough", "valid"): ["queens", "STATEN ISLAND"],
    ("string", "school_region", "valid"): [
        "Region 10",
        "District 75",
        "Alternative Superintendency",
    ],
    ("string", "school_region", "invalid"): [
        "Region 11",
        "Region 07",
        "Regional Office",
        "Region 1\n",
    ],
    ("string", "school_num", "valid"): ["M123", "12A", "X012-34", "Q1 ééééé"],
    ("string", "school_num", "invalid"): ["123 MAIN STREET", "02/30/2010 01:00:00 AM"],
    ("string", "address_name", "valid"): [
        "1234 MAIN ST",
        "10001-1234",
        "1d",
        "12é",
        "Élan",
        "n/a",
        "-",
    ],
    ("string", "undeterminable", "n/a"): [
        "Unspecified",
        "N/A",
        "(40.7, -73.9)",
        " QUEENS",
        "",
        None,
    ],
}


@pytest.fixture(scope="module")
def rules(spark):
    return city_rules(
        create_df(spark, [(501,), (10001,), (10001,), (None,)], "zip_code int")
    )


def labels(df, rules):
    cells_df = label_columns(df, ["text"], rules, keep=["n"]).orderBy("n")
    return [(row.semantic_type, row.is_valid) for row in cells_df.collect()]


def test_values_are_labeled_by_first_matching_rule_for_base_type(spark, rules):
    expected = {
        value: label for label, values in VALUES_BY_LABEL.items() for value in values
    }
    actual = profiling.build_value_dictionary(
        texts(spark, expected).select("text"), rules
    ).collect()
    assert {
        row.value: (row.base_type, row.semantic_type, row.is_valid) for row in actual
    } == expected


def test_dominant_type_ties_resolve_to_narrower_type(spark):
    timestamp = "1/5/2010 3:4:5 pm"
    rows = [("x", "x", "x", None, None), ("1", "1.5", timestamp, timestamp, None)]
    df = create_df(spark, rows, "a string, b string, c string, d string, e string")
    assert collect_sorted_rows(profiling.find_dominant_types(df)) == [
        ("a", "int", 1, "int"),
        ("b", "float", 1, "float"),
        ("c", "datetime", 1, "datetime"),
        ("d", "datetime", 1, "datetime"),
        ("e", "string", 2, None),
    ]


@pytest.mark.parametrize(
    ("nulls_vote", "zip_label", "null_label"),
    [(True, "unknown", "undeterminable"), (False, "zip", "unknown")],
)
def test_nulls_determine_dominant_type_of_sparse_column_unless_excluded(
    spark, rules, nulls_vote, zip_label, null_label
):
    df = texts(spark, ["10001", None, None]).select("text")
    cells_df, profile_counts_df = profiling.profile(
        df, ["text"], rules, nulls_vote=nulls_vote
    )
    assert collect_sorted_rows(cells_df.select("id", "semantic_type")) == [
        (0, zip_label),
        (1, null_label),
        (2, null_label),
    ]
    counts_df = profiling.count_labels(df, rules, nulls_vote=nulls_vote)
    assert (
        collect_sorted_rows(counts_df)
        == collect_sorted_rows(profile_counts_df)
        == collect_sorted_rows(cells_df.groupBy(*profiling.LABEL_COLUMNS).count())
    )


def test_profile_supports_arbitrary_column_names(spark, rules, tmp_path):
    names = [
        "id",
        "value",
        "position",
        "texts",
        "key",
        "X Coordinate (State Plane)",
        "a.b",
        "it`s",
    ]
    df = spark.range(2).select(*((F.col("id") + 501).alias(name) for name in names))
    cells_df = store_profile(df, [":all"], rules, f"{tmp_path}/profile", order_by="a.b")
    assert collect_sorted_rows(
        cells_df.select("id", "column_name", "is_valid")
    ) == sorted(
        (row_id, name, validity)
        for row_id, validity in enumerate(["valid", "invalid"])
        for name in names
    )


def test_query_planning_scales_to_many_computed_columns(spark, rules):
    df = spark.range(3).selectExpr(
        *(f"nullif(id, {n}) + {n} AS c{n}" for n in range(300))
    )
    assert profiling.count_labels(df, rules).agg(F.sum("cells")).first()[0] == 900


def test_unknown_columns_are_logged_once(caplog):
    with caplog.at_level(logging.WARNING):
        assert resolve_requested_columns(
            ["a", "b", "c"], ["c", "B", "a", "c", "B"]
        ) == ["a", "c"]
        assert resolve_requested_columns(["a", "b"], ["b", ":all"]) == ["a", "b"]
    assert [record.args for record in caplog.records] == [("B",)]


def test_selecting_no_known_columns_returns_no_cells(spark, rules, tmp_path):
    df = texts(spark, ["1"])
    assert store_profile(df, ["other"], rules, f"{tmp_path}/profile").count() == 0
    assert label_columns(df, [], rules).count() == 0


def test_empty_selection_lists_columns_and_writes_nothing(spark, rules, tmp_path):
    columns_df = store_profile(texts(spark, ["1"]), [], rules, f"{tmp_path}/profile")
    assert collect_sorted_rows(columns_df) == [(1, "n", "n"), (2, "text", "text")]
    assert not any(tmp_path.iterdir())


def test_selects_columns_by_position_range(spark):
    df = spark.range(1).selectExpr(*(f"id AS {name}" for name in "abcde"))
    assert select_ranges(df, (4, 5), (1, 1)).columns == ["d", "e", "a"]
    with pytest.raises(ValueError, match="no range"):
        select_ranges(df, (4, 6))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_supports_custom_rules_missing_value_tokens_and_domains(spark, threshold):
    colours_df = create_df(spark, [("RED",), ("RED",), ("BLUE",)], "colour string")
    custom_rules = [
        Rule(
            "even",
            base_type=BaseType.INT,
            matches=[lambda cell: cell.text.rlike("[02468]$")],
        ),
        Rule("never", matches=[lambda cell: F.lit(None).cast("boolean")]),
        Rule(
            "colour",
            read=F.upper,
            domain=colours_df,
            valid_if=[lambda cell: cell.listed],
        ),
    ]
    df = texts(spark, ["12", "red", "N/A", "?", None])
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        actual = labels(df, RuleSet(custom_rules, missing=["?"]))
    unmatched = ("undeterminable", "n/a")
    assert actual == [
        ("even", "valid"),
        ("colour", "valid"),
        ("colour", "invalid"),
        unmatched,
        unmatched,
    ]


def test_date_range_and_format_are_configurable(spark):
    rule = date_rule(datetime(2020, 3, 1), datetime(2020, 3, 31), "yyyy-MM-dd")
    df = texts(
        spark, ["2020-02-29", "2020-03-01", "2020-03-31", "2020-04-01", "2020-03-32"]
    )
    actual = labels(df, RuleSet([rule], time_format="yyyy-MM-dd"))
    assert [validity for _, validity in actual] == [
        "invalid",
        "valid",
        "valid",
        "invalid",
        "n/a",
    ]


def test_stored_profile_supports_custom_reports(spark, rules, tmp_path):
    df = texts(spark, ['a,"b"\nid,column_name', "", None]).select("text")
    store_profile(df, [":all"], rules, f"{tmp_path}/profile")

    def compute_avg_lengths(profile):
        return profile.cells.groupBy("column_name").agg(
            F.avg(F.length("value")).alias("length")
        )

    reports = {**REPORTS, "lengths": compute_avg_lengths}
    metrics_df = publish_reports(
        spark, f"{tmp_path}/profile", f"{tmp_path}/reports", reports
    )
    assert {("lengths", "text", "all", "length", 10.0)} <= set(
        collect_sorted_rows(metrics_df)
    )
    assert {
        ("base-type-aggregate", "text", "string", "frequency_percentile", 100.0)
    } <= set(collect_sorted_rows(metrics_df))
    assert {folder.name for folder in (tmp_path / "reports").iterdir()} == set(reports)
    headers = {
        part.read_text().split("\n")[0] for part in tmp_path.glob("profile/*.csv")
    }
    assert headers == {"id,column_name,value,base_type,semantic_type,is_valid"}
