"""Tests for histograms, correlations, regressions, sketches and type inference."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import run_reference_query, create_df, collect_sorted_rows
from wardlight.operators.column_stats import (
    cast_to_inferred_types,
    estimate_distinct,
    estimate_frequent_values,
)
from wardlight.operators.statistics import (
    compute_correlation_matrix,
    compute_histograms,
    linear_regression_aggs,
    fit_poisson_trends,
)
from wardlight.plans.buildings import building_age_rate_model
from wardlight.plans.exploration import (
    approx_distinct_per_column,
    approx_frequent_values,
)
from wardlight.plans.lookups import load_typed_lots


def test_histogram_assigns_integers_on_an_edge_to_the_next_bin(spark):
    years_df = spark.range(1880, 2051).selectExpr("int(id) AS year")
    expected = Counter(
        min((year - 1880) * 136 // 170, 135) + 1 for year in range(1880, 2051)
    )
    assert (
        dict(
            compute_histograms(years_df, ["year"], 136)
            .select("bin_no", "count")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "values",
    [
        [n / 10 for n in range(11)],
        [40.5 + n / 100 for n in range(71)],
        [3.0, 3.0],
        [-1.7e308, 0.0, 1.7e308],
    ],
)
def test_histogram_counts_match_reported_bin_edges(spark, values):
    df = create_df(
        spark, [(value, None) for value in (*values, None)], "v double, nothing double"
    )
    bins = collect_sorted_rows(compute_histograms(df, ["v", "nothing"], 10))
    assert [(name, bin_no) for name, bin_no, *_ in bins] == [
        ("v", n) for n in range(1, 11)
    ]
    assert sum(count for *_, count in bins) == len(values)
    for _, bin_no, lower, upper, count in bins:
        assert count == sum(
            lower <= value and (value < upper or bin_no == 10) for value in values
        )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1, 2.0, 0.1),
        (2, 1.0, 0.1),
        (3, 7.0, 0.1),
        (40, None, 0.1),
        (None, 9.0, None),
    ]
    df = create_df(spark, rows, "a int, b double, constant double")
    actual = {
        (a, b): r for a, b, r in compute_correlation_matrix(df, df.columns).collect()
    }
    assert (
        actual["a", "b"]
        == actual["b", "a"]
        == pytest.approx(np.corrcoef([1, 2, 3], [2, 1, 7])[0, 1])
    )
    assert actual["a", "a"] == actual["b", "b"] == 1
    assert [r for pair, r in actual.items() if "constant" in pair] == [None] * 5


def test_linear_regression_requires_two_distinct_x_values(spark):
    points = {
        "rising": [(0, 1), (1, 3), (2, 5)],
        "flat": [(0, 2), (1, 2)],
        "upright": [(1, 0), (1, 1), (2, None)],
    }
    df = create_df(
        spark,
        [(k, *p) for k in points for p in points[k]],
        "name string, x double, y double",
    )
    assert collect_sorted_rows(
        df.groupBy("name").agg(*linear_regression_aggs(F.col("x"), F.col("y")))
    ) == [
        ("flat", 2, 0.0, 2.0, None),
        ("rising", 3, 2.0, 1.0, 1.0),
        ("upright", 2, None, None, None),
    ]


def test_poisson_trends_match_closed_form_or_are_null_without_an_mle(spark):
    groups = {
        "doubling": [(0, 5, 10), (1, 3, 12), (2, 1, 8)],
        "steep": [(0, 1, 10**6), (0.1, 10**3, 1)],
        "middle": [(-1, 1, 0), (0, 1, 6), (1, 1, 0)],
        "none": [(0, 1, 0), (1, 1, 0)],
        "first": [(0, 1, 4), (1, 1, 0)],
        "last": [(0, 1, 0), (1, 1, 2), (1, 1, 2)],
    }
    schema = "name string, x double, exposure bigint, events bigint"
    df = create_df(
        spark, [(name, *row) for name in groups for row in groups[name]], schema
    )
    fits = fit_poisson_trends(df, "name", F.col("x"), "exposure", "events").collect()
    assert {fit.name: (fit.rate, fit.factor) for fit in fits} == {
        "doubling": pytest.approx((2, 2)),
        "steep": pytest.approx((1e6, 1e-90), rel=1e-9, abs=0),
        "middle": pytest.approx((2, 1)),
        **dict.fromkeys(["none", "first", "last"], (None, None)),
    }


def test_rate_model_solves_likelihood_equations(spark, data_dir):
    complaints = run_reference_query(
        "link_complaints_keep_unmatched", data_dir
    ).to_pylist()
    counts = Counter((row["borough"], row["address"]) for row in complaints)
    buildings = run_reference_query("newest_building_per_address", data_dir).to_pandas()
    buildings = buildings.dropna(subset=["borough", "address"]).query(
        "year_built >= 1880"
    )
    fits = {
        fit.borough: fit for fit in building_age_rate_model(spark, data_dir).collect()
    }
    assert fits.keys() == set(buildings["borough"])
    for borough, group in buildings.groupby("borough"):
        fit, x = fits[borough], (group["year_built"].to_numpy() - 1950) / 10
        observed = np.array([counts[borough, address] for address in group["address"]])
        assert (fit.buildings, fit.complaints) == (len(group), observed.sum())
        if observed.sum() in (
            observed[x == x.min()].sum(),
            observed[x == x.max()].sum(),
        ):
            assert (fit.rate_1950, fit.decade_factor) == (None, None)
        else:
            residuals = observed - fit.rate_1950 * fit.decade_factor**x
            assert (residuals.sum(), residuals @ x) == pytest.approx((0, 0), abs=1e-7)


def assert_sketches_match_counts(counts, distinct, frequent):
    """Check sketch estimates against ``counts``, the exact counts by column and value, including nulls."""
    column_names = {name for name, _ in counts}
    row_count = sum(counts.values()) / len(column_names)
    assert sorted(row.column_name for row in distinct) == sorted(column_names)
    for name, non_null_count, estimate in distinct:
        value_counts = [
            n
            for (column, value), n in counts.items()
            if column == name and value is not None
        ]
        assert non_null_count == sum(value_counts)
        assert abs(estimate - len(value_counts)) <= max(2, 0.05 * len(value_counts))
    estimates = {(name, value): estimate for name, value, estimate in frequent}
    assert len(estimates) == len(frequent)
    assert {
        key for key, n in counts.items() if n >= 0.01 * row_count and key[1] is not None
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert key[1] is not None
        assert counts[key] >= 0.005 * row_count >= abs(estimate - counts[key])


def test_request_sketches_are_within_error_bounds(spark, data_dir):
    cells = run_reference_query("request_cells", data_dir)
    counts = Counter(
        zip(cells["column_name"].to_pylist(), cells["value"].to_pylist(), strict=True)
    )
    distinct = approx_distinct_per_column(spark, data_dir).collect()
    assert_sketches_match_counts(
        counts, distinct, approx_frequent_values(spark, data_dir).collect()
    )


def test_sketches_find_values_at_threshold_in_high_cardinality_columns(spark):
    df = spark.range(300_000, numPartitions=300).selectExpr(
        "if(id % 100 = 0, '', if(id % 202 = 1, 'rare', string(id))) AS scattered",
        "if(id < 3000, 'early', string(id)) AS bunched",
        "string(NULL) AS nothing",
    )
    counts = Counter(
        cell for row in df.collect() for cell in zip(df.columns, row, strict=True)
    )
    assert_sketches_match_counts(
        counts, estimate_distinct(df).collect(), estimate_frequent_values(df).collect()
    )


def test_columns_are_cast_to_inferred_types(spark):
    columns = {
        "whole": [" 1_000", "N/A", "-2"],
        "huge": ["1", "9223372036854775808", ""],
        "time": ["1/5/2010 3:4:5 pm", None, None],
        "mixed": ["1", "1/5/2010 3:4:5 pm", "N/A"],
        "zip": ["00501", "10001", None],
    }
    df = create_df(
        spark, zip(*columns.values()), ", ".join(f"{name} string" for name in columns)
    )
    assert cast_to_inferred_types(df, keep_as_text=["zip"]).toArrow().to_pydict() == {
        "whole": [1000, None, -2],
        "huge": [1.0, 2.0**63, None],
        "time": [datetime(2010, 1, 5, 15, 4, 5), None, None],
        "mixed": ["1", "1/5/2010 3:4:5 pm", None],
        "zip": ["00501", "10001", None],
    }


def test_typed_lots_match_inferred_types_and_non_null_counts(spark, data_dir):
    inferred = run_reference_query("infer_column_types", data_dir).to_pylist()
    lots_df = load_typed_lots(spark, data_dir)
    non_null_counts = lots_df.select(*map(F.count, lots_df.columns)).first()
    assert {
        (*column, count)
        for column, count in zip(lots_df.dtypes, non_null_counts, strict=True)
    } == {
        (row["column_name"], row["inferred_type"], row["present_cells"])
        for row in inferred
        if row["table_name"] == "tax_lots"
    }
