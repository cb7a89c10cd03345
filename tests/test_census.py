"""Tests for census response processing. All response bodies, valid or malformed, are synthetic."""

import json
import random

import pytest

from tests.support import create_df, collect_sorted_rows
from wardlight.operators import census
from wardlight.plans.census import census_age_table, lookup_census_zip
from wardlight.sources.census_json import may_mention, parse_responses, with_outcome

EMPTY_RESPONSE = '{"tables": {}, "data": {}}'


def create_responses_df(spark, *bodies):
    return create_df(spark, enumerate(bodies), "response_id bigint, body_text string")


def answer(column_specs, table_data=None):
    columns = {
        key: {"name": name, "indent": indent}
        for key, (name, indent) in column_specs.items()
    }
    return json.dumps(
        {"tables": {"T": {"columns": columns}}, "data": {"1US02": {"T": table_data}}}
    )


def test_valid_response_must_be_single_json_object_matching_schema(spark):
    expected_outcomes = {
        f" \n{EMPTY_RESPONSE}\t": "ok",
        '{"tables": {}, "data": {}, "checksum": "x", "damaged": 1, "items": 2, "error": 3}': "ok",
        '{"tables": {}, "data": {"a": {"T": {"estimate": {"k": "1"}}}}, "error": "x"}': "refused",
        '{"error": "", "checksum": "x"}': "refused",
        '{"tables": {}, "data": {"a": {"T": {"estimate": {"k": "1"}}}}}': "unreadable",
        '{"tables": {}, "data": {"a": {"T": {"estimate": {"k": NaN}}}}}': "unreadable",
        '{"tables": {"T": {"columns": []}}, "data": {}}': "unreadable",
        '{"tables": {}, "data": {"a": 1}}': "unreadable",
        '{"tables": {}, "data": ""}': "unreadable",
        '{"tables": {}, "data": null}': "unreadable",
        '{"data": {"a": {"T": {"error": {"k": 1}}}}}': "unreadable",
        **{
            EMPTY_RESPONSE + suffix: "unreadable"
            for suffix in (
                EMPTY_RESPONSE,
                f",{EMPTY_RESPONSE}",
                "]}",
                ",{}]}",
                ",",
                " //",
            )
        },
    }
    parsed_rows = with_outcome(
        parse_responses(create_responses_df(spark, *expected_outcomes))
    ).collect()
    assert {row.body_text: row.outcome for row in parsed_rows} == expected_outcomes
    assert all((row.data is not None) == (row.outcome == "ok") for row in parsed_rows)


def test_prefilter_keeps_names_with_unicode_escapes(spark):
    responses_df = create_responses_df(
        spark, '{"B1": 1}', '{"\\u00421": 1}', '{"B2": 1}'
    )
    assert [
        row.response_id for row in responses_df.filter(may_mention("B1")).collect()
    ] == [0, 1]


def test_label_parent_is_nearest_preceding_column_with_smaller_indent(spark):
    rng = random.Random(8)
    indents = [rng.randrange(-1, 6) for _ in range(300)]

    def build_expected_label(n):
        parent = max((m for m in range(n) if indents[m] < indents[n]), default=None)
        return f"c{n}" if parent is None else f"{build_expected_label(parent)} c{n}"

    shuffled_indices = rng.sample(range(300), 300)
    body = answer({f"K{n:03d}": (f":c{n}::", indents[n]) for n in shuffled_indices})
    labels_df = census.build_column_labels(
        parse_responses(create_responses_df(spark, body))
    )
    assert collect_sorted_rows(labels_df) == [
        ("T", f"K{n:03d}", indents[n], f"c{n}", build_expected_label(n))
        for n in range(300)
    ]


def test_column_with_null_indent_is_excluded_from_hierarchy(spark):
    body = answer({"a": ("Total", 0), "b": ("Note", None), "c": ("Part", 1)})
    labels_df = census.build_column_labels(
        parse_responses(create_responses_df(spark, body))
    )
    assert [row[-1] for row in collect_sorted_rows(labels_df)] == [
        "Total",
        "Note",
        "Total Part",
    ]


@pytest.mark.parametrize(("margins", "extra"), [(False, []), (True, [("k_moe", 1.0)])])
def test_margins_of_error_are_included_only_when_requested(spark, margins, extra):
    body = answer({}, {"estimate": {"k": 5}, "error": {"k": 1}, "rank": {"k": 2}})
    estimates_df = census.get_latest_estimates(
        parse_responses(create_responses_df(spark, body, body))
    )
    flattened_df = census.flatten(estimates_df, margins=margins).select(
        "column_key", "amount"
    )
    assert collect_sorted_rows(flattened_df) == [("k", 5.0), *extra]


def test_handles_null_values_and_duplicate_json_keys(spark):
    data = '{"a": null, "b": {"T": null}, "c": {"T": {"estimate": {"k": 5}, "error": {"k": 1, "k": 1}}}}'
    responses_df = parse_responses(
        create_responses_df(
            spark, f'{{"tables": {{"T": null, "U": {{}}}}, "data": {data}}}'
        )
    )
    flattened_df = census.flatten(
        census.get_latest_estimates(responses_df), margins=True
    )
    assert set(collect_sorted_rows(flattened_df)) == {
        ("c", "c", "T", "k", 5),
        ("c", "c", "T", "k_moe", 1),
    }
    assert collect_sorted_rows(
        responses_df.select(census.count_estimates(responses_df.data))
    ) == [(1,)]
    assert census.build_column_labels(responses_df).isEmpty()


def test_label_lookup_skips_newer_unusable_responses(spark):
    oldest, usable, newest = (
        answer({"a": (name, 0)}) for name in ("Oldest", "Usable", "Newest")
    )
    rows = [
        (-(2**63), oldest),
        (5, usable),
        (70_000, newest[:-1]),
        (2**63 - 1, EMPTY_RESPONSE),
    ]
    responses_df = create_df(spark, rows, "response_id bigint, body_text string")
    assert collect_sorted_rows(
        census.find_table_labels(responses_df, ["T", "absent"])
    ) == [("T", "a", 0, "Usable", "Usable")]


def test_pivot_uses_only_latest_response(spark):
    old_body = answer({"a": ("Old", 0)}, {"estimate": {"a": 1, "b": 1, "c": 1, "d": 1}})
    column_specs = {
        "d": ("Gas", 1),
        "a": ("All homes:", 0),
        "b": ("$1.50", 1),
        "c": ("Gas", 1),
    }
    new_body = answer(column_specs, {"estimate": {"a": 9, "b": None, "d": 4}})
    responses_df = parse_responses(create_responses_df(spark, old_body, new_body))
    pivoted_df = census.pivot_estimates(
        census.get_latest_estimates(responses_df),
        census.build_column_labels(responses_df),
    )
    assert list(pivoted_df.first().asDict().items()) == [
        ("geoid", "1US02"),
        ("zip_loc_code", "02"),
        ("all_homes", 9.0),
        ("all_homes_$1.50", None),
        ("all_homes_gas_c", None),
        ("all_homes_gas_d", 4.0),
    ]


def test_writes_any_census_table_to_csv(spark, medium_data, tmp_path):
    census_df = census_age_table(
        spark, medium_data, table_id="H70010", output=str(tmp_path)
    )
    assert "total_rented_own_heater_electric" in census_df.columns
    header = next(tmp_path.glob("census_H70010/*.csv")).read_text().splitlines()[0]
    assert header.split(",") == census_df.columns
    assert census_df.count() == census_df.select("geoid").distinct().count() > 0


def test_zip_lookup_compares_as_string(spark, awkward_data):
    assert lookup_census_zip(spark, awkward_data, zip_code="211").count() == 0
