"""Tests for predicting boroughs from coordinates and ZIP codes."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, run_sql, write_tables
from wardlight.city import BOROUGHS
from wardlight.operators.borough_model import fit_borough_model, predict_borough
from wardlight.operators.density import located
from wardlight.plans import sql
from wardlight.plans.boroughs import predict_missing_boroughs
from wardlight.sources.tables import REQUESTS


def compute_accuracy(predictions_df, label_column):
    return predictions_df.agg(
        F.avg(F.col("predicted_borough").eqNullSafe(F.col(label_column)).cast("int"))
    ).first()[0]


def make_geocoded_request(key, borough, latitude, zip_code=None):
    location = {"latitude": latitude, "longitude": "-73.9", "incident_zip": zip_code}
    return {"unique_key": key, "borough": borough, **location}


def collect_predictions(spark, data_dir, *requests):
    predictions_df = predict_missing_boroughs(
        spark, write_tables(data_dir, service_requests=requests)
    )
    return collect_sorted_rows(predictions_df.drop("city_borough"))


def test_accuracy_on_held_out_requests(spark, medium_data):
    labelled_df = located(REQUESTS.read(spark, medium_data)).filter(
        F.col("borough").isin(*BOROUGHS)
    )
    is_held_out = F.pmod(F.xxhash64("unique_key"), F.lit(5)) == 0
    model = fit_borough_model(labelled_df.filter(~is_held_out), "borough")
    assert (
        compute_accuracy(
            predict_borough(labelled_df.filter(is_held_out), model), "borough"
        )
        > 0.95
    )


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_predictions_match_city_field(spark, data, request):
    predictions_df = predict_missing_boroughs(spark, request.getfixturevalue(data))
    assert (
        compute_accuracy(
            predictions_df.filter("city_borough != 'None'"), "city_borough"
        )
        > 0.9
    )


def test_each_geocoded_request_without_borough_gets_one_prediction(spark, awkward_data):
    expected = run_sql(
        f"""
        SELECT DISTINCT unique_key, borough FROM ({sql.build_statement("parsed_requests")})
        WHERE x BETWEEN -79.76 AND -71.86 AND y BETWEEN 40.50 AND 45.01
          AND upper(coalesce(orig_borough, '')) NOT IN {BOROUGHS}
        """,
        awkward_data,
    )
    actual = collect_sorted_rows(predict_missing_boroughs(spark, awkward_data))
    assert [(key, city_borough) for key, _, city_borough in actual] == sorted(
        zip(*expected.to_pydict().values())
    )
    assert {borough for _, borough, _ in actual} <= {"QUEENS", "BRONX", "STATEN ISLAND"}


def test_duplicate_training_requests_count_once(spark, tmp_path):
    training_rows = [make_geocoded_request(1, "BRONX", "40.7")] * 50
    training_rows += [make_geocoded_request(key, "queens", "40.7") for key in (2, 3)]
    assert collect_predictions(
        spark, tmp_path, *training_rows, make_geocoded_request(9, None, "40.7")
    ) == [(9, "QUEENS")]


def test_distant_requests_fall_back_to_zip_then_majority_class(spark, tmp_path):
    training_rows = [
        make_geocoded_request(k, "BROOKLYN", "40.6", "11201") for k in (1, 2)
    ]
    training_rows.append(make_geocoded_request(3, "BRONX", "40.8", "10451"))
    distant_rows = [
        make_geocoded_request(8, "", "45.0", "10451-0001"),
        make_geocoded_request(9, "Unspecified", "45.0", "none"),
    ]
    assert collect_predictions(spark, tmp_path, *training_rows, *distant_rows) == [
        (8, "BRONX"),
        (9, "BROOKLYN"),
    ]


def test_prediction_is_null_without_training_data(spark, tmp_path):
    requests = [
        make_geocoded_request(1, "BRONX", "nan"),
        make_geocoded_request(2, None, "40.7"),
    ]
    assert collect_predictions(spark, tmp_path, *requests) == [(2, None)]
