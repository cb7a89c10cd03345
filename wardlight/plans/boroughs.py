"""Jobs that repair the borough column of requests and report the impact of the repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.places import parse_borough
from wardlight.operators.borough_model import fit_borough_model, predict_borough
from wardlight.operators.boroughs import (
    fill_borough,
    repair_borough,
    build_repair_crosstab,
    get_resolved_requests,
)
from wardlight.operators.density import located
from wardlight.plans.lookups import load_gazetteer
from wardlight.sources.scratch import freeze
from wardlight.sources.tables import REQUESTS


def repair_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each request's borough with the one looked up from its city, or null if there is no match."""
    repaired = repair_borough(
        REQUESTS.read(spark, data_dir), load_gazetteer(spark, data_dir)
    )
    return repaired.select("unique_key", "city", "orig_borough", "borough")


def fill_missing_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing boroughs from the city, leaving existing values unchanged."""
    filled = fill_borough(
        REQUESTS.read(spark, data_dir), load_gazetteer(spark, data_dir)
    )
    return filled.select("unique_key", "orig_borough", "borough", "borough_source")


def borough_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate requests by repaired borough and original borough."""
    requests = REQUESTS.read(spark, data_dir)
    return build_repair_crosstab(
        get_resolved_requests(requests, load_gazetteer(spark, data_dir))
    )


def borough_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's share of all requests ``before`` and ``after`` the repair."""
    requests = REQUESTS.read(spark, data_dir)
    return (
        repair_borough(requests, load_gazetteer(spark, data_dir))
        .selectExpr(
            "stack(2, 'before', orig_borough, 'after', borough) AS (stage, borough)"
        )
        .filter("borough IS NOT NULL")
        .groupBy("stage", "borough")
        .agg(F.count("*").alias("requests"))
        .withColumn(
            "request_share", F.col("requests") / requests.agg(F.count("*")).scalar()
        )
    )


def predict_missing_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on coordinates and ZIP code, and predict missing boroughs for geolocated requests.

    ``city_borough``, the repaired borough, is not a model input, so it serves as an independent check.
    """
    requests = REQUESTS.read(spark, data_dir).withColumn(
        "borough", parse_borough(F.col("borough"))
    )
    model_columns = ("unique_key", "borough", "longitude", "latitude", "incident_zip")
    training_data = (
        located(requests.filter("borough IS NOT NULL"))
        .select(*model_columns)
        .distinct()
    )
    unlabelled = (
        located(requests.filter("borough IS NULL"))
        .select(*model_columns, "city")
        .distinct()
    )
    predictions = predict_borough(
        unlabelled, freeze(fit_borough_model(training_data, "borough"))
    )
    return repair_borough(predictions, load_gazetteer(spark, data_dir)).selectExpr(
        "unique_key", "predicted_borough", "borough AS city_borough"
    )
