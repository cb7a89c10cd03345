"""Jobs for exploratory analysis of the requests: samples, nulls, frequent values and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.complaints import (
    HEATING,
    contains_uppercase_heat,
    is_complaint_type,
    contains_keyword,
)
from wardlight.functions.numbers import parse_number
from wardlight.functions.times import is_in_year
from wardlight.operators import column_stats
from wardlight.operators.ordering import get_first_rows_by_key, sample_rows
from wardlight.operators.statistics import compute_histograms
from wardlight.sources.tables import REQUESTS, TAX_LOTS, ZIP_COLUMNS

# Example lookup keys, including a duplicate and a key that is not in the table.
EXAMPLE_KEYS = (20040000000, 20040000600, 20040001400, 20040000600, 7)


def sample_requests(
    spark: SparkSession, data_dir: str, *, size: int = 50_000, seed: int = 0
) -> DataFrame:
    """Draw a uniform random sample of exactly ``size`` requests."""
    return sample_rows(REQUESTS.read(spark, data_dir), size, seed)


def preview_requests_of_year(
    spark: SparkSession, data_dir: str, *, year: int = 2009, count: int = 5
) -> DataFrame:
    """Return the first ``count`` requests created in ``year``, in export order."""
    requests = REQUESTS.read(spark, data_dir).filter(
        is_in_year(F.col("created_date"), year)
    )
    return get_first_rows_by_key(requests, "unique_key", count)


def lookup_requests(
    spark: SparkSession, data_dir: str, *, keys: Sequence[int] = EXAMPLE_KEYS
) -> DataFrame:
    """Look up requests by key, returning each distinct row with its occurrence count in ``copies``.

    The key filter is pushed down to the scan, so only row groups that may contain the keys are read.
    """
    matches = REQUESTS.read(spark, data_dir).filter(F.col("unique_key").isin(set(keys)))
    return matches.groupBy(matches.columns).agg(F.count("*").alias("copies"))


def column_null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of the request table and the null fraction of each column."""
    return column_stats.compute_null_fractions(REQUESTS.read(spark, data_dir))


def most_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent value of every column."""
    return column_stats.most_common_values(REQUESTS.read(spark, data_dir))


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to distinguish categorical columns from identifiers and free text."""
    return column_stats.estimate_distinct(REQUESTS.read(spark, data_dir))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Estimate the high-frequency values of each column, such as placeholders and common addresses."""
    return column_stats.estimate_frequent_values(
        REQUESTS.read(spark, data_dir), min_share
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type for each column of the request and tax lot tables."""
    request_types, lot_types = (
        column_stats.infer_types(table.read(spark, data_dir), ZIP_COLUMNS).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (REQUESTS, TAX_LOTS)
    )
    return request_types.union(lot_types)


def distinct_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by complaint type, and flag which heat and noise filters match each type."""
    filters = {
        "is_heating": is_complaint_type(HEATING),
        "has_heat_capitals": contains_uppercase_heat(),
        "has_heat": contains_keyword("heat"),
        "has_noise": contains_keyword("noise"),
    }
    return (
        REQUESTS.read(spark, data_dir)
        .groupBy("complaint_type")
        .agg(F.count("*").alias("requests"))
        .withColumns(
            {name: condition.eqNullSafe(True) for name, condition in filters.items()}
        )
    )


def heating_complaint_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heating complaints by their raw coordinates, including nulls."""
    heating_complaints = REQUESTS.read(spark, data_dir).filter(
        is_complaint_type(HEATING)
    )
    return heating_complaints.groupBy("latitude", "longitude").agg(
        F.count("*").alias("complaints")
    )


def coordinate_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Bin latitude and longitude over their full range to expose swapped coordinates and outliers."""
    coordinates = {
        name: parse_number(F.col(name)) for name in ("latitude", "longitude")
    }
    points = REQUESTS.read(spark, data_dir).withColumns(coordinates)
    return compute_histograms(points, list(coordinates), bins).withColumnRenamed(
        "count", "requests"
    )
