"""Jobs that count requests by date parts of their creation timestamp, mostly aggregated across years."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions import times
from wardlight.functions.complaints import (
    GENERAL_NOISE,
    HEATING,
    RESIDENTIAL_NOISE,
    is_complaint_type,
    contains_keyword,
)
from wardlight.operators.boroughs import get_resolved_requests
from wardlight.operators.column_stats import count_non_nulls
from wardlight.plans.lookups import load_gazetteer
from wardlight.sources.scratch import freeze
from wardlight.sources.tables import REQUESTS


def created_month() -> Column:
    """Return the month of ``created_date``, or null if the date is invalid."""
    return times.month_of(times.valid_timestamp_or_null(F.col("created_date")))


def request_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract year, month, day and hour from each request's creation timestamp; null if it is invalid."""
    created_ts = F.col("created")
    return (
        REQUESTS.read(spark, data_dir)
        .withColumn("created", times.valid_timestamp_or_null(F.col("created_date")))
        .select(
            "unique_key",
            "created_date",
            times.year_of(created_ts).alias("year_no"),
            times.month_of(created_ts).alias("month_no"),
            times.month_name(times.month_of(created_ts)).alias("month_name"),
            times.day_of(created_ts).alias("day_of_month"),
            times.day_of_year_of(created_ts).alias("day_of_year"),
            times.hour_of(created_ts).alias("hour_of_day"),
        )
    )


def heating_by_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heating complaints per day of the year to show the heating season."""
    heating_complaints = REQUESTS.read(spark, data_dir).filter(
        is_complaint_type(HEATING)
    )
    return _count_by_date_part(heating_complaints, times.day_of_year_of).toDF(
        "day_of_year", "complaints"
    )


def requests_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests per day of the month."""
    return _count_by_date_part(REQUESTS.read(spark, data_dir), times.day_of).toDF(
        "day_of_month", "requests"
    )


def requests_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per hour of the day, in three series.

    Requests without a recorded time default to midnight, so in addition to ``all`` there are two
    series that exclude hour 0: ``without_midnight`` and ``residential_noise``.
    """
    unpivot_expr = """
        stack(3,
            'all', everything,
            'without_midnight', if(hour_of_day > 0, everything, 0),
            'residential_noise', if(hour_of_day > 0, noise, 0)
        ) AS (series, requests)
    """
    return (
        _filter_valid_created_dates(REQUESTS.read(spark, data_dir))
        .groupBy(_created_hour())
        .agg(
            F.count("*").alias("everything"),
            F.count_if(is_complaint_type(RESIDENTIAL_NOISE)).alias("noise"),
        )
        .selectExpr("hour_of_day", unpivot_expr)
        .filter("requests > 0")
        .select("series", "hour_of_day", "requests")
    )


def noise_filled_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per column and hour of the day for general noise complaints."""
    noise_complaints = _filter_valid_created_dates(
        REQUESTS.read(spark, data_dir).filter(is_complaint_type(GENERAL_NOISE))
    )
    return count_non_nulls(noise_complaints, _created_hour()).select(
        "hour_of_day", "column_name", "filled_cells"
    )


def heat_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heat complaints per borough and month of the year."""
    return count_heat_by_month(
        REQUESTS.read(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def count_heat_by_month(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Count heat complaints per resolved borough and month, grouping invalid dates under a null month."""
    return (
        get_resolved_requests(requests.filter(contains_keyword("heat")), places)
        .groupBy("borough", created_month().alias("month_no"))
        .count()
        .select(
            F.initcap("borough").alias("borough"),
            "month_no",
            times.month_name(F.col("month_no")).alias("month_name"),
            F.col("count").alias("complaints"),
        )
    )


def complaint_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and year-over-year ratios for every complaint type in every observed month.

    Zero counts and ``days_observed`` reveal renamed types and partial months that multi-year totals hide.
    """
    created_date = F.col("created_date")
    month_keys = (
        times.year_of(created_date).alias("year_no"),
        times.month_of(created_date).alias("month_no"),
    )
    dated_requests = _filter_valid_created_dates(
        REQUESTS.read(spark, data_dir)
    ).withColumn("day_no", times.day_of(created_date))
    counts = freeze(
        dated_requests.groupBy("complaint_type", *month_keys).agg(
            F.count("*").alias("complaints"),
            F.expr("bit_or(shiftleft(1L, day_no)) AS day_bits"),
        )
    )
    # Years have four digits, so the collected list of months is bounded in size.
    month_coverage = counts.groupBy("year_no", "month_no").agg(
        F.bit_count(F.bit_or("day_bits")).alias("days_observed")
    )
    months = month_coverage.agg(F.collect_list(F.struct("*"))).scalar()
    complaint_types = (
        counts.select("complaint_type").distinct().withColumn("months", months)
    )
    prior_year_window = (
        Window.partitionBy("complaint_type", "month_no")
        .orderBy("year_no")
        .rangeBetween(-1, -1)
    )
    return (
        complaint_types.select(
            "complaint_type", F.inline("months"), F.lit(0).alias("complaints")
        )
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("complaint_type", "year_no", "month_no")
        .agg(
            F.sum("complaints").alias("complaints"),
            F.max("days_observed").alias("days_observed"),
        )
        .withColumn("complaints_per_day", F.col("complaints") / F.col("days_observed"))
        .withColumn("year_before", F.sum("complaints").over(prior_year_window))
        .withColumn("yearly_ratio", F.try_divide("complaints", "year_before"))
    )


def _filter_valid_created_dates(requests: DataFrame) -> DataFrame:
    return requests.filter(times.is_valid_timestamp(F.col("created_date")))


def _created_hour() -> Column:
    return times.hour_of(F.col("created_date")).alias("hour_of_day")


def _count_by_date_part(
    requests: DataFrame, extract_part: Callable[[Column], Column]
) -> DataFrame:
    return (
        _filter_valid_created_dates(requests)
        .groupBy(extract_part(F.col("created_date")))
        .count()
    )
