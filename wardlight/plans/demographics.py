"""Jobs that compare complaints with each area's income, population and age distribution.

Requests are aggregated by area first, so the census tables are only joined to aggregates. ZIP
codes are joined by exact string match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.aggregates import sum_if_no_nulls, pearson
from wardlight.functions.complaints import contains_keyword
from wardlight.functions.times import month_name
from wardlight.operators.boroughs import get_resolved_requests
from wardlight.operators.buildings import compute_rates_by_year
from wardlight.operators.census import COHORTS, aggregate_adult_cohorts
from wardlight.operators.ordering import rank_rows
from wardlight.operators.statistics import linear_regression_aggs
from wardlight.plans.buildings import clean_buildings, clean_heat_complaints
from wardlight.plans.lookups import load_gazetteer
from wardlight.plans.seasons import created_month
from wardlight.sources.scratch import freeze
from wardlight.sources.tables import CENSUS_AGE, CENSUS_INCOME, REQUESTS

WHOLE_CITY = "ALL"


def heat_vs_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare heat complaints per capita with income, by ZIP code."""
    incomes = CENSUS_INCOME.read(spark, data_dir).toDF("zip_code", "income")
    return (
        _count_by_zip(REQUESTS.read(spark, data_dir).filter(contains_keyword("heat")))
        .join(incomes, "zip_code")
        .join(_load_populations(spark, data_dir), "zip_code")
        .select(
            "zip_code", "income", "population", "complaints", _complaints_per_person()
        )
    )


def complaint_rates_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per capita rates by complaint type and ZIP code, and rank the ZIP codes within each type."""
    rate = F.col("complaints_per_person")
    rank = F.rank().over(
        Window.partitionBy("complaint_type").orderBy(rate.desc_nulls_last())
    )
    requests = REQUESTS.read(spark, data_dir).filter("complaint_type IS NOT NULL")
    return (
        _count_by_zip(requests, "complaint_type")
        .join(_load_populations(spark, data_dir), "zip_code")
        .select(
            "complaint_type",
            "zip_code",
            "complaints",
            "population",
            _complaints_per_person(),
        )
        .withColumn("rate_rank", F.when(rate.isNotNull(), rank.cast("bigint")))
    )


def age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each area's age bands into three adult cohorts, and rank areas by millennial share."""
    cohorts = aggregate_adult_cohorts(CENSUS_AGE.read(spark, data_dir)).drop("adults")
    return rank_rows(cohorts, "millennial_share", "share_rank", descending=True)


def noise_vs_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare noise complaints per adult with millennial share, by borough and ZIP code.

    A ZIP code with complaints in two boroughs gets one row per borough, each with its full cohort counts.
    """
    complaints_per_adult = F.try_divide("complaints", "adults").alias(
        "complaints_per_adult"
    )
    return (
        _count_by_zip(_load_noise_complaints(spark, data_dir), "borough")
        .join(aggregate_adult_cohorts(CENSUS_AGE.read(spark, data_dir)), "zip_code")
        .select(
            "borough",
            "zip_code",
            "complaints",
            *COHORTS,
            "millennial_share",
            complaints_per_adult
        )
    )


def noise_age_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of noise complaints per adult on millennial share, per borough and citywide."""
    x, y = "millennial_share", "complaints_per_adult"
    points = noise_vs_age(spark, data_dir).dropna(subset=[x, y])
    return (
        points.rollup("borough")
        .agg(*linear_regression_aggs(F.col(x), F.col(y)))
        .fillna({"borough": WHOLE_CITY})
    )


def borough_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borough's population from the ZIP codes of its noise complaints."""
    return _sum_populations(
        _load_noise_complaints(spark, data_dir), _load_populations(spark, data_dir)
    )


def noise_per_capita_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute noise complaints per capita by borough and month. Unparseable dates fall under a null month."""
    month = created_month().alias("month_no")
    counts = freeze(
        _load_noise_complaints(spark, data_dir)
        .groupBy("borough", "incident_zip", month)
        .count()
    )
    return (
        counts.groupBy("borough", "month_no")
        .agg(F.sum("count").alias("complaints"))
        .join(_sum_populations(counts, _load_populations(spark, data_dir)), "borough")
        .select(
            "borough",
            "month_no",
            month_name(F.col("month_no")).alias("month_name"),
            "complaints",
            "population",
            F.try_divide("complaints", "population").alias("proportion"),
        )
    )


def hypothesis_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate year built and income with heat complaints, and millennial share and population with noise."""
    rates_by_year = compute_rates_by_year(
        clean_heat_complaints(spark, data_dir), clean_buildings(spark, data_dir)
    )
    noise_rates = freeze(noise_vs_age(spark, data_dir))
    noise_by_zip = (
        noise_rates.groupBy("zip_code")
        .agg(F.sum("complaints").alias("complaints"))
        .join(_load_populations(spark, data_dir), "zip_code")
    )
    correlations = [
        _correlate(
            "year_built_vs_heat", rates_by_year, "year_built", "complaints_per_building"
        ),
        _correlate(
            "income_vs_heat",
            heat_vs_income(spark, data_dir),
            "income",
            "complaints_per_person",
        ),
        _correlate(
            "youth_vs_noise", noise_rates, "millennial_share", "complaints_per_adult"
        ),
        _correlate("population_vs_noise", noise_by_zip, "population", "complaints"),
    ]
    return reduce(DataFrame.union, correlations)


def _load_noise_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    noise_complaints = REQUESTS.read(spark, data_dir).filter(contains_keyword("noise"))
    return get_resolved_requests(noise_complaints, load_gazetteer(spark, data_dir))


def _load_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    return CENSUS_AGE.read(spark, data_dir).selectExpr(
        "zip_loc_code AS zip_code", "total AS population"
    )


def _count_by_zip(requests: DataFrame, *group_keys: str) -> DataFrame:
    zip_code = F.col("incident_zip").alias("zip_code")
    return requests.groupBy(*group_keys, zip_code).agg(F.count("*").alias("complaints"))


def _complaints_per_person() -> Column:
    return F.try_divide("complaints", "population").alias("complaints_per_person")


def _sum_populations(requests: DataFrame, populations: DataFrame) -> DataFrame:
    """Sum ZIP code populations by borough, counting each in full in every borough where it has a request."""
    return (
        requests.selectExpr("borough", "incident_zip AS zip_code")
        .distinct()
        .join(populations, "zip_code")
        .groupBy("borough")
        .agg(
            F.count("*").alias("zips"),
            sum_if_no_nulls(F.col("population")).alias("population"),
        )
    )


def _correlate(hypothesis: str, df: DataFrame, x: str, y: str) -> DataFrame:
    return df.agg(
        F.lit(hypothesis).alias("hypothesis"),
        F.regr_count(y, x).alias("pairs"),
        pearson(F.col(x), F.col(y)).alias("correlation"),
    )
