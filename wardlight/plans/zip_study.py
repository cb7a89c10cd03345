"""End-to-end pipeline that compares heat and noise complaints with income and age by ZIP code."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.city import UNRESOLVED_BOROUGH
from wardlight.functions.complaints import contains_keyword
from wardlight.functions.places import ZIP_GEOID_PREFIX
from wardlight.operators.boroughs import reduce_requests
from wardlight.operators.census import get_latest_estimates
from wardlight.operators.columns import cast_to_strings
from wardlight.operators.extracts import union_by_name
from wardlight.plans.census import (
    AGE_TABLE,
    INCOME_TABLE,
    MEDIAN_INCOME_KEY,
    write_income_table,
    write_wide_table,
)
from wardlight.plans.extracts import load_validated_archive
from wardlight.plans.lookups import load_gazetteer
from wardlight.sources.census_json import parse_responses
from wardlight.sources.csv_files import store_csv
from wardlight.sources.scratch import freeze, resolve_output_folder
from wardlight.sources.tables import CENSUS_RESPONSES, REQUESTS

# Age table column numbers for the total population, men and women aged 18+, and those aged 18 to 29.
_TOTAL_COLUMN_NUMBERS = (1,)
_ADULT_COLUMN_NUMBERS = (*range(7, 26), *range(31, 50))
_MILLENNIAL_COLUMN_NUMBERS = (*range(7, 12), *range(31, 36))


def zip_study_from_raw_sources(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join heat and noise complaint counts to income and age data per ZIP, starting from the raw inputs.

    The union of both exports is written to ``reduced_requests``, and the saved census responses are
    written as labelled tables. The result is written to ``zip_study``.
    """
    archive = load_validated_archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    combined = union_by_name(
        archive.records(), cast_to_strings(REQUESTS.read(spark, data_dir))
    )
    requests = store_csv(
        reduce_requests(combined, load_gazetteer(spark, data_dir)),
        f"{output_dir}/reduced_requests",
    )

    responses = CENSUS_RESPONSES.read(spark, data_dir)
    estimates = freeze(get_latest_estimates(parse_responses(responses)))
    write_income_table(estimates, output_dir)
    write_wide_table(estimates, responses, AGE_TABLE, output_dir)

    zip_metrics = (
        _count_complaints_by_zip(requests)
        .join(_aggregate_demographics(estimates), "geoid")
        .select(
            *("zip_code", "income", "population", "adults"),
            F.try_divide("millennials", "adults").alias("millennial_share"),
            *("heat_complaints", "noise_complaints"),
            F.try_divide("heat_complaints", "population").alias("heat_per_person"),
            F.try_divide("noise_complaints", "adults").alias("noise_per_adult"),
        )
    )
    return store_csv(zip_metrics, f"{output_dir}/zip_study")


def _count_complaints_by_zip(requests: DataFrame) -> DataFrame:
    """Count heat and noise complaints per ZIP, excluding noise complaints with an unresolved borough."""
    is_heat = contains_keyword("heat")
    is_noise = contains_keyword("noise") & (F.col("borough") != UNRESOLVED_BOROUGH)
    return (
        requests.filter(is_heat | is_noise)
        .groupBy(F.col("incident_zip").alias("zip_code"))
        .agg(
            F.count_if(is_heat).alias("heat_complaints"),
            F.count_if(is_noise).alias("noise_complaints"),
        )
        .withColumn("geoid", F.concat(F.lit(ZIP_GEOID_PREFIX), "zip_code"))
    )


def _aggregate_demographics(estimates: DataFrame) -> DataFrame:
    """Aggregate income and population for each geography with census data. A sum is null if any term is null."""

    def sum_estimates(table_id: str, keys: Iterable[str]) -> Column:
        total = sum(F.try_element_at("estimate", F.lit(key)) for key in keys)
        return F.max(F.when(F.col("table_id") == table_id, total))

    def sum_population(column_numbers: Iterable[int]) -> Column:
        return sum_estimates(
            AGE_TABLE, (f"{AGE_TABLE}{number:03d}" for number in column_numbers)
        )

    return (
        estimates.filter((F.size("estimate") > 0) | (F.size("error") > 0))
        .groupBy("geoid")
        .agg(
            sum_estimates(INCOME_TABLE, [MEDIAN_INCOME_KEY]).alias("income"),
            sum_population(_TOTAL_COLUMN_NUMBERS).alias("population"),
            sum_population(_ADULT_COLUMN_NUMBERS).alias("adults"),
            sum_population(_MILLENNIAL_COLUMN_NUMBERS).alias("millennials"),
        )
    )
