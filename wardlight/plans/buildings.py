"""Jobs that analyse the relationship between building age and heating complaints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.complaints import (
    HEATING,
    contains_uppercase_heat,
    is_complaint_type,
)
from wardlight.functions.numbers import finite_or_null, parse_number
from wardlight.functions.places import normalize_address
from wardlight.operators.buildings import (
    ADDRESS_KEYS,
    count_buildings_by_address_and_year,
    clean_complaints,
    clean_lots,
    complaints_per_building,
    count_complaint_building_pairs,
    join_to_buildings,
    get_newest_building_per_address,
    compute_rates_by_year,
    with_rates,
    count_buildings_by_year,
)
from wardlight.operators.column_stats import get_top_values
from wardlight.operators.proximity import nearest_join
from wardlight.operators.statistics import (
    compute_correlation_matrix,
    compute_histograms,
    fit_poisson_trends,
)
from wardlight.plans.lookups import load_gazetteer
from wardlight.sources.csv_files import store_csv
from wardlight.sources.listings import build_gazetteer
from wardlight.sources.scratch import resolve_output_folder
from wardlight.sources.tables import (
    NEIGHBORHOOD_LINES,
    PLANE_COLUMNS,
    REQUESTS,
    TAX_LOTS,
)

# Earlier construction years are too sparse and too often mistyped to chart or model.
FIRST_RELIABLE_YEAR = 1880


def clean_heat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare heat complaints for joining: repair the borough and normalise the address."""
    return _load_complaints(spark, data_dir, contains_uppercase_heat())


def clean_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare tax lots for joining: keep those with a year built, and normalise address and borough."""
    return clean_lots(TAX_LOTS.read(spark, data_dir))


def newest_building_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the newest building per address, so that the join cannot duplicate complaints."""
    return get_newest_building_per_address(clean_buildings(spark, data_dir))


def top_addresses(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Profile the join key on both sides: the most frequent addresses and the share of missing ones."""
    address = normalize_address(F.col("incident_address"))
    join_sides = {
        "requests": REQUESTS.read(spark, data_dir).select(address.alias("address")),
        "buildings": clean_buildings(spark, data_dir),
    }
    requests, buildings = (
        get_top_values(df, "address", count).select(F.lit(side).alias("side"), "*")
        for side, df in join_sides.items()
    )
    return requests.union(buildings)


def link_complaints_to_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each heat complaint to every building at its address."""
    joined = join_to_buildings(
        clean_heat_complaints(spark, data_dir), clean_buildings(spark, data_dir)
    )
    return joined.select(
        "unique_key", "complaint_type", "address", "borough", "lot_id", "year_built"
    )


def link_complaints_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each heating complaint to the newest building at its address to add the year built."""
    newest_buildings = newest_building_per_address(spark, data_dir)
    return join_to_buildings(
        _load_heating_complaints(spark, data_dir), newest_buildings, "left"
    ).selectExpr(
        "unique_key",
        "address",
        "borough",
        "year_built",
        "year_built IS NOT NULL AS is_matched",
    )


def link_complaints_by_location(
    spark: SparkSession, data_dir: str, *, radius_feet: float = 100.0
) -> DataFrame:
    """Join each heat complaint to the nearest building within ``radius_feet``.

    This recovers many matches that the address join misses. Ties are broken by newest building,
    then by lowest lot ID. Unmatched complaints are kept.
    """

    def with_coordinates(df: DataFrame, x: str, y: str) -> DataFrame:
        return df.withColumns(
            {
                "x": finite_or_null(parse_number(F.col(x))),
                "y": finite_or_null(parse_number(F.col(y))),
            }
        )

    complaints = with_coordinates(
        REQUESTS.read(spark, data_dir).filter(contains_uppercase_heat()), *PLANE_COLUMNS
    )
    buildings = with_coordinates(clean_buildings(spark, data_dir), "x_coord", "y_coord")
    same_address = normalize_address(F.col("incident_address")) == F.col("site.address")
    return nearest_join(
        complaints.select("unique_key", "incident_address", "x", "y"),
        buildings.select("lot_id", "year_built", "address", "x", "y"),
        radius_feet,
        ties=[-F.col("year_built"), F.col("lot_id")],
    ).select(
        "unique_key",
        "site.lot_id",
        "site.year_built",
        F.col("distance").alias("distance_feet"),
        F.when(F.col("site").isNotNull(), same_address.eqNullSafe(True)).alias(
            "same_address"
        ),
    )


def building_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of heating complaints dropped by the join to buildings."""
    counts = _load_heating_complaints(spark, data_dir).groupBy(*ADDRESS_KEYS).count()
    return (
        counts.join(
            newest_building_per_address(spark, data_dir), list(ADDRESS_KEYS), "full"
        )
        .selectExpr(
            "coalesce(sum(count), 0) AS complaints",
            "count(year_built) AS buildings",
            "coalesce(sum(count) FILTER (WHERE year_built IS NOT NULL), 0) AS linked",
        )
        .withColumn(
            "relative_change", F.expr("try_divide(linked - complaints, complaints)")
        )
    )


def write_building_age_rates(
    requests: DataFrame, lots: DataFrame, neighborhood_lines: DataFrame, folder: str
) -> DataFrame:
    """Write heat complaints per building by year built to a single CSV file, and return its rows."""
    complaints = clean_complaints(
        requests, build_gazetteer(neighborhood_lines), contains_uppercase_heat()
    )
    path = f"{folder}/complaints_vs_building_age.csv"
    return store_csv(
        compute_rates_by_year(complaints, clean_lots(lots)),
        path,
        single_file=True,
        order=["year_built"],
    )


def complaints_vs_building_age(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count heat complaints and buildings by year built, to compare complaint rates by building age.

    A complaint is counted once for every building at its address.
    """
    inputs = (
        table.read(spark, data_dir)
        for table in (REQUESTS, TAX_LOTS, NEIGHBORHOOD_LINES)
    )
    return write_building_age_rates(*inputs, resolve_output_folder(spark, output))


def complaints_vs_newest_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating complaints per building by year built, using only the newest building per address."""
    return compute_rates_by_year(
        _load_heating_complaints(spark, data_dir),
        newest_building_per_address(spark, data_dir),
    )


def building_age_by_complaint_type(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Break down the rates per year built by heat complaint type, since the main type was renamed."""
    buildings = clean_buildings(spark, data_dir)
    complaints = clean_heat_complaints(spark, data_dir)
    pair_counts = count_complaint_building_pairs(
        complaints, count_buildings_by_address_and_year(buildings), "complaint_type"
    )
    path = f"{resolve_output_folder(spark, output)}/building_age_by_complaint_type.csv"
    return store_csv(
        with_rates(pair_counts, count_buildings_by_year(buildings)),
        path,
        single_file=True,
        order=["year_built"],
    )


def building_year_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 136
) -> DataFrame:
    """Bin the newest building per address by year built, to check whether old buildings are more common."""
    buildings = _filter_reliable_years(newest_building_per_address(spark, data_dir))
    histogram = compute_histograms(buildings, ["year_built"], bins)
    return histogram.drop("column_name").withColumnRenamed("count", "buildings")


def building_era_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare heating complaints per building across eras, weighting each year built equally."""
    mean_rate = "avg(complaints_per_building) FILTER"
    era_rates = _compute_heating_rates(spark, data_dir).selectExpr(
        f"{mean_rate} (WHERE year_built < 1900) AS rate_before_1900",
        f"{mean_rate} (WHERE year_built < 1975) AS rate_before_1975",
        f"{mean_rate} (WHERE year_built >= 1975) AS rate_from_1975",
        "min(year_built) AS earliest_year",
    )
    ratio = "rate_before_1975 / rate_from_1975 AS old_to_new_ratio"
    return era_rates.selectExpr("* EXCEPT (earliest_year)", ratio, "earliest_year")


def building_age_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of year built, building count, heating complaints and complaint rate."""
    measures = ["year_built", "total", "complaints", "complaints_per_building"]
    return compute_correlation_matrix(_compute_heating_rates(spark, data_dir), measures)


def building_age_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression of heating complaints per building on year built, for each borough.

    ``rate_1950`` is the expected complaint count for a building built in 1950, and
    ``decade_factor`` is the rate ratio for each later decade.
    """
    buildings = _filter_reliable_years(
        newest_building_per_address(spark, data_dir)
    ).dropna(subset=ADDRESS_KEYS)
    counts = complaints_per_building(
        _load_heating_complaints(spark, data_dir), buildings
    )
    decades_since_1950 = (F.col("year_built") - 1950) / 10
    trends = fit_poisson_trends(
        counts, "borough", decades_since_1950, exposure="total", events="complaints"
    )
    return trends.toDF(
        "borough", "buildings", "complaints", "rate_1950", "decade_factor"
    )


def _load_complaints(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    return clean_complaints(
        REQUESTS.read(spark, data_dir), load_gazetteer(spark, data_dir), condition
    )


def _load_heating_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_complaints(spark, data_dir, is_complaint_type(HEATING))


def _compute_heating_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_rates_by_year(
        _load_heating_complaints(spark, data_dir), clean_buildings(spark, data_dir)
    )


def _filter_reliable_years(buildings: DataFrame) -> DataFrame:
    return buildings.filter(F.col("year_built") >= FIRST_RELIABLE_YEAR)
