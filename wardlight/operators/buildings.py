"""Join complaints to buildings by address, and count both by year built.

One housing estate can account for a large share of all complaints. Row-level joins are therefore
skew-safe, and the aggregations never materialise the pairs: each side is pre-aggregated by address,
and the two counts are multiplied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.places import decode_borough, normalize_address
from wardlight.operators.boroughs import repair_borough
from wardlight.operators.partitioning import lookup_join

# The join key. All aggregations and joins use this column order so they can share a shuffle.
ADDRESS_KEYS = ("borough", "address")


def clean_complaints(
    requests: DataFrame, places: DataFrame, condition: Column
) -> DataFrame:
    """Return the requests matching ``condition``, with a repaired ``borough`` and a normalised ``address``."""
    address = normalize_address(F.col("incident_address")).alias("address")
    return repair_borough(requests.filter(condition), places).select(
        "unique_key", "complaint_type", "incident_address", address, "borough"
    )


def clean_lots(lots: DataFrame) -> DataFrame:
    """Return the tax lots with a known year built, normalising ``address`` and decoding ``borough``."""
    raw_year = F.col("year_built")
    year = F.when(raw_year.rlike(r"\A\s*+\d{1,4}\s*+\z"), raw_year.try_cast("int"))
    return lots.filter(year > 0).select(
        "lot_id",
        normalize_address(F.col("address")).alias("address"),
        decode_borough(F.col("borough")).alias("borough"),
        year.alias("year_built"),
        "zip_code",
        "x_coord",
        "y_coord",
    )


def get_newest_building_per_address(buildings: DataFrame) -> DataFrame:
    """Return the newest building at each address, with the number of ``lots`` at that address.

    Ties are broken by the highest lot ID. Null addresses are grouped like any other value.
    """
    newest_lot = F.max(F.struct("year_built", "lot_id", "zip_code"))
    return buildings.groupBy(*ADDRESS_KEYS).agg(
        F.max("year_built").alias("year_built"),
        F.count("*").alias("lots"),
        newest_lot["lot_id"].alias("lot_id"),
        newest_lot["zip_code"].alias("zip_code"),
    )


def join_to_buildings(
    complaints: DataFrame, buildings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each complaint to the ``lot_id`` and ``year_built`` of every building at its address."""
    return lookup_join(
        complaints,
        buildings.select(*ADDRESS_KEYS, "lot_id", "year_built"),
        ADDRESS_KEYS,
        how,
    )


def count_buildings_by_address_and_year(buildings: DataFrame) -> DataFrame:
    """Count buildings per address and year built, as ``total``."""
    return buildings.groupBy(*ADDRESS_KEYS, "year_built").agg(
        F.count("*").alias("total")
    )


def count_buildings_by_year(buildings: DataFrame) -> DataFrame:
    """Count buildings per year built, as ``total``."""
    return buildings.groupBy("year_built").agg(F.count("*").alias("total"))


def complaints_per_building(complaints: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return ``(borough, year_built, total, complaints)`` per address and year, even with no complaints.

    ``total`` is the number of buildings, and ``complaints`` counts each complaint once per building.
    """
    return (
        count_buildings_by_address_and_year(buildings)
        .join(complaints.groupBy(*ADDRESS_KEYS).count(), list(ADDRESS_KEYS), "left")
        .selectExpr(
            "borough", "year_built", "total", "total * coalesce(count, 0) AS complaints"
        )
    )


def compute_rates_by_year(complaints: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute building and complaint counts and their ratio for each year built that has complaints."""
    yearly_counts = (
        complaints_per_building(complaints, buildings)
        .groupBy("year_built")
        .agg(F.sum("total").alias("total"), F.sum("complaints").alias("complaints"))
    )
    return yearly_counts.filter("complaints > 0").select("*", _rate())


def count_complaint_building_pairs(
    complaints: DataFrame, building_counts: DataFrame, *group_columns: str
) -> DataFrame:
    """Count complaint-building pairs that share an address, as ``(year_built, *group_columns, complaints)``."""
    return (
        complaints.groupBy(*ADDRESS_KEYS, *group_columns)
        .count()
        .join(building_counts, list(ADDRESS_KEYS))
        .groupBy("year_built", *group_columns)
        .agg(F.expr("sum(count * total) AS complaints"))
    )


def with_rates(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Join :func:`count_complaint_building_pairs` to :func:`count_buildings_by_year` and add the complaint rate."""
    keys = pairs.drop("complaints").columns
    # Years have at most four digits, so the totals are small enough to broadcast.
    joined = pairs.join(F.broadcast(totals), "year_built")
    return joined.select(*keys, "total", "complaints", _rate())


def _rate() -> Column:
    return (F.col("complaints") / F.col("total")).alias("complaints_per_building")
