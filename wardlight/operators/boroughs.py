"""Repair the borough of requests from their city field, which often names a neighborhood.

``places`` is always the output of :func:`wardlight.sources.listings.build_gazetteer`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.city import UNRESOLVED_BOROUGH
from wardlight.functions.places import parse_borough
from wardlight.operators.partitioning import lookup_join
from wardlight.sources.scratch import freeze

# Input columns for the heat and noise analyses.
REDUCED_COLUMNS = (
    "unique_key",
    "created_date",
    "complaint_type",
    "incident_zip",
    "borough",
    "latitude",
    "longitude",
)


def repair_borough(
    requests: DataFrame, places: DataFrame, unresolved: str | None = UNRESOLVED_BOROUGH
) -> DataFrame:
    """Overwrite ``borough`` with a lookup on ``city``, keeping the original value as ``orig_borough``.

    The lookup is case-insensitive but does not trim whitespace. An unmatched city gives ``unresolved``,
    even if the original borough was valid; :func:`fill_borough` preserves valid boroughs.
    """
    lookup = places.filter("preferred").selectExpr(
        "place AS _place", "borough AS _found"
    )
    joined = lookup_join(
        requests.withColumn("_place", F.upper("city")), lookup, ["_place"]
    )
    repaired_columns = {
        "orig_borough": F.col("borough"),
        "borough": F.coalesce("_found", F.lit(unresolved)),
    }
    return joined.withColumns(repaired_columns).drop("_place", "_found")


def get_resolved_requests(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Return the requests whose city matches a known place, with that place's borough."""
    return repair_borough(requests, places, unresolved=None).filter(
        "borough IS NOT NULL"
    )


def reduce_requests(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Repair each request's borough and select the :data:`REDUCED_COLUMNS`."""
    return repair_borough(requests, places).select(*REDUCED_COLUMNS)


def fill_borough(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Fill only missing or invalid boroughs from the city, recording the source in ``borough_source``."""
    stated_borough = parse_borough(F.col("orig_borough"))
    city_borough = F.col("borough")
    source = F.when(stated_borough.isNotNull(), "stated").when(
        city_borough.isNotNull(), "city"
    )
    return repair_borough(requests, places, unresolved=None).withColumns(
        {
            "borough": F.coalesce(
                stated_borough, city_borough, F.lit(UNRESOLVED_BOROUGH)
            ),
            "borough_source": source.otherwise("unresolved"),
        }
    )


def build_repair_crosstab(resolved_requests: DataFrame) -> DataFrame:
    """Count :func:`get_resolved_requests` rows by ``borough`` and non-null ``orig_borough``, including zero counts."""
    with_orig_borough = resolved_requests.filter("orig_borough IS NOT NULL")
    counts = freeze(with_orig_borough.groupBy("borough", "orig_borough").count())
    # Both collections hold at most the five boroughs, regardless of how many original spellings there are.
    boroughs = counts.agg(F.collect_set("borough")).scalar()
    counts_by_borough = F.map_from_entries(F.collect_list(F.struct("borough", "count")))
    return (
        counts.groupBy("orig_borough")
        .agg(counts_by_borough.alias("found"))
        .withColumn("boroughs", boroughs)
        .withColumn("borough", F.explode("boroughs"))
        .selectExpr(
            "borough", "orig_borough", "coalesce(found[borough], 0) AS requests"
        )
    )
