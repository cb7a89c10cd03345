"""Lookup tables built from text listings, each given as a table of ``(line_no, line_text)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.city import BOROUGH_ALIASES, BOROUGH_CODES, BOROUGHS
from wardlight.functions.text import lookup_name, strip, string_array_literal
from wardlight.sources.tables import STATE_ZIP_LINES


def parse_zip_domain(lines_df: DataFrame) -> DataFrame:
    """Parse distinct integer ``zip_code`` values from a plain list or the first field of a tab-separated one.

    Lines whose first field is not one to five digits, such as footers, are skipped.
    """
    code = strip(F.substring_index("line_text", "\t", 1))
    return (
        lines_df.filter(code.rlike(r"\A\d{1,5}\z"))
        .select(code.try_cast("int").alias("zip_code"))
        .distinct()
    )


def load_state_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state ZIP codes from ``data_dir`` with :func:`parse_zip_domain`, skipping the header line."""
    lines_df = STATE_ZIP_LINES.read(spark, data_dir)
    return parse_zip_domain(
        lines_df.filter(F.col("line_no") > lines_df.agg(F.min("line_no")).scalar())
    )


def build_gazetteer(lines_df: DataFrame) -> DataFrame:
    """Return ``(place, borough, borough_code, priority, preferred)`` for each place in each borough.

    Every place has exactly one preferred row, so joining on those rows cannot duplicate requests.
    """
    place_boroughs_df = _parse_places(lines_df).withColumn(
        "priority", F.explode("priorities")
    )
    borough_index = F.col("priority") - 1
    return place_boroughs_df.select(
        "place",
        lookup_name(BOROUGHS, borough_index).alias("borough"),
        lookup_name(tuple(BOROUGH_CODES.values()), borough_index).alias("borough_code"),
        "priority",
        (F.col("priority") == F.array_min("priorities")).alias("preferred"),
    )


def _parse_places(lines_df: DataFrame) -> DataFrame:
    """Parse ``(place, priorities)`` from lines that list a borough followed by its places.

    Place names are uppercased. A priority is a borough's 1-based position in :data:`wardlight.city.BOROUGHS`,
    and a place has one for each borough that lists it. Boroughs and their aliases are
    always included as places.
    """
    default_lines = [f"{borough},{borough}" for borough in BOROUGHS]
    default_lines += [
        f"{borough},{alias}" for alias, borough in BOROUGH_ALIASES.items()
    ]
    text_df = lines_df.select("line_text").union(
        lines_df.sparkSession.tvf.explode(string_array_literal(default_lines))
    )

    borough = F.upper(strip(F.substring_index("line_text", ",", 1)))
    fields_df = text_df.select(
        F.array_position(string_array_literal(BOROUGHS), borough)
        .cast("int")
        .alias("priority"),
        F.posexplode(F.split("line_text", ",")),
    ).withColumn("place", F.upper(strip(F.col("col"))))
    return (
        fields_df.filter("priority > 0 AND pos > 0 AND place != ''")
        .groupBy("place")
        .agg(F.collect_set("priority").alias("priorities"))
    )
