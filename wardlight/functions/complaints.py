"""Predicates for filtering complaints by type.

The three heat filters range from strict to broad and match different rows, so each analysis chooses
one explicitly. All predicates return null when the complaint type is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Complaint types that analyses filter on by exact match.
HEATING = "HEATING"
GENERAL_NOISE = "Noise"
RESIDENTIAL_NOISE = "Noise - Residential"


def is_complaint_type(complaint_type: str) -> Column:
    """Check whether the complaint type exactly matches the given value."""
    return F.col("complaint_type") == complaint_type


def contains_uppercase_heat() -> Column:
    """Check whether the type contains ``HEAT``, matching both of the housing agency's heat complaint names."""
    return F.col("complaint_type").contains("HEAT")


def contains_keyword(keyword: str) -> Column:
    """Check whether the complaint type contains the keyword as a case-insensitive substring."""
    return F.lower("complaint_type").contains(keyword.lower())
