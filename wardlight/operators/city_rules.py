"""Built-in validation rules for service request fields."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight import city
from wardlight.functions.base_types import BaseType
from wardlight.functions.numbers import float_value, integer_value
from wardlight.functions.places import is_borough_name
from wardlight.functions.text import starts_with_any
from wardlight.functions.times import EXPORT_TIMESTAMP_FORMAT, is_in_period
from wardlight.operators.rules import Cell, Rule, RuleSet

# The prefix identifies a school region name; the suffix determines whether it is valid.
_REGION_PREFIXES = ("Alternative", "Region", "District")
_REGION_SUFFIX_PATTERN = r"\s(?:[1-9]|10|75|Superintendency)\z"

# A school number starts with an optional borough letter and up to three digits.
_SCHOOL_NUMBER_PATTERN = r"\A[BMQRX]?+\d{1,3}+(?:[A-Z]|(?![\p{L}\p{N}_]))"
_SCHOOL_NUMBER_LENGTH = 8

# ZIP codes have up to five digits. Phone numbers have ten digits and no leading zero.
_MAX_ZIP = 99_999
_PHONE_NUMBER_PATTERN = r"\A[1-9]\d{9}\z"

# Allowed first characters of an address or name.
_ADDRESS_START_PATTERN = r"\A[\p{L}\p{N}_,.-]"

_log = logging.getLogger(__name__)


def zip_rule(domain: DataFrame | None) -> Rule:
    """Match integers of up to five digits and validate them against ``domain``, if provided."""
    if domain is None:
        _log.warning("There is no list of ZIP codes, so their validity is not judged")
        in_range = [lambda cell: cell.value.between(1, _MAX_ZIP)]
        return Rule(
            "zip",
            base_type=BaseType.INT,
            read=integer_value,
            matches=in_range,
            judges=False,
        )
    return Rule(
        "zip",
        base_type=BaseType.INT,
        read=integer_value,
        domain=domain.filter(domain[0].between(0, _MAX_ZIP)),
        small_domain=True,
        matches=[lambda cell: cell.listed | cell.value.between(1, _MAX_ZIP)],
        valid_if=[lambda cell: cell.listed],
    )


def phone_rule(area_codes: Sequence[str] = city.AREA_CODES) -> Rule:
    """Match unformatted ten-digit phone numbers and validate their area code."""
    return Rule(
        "phone_num",
        base_type=BaseType.INT,
        matches=[lambda cell: cell.text.rlike(_PHONE_NUMBER_PATTERN)],
        valid_if=[lambda cell: starts_with_any(cell.text, area_codes)],
    )


def coordinate_rule(
    latitude_range: tuple[float, float] = city.LATITUDE_RANGE,
    longitude_range: tuple[float, float] = city.LONGITUDE_RANGE,
) -> Rule:
    """Validate that a coordinate is in either range. Rules apply per cell, so swapped coordinates pass."""
    return Rule(
        "coordinate",
        base_type=BaseType.FLOAT,
        read=float_value,
        matches=[lambda cell: cell.value.between(-180, 180)],
        valid_if=[
            lambda cell: cell.value.between(*latitude_range)
            | cell.value.between(*longitude_range)
        ],
    )


def date_rule(
    start: datetime = city.PERIOD_START,
    end: datetime = city.PERIOD_END,
    time_format: str = EXPORT_TIMESTAMP_FORMAT,
) -> Rule:
    """Match parseable timestamps and validate that they fall between ``start`` and ``end``."""
    return Rule(
        "date",
        base_type=BaseType.DATETIME,
        valid_if=[lambda cell: is_in_period(cell.text, start, end, time_format)],
    )


def borough_rule() -> Rule:
    """Match borough names. Every match is valid."""
    return Rule(
        "borough",
        base_type=BaseType.STRING,
        matches=[lambda cell: is_borough_name(cell.text)],
    )


def school_region_rule() -> Rule:
    """Match school region and district names by prefix and validate their suffix."""
    return Rule(
        "school_region",
        base_type=BaseType.STRING,
        matches=[lambda cell: starts_with_any(cell.text, _REGION_PREFIXES)],
        valid_if=[lambda cell: cell.text.rlike(_REGION_SUFFIX_PATTERN)],
    )


def school_number_rule() -> Rule:
    """Match strings that start with a school number and validate their length."""
    return Rule(
        "school_num",
        base_type=BaseType.STRING,
        matches=[lambda cell: cell.text.rlike(_SCHOOL_NUMBER_PATTERN)],
        valid_if=[lambda cell: F.length(cell.text) <= _SCHOOL_NUMBER_LENGTH],
    )


def address_rule() -> Rule:
    """Match possible addresses and names by their first character. Every match is valid."""
    return Rule(
        "address_name", base_type=BaseType.STRING, matches=[_starts_like_address]
    )


def _starts_like_address(cell: Cell) -> Column:
    # Fast path: nearly all matches start with an uppercase ASCII letter, so a range check avoids the regex.
    return ((cell.text >= "A") & (cell.text < "[")) | cell.text.rlike(
        _ADDRESS_START_PATTERN
    )


def city_rules(
    zip_domain: DataFrame | None, time_format: str = EXPORT_TIMESTAMP_FORMAT
) -> RuleSet:
    """Return a rule set containing all built-in rules.

    The school number rule precedes the address rule, so ``123 MAIN STREET`` is classified as an
    invalid school number. To change the precedence, build a :class:`RuleSet` in a different order.
    """
    rules = [
        zip_rule(zip_domain),
        phone_rule(),
        coordinate_rule(),
        date_rule(time_format=time_format),
        borough_rule(),
        school_region_rule(),
        school_number_rule(),
        address_rule(),
    ]
    return RuleSet(rules, time_format=time_format)
