"""Recognise and read the export's wall-clock times, such as ``01/15/2010 03:04:05 PM``.

The times carry no zone, so they never pass through Spark's zoned timestamps, where a daylight
saving gap would move them. The ``*_of`` functions cut one field out of the text, which is several
times cheaper than parsing it. They expect text that passed :func:`is_time`, or null.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.text import lookup_name

EXPORT_TIMESTAMP_FORMAT = "M/d/yyyy h:m:s a"
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_LEAP_YEAR_PATTERN = (
    r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
)
_DATE_PATTERN = (
    r"(?:0?[1-9]|1[0-2])/(?:1\d|2[0-8]|0?[1-9])/\d{4}"
    r"|(?:0?[13-9]|1[0-2])/(?:29|30)/\d{4}"
    r"|(?:0?[13578]|1[02])/31/\d{4}"
    rf"|0?2/29/{_LEAP_YEAR_PATTERN}"
)
_EXPORT_TIMESTAMP_PATTERN = (
    rf"\A(?:{_DATE_PATTERN}) (?:1[0-2]|0?[1-9]):[0-5]?\d:[0-5]?\d [AaPp][Mm]\z"
)


def is_valid_timestamp(
    text: Column, time_format: str = EXPORT_TIMESTAMP_FORMAT
) -> Column:
    """Check whether the text is a valid calendar date and time in the given Spark datetime pattern."""
    if time_format == EXPORT_TIMESTAMP_FORMAT:
        # Use a regex: Spark's parser throws on every invalid value, and most profiled cells are not timestamps.
        return (text < ":") & text.rlike(_EXPORT_TIMESTAMP_PATTERN)
    return F.try_to_timestamp(text, F.lit(time_format)).isNotNull()


def valid_timestamp_or_null(text: Column) -> Column:
    """Return the text if it is a valid timestamp in the export format, otherwise null."""
    return F.when(is_valid_timestamp(text), text)


def time_value(text: Column, time_format: str = EXPORT_TIMESTAMP_FORMAT) -> Column:
    """Convert text that passes :func:`is_valid_timestamp` to ``timestamp_ntz``."""
    return F.to_timestamp_ntz(text, F.lit(time_format))


def parse_time(text: Column) -> Column:
    """Parse arbitrary text as ``timestamp_ntz``. Returns null if it is not valid in the export format."""
    return time_value(valid_timestamp_or_null(text))


def is_in_period(
    text: Column,
    start: datetime,
    end: datetime,
    time_format: str = EXPORT_TIMESTAMP_FORMAT,
) -> Column:
    """Check whether text that passes :func:`is_valid_timestamp` is between ``start`` and ``end``, inclusive."""
    start_ts, end_ts = (
        F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    in_range = time_value(text, time_format).between(start_ts, end_ts)
    if time_format == EXPORT_TIMESTAMP_FORMAT:
        # Short-circuit on the year so that most values skip parsing.
        return year_of(text).between(start.year + 1, end.year - 1) | in_range
    return in_range


def is_in_year(text: Column, year: int) -> Column:
    """Check whether arbitrary text is a valid timestamp in ``year``. The substring filter can be pushed down."""
    return text.contains(f"/{year:04d} ") & is_valid_timestamp(text)


def year_of(text: Column) -> Column:
    """Extract the year."""
    return F.substring(F.substring_index(text, "/", -1), 1, 4).cast("int")


def month_of(text: Column) -> Column:
    """Extract the month (1-12)."""
    return F.substring_index(text, "/", 1).cast("int")


def day_of(text: Column) -> Column:
    """Extract the day of the month (1-31)."""
    return F.substring_index(F.substring_index(text, "/", 2), "/", -1).cast("int")


def day_of_year_of(text: Column) -> Column:
    """Return the day of the year (1-366)."""
    return F.dayofyear(F.make_date(year_of(text), month_of(text), day_of(text)))


def hour_of(text: Column) -> Column:
    """Extract the hour of the day (0-23)."""
    hour_12 = F.substring_index(F.substring_index(text, ":", 1), " ", -1).cast("int")
    return hour_12 % 12 + F.when(text.contains("P") | text.contains("p"), 12).otherwise(
        0
    )


def month_name(month: Column) -> Column:
    """Map a month number (1-12) to its abbreviation (``Jan`` to ``Dec``)."""
    return lookup_name(MONTH_NAMES, month - 1)
