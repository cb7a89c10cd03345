"""Helpers for cleaning string values and column names."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\r\f\v"


def quote(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace. ``trim`` alone would leave tabs and line breaks."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of the prefixes."""
    return reduce(operator.or_, (text.startswith(prefix) for prefix in prefixes))


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build a string array literal. Uses JSON because ``lit`` makes several JVM calls per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def lookup_name(names: Sequence[str | None], index: Column) -> Column:
    """Look up a name by zero-based index, so large tables can be grouped by index and labelled afterwards."""
    return F.get(string_array_literal(names), index)


def safe_name(name: Column) -> Column:
    """Sanitize a header into an identifier, e.g. ``ZIP/Loc Code`` to ``ZIP_Loc_Code`` or ``1st`` to ``X1st``."""
    sanitized = F.regexp_replace(name, "[^A-Za-z0-9_]", "_")
    return F.regexp_replace(sanitized, r"\A(?![A-Za-z])", "X")
