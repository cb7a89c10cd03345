"""Select, rename and reshape the columns of a table of any width."""

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.text import (
    lookup_name,
    quote,
    safe_name,
    strip,
    string_array_literal,
)
from wardlight.operators.partitioning import repartition_small_input

ALL_COLUMNS = ":all"

# Below this column count, shuffling rows to idle cores costs more than processing them in place.
_REPARTITION_COLUMN_THRESHOLD = 8

_log = logging.getLogger(__name__)


def resolve_requested_columns(
    columns: Sequence[str], requested: Iterable[str]
) -> list[str]:
    """Return the requested columns that exist, deduplicated and in table order; ``:all`` selects all.

    Matching is exact and case-sensitive. Each unknown name is logged once and skipped.
    """
    requested_names = dict.fromkeys(requested)
    for name in requested_names:
        if name not in columns and name != ALL_COLUMNS:
            _log.warning("The table has no column %r; skipping it", name)
    return [
        name
        for name in columns
        if name in requested_names or ALL_COLUMNS in requested_names
    ]


def select_ranges(df: DataFrame, *ranges: tuple[int, int]) -> DataFrame:
    """Select columns by position, using 1-based inclusive ranges."""
    columns = df.columns
    for first, last in ranges:
        if not 1 <= first <= last <= len(columns):
            raise ValueError(
                f"{first} to {last} is no range within {len(columns)} columns"
            )
    return df.selectExpr(
        *(quote(c) for first, last in ranges for c in columns[first - 1 : last])
    )


def field_identity(name: str) -> str:
    """Lowercase a name and strip non-alphanumerics, so ``Year Built`` matches ``year_built``."""
    return re.sub(r"[\W_]", "", name).lower()


def rename_to_match(df: DataFrame, target_names: Iterable[str]) -> DataFrame:
    """Rename columns to their match in ``target_names``, ignoring case and punctuation."""
    name_lookup = {field_identity(name): name for name in target_names}
    return df.toDF(
        *(name_lookup.get(field_identity(name), name) for name in df.columns)
    )


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to string and replace empty strings with null, like a CSV round trip."""
    quoted_names = map(quote, df.columns)
    return df.selectExpr(
        *(f"nullif(CAST({name} AS STRING), '') AS {name}" for name in quoted_names)
    )


def to_string_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array of strings."""
    cast_exprs = ", ".join(f"CAST({quote(name)} AS STRING)" for name in columns)
    return F.expr(f"CAST(array({cast_exprs}) AS ARRAY<STRING>)")


def explode_cells(array_col: Column | str) -> Column:
    """Explode a non-empty :func:`to_string_array` result into one ``(position, value)`` row per cell."""
    # For a non-outer explode, Spark adds a filter on the whole array. With computed columns,
    # constraint propagation from that filter takes time exponential in the number of columns.
    return F.posexplode_outer(array_col).alias("position", "value")


def unpivot_to_cells(
    df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*keep, position, value)`` row per cell, including nulls, in a single scan.

    Columns are identified by their position in ``columns``, which is a cheaper grouping and join
    key than the name. Use :func:`column_name` to recover the name.
    """
    columns = df.columns if columns is None else columns
    arrays_df = df.select(*keep, to_string_array(columns).alias("_texts"))
    if not columns:
        arrays_df = arrays_df.limit(0)
    elif len(columns) >= _REPARTITION_COLUMN_THRESHOLD:
        arrays_df = repartition_small_input(arrays_df)
    return arrays_df.select(*keep, explode_cells("_texts"))


def column_name(columns: Sequence[str]) -> Column:
    """Look up the ``column_name`` for a cell's position."""
    return lookup_name(columns, F.col("position")).alias("column_name")


def build_column_index(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Build a ``(position, column_name)`` lookup table, so reports can include columns with no cells."""
    return spark.tvf.posexplode(string_array_literal(columns)).toDF(
        "position", "column_name"
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return ``(ordinal, column_name, safe_name)``, with the exact name needed to request each column."""
    return build_column_index(df.sparkSession, df.columns).select(
        (F.col("position") + 1).alias("ordinal"),
        "column_name",
        safe_name(strip(F.col("column_name"))).alias("safe_name"),
    )
