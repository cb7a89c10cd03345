"""Per-column statistics, each computed in a single scan regardless of table width."""

import math
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.base_types import BaseType, detect_type
from wardlight.functions.numbers import float_value, integer_value
from wardlight.functions.text import quote
from wardlight.functions.times import time_value
from wardlight.operators.columns import (
    build_column_index,
    column_name,
    unpivot_to_cells,
)

# Strings treated as null when loading typed tables.
NULL_TOKENS = ("", "N/A")

# A signed "nan" is the only value detected as numeric that fails the cast to double.
_TYPE_PARSERS = {
    "bigint": integer_value,
    "double": lambda text: F.when(
        text.isNotNull(), F.coalesce(float_value(text), F.lit(math.nan))
    ),
    "timestamp": time_value,
}
_STORED_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "string": "string",
}

# Sketches are pre-aggregated into this many groups, so no single task merges every input split's sketch.
_MERGE_GROUPS = 256


def count_non_nulls(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count non-nulls per column as ``(*group_cols, row_count, position, filled_cells, column_name)``."""
    count_exprs = ", ".join(f"count({quote(name)})" for name in df.columns)
    counts_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), F.expr(f"array({count_exprs}) AS _filled")
    )
    return (
        counts_df.selectExpr("*", "posexplode(_filled) AS (position, filled_cells)")
        .select("*", column_name(df.columns))
        .drop("_filled")
    )


def compute_null_fractions(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, null count and null fraction, plus the table's dimensions."""
    null_count = F.col("row_count") - F.col("filled_cells")
    return count_non_nulls(df).select(
        "column_name",
        (F.col("position") + 1).alias("ordinal"),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        null_count.alias("null_cells"),
        F.try_divide(null_count, "row_count").alias("null_fraction"),
    )


def most_common_values(df: DataFrame) -> DataFrame:
    """Return each column's most frequent non-null value, breaking ties in lexicographic order."""
    counts_df = (
        unpivot_to_cells(df)
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .count()
    )
    most_frequent = F.min(
        F.struct((-F.col("count")).alias("negated_count"), "value")
    ).alias("best")
    return (
        counts_df.groupBy("position")
        .agg(most_frequent)
        .select(
            column_name(df.columns),
            "best.value",
            F.expr("-best.negated_count AS cells"),
        )
    )


def get_top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return ``(rank_no, column, row_count, null_share)`` for the most frequent non-null values."""
    counts_df = df.groupBy(column).agg(F.count("*").alias("row_count"))
    is_null = F.col(column).isNull()
    null_count = F.sum(F.when(is_null, F.col("row_count")).otherwise(0))
    null_share = counts_df.agg(null_count / F.sum("row_count")).scalar()
    # Sort nulls last and filter them after the limit, so both uses of the counts reuse one shuffle.
    sort_cols = (is_null, F.desc("row_count"), F.col(column))
    rank_no = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        counts_df.orderBy(*sort_cols)
        .limit(limit)
        .filter(~is_null)
        .select(
            rank_no.alias("rank_no"),
            column,
            "row_count",
            null_share.alias("null_share"),
        )
    )


def estimate_distinct(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each column's non-null count and approximate distinct count (HyperLogLog).

    The standard error is ``1.04 / sqrt(2 ** precision_bits)``, or 0.8 percent by default.
    """
    # Hash the values first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), precision_bits)
    estimates_df = (
        unpivot_to_cells(df)
        .filter("value IS NOT NULL")
        .withColumn("merge_group", _merge_group())
        .groupBy("position", "merge_group")
        .agg(F.count("*").alias("cells"), sketch.alias("sketch"))
        .groupBy("position")
        .agg(
            F.sum("cells").alias("filled_cells"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    return _join_all_columns(df, estimates_df).fillna(0)


def estimate_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return ``(column_name, value, cells_estimate)`` for each column's frequent values.

    Uses a frequent-items sketch over all cells, with an error below ``min_support / 4``. Every value
    with a relative frequency of at least ``min_support`` is returned, and none below half of that.
    """
    max_items_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    sketches_df = (
        unpivot_to_cells(df)
        .withColumn("merge_group", _merge_group())
        .groupBy("position", "merge_group")
        .agg(
            F.count("*").alias("cells"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS part"),
        )
        .groupBy("position")
        .agg(
            F.sum("cells").alias("cells"),
            F.expr(f"approx_top_k_combine(part, {max_items_tracked}) AS whole"),
        )
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(whole, {top_k})) AS (value, cells_estimate)"
    )
    return (
        sketches_df.selectExpr("position", "cells", top_k_expr)
        .filter("value IS NOT NULL")
        .filter(F.col("cells_estimate") >= 0.75 * min_support * F.col("cells"))
        .select(column_name(df.columns), "value", "cells_estimate")
    )


def infer_types(df: DataFrame, keep_as_text: Collection[str] = ()) -> DataFrame:
    """Infer the narrowest type that fits each column, as ``(column_name, inferred_type, present_cells)``.

    Columns in ``keep_as_text``, such as ZIP codes with leading zeros, stay ``string``.
    """
    value, type_no = F.col("value"), F.col("type_no")
    fits_bigint = (type_no == BaseType.INT.value) & integer_value(value).isNotNull()
    narrowest_type = (
        F.when(F.every(fits_bigint), "bigint")
        .when(F.every(type_no <= BaseType.FLOAT.value), "double")
        .when(F.every(type_no == BaseType.DATETIME.value), "timestamp")
    )
    inferred_df = (
        unpivot_to_cells(df)
        .filter(~value.isin(*NULL_TOKENS))
        .withColumn("type_no", detect_type(value))
        .groupBy("position")
        .agg(narrowest_type.alias("inferred_type"), F.count("*").alias("present_cells"))
    )
    effective_type = F.when(
        ~F.col("column_name").isin(*keep_as_text), F.col("inferred_type")
    )
    return (
        _join_all_columns(df, inferred_df)
        .withColumn("inferred_type", effective_type)
        .fillna({"inferred_type": "string", "present_cells": 0})
    )


def cast_to_inferred_types(
    df: DataFrame, keep_as_text: Collection[str] = ()
) -> DataFrame:
    """Cast columns to the types from :func:`infer_types`, replacing :data:`NULL_TOKENS` with null."""
    types = {
        row.column_name: row.inferred_type
        for row in infer_types(df, keep_as_text).collect()
    }

    def cast_column(name: str) -> Column:
        text = F.col(quote(name)).cast("string")
        cleaned = F.when(~text.isin(*NULL_TOKENS), text)
        return (
            _TYPE_PARSERS[types[name]](cleaned)
            if types[name] in _TYPE_PARSERS
            else cleaned
        )

    return df.select(*(cast_column(name).alias(name) for name in df.columns))


def unpivot_typed_cells(df: DataFrame, key: str) -> DataFrame:
    """Unpivot a table with inferred types to ``key``, ``column_name``, ``stored_type`` and a value column per type."""

    def unpivot_type(type_name: str) -> DataFrame:
        names = [name for name, dtype in df.dtypes if dtype == _STORED_TYPES[type_name]]
        values = F.array(*map(quote, names)).cast(f"array<{_STORED_TYPES[type_name]}>")
        cells_df = df.select(
            F.col(key).cast("bigint"),
            F.posexplode_outer(values).alias("position", "value"),
        )
        value_cols = (
            (
                F.col("value") if value_type == type_name else F.lit(None).cast(dtype)
            ).alias(f"{value_type}_value")
            for value_type, dtype in _STORED_TYPES.items()
        )
        return cells_df.filter(F.lit(bool(names))).select(
            key, column_name(names), F.lit(type_name).alias("stored_type"), *value_cols
        )

    return reduce(DataFrame.union, map(unpivot_type, _STORED_TYPES))


def _merge_group() -> Column:
    return F.spark_partition_id() % _MERGE_GROUPS


def _join_all_columns(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Left-join column names to statistics by position, so columns without statistics get nulls."""
    columns_df = build_column_index(df.sparkSession, df.columns)
    return columns_df.join(F.broadcast(stats_df), "position", "left").drop("position")
