"""Label the cells of a table with a base type, a semantic type and a validity flag.

A column's dominant type is its most frequent base type. Cells of that type are validated against
its rules, and all others are ``unknown``. Null counts as a string, so the values of a mostly null
numeric column are ``unknown`` too, unless ``nulls_vote`` is disabled.

No column is ever shuffled to a single task. Cells are aggregated map-side and only the counts are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.base_types import BaseType, detect_type, type_label
from wardlight.functions.text import quote
from wardlight.functions.times import EXPORT_TIMESTAMP_FORMAT
from wardlight.operators.columns import (
    column_name,
    explode_cells,
    to_string_array,
    unpivot_to_cells,
)
from wardlight.operators.ordering import add_row_ids
from wardlight.operators.partitioning import repartition_small_input
from wardlight.operators.rules import NOT_EVALUATED, RuleSet
from wardlight.sources.scratch import freeze, materialize_compressed

UNKNOWN = "unknown"
LABEL_COLUMNS = ("column_name", "base_type", "semantic_type", "is_valid")
VERDICT_COUNT_KEYS = ("position", "type_no", "verdict")
PROFILE_SCHEMA = (
    "id bigint, column_name string, value string, "
    "base_type string, semantic_type string, is_valid string"
)


class CellProfile(NamedTuple):
    """The labelled ``cells`` of a table, and their ``counts`` by :data:`LABEL_COLUMNS`."""

    cells: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, cells: DataFrame) -> "CellProfile":
        """Build a profile from stored cells, materializing the counts once for reuse across reports."""
        return cls(
            cells,
            freeze(cells.groupBy(*LABEL_COLUMNS).agg(F.count("*").alias("cells"))),
        )


def profile(
    df: DataFrame,
    columns: Sequence[str],
    rules: RuleSet,
    *,
    order_by: Column | str | None = None,
    by_file: bool = False,
    nulls_vote: bool = True,
    count_now: bool = False,
) -> CellProfile:
    """Profile the given columns, producing one :data:`PROFILE_SCHEMA` row per cell.

    ``id`` is the zero-based row id from :func:`add_row_ids`. The numbered rows are materialized, so
    the result is stable across actions. One pass over the cells finds the dominant types. With
    ``count_now`` that pass also applies the rules, so the counts need no second pass.
    """
    if not columns:
        df, by_file = df.limit(0), False
    string_values = to_string_array(columns).alias("texts")
    if order_by is None:
        rows = repartition_small_input(
            add_row_ids(
                df.select(string_values), by_file=by_file, store=_materialize_row_values
            ),
            source=df,
        )
    else:
        sort_key = F.col(quote(order_by)) if isinstance(order_by, str) else order_by
        rows = add_row_ids(
            df.select(sort_key.alias("key"), string_values),
            "key",
            by_file=by_file,
            store=_materialize_row_values,
        )
    typed_cells = _with_detected_type(
        rows.select("id", explode_cells("texts")), rules.time_format
    )
    evaluated_cells = _apply_rules(typed_cells, rules)
    verdict_counts = _count(evaluated_cells, *VERDICT_COUNT_KEYS)
    type_counts = _count_types(typed_cells)
    if count_now:
        verdict_counts = freeze(verdict_counts)
        sum_aggs = [F.sum(name).alias(name) for name in ("cells", "filled")]
        type_counts = verdict_counts.groupBy("position", "type_no").agg(*sum_aggs)
    cells_with_dominant_type = _with_dominant_type(
        evaluated_cells, freeze(_select_dominant_types(type_counts, nulls_vote))
    )
    return CellProfile(
        cells=cells_with_dominant_type.select(
            "id", column_name(columns), "value", *_final_label_columns(rules)
        ),
        counts=apply_dominant_types(
            verdict_counts, columns, rules, nulls_vote=nulls_vote
        ),
    )


def count_verdicts(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count all ``cells`` and non-null (``filled``) cells by :data:`VERDICT_COUNT_KEYS`.

    Each cell is evaluated under its own base type, so the counts are additive across batches.
    Use :func:`apply_dominant_types` to finalize them.
    """
    return _count(
        _apply_rules(
            _with_detected_type(unpivot_to_cells(df), rules.time_format), rules
        ),
        *VERDICT_COUNT_KEYS,
    )


def apply_dominant_types(
    verdict_counts: DataFrame,
    columns: Sequence[str],
    rules: RuleSet,
    *,
    nulls_vote: bool = True,
) -> DataFrame:
    """Apply each column's dominant type to verdict counts, returning ``cells`` by :data:`LABEL_COLUMNS`."""
    type_window = Window.partitionBy("position").orderBy("type_no").rangeBetween(0, 0)
    dominant_type = _dominant_type_agg(F.col("votes")).over(
        Window.partitionBy("position")
    )
    return (
        verdict_counts.withColumn(
            "votes", F.sum(_vote_count_column(nulls_vote)).over(type_window)
        )
        .withColumn("dominant_no", dominant_type)
        .groupBy("position", *_final_label_columns(rules))
        .agg(F.sum("cells").alias("cells"))
        .select(column_name(columns), *LABEL_COLUMNS[1:], "cells")
    )


def count_labels(
    df: DataFrame, rules: RuleSet, *, nulls_vote: bool = True
) -> DataFrame:
    """Count ``cells`` by :data:`LABEL_COLUMNS` in a single pass, matching the counts of :func:`profile`."""
    return apply_dominant_types(
        count_verdicts(df, rules), df.columns, rules, nulls_vote=nulls_vote
    )


def count_base_types(df: DataFrame) -> DataFrame:
    """Return ``(column_name, base_type, cells)`` for the base types that occur in each column."""
    counts = _count_types(_with_detected_type(unpivot_to_cells(df)))
    return counts.select(column_name(df.columns), _base_type(), "cells")


def find_dominant_types(df: DataFrame) -> DataFrame:
    """Return each column's dominant type, its cell count, and the dominant type excluding nulls."""
    non_null_count = F.when(F.col("filled") > 0, F.col("filled"))
    return (
        _count_types(_with_detected_type(unpivot_to_cells(df)))
        .groupBy(column_name(df.columns))
        .agg(
            type_label(_dominant_type_agg(F.col("cells"))).alias("dominant_type"),
            F.max("cells").alias("dominant_cells"),
            type_label(_dominant_type_agg(non_null_count)).alias(
                "dominant_type_non_null"
            ),
        )
    )


def compute_type_flags(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return every cell with ``is_int``, ``is_float``, ``is_datetime`` and its ``base_type``."""
    type_no = F.col("type_no")
    return _with_detected_type(unpivot_to_cells(df, keep=keep)).select(
        *keep,
        column_name(df.columns),
        "value",
        (type_no == BaseType.INT.value).alias("is_int"),
        (type_no <= BaseType.FLOAT.value).alias("is_float"),
        (type_no == BaseType.DATETIME.value).alias("is_datetime"),
        _base_type(),
    )


def off_type_cells(
    df: DataFrame, keep: Sequence[str] = (), *, nulls_vote: bool = True
) -> DataFrame:
    """Return the cells whose ``base_type`` differs from their column's ``dominant_type``."""
    cells = _with_detected_type(unpivot_to_cells(df, keep=keep))
    dominant_type = type_label(F.col("dominant_no")).alias("dominant_type")
    return (
        _with_dominant_type(
            cells, _select_dominant_types(_count_types(cells), nulls_vote)
        )
        .filter("type_no != dominant_no")
        .select(*keep, column_name(df.columns), "value", _base_type(), dominant_type)
    )


def build_value_dictionary(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count each column's distinct values and evaluate each value once under its own base type."""
    value_counts = (
        unpivot_to_cells(df)
        .groupBy("position", "value")
        .agg(F.count("*").alias("cells"))
    )
    return _apply_rules(
        _with_detected_type(value_counts, rules.time_format), rules
    ).select(column_name(df.columns), "value", "cells", _base_type(), *rules.labels())


def compute_type_shares(df: DataFrame) -> DataFrame:
    """Return each column's ``dominant_type``, ``null_share`` and array of ``type_shares``."""
    total = F.sum("cells")
    shares = [
        F.expr(f"sum(if(type_no = {base_type.value}, cells, 0))") / total
        for base_type in BaseType
    ]
    return (
        _count_types(_with_detected_type(unpivot_to_cells(df)))
        .groupBy(column_name(df.columns))
        .agg(
            type_label(_dominant_type_agg(F.col("cells"))).alias("dominant_type"),
            ((total - F.sum("filled")) / total).alias("null_share"),
            F.array(*shares).alias("type_shares"),
        )
    )


def _materialize_row_values(rows: DataFrame) -> DataFrame:
    """Materialize the ordered rows without the sort key, which is no longer needed."""
    return materialize_compressed(rows.drop("key"))


def _with_detected_type(
    cells: DataFrame, time_format: str = EXPORT_TIMESTAMP_FORMAT
) -> DataFrame:
    return cells.withColumn("type_no", detect_type(F.col("value"), time_format))


def _apply_rules(typed_cells: DataFrame, rules: RuleSet) -> DataFrame:
    return rules.judge(typed_cells, F.col("value"), F.col("type_no"))


def _count(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.count("*").alias("cells"), F.count("value").alias("filled")
    )


def _count_types(typed_cells: DataFrame) -> DataFrame:
    return _count(typed_cells, "position", "type_no")


def _vote_count_column(nulls_vote: bool) -> Column:
    return F.col("cells" if nulls_vote else "filled")


def _dominant_type_agg(cell_count: Column) -> Column:
    """Build an aggregate that picks the most frequent type, breaking ties by lowest type number."""
    return F.max_by("type_no", cell_count * len(BaseType) - F.col("type_no"))


def _select_dominant_types(type_counts: DataFrame, nulls_vote: bool) -> DataFrame:
    dominant_type = _dominant_type_agg(_vote_count_column(nulls_vote)).alias(
        "dominant_no"
    )
    return type_counts.groupBy("position").agg(dominant_type)


def _with_dominant_type(cells: DataFrame, dominant_types: DataFrame) -> DataFrame:
    """Add ``dominant_no``. The broadcast side has only one row per column."""
    return cells.join(F.broadcast(dominant_types), "position")


def _base_type() -> Column:
    return type_label(F.col("type_no")).alias("base_type")


def _final_label_columns(rules: RuleSet) -> list[Column]:
    semantic_type, validity = rules.labels()
    is_type_mismatch = F.col("type_no") != F.col("dominant_no")
    return [
        _base_type(),
        F.when(is_type_mismatch, UNKNOWN)
        .otherwise(semantic_type)
        .alias("semantic_type"),
        F.when(is_type_mismatch, NOT_EVALUATED).otherwise(validity).alias("is_valid"),
    ]
