"""Per-column data quality reports.

The report functions take label counts, with a ``cells`` column, rather than individual cells. The
same function therefore works on a stored profile, single-pass table counts and streaming totals.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardlight.functions.base_types import TYPE_LABELS
from wardlight.operators.profiling import CellProfile
from wardlight.operators.rules import INVALID, NOT_EVALUATED, VALID


def type_distribution(counts: DataFrame) -> DataFrame:
    """Return the percentage of cells of each base type, one row per column and type."""
    return (
        counts.groupBy("column_name", "base_type")
        .agg(F.sum("cells").alias("cells"))
        .withColumn("frequency_percentile", 100 * F.col("cells") / _column_total())
        .drop("cells")
    )


def type_breakdown(counts: DataFrame) -> DataFrame:
    """Return the fractions of the four base types in wide format, one row per column."""
    shares = [
        (_count_cells_with_label("base_type", label) / F.sum("cells")).alias(
            f"percent_{label}"
        )
        for label in TYPE_LABELS
    ]
    return counts.groupBy("column_name").agg(*shares)


def validity_summary(counts: DataFrame) -> DataFrame:
    """Count valid, invalid and unevaluated cells per column and semantic type."""
    return counts.groupBy("column_name", "semantic_type").agg(
        _count_cells_with_label("is_valid", VALID).alias("count_valid_semantic"),
        _count_cells_with_label("is_valid", INVALID).alias("count_invalid_semantic"),
        _count_cells_with_label("is_valid", NOT_EVALUATED).alias("count_na_semantic"),
    )


def label_shares(counts: DataFrame) -> DataFrame:
    """Add ``column_share``, each label count as a fraction of its column's total."""
    return counts.withColumn("column_share", F.col("cells") / _column_total())


def _count_cells_with_label(label_column: str, label: str) -> Column:
    return F.sum(F.when(F.col(label_column) == label, F.col("cells")).otherwise(0))


def _column_total() -> Column:
    return F.sum("cells").over(Window.partitionBy("column_name"))


Report = Callable[[CellProfile], DataFrame]

# The standard reports, keyed by output folder name. To add one, pass ``{**REPORTS, "name": function}``.
REPORTS: Mapping[str, Report] = MappingProxyType(
    {
        "base-type-aggregate": lambda profile: type_distribution(profile.counts),
        "column_base_type_breakdown": lambda profile: type_breakdown(profile.counts),
        "column-statistics": lambda profile: validity_summary(profile.counts),
    }
)


def collect_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all report metrics to ``(report_name, column_name, type_label, measure_name, amount)``.

    ``type_label`` concatenates a report row's other labels with slashes, or is ``all`` if there are none.
    """
    return reduce(
        DataFrame.union,
        (_unpivot_report(name, report) for name, report in reports.items()),
    )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    metric_columns = [
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    ]
    label_columns = [
        column
        for column in report.columns
        if column not in (*metric_columns, "column_name")
    ]
    metric_map = F.map_from_arrays(
        F.lit(metric_columns), F.array(*metric_columns).cast("array<double>")
    )
    return report.select(
        F.lit(name).alias("report_name"),
        F.expr(
            "column_name" if "column_name" in report.columns else "'all' AS column_name"
        ),
        (F.concat_ws("/", *label_columns) if label_columns else F.lit("all")).alias(
            "type_label"
        ),
        F.explode(metric_map).alias("measure_name", "amount"),
    )
