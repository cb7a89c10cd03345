"""Histograms, correlations and trend fits."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardlight.functions.aggregates import pearson, has_multiple_values
from wardlight.functions.numbers import is_finite
from wardlight.operators.columns import column_name
from wardlight.operators.partitioning import register_pickle_by_value

register_pickle_by_value(__name__)

# Enough bisection steps to narrow the growth rate's search range below double precision.
_GROWTH_RANGE = (-700.0, 700.0)
_BISECTION_ITERATIONS = 70


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Return ``(column_name, bin_no, lower_edge, upper_edge, count)`` histograms of numeric columns.

    Each column gets ``num_bins`` equal-width bins from its minimum to its maximum, including empty
    ones, and the last bin includes its upper edge. A constant column's range is padded by 0.5 on
    each side. Nulls, NaN and infinities are excluded.
    """
    cells = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    values = cells.where(is_finite(F.col("value")))
    padding = F.when(has_multiple_values(F.col("value")), 0.0).otherwise(0.5)
    ranges = values.groupBy("position").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )

    # Halving is exact and prevents overflow when subtracting two extreme doubles.
    value, half_low = F.col("value"), F.col("low") / 2
    half_offset = value / 2 - half_low
    half_span = F.col("high") / 2 - half_low

    def get_bin_edge(index: Column) -> Column:
        return 2 * (half_low + index * (half_span / num_bins))

    if isinstance(values.schema["value"].dataType, IntegralType):
        index = F.floor(half_offset * num_bins / half_span)
    else:
        # Floating-point division can be off by one bin, so correct the index against the reported edges.
        index = F.floor(F.try_divide(half_offset, half_span) * num_bins)
        index += (
            F.when(value < get_bin_edge(index), -1)
            .when(value >= get_bin_edge(index + 1), 1)
            .otherwise(0)
        )
    bin_no = F.col("bin_no")
    return (
        values.join(F.broadcast(ranges), "position")
        .groupBy(
            "position",
            "low",
            "high",
            F.least(index + 1, F.lit(num_bins)).cast("int").alias("bin_no"),
        )
        .count()
        .groupBy("position", "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(num_bins))))
        .select(
            column_name(columns),
            bin_no,
            get_bin_edge(bin_no - 1).alias("lower_edge"),
            get_bin_edge(bin_no).alias("upper_edge"),
            F.expr("coalesce(counts[bin_no], 0) AS count"),
        )
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``(measure_a, measure_b, correlation)`` for each ordered pair of columns in one pass."""
    pairs = list(product(columns, repeat=2))
    unique_pairs = sorted({tuple(sorted(pair)) for pair in pairs})
    correlations = df.agg(
        F.array(*(pearson(F.col(a), F.col(b)) for a, b in unique_pairs)).alias("found")
    )
    pair_structs = (
        F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.expr(
                f"found[{unique_pairs.index(tuple(sorted((a, b))))}] AS correlation"
            ),
        )
        for a, b in pairs
    )
    return correlations.select(F.inline(F.array(*pair_structs)))


def linear_regression_aggs(x: Column, y: Column) -> list[Column]:
    """Return the ``points``, ``slope``, ``intercept`` and ``r_squared`` aggregates of a least-squares fit.

    Rows where either value is null are excluded. The fit is undefined if ``x`` is constant.
    """
    can_fit = has_multiple_values(F.when(y.isNotNull(), x))
    return [
        F.regr_count(y, x).alias("points"),
        F.when(can_fit, F.regr_slope(y, x)).alias("slope"),
        F.when(can_fit, F.regr_intercept(y, x)).alias("intercept"),
        (pearson(x, y) ** 2).alias("r_squared"),
    ]


def fit_poisson_trends(
    df: DataFrame, group_column: str, x: Column, exposure: str, events: str
) -> DataFrame:
    """Fit ``events ~ Poisson(exposure * rate * factor ** x)`` per group, by maximum likelihood.

    Returns the group key, total exposure and events, ``rate`` and ``factor``. The last two are null
    when the likelihood has no maximum: there are no events, or all are at the minimum or maximum ``x``.

    The likelihood depends only on the sums per value of ``x``. Spark pre-aggregates those and each fit
    receives one row per value, so ``x`` should have low cardinality, such as a year.
    """
    totals = df.groupBy(group_column, x.alias("x")).agg(
        F.sum(exposure).alias("exposure"), F.sum(events).alias("events")
    )

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x")
        trend = _fit_poisson(
            *(pdf[name].to_numpy(float) for name in ("x", "exposure", "events"))
        )
        return pd.DataFrame(
            [(*key, pdf["exposure"].sum(), pdf["events"].sum(), *trend)]
        )

    group_ddl = totals.select(group_column).schema.toDDL()
    schema = (
        f"{group_ddl}, {exposure} bigint, {events} bigint, rate double, factor double"
    )
    return totals.groupBy(group_column).applyInPandas(fit_group, schema)


def _fit_poisson(
    x: np.ndarray, exposure: np.ndarray, events: np.ndarray
) -> tuple[float, float] | tuple[None, None]:
    """Find the maximum-likelihood ``(rate, factor)`` by bisection.

    At the maximum, expected and observed events have the same total and the same mean ``x``.
    """
    total_events = events.sum()
    if total_events in (events[0], events[-1]):
        return None, None

    def compute_log_expected(growth: float) -> np.ndarray:
        return np.log(exposure) + growth * x

    centered_x = x - np.average(x, weights=events)
    low, high = _GROWTH_RANGE
    for _ in range(_BISECTION_ITERATIONS):
        growth = (low + high) / 2
        log_expected = compute_log_expected(growth)
        if centered_x @ np.exp(log_expected - log_expected.max()) < 0:
            low = growth
        else:
            high = growth
    return total_events * np.exp(
        -np.logaddexp.reduce(compute_log_expected(growth))
    ), np.exp(growth)
