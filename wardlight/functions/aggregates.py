"""Aggregate functions that return null, rather than NaN or an error, when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if_no_nulls(col: Column) -> Column:
    """Return the sum, or null if any value is null."""
    return F.when(F.count(col) == F.count("*"), F.sum(col))


def has_multiple_values(col: Column) -> Column:
    """Check for at least two distinct values. Testing for zero variance is prone to rounding errors."""
    return F.min(col) < F.max(col)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs. Returns null if either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    correlation = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    clamped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    return F.when(
        has_multiple_values(x) & has_multiple_values(y) & ~F.isnan(correlation), clamped
    )
