"""Helpers for controlling how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so it is evaluated once per row, however many filters use it.

    Predicate pushdown inlines a column's expression into every filter that references it. Spark
    cannot inline generator output, so this uses a generator that yields exactly one row.
    """
    return F.explode(F.array(expr))
