"""Combine exports of the same table by union or by upsert on a key."""

from collections.abc import Sequence
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.columns import field_identity

INSERTED = "inserted"
REPLACED = "replaced"

# Only the most frequent keys, and only those above this row count, cause enough skew to overload a task.
_HOT_KEY_THRESHOLD = 1000
_MAX_HOT_KEYS = 1000


class FieldMismatchError(ValueError):
    """Raised when two exports do not have the same fields."""


def check_same_fields(left_fields: Sequence[str], right_fields: Sequence[str]) -> None:
    """Raise unless the field names match by position, ignoring case and non-alphanumeric characters."""
    differences = [
        f"field {ordinal} is {left!r} and {right!r}"
        for ordinal, (left, right) in enumerate(
            zip_longest(left_fields, right_fields), start=1
        )
        if left is None
        or right is None
        or field_identity(left) != field_identity(right)
    ]
    if differences:
        raise FieldMismatchError(f"the exports differ: {'; '.join(differences)}")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``.

    Spark also applies this limit within each input split, so a hot key's duplicates are not all shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def upsert(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace stored rows with the updates that match on ``key``, and insert unmatched updates.

    Updates that share a key must be exact duplicates. ``stored`` has the columns of ``updates``
    followed by ``origin``, which is set to ``inserted`` or ``replaced``. Rows marked ``inserted``
    keep that value, which makes the upsert idempotent. A null key never replaces a stored row.

    Both inputs are range-partitioned in a single shuffle, so the output is sorted by key.
    """
    incoming_df = _deduplicate_hot_keys(updates, key).withColumns(
        {"origin": F.lit(INSERTED), "_fresh": F.lit(True)}
    )
    combined_df = (
        stored.withColumn("_fresh", F.lit(False))
        .unionByName(incoming_df)
        .repartitionByRange(key)
    )
    key_window = Window.partitionBy(key).orderBy("_fresh")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_incoming = F.col("_fresh")
    has_key = F.col(key).isNotNull()
    is_duplicate = F.lag("_fresh", default=False).over(key_window)
    is_outdated = has_key & F.max("_fresh").over(unbounded_window)
    is_replacement = (
        is_incoming & has_key & (F.lag("origin").over(key_window) != INSERTED)
    )
    merge_cols = {
        "origin": F.when(is_replacement, REPLACED).otherwise(F.col("origin")),
        "_dropped": F.when(is_incoming, is_duplicate).otherwise(is_outdated),
    }
    return (
        combined_df.withColumns(merge_cols)
        .filter("NOT _dropped")
        .drop("_fresh", "_dropped")
    )


def _deduplicate_hot_keys(updates: DataFrame, key: str) -> DataFrame:
    """Deduplicate only hot keys and the null key. Deduplicating all keys would fully sort every split."""
    counts_df = (
        updates.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("_copies"))
    )
    hot_key_counts = (
        counts_df.filter(F.col("_copies") > _HOT_KEY_THRESHOLD)
        .orderBy(F.desc("_copies"))
        .take(_MAX_HOT_KEYS)
    )
    is_hot_key = F.col(key).isNull() | F.col(key).isin(
        [value for value, _ in hot_key_counts]
    )
    return updates.filter(~is_hot_key).unionByName(
        deduplicate_by_key(updates.filter(is_hot_key), key, F.col(key))
    )
