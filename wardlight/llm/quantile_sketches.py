"""Mergeable relative-error quantile sketches as DataFrames (DDSketch; Masson, Rim and Lee, 2019).

A sketch assigns non-negative values to logarithmic buckets and stores the count and minimum of
each. Merging sums the counts, so the result does not depend on how the input is partitioned.
Each bucket is a separate row, so even the largest group's sketch is merged in parallel, and its
size depends on the range of the values rather than the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sketch(
    values_df: DataFrame, keys: Sequence[str], relative_error: float
) -> DataFrame:
    """Build a sketch of non-null ``value`` per group. Returns the keys, ``bucket``, ``count`` and ``least``."""
    # ln(0) is null, so zeros go to the null bucket, which sorts first.
    bucket = F.floor(F.ln("value") / math.log1p(relative_error))
    bucketed_df = values_df.dropna(subset="value").withColumns(
        {"bucket": bucket, "count": F.lit(1), "least": F.col("value")}
    )
    return merge(bucketed_df, keys)


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. All sketches must have the same relative error."""
    return sketches_df.groupBy(*keys, "bucket").agg(
        F.sum("count").alias("count"), F.min("least").alias("least")
    )


def quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the keys, total ``count`` and array of estimated ``quantiles`` for each sketch."""
    window = Window.partitionBy(*keys)
    cumulative_share = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    estimates = [
        F.min(F.when(F.col("share") >= probability, F.col("least")))
        for probability in probabilities
    ]
    return (
        sketches_df.withColumn("share", cumulative_share)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), F.array(*estimates).alias("quantiles"))
    )
