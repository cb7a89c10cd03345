"""Summary statistics and exact quantiles for series that are too large for one task.

Spark's ``percentile`` holds every distinct value of a group in one buffer. This module instead
tracks a bracket (value range) for each target rank. Each pass splits the unresolved brackets into
buckets, counts them, and narrows each bracket to the bucket containing its rank. Only bucket counts
are shuffled, only one bucket per rank is collected, and coordinate data converges within a few
passes at any scale.

``values`` has the columns ``series``, ``value`` (finite) and ``weight`` (the frequency of that value).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16

_BRACKET_FIELDS = ("series", "low", "high", "rows", "weight", "weight_below")
_BUCKET_STATISTICS = (
    "min(value) AS low",
    "max(value) AS high",
    "count(*) AS rows",
    "sum(weight) AS weight",
)


@dataclass(frozen=True)
class Bracket:
    """A series' value range from ``low`` to ``high``, with its row count and the weight in and below it."""

    series: int
    low: float
    high: float
    rows: int
    weight: int
    weight_below: int

    def holds(self, rank: int) -> bool:
        """Return whether the bracket contains the value at this zero-based rank."""
        return 0 <= rank - self.weight_below < self.weight


@dataclass(frozen=True)
class SeriesSummary:
    """A series' size, range and sample standard deviation, and a bracket for each target rank."""

    series: int
    weight: int
    low: float
    high: float
    sd: float
    brackets: Mapping[int, Bracket]

    def quantile_range(self, probability: float) -> tuple[float, float]:
        """Return bounds on the quantile at rank ``probability * (n - 1)``; equal after :func:`refine_quantiles`."""
        fractional_rank = probability * (self.weight - 1)
        lower = self.brackets[math.floor(fractional_rank)]
        upper = self.brackets[math.ceil(fractional_rank)]
        return (
            lower.low + (upper.low - lower.low) * (fractional_rank % 1),
            lower.high + (upper.high - lower.high) * (fractional_rank % 1),
        )


def summarize_series(
    values: DataFrame, probabilities: Sequence[float], resolution: float
) -> dict[int, SeriesSummary]:
    """Summarize each series in one pass, bounding the quantiles to within ``resolution``.

    All buckets of a series are shuffled to one task, so its range should span at most a few million.
    One summary per series is collected to the driver, so series ids must come from a fixed set.
    """
    bucket_start = F.floor(F.col("value") / resolution) * resolution
    # Square the offsets within each bucket, not the raw values, to avoid catastrophic cancellation.
    moments = (
        "sum(weight * offset) AS offsets",
        "sum(weight * offset * offset) AS squares",
    )
    bucket_stats = (
        values.withColumn("start", bucket_start)
        .withColumn("offset", F.expr("value - start"))
        .groupBy("series", "start")
        .agg(*map(F.expr, (*_BUCKET_STATISTICS, *moments)))
    )
    cumulative_stats = bucket_stats.selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY series ORDER BY start) - weight AS weight_below",
        "sum(weight) OVER (PARTITION BY series) AS total",
        "sum(weight * start + offsets) OVER (PARTITION BY series) AS total_value",
    ).withColumn("shift", F.expr("start - total_value / total"))

    def contains_target_rank(probability: Column) -> Column:
        relative_rank = probability * (F.col("total") - 1) - F.col("weight_below")
        return (relative_rank > -1) & (relative_rank < F.col("weight"))

    target_bracket = F.when(
        F.exists(F.lit(list(probabilities)), contains_target_rank),
        F.struct(*_BRACKET_FIELDS),
    )
    summaries = cumulative_stats.groupBy("series", "total").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.expr("sum(squares + shift * (2 * offsets + shift * weight)) AS squares"),
        F.collect_list(target_bracket).alias("brackets"),
    )
    return {
        row.series: _build_summary(row, probabilities)
        for row in summaries.orderBy("series").collect()
    }


def refine_quantiles(
    values: DataFrame,
    summaries: Mapping[int, SeriesSummary],
    num_buckets: int = BUCKETS,
    is_good_enough: Callable[[SeriesSummary], bool] = lambda summary: False,
) -> dict[int, SeriesSummary]:
    """Narrow each summary's brackets until its quantiles are exact or it satisfies ``is_good_enough``."""
    refined = dict(summaries)
    while unresolved_ranks := _get_unresolved_ranks(
        filterfalse(is_good_enough, refined.values())
    ):
        for rank, *fields in _narrow_brackets(
            values, unresolved_ranks, num_buckets
        ).collect():
            bracket = Bracket(*fields)
            summary = refined[bracket.series]
            refined[bracket.series] = replace(
                summary, brackets={**summary.brackets, rank: bracket}
            )
    return refined


def _build_summary(row: Row, probabilities: Sequence[float]) -> SeriesSummary:
    ranks = {
        round_fn(p * (row.total - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }
    candidates = [Bracket(*fields) for fields in row.brackets]
    brackets = {
        rank: bracket for rank in ranks for bracket in candidates if bracket.holds(rank)
    }
    stddev = math.sqrt(max(row.squares, 0) / max(row.total - 1, 1))
    return SeriesSummary(row.series, row.total, row.low, row.high, stddev, brackets)


def _get_unresolved_ranks(
    summaries: Iterable[SeriesSummary],
) -> dict[Bracket, list[int]]:
    ranks = defaultdict(list)
    for summary in summaries:
        for rank, bracket in summary.brackets.items():
            if bracket.low < bracket.high:
                ranks[bracket].append(rank)
    return ranks


def _narrow_brackets(
    values: DataFrame, unresolved_ranks: Mapping[Bracket, list[int]], num_buckets: int
) -> DataFrame:
    """Split the brackets into buckets and return each rank with the fields of the bucket containing it."""
    bracket_records = [
        {**asdict(bracket), "ranks": ranks}
        for bracket, ranks in unresolved_ranks.items()
    ]
    brackets = values.sparkSession.createDataFrame(
        pa.Table.from_pylist(bracket_records)
    ).drop("weight")
    # Once a bracket has few enough rows, each value gets its own bucket, which ends the search.
    bucket_expr = f"if(rows <= {num_buckets}, value, floor((value - low) / (high - low) * {num_buckets}))"
    bucket_window = Window.partitionBy("series", "weight_below").orderBy("bucket")
    weight_below = (
        F.col("weight_below") + F.sum("weight").over(bucket_window) - F.col("weight")
    )
    return (
        values.join(F.broadcast(brackets), "series")
        .filter("value BETWEEN low AND high")
        .groupBy("series", "weight_below", "ranks", F.expr(f"{bucket_expr} AS bucket"))
        .agg(*map(F.expr, _BUCKET_STATISTICS))
        .withColumn("weight_below", weight_below)
        .withColumn("rank", F.explode("ranks"))
        .filter("rank >= weight_below AND rank < weight_below + weight")
        .select("rank", *_BRACKET_FIELDS)
    )
