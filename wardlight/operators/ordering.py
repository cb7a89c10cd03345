"""Number, rank, preview and sample rows without shuffling the table into a single partition."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardlight.operators.partitioning import (
    choose_sort_partition_count,
    choose_partition_count,
)
from wardlight.sources.scratch import freeze

# Fraction of sort keys sampled to compute the range partition bounds.
_BOUNDS_SAMPLE_FRACTION = 0.01

# The sampling pre-filter keeps too few rows with probability below exp(-_SHORTFALL_EXPONENT).
_SHORTFALL_EXPONENT = 60


def add_row_ids(
    df: DataFrame,
    order_by: Column | str | None = None,
    *,
    by_file: bool = False,
    store: Callable[[DataFrame], DataFrame] = freeze,
) -> DataFrame:
    """Prepend a consecutive, 0-based ``id`` column, ordered by ``order_by`` (if given) and then storage order.

    Storage order is partition order, which for files depends on how Spark splits them. For rows
    read directly from files, ``by_file`` orders by file path and offset instead.
    ``store`` materializes the ordered rows, so IDs stay stable across later actions.
    """
    if by_file:
        split_id = F.struct("_metadata.file_path", "_metadata.file_block_start")
    else:
        split_id = F.spark_partition_id()
    if order_by is not None:
        sort_key = F.col(order_by) if isinstance(order_by, str) else order_by
        df = _range_partition_and_sort(
            df, F.struct(sort_key.alias("key"), split_id.alias("split"))
        )
        split_id = F.spark_partition_id()
    return (
        _add_global_index(df, split_id, store)
        .selectExpr("_index AS id", "*")
        .drop("_index", "_part")
    )


def filter_by_row_ids(
    df: DataFrame,
    ids: Iterable[int],
    order_by: Column | None = None,
    *,
    by_file: bool = False,
) -> DataFrame:
    """Filter a materialized table by the IDs :func:`add_row_ids` assigns. Only keys are sorted and stored."""
    keyed_df = df.withColumn("_row", F.monotonically_increasing_id())
    if order_by is None:
        ids_df = add_row_ids(keyed_df.select("_row"), by_file=by_file)
    else:
        ids_df = add_row_ids(
            keyed_df.select("_row", order_by.alias("key")), "key", by_file=by_file
        )
    selected_ids_df = ids_df.filter(F.col("id").isin(list(ids))).select("id", "_row")
    return F.broadcast(selected_ids_df).join(keyed_df, "_row").drop("_row")


def rank_rows(
    df: DataFrame, order_by: str, rank_col: str, *, descending: bool = False
) -> DataFrame:
    """Add a global, 1-based rank column. Ties share a rank and leave gaps; nulls sort last."""
    sort_order = (
        F.desc_nulls_last(order_by) if descending else F.asc_nulls_last(order_by)
    )
    # Breaking ties by source partition lets a hot key span several range partitions. The partition
    # count is explicit because duplicates compress so well that Spark would otherwise coalesce them.
    partitioned_df = df.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange(choose_partition_count(df), sort_order, "_source")
    indexed_df = _add_global_index(
        partitioned_df.sortWithinPartitions(sort_order).drop("_source"),
        F.spark_partition_id(),
    )
    indexed_df = indexed_df.withColumn("_tie", F.struct(order_by))
    # A large group of tied rows spans several partitions, so salt the join key with the partition.
    ranks_df = (
        indexed_df.groupBy("_tie", "_part")
        .agg(F.min("_index").alias(rank_col))
        .withColumn(rank_col, F.min(rank_col).over(Window.partitionBy("_tie")) + 1)
    )
    return (
        indexed_df.drop("_index")
        .join(ranks_df, ["_tie", "_part"])
        .drop("_tie", "_part")
    )


def _range_partition_and_sort(df: DataFrame, sort_key: Column) -> DataFrame:
    """Range-partition and sort by key and source split, so a hot key can span several partitions.

    Spark's built-in range partitioning would rescan every column to compute its bounds. This samples
    only the sort keys, collects one bound per partition, and assigns rows by binary search.
    """
    sample_df = freeze(
        df.select(sort_key.alias("place")).sample(_BOUNDS_SAMPLE_FRACTION, seed=0)
    )
    target_partitions = choose_sort_partition_count(
        df, sample_df.count() / _BOUNDS_SAMPLE_FRACTION
    )
    grouped_sample = sample_df.repartitionByRange(target_partitions, "place").groupBy(
        F.spark_partition_id()
    )
    min_keys = [
        min_key
        for _, min_key in sorted(
            grouped_sample.agg(F.to_json(F.min("place"))).collect()
        )
    ]
    bounds = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(min_keys[1:])}]"),
            ArrayType(sample_df.schema[0].dataType),
        )
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col("_place"), index + step
        ).otherwise(index)

    num_partitions = max(len(min_keys), 1)
    steps = F.lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])
    return (
        df.withColumns(
            {"_place": sort_key, "_position": F.monotonically_increasing_id()}
        )
        .repartitionById(
            num_partitions, F.aggregate(steps, F.lit(0), binary_search_step)
        )
        .sortWithinPartitions("_place.key", "_place.split", "_position")
        .drop("_place", "_position")
    )


def _add_global_index(
    df: DataFrame, split_id: Column, store: Callable[[DataFrame], DataFrame] = freeze
) -> DataFrame:
    """Add ``_index``, the global row index in split order, and ``_part``, the hash of the split ID.

    The rows are materialized so the per-split row counts stay valid if an executor is lost.
    Only these counts, one row per split, are cumulatively summed in a single task and broadcast.
    """
    materialized_df = store(
        df.withColumns({"_split": split_id, "_index": F.monotonically_increasing_id()})
    )
    sizes_df = materialized_df.groupBy("_split").agg(
        F.count("*").alias("size"), F.min("_index").alias("first")
    )
    offset = (
        F.sum("size").over(Window.orderBy("_split")) - F.col("size") - F.col("first")
    )
    offsets_df = sizes_df.select(
        F.xxhash64("_split").alias("_part"), offset.alias("_shift")
    )
    return (
        materialized_df.withColumn("_part", F.xxhash64("_split"))
        .join(F.broadcast(offsets_df), "_part", "left")
        .withColumn("_index", F.col("_index") + F.col("_shift"))
        .drop("_split", "_shift")
    )


def get_first_rows_by_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest keys, nulls last, with a 1-based ``row_no``.

    The smallest keys are found first by scanning only the key column. The resulting filter is pushed
    down to the scan, so the other columns are read only from the few blocks containing those keys.
    """
    sort_order = F.asc_nulls_last(key)
    smallest_keys = df.select(key).orderBy(sort_order).limit(limit).collect()
    if smallest_keys and smallest_keys[-1][key] is not None:
        df = df.filter(F.col(key) <= smallest_keys[-1][key])
    row_no = F.row_number().over(Window.orderBy(sort_order))
    return (
        df.orderBy(sort_order)
        .limit(len(smallest_keys))
        .select(row_no.alias("row_no"), "*")
    )


def sample_rows(df: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` rows of a materialized table, or all rows if it has fewer.

    Each row gets a random key, and the rows with the smallest keys are selected. Keys above a
    threshold are filtered out during the scan (Meng, "Scalable Simple Random Sampling and Stratified
    Sampling", 2013), so only slightly more than ``sample_size`` keys are sorted. A second scan
    regenerates the same keys and filters to the selected rows without a shuffle.
    """
    row_count = df.count()
    if row_count <= sample_size:
        return df
    margin = _SHORTFALL_EXPONENT + math.sqrt(
        _SHORTFALL_EXPONENT * (_SHORTFALL_EXPONENT + 2 * sample_size)
    )
    candidates_df = df.withColumn("_draw", F.rand(seed)).filter(
        F.col("_draw") < (sample_size + margin) / row_count
    )
    (cutoff,) = (
        candidates_df.select("_draw")
        .orderBy("_draw")
        .limit(sample_size)
        .agg(F.max("_draw"))
        .first()
    )
    return candidates_df.filter(F.col("_draw") <= F.lit(cutoff)).drop("_draw")
