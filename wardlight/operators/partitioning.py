"""Partitioning and join helpers that balance task load across table sizes and skewed keys."""

import math
import sys
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.sources.scratch import freeze

# A key outside the top 1,000 accounts for less than 0.1% of the rows and needs no salting.
_MAX_SALTED_KEYS = 1000

# Salt buckets are hash-partitioned. This many per partition spreads a key over nearly all partitions.
_SALT_BUCKETS_PER_PARTITION = 4

# A task can sort this many 1 KB rows in memory without spilling to disk.
_ROWS_PER_SORT_TASK = 150_000


def count_input_files(df: DataFrame) -> int:
    """Count the DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def estimate_input_splits(df: DataFrame) -> int:
    """Estimate how many tasks can read the DataFrame's input in parallel.

    Spark creates more splits than this for a small file, but only one split reads each Parquet row group.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return max(
        count_input_files(df), size_bytes // _get_sql_conf(df).filesMaxPartitionBytes()
    )


def choose_partition_count(df: DataFrame) -> int:
    """Choose one partition per input split, capped at the shuffle partition count, but at least one per core."""
    return max(
        _get_default_parallelism(df),
        min(estimate_input_splits(df), _get_sql_conf(df).numShufflePartitions()),
    )


def choose_sort_partition_count(df: DataFrame, estimated_rows: float) -> int:
    """Scale up :func:`choose_partition_count` for a sort, since a small file can hold millions of rows."""
    return max(
        choose_partition_count(df),
        min(
            math.ceil(estimated_rows / _ROWS_PER_SORT_TASK),
            _get_sql_conf(df).numShufflePartitions(),
        ),
    )


def repartition_small_input(
    df: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    A large input already has enough splits and is returned unchanged, without a shuffle. A
    checkpointed DataFrame loses its file lineage, so pass the ``source`` whose partitioning it shares.
    """
    parallelism = _get_default_parallelism(df)
    num_splits = estimate_input_splits(df if source is None else source)
    return df.repartition(parallelism) if num_splits < parallelism / 2 else df


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Inner- or left-join a fact table with arbitrarily skewed keys to a dimension table.

    The dimension is broadcast only if it is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise the join is salted.
    """
    estimated_bytes = int(
        dim_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes <= _get_sql_conf(dim_df).autoBroadcastJoinThreshold():
        return fact_df.join(F.broadcast(dim_df), list(join_keys), how)
    return salted_join(fact_df, dim_df, join_keys, how)


def size_aware_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`lookup_join`, but measure a derived dimension, whose size Spark can only estimate."""
    dim_df = freeze(dim_df)
    size_bytes = (
        dim_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= _get_sql_conf(dim_df).autoBroadcastJoinThreshold():
        return fact_df.join(F.broadcast(dim_df), list(join_keys), how)
    return salted_join(fact_df, dim_df, join_keys, how)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    rows_per_slice: int = 10_000,
    probe_fraction: float = 0.001,
) -> DataFrame:
    """Run an inner or left shuffle join that splits each hot key of the fact table into salt buckets.

    Only the dimension rows of hot keys are replicated, once per bucket. Buckets are small because a
    key with many dimension rows fans out its fact rows. Null is salted like any other key, though it
    matches nothing. Hot keys are detected from a random sample, which affects only the partitioning,
    never the result.
    """
    key_struct = F.struct(*join_keys)
    required_buckets = F.ceil(F.col("count") / (probe_fraction * rows_per_slice))
    max_buckets = (
        _SALT_BUCKETS_PER_PARTITION * _get_sql_conf(fact_df).numShufflePartitions()
    )
    hot_keys = freeze(
        fact_df.select(key_struct.alias("_hot_key"))
        .sample(probe_fraction, seed=0)
        .groupBy("_hot_key")
        .count()
        .filter(required_buckets > 1)
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
        .select(
            "_hot_key", F.least(required_buckets, F.lit(max_buckets)).alias("_slices")
        )
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        annotated = df.withColumn("_hot_key", key_struct).join(
            F.broadcast(hot_keys), "_hot_key", "left"
        )
        return annotated.fillna({"_slices": 1}).drop("_hot_key")

    # A retried task keeps its partition id, so its rows get the same salt.
    salted = with_bucket_count(fact_df).withColumn(
        "_slice", F.spark_partition_id() % F.col("_slices")
    )
    replicated = with_bucket_count(dim_df).withColumn(
        "_slice", F.expr("explode(sequence(0, _slices - 1))")
    )
    joined = salted.drop("_slices").join(
        replicated.drop("_slices"), [*join_keys, "_slice"], how
    )
    return joined.drop("_slice")


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _get_sql_conf(df: DataFrame) -> JavaObject:
    """Return the session's JVM ``SQLConf``, which parses sizes such as ``10m`` into numbers."""
    return df.sparkSession._jsparkSession.sessionState().conf()
