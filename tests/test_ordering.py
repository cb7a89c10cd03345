"""Tests for row ID assignment, ranking, previews and sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import override_conf, create_df, collect_sorted_rows
from wardlight.operators.ordering import (
    get_first_rows_by_key,
    add_row_ids,
    rank_rows,
    sample_rows,
)
from wardlight.plans.exploration import sample_requests
from wardlight.sources.tables import REQUESTS


def test_add_row_ids_splits_skewed_key_across_partitions(spark):
    df = spark.range(40_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, hash(id)) AS key"
    )
    numbered_df = add_row_ids(df, "key")
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(sorted(row.key for row in df.collect()))
    )
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 10_000


def test_add_row_ids_limits_partition_size_for_large_input_with_few_splits(spark):
    num_rows = 400_000 * spark.sparkContext.defaultParallelism
    with override_conf(spark, "spark.sql.shuffle.partitions", "1000"):
        numbered_df = add_row_ids(
            spark.range(num_rows, numPartitions=2).toDF("key"), "key"
        )
    partition_sizes = [
        count
        for _, count in numbered_df.filter("id = key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == num_rows and max(partition_sizes) < 300_000


def test_add_row_ids_uses_input_order_without_sort_key(spark):
    df = spark.range(100, numPartitions=7).toDF("n").filter("n < 10 OR n >= 60")
    assert collect_sorted_rows(add_row_ids(df)) == list(
        enumerate([*range(10), *range(60, 100)])
    )


@pytest.mark.parametrize("descending", [False, True])
def test_rank_rows_handles_many_ties_and_nulls(spark, descending):
    rng = random.Random(1)
    values = [
        rng.choice([None, 2.5, 2.5, 0.0, -0.0, rng.uniform(-5, 5)]) for _ in range(900)
    ]
    df = create_df(spark, enumerate(values), "n bigint, v double")
    non_null_keys = [-v if descending else v for v in values if v is not None]

    def get_expected_rank(value):
        return 1 + sum(
            value is None or other < (-value if descending else value)
            for other in non_null_keys
        )

    ranked_df = rank_rows(df, "v", "place", descending=descending)
    assert collect_sorted_rows(ranked_df) == [
        (n, v, get_expected_rank(v)) for n, v in enumerate(values)
    ]


@pytest.mark.parametrize(
    ("count", "keys"), [(0, []), (2, [1, 2]), (3, [1, 2, 2]), (9, [1, 2, 2, 5, None])]
)
def test_first_rows_have_distinct_row_numbers_for_duplicate_keys(spark, count, keys):
    df = create_df(spark, [(5,), (2,), (None,), (1,), (2,)], "key int")
    assert collect_sorted_rows(get_first_rows_by_key(df, "key", count)) == list(
        enumerate(keys, 1)
    )


@pytest.mark.parametrize("size", [0, 1, 999, 1000, 1001])
def test_sample_has_exact_size_and_no_duplicates(spark, size):
    sample = collect_sorted_rows(sample_rows(spark.range(1000), size))
    assert len(sample) == len(set(sample)) == min(size, 1000)


def test_sample_is_uniform_over_skewed_partitions(spark):
    df = spark.range(900_000, numPartitions=2).union(
        spark.range(900_000, 10**6, numPartitions=20)
    )
    decile_counts_df = sample_rows(df, 50_000).groupBy(F.expr("id div 100000")).count()
    assert [
        count / 50_000 for _, count in collect_sorted_rows(decile_counts_df)
    ] == pytest.approx([0.1] * 10, abs=0.006)


def test_sampled_requests_are_a_reproducible_subset_of_input(spark, awkward_data):
    sample = collect_sorted_rows(sample_requests(spark, awkward_data, size=300, seed=3))
    assert len(sample) == 300
    assert Counter(sample) <= Counter(
        collect_sorted_rows(REQUESTS.read(spark, awkward_data))
    )
    assert sample == collect_sorted_rows(
        sample_requests(spark, awkward_data, size=300, seed=3)
    )
    assert sample != collect_sorted_rows(
        sample_requests(spark, awkward_data, size=300, seed=4)
    )
