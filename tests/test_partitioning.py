"""Tests that joins stay correct and balanced when a key is skewed and the other side is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    override_conf,
    run_reference_query,
    get_physical_plan,
    collect_sorted_rows,
)
from wardlight.catalog import discover_jobs
from wardlight.operators.partitioning import (
    lookup_join,
    salted_join,
    repartition_small_input,
)
from wardlight.sources.tables import REQUESTS

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(60_000, numPartitions=32).selectExpr(key_expr, "id AS fact")


@pytest.fixture
def dimension(spark):
    return spark.range(2_000).selectExpr("nullif(id div 2, 0) AS key", "id AS detail")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(facts, dimension, how):
    joined_df = salted_join(
        facts, dimension, ["key"], how, rows_per_slice=1_000, probe_fraction=0.1
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(dimension, "key", how)
    )


def test_salted_join_distributes_skewed_and_null_keys_across_partitions(
    spark, facts, dimension
):
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, "-1"), override_conf(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = salted_join(
            facts, dimension, ["key"], rows_per_slice=500, probe_fraction=0.1
        )
        grouped = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
            "key", "task"
        )
        max_fact_count = (
            grouped.agg(F.count_distinct("fact").alias("facts"))
            .agg(F.max("facts"))
            .first()[0]
        )
    assert max_fact_count < 20_000 / 3


def test_dimension_is_broadcast_only_within_threshold(spark, facts, dimension):
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(facts, dimension, ["key"])
    )
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, "1k"):
        assert "SortMergeJoin" in get_physical_plan(
            lookup_join(facts, dimension, ["key"])
        )


@pytest.mark.parametrize(
    "name",
    [
        "repair_boroughs",
        "link_complaints_to_buildings",
        "link_complaints_keep_unmatched",
    ],
)
def test_jobs_match_reference_query_with_broadcast_disabled(spark, awkward_data, name):
    with override_conf(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        assert_same_rows(
            discover_jobs()[name](spark, awkward_data),
            run_reference_query(name, awkward_data),
        )


def test_only_small_input_is_repartitioned(spark, medium_data):
    requests_df = REQUESTS.read(spark, medium_data)
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        assert repartition_small_input(requests_df) is requests_df
    assert repartition_small_input(requests_df).count() == requests_df.count()
