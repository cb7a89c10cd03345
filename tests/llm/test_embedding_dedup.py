"""Tests that the subspace join finds exactly the same pairs as a brute-force all-pairs comparison."""

from collections import Counter
from itertools import chain

import numpy as np
import pytest

from tests.llm.brute_force import components, find_cosine_pairs
from tests.llm.corpora import with_conflicting_columns
from tests.support import override_conf, create_df, collect_sorted_rows
from wardlight.llm.embedding_dedup import SubspaceJoin

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors(dim):
    """Generate clusters with cosines on both sides of 0.9, many near duplicates, exact duplicates and singletons."""
    rng = np.random.default_rng(dim)
    centres = rng.standard_normal((40, dim))
    cluster_members = np.repeat(centres, 8, axis=0) + 0.33 * rng.standard_normal(
        (320, dim)
    )
    near_duplicates = centres[0] + 0.05 * rng.standard_normal((200, dim))
    scaled = cluster_members * rng.uniform(0.01, 50, (320, 1))
    vectors = np.vstack(
        [
            scaled,
            near_duplicates,
            near_duplicates[:3],
            near_duplicates[:30],
            rng.standard_normal((100, dim)),
        ]
    )
    return dict(
        zip(rng.permutation(len(vectors)).tolist(), vectors.astype(np.float32).tolist())
    )


def assert_matches_brute_force(spark, join, vectors):
    edges = find_cosine_pairs(vectors, join.threshold)
    degrees = Counter(chain(*edges))
    component_ids = components(vectors, edges)
    expected = sorted(
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in vectors
    )
    assert (
        edges
        and collect_sorted_rows(
            join.components(create_df(spark, vectors.items(), VECTOR_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("length", "join"),
    [(64, SubspaceJoin()), (13, SubspaceJoin(block_size=3, cell_rows=30))],
)
def test_matches_brute_force(spark, length, join):
    assert_matches_brute_force(spark, join, generate_clustered_vectors(length))


def test_finds_all_pairs_with_clipped_codes_and_auto_broadcast_disabled(spark):
    rotation, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((64, 64)))
    # After rotation, each vector has one coordinate far outside the 8-bit quantization range.
    axis_aligned = np.repeat(
        rotation.T[:20], 10, axis=0
    ) + 0.04 * np.random.default_rng(1).standard_normal((200, 64))
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_brute_force(
            spark,
            SubspaceJoin(cell_rows=50),
            dict(enumerate(axis_aligned.astype(np.float32).tolist())),
        )


def test_handles_edge_case_vectors_ties_duplicate_rows_and_conflicting_columns(spark):
    singletons = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(singletons),
        (10, [1e300, 0.0]),
        (11, [3.0, 4.0]),
        *[(12, [-1e-300, 0.0])] * 2,
        (None, [3.0, 4.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    assert collect_sorted_rows(SubspaceJoin(threshold=0.6).components(df)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 1, 12, True),
        (12, 1, 12, True),
    ]


def test_handles_empty_input(spark):
    assert (
        SubspaceJoin().components(create_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )
