"""Tests for connected components and tiling of large groups."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np

from tests.llm.brute_force import components
from tests.support import create_df, collect_sorted_rows
from wardlight.llm.components import connected_components, merge_labels
from wardlight.llm.tiles import replicate_to_tiles


def test_finds_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200)), (7, 7)]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(120)]
    component_ids = components(range(400), edges)
    result_df = connected_components(create_df(spark, edges * 2, "a bigint, b bigint"))
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
    assert merge_labels(np.arange(400), *np.array(edges).T).tolist() == [
        component_ids[node] for node in range(400)
    ]


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    members = [("hot", n, 1, n % 3 > 0, n % 2 == 0) for n in range(300)] + [
        ("one-sided", 1, 1, True, False)
    ]
    df = create_df(
        spark,
        members,
        "group string, id bigint, weight int, left boolean, right boolean",
    )
    tiles = defaultdict(list)
    for row in replicate_to_tiles(df, 40).collect():
        tiles[row.group, row.tile].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for rows in tiles.values()
        for a, b in product(rows, rows)
        if a.left and b.right
    )
    assert pair_counts == Counter(
        (a, b) for a in range(300) for b in range(0, 300, 2) if a % 3
    )
    assert max(map(len, tiles.values())) < 120


def test_connected_components_converges_on_long_chain(spark):
    chain_df = spark.range(40_000, numPartitions=2).selectExpr(
        "id", "id + 1 AS linked_id"
    )
    assert collect_sorted_rows(
        connected_components(chain_df).groupBy("component_id").count()
    ) == [(0, 40_000)]
