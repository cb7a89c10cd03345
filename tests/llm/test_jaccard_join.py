"""Tests that the partition-based Jaccard join finds exactly the same components as an all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import components, find_jaccard_pairs, get_shingles
from tests.llm.corpora import (
    TEXT_SCHEMA,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardlight.llm.jaccard_join import JaccardJoin
from wardlight.llm.segment_signatures import ShingleSets, Signatures, paired_counts
from wardlight.llm.texts import Texts


def generate_near_duplicates(seed):
    """Generate clusters and chains of texts that straddle the similarity thresholds and size band boundaries."""
    rng, documents = random.Random(seed), []
    for size in (1, 2, 4, 9, 18, 34, 66, 130, 260):
        original = latest = generate_words(rng, size)
        for _ in range(8):
            latest = apply_random_edits(rng, latest, 1 + size // 100)
            documents += [
                latest,
                apply_random_edits(rng, original, rng.randint(0, 1 + size // 30)),
            ]
    base_doc = generate_words(rng, 120)
    long_doc = generate_words(rng, 30_000)
    documents += [
        apply_random_edits(rng, base_doc, rng.randint(0, 5)) for _ in range(70)
    ] + [long_doc, apply_random_edits(rng, long_doc, 50)]
    texts = [" ".join(words) for words in documents]
    texts += [None, "", "", " \n", "Ab Cd", "aB\tcd", "É", "é", "a " * 50, "a " * 9]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 0.9), JaccardJoin(5, 0.8, shard_bytes=30_000, block_shingles=1500)],
)
def test_matches_brute_force(spark, join):
    rows = generate_near_duplicates(join.shingle_words)
    shingle_sets = {
        doc_id: get_shingles(text, join.shingle_words) for doc_id, text in rows
    }
    edges = list(find_jaccard_pairs(shingle_sets, join.threshold))
    component_ids = components(shingle_sets, edges)
    degrees = Counter(chain(*edges))
    expected = sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )
    assert (
        collect_sorted_rows(join.components(create_df(spark, rows, TEXT_SCHEMA)))
        == expected
    )
    assert collect_sorted_rows(
        join.link_counts(create_df(spark, rows, TEXT_SCHEMA))
    ) == sorted((doc_id, degrees[doc_id]) for doc_id in shingle_sets)


@pytest.mark.parametrize(
    ("width", "threshold"),
    [(1, "0.3"), (1, "0.9"), (2, "0.5"), (3, "0.9"), (5, "0.8"), (2, "1")],
)
def test_candidates_include_all_similar_pairs_with_few_false_positives(
    width, threshold
):
    texts = [text for _, text in generate_near_duplicates(width + 10)]
    shingle_sets = ShingleSets.hashed(Texts.of(pa.array(texts)), width)
    signatures = Signatures(
        shingle_sets, np.ones(len(texts), bool), Fraction(threshold)
    )
    keys, inverse, counts = np.unique(
        signatures.keys.view(np.int64), return_inverse=True, return_counts=True
    )
    postings_by_key = defaultdict(lambda: ([], []))
    for row, key, is_probe in zip(
        *signatures.postings(paired_counts(keys, counts)[inverse])
    ):
        postings_by_key[key][int(is_probe)].append(int(row))
    candidates = {
        (min(a, b), max(a, b))
        for index_rows, probe_rows in postings_by_key.values()
        for a in index_rows
        for b in probe_rows
        if a != b
    }
    assert candidates >= set(
        find_jaccard_pairs(
            {n: get_shingles(text, width) for n, text in enumerate(texts)}, threshold
        )
    )
    assert Fraction(threshold) < 0.8 or len(candidates) < 0.2 * len(texts) ** 2 / 2


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    assert collect_sorted_rows(
        JaccardJoin(1, 0.9).components(create_df(spark, rows, TEXT_SCHEMA))
    ) == [(1, 10, 1), (2, 9, 1), (3, 8, 3)]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        *[(1, "a b"), (2, "a b")] * 2,
        (3, "c"),
        (4, "c"),
        (4, "d"),
        (5, "d"),
        (6, None),
    ]
    df = with_conflicting_columns(create_df(spark, rows, TEXT_SCHEMA))
    component_rows = collect_sorted_rows(
        JaccardJoin().components(df).select("doc_id", "component_id")
    )
    assert component_rows == [
        (None, None),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (4, 3),
        (5, 3),
        (6, 6),
    ]
    deduped_df = JaccardJoin().deduplicate(df)
    assert deduped_df.columns == df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (None,),
        (1,),
        (1,),
        (3,),
        (6,),
    ]
    link_counts = collect_sorted_rows(JaccardJoin().link_counts(df))
    assert link_counts == [
        (None, 0),
        (1, 3),
        (1, 3),
        (2, 3),
        (2, 3),
        (3, 1),
        (4, 1),
        (4, 1),
        (5, 1),
        (6, 0),
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin().components(create_df(spark, [], TEXT_SCHEMA)).collect() == []
    assert JaccardJoin().link_counts(create_df(spark, [], TEXT_SCHEMA)).collect() == []
