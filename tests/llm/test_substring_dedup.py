"""Tests for recompression-based substring deduplication against a brute-force count of all windows."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_repeated_words
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_rows_with_duplicates,
    spans,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from wardlight.llm.arrays import splitmix64
from wardlight.llm.fragments import TaskSizes
from wardlight.llm.substring_dedup import (
    select_anchor_symbols,
    recompress,
    remove_repeated_passages,
)

SMALL_ALPHABET_SEQUENCES = st.lists(st.integers(0, 2), max_size=40)


@pytest.mark.parametrize(
    ("window", "sizes"),
    [(35, TaskSizes()), (35, TaskSizes(20_000, 3)), (4, TaskSizes())],
)
def test_deduplication_matches_brute_force(spark, window, sizes):
    rows = generate_rows_with_duplicates(window)
    result_rows = remove_repeated_passages(
        create_df(spark, rows, TEXT_SCHEMA), window, sizes=sizes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, spans(row.removed), row.text or "")
        for row in result_rows
    ]
    assert sorted(actual) == sorted(remove_repeated_words(rows, window))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=40),
    SMALL_ALPHABET_SEQUENCES,
    SMALL_ALPHABET_SEQUENCES,
)
@example([1, 2, 1, 0, 0, 1, 0, 1], [2], [])
def test_window_anchor_is_independent_of_context(window, prefix, suffix):
    standalone_anchors = select_anchor_symbols(
        splitmix64(np.array(window)), len(window)
    )
    symbol_ids, starts = select_anchor_symbols(
        splitmix64(np.array(prefix + window + suffix)), len(window)
    )
    assert (symbol_ids[len(prefix)], starts[len(prefix)] - len(prefix)) == (
        standalone_anchors[0][0],
        standalone_anchors[1][0],
    )


def test_each_symbol_identifies_one_passage_and_recompression_builds_long_passages():
    word_hashes = splitmix64(np.random.default_rng(0).integers(0, 4, 3000))
    passages_by_symbol = {}
    for symbols in recompress(word_hashes):
        for symbol_id, start, end in zip(symbols.name, symbols.start, symbols.end):
            assert (
                passages_by_symbol.setdefault(
                    symbol_id, word_hashes[start:end].tolist()
                )
                == word_hashes[start:end].tolist()
            )
    anchors, _ = select_anchor_symbols(word_hashes, 35)
    assert np.median([len(passages_by_symbol[symbol_id]) for symbol_id in anchors]) >= 6


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "a b c x"), (None, "y a b c"), (1, "d e f"), (1, "d e f"), (2, None)]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_df(spark, rows, TEXT_SCHEMA)), 3
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "n_words", "id", "`a.b`")
    ) == [
        (doc_id, text, n_words, "mine", "mine")
        for doc_id, text, n_words in [
            (None, "x", 4),
            (None, "y", 4),
            (1, "", 3),
            (1, "", 3),
            (2, None, 0),
        ]
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_df(spark, [], TEXT_SCHEMA)).collect() == []
