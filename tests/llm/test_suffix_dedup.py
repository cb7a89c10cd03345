"""Tests for suffix array deduplication against a brute-force comparison of all substrings."""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_duplicate_bytes
from tests.llm.corpora import (
    TEXT_SCHEMA,
    apply_random_edits,
    generate_words,
    generate_rows_with_duplicates,
    spans,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from wardlight.llm.fragments import TaskSizes
from wardlight.llm.suffix_dedup import (
    SuffixArray,
    remove_repeated_bytes,
    find_repeat_groups,
)
from wardlight.llm.texts import Texts


def maximal_repeats(texts, min_length):
    """Map each repeated substring that cannot be extended left or right to its occurrences."""
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))

    def differs_at_offset(positions, offset):
        return (
            len(
                {
                    (
                        texts[n][pos + offset]
                        if 0 <= pos + offset < len(texts[n])
                        else (n, pos)
                    )
                    for n, pos in positions
                }
            )
            > 1
        )

    return {
        substring: positions
        for substring, positions in occurrences.items()
        if differs_at_offset(positions, -1)
        and differs_at_offset(positions, len(substring))
    }


@pytest.mark.parametrize(
    ("length", "sizes"),
    [(50, TaskSizes()), (50, TaskSizes(20_000, 3)), (9, TaskSizes())],
)
def test_deduplication_matches_brute_force(spark, length, sizes):
    rows = generate_rows_with_duplicates(length)
    result_df = remove_repeated_bytes(
        create_df(spark, rows, TEXT_SCHEMA), length, sizes=sizes
    )
    actual = [
        (row.doc_id, row.n_bytes, spans(row.removed), row.kept_bytes)
        for row in result_df.collect()
    ]
    assert sorted(actual) == sorted(remove_duplicate_bytes(rows, length))
    assert "ReusedExchange" in get_physical_plan(result_df)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("ab\0", min_size=1, max_size=14).map(str.encode), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
def test_stack_scan_finds_all_maximal_repeats_and_occurrences(strings, min_length):
    texts = Texts.of(pa.array(strings))
    suffix_array = SuffixArray.of(texts, texts.sizes)
    positions = list(zip(suffix_array.text.tolist(), suffix_array.offset.tolist()))
    suffixes = [strings[text_index][start:] for text_index, start in positions]
    assert suffixes == sorted(suffixes)
    assert suffix_array.shared.tolist()[1:] == [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    actual = [
        (suffixes[first][:length], set(positions[first:end]))
        for first, end, length in suffix_array.maximal_repeats(min_length)
    ]
    assert sorted(actual) == sorted(maximal_repeats(strings, min_length).items())


def test_groups_are_complete_and_cover_every_repeated_window(spark):
    rng = random.Random(2)
    original_words = generate_words(rng, 30)
    texts = [
        " ".join(apply_random_edits(rng, original_words, n_edits))
        for n_edits in (0, 0, 1, 1, 2, 3)
    ] + ["ab" * 40]
    encoded_texts = [text.encode() for text in texts]

    def find_occurrences(substring):
        return {
            (n, pos)
            for n, text in enumerate(encoded_texts)
            for pos in range(len(text))
            if text.startswith(substring, pos)
        }

    groups = defaultdict(list)
    for row in find_repeat_groups(
        create_df(spark, enumerate(texts), TEXT_SCHEMA), 20
    ).collect():
        groups[row.repeat_id, row.length, row.n_occurrences, row.first_doc_id].append(
            (row.doc_id, row.start)
        )
    covered_positions = set()
    for (_, length, count, first_doc_id), positions in groups.items():
        doc_id, start = positions[0]
        assert sorted(positions) == sorted(
            find_occurrences(encoded_texts[doc_id][start : start + length])
        )
        assert (count, first_doc_id) == (
            len(positions),
            min(positions)[0],
        ) and count > 1
        covered_positions |= {
            (n, pos + offset) for n, pos in positions for offset in range(length - 19)
        }
    windows = {
        (n, pos): text[pos : pos + 20]
        for n, text in enumerate(encoded_texts)
        for pos in range(len(text) - 19)
    }
    assert covered_positions == {
        position
        for position, window in windows.items()
        if len(find_occurrences(window)) > 1
    }


def test_long_passage_forms_one_maximal_group_with_all_occurrences(spark):
    passage = " ".join(generate_words(random.Random(3), 400))
    rows = [(5, f"A{passage}B"), (3, f"CC{passage}D{passage}"), (None, f"{passage}E")]
    n_bytes = len(passage.encode())
    groups_df = find_repeat_groups(create_df(spark, rows, TEXT_SCHEMA)).drop(
        "repeat_id"
    )
    assert collect_sorted_rows(groups_df) == [
        (n_bytes, 4, 3, *position)
        for position in [(None, 0), (3, 2), (3, n_bytes + 3), (5, 1)]
    ]


def test_partially_removed_multibyte_character_is_dropped_from_text(spark):
    result_df = remove_repeated_bytes(
        create_df(spark, [(1, "abcé"), (2, "xabcèy")], TEXT_SCHEMA), 4
    )
    assert collect_sorted_rows(result_df.select("text", "kept_bytes")) == [
        ("abcé", "abcé".encode()),
        ("xy", b"x\xa8y"),
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "abc!"), (7, "abc"), (7, "abc"), (8, None), (9, "?abc")]
    result_df = remove_repeated_bytes(
        with_conflicting_columns(create_df(spark, rows, TEXT_SCHEMA)), 3
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "n_bytes", "shard")
    ) == [
        (*row, "mine")
        for row in [
            (None, "!", 4),
            (7, "abc", 3),
            (7, "abc", 3),
            (8, None, 0),
            (9, "?", 4),
        ]
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(create_df(spark, [], TEXT_SCHEMA)).collect() == []
