"""Find repeated passages by recompression (Jez, 2015), and remove every occurrence.

Each round replaces every run of equal symbols with a new symbol, then does the same for every pair
of a left and a right symbol. A symbol's name is a hash of the round and of what it replaces, and
one bit of that hash assigns it to the left or right set. All tasks therefore compute the same names
without sharing a dictionary, and no shuffle is needed between rounds.

Identical passages produce the same symbols except near their boundaries. Each symbol tracks its
context, the span of words it depends on. A symbol whose context lies inside a window is interior to
it and appears in every copy of that window. The best-ranked interior symbol is the window's anchor.
Spark counts the anchors, and windows that share one are compared word by word (see ``fragments``).
There are no false negatives, and a hash collision can only cause an extra comparison.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlight.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    count_per_segment,
    spans_to_mask,
    to_list_array,
    splitmix64,
    factorize_rows,
    find_runs,
    get_window_starts,
    gather_windows,
)
from wardlight.llm.fragments import (
    AnchoredShard,
    FragmentBucket,
    TaskSizes,
    WindowSearch,
    spans_by_row,
    group_windows,
)
from wardlight.llm.shards import Columns
from wardlight.llm.texts import Texts, Words

RECOMPRESSION_ROUNDS = 6

# Symbols with at least this many words rarely match by chance, so extra length does not affect anchor rank.
_MIN_DISTINCTIVE_WORDS = 6
_WINDOWS_PER_BATCH = 1 << 15
_WINDOWS_PER_FRAGMENT = 512
_INDEX_BITS = np.uint64(24)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every word that is part of a sequence of ``window`` words occurring more than once.

    Returns every input row with two added columns, overwriting any of the same name: ``n_words``
    (before removal) and ``removed`` (the maximal half-open spans of word indices). The text is
    replaced by the remaining words, joined by single spaces.

    All occurrences are removed, including the first, and repeats within a document count. Duplicate
    rows count as repeats of each other. A null text has no words and stays null. IDs, including
    nulls, are only passed through. Texts are searched in full, regardless of length.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    anchor_fn = partial(_anchor_windows, width=window)
    compare_fn = partial(_find_duplicate_windows, width=window)
    search = WindowSearch(window, anchor_fn, compare_fn, {"length": "int"}, sizes)
    added_schema = "n_words bigint, removed array<struct<start: bigint, end: bigint>>"
    return search.edit(
        documents, id_column, text_column, _remove_matched_spans, added_schema
    )


class Symbols(NamedTuple):
    """Symbols that each cover the words ``[start, end)`` and depend on the context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(field.take(indices) for field in self))


def recompress(
    word_hashes: np.ndarray, rounds: int = RECOMPRESSION_ROUNDS
) -> Iterator[Symbols]:
    """Yield the initial one-word symbols, then the new symbols created by each compression step."""
    positions = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(
        word_hashes, positions[:-1], positions[1:], positions[:-1], positions[1:]
    )
    yield symbols
    for level in range(rounds):
        symbols, new_indices = _compress_runs(symbols, word_hashes, level)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(symbols, level)
        yield symbols.take(new_indices)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray, level: int
) -> tuple[Symbols, np.ndarray]:
    run_first = np.flatnonzero(run_start_mask(symbols.name))
    run_last = np.append(run_first[1:], len(symbols.name)) - 1
    hashes = symbols.name.take(run_first)
    start = symbols.start.take(run_first)
    low = symbols.low.take(run_first)
    end = symbols.end.take(run_last)
    high = symbols.high.take(run_last)
    merged = np.flatnonzero(run_last > run_first)
    hashes[merged] = _hash_symbol_pairs(
        hashes[merged],
        (run_last[merged] - run_first[merged]).astype(np.uint64),
        2 * level,
    )

    # A run ends where the adjacent symbol differs. The adjacent word is usually enough to prove that;
    # otherwise the run inherits the context of that one symbol, but not of the rest of that symbol's run.
    prev_low, next_high = _neighbouring_spans(
        symbols.low, symbols.high, len(word_hashes)
    )
    prev_differs = word_hashes.take(start - 1) != word_hashes.take(end - 1)
    next_differs = word_hashes.take(end, mode="clip") != word_hashes.take(start)
    low = np.where(prev_differs, np.minimum(low, start - 1), prev_low.take(run_first))
    high = np.where(next_differs, np.maximum(high, end + 1), next_high.take(run_last))
    return Symbols(hashes, start, end, low, high), merged


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    is_left = symbols.name & np.uint64(1 << level) == 0
    starts_pair = np.append(is_left[:-1] > is_left[1:], False)
    group_starts = np.flatnonzero(np.append(True, ~starts_pair[:-1]))
    is_left = is_left.take(group_starts)
    starts_pair = starts_pair.take(group_starts)
    merged = np.flatnonzero(starts_pair)
    hashes = symbols.name.take(group_starts)
    hashes[merged] = _hash_symbol_pairs(
        hashes[merged], symbols.name.take(group_starts[merged] + 1), 2 * level + 1
    )

    # Even when unpaired, a left symbol depends on the next symbol, and a right symbol on the previous one.
    low = np.append(np.int32(-1), symbols.low).take(group_starts + is_left)
    high = np.append(symbols.high, symbols.end[-1] + 1).take(group_starts + is_left)
    return (
        Symbols(
            hashes,
            symbols.start.take(group_starts),
            symbols.end.take(group_starts + starts_pair),
            low,
            high,
        ),
        merged,
    )


def _neighbouring_spans(
    low: np.ndarray, high: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous symbol's ``low`` and the next one's ``high``, with out-of-range sentinels at the ends."""
    return np.append(np.int32(-1), low[:-1]), np.append(high[1:], np.int32(n_words + 1))


def _hash_symbol_pairs(first: np.ndarray, second: np.ndarray, step: int) -> np.ndarray:
    return splitmix64(splitmix64(first + np.uint64(step)) ^ second)


def select_anchor_symbols(
    word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start of each window's anchor: its longest interior symbol, with ties broken by hash."""
    symbols = Symbols(*map(np.concatenate, zip(*recompress(word_hashes))))
    n_windows = len(word_hashes) - width + 1
    first_window = np.maximum(symbols.high - width, 0)
    last_window = np.minimum(symbols.low, n_windows - 1)
    interior = np.flatnonzero(first_window <= last_window)
    length_penalty = np.maximum(
        _MIN_DISTINCTIVE_WORDS - (symbols.end - symbols.start).take(interior), 0
    ).astype(np.uint64)
    rank = length_penalty << np.uint64(36) | symbols.name.take(interior) >> np.uint64(
        28
    )
    rank = rank << _INDEX_BITS | interior.astype(np.uint64)
    min_rank = _min_covering_rank(
        first_window.take(interior), last_window.take(interior), rank, n_windows
    )
    anchor_indices = (min_rank & ((np.uint64(1) << _INDEX_BITS) - np.uint64(1))).astype(
        np.int64
    )
    return symbols.name.take(anchor_indices), symbols.start.take(anchor_indices)


def _min_covering_rank(
    first: np.ndarray, last: np.ndarray, rank: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum rank among the inclusive ranges that cover each position."""
    level = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
    sparse_table = np.full((level.max() + 1, size), np.iinfo(np.uint64).max)
    np.minimum.at(sparse_table.ravel(), level * size + first, rank)
    np.minimum.at(sparse_table.ravel(), level * size + last + 1 - (1 << level), rank)
    for upper_level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (upper_level - 1)
        lower_row = sparse_table[upper_level - 1]
        np.minimum(lower_row, sparse_table[upper_level], out=lower_row)
        np.minimum(
            lower_row[half:], sparse_table[upper_level, :-half], out=lower_row[half:]
        )
    return sparse_table[0]


def _anchor_windows(texts: Texts, width: int) -> AnchoredShard:
    words = Words(texts)
    word_hashes = words.hashes()
    anchors = np.zeros(len(words), np.uint64)
    positions = np.zeros(len(words), np.int32)
    for offset in range(0, len(words) - width + 1, _WINDOWS_PER_BATCH):
        hashes, anchor_starts = select_anchor_symbols(
            word_hashes[offset : offset + _WINDOWS_PER_BATCH + width - 1], width
        )
        (
            anchors[offset : offset + len(hashes)],
            positions[offset : offset + len(hashes)],
        ) = (hashes, anchor_starts + offset)

    is_boundary = run_start_mask(anchors)
    occurrences, _ = group_windows(
        is_boundary | run_start_mask(positions), words.bounds, width
    )
    is_boundary[::_WINDOWS_PER_FRAGMENT] = True
    starts, counts = group_windows(is_boundary, words.bounds, width)

    def build_content() -> tuple:
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        delimited_words = Texts.of(
            pc.binary_join_element_wise(words.each().to_arrow(), empty, space)
        )
        return delimited_words.data.tobytes(), delimited_words.bounds.take

    # Anchor selection favours small hashes, so rehash them to avoid skewed buckets.
    return AnchoredShard(
        words.bounds,
        starts,
        counts,
        splitmix64(anchors[starts]),
        splitmix64(anchors[occurrences]),
        build_content,
    )


def _find_duplicate_windows(bucket: FragmentBucket, width: int) -> Columns:
    """Return the spans of a bucket's fragments that are covered by duplicate windows."""
    words = Words(bucket.fragments)
    starts, fragment_ids = get_window_starts(words.bounds, width)
    window_codes = factorize_rows(gather_windows(words.codes(), starts, width))
    duplicate_starts = starts[
        np.bincount(window_codes, bucket.copies[fragment_ids])[window_codes] > 1
    ]
    span_starts, span_ends = find_runs(
        spans_to_mask(duplicate_starts, duplicate_starts + width, len(words)),
        words.bounds,
    )
    fragment_ids = np.searchsorted(words.bounds, span_starts, side="right") - 1
    return {
        "fragment": fragment_ids,
        "offset": span_starts - words.bounds[fragment_ids],
        "length": span_ends - span_starts,
    }


def _remove_matched_spans(rows: pa.Table, matches: Columns) -> Columns:
    words = Words(Texts.of(rows["text"]))
    is_removed = spans_to_mask(
        matches["start"], matches["start"] + matches["length"], len(words)
    )
    kept_words = to_list_array(
        words.each().to_arrow().filter(~is_removed),
        sizes_to_offsets(count_per_segment(~is_removed, words.bounds)),
    )
    text = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())).view(
        pa.large_string()
    )
    return {
        "text": pc.if_else(rows["text"].is_valid(), text, None),
        "n_words": np.diff(words.bounds),
        "removed": spans_by_row(is_removed, words.bounds),
    }
