"""Deduplicate byte strings with enhanced suffix arrays, keeping each only in its first document.

The full suffix array of the corpus is never built. Suffixes that share their first ``min_length``
bytes have the same anchor, so they go to the same bucket (see ``fragments``). Each bucket sorts its
suffixes, computes the longest common prefix (LCP) array and each suffix's preceding byte, and
traverses the LCP interval tree with a stack (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval
whose suffixes are not all preceded by the same byte is a maximal repeat, and contains all its
occurrences.

Suffixes are truncated at the end of their fragment, so a bucket sees only one segment of a long
repeat. Overlapping segments with the same occurrences form a chain and are merged afterwards. A
repeat stays split only where part of it has additional occurrences. This keeps the output size
linear, whereas the unsplit maximal repeats of many near-duplicates grow quadratically with their
length.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.arrays import (
    run_start_mask,
    spans_to_mask,
    get_parent_indices,
    batch_slices,
    concat_ranges,
    gather_windows,
)
from wardlight.llm.columns import column
from wardlight.llm.fragments import (
    AnchoredShard,
    FragmentBucket,
    TaskSizes,
    WindowSearch,
    spans_by_row,
    group_windows,
)
from wardlight.llm.shards import NULL_ID_SENTINEL, Columns, get_row_ids
from wardlight.llm.texts import Texts, sliding_uint64, hash_slices
from wardlight.sources.scratch import freeze

_WINDOWS_PER_BATCH = 1 << 15
_SUFFIXES_PER_BATCH = 1 << 17


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every sequence of ``min_length`` bytes that also occurs in a document with a smaller ID.

    Returns every input row with three added columns, overwriting any of the same name:
    ``n_bytes`` (before removal), ``removed`` (the maximal half-open byte spans) and ``kept_bytes``.
    The text is replaced by the remaining bytes, excluding any partially removed character.

    A null text is treated as empty and stays null. Null IDs sort last. Rows with the same ID, such
    as duplicate rows, are not deduplicated against each other. Texts are searched in full,
    regardless of length.
    """
    search = _build_window_search(
        min_length, {"length": "int", "first_id": "bigint"}, sizes
    )
    added_schema = "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept_bytes binary"
    return search.edit(
        documents, id_column, text_column, _remove_duplicate_spans, added_schema
    )


def find_repeat_groups(
    documents: DataFrame,
    min_length: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return one row per occurrence of each repeat group, including repeats within a document.

    Columns: the group's ``repeat_id``, ``length``, ``n_occurrences`` and ``first_doc_id``, and the
    occurrence's ``doc_id`` and byte offset ``start``. Null texts are treated as empty, null IDs sort
    last, and duplicate rows count as separate occurrences.
    """
    match_types = {
        "repeat_id": "bigint",
        "length": "int",
        "n_occurrences": "bigint",
        "first_id": "bigint",
    }
    input_df = documents.select(
        column(id_column).cast("bigint").alias("id"), column(text_column).alias("text")
    )

    def locate_occurrences(rows: pa.Table, matches: Columns) -> Columns:
        bounds = Texts.of(rows["text"]).bounds
        row_indices = np.searchsorted(bounds, matches["start"], side="right") - 1
        return matches | {
            "doc_id": rows["id"].take(row_indices),
            "start": matches["start"] - bounds[row_indices],
        }

    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in match_types.items())
        + ", doc_id bigint, start bigint"
    )
    segments = freeze(
        _build_window_search(min_length, match_types, sizes).run(
            input_df, locate_occurrences, schema
        )
    )
    first_doc_id = F.nullif("first_id", F.lit(NULL_ID_SENTINEL)).alias("first_doc_id")
    joined = segments.drop("length").join(_merge_repeat_chains(segments), "repeat_id")
    return joined.select(
        "repeat_id", "length", "n_occurrences", first_doc_id, "doc_id", "start"
    )


class SuffixArray(NamedTuple):
    """Sorted suffixes of a batch of texts. ``shared[i]`` is the LCP length of suffixes ``i - 1`` and ``i``."""

    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    shared: np.ndarray
    # The byte preceding the suffix, or a unique negative sentinel at the start of a text.
    before: np.ndarray

    @classmethod
    def of(cls, texts: Texts, counts: np.ndarray) -> "SuffixArray":
        """Build a suffix array from the first ``counts[i]`` suffixes of each text. Texts should be short."""
        text_indices = get_parent_indices(counts)
        offset = concat_ranges(0, counts)
        start = texts.bounds[text_indices] + offset
        length = texts.sizes[text_indices] - offset
        max_length = int(length.max())

        # Zero-pad each suffix and append its length to distinguish padding from zero bytes in the text.
        keys = gather_windows(texts.data, start, max_length + 4)
        keys *= np.arange(max_length + 4) < length[:, None]
        keys[:, max_length:] = length.astype(">u4")[:, None].view(np.uint8)
        order = np.argsort(keys.view(f"S{max_length + 4}").ravel())
        keys = keys[order]
        start = start[order]
        length = length[order]
        offset = offset[order]

        mismatches = keys[1:] != keys[:-1]
        mismatches[:, max_length] = True
        lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(length[1:], length[:-1]))
        prev_byte = np.where(
            offset > 0, texts.data[start - 1], -1 - np.arange(len(start))
        )
        return cls(text_indices[order], offset, length, np.append(0, lcp), prev_byte)

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, length)`` for each left-diverse interval with an LCP of at least ``min_length``."""
        lcp = np.append(np.where(self.shared >= min_length, self.shared, 0), 0)
        prev_byte_run_ids = np.cumsum(run_start_mask(self.before))

        # An interval that is not left-diverse has no left-diverse descendants, so skip its subtree.
        roots = np.flatnonzero(lcp == 0)
        is_left_diverse = (
            prev_byte_run_ids[roots[1:] - 1] > prev_byte_run_ids[roots[:-1]]
        )
        scan_indices = concat_ranges(
            roots[:-1][is_left_diverse] + 1, np.diff(roots)[is_left_diverse]
        )

        stack = [(0, 0)]
        prev_byte_run_ids = memoryview(prev_byte_run_ids)
        for end, current_lcp in zip(scan_indices.tolist(), lcp[scan_indices].tolist()):
            start = end - 1
            while current_lcp < stack[-1][0]:
                length, start = stack.pop()
                if prev_byte_run_ids[end - 1] > prev_byte_run_ids[start]:
                    yield start, end, length
            if current_lcp > stack[-1][0]:
                stack.append((current_lcp, start))


def _build_window_search(
    min_length: int, match_types: dict[str, str], sizes: TaskSizes
) -> WindowSearch:
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    anchor_fn = partial(_anchor_windows, width=min_length)
    compare_fn = partial(_find_bucket_repeats, min_length=min_length)
    return WindowSearch(min_length, anchor_fn, compare_fn, match_types, sizes)


def _anchor_windows(texts: Texts, width: int) -> AnchoredShard:
    """Anchor each window on a substring of over half its length that starts or ends with its minimizer."""
    seed_length = min(7, (width + 1) // 2)
    anchor_length = (width + seed_length + 1) // 2
    positions = np.zeros(len(texts.data), np.int32)
    for offset in range(0, len(texts.data) - width + 1, _WINDOWS_PER_BATCH):
        minimizers = _find_minimizers(
            texts.data[offset : offset + _WINDOWS_PER_BATCH + width - 1],
            width,
            seed_length,
        )
        exceeds_window = (
            minimizers - np.arange(len(minimizers), dtype=np.int32)
            > width - anchor_length
        )
        positions[offset : offset + len(minimizers)] = (
            minimizers + offset - exceeds_window * np.int32(anchor_length - seed_length)
        )

    starts, counts = group_windows(run_start_mask(positions), texts.bounds, width)
    anchors = hash_slices(
        texts.data, positions[starts], np.full(len(starts), anchor_length)
    )
    return AnchoredShard(
        texts.bounds,
        starts,
        counts,
        anchors,
        anchors,
        lambda: (texts.data.tobytes(), np.asarray),
    )


def _find_minimizers(data: np.ndarray, width: int, seed_length: int) -> np.ndarray:
    """Return the start of each window's lowest-hash substring of ``seed_length`` bytes, leftmost on ties."""
    ranks = sliding_uint64(data)[: len(data) - seed_length + 1] << np.uint64(
        64 - 8 * seed_length
    )
    ranks *= np.uint64(0x9E3779B97F4A7C15)
    ranks &= np.uint64(0xFFFFFFFF00000000)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    seeds_covered = 1
    seeds_per_window = width - seed_length + 1
    while seeds_covered < seeds_per_window:
        step = min(seeds_covered, seeds_per_window - seeds_covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        seeds_covered = seeds_covered + step
    return ranks.astype(np.int32)


def _find_bucket_repeats(bucket: FragmentBucket, min_length: int) -> Columns:
    """Find the occurrences of all maximal repeats in a bucket's fragments, processing anchors in batches."""
    order = np.argsort(bucket.anchors)
    bounds = np.append(
        np.flatnonzero(run_start_mask(bucket.anchors[order])), len(order)
    )

    # If an anchor has a single fragment, only the entire fragment can be a maximal repeat.
    is_singleton = np.repeat(np.diff(bounds) == 1, np.diff(bounds))
    suffix_counts = np.where(
        is_singleton, 1, bucket.fragments.sizes[order] - min_length + 1
    )

    results = []
    for anchor_slice in batch_slices(
        np.add.reduceat(suffix_counts, bounds[:-1]), _SUFFIXES_PER_BATCH
    ):
        batch = slice(bounds[anchor_slice.start], bounds[anchor_slice.stop])
        results.append(
            _find_maximal_repeats(
                bucket, order[batch], suffix_counts[batch], min_length
            )
        )
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }


def _find_maximal_repeats(
    bucket: FragmentBucket,
    batch_indices: np.ndarray,
    suffix_counts: np.ndarray,
    min_length: int,
) -> Columns:
    suffixes = SuffixArray.of(bucket.fragments.take(batch_indices), suffix_counts)
    fragment_ids = batch_indices[suffixes.text]
    internal_nodes = np.array(
        list(suffixes.maximal_repeats(min_length)), np.int64
    ).reshape(-1, 3)

    # Identical fragments are deduplicated before sorting, so a leaf node can also be a repeat.
    max_lcp = np.maximum(suffixes.shared, np.append(suffixes.shared[1:], 0))
    leaves = np.flatnonzero(
        (suffixes.offset == 0)
        & (bucket.copies[fragment_ids] > 1)
        & (suffixes.length > max_lcp)
    )
    start, end, length = np.concatenate(
        [internal_nodes, np.column_stack([leaves, leaves + 1, suffixes.length[leaves]])]
    ).T

    group_ids = get_parent_indices(end - start)
    suffix_indices = concat_ranges(start, end - start)
    group_starts = np.flatnonzero(run_start_mask(group_ids))
    byte_offsets = bucket.fragments.bounds[fragment_ids[start]] + suffixes.offset[start]
    return {
        "fragment": fragment_ids[suffix_indices],
        "offset": suffixes.offset[suffix_indices],
        "length": length[group_ids],
        "repeat_id": hash_slices(bucket.fragments.data, byte_offsets, length).view(
            np.int64
        )[group_ids],
        "n_occurrences": np.add.reduceat(
            bucket.copies[fragment_ids[suffix_indices]], group_starts
        )[group_ids],
        "first_id": np.minimum.reduceat(
            bucket.first_ids[fragment_ids[suffix_indices]], group_starts
        )[group_ids],
    }


def _merge_repeat_chains(segments: DataFrame) -> DataFrame:
    """Merge groups that overlap in every occurrence, returning each chain's first ``repeat_id`` and total ``length``."""
    min_starts = freeze(segments.groupBy("repeat_id").agg(F.min("start").alias("lead")))
    occurrence_hash = F.xxhash64("doc_id", F.col("start") - F.col("lead")).cast(
        "decimal(20, 0)"
    )
    groups = (
        segments.join(min_starts, "repeat_id")
        .groupBy("repeat_id", "lead", (F.col("lead") + F.col("length")).alias("end"))
        .agg(F.sum(occurrence_hash).alias("pattern"))
    )
    # Groups with the same pattern all occur in one document, which bounds the window partition size.
    pattern_window = Window.partitionBy("pattern").orderBy("lead")
    prev_max_end = F.max("end").over(
        pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return freeze(
        groups.withColumn("gap", F.col("lead") > prev_max_end)
        .withColumn("chain", F.count_if("gap").over(pattern_window))
        .groupBy("pattern", "chain")
        .agg(
            F.min_by("repeat_id", "lead").alias("repeat_id"),
            (F.max("end") - F.min("lead")).alias("length"),
        )
        .select("repeat_id", "length")
    )


def _remove_duplicate_spans(rows: pa.Table, matches: Columns) -> Columns:
    texts = Texts.of(rows["text"])
    row_indices = np.searchsorted(texts.bounds, matches["start"], side="right") - 1
    is_duplicate = get_row_ids(rows)[row_indices] > matches["first_id"]
    starts = matches["start"][is_duplicate]
    is_removed = spans_to_mask(
        starts, starts + matches["length"][is_duplicate], len(texts.data)
    )

    in_removed_char = is_removed.copy()
    non_final_bytes = np.flatnonzero(texts.continuing()[1:])
    for _ in range(3):
        split_points = non_final_bytes[
            in_removed_char[non_final_bytes] != in_removed_char[non_final_bytes + 1]
        ]
        in_removed_char[split_points] = in_removed_char[split_points + 1] = True
    valid_utf8 = texts.without(in_removed_char).to_arrow().view(pa.large_string())
    return {
        "text": pc.if_else(rows["text"].is_valid(), valid_utf8, None),
        "n_bytes": texts.sizes,
        "removed": spans_by_row(is_removed, texts.bounds),
        "kept_bytes": texts.without(is_removed).to_arrow(),
    }
