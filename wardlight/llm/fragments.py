"""Co-locate identical windows of a corpus without shuffling every window.

An operator assigns each window an anchor, a key derived only from its content, so identical windows
have the same anchor. Consecutive windows that share an anchor form a fragment. Then:

1. Anchors are counted. A fragment whose anchor occurs once has no duplicates and is not shuffled.
2. The remaining fragments are deduplicated per shard and shuffled into buckets by anchor, where the
   operator compares their content.
3. Matches are shuffled back to the source shards and applied to every copy of the fragment.

A hot anchor would skew its bucket, so its fragments are split into individual windows, which are
partitioned by a hash of their full content.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.llm.arrays import (
    sizes_to_offsets,
    equi_join_indices,
    to_list_array,
    get_parent_indices,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from wardlight.llm.columns import column
from wardlight.llm.shards import (
    NULL_ID_SENTINEL,
    SHARD_BYTES,
    Columns,
    KeyAggregator,
    Shards,
    get_row_ids,
    pack_rows,
    make_table_builder,
    unpack_rows,
)
from wardlight.llm.texts import Texts

_BYTES_PER_ANCHOR = 12
_BUCKETS_PER_SHARD = 2
_SHUFFLE_SCHEMA = """
    shard int, bucket int, piece array<int>, anchor array<int>, copies array<int>, first_id array<bigint>,
    size array<int>, content binary
"""


@dataclass(frozen=True)
class TaskSizes:
    """Partitioning settings. An anchor with more than ``hot_anchor`` occurrences is treated as a hot key."""

    shard_bytes: int = SHARD_BYTES
    hot_anchor: int = 20_000


class AnchoredShard(NamedTuple):
    """A shard as a sequence of units (bytes or words), with its windows grouped into fragments."""

    row_bounds: np.ndarray
    starts: np.ndarray
    window_counts: np.ndarray
    anchors: np.ndarray
    # One anchor value for each position that anchors at least one window.
    occurrences: np.ndarray
    # Returns the shard's bytes and a function that maps unit indices to byte offsets.
    content: Callable[[], tuple[bytes, Callable[[np.ndarray], np.ndarray]]]


class FragmentBucket(NamedTuple):
    """Distinct fragments, each with its anchor, occurrence count and minimum source row id."""

    fragments: Texts
    anchors: np.ndarray
    copies: np.ndarray
    first_ids: np.ndarray


@dataclass(frozen=True)
class WindowSearch:
    """A search for duplicate windows of ``width`` units.

    ``compare`` returns a bucket's matches as the columns ``fragment`` and ``offset``, plus those in
    ``match_types``, which maps column names to SQL types.
    """

    width: int
    anchor: Callable[[Texts], AnchoredShard]
    compare: Callable[[FragmentBucket], Columns]
    match_types: dict[str, str]
    sizes: TaskSizes

    def run(
        self,
        df: DataFrame,
        finalize: Callable[[pa.Table, Columns], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Search a DataFrame of ``id`` and ``text``, and call ``finalize(rows, matches)`` on each shard.

        Matches include ``start``, the offset in units within the shard, and the ``match_types`` columns.
        """
        shards = Shards(df, self.sizes.shard_bytes)
        aggregator = KeyAggregator(shards.total_bytes / _BYTES_PER_ANCHOR)
        num_buckets = _BUCKETS_PER_SHARD * shards.count

        def bucket_candidates(shard: int, rows: pa.Table, totals: pa.Table) -> Columns:
            return _MatchCandidates(self, aggregator, rows, totals).addressed(
                shard, num_buckets, get_row_ids(rows)
            )

        def apply_matches(
            shard: int, rows: pa.Table, totals: pa.Table, matches: pa.Table
        ) -> Columns:
            return finalize(
                rows,
                _MatchCandidates(self, aggregator, rows, totals).located(
                    unpack_rows(matches)
                ),
            )

        totals = aggregator.compute(
            shards,
            entries_of=lambda rows: (
                self.anchor(Texts.of(rows["text"])).occurrences,
                1,
            ),
            answer=lambda _, counts: np.where(counts > 1, counts, 0),
        )
        matches = self._compare(
            shards.apply(bucket_candidates, _SHUFFLE_SCHEMA, totals=totals)
        )
        return shards.apply(apply_matches, schema, totals=totals, matches=matches)

    def edit(
        self,
        documents: DataFrame,
        id_column: str,
        text_column: str,
        finalize: Callable[[pa.Table, Columns], Columns],
        schema: str,
    ) -> DataFrame:
        """Call ``run`` with a ``finalize`` that returns each row's new ``text`` and the ``schema`` columns.

        The other document columns are passed through to avoid joining the texts a second time.
        """
        added_schema = StructType.fromDDL(schema)
        retained_columns = [
            name for name in documents.columns if name.lower() not in added_schema.names
        ]
        passthrough = F.struct(
            *(column(name) for name in documents.columns if name != text_column)
        )
        input_df = documents.select(
            column(id_column).cast("bigint").alias("id"),
            column(text_column).alias("text"),
            passthrough.alias("others"),
        )
        edited_df = self.run(
            input_df,
            lambda rows, matches: {"others": rows["others"], **finalize(rows, matches)},
            StructType([input_df.schema["others"], *added_schema]).add(
                "text", "string"
            ),
        )
        output_columns = {
            name: F.col("text") if name == text_column else F.col("others")[name]
            for name in retained_columns
        }
        return edited_df.select(
            *(expr.alias(name) for name, expr in output_columns.items()),
            *added_schema.names,
        )

    def _compare(self, candidates_df: DataFrame) -> DataFrame:
        column_types = {"piece": "int", "offset": "int", **self.match_types}
        schema = ", ".join(
            [
                "shard int",
                *(
                    f"{name} array<{sql_type}>"
                    for name, sql_type in column_types.items()
                ),
            ]
        )
        build_table = make_table_builder(schema)

        def compare_bucket(packed: pa.Table) -> pa.Table:
            entries = unpack_rows(packed.drop_columns("content"))
            encoded = (
                _decompress(packed["content"], entries["size"].to_numpy())
                .to_arrow()
                .dictionary_encode()
            )
            fragment_idx = encoded.indices.to_numpy()
            num_fragments = len(encoded.dictionary)
            anchors = np.zeros(num_fragments, np.int32)
            first_ids = np.full(num_fragments, NULL_ID_SENTINEL)
            anchors[fragment_idx] = entries["anchor"].to_numpy()
            np.minimum.at(first_ids, fragment_idx, entries["first_id"].to_numpy())
            copy_counts = np.bincount(
                fragment_idx, entries["copies"].to_numpy()
            ).astype(np.int64)

            matches = self.compare(
                FragmentBucket(
                    Texts.of(encoded.dictionary), anchors, copy_counts, first_ids
                )
            )
            entry_idx, match_idx = equi_join_indices(fragment_idx, matches["fragment"])
            match_columns = {
                name: matches[name][match_idx] for name in ("offset", *self.match_types)
            }
            shard_ids = entries["shard"].to_numpy()
            piece_ids = entries["piece"].to_numpy()
            return build_table(
                pack_rows(
                    {"shard": shard_ids[entry_idx]},
                    piece=piece_ids[entry_idx],
                    **match_columns,
                )
            )

        return candidates_df.groupBy("bucket").applyInArrow(compare_bucket, schema)


class _MatchCandidates:
    """The pieces of a shard to compare: fragments with a repeated anchor, or single windows with a hot anchor."""

    def __init__(
        self,
        search: WindowSearch,
        aggregator: KeyAggregator,
        rows: pa.Table,
        totals: pa.Table,
    ):
        shard = search.anchor(Texts.of(rows["text"]))
        anchor_counts = aggregator.look_up(totals, shard.anchors)
        is_hot = anchor_counts > search.sizes.hot_anchor
        piece_counts = np.where(is_hot, shard.window_counts, anchor_counts > 1)
        fragment_idx = get_parent_indices(piece_counts)
        self._row_bounds = shard.row_bounds
        self._hot = is_hot[fragment_idx]
        self._anchors = shard.anchors[fragment_idx]
        self._starts = concat_ranges(shard.starts, piece_counts)
        ends = (
            self._starts
            + np.where(self._hot, 1, shard.window_counts[fragment_idx])
            + search.width
            - 1
        )

        content, to_byte_offsets = shard.content()
        ids_by_content: dict[bytes, int] = {}
        spans = zip(
            memoryview(to_byte_offsets(self._starts)), memoryview(to_byte_offsets(ends))
        )
        self._codes = np.fromiter(
            (
                ids_by_content.setdefault(content[start:end], len(ids_by_content))
                for start, end in spans
            ),
            np.int32,
        )
        self._distinct = pa.array(list(ids_by_content), pa.binary())

    def addressed(self, shard: int, num_buckets: int, row_ids: np.ndarray) -> Columns:
        """Pack the distinct pieces by bucket. Rows are sorted by id, so the first occurrence has the minimum id."""
        piece_ids, first_idx, copy_counts = np.unique(
            self._codes, return_index=True, return_counts=True
        )
        partition_keys = np.where(
            self._hot[first_idx],
            Texts.of(self._distinct).hashes(),
            self._anchors[first_idx],
        )
        row_idx = (
            np.searchsorted(self._row_bounds, self._starts[first_idx], side="right") - 1
        )
        packed = pack_rows(
            {
                "shard": shard,
                "bucket": (partition_keys % np.uint64(num_buckets)).astype(np.int32),
            },
            piece=piece_ids,
            anchor=(partition_keys >> np.uint64(32)).astype(np.int32),
            copies=copy_counts,
            first_id=row_ids[row_idx],
            size=pc.binary_length(self._distinct),
            content=self._distinct,
        )
        return packed | {"content": _compress(packed["content"])}

    def located(self, matches: pa.Table) -> Columns:
        """Expand each distinct piece's matches to all its occurrences and add their offsets within the shard."""
        occurrence_idx, match_idx = equi_join_indices(
            self._codes, matches["piece"].to_numpy()
        )
        match_columns = {
            name: matches[name].to_numpy()[match_idx] for name in matches.column_names
        }
        return match_columns | {
            "start": self._starts[occurrence_idx] + match_columns["offset"]
        }


def _compress(pieces: pa.ListArray) -> pa.BinaryArray:
    """Compress each list of pieces into one Zstandard frame. The shuffle codec does poorly on short fragments."""
    compressor = zstandard.ZstdCompressor()
    return pa.array(
        [compressor.compress(text) for text in pc.binary_join(pieces, b"").to_pylist()],
        pa.binary(),
    )


def _decompress(frames: pa.ChunkedArray, sizes: np.ndarray) -> Texts:
    content = b"".join(map(zstandard.ZstdDecompressor().decompress, frames.to_pylist()))
    return Texts(np.frombuffer(content, np.uint8), sizes_to_offsets(sizes))


def group_windows(
    break_mask: np.ndarray, row_bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the windows that fit within a row, splitting at each break. Return group starts and window counts."""
    row_lengths = np.diff(row_bounds)
    tail_lengths = np.minimum(row_lengths, width - 1)
    is_valid_start = np.ones(row_bounds[-1], bool)
    is_valid_start[concat_ranges(row_bounds[1:] - tail_lengths, tail_lengths)] = False
    starts, ends = find_runs(
        is_valid_start, np.concatenate([row_bounds, np.flatnonzero(break_mask)])
    )
    return starts, ends - starts


def spans_by_row(mask: np.ndarray, row_bounds: np.ndarray) -> pa.ListArray:
    """Return each row's maximal runs of flagged units as half-open spans relative to the row start."""
    starts, ends = find_runs(mask, row_bounds)
    list_offsets = np.searchsorted(starts, row_bounds)
    row_starts = np.repeat(row_bounds[:-1], np.diff(list_offsets))
    return to_list_array(
        to_struct_array(start=starts - row_starts, end=ends - row_starts), list_offsets
    )
