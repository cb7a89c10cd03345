"""Find all near-duplicate embeddings with a subspace similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``.
A random rotation spreads that distance across the dimensions, which are then split into blocks.
In at least one block, a matching pair must be within that block's proportional share of the bound.

Each block is therefore range-joined independently on a grid: a vector is assigned to one home cell
and replicated to the lower-numbered cells within its search radius. A k-d tree prunes the search
inside each cell. A pair is a candidate only in its first matching block. Skewed cells are split into tiles.

The range joins use only quantized codes: the rotated coordinates, rounded and clipped to one byte
each. The distance bounds allow for rounding error, and clipping only reduces distances, so there are
no false negatives. Distances between codes are exact, so all tasks agree on a pair's first matching
block. A full vector is shuffled only to the tiles where it has a candidate. Those tiles verify cosine
similarity in double precision and emit link counts and a spanning forest instead of all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.llm.arrays import to_list_array, to_struct_array
from wardlight.llm.columns import column
from wardlight.llm.components import connected_components, merge_labels
from wardlight.llm.shards import Columns, make_table_builder
from wardlight.llm.texts import Texts
from wardlight.llm.tiles import replicate_to_tiles
from wardlight.sources.scratch import freeze

# Standard deviation of the quantized coordinates, chosen so that nearly all of them fit in one byte.
_QUANTIZATION_SCALE = 40

# Maximum norm of a quantized vector. Up to this norm, every sum is exact in float32.
_MAX_QUANTIZED_NORM = 1000
_ROWS_PER_BATCH = 128
_CELL_ASSIGNMENT_SCHEMA = (
    "code binary, cells array<struct<block: int, cell: bigint, left: boolean>>"
)
_CANDIDATE_SCHEMA = """
    group struct<length: int, block: int, cell: bigint>, tile bigint,
    id bigint, home boolean, left boolean, right boolean
"""
_MATCH_SCHEMA = "id bigint, n_links bigint, first_id bigint, linked_id bigint"


@dataclass(frozen=True)
class SubspaceJoin:
    """A self-join that links vectors whose cosine similarity is at least ``threshold``.

    Blocks have up to ``block_size`` dimensions. ``cell_rows`` is the target number of vectors per grid
    cell, and roughly per side of a tile. Neither these settings nor the rotation ``seed`` affect the result.
    """

    threshold: float = 0.9
    block_size: int = 8
    cell_rows: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if not -1 <= self.threshold <= 1:
            raise ValueError("the threshold must be a cosine, from -1 to 1")

    def components(
        self,
        embeddings: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

        Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never
        linked. Rows with a null id are also unlinked and get a null component. Only vectors of the
        same dimension are compared. Duplicate rows link to each other, and the threshold is
        inclusive. Other columns are ignored.
        """
        vectors_df = embeddings.select(
            column(id_column).cast("bigint"), column(vector_column)
        ).toDF("vec_id", "vector")
        # Identify exact duplicates by a 128-bit hash. Invalid rows get a null digest.
        is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("vector"))
        hash_parts = [
            F.lpad(F.hex(F.xxhash64(F.lit(seed), "vector")), 16, "0") for seed in (1, 2)
        ]
        digest = F.unhex(F.concat(*hash_parts))
        digests_df = freeze(
            vectors_df.select("vec_id", F.when(is_valid, digest).alias("digest"))
        )
        num_cells = math.ceil(digests_df.count() / self.cell_rows)
        points_df = self._points(
            vectors_df.filter(is_valid).withColumn("digest", digest), num_cells
        )
        matches_df = freeze(self._verify(self._range_join(points_df), points_df))

        link_counts_df = matches_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        components_df = connected_components(
            matches_df.select("first_id", "linked_id")
        ).toDF("first_id", "component_id")
        digest_results_df = freeze(
            points_df.join(link_counts_df, "id", "left")
            .join(components_df, "first_id", "left")
            .select(
                "digest",
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                F.coalesce("component_id", "first_id").alias("component_id"),
            )
        )
        invalid_df = digests_df.filter("digest IS NULL").select(
            "vec_id", F.lit(0), "vec_id"
        )
        result_df = (
            digests_df.join(digest_results_df, "digest")
            .drop("digest")
            .union(invalid_df)
        )
        return result_df.withColumn(
            "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
        )

    def _points(self, vectors_df: DataFrame, num_cells: int) -> DataFrame:
        """Deduplicate the vectors and assign each an ``id``, a quantized code and its grid cells."""
        distinct_df = vectors_df.groupBy("digest").agg(
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        schema = StructType(
            [*distinct_df.schema, *StructType.fromDDL(_CELL_ASSIGNMENT_SCHEMA)]
        )
        build_table = make_table_builder(schema)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dims = batch["vector"].value_lengths()
                for dim in dims.unique():
                    same_dim_batch = batch.filter(pc.equal(dims, dim))
                    input_columns = dict(
                        zip(same_dim_batch.schema.names, same_dim_batch.columns)
                    )
                    yield from build_table(
                        input_columns
                        | self._place(_to_matrix(same_dim_batch["vector"]), num_cells)
                    ).to_batches()

        # The id identifies replicas of the same point within a tile. Checkpointing keeps it stable.
        assigned_df = distinct_df.mapInArrow(assign_cells, schema)
        return freeze(assigned_df.withColumn("id", F.monotonically_increasing_id()))

    def _place(self, vectors: np.ndarray, num_cells: int) -> Columns:
        num_vectors, dim = vectors.shape
        rotation, _ = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((dim, dim))
        )
        vectors, norms = _rescale_vectors(vectors)
        codes = np.rint(
            vectors / norms[:, None] @ rotation * _quantization_norm(dim)
        ).clip(-127, 127)

        assignments = []
        stddev = _quantization_norm(dim) / math.sqrt(dim)
        for block, (axes, max_sq_dist) in enumerate(self._blocks(dim)):
            row_idx, cell_ids, is_home = _find_intersecting_cells(
                codes[:, axes], max_sq_dist, num_cells, stddev
            )
            assignments.append(
                (row_idx, np.full(len(row_idx), block), cell_ids, is_home)
            )
        row_idx, block, cell_ids, is_home = map(np.concatenate, zip(*assignments))
        order = np.argsort(row_idx, kind="stable")
        cell_structs = to_struct_array(
            block=block[order], cell=cell_ids[order], left=is_home[order]
        )
        return {
            "code": Texts(
                codes.astype(np.int8).view(np.uint8).ravel(),
                np.arange(num_vectors + 1) * dim,
            ).to_arrow(),
            "cells": to_list_array(
                cell_structs,
                np.searchsorted(row_idx[order], np.arange(num_vectors + 1)),
            ),
        }

    def _blocks(self, dim: int) -> list[tuple[slice, int]]:
        """Return each block's coordinate slice and maximum squared distance."""
        blocks = np.array_split(np.arange(dim), math.ceil(dim / self.block_size))
        return [
            (slice(axes[0], axes[-1] + 1), self._budget(len(axes), dim))
            for axes in blocks
        ]

    def _budget(self, block_dim: int, dim: int) -> int:
        """Return the maximum squared distance over ``block_dim`` of ``dim`` dimensions, allowing for rounding."""
        radius = _quantization_norm(dim) * math.sqrt(
            (2 - 2 * self.threshold) * block_dim / dim
        )
        return math.ceil((radius + math.sqrt(block_dim)) ** 2) + 1

    def _range_join(self, points_df: DataFrame) -> DataFrame:
        """Return the rows of each tile that belong to a candidate pair in that tile."""
        assignments_df = points_df.select("id", "code", F.inline("cells")).select(
            F.struct(F.length("code").alias("length"), "block", "cell").alias("group"),
            "id",
            "code",
            F.col("left").alias("home"),
            "left",
            F.lit(True).alias("right"),
            F.lit(1).alias("weight"),
        )
        build_table = make_table_builder(_CANDIDATE_SCHEMA)

        def filter_candidates(tile: pa.Table) -> pa.Table:
            has_candidate = np.zeros(len(tile), bool)
            for left, right, candidate_mask in self._candidates(tile):
                has_candidate[left[candidate_mask.any(axis=1)]] = has_candidate[
                    right[candidate_mask.any(axis=0)]
                ] = True
            return build_table(tile.filter(has_candidate))

        tiles_df = replicate_to_tiles(assignments_df, 2 * self.cell_rows)
        return tiles_df.groupBy("group", "tile").applyInArrow(
            filter_candidates, _CANDIDATE_SCHEMA
        )

    def _verify(self, candidates_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Verify candidates, returning each linked point's link count and component representative per tile."""
        build_table = make_table_builder(_MATCH_SCHEMA)
        tiles_df = candidates_df.join(points_df.drop("digest", "cells"), "id")
        return tiles_df.groupBy("group", "tile").applyInArrow(
            lambda tile: build_table(self._summarise(tile)), _MATCH_SCHEMA
        )

    def _summarise(self, tile: pa.Table) -> Columns:
        tile = tile.sort_by("first_id")
        copy_counts = tile["copies"].to_numpy()
        first_ids = tile["first_id"].to_numpy()
        vectors, norms = _rescale_vectors(_to_matrix(tile["vector"]))
        n_links = np.zeros(len(tile), np.int64)
        labels = np.arange(len(tile))
        for left, right, candidate_mask in self._candidates(tile):
            similarities = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            is_linked = candidate_mask & (similarities >= self.threshold)
            n_links[left] += is_linked @ copy_counts[right]
            n_links[right] += copy_counts[left] @ is_linked
            left_idx, right_idx = np.nonzero(
                is_linked & (labels[left, None] != labels[right])
            )
            labels = merge_labels(labels, left[left_idx], right[right_idx])
        linked_idx = np.flatnonzero(n_links)
        return {
            "id": tile["id"].take(linked_idx),
            "n_links": n_links[linked_idx],
            "first_id": first_ids[linked_idx],
            "linked_id": first_ids[labels[linked_idx]],
        }

    def _candidates(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of left indices, right indices and a mask of the candidate pairs this tile owns."""
        ids = tile["id"].to_numpy()
        is_home = tile["home"].to_numpy()
        group = tile["group"][0].as_py()
        dim = group["length"]
        codes = (
            Texts.of(tile["code"])
            .data.view(np.int8)
            .reshape(-1, dim)
            .astype(np.float32)
        )
        *prev_blocks, (axes, max_sq_dist) = self._blocks(dim)[: group["block"] + 1]
        all_left, all_right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        full_targets = _to_distance_targets(codes)
        full_max_sq_dist = self._budget(dim, dim)

        for left_idx, right_idx in _range_search(
            codes[all_left, axes], codes[all_right, axes], max_sq_dist
        ):
            # Comparing the full codes prunes most of the pairs that are close in one block.
            left = all_left[left_idx]
            right = all_right[right_idx]
            candidate_mask = _is_within_distance(
                codes[left], full_targets.take(right, axis=0), full_max_sq_dist
            )
            has_candidate = candidate_mask.any(axis=0)
            right = right[has_candidate]
            candidate_mask = candidate_mask[:, has_candidate]
            candidate_mask &= ~is_home[right] | (ids[left, None] < ids[right])
            candidate_mask &= _is_within_distance(
                codes[left, axes], _to_distance_targets(codes[right, axes]), max_sq_dist
            )
            for prev_axes, prev_max_sq_dist in prev_blocks:
                if not candidate_mask.any():
                    break
                candidate_mask &= ~_is_within_distance(
                    codes[left, prev_axes],
                    _to_distance_targets(codes[right, prev_axes]),
                    prev_max_sq_dist,
                )
            if candidate_mask.any():
                yield left, right, candidate_mask


def _quantization_norm(dim: int) -> float:
    """Return the norm that vectors of this dimension are scaled to before quantization."""
    return min(_QUANTIZATION_SCALE * math.sqrt(dim), _MAX_QUANTIZED_NORM)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, scaled by a power of two to avoid overflow when squared, and their norms."""
    doubles = vectors.astype(np.float64)
    doubles = np.ldexp(
        doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1]
    )
    return doubles, np.linalg.norm(doubles, axis=1)


def _to_distance_targets(points: np.ndarray) -> np.ndarray:
    """Augment points so that ``_is_within_distance`` can check distances with one matrix product."""
    return np.column_stack(
        [2 * points, -np.square(points).sum(axis=1), np.ones(len(points), np.float32)]
    )


def _is_within_distance(
    points: np.ndarray, targets: np.ndarray, max_sq_dist: int
) -> np.ndarray:
    """Return a mask of the point-target pairs whose squared distance is at most ``max_sq_dist``."""
    slack = max_sq_dist - np.square(points).sum(axis=1)
    return (
        np.column_stack([points, np.ones(len(points), np.float32), slack]) @ targets.T
        >= 0
    )


def _range_search(
    left: np.ndarray, right: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index batches of nearby left points and the right points within ``max_sq_dist`` of any of them.

    The left points are split at the median as in a k-d tree. Each node keeps only the right points
    within range of its bounding box.
    """
    targets = _to_distance_targets(right)
    right_by_axis = np.ascontiguousarray(right.T)
    stack = [(np.arange(len(left)), np.arange(len(right)))] if len(left) else []
    while stack:
        left_idx, right_idx = stack.pop()
        points = left[left_idx]
        deltas = right_by_axis.take(right_idx, axis=1)
        deltas -= np.clip(
            deltas, points.min(axis=0)[:, None], points.max(axis=0)[:, None]
        )
        right_idx = right_idx[np.einsum("ij,ij->j", deltas, deltas) <= max_sq_dist]
        if len(left_idx) <= _ROWS_PER_BATCH:
            yield left_idx, right_idx[
                _is_within_distance(
                    points, targets.take(right_idx, axis=0), max_sq_dist
                ).any(axis=0)
            ]
        elif len(right_idx):
            order = np.argpartition(
                points[:, points.var(axis=0).argmax()], len(left_idx) // 2
            )
            stack += [
                (left_idx[half], right_idx)
                for half in np.split(order, [len(left_idx) // 2])
            ]


def _find_intersecting_cells(
    points: np.ndarray, max_sq_dist: int, num_cells: int, stddev: float
) -> tuple[np.ndarray, ...]:
    """Return row indices, cell ids and home flags for the cells in range of each point, up to its home cell id."""
    bins_per_axis = np.ones(points.shape[1], np.int64)
    while bins_per_axis.prod() < num_cells:
        bins_per_axis[bins_per_axis.argmin()] += 1

    row_idx = np.arange(len(points))
    sq_dist = np.zeros(len(points))
    cell_ids = np.zeros(len(points), np.int64)
    home_cell_ids = np.zeros(len(points), np.int64)
    for values, num_bins in zip(points.T, bins_per_axis):
        bin_edges = np.array(
            [
                NormalDist(0, stddev).inv_cdf(bin_idx / num_bins)
                for bin_idx in range(1, num_bins)
            ]
        ).round()
        nearest = np.clip(
            values[row_idx, None],
            np.append(-np.inf, bin_edges),
            np.append(bin_edges, np.inf),
        )
        total_sq_dist = sq_dist[:, None] + np.square(values[row_idx, None] - nearest)
        parent_idx, bin_idx = np.nonzero(total_sq_dist <= max_sq_dist)
        row_idx = row_idx[parent_idx]
        sq_dist = total_sq_dist[parent_idx, bin_idx]
        cell_ids = cell_ids[parent_idx] * num_bins + bin_idx
        home_cell_ids = home_cell_ids * num_bins + np.searchsorted(bin_edges, values)
    keep_mask = cell_ids <= home_cell_ids[row_idx]
    return (
        row_idx[keep_mask],
        cell_ids[keep_mask],
        (cell_ids == home_cell_ids[row_idx])[keep_mask],
    )
