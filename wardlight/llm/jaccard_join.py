"""Cluster documents whose word shingles meet a Jaccard similarity threshold, with no false negatives.

1. Exact duplicates are mapped to the copy with the smallest id.
2. The remaining documents' signatures are counted across the corpus, and each document allocates its
   probes by those counts (see ``segment_signatures``). Most probe only unique keys and need no more work.
3. Documents that share a probed key are not expanded into pairs. They join the candidate group of the key's
   pivot (its smallest probing id), so near-duplicates produce one row per member rather than per pair.
4. Each group's probing members are verified against its indexed members on their actual words, in
   blocks of bounded size. A block emits only a spanning forest of its links.
5. When a group needs several blocks, tiles cover the pairs that the blocks left unresolved. They skip
   pairs within its largest component, which is nearly all pairs in a large cluster of near-duplicates.

Counting links per document cannot skip pairs, so it tiles entire candidate groups. A pair is
counted in the first group where it occurs, and each tile emits one partial sum per text.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import (
    run_start_mask,
    factorize,
    to_list_array,
    get_parent_indices,
    to_struct_array,
)
from wardlight.llm.columns import column, unique_column_name
from wardlight.llm.components import connected_components, merge_labels
from wardlight.llm.segment_signatures import ShingleSets, Signatures, paired_counts
from wardlight.llm.shards import (
    NULL_ID_SENTINEL,
    SHARD_BYTES,
    Columns,
    KeyAggregator,
    Shards,
    get_row_ids,
    make_table_builder,
)
from wardlight.llm.texts import WORD_PATTERN, Texts
from wardlight.llm.tiles import replicate_to_tiles
from wardlight.operators.partitioning import size_aware_join
from wardlight.session import temporary_settings
from wardlight.sources.scratch import freeze

_BYTES_PER_KEY = 4
_BYTES_PER_POSTING = 16

# Minimum weight of a document in a block, which bounds the size of the block's pairwise matrix.
_MIN_WEIGHT = 256
_CELLS_PER_BATCH = 1 << 21
_LINK_SCHEMA = "id bigint, linked_id bigint"
_LINK_COUNT_SCHEMA = "digest binary, n_links bigint"
_PROBE_RESULT_SCHEMA = """
    id bigint, n_shingles bigint, first_id bigint, text string,
    roles array<struct<pivot: bigint, left: boolean, right: boolean>>
"""


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join on shingles of ``shingle_words`` words, linking pairs at or above ``threshold``.

    ``shard_bytes`` and ``block_shingles`` control task size and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    shard_bytes: int = SHARD_BYTES
    block_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be above 0 and at most 1"
            )

    def components(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest id).

        Null texts and texts without words have no shingles and no links. Rows with a null id have
        no links and a null component. Rows that share an id form one node with all of their links.
        The threshold is inclusive. Texts are compared in full regardless of length, and other
        columns are ignored.
        """
        probed = _checkpoint_and_free_shuffle(
            self._probe(_rows(documents, id_column, text_column))
        )
        linked = self._link(
            _build_candidate_groups(probed), probed.select("id", "text").dropna()
        )
        labelled = probed.join(
            linked.withColumnRenamed("id", "first_id"), "first_id", "left"
        )
        component_id = F.coalesce("component_id", "first_id")
        return labelled.select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
        )

    def deduplicate(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows whose id is null or the smallest in its component, unchanged."""
        duplicate_id = unique_column_name(documents, "surplus_id")
        components = self.components(
            documents, id_column=id_column, text_column=text_column
        )
        duplicates = components.filter("doc_id > component_id").select(
            F.col("doc_id").alias(duplicate_id)
        )
        return documents.join(
            duplicates, column(id_column) == F.col(duplicate_id), "left_anti"
        )

    def link_counts(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly linked to it.

        Rows with a null id, a null text or no words have no links. Duplicate rows link to each
        other. Exact duplicates are compared once, but runtime is quadratic in the size of a
        near-duplicate cluster.
        """
        rows = _rows(documents, id_column, text_column)
        is_valid = F.col("id").isNotNull() & F.col("text").rlike(WORD_PATTERN)
        digests = freeze(
            rows.select("id", F.when(is_valid, _text_digest()).alias("digest"))
        )
        distinct = freeze(
            digests.dropna()
            .groupBy("digest")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        probed = _checkpoint_and_free_shuffle(self._probe(rows))
        texts = (
            probed.select("id", "text", _text_digest().alias("digest"))
            .dropna()
            .dropDuplicates(["id", "digest"])
        )

        near_counts = self._count(
            _build_candidate_groups(probed), texts.join(distinct, ["id", "digest"])
        )
        exact_counts = distinct.select("digest", F.col("copies") - 1)
        totals = (
            near_counts.union(exact_counts)
            .groupBy("digest")
            .agg(F.sum("n_links").alias("n_links"))
        )
        counted = size_aware_join(digests, totals.filter("n_links > 0"), ["digest"])
        return counted.select(
            F.col("id").alias("doc_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _probe(self, rows: DataFrame) -> DataFrame:
        """Return each row's shingle count and canonical id, plus the text and per-pivot roles of candidates."""
        width = self.shingle_words
        ratio = self._ratio
        shards = Shards(rows, self.shard_bytes)
        key_counter = KeyAggregator(shards.total_bytes / _BYTES_PER_KEY)
        pivot_aggregator = KeyAggregator(
            shards.total_bytes / _BYTES_PER_POSTING, np.minimum, NULL_ID_SENTINEL
        )

        def compute_signatures(
            rows: pa.Table, copies: pa.Table
        ) -> tuple[ShingleSets, pa.ChunkedArray, Signatures]:
            sets = ShingleSets.hashed(Texts.of(rows["text"]), width)
            first_ids = _get_canonical_ids(rows, copies, sets.sizes > 0)
            is_canonical = pc.equal(first_ids, rows["id"]).fill_null(False).to_numpy()
            return sets, first_ids, Signatures(sets, is_canonical, ratio)

        def emit_key_counts(rows: pa.Table, copies: pa.Table) -> tuple[np.ndarray, int]:
            *_, signatures = compute_signatures(rows, copies)
            return signatures.keys, 1

        def emit_postings(
            rows: pa.Table, copies: pa.Table, counts: pa.Table
        ) -> tuple[np.ndarray, np.ndarray]:
            *_, signatures = compute_signatures(rows, copies)
            row_idx, keys, is_probe = signatures.postings(
                key_counter.look_up(counts, signatures.keys)
            )
            return keys, np.where(
                is_probe, get_row_ids(rows)[row_idx], NULL_ID_SENTINEL
            )

        def assign_roles(
            shard: int,
            rows: pa.Table,
            copies: pa.Table,
            counts: pa.Table,
            pivots: pa.Table,
        ) -> Columns:
            sets, first_ids, signatures = compute_signatures(rows, copies)
            row_idx, keys, is_probe = signatures.postings(
                key_counter.look_up(counts, signatures.keys)
            )
            roles = _build_join_roles(
                row_idx, pivot_aggregator.look_up(pivots, keys), is_probe, len(rows)
            )
            text = pc.if_else(pc.greater(roles.value_lengths(), 0), rows["text"], None)
            return {
                "id": rows["id"],
                "n_shingles": sets.sizes,
                "first_id": first_ids,
                "text": text,
                "roles": roles,
            }

        copies = freeze(
            _find_exact_duplicates(rows).withColumn(
                "shard", shards.shard_of(F.col("id"))
            )
        )
        counts = key_counter.compute(
            shards, emit_key_counts, paired_counts, copies=copies
        )
        pivots = pivot_aggregator.compute(
            shards, emit_postings, copies=copies, counts=counts
        )
        return shards.apply(
            assign_roles,
            _PROBE_RESULT_SCHEMA,
            copies=copies,
            counts=counts,
            pivots=pivots,
        )

    def _link(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the connected components formed by all links within the candidate groups."""
        n_blocks = F.ceil(F.sum("weight") / self.block_shingles).alias("blocks")
        group_stats = freeze(
            members.groupBy("group")
            .agg(n_blocks, F.count("*").alias("size"))
            .filter("size > 1")
        )
        members = members.join(group_stats.drop("size"), "group")

        # Hash a large group's probing members into blocks twice, with different salts, so the blocks overlap.
        salt = F.explode(
            F.when(F.col("blocks") > 1, F.lit([0, 1])).otherwise(F.lit([0]))
        )
        block_id = 2 * F.pmod(F.xxhash64("id", "deal"), F.col("blocks")) + F.col("deal")
        blocks = (
            members.filter("left OR blocks = 1")
            .withColumn("deal", salt)
            .withColumn("tile", block_id)
        )
        components = connected_components(self._verify(blocks, texts))
        if group_stats.filter("blocks > 1").isEmpty():
            return components

        tiles = replicate_to_tiles(
            _regroup_unresolved_pairs(members.filter("blocks > 1"), components),
            self.block_shingles,
        )
        return connected_components(self._verify(tiles, texts).union(components))

    def _verify(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify the candidate pairs in each tile and return a spanning forest of its links."""
        width = self.shingle_words
        ratio = self._ratio
        build_table = make_table_builder(_LINK_SCHEMA)

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("id")
            left, right, is_similar = _compare(tile, width, ratio)
            left_idx, right_idx = np.nonzero(is_similar)
            ids = get_row_ids(tile)
            labels = merge_labels(
                np.arange(len(tile)), left[left_idx], right[right_idx]
            )
            is_non_root = ids[labels] != ids
            return build_table(
                {"id": ids[is_non_root], "linked_id": ids[labels[is_non_root]]}
            )

        tile_rows = tiles.join(texts, "id").select(
            "group", "tile", "id", "left", "right", "text"
        )
        return tile_rows.groupBy("group", "tile").applyInArrow(
            build_spanning_forest, _LINK_SCHEMA
        )

    def _count(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Sum linked texts' ``copies`` per tile and distinct text, counting each pair where it first occurs."""
        width = self.shingle_words
        ratio = self._ratio
        build_table = make_table_builder(_LINK_COUNT_SCHEMA)

        def count_tile_links(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("digest")
            left, right, is_similar = _compare(tile, width, ratio)
            is_linked = is_similar & _first_occurrence_mask(tile, left, right)
            n_copies = tile["copies"].to_numpy()
            n_links = np.zeros(len(tile), np.int64)
            n_links[left] += is_linked @ n_copies[right]
            n_links[right] += n_copies[left] @ is_linked
            return build_table({"digest": tile["digest"], "n_links": n_links}).filter(
                n_links > 0
            )

        roles = members.groupBy("id").agg(
            F.collect_list(F.struct("group", "left", "right")).alias("roles")
        )
        flagged = members.withColumn("two_sided", F.col("left") & F.col("right"))
        tile_rows = replicate_to_tiles(flagged, self.block_shingles).join(
            freeze(texts.join(roles, "id")), "id"
        )
        return tile_rows.groupBy("group", "tile").applyInArrow(
            count_tile_links, _LINK_COUNT_SCHEMA
        )


def _compare(
    tile: pa.Table, width: int, ratio: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask of pairs with Jaccard similarity >= ``ratio``."""
    sets = ShingleSets.exact(Texts.of(tile["text"]), width)
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    intersection = _intersection_sizes(
        get_parent_indices(sets.sizes), sets.members, left, right
    )
    union = sets.sizes[left, None] + sets.sizes[right] - intersection
    return left, right, intersection * ratio.denominator >= union * ratio.numerator


def _rows(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(
        column(id_column).cast("bigint").alias("id"), column(text_column).alias("text")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and let Spark free its shuffle files without waiting for garbage collection."""
    # A query captures this setting when its DataFrame is created.
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df = df.select("*")
    return freeze(df)


def _find_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return each ``id`` whose text also appears under a smaller id, with the smallest as ``first_id``."""
    digests = freeze(rows.dropna().select("id", _text_digest().alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    duplicate_groups = freeze(groups.filter("first_id < last_id"))
    return (
        digests.join(duplicate_groups, "digest")
        .filter("id > first_id")
        .select("id", "first_id")
    )


def _get_canonical_ids(
    rows: pa.Table, copies: pa.Table, has_words: np.ndarray
) -> pa.ChunkedArray:
    """Return each row's canonical id. A row keeps its own id if it has no words or its id is not unique."""
    is_new_id = run_start_mask(get_row_ids(rows))
    is_replaceable = has_words & is_new_id & np.append(is_new_id[1:], True)
    first_ids = copies["first_id"].take(
        pc.index_in(rows["id"], copies["id"].combine_chunks())
    )
    return pc.coalesce(pc.if_else(is_replaceable, first_ids, None), rows["id"])


def _build_join_roles(
    row_idx: np.ndarray, pivots: np.ndarray, is_probe: np.ndarray, n_rows: int
) -> pa.ListArray:
    """List the pivots of each row's probed keys, flagging whether it probes (left) or is indexed (right) there."""
    order = np.flatnonzero(pivots != NULL_ID_SENTINEL)
    order = order[np.lexsort([pivots[order], row_idx[order]])]
    row_idx = row_idx[order]
    pivots = pivots[order]
    is_probe = is_probe[order]
    run_starts = np.flatnonzero(run_start_mask(row_idx) | run_start_mask(pivots))
    left = np.logical_or.reduceat(is_probe, run_starts)
    right = np.logical_or.reduceat(~is_probe, run_starts)
    roles = to_struct_array(pivot=pivots[run_starts], left=left, right=right)
    return to_list_array(
        roles, np.searchsorted(row_idx[run_starts], np.arange(n_rows + 1))
    )


def _build_candidate_groups(probed: DataFrame) -> DataFrame:
    """Return each group's members. A group whose pivot probes under a smaller pivot merges into that group."""
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    roles = freeze(probed.select("id", weight.alias("weight"), F.inline("roles")))
    pivot_to_group = freeze(
        roles.filter("left").groupBy("id").agg(F.min("pivot")).toDF("pivot", "group")
    )
    grouped = roles.join(pivot_to_group, "pivot").groupBy("group", "id")
    return freeze(
        grouped.agg(*(F.max(name).alias(name) for name in ("weight", "left", "right")))
    )


def _regroup_unresolved_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Regroup members to cover every candidate pair except those within a group's largest component."""
    component_id = F.coalesce("component_id", "id")
    labelled = freeze(
        members.join(components, "id", "left").withColumn("component_id", component_id)
    )
    sizes = labelled.groupBy("group", "component_id").count()
    largest = freeze(
        sizes.groupBy("group").agg(F.max_by("component_id", "count").alias("main"))
    )

    def make_role(subgroup: int, left: Column, right: Column) -> Column:
        group = F.struct("group", F.lit(subgroup).alias("half"))
        return F.struct(group.alias("group"), left.alias("left"), right.alias("right"))

    unresolved = F.col("component_id") != F.col("main")
    is_probe = F.col("left")
    is_indexed = F.col("right")
    roles = F.array(
        make_role(0, is_probe & unresolved, is_indexed),
        make_role(1, is_probe & ~unresolved, is_indexed & unresolved),
    )
    return (
        labelled.join(largest, "group")
        .select("id", "weight", F.inline(roles))
        .filter("left OR right")
    )


def _first_occurrence_mask(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that occur in no earlier group. A pair that occurs in both orders counts only in the first."""
    groups, is_probe, is_indexed = (
        pc.list_flatten(tile["roles"]).combine_chunks().flatten()
    )
    row_idx = pc.list_parent_indices(tile["roles"]).to_numpy()
    codes = 2 * factorize(groups)
    is_earlier = groups.to_numpy() < tile["group"][0].as_py()
    is_probe, is_indexed = (
        is_earlier & side.to_numpy(zero_copy_only=False)
        for side in (is_probe, is_indexed)
    )

    # Build two sets per row: its roles in earlier groups, and the same roles with left and right swapped.
    offset = len(tile)
    set_ids = np.concatenate(
        [
            row_idx[is_probe],
            row_idx[is_indexed],
            offset + row_idx[is_indexed],
            offset + row_idx[is_probe],
        ]
    )
    role_codes = np.concatenate(
        [codes[is_probe], codes[is_indexed] + 1, codes[is_indexed], codes[is_probe] + 1]
    )
    already_seen = _intersection_sizes(set_ids, role_codes, left, offset + right) > 0
    two_sided = tile["two_sided"].to_numpy()
    return ~already_seen & ~(
        two_sided[left, None] & two_sided[right] & (left[:, None] >= right)
    )


def _intersection_sizes(
    set_ids: np.ndarray, codes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the codes shared by each pair of left and right sets, by multiplying binary indicator matrices."""
    code_counts = np.bincount(codes)
    is_shared = code_counts > 1
    for side in (left, right):
        is_shared &= (
            np.bincount(
                codes[np.isin(set_ids, side, kind="table")], minlength=len(code_counts)
            )
            > 0
        )
    set_ids, col_idx = (
        set_ids[is_shared[codes]],
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]],
    )

    n_sets = 1 + max(ids.max(initial=0) for ids in (set_ids, left, right))
    intersection = np.zeros((len(left), len(right)), np.int64)
    batch_size = _CELLS_PER_BATCH // n_sets
    for start in range(0, is_shared.sum(), batch_size):
        in_batch = (col_idx >= start) & (col_idx < start + batch_size)
        matrix = np.zeros((n_sets, col_idx[in_batch].max() - start + 1), np.float32)
        matrix[set_ids[in_batch], col_idx[in_batch] - start] = 1
        intersection += (matrix[left] @ matrix[right].T).astype(np.int64)
    return intersection
