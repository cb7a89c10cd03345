"""Partition-based signatures for set similarity joins on shingles (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band hash-partitions the shingle universe into its own
number of segments. Two similar sets differ in at most ``h`` shingles. Each segment is assigned a
level of 0, 1 or 2, so that the levels sum to ``h + 1``. By the pigeonhole principle, the sets then
differ in some segment by fewer shingles than its level. At level 1 the subsets must be equal. At
level 2 they may also differ by a single deleted shingle.

Each set is therefore indexed under its subsets and their one-deletion neighbours. It probes for
sets up to its own size, and its levels are allocated to minimise the number of candidates.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from wardlight.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    count_per_segment,
    splitmix64,
    get_parent_indices,
    concat_ranges,
    factorize_rows,
    get_window_starts,
    gather_windows,
)
from wardlight.llm.texts import Texts, Words

# The lowest bit of a key distinguishes a one-deletion neighbour from a full subset.
_DELETION_FLAG = np.uint64(1)

# Ratio of segments to the level budget of a band's largest set. Must be at least 0.5.
_SEGMENTS_PER_LEVEL = 0.7
_COUNT_BITS = 31
_MAX_COUNT = (1 << _COUNT_BITS) - 1


@dataclass(frozen=True)
class ShingleSets:
    """The distinct word shingles of each text, stored as ``members[bounds[i]:bounds[i + 1]]``.

    ASCII letters are lowercased. A text shorter than the shingle width has one shingle of all its words.
    """

    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def hashed(cls, texts: Texts, width: int) -> "ShingleSets":
        """Encode shingles as 64-bit hashes that are consistent across tasks."""
        words = Words(texts.lower())
        padded, starts, counts = _build_shingle_layout(
            words.hashes(), words.bounds, width
        )
        shingles = np.zeros(len(starts), np.uint64)
        for offset, multiplier in enumerate(
            splitmix64(np.arange(width)) | np.uint64(1)
        ):
            shingles += padded[offset:].take(starts) * multiplier
        return cls._distinct(splitmix64(shingles), counts)

    @classmethod
    def exact(cls, texts: Texts, width: int) -> "ShingleSets":
        """Encode shingles as collision-free integer codes, comparable only within this batch."""
        words = Words(texts.lower())
        padded, starts, counts = _build_shingle_layout(
            words.codes() + 1, words.bounds, width
        )
        return cls._distinct(
            factorize_rows(gather_windows(padded, starts, width)).copy(), counts
        )

    @classmethod
    def _distinct(cls, shingles: np.ndarray, counts: np.ndarray) -> "ShingleSets":
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            shingles[is_first],
            sizes_to_offsets(counts - count_per_segment(~is_first, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)


def _build_shingle_layout(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Pad short texts to one shingle and return the padded words, shingle starts and shingle count per text."""
    sizes = np.diff(offsets)
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    starts, _ = get_window_starts(sizes_to_offsets(sizes + padding), width)
    return (
        np.insert(words, np.repeat(offsets[1:], padding), 0),
        starts,
        np.maximum(sizes + padding - width + 1, 0),
    )


class Signatures:
    """Signature keys for the selected sets, in their own size band and in the lower bands they probe."""

    def __init__(self, sets: ShingleSets, is_selected: np.ndarray, threshold: Fraction):
        numer, denom = threshold.as_integer_ratio()
        rows = np.flatnonzero(is_selected & (sets.sizes > 0))
        max_band = _size_band(sets.sizes[rows])
        min_band = _size_band(-(-sets.sizes[rows] * numer // denom))

        # Expand to one entry per (set, band) pair.
        n_bands = max_band - min_band + 1
        band = concat_ranges(min_band, n_bands)
        row = np.repeat(rows, n_bands)
        size, max_size = sets.sizes[row], (2 << band) - 1
        self._levels_to_spend = (denom - numer) * (
            size + np.minimum(size, max_size)
        ) // (denom + numer) + 1
        self._segments = np.ceil(
            _SEGMENTS_PER_LEVEL * ((denom - numer) * max_size // numer + 1)
        ).astype(np.int64)

        # A slot is one segment of a (set, band) pair. A subset is identified by the sum of its hashes.
        self._row = np.repeat(row, self._segments)
        self._at_home = np.repeat(band == _size_band(size), self._segments)
        shingles = sets.members[concat_ranges(sets.bounds[row], size)]
        segment = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            self._segments, size
        ) >> 31
        self._slot = np.repeat(sizes_to_offsets(self._segments)[:-1], size) + segment
        hash_sums = splitmix64(concat_ranges(band << 40, self._segments))
        np.add.at(hash_sums, self._slot, shingles)
        self._subsets = splitmix64(hash_sums) & ~_DELETION_FLAG
        self._deletions = splitmix64(hash_sums[self._slot] - shingles) | _DELETION_FLAG

    @property
    def keys(self) -> np.ndarray:
        """All subset keys, followed by all one-deletion neighbour keys."""
        return np.concatenate([self._subsets, self._deletions])

    def postings(
        self, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return rows, keys and probe flags for postings that can match, given the ``paired_counts`` of ``keys``."""
        n_slots = len(self._subsets)
        n_equal = np.maximum((frequencies[:n_slots] & _MAX_COUNT) - 1, 0)
        n_larger = frequencies[:n_slots] >> _COUNT_BITS
        n_smaller = frequencies[n_slots:] & _MAX_COUNT
        matched = np.flatnonzero(n_smaller)
        slot = self._slot[matched]
        deletions = self._deletions[matched]
        level = self._allocate(
            n_equal,
            n_larger + np.bincount(slot, n_smaller[matched], n_slots).astype(np.int64),
        )

        posting_groups = [
            (self._row, self._subsets, self._at_home & (n_equal + n_larger > 0), False),
            (self._row[slot], deletions, self._at_home[slot], False),
            (self._row, self._subsets, (level >= 1) & (n_equal > 0), True),
            (
                self._row,
                self._subsets ^ _DELETION_FLAG,
                (level == 2) & (n_larger > 0),
                True,
            ),
            (self._row[slot], deletions ^ _DELETION_FLAG, level[slot] == 2, True),
        ]
        parts = [
            (rows[mask], keys[mask], np.full(mask.sum(), is_probe))
            for rows, keys, mask, is_probe in posting_groups
        ]
        return tuple(map(np.concatenate, zip(*parts)))

    def _allocate(self, level1_cost: np.ndarray, level2_cost: np.ndarray) -> np.ndarray:
        """Greedily assign slot levels per (set, band) pair by incremental cost, taking level 1 before level 2."""
        cost = np.minimum(
            np.column_stack([level1_cost, np.maximum(level1_cost, level2_cost)]),
            _MAX_COUNT,
        )
        order = np.argsort(
            get_parent_indices(2 * self._segments) << _COUNT_BITS | cost.ravel(),
            kind="stable",
        )
        selected = order[
            concat_ranges(
                2 * sizes_to_offsets(self._segments)[:-1], self._levels_to_spend
            )
        ]
        return np.bincount(selected // 2, minlength=len(level1_cost))


def paired_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack each key's subset count and deletion count into one integer.

    ``keys`` must be sorted ascending. The result is zero for keys that cannot produce a candidate pair.
    """
    pair_index = np.cumsum(run_start_mask(keys >> 1)) - 1
    counts_by_flag = np.zeros((2, len(keys)), np.int64)
    counts_by_flag[keys & 1, pair_index] = np.minimum(counts, _MAX_COUNT)
    n_subsets, n_deletions = counts_by_flag
    return np.where(
        (n_subsets > 0) & (n_subsets + n_deletions > 1),
        n_deletions << _COUNT_BITS | n_subsets,
        0,
    )[pair_index]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band ``b`` for each size, such that ``2**b <= size < 2**(b + 1)``."""
    return np.frexp(sizes)[1].astype(np.int64) - 1
