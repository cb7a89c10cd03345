"""Small NumPy and Arrow routines that the operators use inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several items starts when they are laid end to end, and where the last ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For items laid end to end, the number of the item that each position belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integer ranges of the given starts and sizes, one after another."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before. The first does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def count_per_segment(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of true flags between each bound and the next."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open spans."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth[:-1], dtype=np.int32) > 0


def find_runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true flags that cross none of the bounds."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[bounds] = False
    return np.flatnonzero(flags > joined[:-1]), np.flatnonzero(flags > joined[1:]) + 1


def get_window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The start of every window that lies between two neighbouring bounds, and the item it is in."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), get_parent_indices(counts)


def gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A matrix whose rows are the windows at the given starts, with zeros beyond the last value."""
    padded = np.concatenate([values, np.zeros(width, values.dtype)])
    return np.lib.stride_tricks.sliding_window_view(padded, width)[starts]


def factorize(values: pa.Array) -> np.ndarray:
    """Number values from zero in order of first appearance, equal values alike."""
    return values.dictionary_encode().indices.to_numpy()


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Number the rows of a matrix from zero, equal rows alike."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    content = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    return factorize(pa.Array.from_buffers(row_type, len(matrix), [None, content]))


def equi_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all pairs of a left and a right value that are equal."""
    order = np.argsort(right, kind="stable")
    ordered = right[order]
    first = np.searchsorted(ordered, left)
    counts = np.searchsorted(ordered, left, side="right") - first
    return get_parent_indices(counts), order[concat_ranges(first, counts)]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence of items into slices of at most ``limit`` in total size, or of one item."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The values between each bound and the next, as a list column."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Columns of equal length as one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
