"""Store a batch of texts in one contiguous byte array and tokenize it into words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlight.llm.arrays import (
    sizes_to_offsets,
    factorize,
    count_per_segment,
    splitmix64,
    get_parent_indices,
    concat_ranges,
    find_runs,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated texts: text ``i`` is the UTF-8 bytes ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = array.buffers()
        bounds = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at the given indices."""
        return Texts.of(self.to_arrow().take(indices))

    def without(self, drop_mask: np.ndarray) -> "Texts":
        """Return the texts with the bytes flagged in ``drop_mask`` removed."""
        return Texts(
            self.data[~drop_mask],
            sizes_to_offsets(self.sizes - count_per_segment(drop_mask, self.bounds)),
        )

    def in_range(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes between two characters, inclusive."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def blank(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return self.in_range("\t", "\r") | (self.data == ord(" "))

    def continuing(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes."""
        return self.in_range("\x80", "\xbf")

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data + self.in_range("A", "Z") * np.uint8(32), self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        return hash_slices(self.data, self.bounds[:-1], self.sizes)


class Words:
    """The words in a batch of texts. Text ``i`` has the word indices ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, texts: Texts):
        self._data = texts.data
        self._solid = ~texts.blank()
        self._starts, ends = find_runs(self._solid, texts.bounds)
        self._sizes = ends - self._starts
        self.bounds = np.searchsorted(self._starts, texts.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def each(self) -> Texts:
        """Return each word as a separate text."""
        return Texts(self._data[self._solid], sizes_to_offsets(self._sizes))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are collision-free but only valid within this batch."""
        return factorize(self.each().to_arrow())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return hash_slices(self._data, self._starts, self._sizes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice of a byte array."""
    blocks = sliding_uint64(data)
    hashes = splitmix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_slices = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_slices] - 1) // 8
    slice_ids = long_slices[get_parent_indices(n_extra_blocks)]
    offset = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        blocks[starts[slice_ids] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[slice_ids] - offset, 8)]
    )
    np.add.at(hashes, slice_ids, splitmix64(extra_blocks ^ splitmix64(offset)))
    return splitmix64(hashes)
