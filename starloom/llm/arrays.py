"""NumPy helpers for ragged arrays, stored as flat values plus list offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.view(np.uint64)
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. Always true for the first row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list column. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), sizes_to_offsets(np.asarray(sizes))


class HashIndex:
    """Static index of uniformly distributed unsigned keys. A Bloom-style prefilter rejects most misses cheaply."""

    MAX_FLAG_BITS = 26

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._flags = np.zeros(
            2 ** min((64 * len(keys)).bit_length(), self.MAX_FLAG_BITS), bool
        )
        self._mask = keys.dtype.type(len(self._flags) - 1)
        self._flags[keys & self._mask] = True

    def __len__(self) -> int:
        return len(self._keys)

    def likely(self, probes: np.ndarray) -> np.ndarray:
        """Return the indices of the probes that pass the prefilter: all matches plus a few false positives."""
        return np.flatnonzero(self._flags.take((probes & self._mask).astype(np.intp)))

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and key indices of all exact matches, in probe order."""
        candidates = self.likely(probes)
        starts = np.searchsorted(self._keys, probes[candidates], "left")
        counts = np.searchsorted(self._keys, probes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
