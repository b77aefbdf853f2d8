"""Vectorized word tokenization and n-grams over UTF-8 bytes, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    to_list_array,
)

# Character classes as per-byte lookup tables: all but ASCII whitespace; ASCII alphanumerics plus all non-ASCII.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LANE = 8
_LONG_WORD = 4 * _LANE
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE + 1)], np.uint64)
_NOTHING = pa.scalar(b"", pa.large_binary())
_SPACE = pa.scalar(b" ", pa.large_binary())


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word `i` is `data[starts[i]:ends[i]]`, and text `t` spans words `bounds[t]:bounds[t + 1]`."""

    data: bytes
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_class: bytes = NON_SPACE) -> Words:
        """Tokenize texts into maximal runs of bytes in `char_class`. A null text has no words."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(_NOTHING), _NOTHING, _SPACE
        )
        offsets, data = binary_parts(delimited)
        data = data.tobytes()
        in_word = np.frombuffer(b"\0" + data.translate(char_class), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        return cls(data, edges, np.searchsorted(edges, offsets) // 2)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def parted(self, left_class: bytes, right_class: bytes) -> Words:
        """Split words wherever a byte in `left_class` is followed by a byte in `right_class`."""
        splits = np.flatnonzero(np.frombuffer(self.data.translate(right_class), bool))
        splits = splits[
            np.frombuffer(left_class, bool)[
                np.frombuffer(self.data, np.uint8)[splits - 1]
            ]
        ]
        insert_indices = np.searchsorted(self.edges, splits)
        edges = np.insert(
            self.edges, np.repeat(insert_indices, 2), np.repeat(splits, 2)
        )
        return Words(
            self.data,
            edges,
            self.bounds + np.searchsorted(insert_indices, 2 * self.bounds),
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        words_and_separators = _to_binary_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self.edges), 2))

    def spellings(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words, returning each word's vocabulary index and the vocabulary."""
        encoded = self.to_arrow().dictionary_encode()
        return (
            encoded.indices.to_numpy(),
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        )

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
        """Join the words at `indices` with single spaces, grouped into texts by `offsets`."""
        return pc.binary_join(
            to_list_array(self.to_arrow().take(indices), offsets), _SPACE
        ).view(pa.large_string())

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of every `size`-word window within a text, and the per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), sizes_to_offsets(counts)

    def windows(self, start_indices: np.ndarray, size: int) -> pa.LargeBinaryArray:
        """Return the bytes of the `size`-word window at each start index, including the trailing separator."""
        offsets = np.append(self.starts, np.full(size, len(self.data)))
        # Windows `size` words apart don't overlap, so they form an Arrow array without copying the data.
        groups = [
            _to_binary_array(self.data, offsets[shift::size].copy())
            for shift in range(size)
        ]
        group_offsets = sizes_to_offsets([len(group) for group in groups])
        return pa.concat_arrays(groups).take(
            group_offsets[start_indices % size] + start_indices // size
        )

    def fingerprints(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data), "<u8", self.data + bytes(_LANE), strides=(1,)
        )
        starts = self.starts
        sizes = self.ends - self.starts
        hashes = mix64(
            (lanes[starts] & _LANE_MASKS[np.minimum(sizes, _LANE)])
            + sizes.view(np.uint64) * GOLDEN
        )
        pending = np.flatnonzero(sizes > _LANE)
        for offset in range(_LANE, _LONG_WORD, _LANE):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    lanes[starts[pending] + offset]
                    & _LANE_MASKS[np.minimum(remaining, _LANE)]
                )
            )
            pending = pending[remaining > _LANE]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + sizes[index]]
            )
        return hashes

    def shingles(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every `size`-word shingle, in order, and the per-text offsets.

        With `keep_short`, a text with at least one but fewer than `size` words yields one shingle of all its words.
        """
        padded_starts = sizes_to_offsets(self.counts + size - 1)
        padded = np.zeros(padded_starts[-1], np.uint64)
        padded[concat_ranges(padded_starts[:-1], self.counts)] = self.fingerprints()
        counts = np.maximum(
            self.counts - size + 1, np.minimum(self.counts, int(keep_short))
        )
        return rolling_hashes(padded, size)[
            concat_ranges(padded_starts[:-1], counts)
        ], sizes_to_offsets(counts)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine each sliding window of `window_size` hashes into a single hash."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= GOLDEN
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)


def minhash_multipliers(count: int) -> np.ndarray:
    """Generate odd 32-bit multipliers, each acting as a different random permutation of well-mixed hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN).astype(
        np.uint32
    ) | np.uint32(1)


def binary_parts(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of an Arrow binary array and a zero-copy view of its bytes."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
