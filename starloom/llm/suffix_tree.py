"""Partition a corpus's suffix tree by prefix and build the individual subtrees.

Based on ERa (Mansour et al., VLDB 2011). A subtree is stored as its sorted leaves and their longest
common prefix (LCP) array, which together determine every internal node without pointers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import GOLDEN, HashIndex, mix64
from starloom.llm.words import Words, binary_parts

RANGE_BYTES = 2**23


@dataclass(frozen=True)
class Subtree:
    """A subtree stored as suffix indices in byte order (`leaves`) and their LCP array in bytes (`branches`)."""

    leaves: np.ndarray
    branches: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, suffixes: pa.Array, range_bytes: int = RANGE_BYTES) -> Subtree:
        """Build the tree top-down. No suffix may be a proper prefix of another.

        Each iteration reads the next bytes of the suffixes that still share an edge. The read width grows as
        fewer suffixes remain, so each iteration uses about `range_bytes` of memory.
        """
        bounds, data = binary_parts(suffixes.cast(pa.large_binary()))
        lengths = np.diff(bounds)
        data = np.append(data, np.zeros(lengths.max(initial=0), np.uint8))
        leaves = np.arange(len(lengths))
        lcp = np.zeros(len(lengths), np.int64)
        on_same_edge, depth = leaves > 0, 0
        while on_same_edge.any():
            active = np.flatnonzero(on_same_edge | np.roll(on_same_edge, -1))
            remaining = lengths[leaves[active]] - depth
            width = int(min(max(range_bytes // len(active), 1), remaining.max()))
            labels = sliding_window_view(data, width)[bounds[leaves[active]] + depth]
            labels *= (
                np.arange(width, dtype=np.int32) < remaining.astype(np.int32)[:, None]
            )
            edge_ids = (
                np.cumsum(~on_same_edge[active])
                .astype(">u4")
                .view(np.uint8)
                .reshape(-1, 4)
            )
            order = np.argsort(
                np.hstack([edge_ids, labels]).view(f"S{4 + width}").ravel(),
                kind="stable",
            )
            leaves[active], labels, remaining = (
                leaves[active[order]],
                labels[order],
                remaining[order][1:],
            )
            mismatches = labels[1:] != labels[:-1]
            match_lengths = mismatches.argmax(axis=1)
            match_lengths[~mismatches[np.arange(len(match_lengths)), match_lengths]] = (
                width
            )
            lcp[active[1:]] += on_same_edge[active[1:]] * np.minimum(
                match_lengths, remaining
            )
            on_same_edge[active[1:]] &= (match_lengths == width) & (remaining > width)
            depth += width
        return cls(leaves, lcp, lengths[leaves])

    def deepest_nodes(self) -> np.ndarray:
        """Return the id of the node at each suffix's full depth. A node with multiple leaves marks a repeat."""
        nodes = np.empty(len(self.leaves), np.int64)
        nodes[self.leaves] = np.cumsum(self.branches < self.lengths) - 1
        return nodes


def prefix_hashes(
    words: Words, starts: np.ndarray, depth: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(length, hashes)` for the prefixes at `starts` of 1, 2, 4, ... words, up to and including `depth`."""
    fingerprints = words.fingerprints()
    rolling_hash = np.zeros(len(starts), np.uint64)
    for length in range(1, depth + 1):
        rolling_hash = rolling_hash * GOLDEN + fingerprints[length - 1 :][starts]
        if length.bit_count() == 1 or length == depth:
            yield length, mix64(rolling_hash)


@dataclass(frozen=True)
class Prefixes:
    """Maps each suffix to its shortest prefix of at least `shortest` words that is not a hot prefix (`crowded`)."""

    crowded: HashIndex
    shortest: int
    depth: int

    def of(self, words: Words, starts: np.ndarray) -> np.ndarray:
        partition_keys = np.empty(len(starts), np.uint64)
        pending = np.arange(len(starts))
        for length, hashes in prefix_hashes(words, starts, self.depth):
            if length >= self.shortest:
                partition_keys[pending] = hashes[pending]
                pending = pending[self.crowded.matches(hashes[pending])[0]]
            if not pending.size:
                break
        return partition_keys
