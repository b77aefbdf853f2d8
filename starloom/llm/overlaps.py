"""Exact intersection sizes between two bounded blocks of sets, and connected components of a small graph."""

import numpy as np

from starloom.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

# One multiplication in a matrix product is about this many times cheaper than enumerating one pair.
DENSE_SPEEDUP_FACTOR = 256
COLUMNS_PER_MATMUL = 2048
PAIRS_PER_STEP = 2**21

Sets = tuple[np.ndarray, np.ndarray]


def overlap_matrix(left: Sets, right: Sets) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Each side is a (values, offsets) pair, with distinct values within each set. Elements shared by many
    pairs, as in a group of near-duplicates, are counted with dense matrix products. Rare elements are
    counted by enumerating their pairs.
    """
    elements, codes = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left[0])])
    left_set_ids = parent_indices(left[1])
    right_set_ids = parent_indices(right[1])
    overlaps = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    right_counts = np.bincount(right_codes, minlength=len(elements))
    is_frequent = np.bincount(left_codes, minlength=len(elements)) * right_counts > max(
        overlaps.size // DENSE_SPEEDUP_FACTOR, 16
    )

    step_by_code, column_by_code = np.divmod(
        np.where(is_frequent, np.cumsum(is_frequent) - 1, -1), COLUMNS_PER_MATMUL
    )
    for step in range(step_by_code.max(initial=-1) + 1):
        indicators = [
            np.zeros((n_sets, np.count_nonzero(step_by_code == step)), np.float32)
            for n_sets in overlaps.shape
        ]
        for indicator, side_codes, set_ids in zip(
            indicators, (left_codes, right_codes), (left_set_ids, right_set_ids)
        ):
            in_step = step_by_code[side_codes] == step
            indicator[set_ids[in_step], column_by_code[side_codes[in_step]]] = 1
        overlaps += (indicators[0] @ indicators[1].T).astype(np.int64)

    postings = right_set_ids[np.argsort(right_codes, kind="stable")]
    offsets = sizes_to_offsets(right_counts)
    rare_indices = np.flatnonzero(~is_frequent[left_codes])
    for chunk in np.split(
        rare_indices,
        np.flatnonzero(
            np.diff(np.cumsum(right_counts[left_codes[rare_indices]]) // PAIRS_PER_STEP)
        ),
    ):
        sizes = right_counts[left_codes[chunk]]
        flat_indices = (
            np.repeat(left_set_ids[chunk] * overlaps.shape[1], sizes)
            + postings[concat_ranges(offsets[left_codes[chunk]], sizes)]
        )
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
