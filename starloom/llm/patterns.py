"""Plan sequence packing using only a histogram of chunk lengths.

Implements non-negative least-squares histogram packing (Krell et al., 2021). A pattern lists the lengths
packed into one sequence. Time and memory depend on the sequence length, not on the number of chunks.
"""

from collections import Counter

import numpy as np

# Pairs of a pattern (chunk counts by length) and the number of sequences that use it.
PackingPlan = list[tuple[Counter[int], int]]

MAX_PATTERNS = 200_000
FIT_STEPS = 150


def plan_sequences(
    histogram: np.ndarray, max_patterns: int = MAX_PATTERNS
) -> PackingPlan:
    """Pack exactly `histogram[n]` chunks of each length `n` into sequences of `len(histogram) - 1` tokens."""
    patterns = full_patterns(histogram, max_patterns)
    plan, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return plan + best_fit(residual)


def full_patterns(
    histogram: np.ndarray, max_patterns: int = MAX_PATTERNS
) -> np.ndarray:
    """Enumerate the patterns of up to three observed lengths that fill a sequence exactly.

    Each pattern is sorted longest first and zero-padded. `max_patterns` is split equally among the
    leading lengths, and those that exceed their quota are downsampled uniformly.
    """
    capacity = len(histogram) - 1
    is_present = histogram > 0
    leading_lengths = [
        length for length in np.flatnonzero(is_present)[::-1] if 3 * length >= capacity
    ]
    is_present[0] = True
    patterns = [np.empty((0, 3), np.int64)]
    rng = np.random.default_rng(0)
    for longest in leading_lengths:
        remaining = capacity - longest
        shortest = np.arange(max(remaining - longest, 0), remaining // 2 + 1)
        shortest = shortest[is_present[shortest] & is_present[remaining - shortest]]
        if len(shortest) > (quota := max(max_patterns // len(leading_lengths), 1)):
            shortest = np.append(
                shortest[0], rng.choice(shortest[1:], quota - 1, replace=False)
            )
        patterns.append(
            np.column_stack(
                [np.full(len(shortest), longest), remaining - shortest, shortest]
            )
        )
    return np.concatenate(patterns)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram by accelerated projected gradient descent.

    Each length's squared error is weighted by `length ** 2 / count`, so a surplus of short chunks
    cannot bias the fit towards using long chunks that don't exist.
    """
    weights = np.arange(len(histogram)) ** 2 / np.maximum(histogram, 1)
    slots = np.ascontiguousarray(patterns.T)

    def compute_gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        used_counts = sum(np.bincount(slot, repeats, len(histogram)) for slot in slots)
        return (weights * (used_counts - target)).take(slots).sum(axis=0)

    curvature = compute_gradient(np.ones(len(patterns)), 0)
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(steps):
        previous, repeats = repeats, np.maximum(
            lookahead - compute_gradient(lookahead, histogram) / curvature, 0
        )
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[PackingPlan, np.ndarray]:
    """Round repeat counts without exceeding the available chunks. Return the plan and the residual histogram.

    Rounding error carries over to the next pattern, which usually has the same leading length.
    """
    rounded = np.diff(np.rint(np.cumsum(repeats)).astype(np.int64), prepend=0)
    plan, residual = [], histogram.tolist()
    for lengths, requested in zip(
        patterns[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        pattern = Counter(length for length in lengths if length)
        if feasible := min(
            requested, *(residual[length] // count for length, count in pattern.items())
        ):
            plan.append((pattern, feasible))
            for length, count in pattern.items():
                residual[length] -= count * feasible
    return plan, np.array(residual)


def best_fit(histogram: np.ndarray) -> PackingPlan:
    """Pack all chunks greedily, repeating each best-fit pattern as often as the remaining counts allow."""
    plan, residual = [], histogram.copy()
    while residual.any():
        pattern = _best_fit_pattern(residual.copy())
        repeats = int(
            min(residual[length] // count for length, count in pattern.items())
        )
        plan.append((pattern, repeats))
        for length, count in pattern.items():
            residual[length] -= count * repeats
    return plan


def _best_fit_pattern(residual: np.ndarray) -> Counter[int]:
    """Repeatedly add the longest chunk that fits, unless two chunks fill the remaining space exactly."""
    pattern, space = Counter(), len(residual) - 1
    while (candidates := np.flatnonzero(residual[: space + 1])).size:
        length = candidates[-1]
        if pattern and length < space:
            exact_fits = candidates[
                (2 * candidates >= space)
                & (residual[space - candidates] > (2 * candidates == space))
            ]
            length = exact_fits[0] if exact_fits.size else length
        pattern[int(length)] += 1
        residual[length] -= 1
        space -= length
    return pattern
