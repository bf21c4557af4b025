"""Compute a packing plan from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern lists the piece lengths packed into one sequence. The plan gives each pattern a repeat count.
Planning cost depends on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping

import numpy as np

type Pattern = tuple[int, ...]

_PRICING_ROUNDS = 25
_DESCENT_STEPS = 100


def _steepest_patterns(
    weighted_residual: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Search all zero-padded patterns of up to three ``lengths`` that exactly fill a sequence.

    For each length, returns the pattern containing it with the largest total weighted residual, if positive.
    """
    capacity = len(weighted_residual) - 1
    scores = np.full(capacity + 1, -np.inf)
    scores[0], scores[lengths] = 0, weighted_residual[lengths]
    candidates = []
    for first in lengths.tolist():
        remaining = capacity - first
        pair_scores = (
            scores[: remaining // 2 + 1] + scores[remaining::-1][: remaining // 2 + 1]
        )
        second = pair_scores.argmax()
        if scores[first] + pair_scores[second] > 0:
            candidates.append(sorted((first, second, remaining - second)))
    return np.array(candidates, np.int64).reshape(-1, 3)


def _compute_coverage(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return sum(np.bincount(column, repeats, size) for column in patterns.T)


def _run_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling each pattern's step by a bound on its curvature."""
    curvature = (
        weights * _compute_coverage(patterns, np.ones(len(patterns)), len(counts))
    )[patterns].sum(axis=1)
    lookahead = repeats
    for step in range(_DESCENT_STEPS):
        weighted_residual = weights * (
            counts - _compute_coverage(patterns, lookahead, len(counts))
        )
        updated = np.maximum(
            lookahead
            + sum(weighted_residual[column] for column in patterns.T) / curvature,
            0,
        )
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def fit_patterns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns that fill a sequence and the non-negative repeat counts that best approximate ``counts``.

    Squared errors are weighted by the squared length, because short leftover pieces are easy to pack. Uses
    column generation: only active patterns are retained, and each round adds the best-scoring candidates.
    """
    weights = np.linspace(0, 1, len(counts)) ** 2
    patterns = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    for _ in range(_PRICING_ROUNDS):
        weighted_residual = weights * (
            counts - _compute_coverage(patterns, repeats, len(counts))
        )
        candidates = _steepest_patterns(weighted_residual, np.flatnonzero(counts))
        if not len(candidates):
            break
        patterns, inverse = np.unique(
            np.vstack([patterns, candidates]), axis=0, return_inverse=True
        )
        repeats = _run_gradient_descent(
            patterns,
            np.bincount(inverse[: len(repeats)], repeats, len(patterns)),
            counts,
            weights,
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> list[tuple[Pattern, int]]:
    """Round repeat counts, longest pieces first, capped by the available pieces. Decrements ``remaining`` in place."""
    plan = []
    for index in np.lexsort((-repeats, -patterns[:, -1])):
        pattern = tuple(
            length for length in reversed(patterns[index].tolist()) if length
        )
        if n_sequences := min(
            round(repeats[index]),
            *(remaining[length] // pattern.count(length) for length in pattern),
        ):
            plan.append((pattern, n_sequences))
            for length in pattern:
                remaining[length] -= n_sequences
    return plan


def _best_fit_decreasing(counts: list[int]) -> list[tuple[Pattern, int]]:
    """Run best-fit decreasing bin packing on a histogram, filling sequences with the same pattern in bulk."""
    capacity = len(counts) - 1
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(free_space: int, pattern: Pattern, n_bins: int) -> None:
        if n_bins:
            bins_by_free_space[free_space].append((pattern, n_bins))
            insort(free_spaces, free_space)

    add_bins(capacity, (), sum(counts))
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, n_bins = bins_by_free_space[free_space].pop()
            pieces_per_bin = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // pieces_per_bin)
            add_bins(free_space, pattern, n_bins - n_filled)
            add_bins(
                free_space - pieces_per_bin * length,
                pattern + (length,) * pieces_per_bin,
                n_filled,
            )
            remaining -= pieces_per_bin * n_filled
    return [
        entry
        for entries in bins_by_free_space.values()
        for entry in entries
        if entry[0]
    ]


def plan_packing(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that cover exactly the pieces in ``histogram``."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    remaining = [histogram.get(length, 0) for length in range(capacity + 1)]
    fitted_plan = _round_repeats(*fit_patterns(np.array(remaining, float)), remaining)
    return fitted_plan + _best_fit_decreasing(remaining)
