"""Compute a sequence packing plan from the length histogram alone.

Implements the histogram packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). A *pattern* is a combination of lengths that fills a sequence exactly.
Non-negative least squares (NNLS) fits the repeat count of each pattern to the histogram. The cost
depends on the capacity, not on the number of documents.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

from shelfcast.llm.least_squares import solve_nnls

Pattern = tuple[int, ...]


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, using every piece in the histogram exactly once."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    plan = _round_repeats(*fit_patterns(remaining), remaining)
    return _pack_residuals(plan, remaining)


def enumerate_exact_patterns(capacity: int) -> np.ndarray:
    """Return all length triples that sum to ``capacity``, longest first. 0 marks an unused slot."""
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.column_stack((capacity - middle - shortest, middle, shortest))
    return patterns[patterns[:, 0] >= middle]


def fit_patterns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the length histogram with NNLS and return the selected patterns and their repeat counts."""
    capacity = len(counts) - 1
    is_present = counts > 0
    is_present[0] = True
    patterns = enumerate_exact_patterns(capacity)
    patterns = patterns[is_present[patterns].all(axis=1)]
    if not len(patterns):
        return patterns, np.zeros(0)
    # Residuals are measured in tokens, so a long unassigned piece costs more than a short one.
    weights = np.linspace(0, 1, capacity + 1) ** 2
    repeats = solve_nnls(patterns, counts.astype(float), weights)
    return patterns[repeats > 0], repeats[repeats > 0]


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> Counter[Pattern]:
    """Round repeat counts, capped by the available pieces, and decrement ``remaining`` in place."""
    plan: Counter[Pattern] = Counter()
    floored = np.floor(repeats)
    fraction_order = np.argsort(floored - repeats, kind="stable")
    for targets in (floored, np.rint(repeats - floored)):
        for index in fraction_order:
            pattern = tuple(int(length) for length in patterns[index] if length)
            required = Counter(pattern)
            count = int(
                min(
                    targets[index],
                    *(remaining[size] // required[size] for size in required)
                )
            )
            for length in pattern:
                remaining[length] -= count
            plan[pattern] += count
    return +plan


def _pack_residuals(plan: Counter[Pattern], remaining: np.ndarray) -> Counter[Pattern]:
    """Pack the remaining pieces with best-fit decreasing, updating identical sequences in bulk."""
    capacity = len(remaining) - 1
    by_free_space: list[Counter[Pattern]] = [Counter() for _ in remaining]
    by_free_space[0], by_free_space[capacity][()] = plan, int(remaining.sum())
    for length in range(capacity, 0, -1):
        num_pieces = int(remaining[length])
        free_space = length
        while num_pieces:
            while not by_free_space[free_space]:
                free_space += 1
            pattern, num_sequences = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, num_pieces)
            num_filled = min(num_sequences, num_pieces // per_sequence)
            by_free_space[free_space - per_sequence * length][
                pattern + (length,) * per_sequence
            ] += num_filled
            if num_filled < num_sequences:
                by_free_space[free_space][pattern] = num_sequences - num_filled
            num_pieces -= num_filled * per_sequence
    return Counter(
        {
            pattern: n
            for group in by_free_space[:capacity]
            for pattern, n in group.items()
        }
    )
