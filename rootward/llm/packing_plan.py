"""Plan sequence packing from a histogram of chunk lengths.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination"). The cost depends on the maximum sequence length, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``runs`` lists the chunks in each as ``(length, count)`` pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns with exactly ``histogram[n]`` slots of each length ``n``.

    The last histogram index is the maximum sequence length. The solved repeat counts are rounded and capped by the
    number of available chunks. Any remaining chunks are packed greedily.
    """
    max_length = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = [PackingPattern(((max_length, 1),), int(remaining[max_length]))]
    remaining[max_length] = 0
    combinations = enumerate_exact_fits(remaining)
    solution = solve_repeat_counts(combinations, remaining)
    for index in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        runs = Counter(length for length in combinations[index].tolist() if length)
        repeats = int(
            min(
                round(solution[index]),
                *(remaining[length] // count for length, count in runs.items()),
            )
        )
        for length, count in runs.items():
            remaining[length] -= count * repeats
        plan.append(PackingPattern(tuple(runs.items()), repeats))
    return [pattern for pattern in plan + pack_greedily(remaining) if pattern.repeats]


def enumerate_exact_fits(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly.

    Each row is sorted in descending order, with 0 marking an unused slot.
    """
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)
    middle, shortest = (
        grid.ravel()
        for grid in np.meshgrid(lengths, lengths[3 * lengths < len(histogram)])
    )
    longest = len(histogram) - 1 - middle - shortest
    is_valid = (
        (longest >= middle) & (middle >= shortest) & is_present[np.maximum(longest, 0)]
    )
    return np.column_stack([longest[is_valid], middle[is_valid], shortest[is_valid]])


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the histogram, using Lawson-Hanson NNLS.

    The solution uses at most as many combinations as there are lengths, which keeps the rounding error small.
    """
    repeats = np.zeros(len(combinations))
    if not len(combinations):
        return repeats
    target = np.append(0.0, histogram[1:])
    columns = np.ascontiguousarray(combinations.T)
    active_set = _ActiveSet(combinations, target)
    for _ in range(10 * len(target)):
        gradient = active_set.residual(repeats).take(columns).sum(axis=0)
        best_index = int(gradient.argmax())
        if gradient[best_index] <= _TOLERANCE * target.max() or not active_set.add(
            best_index
        ):
            break
        while (infeasible := np.flatnonzero(active_set.solution < 0)).size:
            current = repeats[active_set.members]
            steps = current[infeasible] / (
                current[infeasible] - active_set.solution[infeasible]
            )
            repeats[active_set.members] = np.maximum(
                current + steps.min() * (active_set.solution - current), 0
            )
            repeats[active_set.remove(infeasible[steps.argmin()])] = 0
        repeats[active_set.members] = active_set.solution
    return repeats


class _ActiveSet:
    """The active combinations and their unconstrained least-squares solution.

    The inverse of their Gram matrix is stored as ``factor @ factor.T``, which can be updated in quadratic time.
    """

    def __init__(self, combinations: np.ndarray, target: np.ndarray):
        self._combinations = combinations
        self._target = target
        self._factor = np.zeros((len(target), len(target)))
        self.members = np.empty(0, np.int64)
        self.solution = np.empty(0)

    def residual(self, repeats: np.ndarray) -> np.ndarray:
        return self._target - self._pieces(self.members, repeats[self.members])

    def add(self, member: int) -> bool:
        """Add a combination, or return False if it is linearly dependent on the active ones."""
        size = len(self.members)
        column = self._pieces(np.array([member]), np.ones(1))
        factor = self._factor[:size, :size]
        gram_column = column[self._combinations[self.members]].sum(axis=1)
        projection = gram_column @ factor
        schur_complement = column @ column - projection @ projection
        if schur_complement <= _TOLERANCE:
            return False
        direction = np.append(-factor @ projection, 1.0)
        self._factor[size, :size], self._factor[: size + 1, size] = (
            0,
            direction / np.sqrt(schur_complement),
        )
        step = (column @ self._target - gram_column @ self.solution) / schur_complement
        self.members, self.solution = (
            np.append(self.members, member),
            np.append(self.solution, 0) + step * direction,
        )
        return True

    def remove(self, index: int) -> int:
        """Remove and return the member at ``index``.

        A Householder reflection zeroes its row of the factor, except for the last column.
        """
        size = len(self.members)
        member = self.members[index]
        factor = self._factor[:size, :size]
        reflector = factor[index].copy()
        self.solution -= (
            factor @ reflector * (self.solution[index] / (reflector @ reflector))
        )
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        factor -= np.outer(
            factor @ reflector, reflector * (2 / (reflector @ reflector))
        )
        factor[index], self.members[index], self.solution[index] = (
            factor[-1],
            self.members[-1],
            self.solution[-1],
        )
        self.members, self.solution = self.members[:-1], self.solution[:-1]
        return member

    def _pieces(self, members: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            self._combinations[members].ravel(),
            np.repeat(repeats, 3),
            len(self._target),
        )
        counts[0] = 0
        return counts


def pack_greedily(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack chunks using best-fit decreasing. Identical sequences are filled in bulk, so large counts add no cost."""
    max_length = len(histogram) - 1
    by_capacity: list[list[PackingPattern]] = [[] for _ in range(max_length)] + [
        [PackingPattern((), int(histogram.sum()))]
    ]
    for length in range(max_length, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                capacity
                for capacity in range(length, max_length + 1)
                if by_capacity[capacity]
            )
            runs, repeats = by_capacity[capacity].pop()
            count = min(capacity // length, remaining)
            n_filled = min(repeats, remaining // count)
            by_capacity[capacity - count * length].append(
                PackingPattern((*runs, (length, count)), n_filled)
            )
            if n_filled < repeats:
                by_capacity[capacity].append(PackingPattern(runs, repeats - n_filled))
            remaining -= count * n_filled
    return [pattern for patterns in by_capacity[:max_length] for pattern in patterns]
