"""Bin packing of chunks into sequences, planned from a histogram of chunk lengths.

The cost depends on the sequence capacity rather than the corpus size, because each combination
of lengths is applied in a single step, as many times as the remaining counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np


@dataclass(frozen=True)
class Layout:
    """A packing pattern of ``(length, copies)`` runs, shared by ``sequences`` sequences."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


class SumIndex:
    """A subset-sum index over combinations of one, two or three available chunk lengths."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.stock = np.zeros(capacity + 1, np.int64)
        # _ways[k, s] counts the ordered k-tuples of available lengths that sum to s.
        self._ways = np.zeros((4, 3 * capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in length_counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` chunks of the given length, or remove them if ``count`` is negative."""
        was_available = self.stock[length] > 0
        self.stock[length] += count
        sign = int(self.stock[length] > 0) - int(was_available)
        if sign:
            # Apply the binomial theorem to the generating polynomial (a term per available length).
            for num_chunks, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
                for power, coefficient in enumerate(coefficients, start=1):
                    lower_order = self._ways[num_chunks - power, : -power * length]
                    self._ways[num_chunks, power * length :] += (
                        sign**power * coefficient * lower_order
                    )

    def complete(
        self, selected: tuple[int, ...], free_space: int, num_chunks: int
    ) -> tuple[int, ...] | None:
        """Extend ``selected`` by ``num_chunks`` available lengths that sum to ``free_space``.

        Maximizes the shortest chunk's length, which saves short chunks for small gaps.
        """
        if not self._ways[num_chunks, free_space]:
            return None
        if num_chunks == 0:
            return selected
        candidates = np.arange(free_space // num_chunks, 0, -1)
        is_feasible = (self.stock[candidates] > 0) & (
            self._ways[num_chunks - 1, free_space - candidates] > 0
        )
        for length in candidates[is_feasible].tolist():
            if self.stock[length] > selected.count(length):
                if solution := self.complete(
                    (*selected, length), free_space - length, num_chunks - 1
                ):
                    return solution
        return None


def plan_layouts(length_counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack ``length_counts[length]`` chunks of each length, by exact fit and then by best fit.

    Greedy packing can exhaust the short chunks that a very common length needs, so several
    orderings and filler limits are tried, stopping early if a plan reaches the lower bound.
    """
    lower_bound = -(
        -sum(length * count for length, count in length_counts.items()) // capacity
    )
    longest_first = [(length,) for length in sorted(length_counts, reverse=True)]
    by_volume = sorted(
        length_counts,
        key=lambda size: (2 * size > capacity, size * length_counts[size], size),
    )
    highest_volume_first = [
        (length,) * (capacity // length) for length in reversed(by_volume)
    ] + longest_first
    plans = []
    for max_fillers, prefixes in product(
        (3, 2, 1), (longest_first, highest_volume_first)
    ):
        plans.append(_build_plan(length_counts, capacity, prefixes, max_fillers))
        if _count_sequences(plans[-1]) == lower_bound:
            break
    return min(plans, key=_count_sequences)


def _count_sequences(layouts: Sequence[Layout]) -> int:
    return sum(layout.sequences for layout in layouts)


def _build_plan(
    length_counts: Mapping[int, int],
    capacity: int,
    prefixes: Sequence[tuple],
    max_fillers: int,
) -> list[Layout]:
    index = SumIndex(length_counts, capacity)
    layouts = []
    # Pack exact-fit pairs first, since some optimal packing always keeps such a pair together.
    for length in sorted(length_counts, reverse=True):
        layouts += _iter_exact_fits(index, (length,), capacity, 1)
    for prefix in prefixes:
        layouts += _iter_exact_fits(index, prefix, capacity, max_fillers)
    remaining = {
        length: int(index.stock[length])
        for length in length_counts
        if index.stock[length]
    }
    return layouts + _best_fit_decreasing(remaining, capacity)


def _iter_exact_fits(
    index: SumIndex, prefix: tuple[int, ...], capacity: int, max_fillers: int
) -> Iterator[Layout]:
    """Yield full layouts that extend a ``prefix`` of equal lengths with the fewest filler chunks."""
    free_space = capacity - sum(prefix)
    for num_fillers in range(max_fillers + 1):
        while index.stock[prefix[0]] >= len(prefix):
            if not (runs := Counter(index.complete(prefix, free_space, num_fillers))):
                break
            num_sequences = min(
                int(index.stock[length]) // runs[length] for length in runs
            )
            for length, copies in runs.items():
                index.add(length, -copies * num_sequences)
            yield Layout(tuple(runs.items()), num_sequences)


def _best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign each chunk, longest first, to the fullest sequence that still has room for it."""
    # Identical sequences are grouped as (free_space, runs, num_sequences). Unused ones sort last.
    groups = [(capacity, (), sum(length_counts.values()))]
    for length in sorted(length_counts, reverse=True):
        remaining = length_counts[length]
        while remaining:
            free_space, runs, num_sequences = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            remaining -= num_filled * copies
            insort(
                groups,
                (free_space - copies * length, (*runs, (length, copies)), num_filled),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, runs, num_sequences - num_filled))
    return [Layout(runs, num_sequences) for _, runs, num_sequences in groups if runs]
