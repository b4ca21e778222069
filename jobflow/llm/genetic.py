"""One island of a grouping genetic algorithm for bin packing (Falkenauer 1996), run within a task.

A packing is an array holding each item's bin index; bins are numbered consecutively from 0. Genes are whole
bins rather than items, so a well-filled bin is inherited intact.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MOST_INJECTED, _MOST_DISSOLVED = 12, 6


class Island:
    """A population of candidate packings for the same items."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator
    ):
        self._lengths = lengths
        self._capacity = capacity
        self._size = size
        self._rng = rng
        self._fewest_possible = _lower_bound(lengths, capacity)
        self._population: dict[tuple[int, int], np.ndarray] = {}

    def ranked(self) -> list[tuple[tuple[int, int], np.ndarray]]:
        """Return (cost, packing) pairs, best first: fewest bins, then largest sum of squared loads."""
        return [(cost, self._population[cost]) for cost in sorted(self._population)]

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing, replacing any of equal cost, and evict the worst if the population exceeds its size."""
        loads = self._loads(packing)
        self._population[len(loads), -int(loads @ loads)] = packing
        if len(self._population) > self._size:
            del self._population[max(self._population)]

    def settle(self) -> None:
        """Initialize the population with best-fit decreasing, adding progressively more noise to the item order."""
        for noise_scale in np.linspace(0, self._capacity / 8, self._size):
            priorities = self._lengths + noise_scale * self._rng.random(
                len(self._lengths)
            )
            self.admit(
                self._best_fit(np.full(len(self._lengths), _UNPLACED), priorities)
            )
            if self._is_optimal():
                return

    def breed(self, n_offspring: int) -> None:
        """Generate up to ``n_offspring`` packings, stopping early if the bin count reaches the lower bound.

        Each is a crossover between the winner of a binary tournament and a random donor.
        """
        for _ in range(n_offspring):
            if self._is_optimal():
                return
            ranked = self.ranked()
            first, second, donor = self._rng.integers(len(ranked), size=3)
            self.admit(self._child(ranked[min(first, second)][1], ranked[donor][1]))

    def _is_optimal(self) -> bool:
        return min(self._population)[0] <= self._fewest_possible

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _child(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, drop overlapping parent bins and reinsert unplaced items.

        As a mutation, a few parent bins with spare capacity are also dropped.
        """
        parent_loads = self._loads(parent)
        donor_loads = self._loads(donor)
        is_injected = self._some(donor_loads >= np.median(donor_loads), _MOST_INJECTED)[
            donor
        ]
        is_dropped = self._some((self._capacity - parent_loads) ** 2, _MOST_DISSOLVED)
        is_dropped[parent[is_injected]] = True
        child = np.where(
            is_injected,
            len(parent_loads) + donor,
            np.where(is_dropped[parent], _UNPLACED, parent),
        )
        new_bin_ids = np.cumsum(self._loads(child) > 0) - 1
        return self._best_fit(
            np.where(child == _UNPLACED, _UNPLACED, new_bin_ids[child]), self._lengths
        )

    def _some(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` bins, sampled in proportion to their weights."""
        cumulative = np.cumsum(weights)
        mask = np.zeros(len(weights), bool)
        mask[
            np.searchsorted(
                cumulative,
                cumulative[-1] * self._rng.random(self._rng.integers(1, max_bins + 1)),
            )
        ] = True
        return mask

    def _best_fit(self, packing: np.ndarray, priorities: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, highest priority first, to the fullest bin that can hold it."""
        items = np.flatnonzero(packing == _UNPLACED)
        items = items[np.argsort(-priorities[items], kind="stable")]
        free_space = self._capacity - self._loads(packing)
        n_bins, base = len(free_space), len(packing)
        # Encode each bin as free_space * base + bin index, so a binary search of one list finds the tightest fit.
        open_bins = np.sort(
            (free_space * base + np.arange(n_bins))[free_space > 0]
        ).tolist()
        assignments = []
        for required in (self._lengths[items] * base).tolist():
            index = bisect_left(open_bins, required)
            if index < len(open_bins):
                encoded_bin = open_bins.pop(index) - required
            else:
                encoded_bin = self._capacity * base + n_bins - required
                n_bins += 1
            assignments.append(encoded_bin % base)
            if encoded_bin >= base:
                insort(open_bins, encoded_bin)
        packing[items] = assignments
        return packing


def _lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return Martello and Toth's lower bound on the number of bins.

    An item that leaves less free space than a threshold cannot share a bin with items of at least that size.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_items = np.cumsum(counts)
    cum_tokens = np.cumsum(counts * np.arange(capacity + 1))
    thresholds = np.arange(1, capacity // 2 + 1)
    dedicated_bins = cum_items[-1] - cum_items[capacity - thresholds]
    shared_bins = -(
        (cum_tokens[thresholds - 1] - cum_tokens[capacity - thresholds]) // capacity
    )
    return int(
        np.max(
            dedicated_bins + shared_bins,
            initial=cum_items[-1] - cum_items[capacity // 2],
        )
    )
