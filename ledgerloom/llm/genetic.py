"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island.

A packing maps each item to a bin ID. IDs are contiguous from 0, and each gene is a whole bin.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_INJECTED_BINS = 6
_DISSOLVED_BINS = 3
_EXCHANGES_PER_ITEM = 4


@dataclass(frozen=True)
class IslandOptimizer:
    """Optimizer for one island, with item ``sizes``, bin ``capacity`` and its own RNG, ``chance``."""

    sizes: np.ndarray
    capacity: int
    chance: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return each bin's load, the total size of its items."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then more uneven loads.

        Uneven loads are preferred because a nearly empty bin is easier to eliminate later.
        """
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def found(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing on increasingly noisy sizes."""
        empty_packing = np.full(len(self.sizes), _UNPLACED)
        noise_factors = (
            self.chance.normal(1, 0.02 * i, len(self.sizes))
            for i in range(population_size)
        )
        return [
            self._best_fit(empty_packing, np.argsort(-self.sizes * noise))
            for noise in noise_factors
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, births: int
    ) -> list[np.ndarray]:
        """Evolve the population and return up to ``population_size`` packings, fittest first.

        Stop after ``births`` offspring, or earlier if the bin count reaches its lower bound.
        """
        num_large_items = int((2 * self.sizes > self.capacity).sum())
        lower_bound = max(-(-int(self.sizes.sum()) // self.capacity), num_large_items)
        packing_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(births):
            best_costs = sorted(packing_by_cost)[:population_size]
            if best_costs[0][0] == lower_bound:
                break
            recipient_ranks, donor_ranks = self.chance.integers(
                len(best_costs), size=(2, 3)
            )
            child = self.cross(
                packing_by_cost[best_costs[recipient_ranks.min()]],
                packing_by_cost[best_costs[donor_ranks[0]]],
            )
            packing_by_cost = {cost: packing_by_cost[cost] for cost in best_costs} | {
                self.cost(child): child
            }
        return [
            packing_by_cost[cost] for cost in sorted(packing_by_cost)[:population_size]
        ]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins into the recipient, then repair the child.

        Recipient bins that contain an injected item are removed, along with a few of the emptiest
        bins as a mutation. Their remaining items are reinserted in decreasing order of size.
        """
        recipient_loads = self.fills(recipient)
        donor_loads = self.fills(donor)
        gains = np.bincount(donor, donor_loads[donor] - recipient_loads[recipient])
        is_well_filled = donor_loads >= np.median(donor_loads)
        is_injected = np.isin(donor, self._draw(gains * is_well_filled, _INJECTED_BINS))
        underfilled_bins = self._draw(self.capacity - recipient_loads, _DISSOLVED_BINS)
        child = np.where(
            np.isin(recipient, np.append(recipient[is_injected], underfilled_bins)),
            _UNPLACED,
            recipient,
        )
        child[is_injected] = (
            len(recipient_loads) + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        self._exchange(child)
        unplaced = np.flatnonzero(child == _UNPLACED)
        return self._best_fit(child, unplaced[np.argsort(-self.sizes[unplaced])])

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Sample 1 to ``max_bins`` of the positive-weight bins, by weight, without replacement."""
        bins = np.flatnonzero(weights > 0)
        order = np.argsort(self.chance.exponential(size=len(bins)) / weights[bins])
        return bins[order[: self.chance.integers(1, max_bins + 1)]]

    def _exchange(self, packing: np.ndarray) -> None:
        """Swap unplaced items with smaller placed ones to fill bins and make reinsertion easier."""
        free_space = np.append(self.capacity - self.fills(packing), 0)
        movable = np.flatnonzero(free_space[packing] > 0)
        if not len(movable):
            return
        sizes = self.sizes[movable]
        bins = packing[movable]
        for item in np.flatnonzero(packing == _UNPLACED).tolist():
            for _ in range(_EXCHANGES_PER_ITEM):
                gains = self.sizes[item] - sizes
                gains *= gains <= free_space[bins]
                best = gains.argmax()
                if gains[best] <= 0:
                    break
                free_space[bins[best]] -= gains[best]
                packing[item], packing[movable[best]] = bins[best], _UNPLACED
                sizes[best], movable[best], item = self.sizes[item], item, movable[best]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, opening a new bin if needed."""
        loads = self.fills(packing)
        open_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = sorted(
            zip(
                (self.capacity - loads[open_ids]).tolist(),
                open_ids.tolist(),
                strict=True,
            )
        )
        num_bins, assignments = len(loads), []
        for size in self.sizes[items].tolist():
            index = bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
