"""One island of a grouping genetic algorithm for bin packing (based on Falkenauer, Journal of Heuristics 1996).

A *packing* maps each item to a bin ID. IDs are contiguous and start at 0. Each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MUTATED_BINS = 3
_INITIAL_POPULATION_NOISE = 0.03
# Without noise, best-fit decreasing would mostly rebuild the bins that were just removed.
_REPAIR_NOISES = (0, 0.1, 1)


class Island:
    """Evolves a population of packings for items of the given ``lengths``. Deterministic for a given seed."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, seed: tuple[int, ...]
    ) -> None:
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-self.lengths.sum() // capacity),
            np.count_nonzero(2 * self.lengths > capacity),
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing (BFD) and noisy variants, so no result is worse than BFD."""
        empty_packing = np.full(len(self.lengths), _UNPLACED)
        return [
            self.best_fit(empty_packing, _INITIAL_POPULATION_NOISE if i else 0)
            for i in range(population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], generations: int, survivors: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution with one child per generation. Return the population, best first."""
        population = {
            self.cost(packing): packing
            for packing in sorted(packings, key=np.ndarray.tobytes)
        }
        ranking = sorted(population)[:survivors]
        for _ in range(generations):
            if ranking[0][0] <= self._fewest_bins:
                break
            receiver = ranking[self._random.integers(len(ranking), size=2).min()]
            donor = ranking[self._random.integers(len(ranking))]
            child = self.mutate(self.inject(population[donor], population[receiver]))
            child = self.best_fit(child, self._random.choice(_REPAIR_NOISES))
            population = {cost: population[cost] for cost in ranking} | {
                self.cost(child): child
            }
            ranking = sorted(population)[:survivors]
        return [population[cost] for cost in ranking]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favoring fewer bins, then uneven loads, since nearly empty bins are easier to eliminate."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def inject(self, donor: np.ndarray, receiver: np.ndarray) -> np.ndarray:
        """Apply crossover: add donor bins with at least median load and remove receiver bins that share their items."""
        loads = self.fills(donor)
        candidate_bins = np.flatnonzero(loads >= np.median(loads))
        sampled_bins = self._random.choice(
            candidate_bins, self._random.integers(1, _MAX_INJECTED_BINS + 1)
        )
        is_injected = _is_in_bins(donor, sampled_bins)
        child = np.where(
            _is_in_bins(receiver, receiver[is_injected]), _UNPLACED, receiver
        )
        child[is_injected] = (
            receiver.max() + 1 + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few bins, sampled in proportion to their unused capacity."""
        loads = self.fills(packing)
        cumulative_waste = np.cumsum(np.where(loads > 0, self.capacity - loads, 0))
        sampled_bins = np.searchsorted(
            cumulative_waste, self._random.random(_MUTATED_BINS) * cumulative_waste[-1]
        )
        return np.where(_is_in_bins(packing, sampled_bins), _UNPLACED, packing)

    def best_fit(self, packing: np.ndarray, noise: float = 0) -> np.ndarray:
        """Assign unplaced items using best-fit decreasing, with the sort order perturbed by ``noise``."""
        loads = self.fills(packing)
        items = np.flatnonzero(packing == _UNPLACED)
        items = items[
            np.argsort(
                -self.lengths[items] * self._random.normal(1, noise, len(items)),
                kind="stable",
            )
        ]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        free_list = np.sort(
            (self.capacity - loads[open_bins]) << 32 | open_bins
        ).tolist()
        n_bins = len(loads)
        bin_ids = []
        for required_space in (self.lengths[items] << 32).tolist():
            best_idx = bisect_left(free_list, required_space)
            if best_idx == len(free_list):
                free_list.append(self.capacity << 32 | n_bins)
                n_bins += 1
            entry = free_list.pop(best_idx) - required_space
            bin_ids.append(entry & 0xFFFFFFFF)
            if entry >> 32:
                insort(free_list, entry)
        packing = packing.copy()
        packing[items] = bin_ids
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def _is_in_bins(packing: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(packing.max() + 2, bool)
    is_selected[bin_ids] = True
    return is_selected[packing]
