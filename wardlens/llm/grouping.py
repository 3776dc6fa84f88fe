"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin id, numbered consecutively from 0. Each gene is a
whole bin. Crossover injects well-filled bins from one parent into the other, removes the bins that
would then duplicate an item, and reinserts their remaining items using best fit. Mutation repacks a
few underfilled bins and a few random bins into new, well-filled ones.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

UNPLACED = -1

# Maximum number of bins a child inherits from the donor. A mutation repacks up to twice as many.
MAX_GENES = 16


class Island:
    """Evolves packings of items with the given ``sizes``, each between 1 and ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, random: np.random.Generator):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = random

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total size of the items in each bin."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favouring fewer bins, then uneven fills, which make a bin easier to empty."""
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of the unplaced ``items``, in order, to the fullest bin that can hold it."""
        free_space = self.capacity - self.fills(packing)
        usable_bins = np.flatnonzero(
            free_space >= self.sizes[items].min(initial=self.capacity)
        )
        bins_by_space = defaultdict(list)
        n_bins = len(free_space)
        assignments = []
        for bin_id, space in zip(
            usable_bins.tolist(), free_space[usable_bins].tolist()
        ):
            bins_by_space[space].append(bin_id)
        # Bit r is set while a bin has free space r, so the best fit is the lowest set bit >= size.
        space_mask = sum(1 << space for space in bins_by_space)
        for size in self.sizes[items].tolist():
            if fit_mask := space_mask >> size:
                space = size + (fit_mask & -fit_mask).bit_length() - 1
                bin_id = bins_by_space[space].pop()
                if not bins_by_space[space]:
                    space_mask ^= 1 << space
            else:
                space, bin_id, n_bins = self.capacity, n_bins, n_bins + 1
            bins_by_space[space - size].append(bin_id)
            space_mask |= 1 << space - size
            assignments.append(bin_id)
        packing[items] = assignments
        return _renumber_bins(packing)

    def found_population(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasing noise in the order."""
        population = []
        for noise_scale in np.linspace(0, 0.1, population_size):
            noisy_sizes = self.sizes * (
                1 + noise_scale * self.random.standard_normal(len(self.sizes))
            )
            empty_packing = np.full(len(self.sizes), UNPLACED, np.int32)
            population.append(
                self.best_fit(empty_packing, np.argsort(-noisy_sizes, kind="stable"))
            )
        return population

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Sample bins from the donor and inject the fuller half into the recipient."""
        fills = self.fills(donor)
        n_genes = self.random.integers(MAX_GENES) + 1
        sampled_bins = self.random.integers(len(fills), size=2 * n_genes)
        return self.inject(
            recipient,
            donor,
            sampled_bins[np.argsort(fills[sampled_bins], kind="stable")[n_genes:]],
        )

    def inject(
        self, recipient: np.ndarray, donor: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Add the donor's ``bins``, remove overlapping bins, and best-fit the displaced items."""
        is_injected = _bin_membership_mask(donor, bins)
        child = np.where(
            _bin_membership_mask(recipient, recipient[is_injected]), UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        displaced = np.flatnonzero(child == UNPLACED)
        return self.best_fit(_renumber_bins(child), self._largest_first(displaced))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack a sample of bins, half of it weighted by free space, maximizing each bin's fill."""
        free_space = self.capacity - self.fills(packing)
        n_genes = self.random.integers(MAX_GENES) + 1
        if not free_space.any():
            return packing
        underfilled_bins = np.searchsorted(
            free_space.cumsum(),
            self.random.integers(free_space.sum(), size=n_genes) + 1,
        )
        random_bins = self.random.choice(packing, n_genes)
        displaced = self._largest_first(
            np.flatnonzero(
                _bin_membership_mask(packing, np.append(underfilled_bins, random_bins))
            )
        )
        items = displaced.tolist()
        sizes = self.sizes[displaced].tolist()
        mutant, bin_id = packing.copy(), len(free_space)
        while items:
            for idx in _find_best_fill_subset(sizes, self.capacity):
                mutant[items.pop(idx)] = bin_id
                del sizes[idx]
            bin_id += 1
        return _renumber_bins(mutant)

    def evolve(
        self, population: Sequence[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Breed ``n_offspring`` children and return the top ``population_size`` packings, best first.

        Children are bred one at a time, with the recipient chosen by binary tournament selection.
        Among packings of equal cost, only the newest is kept.
        """
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_offspring):
            best_costs = sorted(packings_by_cost)[:population_size]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in best_costs}
            donor_rank, *tournament_ranks = self.random.integers(
                len(best_costs), size=3
            )
            child = self.mutate(
                self.crossover(
                    packings_by_cost[best_costs[min(tournament_ranks)]],
                    packings_by_cost[best_costs[donor_rank]],
                )
            )
            packings_by_cost[self.cost(child)] = child
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def _largest_first(self, items: np.ndarray) -> np.ndarray:
        return items[np.argsort(-self.sizes[items], kind="stable")]


def _find_best_fill_subset(sizes: list[int], capacity: int) -> list[int]:
    """Return descending indices of the first item and the earliest items that best fill its bin."""
    # Subset-sum bitsets: bit s of entry i is set if a subset of items 0..i with item 0 sums to s.
    subset_sums = [1 << sizes[0]]
    capacity_mask = (2 << capacity) - 1
    for size in sizes[1:]:
        if subset_sums[-1] >> capacity:
            break
        subset_sums.append((subset_sums[-1] | subset_sums[-1] << size) & capacity_mask)
    selected = []
    total = subset_sums[-1].bit_length() - 1
    for idx in range(len(subset_sums) - 1, 0, -1):
        if not subset_sums[idx - 1] >> total & 1:
            selected.append(idx)
            total -= sizes[idx]
    return [*selected, 0]


def _bin_membership_mask(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(packing.max() + 1, bool)
    is_selected[bins] = True
    return is_selected.take(packing)


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    in_use = np.bincount(packing + 1) > 0
    in_use[0] = False
    return (np.cumsum(in_use, dtype=np.int32) - 1).take(packing + 1)
