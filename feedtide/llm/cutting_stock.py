"""Cutting-stock solver that packs fixed-capacity bins from a histogram of item lengths.

A configuration is a multiset of lengths that fits in a bin. The linear program chooses how often to
use each configuration so that all items are covered by the fewest bins (Gilmore and Gomory, 1961).
It is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): every length has a price,
a knapsack solver finds the highest-value configuration, and prices fall as demand is covered.

Time and memory depend only on the capacity, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

# (length, number of copies) pairs in descending order of length.
Configuration = tuple[tuple[int, int], ...]

# Maximum number of covers to compute, and the fraction of wasted capacity at which to stop early.
_NUM_COVERS = 12
_ACCEPTED_WASTE = 1e-4

# Number of phases per cover. Each phase covers an equal fraction of the demand.
_PHASES = 4

# Approximate price decrease per phase of covered demand, applied as a length-specific factor. Using
# the same factor for all lengths would let scarce short items be consumed at almost no cost.
_PRICE_STEP = 0.5

# Pricing may be suboptimal by less than the value of one unit of capacity.
_PRICING_TOLERANCE = 0.99

# Recompute the whole knapsack table after this many tracebacks miss the pricing tolerance.
_MAX_REPAIRS = 20

_ROUNDING_PASSES = 2


def plan_bins(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of bins per configuration so that every item is packed exactly once.

    The fractional solution is rounded to whole bins, and the linear program is solved again for the
    remaining items. Any final leftovers are packed with best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    demand, bins = +Counter(histogram), Counter()
    for _ in range(_ROUNDING_PASSES):
        bins += _round_solution(solve_relaxation(demand, capacity), demand, capacity)
        demand = +demand
    return best_fit_decreasing(bins, demand, capacity)


def solve_relaxation(demand: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Solve the LP relaxation, returning fractional bin counts that cover the demand exactly.

    At the optimum, all bins in use have the same value. After each cover, each length's price is
    therefore scaled by the value shortfall of the bins containing it, and a new cover is computed.
    """
    # Break ties between equally full bins in favour of longer items, saving short ones to fill gaps.
    prices = {size: size + (size / capacity) ** 2 for size in demand}
    lower_bound = sum(size * count for size, count in demand.items()) / capacity
    covers = []
    for _ in range(_NUM_COVERS):
        covers.append(_cover_demand(demand, _Knapsack(prices, demand, capacity)))
        if covers[-1].total() <= max(
            lower_bound + 1, lower_bound * (1 + _ACCEPTED_WASTE)
        ):
            break
        price_factors = Counter()
        for configuration, num_bins in covers[-1].items():
            bin_value = sum(prices[size] * copies for size, copies in configuration)
            for size, copies in configuration:
                price_factors[size] += (
                    num_bins * copies / demand[size] * capacity / bin_value
                )
        prices = {size: price * price_factors[size] for size, price in prices.items()}
    return min(covers, key=Counter.total)


def _cover_demand(
    demand: dict[int, int], knapsack: "_Knapsack"
) -> Counter[Configuration]:
    coverage = dict.fromkeys(demand, 0.0)
    solution = Counter()
    for phase in range(1, _PHASES + 1):
        for required_size in sorted(demand, reverse=True):
            while coverage[required_size] < phase - 1e-9:
                configuration = knapsack.dearest_with(required_size)
                coverage_rates = [
                    (size, copies * _PHASES / demand[size])
                    for size, copies in configuration
                ]
                num_bins = min(
                    min(1, _PHASES - coverage[size]) / rate
                    for size, rate in coverage_rates
                )
                solution[configuration] += num_bins
                for size, rate in coverage_rates:
                    coverage[size] += num_bins * rate
                    knapsack.prices[size] *= math.exp(
                        -_PRICE_STEP * num_bins * rate / size
                    )
                    if coverage[size] >= _PHASES - 1e-9:
                        knapsack.prices[size] = -math.inf
    return solution


class _Knapsack:
    """Knapsack solver with prices by length and a DP table of the maximum value per capacity.

    Prices only decrease, so a stale table entry is an upper bound. It is therefore enough to
    recompute the entries along the traceback path until their values converge.
    """

    def __init__(
        self, prices: dict[int, float], demand: dict[int, int], capacity: int
    ) -> None:
        self._demand, self._capacity = demand, capacity
        self.prices = np.full(capacity + 1, -math.inf)
        self.prices[list(prices)] = list(prices.values())
        self._best = np.zeros(capacity + 1)
        self._recompute(range(1, capacity + 1))

    def dearest_with(self, length: int) -> Configuration:
        """Return the highest-value configuration containing ``length``, within pricing tolerance."""
        for _ in range(_MAX_REPAIRS):
            item_counts, capacities = self._trace(length)
            upper_bound = self._best[capacities[1:2]]
            self._recompute(reversed(capacities[1:]))
            if (upper_bound - self._best[capacities[1:2]] <= _PRICING_TOLERANCE).all():
                break
        else:
            self._recompute(range(1, self._capacity - length))
            item_counts, _ = self._trace(length)
        return tuple(sorted(item_counts.items(), reverse=True))

    def _recompute(self, capacities: Iterable[int]) -> None:
        for capacity in capacities:
            self._best[capacity] = max(self._options(capacity).max(), 0.0)

    def _options(self, capacity: int) -> np.ndarray:
        """Return the best value within ``capacity`` for each first-item length, starting at 1."""
        return self.prices[1 : capacity + 1] + self._best[capacity - 1 :: -1]

    def _trace(self, length: int) -> tuple[dict[int, int], list[int]]:
        """Trace back from ``length``, returning item counts and the capacity left before each step."""
        item_counts = {length: 1}
        capacities = []
        remaining = self._capacity - length
        while remaining:
            capacities.append(remaining)
            values = self._options(remaining)
            for size, copies in item_counts.items():
                if size <= remaining and copies == self._demand[size]:
                    values[size - 1] = -math.inf
            length = int(values.argmax()) + 1
            if values[length - 1] == -math.inf:
                break
            item_counts[length] = item_counts.get(length, 0) + 1
            remaining -= length
        return item_counts, capacities


def _round_solution(
    solution: Counter[Configuration], demand: Counter[int], capacity: int
) -> Counter[Configuration]:
    """Round to integer bin counts and subtract the packed items from ``demand`` in place.

    Every count is rounded down. Zero-waste configurations are then rounded up while enough items
    remain, starting with those that contain the longest items.
    """
    targets = [
        (config, math.floor(num_bins + 1e-6)) for config, num_bins in solution.items()
    ]
    targets += [
        (config, 1)
        for config in sorted(solution, reverse=True)
        if not _remaining_capacity(config, capacity)
    ]
    bins = Counter()
    for configuration, target_count in targets:
        if count := min(
            target_count, *(demand[size] // copies for size, copies in configuration)
        ):
            bins[configuration] += count
            demand.subtract({size: count * copies for size, copies in configuration})
    return bins


def best_fit_decreasing(
    bins: Counter[Configuration], demand: dict[int, int], capacity: int
) -> Counter[Configuration]:
    """Pack each item, longest first, into the fullest bin it fits. Identical bins are batched."""
    bins_by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    free_space_keys: list[int] = []

    def add_bins(configuration: Configuration, count: int) -> None:
        if count:
            free_space = _remaining_capacity(configuration, capacity)
            if not bins_by_free_space[free_space]:
                insort(free_space_keys, free_space)
            bins_by_free_space[free_space].append((configuration, count))

    for configuration, count in [*bins.items(), ((), sum(demand.values()))]:
        add_bins(configuration, count)
    for length, remaining_items in sorted(demand.items(), reverse=True):
        while remaining_items:
            free_space = free_space_keys[bisect_left(free_space_keys, length)]
            configuration, count = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_keys.remove(free_space)
            copies = min(free_space // length, remaining_items)
            num_filled = min(count, remaining_items // copies)
            item_counts = Counter(dict(configuration)) + Counter({length: copies})
            add_bins(configuration, count - num_filled)
            add_bins(tuple(sorted(item_counts.items(), reverse=True)), num_filled)
            remaining_items -= num_filled * copies

    packed = Counter()
    for bucket in bins_by_free_space.values():
        for configuration, count in bucket:
            packed[configuration] += count
    del packed[()]
    return packed


def _remaining_capacity(configuration: Configuration, capacity: int) -> int:
    return capacity - sum(size * copies for size, copies in configuration)
