"""Bin packing on a histogram of lengths, using the Gilmore-Gomory configuration linear program (LP).

A pattern is a combination of piece lengths that fits in one sequence. The LP chooses how often to use each pattern so
that the demand for every length is covered with the fewest sequences. There are too many patterns to enumerate, so it
is solved with the multiplicative weights method. Each length has a dual price, initialized to its token count. Each
iteration covers the demand with the highest-value patterns at the current prices, solving a knapsack problem for each.
Lengths assigned to low-value patterns then have their prices raised relative to the others. Any set of prices also
gives a lower bound, so iteration stops once the best solution is close to it. Runtime depends on the capacity, not on
the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# A pattern lists piece lengths in descending order. A plan counts the sequences that use each pattern.
Pattern = tuple[int, ...]
Plan = Counter[Pattern]

# Demand is covered in this many phases, so that prices can adjust between them.
_PHASES = 4
# The fractional solution is computed in multiples of 1 / _RESOLUTION.
_RESOLUTION = 2
# Within an iteration, a length's price decays by a total factor of exp(-_PRICE_DECAY) as its demand is covered.
_PRICE_DECAY = 0.02
_REPRICINGS = 6
# Stop within this relative gap of the lower bound, plus one sequence. Iteration count and total work are both capped.
_TOLERANCE = 0.002
_MOST_ROUNDS = 60
_MOST_LENGTH_ROUNDS = 20_000
_LEARNING_RATE = 2.0


def plan_sequences(demand: np.ndarray) -> Plan:
    """Return a plan that packs exactly `demand[n]` pieces of each length n, from 1 to the capacity (the last index).

    The fractional solution is rounded down, and the residual demand is covered with integer counts at the same prices.
    """
    fractional_plan, prices, _ = solve_lp_relaxation(demand * _RESOLUTION)
    plan = +Counter(
        {
            pattern: repeats // _RESOLUTION
            for pattern, repeats in fractional_plan.items()
        }
    )
    plan += _cover_demand(demand - count_pieces(plan, len(demand) - 1), prices)
    return min(
        plan,
        *(_repack_underfilled(plan, len(demand) - 1, ratio) for ratio in (0, 1, 4)),
        key=Counter.total,
    )


def solve_lp_relaxation(
    demand: np.ndarray, rate: float = _LEARNING_RATE
) -> tuple[Plan, np.ndarray, float]:
    """Return the best plan found, its prices, and a lower bound on the LP optimum."""
    prices = np.arange(len(demand), dtype=float)
    solutions = []
    lower_bound = 0.0
    for _ in range(
        min(_MOST_ROUNDS, _MOST_LENGTH_ROUNDS // (np.count_nonzero(demand) + 1) + 1)
    ):
        solutions.append((plan := _cover_demand(demand, prices), prices))
        best_value = _Knapsack(np.where(demand > 0, prices, -np.inf)).solve() or 1.0
        lower_bound = max(lower_bound, demand @ prices / best_value)
        if (
            min(candidate.total() for candidate, _ in solutions)
            <= (1 + _TOLERANCE) * lower_bound + _RESOLUTION
        ):
            break
        shortfalls = np.zeros(len(demand))
        for pattern, repeats in plan.items():
            np.add.at(
                shortfalls,
                list(pattern),
                repeats * (1 - prices[list(pattern)].sum() / best_value),
            )
        prices = prices * np.exp(
            rate / np.sqrt(len(solutions)) * shortfalls / np.maximum(demand, 1)
        )
    return *min(solutions, key=lambda solution: solution[0].total()), lower_bound


def count_pieces(plan: Plan, capacity: int) -> np.ndarray:
    counts = [0] * (capacity + 1)
    for pattern, repeats in plan.items():
        for length in pattern:
            counts[length] += repeats
    return np.array(counts)


def best_fit_decreasing(demand: np.ndarray) -> Plan:
    """Pack the demand with best-fit decreasing, processing all sequences that share a pattern as one batch."""
    capacity = len(demand) - 1
    bins_by_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(
        list, {capacity: [((), int(demand.sum()))]}
    )
    sorted_spaces = [capacity]

    def add_bins(free_space: int, pattern: Pattern, repeats: int) -> None:
        if repeats:
            if not bins_by_space[free_space]:
                insort(sorted_spaces, free_space)
            bins_by_space[free_space].append((pattern, repeats))

    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space = sorted_spaces[bisect_left(sorted_spaces, length)]
            pattern, repeats = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                del sorted_spaces[bisect_left(sorted_spaces, free_space)]
            pieces_per_bin = min(free_space // length, remaining)
            bins_used = min(repeats, remaining // pieces_per_bin)
            add_bins(free_space, pattern, repeats - bins_used)
            add_bins(
                free_space - pieces_per_bin * length,
                pattern + (length,) * pieces_per_bin,
                bins_used,
            )
            remaining -= pieces_per_bin * bins_used
    plan = Counter()
    for pattern, repeats in (
        entry for entries in bins_by_space.values() for entry in entries if entry[0]
    ):
        plan[pattern] += repeats
    return plan


def _repack_underfilled(plan: Plan, capacity: int, full_ratio: int) -> Plan:
    """Repack underfilled sequences with best-fit decreasing to try to recover the rounding loss.

    Up to `full_ratio` full sequences are also repacked per underfilled one. Those with the smallest pieces are chosen,
    since small pieces are the most likely to fill gaps.
    """
    to_repack = Counter(
        {
            pattern: repeats
            for pattern, repeats in plan.items()
            if sum(pattern) < capacity
        }
    )
    full_quota = full_ratio * to_repack.total()
    for pattern in sorted(
        plan.keys() - to_repack.keys(), key=lambda pattern: pattern[::-1]
    ):
        to_repack[pattern] = min(plan[pattern], full_quota)
        full_quota -= to_repack[pattern]
    return plan - to_repack + best_fit_decreasing(count_pieces(to_repack, capacity))


def _cover_demand(demand: np.ndarray, prices: np.ndarray) -> Plan:
    """Cover the demand exactly with integer counts. Each phase covers a share of every length, longest first."""
    remaining = demand.tolist()
    lengths = np.flatnonzero(demand)[::-1].tolist()
    knapsack = _Knapsack(np.where(demand > 0, prices, -np.inf))
    plan = Counter()
    quotas = (-(-demand // _PHASES)).tolist()
    for phase in reversed(range(_PHASES if lengths else 0)):
        knapsack.solve()
        for required_length in lengths:
            while (
                deficit := remaining[required_length] - quotas[required_length] * phase
            ) > 0:
                pattern = knapsack.best_with(required_length, remaining)
                counts = Counter(pattern)
                repeats = min(
                    deficit,
                    *(
                        max(min(remaining[n], quotas[n]) // count, 1)
                        for n, count in counts.items()
                    ),
                )
                plan[pattern] += repeats
                for length, count in counts.items():
                    remaining[length] -= repeats * count
                    covered_fraction = 1 - remaining[length] / demand[length]
                    decayed_price = prices[length] * np.exp(
                        -_PRICE_DECAY * covered_fraction
                    )
                    knapsack.prices[length] = (
                        decayed_price if remaining[length] else -np.inf
                    )
    return plan


class _Knapsack:
    """Finds the highest-value patterns at the given prices by dynamic programming (DP) over the remaining capacity.

    Prices only decrease, so between calls to `solve` the DP table holds upper bounds. Each entry is recomputed when
    it is visited, and if a pattern falls short of its bound the search is retried with the updated table.
    """

    def __init__(self, prices: np.ndarray):
        self.prices = prices
        self._opening = prices.tolist()
        self._values = np.zeros(len(prices))

    def solve(self) -> float:
        """Fill the whole DP table and return the value of the best pattern."""
        for free_space in range(1, len(self.prices)):
            self._best_length(free_space)
        return self._values[-1]

    def _worth(self, lengths: list[int]) -> float:
        return sum(map(self._opening.__getitem__, lengths))

    def _best_length(self, free_space: int) -> int:
        """Update the DP entry for `free_space` and return the longest piece in an optimal packing, or 0 if none fits."""
        gains = self.prices[free_space:0:-1] + self._values[:free_space]
        remainder = int(gains.argmax())
        self._values[free_space] = max(gains[remainder], 0)
        return free_space - remainder if gains[remainder] > 0 else 0

    def best_with(self, required_length: int, available: list[int]) -> Pattern:
        """Return a highest-value pattern that contains `required_length` and stays within the `available` counts."""
        best = self._trace(required_length, available)
        for _ in range(_REPRICINGS):
            if (
                sum(best) == len(self.prices) - 1
                or self._worth(best[1:]) >= self._values[-1 - required_length]
            ):
                break
            best = max(best, self._trace(required_length, available), key=self._worth)
        return tuple(sorted(best, reverse=True))

    def _trace(self, length: int, available: list[int]) -> list[int]:
        selected = Counter()
        free_space = len(self.prices) - 1
        saved_prices = {}
        while length:
            selected[length] += 1
            free_space -= length
            if selected[length] == available[length]:
                saved_prices[length], self.prices[length] = self.prices[length], -np.inf
            length = free_space and self._best_length(free_space)
        for length, price in saved_prices.items():
            self.prices[length] = price
        return list(selected.elements())
