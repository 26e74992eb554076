"""Numerical routines that run on executors, one small group at a time."""

import sys
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pool_adjacent_violators(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the start index of each ordered point's isotonic regression pool.

    Adjacent pools are merged until their positive rates are strictly increasing. Rates are
    compared by integer cross-multiplication.
    """
    pools: list[tuple[int, int, int]] = []
    for start, (size, num_positive) in enumerate(
        zip(counts.tolist(), positives.tolist())
    ):
        while pools and pools[-1][2] * size >= num_positive * pools[-1][1]:
            start, prev_size, prev_num_positive = pools.pop()
            size = size + prev_size
            num_positive = num_positive + prev_num_positive
        pools.append((start, size, num_positive))
    pool_starts = np.array([pool[0] for pool in pools], dtype=np.int64)
    return np.repeat(pool_starts, np.diff(pool_starts, append=len(counts)))


def limiting_distribution(
    transitions: Iterable[tuple[int, int, float]],
) -> dict[int, float]:
    """Compute a Markov chain's long-run average distribution from a uniform initial distribution.

    Transitions are ``(source, target, weight)`` tuples with non-negative weights.

    Uses GTH state reduction (Grassmann, Taksar and Heyman, 1985): states are eliminated, least
    connected first, and their transitions rerouted until one state per closed class remains. The
    method is exact for both periodic and slowly absorbing chains, preserves sparsity and avoids
    subtraction. Decimal's exponent range keeps products of small probabilities from underflowing.
    """
    outgoing: dict[int, Counter] = {}
    for origin, target, weight in transitions:
        outgoing.setdefault(target, Counter())
        outgoing.setdefault(origin, Counter())[target] += Decimal(weight)
    predecessors: dict[int, set[int]] = {state: set() for state in outgoing}
    for state, weights in outgoing.items():
        total = weights.total()
        outgoing[state] = Counter(
            {dst: w / total for dst, w in weights.items() if w and dst != state}
        )
        for target in outgoing[state]:
            predecessors[target].add(state)

    mass = dict.fromkeys(outgoing, Decimal(1) / max(len(outgoing), 1))
    inflows = {}
    for state in sorted(
        outgoing,
        key=lambda state: (len(outgoing[state]) * len(predecessors[state]), state),
    ):
        if not (exit_prob := outgoing[state].total()):
            continue
        out_edges = outgoing.pop(state)
        inflows[state] = {
            source: outgoing[source].pop(state) / exit_prob
            for source in predecessors[state]
        }
        for target, prob in out_edges.items():
            mass[target] += mass[state] * prob / exit_prob
            predecessors[target].remove(state)
            for source, visits in inflows[state].items():
                if source != target:
                    outgoing[source][target] += visits * prob
                    predecessors[target].add(source)

    # Back-substitute from the remaining states to get each recurrent state's visit rate and class.
    visit_rates = dict.fromkeys(outgoing, Decimal(1))
    class_roots = {state: state for state in outgoing}
    for state, inflow in reversed(inflows.items()):
        if recurrent := [source for source in inflow if source in class_roots]:
            visit_rates[state] = sum(
                visit_rates[source] * inflow[source] for source in recurrent
            )
            class_roots[state] = class_roots[recurrent[0]]
    class_totals = Counter()
    for state, root in class_roots.items():
        class_totals[root] += visit_rates[state]
    distribution = {
        state: float(mass[root] * visit_rates[state] / class_totals[root])
        for state, root in class_roots.items()
    }
    return dict.fromkeys(mass, 0.0) | distribution
