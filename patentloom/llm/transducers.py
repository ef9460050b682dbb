"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

Symbol = str
# (output symbol, next state, weight)
Arc = tuple[Symbol, Hashable, float]


class Transducer(NamedTuple):
    """Per-state arcs, keyed by input symbol, and final weights. The start state is 0."""

    arcs: list[dict[Symbol, list[Arc]]]
    finals: list[float]

    @classmethod
    def explore(
        cls,
        alphabet: Sequence[Symbol],
        start: Hashable,
        transition: Callable[[Hashable, Symbol], Iterable[Arc]],
        final_weight: Callable[[Hashable], float],
    ) -> Transducer:
        """Build a transducer by enumerating the states ``transition`` can reach from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for output, next_state, weight in transition(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    arcs[-1][symbol].append((output, state_ids[next_state], weight))
        return cls(arcs, [float(final_weight(state)) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Iterable[Arc]:
            for intermediate, self_state, self_weight in self.arcs[states[0]][symbol]:
                for output, other_state, other_weight in other.arcs[states[1]][
                    intermediate
                ]:
                    yield output, (self_state, other_state), self_weight * other_weight

        def final_weight(states: tuple[int, int]) -> float:
            return self.finals[states[0]] * other.finals[states[1]]

        return Transducer.explore(list(self.arcs[0]), (0, 0), transition, final_weight)

    def weigh(self, lattice: Iterable[Sequence[tuple[Symbol, float]]]) -> float:
        """Return the total weight of all accepting paths, given each word's weighted readings."""
        state_weights = {0: 1.0}
        for readings in lattice:
            next_weights = defaultdict(float)
            for state, weight in state_weights.items():
                for symbol, reading_weight in readings:
                    for _, next_state, arc_weight in self.arcs[state][symbol]:
                        next_weights[next_state] += weight * reading_weight * arc_weight
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
