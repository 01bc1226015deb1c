"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed over paths. See Mohri, *Weighted automata algorithms*, 2009.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple


class Arc(NamedTuple):
    output: Hashable
    target: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer states. The first ``n_starts`` are initial; a final weight of 0 means non-accepting."""

    alphabet: tuple[Hashable, ...]
    n_starts: int
    arcs: list[dict[Hashable, list[Arc]]]
    finals: list[float]

    @classmethod
    def from_rule(
        cls,
        alphabet: Iterable[Hashable],
        start_states: Iterable[Hashable],
        transition: Callable[[Hashable, Hashable], Iterable[Arc]],
        final: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer from all states reachable from ``start_states`` via ``transition(state, symbol)``."""
        alphabet, states = tuple(alphabet), list(start_states)
        n_starts = len(states)
        state_ids = {state: state_id for state_id, state in enumerate(states)}

        def assign_target_id(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return arc._replace(target=state_ids[arc.target])

        arcs = []
        while len(arcs) < len(states):
            arcs.append(
                {
                    symbol: [
                        assign_target_id(arc)
                        for arc in transition(states[len(arcs)], symbol)
                    ]
                    for symbol in alphabet
                }
            )
        return cls(alphabet, n_starts, arcs, [final(state) for state in states])

    def union(self, other: Transducer) -> Transducer:
        """Return a transducer containing the paths of both this transducer and ``other``."""
        transducers = (self, other)

        def transition(state: tuple[int, int], symbol: Hashable) -> Iterator[Arc]:
            index, inner_state = state
            return (
                arc._replace(target=(index, arc.target))
                for arc in transducers[index].arcs[inner_state][symbol]
            )

        start_states = [
            (index, start)
            for index, transducer in enumerate(transducers)
            for start in range(transducer.n_starts)
        ]
        return self.from_rule(
            self.alphabet,
            start_states,
            transition,
            lambda state: transducers[state[0]].finals[state[1]],
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: Hashable) -> Iterator[Arc]:
            for first in self.arcs[state[0]][symbol]:
                for second in other.arcs[state[1]][first.output]:
                    yield Arc(
                        second.output,
                        (first.target, second.target),
                        first.weight * second.weight,
                    )

        start_states = product(range(self.n_starts), range(other.n_starts))
        return self.from_rule(
            self.alphabet,
            start_states,
            transition,
            lambda state: self.finals[state[0]] * other.finals[state[1]],
        )

    def weight(self, symbols: Iterable[Hashable]) -> float:
        """Compute the total weight of the accepting paths for ``symbols`` using the forward algorithm."""
        forward_weights = dict.fromkeys(range(self.n_starts), 1.0)
        for symbol in symbols:
            next_weights = defaultdict(float)
            for state, state_weight in forward_weights.items():
                for _, target, weight in self.arcs[state][symbol]:
                    next_weights[target] += state_weight * weight
            forward_weights = next_weights
        return sum(
            state_weight * self.finals[state]
            for state, state_weight in forward_weights.items()
        )
