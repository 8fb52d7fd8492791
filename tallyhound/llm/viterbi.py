"""Online Viterbi decoding of minimum-cost paths through a trellis (Šrámek, Brejová and Vinař 2007)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple


class Move(NamedTuple):
    """A transition to the state ``target``. Cost ties go to the path with the lexicographically smaller labels."""

    label: Any
    target: int
    cost: int


Stage = Mapping[int, Sequence[Move]]


class _BackpointerNode:
    """A reference-counted node in the backpointer tree, retained while a child or survivor path refers to it."""

    __slots__ = ("children", "move", "parent", "references")

    def __init__(self, parent: _BackpointerNode | None, move: Move | None) -> None:
        self.parent = parent
        self.move = move
        self.references = 1
        self.children = []
        if parent:
            parent.references += 1
            parent.children.append(self)

    def release(self) -> None:
        node = self
        node.references -= 1
        while not node.references and node.parent:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


class SurvivorPaths:
    """Tracks the best path to each state as ``(state, cost, leaf)`` in a tree of unresolved moves.

    ``paths`` is sorted by label sequence, so comparing two indices is equivalent to comparing the paths' entire
    unresolved suffixes, regardless of length. Paths that exceed the best cost by more than ``beam_threshold`` are pruned.
    """

    def __init__(self, start_state: int, beam_threshold: float = math.inf) -> None:
        self._root = _BackpointerNode(None, None)
        self._lead = beam_threshold
        self.paths = [(start_state, 0, self._root)]

    def advance(self, stage: Stage) -> list[Move]:
        """Extend the paths by one stage and return the moves that all survivors now share."""
        best_by_state = {}
        for path_index, (state, cost, _) in enumerate(self.paths):
            for move in stage[state]:
                candidate = (cost + move.cost, path_index, move)
                if (
                    move.target not in best_by_state
                    or candidate < best_by_state[move.target]
                ):
                    best_by_state[move.target] = candidate
        max_cost = min(best_by_state.values())[0] + self._lead
        survivors = sorted(
            (path_index, move, cost)
            for cost, path_index, move in best_by_state.values()
            if cost <= max_cost
        )
        leaves = [leaf for _, _, leaf in self.paths]
        self.paths = [
            (move.target, cost, _BackpointerNode(leaves[path_index], move))
            for path_index, move, cost in survivors
        ]
        for leaf in leaves:
            leaf.release()
        return self._shared_moves()

    def finish(self, terminal_costs: Mapping[int, int]) -> list[Move]:
        """Return the remaining moves of the best path that ends in one of the given terminal states."""
        candidates = [path for path in self.paths if path[0] in terminal_costs]
        best_path = min(candidates, key=lambda path: path[1] + terminal_costs[path[0]])
        for path in self.paths:
            if path is not best_path:
                path[2].release()
        self.paths = [best_path]
        return self._shared_moves()

    def _shared_moves(self) -> list[Move]:
        moves = []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children.pop()
            self._root.parent = None
            moves.append(self._root.move)
        return moves


def find_min_cost_path(
    stages: Iterable[Stage],
    start_state: int,
    terminal_costs: Mapping[int, int],
    beam_threshold: float = math.inf,
) -> Iterator[Move]:
    """Yield one move per stage, emitting and releasing each as soon as all survivor paths agree on it."""
    survivors = SurvivorPaths(start_state, beam_threshold)
    for stage in stages:
        yield from survivors.advance(stage)
    yield from survivors.finish(terminal_costs)
