"""Online Viterbi decoding of the minimum-cost path through a small finite-state automaton.

Each state keeps one survivor, the best path ending in that state. Survivor paths form a tree of
reference-counted backpointers, and unreferenced nodes are released. When a step has only one live
node, that node is a common ancestor of all survivors, so the step is finalized and evicted from memory.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """An outgoing transition. Labels must be unique and orderable within each source state."""

    label: Any
    target: int
    cost: int


@dataclass(eq=False)
class Node:
    parent: "Node | None"
    label: Any
    references: int = 1


class Survivor(NamedTuple):
    state: int
    cost: int
    node: Node


class Trellis:
    """Find the minimum-cost path from `initial_state`, breaking ties by lexicographic label order.

    `survivors` is kept sorted by undecided label sequence, so comparing two list indices compares
    the full suffixes without a traceback, regardless of how long ago they diverged.

    `margin` must bound the future cost advantage of any state over another, for any input. Survivors that
    trail by more cannot be optimal and are pruned, as they could otherwise prevent paths from ever merging.
    """

    def __init__(self, initial_state: int, margin: int):
        self.margin = margin
        self.survivors = [Survivor(initial_state, 0, Node(None, None))]
        self.undecided: deque[tuple[Any, list[Node]]] = deque()

    def advance(
        self, transitions: Mapping[int, Sequence[Transition]], step: Any = None
    ) -> list[tuple[Any, Any]]:
        """Advance one `step` using each state's transitions and return the newly finalized (step, label) pairs.

        If all transitions lead to the same state, every pending step is finalized.
        """
        best = {}
        for rank, survivor in enumerate(self.survivors):
            for transition in transitions.get(survivor.state, ()):
                candidate = (survivor.cost + transition.cost, rank, transition)
                if transition.target not in best or candidate < best[transition.target]:
                    best[transition.target] = candidate

        max_cost = min(best.values())[0] + self.margin
        previous_survivors = self.survivors
        self.survivors = []
        for rank, transition, cost in sorted(
            (rank, transition, cost)
            for cost, rank, transition in best.values()
            if cost <= max_cost
        ):
            parent = previous_survivors[rank].node
            parent.references += 1
            self.survivors.append(
                Survivor(transition.target, cost, Node(parent, transition.label))
            )
        self.undecided.append((step, [survivor.node for survivor in self.survivors]))
        for survivor in previous_survivors:
            _release(survivor.node)
        return list(self._coalesced())

    def suffix(self, survivor: Survivor) -> list:
        """Return the labels of a survivor's undecided steps, oldest first."""
        labels, node = [], survivor.node
        for _ in self.undecided:
            labels.append(node.label)
            node = node.parent
        return labels[::-1]

    def _coalesced(self) -> Iterator[tuple[Any, Any]]:
        while self.undecided:
            step, nodes = self.undecided[0]
            ancestor, *other_live_nodes = (node for node in nodes if node.references)
            if other_live_nodes:
                return
            self.undecided.popleft()
            ancestor.parent = None
            yield step, ancestor.label


def _release(node: Node | None) -> None:
    while node is not None:
        node.references -= 1
        if node.references:
            return
        parent, node.parent = node.parent, None
        node = parent
