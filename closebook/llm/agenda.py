"""Minimum-cost conversation repair, solved as a lightest derivation problem (Knuth, 1977).

An *item* ``(position, state)`` means that the rows before that position can be repaired so that
their roles take the automaton for ``(s?(ua)+)?`` to that state. A *transition* represents either a
single edit or a whole segment of rows whose own items are already finalized. A deduction is a
hyperedge from an item and a transition to a new item. It sums their costs and concatenates their
audit strings (edit scripts).

This function of ``(cost, audit)`` is superior, because an audit string sorts after its prefixes. It
is also monotone: two equal-cost audit strings for one item cover the same rows, so neither is a
prefix of the other, and appending preserves their order. An item therefore has its minimum weight,
including tie-breaks, the first time it is popped from the agenda (a priority queue).

A segment of rows is encoded as a *shape* string with one character per row: ``s``, ``u``, ``a`` or
``o`` for the system, user, assistant or any other role, in upper case if the row is truncated, or
``USELESS`` if it must be deleted. ``CLOSE`` marks the end of a conversation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from heapq import heappop, heappush
from typing import NamedTuple

START, PROMPTED, ASKED, ANSWERED, CLOSED = range(5)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
OTHER, USELESS, CLOSE = "o", "x", "$"

USER, ASSISTANT = "user", "assistant"

# Maps each state to (expected role, next state).
_EXPECTED_TRANSITIONS = {
    START: (USER, ASKED),
    PROMPTED: (USER, ASKED),
    ASKED: (ASSISTANT, ANSWERED),
    ANSWERED: (USER, ASKED),
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit other than keep, plus the penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insert must cost something, and nothing may cost less than 0"
            )


class Transition(NamedTuple):
    """A weighted edge between states. All except inserts consume a row or a segment of rows."""

    source: int
    target: int
    cost: int
    audit: str


class Derivation(NamedTuple):
    """An item's weight, with backpointers to the item and transition it was derived from."""

    cost: int
    audit: str
    item: tuple[int, int]
    antecedents: tuple = ()


class EditStep(NamedTuple):
    """One edit in a repair: its code, row position (None for inserts), assigned role and cost."""

    edit: str
    place: int | None
    role: str | None
    cost: int


@cache
def _get_transitions(code: str, costs: EditCosts) -> tuple[Transition, ...]:
    transitions = [
        Transition(state, target, costs.insert, INSERT)
        for state, (_, target) in _EXPECTED_TRANSITIONS.items()
    ]
    if code == CLOSE:
        return (
            *transitions,
            Transition(START, CLOSED, 0, ""),
            Transition(ANSWERED, CLOSED, 0, ""),
        )
    penalty = costs.truncated if code.isupper() else 0
    for state, (role, target) in _EXPECTED_TRANSITIONS.items():
        transitions.append(Transition(state, state, costs.delete, DELETE))
        if code.lower() == role[0]:
            transitions.append(Transition(state, target, penalty, KEEP))
        elif code != USELESS:
            transitions.append(
                Transition(state, target, costs.rerole + penalty, REROLE)
            )
    if code.lower() == "s":
        transitions.append(Transition(START, PROMPTED, penalty, KEEP))
    return tuple(transitions)


def build_transitions(shape: str, costs: EditCosts) -> list[Sequence[Transition]]:
    """Return the transitions allowed at each position of a shape."""
    return [_get_transitions(code, costs) for code in shape]


def iter_best_derivations(
    transitions: Sequence[Sequence[Transition]], entry: int
) -> Iterator[Derivation]:
    """Yield the best derivation of each item reachable from ``entry``, lowest weight first."""
    agenda = [Derivation(0, "", (0, entry))]
    finalized = set()
    while agenda:
        cost, audit, item, _ = best = heappop(agenda)
        if item in finalized:
            continue
        finalized.add(item)
        yield best
        position, state = item
        for transition in transitions[position] if position < len(transitions) else ():
            if transition.source == state:
                consequent = position + (transition.audit != INSERT), transition.target
                if consequent not in finalized:
                    weight = cost + transition.cost, audit + transition.audit
                    heappush(
                        agenda, Derivation(*weight, consequent, (item, transition))
                    )


def find_shortest_path(
    transitions: Sequence[Sequence[Transition]], entry: int, goal: int
) -> list[Transition]:
    """Return the minimum-weight path from ``entry`` to ``goal`` that consumes every position."""
    backpointers = {}
    item = (len(transitions), goal)
    path = []
    for derivation in iter_best_derivations(transitions, entry):
        backpointers[derivation.item] = derivation.antecedents
        if derivation.item == item:
            break
    while backpointers[item]:
        item, transition = backpointers[item]
        path.append(transition)
    return path[::-1]


def summarize_transitions(
    transitions: Sequence[Sequence[Transition]],
) -> list[Transition]:
    """Collapse a segment into one minimum-weight transition per pair of states it can connect.

    Inserts belong to the following row, so no audit string of a segment is a prefix of another.
    Only their sort order can affect a longer derivation, so each is replaced by its rank.
    """
    summary = []
    for entry in _EXPECTED_TRANSITIONS:
        complete = (
            d
            for d in iter_best_derivations(transitions, entry)
            if d.item[0] == len(transitions)
        )
        ranked = enumerate(sorted(complete, key=lambda d: d.audit))
        summary += [
            Transition(entry, d.item[1], d.cost, str(rank)) for rank, d in ranked
        ]
    return summary


def cheapest_steps(
    shape: str, costs: EditCosts, entry: int = START, goal: int = CLOSED
) -> list[EditStep]:
    """Return the edits of a shape's minimum-cost repair, breaking ties by smallest audit string."""
    steps, position = [], 0
    for transition in find_shortest_path(build_transitions(shape, costs), entry, goal):
        role = (
            _EXPECTED_TRANSITIONS[transition.source][0]
            if transition.audit in (REROLE, INSERT)
            else None
        )
        if transition.audit == INSERT:
            steps.append(EditStep(INSERT, None, role, transition.cost))
        elif transition.target != CLOSED:
            steps.append(EditStep(transition.audit, position, role, transition.cost))
            position += 1
    return steps
