"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

The grammar has four states. Dynamic programming tracks the best path to each, with two bytes of backpointers per turn.
Ties go to the path whose audit string (one letter per edit) sorts first. Audit strings over the same turns are never
prefixes of each other, so it is enough to keep the paths in that order without storing the strings.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ROLE_BY_STATE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3

# Any state can continue like any other after one insertion and one deletion, so paths with a larger cost gap are pruned.
_MAX_LAG = EDIT_COSTS[INSERT] + EDIT_COSTS[DELETE]


class Transition(NamedTuple):
    """A sequence of edits that leads to ``state``, and its cost."""

    audit: str
    state: int
    cost: int


MoveTable = tuple[tuple[Transition, ...], ...]
"""Per state, up to four transitions that consume one turn or one run of turns, sorted by audit string."""

Frontier = tuple[tuple[int, int], ...]
"""The unpruned states, each with its cost relative to the minimum, sorted by audit string."""

END_STATE = AFTER_ASSISTANT
FINAL_MOVES: MoveTable = tuple(
    (Transition(INSERT * num_missing, END_STATE, EDIT_COSTS[INSERT] * num_missing),)
    for num_missing in (0, 2, 1, 0)
)


def following(state: int) -> int:
    """Return the state after the next expected user or assistant turn."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def edit_cost(edit: str, fault: str) -> int:
    """Return the cost of applying ``edit`` to a turn with the given fault."""
    return EDIT_COSTS[edit] + TRUNCATION_COST * (
        fault == TRUNCATED and edit in (KEEP, REROLE)
    )


@lru_cache(maxsize=256)
def moves_past(initial: str, fault: str) -> MoveTable:
    """Build the transition table for a turn whose role starts with ``initial``.

    Double insertions and insertions before a deletion are omitted because they are never optimal.
    """

    def iter_moves(state: int) -> Iterator[tuple[str, int]]:
        yield DELETE, state
        if fault in (BLANK, DUPLICATE):
            return
        if state == OPENING and initial == "s":
            yield KEEP, AFTER_SYSTEM
        for prefix in ("", INSERT):
            state = following(state)
            yield prefix + (
                KEEP if initial == ROLE_BY_STATE[state][0] else REROLE
            ), state

    def build_transition(audit: str, state: int) -> Transition:
        return Transition(audit, state, sum(edit_cost(edit, fault) for edit in audit))

    return tuple(
        tuple(build_transition(*move) for move in sorted(iter_moves(state)))
        for state in STATES
    )


class EditSearch:
    """Dynamic programming search from one start state. Uses constant memory apart from ``backpointers``."""

    def __init__(self, start: int = OPENING):
        self.backpointers = array("H")
        self._frontier: Frontier = ((start, 0),)
        self._least = 0

    def read(self, moves: MoveTable) -> None:
        self._frontier, cost_increase, backpointers = _advance(self._frontier, moves)
        self._least += cost_increase
        self.backpointers.append(backpointers)

    def outcomes(self) -> list[tuple[int, int]]:
        """Return the possible end states and their costs for the input so far, sorted by audit string."""
        return [
            (state, self._least + relative_cost)
            for state, relative_cost in self._frontier
        ]


def backtrack(
    backpointers: Sequence[int], end_state: int
) -> tuple[bytearray, bytearray]:
    """Reconstruct the best path to ``end_state``, returning the source state and move index of each step."""
    states = bytearray(len(backpointers))
    move_indices = bytearray(len(backpointers))
    for step in reversed(range(len(backpointers))):
        end_state, move_indices[step] = divmod(
            backpointers[step] >> 4 * end_state & 15, 4
        )
        states[step] = end_state
    return states, move_indices


@lru_cache(maxsize=8192)
def _advance(frontier: Frontier, moves: MoveTable) -> tuple[Frontier, int, int]:
    """Return the next frontier, the increase in minimum cost, and the packed backpointers (four bits per state).

    Costs are relative and bounded, so there are few distinct frontiers and nearly every call is a cache hit.
    """
    paths = (
        (move.state, relative_cost + move.cost, 4 * state + move_index)
        for state, relative_cost in frontier
        for move_index, move in enumerate(moves[state])
    )
    best_by_state: dict[int, tuple[int, int]] = {}
    for state, cost, backpointer in paths:
        if state not in best_by_state or cost < best_by_state[state][0]:
            # Paths arrive sorted by audit string, so reinsert a replaced entry at the end to preserve that order.
            best_by_state.pop(state, None)
            best_by_state[state] = cost, backpointer
    min_cost = min(cost for cost, _ in best_by_state.values())
    next_frontier = tuple(
        (state, cost - min_cost)
        for state, (cost, _) in best_by_state.items()
        if cost - min_cost <= _MAX_LAG
    )
    return (
        next_frontier,
        min_cost,
        sum(
            backpointer << 4 * state
            for state, (_, backpointer) in best_by_state.items()
        ),
    )
