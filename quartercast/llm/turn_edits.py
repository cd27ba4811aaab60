"""Minimum-cost edits that make a block of turns match the role grammar `(s?(ua)+)?`, using min-plus algebra.

Each turn is encoded as a *symbol* that combines its role and fault type. A symbol's *transition matrix* holds the
minimum cost of moving between each pair of grammar states while consuming that turn. Symbols are run-length encoded,
and each run is processed in a logarithmic number of steps using cached power-of-two powers of its matrix.

Edits are deterministic: from a given state, each edit leads to exactly one state. Once the minimum remaining cost is
known, greedily taking the alphabetically first optimal edit therefore yields the lexicographically smallest
minimum-cost edit script (the audit).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from math import inf

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
SYSTEM, USER, ASSISTANT, OTHER = ROLES = range(4)
SOUND, TRUNCATED, UNUSABLE = range(3)

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1
FINAL_STATE_COSTS = (
    0,
    2 * INSERT_COST,
    INSERT_COST,
    0,
)  # insertion cost to complete a conversation from each state

CostVector = Sequence[float]  # indexed by state
TransitionMatrix = Sequence[CostVector]  # indexed by [source state][target state]


def _next_state(state: int) -> int:
    """Return the state reached after a turn with the expected role."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _choices(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Yield (edits, cost, next state) for each way to consume a turn, including any preceding insertions."""
    fault, role = divmod(symbol, len(ROLES))
    truncation_penalty = TRUNCATED_COST * (fault == TRUNCATED)
    for num_insertions in range(
        3
    ):  # a third insertion would only return to the state reached by the first
        prefix = "I" * num_insertions
        prefix_cost = INSERT_COST * num_insertions
        yield f"{prefix}D", prefix_cost + DELETE_COST, state
        if fault != UNUSABLE:
            yield f"{prefix}R", prefix_cost + REROLE_COST + truncation_penalty, _next_state(
                state
            )
            if role == (ASSISTANT if state == AFTER_USER else USER):
                yield f"{prefix}K", prefix_cost + truncation_penalty, _next_state(state)
            elif (role, state) == (SYSTEM, START):
                yield f"{prefix}K", prefix_cost + truncation_penalty, AFTER_SYSTEM
        state = _next_state(state)


def min_plus_matvec(
    transition: TransitionMatrix, costs_after: CostVector
) -> CostVector:
    """Return the min-plus product of a matrix and a vector."""
    return [
        min(
            step_cost + remaining_cost
            for step_cost, remaining_cost in zip(row, costs_after)
        )
        for row in transition
    ]


def _min_plus_matmul(
    left: TransitionMatrix, right: TransitionMatrix
) -> TransitionMatrix:
    columns = list(zip(*right))
    return [min_plus_matvec(columns, row) for row in left]


def _power_of_two_runs(symbols: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Split symbols into runs of length `2 ** level`, yielding (symbol, level) per set bit of each full run's length."""
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        yield from (
            (symbol, level)
            for level in range(length.bit_length())
            if length >> level & 1
        )


class TurnEditor:
    """Computes minimum-cost turn edits, caching transition matrix powers for reuse within a task."""

    def __init__(self) -> None:
        self._powers: dict[tuple[int, int], TransitionMatrix] = {}
        symbols = range((UNUSABLE + 1) * len(ROLES))
        self._choices = {
            (symbol, state): sorted(_choices(symbol, state))
            for symbol in symbols
            for state in STATES
        }

    def _power(self, symbol: int, level: int) -> TransitionMatrix:
        if (symbol, level) not in self._powers:
            if level:
                half_power = self._power(symbol, level - 1)
                self._powers[symbol, level] = _min_plus_matmul(half_power, half_power)
            else:
                self._powers[symbol, level] = [
                    self._single_step(symbol, state) for state in STATES
                ]
        return self._powers[symbol, level]

    def _single_step(self, symbol: int, state: int) -> CostVector:
        choices = self._choices[symbol, state]
        return [
            min(
                (cost for _, cost, end_state in choices if end_state == target),
                default=inf,
            )
            for target in STATES
        ]

    def transition(self, symbols: Sequence[int]) -> TransitionMatrix:
        """Return the transition matrix for an entire block."""
        result = [
            [0 if source == target else inf for target in STATES] for source in STATES
        ]
        for run in _power_of_two_runs(symbols):
            result = _min_plus_matmul(result, self._power(*run))
        return result

    def _unroll(
        self,
        symbol: int,
        level: int,
        state: int,
        costs_after: CostVector,
        edit_script: list[str],
    ) -> int:
        """Append a run's edits to `edit_script` by recursing on each half, and return the end state."""
        if level:
            midpoint_costs = min_plus_matvec(
                self._power(symbol, level - 1), costs_after
            )
            state = self._unroll(symbol, level - 1, state, midpoint_costs, edit_script)
            return self._unroll(symbol, level - 1, state, costs_after, edit_script)
        edits, _, state = min(
            self._choices[symbol, state],
            key=lambda choice: choice[1] + costs_after[choice[2]],
        )
        edit_script.append(edits)
        return state

    def audit(
        self,
        symbols: Sequence[int],
        state: int = START,
        costs_after: CostVector | None = None,
    ) -> tuple[str, int]:
        """Return a block's edit script (one letter per edit) and its end state.

        `costs_after` holds the minimum costs of the rest of the conversation. If omitted, this is the final block.
        """
        remaining_costs = costs_after or FINAL_STATE_COSTS
        stack = []
        edit_script = []
        for run in reversed(list(_power_of_two_runs(symbols))):
            stack.append((run, remaining_costs))
            remaining_costs = min_plus_matvec(self._power(*run), remaining_costs)
        for run, remaining_costs in reversed(stack):
            state = self._unroll(*run, state, remaining_costs, edit_script)
        if costs_after is None:
            edit_script.append("I" * (FINAL_STATE_COSTS[state] // INSERT_COST))
        return "".join(edit_script), state


def iter_edits(
    edit_script: str, symbols: Sequence[int], state: int
) -> Iterator[tuple[str, int | None, bool]]:
    """Yield each edit's code, its turn index in the block, and whether an assistant turn is expected."""
    turn_indices = iter(range(len(symbols)))
    for edit in edit_script:
        turn_index = None if edit == "I" else next(turn_indices)
        yield edit, turn_index, state == AFTER_USER
        if edit != "D":
            state = (
                AFTER_SYSTEM
                if edit == "K" and symbols[turn_index] % len(ROLES) == SYSTEM
                else _next_state(state)
            )
