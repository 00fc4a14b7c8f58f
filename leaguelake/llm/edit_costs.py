"""The cheapest edits that turn a conversation into an optional system turn and pairs of a user and
an assistant turn, or into nothing.

A conversation is a string with one symbol for each turn: the role's initial and a letter for its
fault. What the edits have produced so far is in one of four states; a symbol is a 4 x 4 matrix of
the least cost from state to state, inserted turns included. Costs add along a path and the least
path counts (min-plus algebra), so a run of equal turns is a power of its matrix, reached through
cached squares. Costs are computed from the end, then choices are unrolled from the start.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

#: Symbols of turns. Upper case marks turns that may stay only at a cost (cut off).
WHOLE, CUT_OFF, UNWANTED = "suax", "SUAX", "-"
KEEP, CHANGE_ROLE, DELETE, INSERT, LEAVE_CUT_OFF = 0, 3, 4, 3, 3
NEVER = 1 << 60
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an inserted or re-roled turn leads to.
NEXT = (USER, USER, ASSISTANT, USER)
#: The state that a kept turn leads to, by its initial.
KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "x": (None,) * 4}
#: Least cost to complete each state after the last turn.
END = (0, 2 * INSERT, INSERT, 0)
#: Turns whose choices are unrolled at once.
SLICE = 4_096


def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of every way to handle one turn, in the order of their letters."""
    found = [("D", DELETE, state)]
    if symbol != UNWANTED:
        extra = LEAVE_CUT_OFF if symbol in CUT_OFF else 0
        kept = KEPT[symbol.lower()][state]
        found += [("K", KEEP + extra, kept)] if kept is not None else []
        found.append(("R", CHANGE_ROLE + extra, NEXT[state]))
    return found


@lru_cache(maxsize=None)
def power(symbol: str, doublings: int) -> tuple[tuple[int, ...], ...]:
    """Least costs between states over 2 ** doublings turns of this symbol."""
    if doublings:
        half = power(symbol, doublings - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in range(4)) for j in range(4)) for i in range(4))
    matrix = [[NEVER] * 4 for _ in range(4)]
    for state, row in enumerate(matrix):
        at, spent = state, 0
        for _ in range(4):  # more insertions would only come back to a state
            for _, cost, after in choices(symbol, at):
                row[after] = min(row[after], spent + cost)
            at, spent = NEXT[at], spent + INSERT
    return tuple(map(tuple, matrix))


def before_run(symbol: str, length: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state to the end, before a run of equal turns, given those after it."""
    doublings = 0
    while length:
        if length & 1:
            costs = tuple(min(map(int.__add__, row, costs)) for row in power(symbol, doublings))
        length, doublings = length >> 1, doublings + 1
    return costs


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """(cost, edits): the least total cost and the edits that reach it, one letter each in order:
    K(eep), R(e-role), D(elete) for each turn and I(nsert) between them. Of several, the first in
    ASCII order. Costs are stored for every SLICE turns only, so long conversations stay small."""
    costs, stored = END, []
    for at in reversed(range(0, len(symbols), SLICE)):
        stored.append(costs)
        for symbol, run in reversed([(s, len(list(g))) for s, g in groupby(symbols[at : at + SLICE])]):
            costs = before_run(symbol, run, costs)
    total, state, edits = costs[START], START, []
    for at in range(0, len(symbols), SLICE):
        part = symbols[at : at + SLICE]
        after = [stored.pop()]
        for symbol in reversed(part):
            after.append(before_run(symbol, 1, after[-1]))
        for symbol in part:
            now, then = after.pop(), after[-1]
            while True:
                options = choices(symbol, state)
                options.insert(1, ("I", INSERT, NEXT[state]))
                edit, _, state = next(o for o in options if o[1] + (now if o[0] == "I" else then)[o[2]] == now[state])
                edits.append(edit)
                if edit != "I":
                    break
    while END[state]:
        state = NEXT[state]
        edits.append("I")
    return total, "".join(edits)
