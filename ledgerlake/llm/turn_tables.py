"""Cheapest edits that give a conversation a legal order of roles, found by table lookup.

Roles are legal as one optional system turn, then pairs of a user and an assistant turn, or nothing at all.
A turn can be kept, given the role that is due, or deleted, and an empty turn can be inserted anywhere.

For every place between two turns there is a vector of costs: what the rest of the conversation costs from
each state of the order. Less its least value, such a vector is one of a few. So the vector before a block of
``BLOCK`` turns is looked up from the one after it and the block, and a conversation takes one lookup for each
block, last block first. The edits are then read off from the first block on. Each block is expanded once for
every vector after it, and the first letter among the cheapest edits wins, so ties have one outcome.
"""

from __future__ import annotations

from functools import cache
from itertools import product

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLOCK = 4

# States of the order: nothing yet, after the system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_LEGAL_ENDS = (_START, _ASSISTANT)
# The state that the next inserted or rerolled turn leads to.
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_KEEPS = {"s": {_START: _SYSTEM}, "u": dict.fromkeys((_START, _SYSTEM, _ASSISTANT), _USER), "a": {_USER: _ASSISTANT}, "o": {}}

# Symbols of turns: the role's initial (``o`` for others), upper case where the text is cut off; ``x`` for a turn
# that must go, and ``-`` for none, which fills up a conversation's first block.
SYMBOLS = "suaoSUAOx-"
Vector = tuple[int, ...]


def _options(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn as (letter, cost, next state), in the order of their letters."""
    found = [(DELETE, COSTS[DELETE], state)]
    if symbol != "x":
        extra = TRUNCATED_COST if symbol.isupper() else 0
        if state in _KEEPS[symbol.lower()]:
            found.append((KEEP, COSTS[KEEP] + extra, _KEEPS[symbol.lower()][state]))
        found.append((REROLE, COSTS[REROLE] + extra, _DUE[state]))
    return found


def _with_inserts(costs: list[int]) -> Vector:
    for _ in costs:
        costs = [min(c, COSTS[INSERT] + costs[due]) for c, due in zip(costs, _DUE)]
    return tuple(costs)


# Costs after the last turn. No legal end is further than two inserts away.
END: Vector = _with_inserts([0 if state in _LEGAL_ENDS else 99 for state in range(4)])


def _before(symbol: str, after: Vector) -> Vector:
    """Costs before a turn from those after it."""
    if symbol == "-":
        return after
    return _with_inserts([min(cost + after[to] for _, cost, to in _options(symbol, state)) for state in range(4)])


@cache
def block_table() -> dict[tuple[Vector, str], tuple[Vector, int]]:
    """(vector after, block) to (vector before, least cost taken off), for all vectors that can occur."""
    one: dict[tuple[Vector, str], tuple[Vector, int]] = {}
    vectors = [tuple(c - min(END) for c in END)]
    for vector in vectors:
        for symbol in SYMBOLS:
            costs = _before(symbol, vector)
            least = min(costs)
            one[vector, symbol] = tuple(c - least for c in costs), least
            if one[vector, symbol][0] not in vectors:
                vectors.append(one[vector, symbol][0])
    table = {}
    for vector in vectors:
        for block in product(SYMBOLS, repeat=BLOCK):
            at, total = vector, 0
            for symbol in reversed(block):
                at, least = one[at, symbol]
                total += least
            table[vector, "".join(block)] = at, total
    return table


@cache
def _expand(after: Vector, block: str, state: int) -> tuple[str, int]:
    """Edits of a block entered in ``state``, and the state it is left in."""
    vectors = [after]
    for symbol in reversed(block):
        vectors.append(_before(symbol, vectors[-1]))
    letters = ""
    for symbol, later, here in zip(block, vectors[-2::-1], vectors[::-1]):
        while symbol != "-":
            found = [(letter, to) for letter, cost, to in _options(symbol, state) if cost + later[to] == here[state]]
            if COSTS[INSERT] + here[_DUE[state]] == here[state]:
                found.append((INSERT, _DUE[state]))
            letter, state = min(found)
            letters += letter
            if letter != INSERT:
                break
    return letters, state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of several, the first in ASCII order."""
    table = block_table()
    symbols = "-" * (-len(symbols) % BLOCK) + symbols
    blocks = [symbols[i : i + BLOCK] for i in range(0, len(symbols), BLOCK)]
    vector, total, after = END, 0, []
    for block in reversed(blocks):
        after.append(vector)
        vector, least = table[vector, block]
        total += least
    state, letters = _START, []
    for block, end in zip(blocks, reversed(after)):
        found, state = _expand(end, block, state)
        letters.append(found)
    while state not in _LEGAL_ENDS:
        letters.append(INSERT)
        state = _DUE[state]
    return total + vector[_START], "".join(letters)
