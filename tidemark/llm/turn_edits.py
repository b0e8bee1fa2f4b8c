"""The cheapest edits that give a conversation its proper order of roles, by Hirschberg's divide and conquer.

A proper conversation is empty, or an optional system turn and then pairs of a user's
and an assistant's.  Four states say what stands before a turn: nothing, a system
turn, a user's or an assistant's.  The costs of reaching each state from the front
and of going on from each state to the back meet in the middle of the turns; the
state with the least sum splits the conversation into two that are solved alike, so
only two vectors of four costs are held at a time.

A turn is given by a code: the first letter of its role, or ``o`` for any role but
system, user and assistant; in capitals if its text is cut off; ``x`` if it has to go.
"""

from __future__ import annotations

from functools import lru_cache

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: What it costs to keep a turn, give it another role, delete it or insert an empty one, and to leave a text cut off.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5
NEVER = 1 << 40
#: What to insert at the end of a conversation, by the state there.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: Runs of up to this many turns recur so often that their edits are remembered.
SHORT = 12

#: By state, the cost of being there and a rank that orders the edits that lead there as ASCII strings.  No such string
#: begins another one, as all end with the same turn; so what follows never changes their order.
Reached = list[tuple[int, int]]


def next_state(state: int) -> int:
    """The state after a turn of the role that is due."""
    return ASSISTANT if state == USER else USER


def _steps(code: str) -> list[list[tuple[int, str]]]:
    """The least cost, and its edits, by which one turn leads from each state to each."""
    keeps = {"s": [START], "u": [START, SYSTEM, ASSISTANT], "a": [USER]}.get(code.lower(), [])
    best = [[(NEVER, "")] * 4 for _ in STATES]
    for start in STATES:
        state = start
        for inserted in ("", "I", "II"):
            ends = {"D": state} | ({} if code == "x" else {"R": next_state(state)})
            if state in keeps:
                ends["K"] = SYSTEM if code in "sS" else next_state(state)
            for edit, end in ends.items():
                cost = COSTS["I"] * len(inserted) + COSTS[edit] + CUT_OFF * (code.isupper() and edit != "D")
                best[start][end] = min(best[start][end], (cost, inserted + edit))
            state = next_state(state)
    return best


_STEPS = {code: _steps(code) for code in "suaoSUAOx"}


def extended(reached: Reached, steps: list[list[tuple]]) -> tuple[Reached, list[int]]:
    """``reached`` one step on, and the state that each new one comes from."""
    found = []
    for end in STATES:
        (cost, *edits), start = min(((reached[start][0] + steps[start][end][0], reached[start][1], steps[start][end][1]), start) for start in STATES)
        found.append((cost, edits, start))
    order = sorted(edits for _, edits, _ in found)
    return [(min(cost, NEVER), order.index(edits)) for cost, edits, _ in found], [start for _, _, start in found]


@lru_cache(None)
def _forward(reached: tuple[tuple[int, int], ...], code: str) -> tuple[int, tuple[tuple[int, int], ...]]:
    """One turn further: the least cost, and every state's beyond it.  These differ so little that few cases ever occur."""
    found, _ = extended(reached, _STEPS[code])
    least = min(cost for cost, _ in found)
    return least, tuple((cost - least if cost < NEVER else NEVER, rank) for cost, rank in found)


def reach(codes: str, state: int) -> Reached:
    """The cost of each state after ``codes``, coming from ``state``."""
    total, reached = 0, tuple((0 if k == state else NEVER, 0) for k in STATES)
    for code in codes:
        least, reached = _forward(reached, code)
        total += least
    return [(min(total + cost, NEVER), rank) for cost, rank in reached]


def closing_state(reached: Reached) -> int:
    """The state in which a conversation ends best."""
    return min(STATES, key=lambda k: (reached[k][0] + COSTS["I"] * len(CLOSING[k]), reached[k][1]))


@lru_cache(None)
def _backward(left: tuple[int, ...], code: str) -> tuple[int, tuple[int, ...]]:
    """One turn further towards the front: the least cost, and every state's beyond it."""
    found = [min(min(_STEPS[code][start][end][0] + left[end] for end in STATES), NEVER) for start in STATES]
    return min(found), tuple(cost - min(found) if cost < NEVER else NEVER for cost in found)


def _remaining(codes: str, state: int) -> tuple[int, ...]:
    """The cost from each state through ``codes`` to ``state``, beyond the least of them."""
    left = tuple(0 if k == state else NEVER for k in STATES)
    for code in reversed(codes):
        _, left = _backward(left, code)
    return left


def _split(codes: str, start: int, end: int) -> tuple[str, ...]:
    if len(codes) < 2:
        return tuple(_STEPS[code][start][end][1] for code in codes)
    half = len(codes) // 2
    reached, left = reach(codes[:half], start), _remaining(codes[half:], end)
    middle = min(STATES, key=lambda k: (reached[k][0] + left[k], reached[k][1]))
    return edits(codes[:half], start, middle) + edits(codes[half:], middle, end)


@lru_cache(1 << 16)
def _remembered(codes: str, start: int, end: int) -> tuple[str, ...]:
    return _split(codes, start, end)


def edits(codes: str, start: int, end: int) -> tuple[str, ...]:
    """For each turn its edit, after an ``I`` for every turn to insert before it, on the way from ``start`` to ``end``.

    Of the cheapest ways, the one whose letters come first in ASCII order.
    """
    return (_remembered if len(codes) <= SHORT else _split)(codes, start, end)
