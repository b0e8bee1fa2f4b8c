"""Edits of conversations against trying all of them, and whole repairs against a plain loop."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tidemark.llm import turn_edits
from tidemark.llm.conversation_repair import conversation_reports, repaired_turns

RNG = random.Random(3)
NAMES = {2: "user", 3: "assistant"}


def _next(state):
    return 3 if state == 2 else 2


def _every_way(codes):
    """The least cost and its first edits in ASCII order, by trying all edits that do not cost more."""
    best = (1000, "")

    def go_on(place, state, cost, edits):
        nonlocal best
        if (cost, "") > best:
            return
        if place == len(codes) and state in (0, 3):
            best = min(best, (cost, edits))
        if place < len(codes):
            code = codes[place]
            left = 5 if code.isupper() else 0
            if (code.lower(), state) in {("s", 0), ("u", 0), ("u", 1), ("u", 3), ("a", 2)}:
                go_on(place + 1, 1 if code in "sS" else _next(state), cost + left, edits + "K")
            if code != "x":
                go_on(place + 1, _next(state), cost + 1 + left, edits + "R")
            go_on(place + 1, state, cost + 2, edits + "D")
        go_on(place, _next(state), cost + 5, edits + "I")

    go_on(0, 0, 0, "")
    return best


def _solved(codes):
    reached = turn_edits.reach(codes, turn_edits.START)
    end = turn_edits.closing_state(reached)
    closing = turn_edits.CLOSING[end]
    return reached[end][0] + 5 * len(closing), "".join(turn_edits.edits(codes, turn_edits.START, end)) + closing


def test_edits_are_the_cheapest_and_first():
    for _ in range(1500):
        codes = "".join(RNG.choice("ssuuaauaoSUAOx") for _ in range(RNG.randrange(8)))
        assert _solved(codes) == _every_way(codes), codes


# Chat turns invented for the test, with every kind of fault, odd roles, turn numbers twice or missing, and one long chat.
TEXTS = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "A b. c", "é.", "One.\nTwo"]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]


def _chat(conv_id, size):
    for turn in range(size):
        if RNG.random() < 0.9:
            text = RNG.choice(TEXTS) if RNG.random() < 0.5 else f"Turn {RNG.randrange(10 ** 6)}."
            number = None if RNG.random() < 0.03 else turn - (RNG.random() < 0.05)
            yield conv_id, number, RNG.choice(ROLES) if RNG.random() < 0.4 else ROLES[turn % 2], text, "x"


TURNS = [row for k in range(60) for row in _chat(k, k % 9)] + list(_chat(1000, 900)) + list(_chat(1001, 300)) + [(None, 1, "user", "Hi.", "x")]


def _expected(rows):
    rows = sorted(((turn, role or (" " if role is None else ""), " " if text is None else text) for _, turn, role, text, _ in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
    seen, faults, codes = set(), Counter(), ""
    for _, role, text in rows:
        signs = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not signs else "duplicate" if (role, text) in seen else "truncated" if signs[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
    cost, audit = _solved(codes)
    state, lines, old = 0, [], iter(rows)
    for edit in audit:
        row = None if edit == "I" else next(old)
        if edit == "K" and row[1][:1] == "s":
            state = 1
        elif edit != "D":
            state = _next(state)
        if edit != "D":
            lines.append(f"{row[1] if edit == 'K' else NAMES[state]}:{row[2] if row else ''}")
    turns = [r[0] for r in rows if r[0] is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults["blank"], faults["duplicate"], faults["truncated"],
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("parts", [1, 8])
def test_repairs_match_a_plain_loop(spark, parts):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, part string").repartition(3)
        repaired = repaired_turns(turns)
        found = {r[0]: tuple(r)[1:] for r in conversation_reports(repaired).collect()}
        long_parts = {r.part for r in repaired.where("conv_id = 1000").select("part").distinct().collect()}
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert found == {k: _expected([r for r in TURNS if r[0] == k]) for k in {r[0] for r in TURNS} - {None}}
    assert (len(long_parts) > 1) == (parts > 1)


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_reports(repaired_turns(turns)).count() == 0
