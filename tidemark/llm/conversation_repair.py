"""Repair of damaged conversations: finds faulty turns and edits the rest into a proper order of roles.

All turns are sorted by conversation and turn into parts that tasks can hold, so a
long conversation lies in several parts.  Such a conversation is measured part by
part: what it costs to cross the part from each state to each.  The best way through
these few figures fixes the states at the borders of its parts, and all parts are
then repaired side by side.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm import turn_edits
from tidemark.session import materialized

#: Rows that a task hands back at once.
BATCH = 2000
#: A part's number within ``at``, the place of a turn among all turns.
PART = "shiftright(at, 33)"
FAULTS = ("blank", "duplicate", "truncated")
#: First letters of two roles that may follow each other.
PROPER = ("su", "ua", "au")
ROLES = {turn_edits.USER: "user", turn_edits.ASSISTANT: "assistant"}


def _ordered(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, at, part)``, written in order of conversation, turn, role and text."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 32))
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").withColumn("at", F.monotonically_increasing_id())
    return materialized(rows.withColumn("part", F.expr(PART)), "ordered_turns")


def _judged(ordered: DataFrame) -> DataFrame:
    """``(conv_id, turn, at, part, fault, code)`` of every turn, without its text.

    A blank turn, one whose role and text came before in its conversation, or one
    whose text is cut off has that ``fault``; ``code`` is the turn's for its edits.
    """
    rows = ordered.select("conv_id", "turn", "at", "part", "role", F.sha2("text", 256).alias("same"),
                          (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                          (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut_off"))
    first = rows.where("not blank").groupBy("conv_id", "role", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.expr("case when blank then 'blank' when first is null then 'duplicate' when cut_off then 'truncated' end")
    letter = F.expr("if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), 'o')")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    return materialized(rows.join(first, "at", "left").withColumn("fault", fault)
                        .select("conv_id", "turn", "at", "part", "fault", code.alias("code")), "judged_turns")


def _codes(rows: pa.Table) -> str:
    return "".join(rows.sort_by("at")["code"].to_pylist())


def _measured(key: tuple, rows: pa.Table) -> pa.Table:
    """What it costs to cross a part of a conversation, from each state to each, and the order of the edits."""
    reached = [turn_edits.reach(_codes(rows), state) for state in turn_edits.STATES]
    return pa.table({"conv_id": [key[0]], "part": [key[1]], "steps": [[list(pair) for row in reached for pair in row]]})


def _borders(key: tuple, parts: pa.Table) -> pa.Table:
    """The states in which the best way through a conversation enters and leaves each of its parts."""
    parts = parts.sort_by("part")
    reached, origins = [(0, 0)] + [(turn_edits.NEVER, 0)] * 3, []
    for steps in parts["steps"].to_pylist():
        reached, origin = turn_edits.extended(reached, [[tuple(pair) for pair in steps[k:k + 4]] for k in range(0, 16, 4)])
        origins.append(origin)
    states = [turn_edits.closing_state(reached)]
    for origin in reversed(origins):
        states.append(origin[states[-1]])
    states.reverse()
    last = [False] * (len(parts) - 1) + [True]
    return pa.table({"conv_id": parts["conv_id"], "part": parts["part"], "enter": states[:-1], "leave": states[1:], "last": last})


def _edited(rows: list[dict], border: tuple[int, int, bool] | None) -> Iterator[dict]:
    """The turns of one conversation in one part with their edits, and the inserted turns among them."""
    codes = "".join(row["code"] for row in rows)
    state, leave, last = border or (turn_edits.START, turn_edits.closing_state(turn_edits.reach(codes, turn_edits.START)), True)
    same = {"conv_id": rows[0]["conv_id"], "part": rows[0]["part"], "whole": border is None}
    letters = [*turn_edits.edits(codes, state, leave), turn_edits.CLOSING[leave] if last else ""]
    for row, own in zip([*rows, {}], letters, strict=True):
        for edit in own:
            due = turn_edits.next_state(state)
            new = same | {"edit": edit}
            if edit == "I":
                new |= {"role": ROLES[due], "text": ""}
            else:
                new |= {"turn": row["turn"], "fault": row["fault"], "was": row["role"]}
            if edit == "K":
                due = turn_edits.SYSTEM if row["code"] in "sS" else due
                new |= {"role": row["role"], "text": row["text"]}
            elif edit == "R":
                new |= {"role": ROLES[due], "text": row["text"]}
            state = state if edit == "D" else due
            yield new


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of ``turns(conv_id, turn, role, text)`` and what repair does with each.

    One row per turn and per inserted turn: ``edit`` is K for keep, R for a new role,
    D for delete or I for insert; ``role`` and ``text`` are the repaired ones, null for
    deleted turns; ``was`` is the old role and ``fault`` blank, duplicate, truncated or
    null.  ``part`` and ``place`` order the rows of a conversation, and ``whole`` says
    that it lies in one part.  Turns without a number come first, those of one number
    by role and text; a null role or text counts as one space.  Turns without a
    conversation are left out.  An empty table gives an empty one.
    """
    ordered = _ordered(turns)
    judged = _judged(ordered)
    kind = {f.name: f.dataType.simpleString() for f in ordered.schema}
    split = judged.groupBy("conv_id").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("conv_id")
    measured = (judged.join(split, "conv_id", "left_semi").select("conv_id", "part", "at", "code").groupBy("conv_id", "part")
                .applyInArrow(_measured, f"conv_id {kind['conv_id']}, part long, steps array<array<long>>"))
    borders = measured.groupBy("conv_id").applyInArrow(_borders, f"conv_id {kind['conv_id']}, part long, enter long, leave long, last boolean")
    # A part has at most two conversations that go on in others, its first and its last.
    known = {(row.conv_id, row.part): (row.enter, row.leave, row.last) for row in borders.collect()}
    columns = f"conv_id {kind['conv_id']}, part long, place long, whole boolean, turn {kind['turn']}, fault string, was string, edit string, role string, text string"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def repair(texts: pa.Table, faults: pa.Table) -> pa.Table:
        texts, faults = texts.sort_by("at"), faults.sort_by("at")
        rows = texts.append_column("fault", faults["fault"]).append_column("code", faults["code"]).to_pylist()
        edited = (new for conv_id, own in groupby(rows, itemgetter("conv_id")) for new in _edited(list(own), known.get((conv_id, rows[0]["part"]))))
        return pa.Table.from_pylist([new | {"place": place} for place, new in enumerate(edited)], schema=schema)

    return ordered.groupBy("part").cogroup(judged.select("part", "at", "fault", "code").groupBy("part")).applyInArrow(repair, columns)


def _piece(rows: list[dict]) -> dict:
    """The counts, edits and repaired lines of a conversation in one part."""
    old = [row for row in rows if row["edit"] != "I"]
    turns = [row["turn"] for row in old if row["turn"] is not None]
    roles = [row["was"][:1] for row in old]
    lines = "\n".join(f"{row['role']}:{row['text']}" for row in rows if row["edit"] != "D")
    faults = Counter(row["fault"] for row in old)
    return {
        "conv_id": rows[0]["conv_id"], "part": rows[0]["part"], "whole": rows[0]["whole"],
        "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None, "turns": len(set(turns)),
        "first_role": roles[0], "last_role": roles[-1], **{fault: faults[fault] for fault in FAULTS},
        "illegal": sum(a + b not in PROPER for a, b in pairwise(roles)),
        "cost": sum(turn_edits.COSTS[row["edit"]] + turn_edits.CUT_OFF * (row["fault"] == "truncated" and row["edit"] != "D") for row in rows),
        "audit": "".join(row["edit"] for row in rows), "lines": lines,
    }


def _report(pieces: Iterable[dict]) -> dict:
    """One conversation's report from its pieces in order, of which only one is held at a time."""
    total, digest, written = None, hashlib.sha256(), False
    audit = []
    for piece in pieces:
        if piece["lines"]:
            digest.update((("\n" if written else "") + piece["lines"]).encode())
            written = True
        audit.append(piece["audit"])
        if total is None:
            total = dict(piece)
            continue
        for name in (*FAULTS, "illegal", "cost", "turns"):
            total[name] += piece[name]
        total["illegal"] += total["last_role"] + piece["first_role"] not in PROPER
        total["last_role"] = piece["last_role"]
        if piece["turns"]:
            total["turns"] -= total["last_turn"] == piece["first_turn"]
            total["first_turn"] = piece["first_turn"] if total["first_turn"] is None else total["first_turn"]
            total["last_turn"] = piece["last_turn"]
    gaps = total["last_turn"] - total["first_turn"] + 1 - total["turns"] if total["turns"] else 0
    return {name: total[name] for name in ("conv_id", *FAULTS, "illegal", "cost")} | {
        "gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _grouped(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[Iterator[dict]]:
    """The rows of each group; groups stand together."""
    rows = (row for batch in batches for part in range(0, len(batch), BATCH) for row in batch.slice(part, BATCH).to_pylist())
    return (own for _, own in groupby(rows, itemgetter(*keys)))


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, BATCH):
        yield pa.RecordBatch.from_pylist(list(some), schema=schema)


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired``, the result of :func:`repaired_turns`.

    ``gaps`` are the turn numbers missing between the first and the last one;
    ``blank``, ``duplicate`` and ``truncated`` count faults, ``illegal`` neighbours whose
    roles may not follow each other.  ``cost`` and ``audit`` are those of the edits, and
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    report = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    piece = (f"conv_id {kind}, part long, whole boolean, first_turn long, last_turn long, turns long, first_role string, last_role string, "
             "blank long, duplicate long, truncated long, illegal long, cost long, audit string, lines string")
    report_schema, piece_schema = (to_arrow_schema(StructType.fromDDL(columns)) for columns in (report, piece))

    def reports_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Conversations that lie in one part are finished here; of others the piece goes on, in place of a report."""
        for rows in batched(map(_piece, map(list, _grouped(batches, "part", "conv_id"))), BATCH):
            done = pa.array([_report([row]) if row["whole"] else None for row in rows], pa.struct(report_schema))
            open_ = pa.array([None if row["whole"] else row for row in rows], pa.struct(piece_schema))
            yield pa.record_batch({"done": done, "open": open_})

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched(map(_report, _grouped(batches, "conv_id")), report_schema)

    pieces = materialized(repaired.sortWithinPartitions("part", "place").mapInArrow(
        reports_of_parts, f"done struct<{report.replace(' ', ':').replace(',:', ',')}>, open struct<{piece.replace(' ', ':').replace(',:', ',')}>"), "conversation_pieces")
    rest = pieces.where("open is not null").select("open.*").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return pieces.where("done is not null").select("done.*").unionByName(rest.mapInArrow(reports, report))
