"""Repairs the structure of conversations with the fewest, cheapest edits.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, ending with an answer.  Blank turns and repeats of an
earlier turn have to go.  Every other turn may be kept, given another role or
deleted, and empty user or assistant turns may be inserted; each edit has a cost.

The cheapest repair is a lightest derivation.  An item says that some rows,
edited, lead from one state of the role pattern to another.  An agenda hands out
items by cost, then audit (the initials of the edits), and each one deduces
longer ones.  No deduction is lighter than what it starts from, so the first
time an item is handed out its derivation is final.  Long conversations are
derived in segments, whose items are then joined two by two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Rows that one agenda covers; longer conversations are joined from such parts.
SEGMENT = 48
SPACES = " \t\n\v\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)
# The state that each role's initial leads to, for every state that allows it.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# New and changed turns are a user's or an assistant's; each state allows one of the two.
FILL = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

Spans = dict[tuple[int, int], tuple[int, str]]


@lru_cache(maxsize=20_000)
def _derive(shape: str, entry: int) -> tuple[tuple[int, int, str], ...]:
    """The lightest ``(state, cost, audit)`` for each state in which the rows of
    ``shape`` can leave the pattern if they enter it in ``entry``."""
    agenda, final = [(0, "", 0, entry)], {}
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = cost, audit
        steps = [(INSERT, "I", at, FILL[state])]
        if at < len(shape):
            row = shape[at]
            steps.append((DELETE, "D", at + 1, state))
            if row != "x":
                extra = TRUNCATED if row.isupper() else 0
                steps.append((REROLE + extra, "R", at + 1, FILL[state]))
                if row.lower() in NEXT[state]:
                    steps.append((KEEP + extra, "K", at + 1, NEXT[state][row.lower()]))
        for more, edit, to, after in steps:
            if (to, after) not in final:
                heappush(agenda, (cost + more, audit + edit, to, after))
    return tuple((s, *final[len(shape), s]) for s in range(4) if (len(shape), s) in final)


def _join(left: Spans, right: Spans) -> Spans:
    """Items of neighbouring row spans deduce the items of both spans."""
    joined: Spans = {}
    for (entry, middle), (cost, audit) in left.items():
        for (start, leave), (more, edits) in right.items():
            if start == middle:
                item = cost + more, audit + edits
                joined[entry, leave] = min(joined.get((entry, leave), item), item)
    return joined


def cheapest_repair(shape: str, segment: int = SEGMENT) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, ties going to the least audit.

    ``shape`` has one character a row: ``x`` for one that must go, else the role's
    initial (``o`` for other roles), upper case if the text is truncated.
    """
    spans: list[tuple[int, Spans]] = []
    for low in range(0, max(1, len(shape)), segment):
        part = shape[low:low + segment]
        size, items = 1, {(entry, leave): (cost, audit) for entry in (range(4) if low else (START,))
                          for leave, cost, audit in _derive(part, entry)}
        # Spans of equal size are joined at once, so each row is copied few times.
        while spans and spans[-1][0] == size:
            size, items = 2 * size, _join(spans.pop()[1], items)
        spans.append((size, items))
    items = spans.pop()[1]
    while spans:
        items = _join(spans.pop()[1], items)
    return min(items[START, leave] for leave in (START, ASSISTANT) if (START, leave) in items)


def edited_rows(shape: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that an audit leaves: each one's source row (none if inserted)
    and new role (none if kept)."""
    state, at, rows = START, 0, []
    for edit in audit:
        source = None if edit == "I" else at
        at += edit != "I"
        if edit == "K":
            state = NEXT[state][shape[source].lower()]
            rows.append((source, None))
        elif edit != "D":
            state = FILL[state]
            rows.append((source, "user" if state == USER else "assistant"))
    return rows


def _repair(shapes: pa.Array) -> pa.Array:
    found = [cheapest_repair(s) for s in shapes.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["cost", "audit"])


_EDITS = pa.list_(pa.struct([("source", pa.int64()), ("role", pa.string())]))


def _edits(shapes: pa.Array, audits: pa.Array) -> pa.Array:
    return pa.array([[{"source": s, "role": r} for s, r in edited_rows(shape, audit)]
                     for shape, audit in zip(shapes.to_pylist(), audits.to_pylist())], _EDITS)


def find_faults(turns: DataFrame) -> DataFrame:
    """Numbers the turns of each conversation and marks their faults.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out.  Rows
    are ordered by turn (nulls first), then role and text.  ``fault`` is the first
    that holds of ``blank`` (no text but white space; null is empty),
    ``duplicate`` (role and text seen earlier) and ``truncated`` (no closing
    ``.``, ``!`` or ``?``), else null.  ``illegal`` says that the role can't follow
    the one before it.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    # One exchange serves all that follows; Spark sorts within it, on disk if need be.
    rows = rows.repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    ending = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    fault = (F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(order), initial)
    return (rows.withColumn("copy", F.row_number().over(copies))
            .select("*", fault.alias("fault"), (F.row_number().over(order) - 1).cast("long").alias("position"),
                    F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal")).drop("copy"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row for each conversation of ``find_faults``: how many turn numbers are
    missing (``gaps``), how many rows have each fault, and the cheapest repair's
    ``cost`` and ``audit``.  ``shape`` is what ``apply_repairs`` needs.  Such a row
    takes two bytes for every turn."""
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    part = F.floor(F.col("position") / SEGMENT)
    count = lambda kind: F.count_if(F.coalesce(F.col("fault") == kind, F.lit(False))).alias(kind)
    ordered = lambda rows: F.array_join(F.transform(F.sort_array(rows), lambda r: r["letters"]), "")
    before = Window.partitionBy("conv_id").orderBy("position")
    fresh = F.col("turn").isNotNull() & ~F.equal_null(F.col("turn"), F.lag("turn").over(before))
    parts = faults.withColumn("fresh", fresh).groupBy("conv_id", part.alias("part")).agg(
        ordered(F.collect_list(F.struct("position", letter.alias("letters")))).alias("letters"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if("fresh").alias("turns"),
        *map(count, ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal"))
    totals = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0))
    return parts.groupBy("conv_id").agg(
        gaps.alias("gaps"), *totals, ordered(F.collect_list(F.struct("part", "letters"))).alias("shape")
    ).withColumn("r", F.arrow_udf(_repair, "struct<cost:long,audit:string>")("shape")).select("*", "r.cost", "r.audit").drop("r")


def apply_repairs(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, with ``place``
    counting from 0.  Inserted turns have an empty text."""
    changes = F.arrow_udf(_edits, "array<struct<source:long,role:string>>")("shape", "audit")
    edits = plans.select("conv_id", F.posexplode(changes).alias("place", "e")).select(
        "conv_id", "place", F.col("e.source").alias("position"), F.col("e.role").alias("new_role"))
    same = edits["conv_id"].eqNullSafe(faults["conv_id"]) & (edits["position"] == faults["position"])
    return edits.join(faults, same, "left").select(
        edits["conv_id"], "place", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, for ``conv_id, place,
    role, text``.  A digest needs its lines in order, but only one at a time, so
    a conversation may be larger than memory."""
    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                           pa.array([f[1] for f in found], pa.string())], ["conv_id", "sha256"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, running = None, None
        for batch in batches:
            done = []
            for conv, place, line in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if running:
                        done.append((owner, running.hexdigest()))
                    owner, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode())
            yield rows(done)
        if running:
            yield rows([(owner, running.hexdigest())])

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        digest, "conv_id long, sha256 string")
