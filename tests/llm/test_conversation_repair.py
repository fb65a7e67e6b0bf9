"""Conversation repair against a search of all edit sequences, and a plain loop."""

from __future__ import annotations

import hashlib
import itertools
import re

from propensity.llm.conversation_repair import cheapest_repair, edited_rows
from propensity.llm.queries import repair_digests

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(shape: str) -> tuple[int, str]:
    """The least (cost, audit) of all edits, with up to two inserted turns in each gap."""
    found = []
    for edits in itertools.product("KRD", repeat=len(shape)):
        for gaps in itertools.product(range(3), repeat=len(shape) + 1):
            audit = "I" * gaps[0] + "".join(e + "I" * n for e, n in zip(edits, gaps[1:]))
            cost = 3 * sum(gaps) + sum({"K": 0, "R": 3, "D": 4}[e] for e in edits)
            cost += 3 * sum(r.isupper() and e != "D" for r, e in zip(shape, edits))
            if any(r == "x" and e != "D" for r, e in zip(shape, edits)):
                continue
            rows = iter(zip(shape, edits))
            choices = ["ua" if c == "I" else {"K": r, "R": "ua", "D": ""}[e]
                       for c in audit for r, e in [("", "") if c == "I" else next(rows)] if c != "D"]
            if any(SOUND.fullmatch("".join(roles).lower()) for roles in itertools.product(*choices)):
                found.append((cost, audit))
    return min(found)


def test_repairs_are_the_cheapest_of_all_edits():
    shapes = ["".join(s) for n in range(4) for s in itertools.product("suaoAUx", repeat=n)]
    assert [cheapest_repair(s) for s in shapes[::9]] == [plain_repair(s) for s in shapes[::9]]


def test_segments_join_to_the_same_repair():
    shape = "suaxuUuaAaoousuaAxxsau" * 5
    assert cheapest_repair(shape, 3) == cheapest_repair(shape, 7) == cheapest_repair(shape, 1000)
    cost, audit = cheapest_repair("u" * 100_000)
    assert cost == 150_000 and len(audit) == 100_000


# Made up for the test: short chats with every kind of fault.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (3, "assistant", "no end"), (5, "user", " \t"), (9, None, "odd.")],
    3: [(None, "assistant", None), (None, None, "x"), (None, "user", "x. ")],
    4: [(2, "user", ""), (2, "assistant", "")],
    5: [(t, ("user", "assistant")[t % 3 == 1], f"line {t}" + ".!?x"[t % 4]) for t in range(120)],
}


def plain_digest(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, shape, faults = set(), "", []
    for _, role, text in rows:
        ending = text.strip(" \t\n\v\f\r")[-1:]
        fault = ("blank" if not ending else "duplicate" if (role, text) in seen
                 else "truncated" if ending not in ".!?" else None)
        seen.add((role, text))
        faults.append(fault)
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        shape += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit = cheapest_repair(shape)
    lines = [f"{new or rows[at][1]}:{'' if at is None else rows[at][2]}" for at, new in edited_rows(shape, audit)]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_digests_equal_a_plain_loop(spark):
    rows = [(c, *turn, "x", 1) for c, turns in CHATS.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, place int")
    found = {r.conv_id: tuple(r)[1:] for r in repair_digests(turns).collect()}
    assert found == {c: plain_digest(rows) for c, rows in CHATS.items()}
    assert repair_digests(turns.limit(0)).count() == 0
