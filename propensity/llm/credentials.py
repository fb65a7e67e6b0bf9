"""Finds credentials in text with SQL functions alone.

Three known forms are matched by pattern.  Other long strings are judged by the
Shannon entropy of a window that slides over them, with a threshold for each
character class; an allow-list suppresses harmless high-entropy strings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 20
# Characters are looked up by counting from a string's start, so long ones are cut into blocks.
BLOCK = 200
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# A shorter run fails wherever it starts, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Character classes of candidates, narrowest first, with their least bits per character.
ENTROPY_CLASSES = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r"", 3.8))
# Nothing is given back once matched (++), so Java needs no stack for long strings.
_PART = r"(?:[A-Za-z]++|[0-9]{1,4}+)"
_JOINED = rf"^{_PART}(?:[-_/+=]++{_PART})*+$"
#: Harmless strings: no digit or no letter, words joined by marks, ids of the
#: form 8-4-4-4-12, dates, and values that say that they are examples.
ALLOWED = (r"^[^0-9]*$", r"^[^A-Za-z]*$", _JOINED,
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)example|sample|placeholder")
KINDS = ("assign", "access", "hex", "entropy")
SPAN = "struct<start:int,kind:int,end:int>"


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _matches(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Leftmost, non-overlapping matches as spans by character.  ``keep`` says
    of a match, or of the group that the pattern captures, whether it counts.

    The text between matches comes from ``split``, the matches themselves from
    ``regexp_extract_all``; their lengths add up to the positions.
    """
    group = 1 if "([" in pattern else 0
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("group"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        counts = part["hit"].isNotNull() & (keep(part["group"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(counts, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), _no_spans().alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(_no_spans())


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits per character, of any window; 0 for a
    string shorter than that.  Blocks overlap by a window, so none is cut."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(value) - window + 1), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: F.substring(value, at, F.lit(BLOCK + window - 1)))
    return F.array_max(F.transform(blocks, lambda block: _block_entropy(block, window)))


def _block_entropy(value: Column, window: int) -> Column:
    """The greatest entropy of the windows of a short string.

    Sliding by one character changes two counts only, so the sum of
    ``c * log2(c)`` over the window's character counts is carried along.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    term = lambda count: F.element_at(terms, count + 1)
    count = lambda char, inside: F.length(inside) - F.length(F.replace(inside, char, F.lit("")))

    def step(acc: Column, i: Column) -> Column:
        before = F.substring(value, F.greatest(F.lit(1), i - window), F.least(i - 1, F.lit(window)))
        full = i > window
        gone = count(F.substring(before, 1, 1), before)
        rest = F.when(full, F.substring(before, 2, window)).otherwise(before)
        come = count(F.substring(value, i, F.lit(1)), rest)
        total = (acc["total"] - F.when(full, term(gone) - term(gone - 1)).otherwise(0.0)
                 + term(come + 1) - term(come))
        bits = F.lit(math.log2(window)) - total / window
        return F.struct(total.alias("total"), F.when(i >= window, F.greatest(acc["peak"], bits))
                        .otherwise(acc["peak"]).alias("peak"))

    return F.aggregate(F.sequence(F.lit(1), F.length(value)),
                       F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("peak")), step)["peak"]


def _is_random(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    least = F.lit(ENTROPY_CLASSES[-1][1])
    for pattern, bits in reversed(ENTROPY_CLASSES[:-1]):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(allowed, False).otherwise(peak_entropy(value) >= least)


def known_credentials(text: Column) -> Column:
    """Spans of the known forms, by start, then kind: assignments to a
    secret's name, access keys, and long hexadecimal strings."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(
        _matches(text, ASSIGN, 0, lambda value: F.length(value) >= 6),
        _matches(text, ACCESS, 1), _matches(text, HEX, 2)))


def random_strings(text: Column, known: Column) -> Column:
    """Spans of high-entropy strings that touch none of the ``known`` spans."""
    found = _matches(F.coalesce(text, F.lit("")), CANDIDATE, 3, _is_random)
    return F.filter(found, lambda s: ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))


def spans_text(spans: Column) -> Column:
    """``kind:start:end``, comma-joined in the order given."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
