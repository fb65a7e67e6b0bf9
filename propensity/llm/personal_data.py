"""Finds personal data with patterns and a semi-Markov conditional random field.

Patterns find the plain forms of mail addresses, network addresses, payment
cards and phone numbers.  The random field scores whole spans of words, and
dynamic programming chooses boundaries and types together, which finds forms
that the patterns miss, such as a phone number without its plus sign.  An
entity holds a digit or an @ and few words, so only the surroundings of such
words need decoding; the rest of a text can't hold one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LONGEST = 5
#: Texts that hold personal data from which the field learns, about.
TRAINING_TEXTS = 400
REACH = 48

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]")
_ANCHOR = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the plain forms, by kind, then start."""
    spans: list[Span] = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            spans.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    if not _NUMBER.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p) < 256 for p in (q.lstrip("0") or "0" for q in m[0].split("."))):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NUMBER.findall(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _regions(text: str) -> Iterable[list[tuple[int, int]]]:
    """The words around each digit or @, as spans; near ones share a region."""
    low = high = -1
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() > high:
            if high >= 0:
                yield [(low + m.start(), low + m.end()) for m in _WORD.finditer(text[low:high])]
            low = max(0, anchor.start() - REACH, high)
        high = anchor.end() + REACH
    if high >= 0:
        yield [(low + m.start(), low + m.end()) for m in _WORD.finditer(text[low:high])]


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while end > start and text[end - 1] in ".,;:!?\"')]}>" and not (text[end - 1] == ")" and "(" in text[start:end]):
        end -= 1
    while start < end and text[start] in "\"'[{<":
        start += 1
    return start, end


def _features(text: str, before: str, start: int, end: int, words: int) -> list[str]:
    """What the field sees of a whole span."""
    span = text[start:end]
    digits = "".join(_NUMBER.findall(span))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", span))[:24]
    groups = "-".join(str(len(g)) for g in re.findall(r"[0-9]+", span)[:6])
    return ["bias", f"words{words}", f"shape{shape}", f"groups{groups}", f"digits{min(20, len(digits))}",
            f"luhn{13 <= len(digits) <= 19 and passes_luhn(digits)}", f"at{span.count('@')}",
            f"ends{_NUMBER.match(span[:1]) is not None}{_NUMBER.match(span[-1:]) is not None}",
            f"shape{shape}luhn{len(digits) > 12 and passes_luhn(digits)}", f"after{before.lower()[:12]}"]


@dataclass(frozen=True)
class SpanField:
    """Weights of each feature for each kind."""

    index: dict[str, int]
    weights: np.ndarray


def _candidates(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int, int, list[str]]]:
    """Every span of up to ``LONGEST`` words that holds a digit or an @."""
    found = []
    for i in range(len(words)):
        before = text[slice(*words[i - 1])] if i else ""
        for j in range(i, min(len(words), i + LONGEST)):
            start, end = _trim(text, words[i][0], words[j][1])
            if end > start and _ANCHOR.search(text, start, end):
                found.append((i, j + 1, start, end, _features(text, before, start, end, j - i + 1)))
    return found


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + float(np.log(sum(np.exp(v - top) for v in values)))


def train(texts: list[str], rounds: int = 40, rate: float = 0.5) -> SpanField | None:
    """Fits the field to the spans that the patterns find, by the likelihood of
    whole segmentations.  Phone numbers also occur without their plus sign, so
    the field learns from such copies too."""
    examples = []
    for text in texts:
        for variant in {text, re.sub(r"\+(?=[0-9])", "", text)}:
            known = {(s, e): k for k, s, e in pattern_spans(variant)}
            if variant != text:
                shift = [m.start() for m in re.finditer(r"\+(?=[0-9])", text)]
                for k, s, e in pattern_spans(text):
                    if k == 3:
                        known[s - sum(p < s for p in shift), e - sum(p < e for p in shift)] = k
            for words in _regions(variant):
                spans = _candidates(variant, words)
                if spans:
                    examples.append((len(words), spans, [known.get((s, e), -1) for _, _, s, e, _ in spans]))
    if not examples:
        return None
    index: dict[str, int] = {}
    width = 10
    rows = [[index.setdefault(f, len(index)) for f in span[4]] for _, spans, _ in examples for span in spans]
    table = np.array(rows).reshape(-1, width)
    gold = np.zeros((len(table), len(KINDS)))
    for i, kind in enumerate(k for _, _, kinds in examples for k in kinds):
        if kind >= 0:
            gold[i, kind] = 1
    weights, squares = np.zeros((len(index), len(KINDS))), np.full((len(index), len(KINDS)), 1e-6)
    for _ in range(rounds):
        scores = weights[table].sum(axis=1)
        inner = np.logaddexp.reduce(scores, axis=1)
        chance, base = np.zeros(len(table)), 0
        for count, spans, _ in examples:
            ahead, back = [0.0] * (count + 1), [0.0] * (count + 1)
            ends: dict[int, list] = {}
            starts: dict[int, list] = {}
            for k, (i, j, *_) in enumerate(spans):
                ends.setdefault(j, []).append((i, inner[base + k]))
                starts.setdefault(i, []).append((j, inner[base + k]))
            for j in range(1, count + 1):
                ahead[j] = _log_sum([ahead[j - 1], *[ahead[i] + s for i, s in ends.get(j, ())]])
            for i in range(count - 1, -1, -1):
                back[i] = _log_sum([back[i + 1], *[back[j] + s for j, s in starts.get(i, ())]])
            for k, (i, j, *_) in enumerate(spans):
                chance[base + k] = np.exp(ahead[i] + inner[base + k] + back[j] - ahead[count])
            base += len(spans)
        slope = gold - chance[:, None] * np.exp(scores - inner[:, None])
        gradient = -1e-2 * weights
        for column in range(width):
            np.add.at(gradient, table[:, column], slope)
        squares += gradient ** 2
        weights += rate * gradient / np.sqrt(squares)
    return SpanField(index, weights)


def field_spans(field: SpanField | None, text: str) -> list[Span]:
    """The most likely segmentation's entities."""
    found: list[Span] = []
    for words in _regions(text) if field else ():
        best: list[tuple[float, tuple | None]] = [(0.0, None)] * (len(words) + 1)
        ends: dict[int, list] = {}
        for i, j, start, end, features in _candidates(text, words):
            known = [field.index[f] for f in features if f in field.index]
            scores = field.weights[known].sum(axis=0)
            kind = int(scores.argmax())
            ends.setdefault(j, []).append((i, float(scores[kind]), (kind, start, end)))
        for j in range(1, len(words) + 1):
            best[j] = (best[j - 1][0], None)
            for i, score, span in ends.get(j, ()):
                if best[i][0] + score > best[j][0]:
                    best[j] = (best[i][0] + score, (i, span))
        j = len(words)
        while j:
            if best[j][1]:
                found.append(best[j][1][1])
                j = best[j][1][0]
            else:
                j -= 1
    return found


def personal_spans(field: SpanField | None, text: str | None) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans with those the field adds: an added span
    touches no other one."""
    base = pattern_spans(text) if text else []
    added = field_spans(field, text) if text else []
    spans, taken = list(base), bytearray(len(text) if added else 0)
    for _, start, end in base if added else ():
        taken[start:end] = b"\1" * (end - start)
    spans += [s for s in added if 1 not in taken[s[1]:s[2]]]
    return base, sorted(spans)


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in brackets, or null where
    there is none.  Spans that overlap become one, of the earlier one's kind."""
    if not spans:
        return None
    parts, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
            last = end
        elif end > last:
            last = end
    return "".join([*parts, text[last:]])


SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def personal_data_finder(documents: DataFrame, text_col: str = "text", texts: int = TRAINING_TEXTS):
    """Trains the field and returns a function from a text column to
    ``struct<base, spans, redacted>``.

    Training reads about ``texts`` whole texts that hold an @ or a long number,
    drawn by a hash of the text.  Positions count characters, the end
    exclusive.  ``redacted`` is null where a text holds nothing to redact.  A
    null text has no spans.
    """
    rows = documents.select(F.col(text_col).alias("t")).where(
        F.col("t").contains("@") | F.col("t").rlike(r"[0-9][ .-]?[0-9()]{3}"))
    total = rows.count()
    draw = F.pmod(F.xxhash64("t"), F.lit(1 << 20)) / float(1 << 20)
    sample = sorted({r.t for r in rows.where(draw < min(1.0, texts / max(1, total))).collect()})
    shared = documents.sparkSession.sparkContext.broadcast(train(sample))
    named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]

    @F.arrow_udf(f"struct<base:{SPANS},spans:{SPANS},redacted:string>")
    def find(column: pa.Array) -> pa.Array:
        base, spans, redacted = [], [], []
        for item in column:
            text = item.as_py()
            plain, every = (personal_spans(shared.value, text) if text and _ANCHOR.search(text)
                            else ([], []))
            base.append(named(plain))
            spans.append(named(every))
            redacted.append(redact(text, every))
        return pa.StructArray.from_arrays(
            [pa.array(base, _SPANS), pa.array(spans, _SPANS), pa.array(redacted, pa.string())],
            ["base", "spans", "redacted"])

    return find
