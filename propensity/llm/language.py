"""Language identification by prediction by partial matching.

Each language has a variable-order byte context tree: the counts of the symbol
that follows one, two or three others, with escape probabilities down to
shorter contexts.  The statistics are frozen after training, so every code
length is worked out once and a text's score is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import slices, utf8

SYMBOLS = 64
#: Training texts per language, about.
TEXTS_PER_LANGUAGE = 600
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``symbol_of`` maps bytes to symbols; ``row_of`` maps three symbols to a
    row of ``bits``, which has each language's code length of a next symbol."""

    languages: tuple[str, ...]
    symbol_of: bytes
    row_of: np.ndarray
    bits: np.ndarray


def _folded() -> np.ndarray:
    """ASCII letters lower-cased, other ASCII as a space."""
    return np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32
                     for b in range(256)], np.uint8)


def _contexts(symbols: np.ndarray, order: int) -> np.ndarray:
    """The number formed by each position's ``order`` symbols before it."""
    codes = np.zeros(len(symbols), np.int32)
    for back in range(order, 0, -1):
        codes *= SYMBOLS
        codes[back:] += symbols[:-back]
    return codes


def train(texts: dict[str, list[str]]) -> LanguageModel:
    """Context trees of order 3 over the given texts of each language."""
    languages = tuple(sorted(texts))
    raw = {lang: np.frombuffer("\n".join(["", *texts[lang]]).encode(), np.uint8) for lang in languages}
    folded = _folded()
    usage = sum(np.bincount(folded[data], minlength=256) for data in raw.values())
    common = [int(b) for b in np.argsort(-usage, kind="stable")[:SYMBOLS - 1] if usage[b]]
    codes = np.zeros(256, np.uint8)
    codes[common] = np.arange(1, len(common) + 1)
    symbol_of = codes[folded]
    counts = {lang: {} for lang in languages}
    seen = np.zeros(SYMBOLS ** 3, bool)
    for lang, data in raw.items():
        symbols = symbol_of[data].astype(np.int32)
        for order in range(4):
            keys, n = np.unique(_contexts(symbols, order) * SYMBOLS + symbols, return_counts=True)
            counts[lang][order] = keys, n
        seen[counts[lang][3][0] // SYMBOLS] = True
    known = np.flatnonzero(seen)
    # Contexts never met share the rows of their two nearest symbols.
    row_of = (np.arange(SYMBOLS ** 3) % SYMBOLS ** 2).astype(np.int32)
    row_of[known] = SYMBOLS ** 2 + np.arange(len(known))
    bits = np.zeros((len(languages), (SYMBOLS ** 2 + len(known)) * SYMBOLS), np.float32)
    for i, lang in enumerate(languages):
        chance = np.full((1, SYMBOLS), 1 / SYMBOLS)
        for order in range(4):
            rows = known if order == 3 else np.arange(SYMBOLS ** order)
            table = np.zeros((len(rows), SYMBOLS))
            keys, n = counts[lang][order]
            table[np.searchsorted(rows, keys // SYMBOLS), keys % SYMBOLS] = n
            total, kinds = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            shorter = chance[rows % len(chance)]
            longer = np.where(table > 0, table / np.maximum(total + kinds, 1), escape * shorter)
            if order == 3:
                bits[i, SYMBOLS ** 3:] = -np.log2(longer).ravel()
            else:
                chance = longer
        bits[i, :SYMBOLS ** 3] = -np.log2(chance).ravel()
    return LanguageModel(languages, symbol_of.tobytes(), row_of, bits)


def code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Bits that each language's tree needs for each text: (texts, languages)."""
    data, offsets = utf8(texts)
    symbols = np.frombuffer(data.tobytes().translate(model.symbol_of), np.uint8).astype(np.int32)
    cells = model.row_of[_contexts(symbols, 3)] * SYMBOLS + symbols
    sums = np.zeros((len(offsets) - 1, len(model.languages)))
    full = np.flatnonzero(np.diff(offsets))
    for i, bits in enumerate(model.bits):
        if len(full):
            sums[full, i] = np.add.reduceat(bits[cells], offsets[:-1][full], dtype=np.float64)
    return sums


def language_classifier(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
                        text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id"):
    """Trains on labelled documents and returns a function from a text column
    to ``struct<lang, score>``.

    Training takes about ``texts_per_language`` whole texts of each language,
    drawn by a hash of id and text.  ``lang`` is ``und`` with score 0 where a
    text is null or has no letter, or where nothing was learned.  The score is
    the language's share of probability, with evidence counted as if a text had
    at most 40 symbols, so that long texts do not all score 1.
    """
    labelled = documents.select(F.col(text_col).alias("t"), F.col(label_col).alias("l"),
                                F.xxhash64(id_col, text_col).alias("h")).where(
        F.col("t").isNotNull() & F.col("l").isNotNull())
    totals = {r[0]: r[1] for r in labelled.groupBy("l").count().collect()}
    texts: dict[str, list[str]] = {}
    if totals:
        share = F.create_map(*[F.lit(x) for lang, n in totals.items()
                               for x in (lang, min(1.0, texts_per_language / n))])
        draw = F.pmod("h", F.lit(1 << 20)) / float(1 << 20)
        for lang, text in labelled.where(draw < share[F.col("l")]).select("l", "t").collect():
            texts.setdefault(lang, []).append(text)
    shared = documents.sparkSession.sparkContext.broadcast(train(texts) if texts else None)

    @F.arrow_udf("struct<lang:string,score:double>")
    def classify(column: pa.Array) -> pa.Array:
        model, langs, scores = shared.value, [], []
        for part in slices(column):
            ascii_letters = part.to_pylist() if model is None else None
            if model is None:
                langs += [UNDETERMINED] * len(ascii_letters)
                scores += [0.0] * len(ascii_letters)
                continue
            bits = code_lengths(model, part)
            sizes = np.diff(utf8(part)[1])
            best = bits.argmin(axis=1)
            gap = (bits - bits.min(axis=1, keepdims=True)) * (
                np.minimum(sizes, 40) / np.maximum(sizes, 1))[:, None]
            sure = 1 / np.exp2(-gap).sum(axis=1)
            for text, i, score in zip(part, best.tolist(), sure.tolist()):
                lettered = any(map(str.isalpha, text.as_py() or ""))
                langs.append(model.languages[i] if lettered else UNDETERMINED)
                scores.append(score if lettered else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return classify
