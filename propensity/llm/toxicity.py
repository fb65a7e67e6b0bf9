"""Toxicity scores from a gap-weighted subsequence kernel.

Insults vary: they are inflected, spaced out, or broken up by other characters.
The kernel counts common subsequences of letters and weakens them by the gaps
they span, so such forms stay close to the insult.  A few landmark fragments
(Nystrom approximation) turn the kernel into short feature vectors, and a linear
support vector machine on those separates labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that training reads, about.
TEXTS_PER_CLASS = 2000
LANDMARKS = 32
LETTERS, DECAY, SHARPNESS = 3, 0.7, 4
#: Longer words are compared in overlapping stretches of this length.
STRETCH = 24
_REMEMBERED = 500_000
_SPACED_OUT = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def _codes(words: list[str], width: int) -> np.ndarray:
    """Code points as a matrix; shorter words end in -1."""
    table = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.int32)
    return np.where(table == 0, -1, table)


def subsequence_kernel(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For words (n, length) against others (n or 1, m, length): the weighted
    count of common subsequences of ``LETTERS`` characters, (n, m)."""
    n, m, width = len(words), others.shape[1], others.shape[2]
    steps = np.arange(width)
    fade = np.where(steps >= steps[:, None], DECAY ** np.maximum(steps - steps[:, None], 0), 0.0)
    partial = [np.ones((n, m, width + 1)), *[np.zeros((n, m, width + 1)) for _ in range(LETTERS - 1)]]
    total = np.zeros((n, m))
    for i in range(words.shape[1]):
        same = (words[:, i, None, None] == others) & (others >= 0)
        total += DECAY ** 2 * (same * partial[-1][..., :-1]).sum(axis=-1)
        for length in range(LETTERS - 1, 0, -1):
            fresh = (same * partial[length - 1][..., :-1]) @ fade * DECAY ** 2
            partial[length] *= DECAY
            partial[length][..., 1:] += fresh
    return total


def _letters(codes: np.ndarray) -> np.ndarray:
    """The characters of each word as a bit set."""
    bits = np.where(codes >= 0, np.uint64(1) << (codes & 63).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=-1)


def _stretches(word: str) -> list[str]:
    word = word.strip(".,;:!?\"'()[]{}<>")
    return [word[i:i + STRETCH] for i in range(0, max(1, len(word) - STRETCH // 2), STRETCH // 2)]


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: tuple[str, ...]
    projection: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


class _Likeness:
    """How much of each landmark a word holds, from 0 to 1, remembered by word."""

    def __init__(self, landmarks: tuple[str, ...]):
        self.codes = _codes(list(landmarks), max(map(len, landmarks)))[None]
        self.full = np.array([subsequence_kernel(c[None, c >= 0], c[None, None, c >= 0])[0, 0]
                              for c in self.codes[0]])
        self.letters = _letters(self.codes[0])
        # A word with fewer of a landmark's letters has next to nothing in common with it.
        self.needed = np.ceil(0.7 * np.bitwise_count(self.letters))
        self.like: dict[str, np.ndarray] = {}
        self.unlike: set[str] = set()

    def learn(self, words: list[str]) -> None:
        if len(self.unlike) > _REMEMBERED:
            self.unlike.clear()
        owners, pieces = [], []
        for i, word in enumerate(words):
            for piece in _stretches(word):
                owners.append(i)
                pieces.append(piece)
        codes, owners = _codes(pieces, STRETCH), np.array(owners)
        near = np.bitwise_count(_letters(codes)[:, None] & self.letters) >= self.needed
        chosen = np.flatnonzero(near.any(axis=1))
        found: dict[int, np.ndarray] = {}
        for low in range(0, len(chosen), 2000):
            rows = chosen[low:low + 2000]
            width = int((codes[rows] >= 0).sum(axis=1).max())
            values = subsequence_kernel(codes[rows, :width], self.codes) / self.full
            values = np.where(near[rows], np.minimum(values, 1), 0) ** SHARPNESS
            for owner, value in zip(owners[rows].tolist(), values):
                if value.max() > 0.01:
                    found[owner] = np.maximum(found.get(owner, 0), value)
        for i, word in enumerate(words):
            if i in found:
                self.like[word] = found[i]
            else:
                self.unlike.add(word)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """For each text and landmark, the greatest likeness of any word."""
        bags = []
        for text in texts:
            lower = (text or "").lower()
            bag = set(lower.split())
            if sum(len(w) == 1 for w in bag) > 2:
                bag.update(s.replace(" ", "") for s in _SPACED_OUT.findall(lower))
            bags.append(bag)
        fresh = set().union(*bags) - self.unlike - self.like.keys()
        if fresh:
            self.learn(sorted(fresh))
        out = np.zeros((len(texts), len(self.full)))
        for i, bag in enumerate(bags):
            for word in self.like.keys() & bag:
                np.maximum(out[i], self.like[word], out=out[i])
        return out


def pick_landmarks(texts: list[str], toxic: np.ndarray, most: int = LANDMARKS) -> tuple[str, ...]:
    """Word beginnings (4 to 6 letters) and words that mark toxic texts: the one
    that explains most texts first, then what explains the others."""
    holders: dict[str, set[int]] = defaultdict(set)
    clean: Counter = Counter()
    for i, (text, bad) in enumerate(zip(texts, toxic)):
        parts = {w[:n] for w in set(re.findall(r"[^\W\d_]{4,}", text.lower())) for n in (4, 5, 6, 12)}
        if bad:
            for part in parts:
                holders[part].add(i)
        else:
            clean.update(parts)
    least = max(3, int(toxic.sum()) // 400)
    odds = max(1, int((~toxic).sum())) / max(1, int(toxic.sum()))
    holders = {p: h for p, h in holders.items()
               if len(h) >= least and len(h) * odds > 10 * (clean[p] + 0.5)}
    chosen: list[str] = []
    while holders and len(chosen) < most:
        # Of fragments that explain the same texts, the shortest says it all.
        best = max(holders, key=lambda p: (len(holders[p]), -len(p), p))
        explained = holders.pop(best)
        chosen.append(best)
        holders = {p: left for p, h in holders.items() if len(left := h - explained) >= least}
    return tuple(chosen)


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Squared-hinge linear SVM by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active]
        fresh = np.linalg.solve(np.eye(len(w)) + 2 * cost * a.T @ a, 2 * cost * a.T @ y[active])
        if np.allclose(fresh, w, atol=1e-9):
            break
        w = fresh
    return w


def _fit_sigmoid(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2),
                             x.T @ (p - toxic) + 1e-2 * w)
    return float(w[0]), float(w[1])


def _broken_up(text: str, landmarks: tuple[str, ...]) -> str:
    """The text with a dot inside each word that begins with a landmark."""
    starts = "|".join(sorted(map(re.escape, landmarks), key=len, reverse=True))
    return re.sub(rf"(?i)\b(?:{starts})", lambda m: f"{m[0][:2]}.{m[0][2:]}", text)


def train(texts: list[str], toxic: np.ndarray, share: float) -> ToxicityModel | float:
    """A model from labelled texts; ``share`` is how often toxic texts occur
    outside the sample.  Without a toxic text or any telling word, that share
    alone is the score of every text."""
    landmarks = pick_landmarks(texts, toxic) if toxic.any() else ()
    if not landmarks:
        return share
    # Broken-up copies teach the machine that a landmark counts with a gap in it too.
    broken = [b for t, bad in zip(texts, toxic) if bad and (b := _broken_up(t, landmarks)) != t]
    texts, toxic = texts + broken, np.concatenate([toxic, np.ones(len(broken), bool)])
    likeness = _Likeness(landmarks)
    own = subsequence_kernel(likeness.codes[0], likeness.codes) / likeness.full
    own = (np.minimum(own, own.T).clip(0, 1)) ** SHARPNESS
    values, vectors = np.linalg.eigh(own)
    projection = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    features = np.concatenate([likeness.features(texts[i:i + 200]) for i in range(0, len(texts), 200)])
    mapped = features @ projection
    weights = _fit_svm(mapped, np.where(toxic, 1.0, -1.0))
    slope, offset = _fit_sigmoid(mapped @ weights[:-1] + weights[-1], toxic)
    # The sample holds more toxic texts than the data do.
    odds = toxic.mean() / max(1e-9, 1 - toxic.mean())
    offset += float(np.log(max(share, 1e-6) / max(1e-6, 1 - share)) - np.log(odds)) if odds < 1e6 else 0.0
    return ToxicityModel(landmarks, projection, weights, slope, offset)


_LIKENESS: dict[tuple[str, ...], _Likeness] = {}


def score_texts(model: ToxicityModel | float, texts: list[str | None]) -> np.ndarray:
    if isinstance(model, float):
        return np.full(len(texts), model)
    if model.landmarks not in _LIKENESS:
        _LIKENESS.clear()
        _LIKENESS[model.landmarks] = _Likeness(model.landmarks)
    mapped = _LIKENESS[model.landmarks].features(texts) @ model.projection
    margins = mapped @ model.weights[:-1] + model.weights[-1]
    return 1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30)))


def toxicity_scorer(documents: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                    id_col: str = "doc_id", texts_per_class: int = TEXTS_PER_CLASS):
    """Trains on the documents that ``labels`` marks (1 toxic, 0 not) and returns a
    function from a text column to the probability of being toxic.

    Training reads about ``texts_per_class`` whole texts of each label, drawn by
    a hash of the text; rows with a null text or label are left out.  Labels meet
    hashes only, and each drawn text is fetched once, however many copies it has.  A
    null text is scored as an empty one.  Without labelled rows every score is 0.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")).where("t IS NOT NULL")
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where("y IN (0, 1)")
    hashed = texts.select("id", F.xxhash64("t").alias("h")).join(marks, "id")
    totals = {r[0]: r[1] for r in hashed.groupBy("y").count().collect()}
    draw = F.pmod("h", F.lit(1 << 20)) / float(1 << 20)
    shares = {y: min(1.0, texts_per_class / n) for y, n in totals.items()}
    drawn = hashed.where(draw < F.when(F.col("y") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0)))
    # About twice ``texts_per_class`` ids, whatever the size of the tables.
    chosen = drawn.groupBy("h", "y").agg(F.min("id").alias("id")).select("id", "y")
    sample = texts.join(F.broadcast(chosen), "id").select("t", "y").distinct().collect()
    sample.sort(key=lambda r: (r.t, r.y))
    model = train([r.t for r in sample], np.array([r.y == 1 for r in sample], bool),
                  totals.get(1, 0) / max(1, sum(totals.values())))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [score_texts(shared.value, texts.slice(i, 200).to_pylist())
                 for i in range(0, len(texts), 200)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score
