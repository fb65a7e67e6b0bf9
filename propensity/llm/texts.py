"""Arrow helpers shared by the text operators: raw UTF-8 access, bounded
slices, and vectorised hashes of words and word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets that part them.  A null
    counts as an empty text."""
    array = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array into runs of at most ``limit`` bytes (or one longer text),
    so that working memory follows the slice and not the batch."""
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        base = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-xorshift finaliser)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return values ^ (values >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_RADIX = 0x2545F4914F6CDD1D
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_CACHED_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    if len(_CACHED_POWERS.get(base, ())) < count:
        _CACHED_POWERS[base] = _powers(base, max(count, SLICE_BYTES + 1))
    return _CACHED_POWERS[base][:count]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each white-space separated word (A-Z lower-cased) of
    a slice, and for each text the offsets of its words.

    A word's hash is a polynomial over its bytes, taken from running sums, so
    the cost is a few array passes whatever the number of words.
    """
    data, offsets = utf8(texts)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(data.tobytes().translate(_LOWER), np.uint8)
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_RADIX, n), out=sums[1:])
    hashes = mix((sums[stops + 1] - sums[starts]) * powers(_RADIX_INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.
    A shorter text has its whole word sequence as its one shingle; a text
    without words has none."""
    for part in slices(texts):
        words, bounds = word_hashes(part)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for j in range(width):
            runs += words[j:j + len(runs)] * powers(_RADIX, width + 1)[j + 1]
        runs = mix(runs)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if high - low >= width:
                yield np.unique(runs[low:high - width + 1])
            elif high > low:
                code = (words[low:high] * powers(_RADIX, width + 1)[1:high - low + 1]).sum(dtype=np.uint64)
                yield mix(np.array([code ^ np.uint64(high - low)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
