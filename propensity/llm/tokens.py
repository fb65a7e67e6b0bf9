"""Cuts texts into pieces of token ids, by a tokenizer file of byte-level BPE."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import slices

SEQUENCE = 1024
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
# How byte-level BPE parts a text before it merges bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte behind each character of the file's tokens: printable ones stand
    for themselves, the others for characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Gives the ids that the tokenizer file gives, from a faster merge table.  A
    special token's name in a text becomes that token, as the file says."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.plain = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.plain.get_added_tokens_decoder().items()}
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self.plain.get_vocab().items()
                 if token not in special}
        self.fast = tiktoken.Encoding("file", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Very long runs of white space are too deep for its pattern matcher.
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS.clear()
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def _cut(docs: pa.Array, ids: list[np.ndarray], sequence: int, rest_first: bool) -> pa.RecordBatch:
    """The pieces of some documents, whose ids are laid out one after another."""
    totals = np.array([len(i) for i in ids], np.int64)
    pieces = -(-totals // sequence)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    total = np.repeat(totals, pieces)
    shift = -total % sequence if rest_first else 0
    starts = np.maximum(number * sequence - shift, 0)
    lengths = np.minimum((number + 1) * sequence - shift, total) - starts
    ends = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths * 4, out=ends[1:])
    data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [
        None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(ids).astype("<u4"))])
    owners = docs.take(pa.array(np.repeat(np.arange(len(ids)), pieces)))
    return pa.RecordBatch.from_arrays(
        [owners, *map(pa.array, (starts, lengths, total)), data.cast(pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "ids"])


def cut_pieces(documents: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE, end_id: int = 0,
               id_col: str = "doc_id", text_col: str = "text", rest_first: bool = False) -> DataFrame:
    """Token ids of every text plus ``end_id``, cut into full sequences and one
    rest, which comes last or first: ``doc_id, start, length, doc_tokens, ids`` (ids
    as little-endian unsigned 32-bit numbers).  A null text is an empty one: only
    ``end_id``.  Other columns are left out."""
    end = np.array([end_id], np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).ids
        for batch in batches:
            first = 0
            for part in slices(batch.column(1)):
                ids = [np.append(encode(t or ""), end) for t in part.to_pylist()]
                yield _cut(batch.column(0).slice(first, len(part)), ids, sequence, rest_first)
                first += len(part)

    return documents.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECES)
