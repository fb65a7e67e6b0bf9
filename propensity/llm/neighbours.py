"""Exact nearest neighbours by a block matrix join.

Vectors are packed into blocks.  Each tile (a block of queries against a block
of candidates) is one integer matrix product of 8-bit codes, which gives every
distance up to a known quantisation error.  Only pairs whose lower bound beats
the tile's k-th upper bound are recomputed from the original vectors; heaps
merge the tiles that one task sees, and a ranking merges the tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "dim int, n int, ids binary, vectors binary, codes binary, scale double, errors binary"
FOUND = "query_id long, vec_id long, score double"
QUERY_BLOCK_ROWS = 1024


def usable(vector: Column) -> Column:
    """True for a vector with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch and vector length: ids, vectors, 8-bit codes, the
    codes' scale, and each vector's distance from what its code stands for."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(lengths) - lengths
        rows = []
        for dim in np.unique(lengths).tolist():
            own = lengths == dim
            vectors = values[starts[own][:, None] + np.arange(dim)]
            scale = float(np.abs(vectors).max() / 127) or 1.0
            codes = np.rint(vectors / scale).astype(np.int8)
            errors = np.linalg.norm(vectors - codes * scale, axis=1)
            rows.append({"dim": int(dim), "n": int(own.sum()), "ids": ids[own].tobytes(),
                         "vectors": vectors.tobytes(), "codes": codes.tobytes(), "scale": scale,
                         "errors": errors.tobytes()})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("dim", pa.int32()), ("n", pa.int32()), ("ids", pa.binary()),
                ("vectors", pa.binary()), ("codes", pa.binary()), ("scale", pa.float64()),
                ("errors", pa.binary())]))


class _Block:
    def __init__(self, row: dict, side: str):
        dim = row["dim"]
        self.ids = np.frombuffer(row[f"{side}_ids"], np.int64)
        self.vectors = np.frombuffer(row[f"{side}_vectors"], np.float64).reshape(-1, dim)
        # Sums of 8-bit products stay exact in single precision up to 2**24.
        exact = np.float32 if dim * 127 * 127 < 1 << 24 else np.float64
        self.codes = np.frombuffer(row[f"{side}_codes"], np.int8).reshape(-1, dim).astype(exact)
        self.scale = row[f"{side}_scale"]
        self.errors = np.frombuffer(row[f"{side}_errors"], np.float64)
        self.squares = (self.codes.astype(np.float64) ** 2).sum(axis=1) * self.scale ** 2


def _tile(queries: _Block, others: _Block, heaps: list[list], k: int) -> None:
    """Fold one tile into the queries' heaps of (-distance, -id)."""
    product = (queries.codes @ others.codes.T).astype(np.float64)
    squares = queries.squares[:, None] + others.squares - 2 * queries.scale * others.scale * product
    near = np.sqrt(np.maximum(squares, 0))
    slack = queries.errors[:, None] + others.errors + 1e-9 * (1 + near)
    own = queries.ids[:, None] == others.ids
    upper = np.where(own, np.inf, near + slack)
    limit = (np.partition(upper, k - 1, axis=1)[:, k - 1] if upper.shape[1] >= k
             else np.full(len(upper), np.inf))
    limit = np.minimum(limit, [-h[0][0] if len(h) == k else np.inf for h in heaps])
    rows, cols = np.nonzero((near - slack <= limit[:, None]) & ~own)
    for start in range(0, len(rows), 1 << 16):
        r, c = rows[start:start + (1 << 16)], cols[start:start + (1 << 16)]
        exact = np.sqrt(((queries.vectors[r] - others.vectors[c]) ** 2).sum(axis=1))
        for q, score, vec in zip(r.tolist(), exact.tolist(), others.ids[c].tolist()):
            heap, entry = heaps[q], (-score, -vec)
            if len(heap) < k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, key, heaps = None, None, []

        def found() -> pa.RecordBatch:
            rows = [(q, -v, -s) for q, heap in zip(queries.ids.tolist(), heaps) for s, v in heap]
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["q_ids"] != key:
                    if queries is not None:
                        yield found()
                    queries, key = _Block(row, "q"), row["q_ids"]
                    heaps = [[] for _ in queries.ids]
                _tile(queries, _Block(row, "c"), heaps, k)
        if queries is not None:
            yield found()
    return run


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 10,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates nearest to each query by Euclidean distance:
    ``query_id, rank, vec_id, score``; ties go to the smaller id.

    A candidate with the query's own id never counts, and vectors that are
    null, all zero, or hold a null or non-finite component take no part.  A
    repeated query id is searched once; a repeated candidate row counts as
    often as it occurs.  Vectors meet only vectors of their own length.  Query
    blocks are dealt to as many lanes as candidates have partitions, so every
    task holds one block of each side and one heap per query of a block.
    """
    spark = candidates.sparkSession

    def prepared(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("v")).where(
            F.col("id").isNotNull() & usable(F.col("v")))

    asked = prepared(queries).dropDuplicates(["id"])
    blocks = max(1, -(-asked.count() // QUERY_BLOCK_ROWS))
    lanes = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    side = lambda df, name: df.select("dim", *[F.col(c).alias(f"{name}_{c}") for c in (
        "ids", "vectors", "codes", "scale", "errors")], *(["lane"] if "lane" in df.columns else []))
    left = side(asked.repartition(blocks, "id").mapInArrow(_pack, BLOCK).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))), "q")
    right = side(prepared(candidates).mapInArrow(_pack, BLOCK).withColumn(
        "lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")), "c")
    # A merge join: a broadcast would gather every lane's query blocks on the driver.  It
    # also hands a task its tiles query block by query block.
    found = left.hint("merge").join(right, ["dim", "lane"]).drop("lane").mapInArrow(_search(k), FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
