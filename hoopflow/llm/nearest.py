"""Nearest vectors by a block matrix join.

Queries and candidates lie in blocks that hold them as 8-bit integers. The
product of two blocks gives every similarity within a known quantisation error.
Pairs that could be among a query's nearest are computed again from the
original vectors, and heaps merge what the blocks find.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopflow.session import stage, table


def _matrix(body: bytes, dim: int) -> np.ndarray:
    return np.frombuffer(body, np.float64).reshape(-1, dim)


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of length one as integers from -127 to 127, the step of each row
    and the sum of its absolute values."""
    step = np.abs(rows).max(axis=1) / 127
    return np.rint(rows / step[:, None]).astype(np.int8), step, np.abs(rows).sum(axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, float, int]]:
    """(query_id, cosine, vec_id) of each query's ``k`` nearest in one tile,
    and of those that tie with the last of them."""
    norms, query_norms = np.sqrt((vectors * vectors).sum(axis=1)), np.sqrt((queries * queries).sum(axis=1))
    a, a_step, a_sum = quantise(queries / query_norms[:, None])
    b, b_step, b_sum = quantise(vectors / norms[:, None])
    # Products of 8-bit integers are exact in single precision up to 1,040 dimensions at a time.
    product = sum(a[:, at : at + 1024].astype(np.float32) @ b[:, at : at + 1024].astype(np.float32).T for at in range(0, a.shape[1], 1024))
    about = product * a_step[:, None] * b_step
    error = (a_step[:, None] * b_sum + b_step * a_sum[:, None]) / 2 + a_step[:, None] * b_step * a.shape[1] / 4 + 1e-6
    for row, query_id in enumerate(query_ids.tolist()):
        other = ids != query_id
        low = np.where(other, about[row] - error[row], -np.inf)
        bound = np.partition(low, -k)[-k] if len(low) > k else -np.inf
        kept = np.flatnonzero((about[row] + error[row] >= bound) & other)
        exact = (vectors[kept] * queries[row]).sum(axis=1) / (norms[kept] * query_norms[row])
        best = np.lexsort((ids[kept], -exact))[:k]
        yield from zip([query_id] * len(best), exact[best].tolist(), ids[kept][best].tolist())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 4096, query_block: int = 512) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of
    ``queries`` (both ``vec_id``, ``embedding``), without the query's own id:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double
    precision. Ties go to the smaller id.

    Vectors that are null, empty or zero, or that hold a null, NaN or infinite
    component take no part, nor do rows without an id. Vectors are compared
    with those of their own length. A vector that repeats an id counts once.

    Every block of queries meets every block of vectors in one task row, so
    memory depends on the block sizes only. A task merges its tiles in heaps
    before ``k`` rows per query and task are shuffled."""

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select("vec_id", vector.alias("v")).where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).dropDuplicates(["vec_id"])

    def pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[int], list[list[float]]]] = defaultdict(lambda: ([], []))

        def write(dim: int) -> pa.RecordBatch:
            ids, rows = held.pop(dim)
            return pa.RecordBatch.from_pylist([{"dim": dim, "ids": np.array(ids, np.int64).tobytes(), "rows": np.array(rows, np.float64).tobytes()}])

        for batch in batches:
            for vec_id, row in zip(batch.column("vec_id").to_pylist(), batch.column("v").to_pylist()):
                held[len(row)][0].append(vec_id)
                held[len(row)][1].append(row)
                if len(held[len(row)][0]) == size:
                    yield write(len(row))
        for dim in list(held):
            yield write(dim)

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        packed = usable(rows).mapInArrow(lambda batches: pack(batches, size), "dim long, ids binary, rows binary")
        return stage(packed.withColumn("block", F.monotonically_increasing_id()), name)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
        for batch in batches:
            for tile in range(batch.num_rows):
                row = {name: batch.column(name)[tile].as_py() for name in batch.schema.names}
                found = nearest_in_tile(np.frombuffer(row["query_ids"], np.int64), _matrix(row["query_rows"], row["dim"]), np.frombuffer(row["ids"], np.int64), _matrix(row["rows"], row["dim"]), k)
                for query_id, score, vec_id in found:
                    heap = heaps[query_id]
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
        rows = [(query_id, -minus, score) for query_id, heap in heaps.items() for score, minus in heap]
        yield pa.RecordBatch.from_pylist([dict(zip(("query_id", "vec_id", "score"), row)) for row in rows], pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    wanted = blocks(queries, query_block, "query-blocks").select("dim", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows"))
    stored = blocks(vectors, block, "vector-blocks")
    groups = max(1, min(stored.count(), 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    stored = stored.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))
    wanted = wanted.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    tiles = stored.join(wanted, ["dim", "group"]).select("dim", "ids", "rows", "query_ids", "query_rows")
    found = tiles.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
