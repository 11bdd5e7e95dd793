"""Exact top-k search by distributed histogram selection.

Queries and candidates are packed into blocks of vectors, every query block meets every
candidate block, and a task scores the two with one matrix product. Instead of sorting
scores, each pass counts them in a histogram for each query and keeps the bin that holds the
k-th highest, until a bin is one score wide. A last pass returns the scores from there up,
with ties in the order of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
BINS = 256
PAIRS_PER_BATCH = 16  # of blocks that a task holds at once
_PACKED = "size int, ids binary, lows binary, vectors binary"


def _pack(most: int):
    """An Arrow function from (id, low, vector) rows to blocks of vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lows, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            sizes = vectors.value_lengths().to_numpy()
            for size in np.unique(sizes):
                some = np.flatnonzero(sizes == size)
                for at in range(0, len(some), most):
                    rows = some[at : at + most]
                    values = vectors.take(pa.array(rows)).flatten().to_numpy().astype(np.float64)
                    if np.abs(values).max(initial=0) < 2**15:
                        values = values.astype(np.int16)
                    packed = [pa.array([x.tobytes()], pa.binary()) for x in (ids[rows], lows[rows], values)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), *packed], ["size", "ids", "lows", "vectors"]
                    )

    return pack


def _unpacked(data: bytes, rows: int, size: int) -> np.ndarray:
    """The vectors of a block, which lie in 2 or 8 bytes a component."""
    kind = np.int16 if len(data) == 2 * rows * size else np.float64
    return np.frombuffer(data, kind).reshape(rows, size).astype(np.float64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exact below 2**53; in single precision where no sum on the way exceeds 2**24."""
    longest = max((np.einsum("ij,ij->i", x, x).max(initial=0) for x in (a, b)))
    return a.astype(np.float32) @ b.astype(np.float32).T if longest < 2**24 else a @ b.T


def _low_bound(scores: np.ndarray, k: int) -> np.ndarray | float:
    """For each query a score that its k-th highest reaches: the k-th highest among peaks of several scores."""
    peaks = scores.shape[1] // 16
    if peaks < k:
        return -np.inf
    highest = scores[:, : 16 * peaks].reshape(len(scores), 16, peaks).max(axis=1)
    return np.partition(highest, -k, axis=1)[:, -k, None]


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per pair of blocks: query ids, candidate ids, where each query's range begins, and all scores."""
    for batch in batches:
        for row in batch.to_pylist():
            mine, theirs = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
            a, b = (_unpacked(row[c], len(ids), row["size"]) for c, ids in (("query_vectors", mine), ("vectors", theirs)))
            scores = _products(a, b)
            scores[mine[:, None] == theirs] = -np.inf
            yield mine, theirs, np.frombuffer(row["query_lows"])[:, None], scores


def _histograms(k: int, step: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mine, _, low, scores in _scored(batches):
            # Scores below this block's own k-th highest cannot be the k-th of all.
            query, other = np.nonzero(scores >= np.maximum(low, _low_bound(scores, k)))
            # Scores above the range share one more bin: they count towards k.
            place = np.minimum((scores[query, other] - low[query, 0]) // step, BINS).astype(np.int64)
            counts = np.bincount(query * (BINS + 1) + place, minlength=len(mine) * (BINS + 1))
            counts = counts.reshape(len(mine), -1)
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            query, place = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(mine[query]), pa.array(place), pa.array(counts[query, place])], ["query", "bin", "n"]
            )

    return count


def _highest(k: int):
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mine, theirs, low, scores in _scored(batches):
            query, place = np.nonzero((scores >= low) & (scores > -np.inf))
            score, other = scores[query, place].astype(np.int64), theirs[place]
            order = np.lexsort((other, -score, query))
            query, score, other = query[order], score[order], other[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best = rank < k  # more than k from one block cannot be among the k of all
            yield pa.RecordBatch.from_arrays(
                [pa.array(mine[query[best]]), pa.array(other[best]), pa.array(score[best])], ["query", "id", "score"]
            )

    return highest


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of each query's k highest inner products with other rows.

    Components count as floor(scale * x). Rows with a null id, a null vector, or null or
    non-finite components take no part. Vectors meet those of their own length. Rows that share
    an id are candidates each, but never for a query of that id; repeated queries count once.
    """
    x = F.col(vector_col)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"), is_query.alias("asks"),
    )
    rows = stored(rows, "whole-vectors")
    candidates = stored(
        rows.select("id", F.lit(0.0).alias("low"), "vector").mapInArrow(_pack(CANDIDATE_BLOCK), _PACKED).drop("lows"),
        "candidate-blocks",
    )
    # No score lies further from 0 than the largest squared length.
    length = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))).first()[0] or 0.0
    queries = rows.where("asks").dropDuplicates(["id"]).select("id", F.lit(-length).alias("low"), "vector")
    step = float(np.ceil((2 * length + 1) / BINS))
    falling = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        counts = _meet(queries, candidates).mapInArrow(_histograms(k, step), "query long, bin long, n long")
        reached = counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("total", F.sum("n").over(falling))
        # The highest bin with k scores from it up; with fewer than k scores in all, the lowest one.
        kth = F.coalesce(F.max(F.when(F.col("total") >= k, F.col("bin"))), F.min("bin"))
        found = stored(reached.groupBy("query").agg(kth.alias("bin")), "query-bins", PAIRS_PER_BATCH)
        queries = stored(
            queries.join(found, F.col("id") == F.col("query")).select("id", (F.col("low") + F.col("bin") * step).alias("low"), "vector"),
            "query-ranges",
        )
        if step == 1:
            break
        step = float(np.ceil(step / BINS))
    best = _meet(queries, candidates).mapInArrow(_highest(k), "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return stored(ranked.select(F.col("query").alias("query_id"), "rank", "id", "score"), "top-scores", PAIRS_PER_BATCH)


def _meet(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of queries with every block of candidates of the same vector length.

    Candidate blocks are dealt in a few parts for each core, and queries go to each part.
    These copies are many times what Spark expects of the queries, so they must not be broadcast.
    """
    parts = 3 * queries.sparkSession.sparkContext.defaultParallelism
    asking = stored(queries.mapInArrow(_pack(QUERY_BLOCK), _PACKED), "query-blocks").select(
        "size", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        *[F.col(c).alias(f"query_{c}") for c in ("ids", "lows", "vectors")],
    )
    dealt = candidates.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    return dealt.join(asking.hint("merge"), ["size", "part"])
