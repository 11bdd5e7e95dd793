"""Centroid clustering over dictionary-encoded vectors.

Vectors of whole numbers are packed into chunks. In each chunk every block of dimensions becomes
a dictionary of its distinct subvectors and one code for each vector. A round of clustering
measures the subvectors of the dictionaries against the centroids once, and a vector's distance
is the sum of what its codes look up. Repeated vectors and coarse components make the
dictionaries small. Everything is whole numbers, so results are exact and do not depend on how
the vectors are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored

CHUNK_ROWS = 1 << 14  # a code fits 16 bits
_BLOCKS = "array<struct<width:int,subvectors:binary,codes:binary>>"
_BLOCK_TYPE = pa.struct([("width", pa.int32()), ("subvectors", pa.binary()), ("codes", pa.binary())])


class Block(NamedTuple):
    """Some neighbouring dimensions of a chunk: row ``codes[i]`` of ``subvectors`` is vector i's part."""

    subvectors: np.ndarray
    codes: np.ndarray


def dictionary_blocks(vectors: np.ndarray) -> list[Block]:
    """Encode the columns of ``vectors`` without loss.

    Each dimension starts as a block. Neighbours are joined where a round then has less to do:
    one look-up less for each vector, against the numbers that the joint dictionary holds more.
    """
    blocks = [Block(v[:, None], c) for v, c in (np.unique(x, return_inverse=True) for x in vectors.T)]
    while True:
        wider = []
        for left, right in zip(blocks[::2], blocks[1::2]):
            pairs, codes = np.unique(left.codes * len(right.subvectors) + right.codes, return_inverse=True)
            first, second = np.divmod(pairs, len(right.subvectors))
            both = Block(np.hstack([left.subvectors[first], right.subvectors[second]]), codes)
            gain = len(vectors) + left.subvectors.size + right.subvectors.size - both.subvectors.size
            wider += [both] if gain > 0 else [left, right]
        wider += blocks[len(blocks) // 2 * 2 :]
        if len(wider) == len(blocks):
            return blocks
        blocks = wider


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(at, CHUNK_ROWS)
            vectors = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
            blocks = [
                {"width": b.subvectors.shape[1], "subvectors": b.subvectors.tobytes(), "codes": b.codes.astype(np.uint16).tobytes()}
                for b in dictionary_blocks(vectors)
            ]
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
            yield pa.RecordBatch.from_arrays([ids, pa.array([blocks], pa.list_(_BLOCK_TYPE))], ["ids", "blocks"])


def _decoded(row: pa.Scalar) -> list[Block]:
    return [
        Block(np.frombuffer(b["subvectors"], np.int64).reshape(-1, b["width"]), np.frombuffer(b["codes"], np.uint16).astype(np.int64))
        for b in row.as_py()
    ]


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and the squared distance to it."""
    distances = np.zeros((len(centroids), len(blocks[0].codes)), np.int64)
    at = 0
    for subvectors, codes in blocks:
        part = centroids[:, None, at : at + subvectors.shape[1]]
        distances += ((subvectors - part) ** 2).sum(axis=2)[:, codes]
        at += subvectors.shape[1]
    cluster = distances.argmin(axis=0)
    return cluster, distances[cluster, np.arange(len(cluster))]


def _totals(centroids: np.ndarray):
    """Per chunk and cluster: how many vectors it has, their summed distance and their sum."""
    k = len(centroids)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                blocks = _decoded(row)
                cluster, distance = nearest(blocks, centroids)
                inertia = [int(distance[cluster == c].sum()) for c in range(k)]
                sums = [
                    np.bincount(cluster * len(s) + c, minlength=k * len(s)).reshape(k, -1) @ s for s, c in blocks
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(k)), pa.array(np.bincount(cluster, minlength=k)), pa.array(inertia, pa.int64()),
                     pa.array(list(np.hstack(sums)), pa.list_(pa.int64()))],
                    ["cluster", "n", "inertia", "sums"],
                )

    return totals


def _assigned(centroids: np.ndarray, inertia: np.ndarray, id_col: str):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finals = pa.array(list(centroids), pa.list_(pa.int64()))
        for batch in batches:
            for ids, row in zip(batch.column(0), batch.column(1)):
                cluster, distance = nearest(_decoded(row), centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia[cluster]),
                     pa.array(np.full(len(cluster), inertia.sum())), finals.take(pa.array(cluster))],
                    [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"],
                )

    return assign


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, dimensions: int = 64,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Per vector: id, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Components count as floor(scale * x). The first centroids are the vectors with the smallest
    SHA-256 of ``seed:id``. A round moves each centroid to the floored mean of its vectors; one
    without vectors stays. Vectors take part if they have exactly ``dimensions`` components, none
    null, non-finite or too large for squared distances of 64 bits. Rows that repeat an id count
    as vectors of their own; rows without an id are clustered, and start a centroid only where
    others are too few. With fewer vectors than ``clusters`` there are fewer centroids; without
    any, the result is empty.
    """
    largest = 2.0**30 / dimensions**0.5
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    sound = (F.size(vector_col) == dimensions) & F.forall(vector_col, lambda x: F.abs(x.cast("double") * scale) < largest)
    whole = vectors.where(sound).select(F.col(id_col), scaled.alias("_vector"))
    kind = vectors.schema[id_col].dataType.simpleString()
    chunks = stored(whole.mapInArrow(_encode, f"ids array<{kind}>, blocks {_BLOCKS}"), "encoded-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "_vector").limit(clusters).collect()
    centroids = np.array([row["_vector"] for row in first], np.int64).reshape(-1, dimensions)
    for left in range(rounds, -1, -1):
        means, inertia = _means(chunks, centroids)
        if left == 0 or np.array_equal(means, centroids):
            break  # further rounds would change nothing
        centroids = means
    return chunks.select("ids", "blocks").mapInArrow(
        _assigned(centroids, inertia, id_col),
        f"`{id_col}` {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>",
    )


def _means(chunks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The floored mean of every centroid's vectors, and the distance summed over them."""
    if not len(centroids):
        return centroids, np.zeros(0, np.int64)
    parts = chunks.select("blocks").mapInArrow(_totals(centroids), "cluster long, n long, inertia long, sums array<long>")
    sums = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(centroids.shape[1])])
    means, inertia = centroids.copy(), np.zeros(len(centroids), np.int64)
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"), sums.alias("sums")).collect():
        inertia[row["cluster"]] = row["inertia"]
        if row["n"]:
            means[row["cluster"]] = np.array(row["sums"], np.int64) // row["n"]
    return means, inertia
