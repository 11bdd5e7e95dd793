"""Clusters against a direct calculation in whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from quire.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows: list[tuple[int, np.ndarray]], clusters: int, rounds: int) -> list[tuple]:
    vectors = np.array([[int(np.floor(float(x) * 1024)) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    centres = vectors[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for c in set(nearest.tolist()) if left else ():
            centres[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = distances.min(axis=1)
    return sorted(
        (i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), centres[c].tolist())
        for (i, _), c, d in zip(rows, nearest, least)
    )


@pytest.mark.parametrize("clusters, rounds", [(8, 10), (3, 1), (500, 2)])
def test_clusters_equal_a_direct_calculation(spark, clusters, rounds):
    """Rows with repeats, a shared id, coarse components, and some that take no part."""
    random = np.random.default_rng(2)
    spread = [(i, random.normal(0, 0.2, 6).astype(np.float32)) for i in range(300)]
    rows = spread + [(1000 + i, spread[0][1]) for i in range(50)] + [(5, spread[1][1]), (2000, np.zeros(6, np.float32))]
    odd = [(3000, None), (3001, [0.5] * 5), (3002, [None] + [0.1] * 5), (3003, [float("nan")] + [0.1] * 5),
           (3004, [float("-inf")] + [0.1] * 5), (3005, [1e30] + [0.1] * 5), (3006, [])]
    given = [(i, [float(x) for x in v], "own") for i, v in rows] + [(i, v, None) for i, v in odd]
    table = spark.createDataFrame(given, SCHEMA).repartition(5)
    found = centroids.cluster_vectors(table, clusters, rounds, dimensions=6).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, clusters, rounds)


def test_no_vectors_give_no_clusters(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_hold_their_vectors_without_loss():
    random = np.random.default_rng(4)
    for vectors in (random.integers(-900, 900, (500, 7)), np.repeat(random.integers(-900, 900, (3, 7)), 200, axis=0)):
        blocks = centroids.dictionary_blocks(vectors)
        assert np.array_equal(np.hstack([b.subvectors[b.codes] for b in blocks]), vectors)
    assert len(blocks) == 1  # whole vectors repeat, so one look-up gives a distance
