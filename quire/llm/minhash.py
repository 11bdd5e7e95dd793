"""Near-duplicate documents by b-bit MinHash.

Each document's 5-word shingles give 384 minima. Bands of whole minima group likely
partners; of every minimum only the low four bits are kept, packed so that comparing two
documents is a few XORs and a bit count, corrected for equal bits by chance. The best
estimated partners are then confirmed on the full shingle sets, and linked documents form
classes. Rounds repeat with partners from other classes until none is left to confirm, so
members of a large group of copies find each other without listing all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import find_words, mixed, row_blocks, text_buffers
from quire.llm.tables import apply_by_key, stored
from quire.operators.graph import connected_components

SHINGLE = 5
SIMILAR_PERCENT = 75
MINIMA = 384
BANDS = 32
BAND_ROWS = 4  # at 75% similarity, one of 32 bands agrees in all but 5 of a million pairs
BITS = 4
# Estimates scatter around the true similarity by about 0.022; partners this far below the
# limit are still confirmed.
MARGIN = 0.08
# Members of a band compared with each other at once. A larger band is cut into blocks, and
# every pair of blocks is compared somewhere.
BLOCK_MEMBERS = 4096
# Partners of a document in a band that each round confirms; the last round takes all.
PARTNERS = (1, None)

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, MINIMA, np.uint32)
_PLACES = mixed(np.arange(900, 900 + SHINGLE, dtype=np.uint64)) | np.uint64(1)
_BAND_NAMES = mixed(np.arange(700, 700 + BANDS, dtype=np.uint64))
_IN_BAND = mixed(np.arange(500, 500 + BAND_ROWS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of every row.

    A text with fewer words than a shingle has its whole sequence as one; without words, none.
    """
    words = find_words(data, offsets)
    rolled = np.zeros(len(words.hash), np.uint64)
    for i, factor in enumerate(_PLACES):
        rolled[: len(rolled) - i] += words.hash[i:] * factor
    rolled = mixed(rolled)
    sets = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= SHINGLE:
            sets.append(np.unique(rolled[first : last - SHINGLE + 1]))
        else:
            short = words.hash[first:last]
            whole = (short * _PLACES[: len(short)]).sum(dtype=np.uint64) + np.uint64(last - first)
            sets.append(mixed(np.array([whole], np.uint64)) if len(short) else np.zeros(0, np.uint64))
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of each hash function over each non-empty set: (sets, MINIMA)."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    found = np.empty((MINIMA, len(sets)), np.uint32)
    hashed = np.empty_like(values)
    for i in range(MINIMA):
        np.multiply(values, _FACTORS[i], out=hashed)
        hashed += _SHIFTS[i]
        found[i] = np.minimum.reduceat(hashed, starts)
    return found.T


def packed(found: np.ndarray) -> np.ndarray:
    """The low bits of the minima, one plane for each bit: (sets, BITS * MINIMA / 64) words."""
    planes = [np.packbits((found >> np.uint32(b)) & np.uint32(1), axis=1) for b in range(BITS)]
    return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.uint64)


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures (last axis), without the matches that chance gives."""
    words = MINIMA // 64
    differ = a[..., :words] ^ b[..., :words]
    for plane in range(1, BITS):
        part = slice(plane * words, (plane + 1) * words)
        differ |= a[..., part] ^ b[..., part]
    same = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int32) / np.float32(MINIMA)
    chance = np.float32(0.5**BITS)
    return (same - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, (data, offsets) = batch.column(0), text_buffers(batch.column(1))
        for first, last in row_blocks(offsets):
            at = offsets[first : last + 1]
            sets = shingle_sets(data[at[0] : at[-1]], at - at[0])
            full = [i for i, s in enumerate(sets) if len(s)]
            signature, bands, content = ([None] * len(sets) for _ in range(3))
            if full:
                found = minima([sets[i] for i in full])
                grouped = found[:, : BANDS * BAND_ROWS].reshape(len(full), BANDS, BAND_ROWS).astype(np.uint64)
                keys = mixed((grouped * _IN_BAND).sum(axis=2, dtype=np.uint64) + _BAND_NAMES).view(np.int64)
                for i, low_bits, key in zip(full, packed(found), keys):
                    signature[i], bands[i], content[i] = low_bits.tobytes(), key, _content(sets[i])
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(first, last - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(content, pa.binary()),
                    pa.array(signature, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "content", "signature", "bands"],
            )


def _content(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a shingle set."""
    sums = [shingles.sum(dtype=np.uint64), mixed(shingles ^ np.uint64(0xABCDEF)).sum(dtype=np.uint64)]
    return np.array(sums, np.uint64).tobytes()


def _partners(signatures: np.ndarray, classes: np.ndarray, most: int | None):
    """Pairs (group, member, partner) among equally large groups, and how many were put off.

    Each member is paired with its ``most`` best estimated partners of other classes.
    """
    groups, size = classes.shape
    rows = max(1, min(size, (1 << 21) // size // max(1, min(groups, 64))))
    step = max(1, (1 << 21) // (rows * size))
    later = 0
    for g in range(0, groups, step):
        for r in range(0, size, rows):
            some = signatures[g : g + step]
            like = estimated(some[:, r : r + rows, None], some[:, None])
            like[classes[g : g + step, r : r + rows, None] == classes[g : g + step, None]] = -1
            fits = like >= SIMILAR_PERCENT / 100 - MARGIN
            if most and most < size:
                over = np.maximum(fits.sum(axis=2) - most, 0).sum()
                if over:
                    later += int(over)
                    best = np.argpartition(-like, most - 1, axis=2)[..., :most]
                    chosen = np.zeros_like(fits)
                    np.put_along_axis(chosen, best, True, axis=2)
                    fits &= chosen
            i, j, k = np.nonzero(fits)
            yield i + g, j + r, k, later
            later = 0


def _compare(most: int | None):
    """An Arrow function from band members to pairs of ids to confirm."""

    def compare(table: pa.Table) -> pa.Table:
        key, block = (table.column(c).to_numpy() for c in ("key", "block"))
        order = np.lexsort((block, key))
        key, block = key[order], block[order]
        ids, classes = (table.column(c).to_numpy()[order] for c in ("id", "class"))
        width = BITS * MINIMA // 64
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(-1, width)[order]
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (block[1:] != block[:-1])])
        sizes = np.diff(np.r_[starts, len(key)])
        band = table.column("band").to_numpy()[order]
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)[order]
        left, right, later = [], [], 0
        for size in np.unique(sizes[sizes > 1]):
            members = starts[sizes == size][:, None] + np.arange(size)
            for g, j, k, over in _partners(signatures[members], classes[members], most):
                one, two = members[g, j], members[g, k]
                if most is None:  # a pair comes from the first band that it shares, and from no other
                    first = (bands[one] == bands[two]).argmax(axis=1) == band[one]
                    one, two = one[first], two[first]
                left.append(ids[one])
                right.append(ids[two])
                later += over
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        # The count put off travels in a row of its own, which names no pair.
        return pa.table({
            "a": pa.array(list(pairs[:, 0]) + [None], pa.int64()),
            "b": pa.array(list(pairs[:, 1]) + [None], pa.int64()),
            "later": pa.array([0] * len(pairs) + [later], pa.int64()),
        })

    return compare


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffers(batch.column(1))
        sets = [s.view(np.int64) for s in shingle_sets(data, offsets)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``component`` (smallest id reachable over links) and ``kept``.

    Documents are linked if they share at least 75% of their distinct 5-word shingles. Null
    and empty texts are linked with nothing. Rows with the same id give a row each and count
    as one document; a row without an id stands alone. Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, content binary, signature binary, bands array<long>"
    all_docs = stored(texts.mapInArrow(_signatures, schema), "signatures")
    # Equal sets are one class from the start; its smallest id speaks for it.
    speakers = stored(
        all_docs.where("content is not null and id is not null").groupBy("content").agg(
            F.min_by(F.struct("signature", "bands"), "id").alias("s"), F.min("id").alias("id"),
        ).select("content", "id", "s.signature", "s.bands"), "speakers",
    )
    found = _components(texts, speakers)
    classes = speakers.join(found, speakers["id"] == found["node"], "left").select(
        F.col("content").alias("_content"), F.coalesce("component", "id").alias("_class")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("_class", "id"))
    return (
        all_docs.join(classes, F.col("content") == F.col("_content"), "left")
        .select("id", "n_shingles", component.alias("component"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))
    )


def _components(texts: DataFrame, speakers: DataFrame) -> DataFrame:
    """node, component for documents with links to others."""
    spark = texts.sparkSession
    members = speakers.select("id", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(shared, "key").select("key", "n", "band", "id"), "band-members")
    # The ids grow with the documents, so they are shuffled at every size, never broadcast.
    wanted = members.select("id").distinct().hint("merge")
    sets = stored(
        texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_sets, "id long, shingles array<long>"),
        "shingles",
    )
    signatures = speakers.select("id", "signature", "bands")
    links = spark.createDataFrame([], "src long, dst long")
    classes = spark.createDataFrame([], "node long, component long")
    blocks = F.ceil(F.col("n") / F.lit(BLOCK_MEMBERS)).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    for most in PARTNERS:
        known = signatures.join(classes, F.col("id") == F.col("node"), "left").select(
            "id", "signature", "bands", F.coalesce("component", "id").alias("class")
        )
        rows = (
            members.select("key", "band", "id", blocks.alias("blocks"), own.alias("own")).withColumn("other", other)
            .withColumn("block", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
            .select("key", "block", "band", "id").join(known, "id")
        )
        compared = stored(
            apply_by_key(rows, ["key", "block"], _compare(most), "a long, b long, later long"), "partners"
        )
        pairs = compared.where("a is not null").select("a", "b").distinct()
        new = stored(_confirmed(sets, stored(pairs, "pairs")), "links")
        links = links.unionByName(new)
        classes = connected_components(spark, links)
        if not compared.agg(F.sum("later")).first()[0]:
            break
    return classes


def _confirmed(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, as src, dst."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", common.alias("both"), (F.size("x") + F.size("y")).alias("sum"))
        .where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * SIMILAR_PERCENT)
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )
