"""Scoring texts with an online logistic mix of hashed-context bit predictors.

Texts are coded in units: a word with the white-space byte after it, or 15 bytes of a longer word.
Before each unit stands the class of the last telling word before it. Frequent words that share
texts with one another, but hardly with other such words, make up a class; mostly it is a language.
Bytes are predicted bit by bit. One predictor for each context length from 0 to 3 bytes of the unit
holds the bits seen after that context in a hashed table. Another one knows the counts after the
class and the whole unit so far, without hashing; it grows with the corpus. Their predictions are mixed in the
logistic domain by weights that a gate selects from the bit's place and the number of times that
the unit so far was seen, and an adaptive table refines the result by what came true at such
probabilities.

What a unit costs depends on it and its class only. So Spark counts the distinct units of all texts and
deals them out in ranges of their order. Units with a common beginning are then neighbours, and a
range needs from others only the counts after the beginnings of its first and last unit. No unit
is a beginning of another, which makes the costs those of a code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import IS_SPACE, LOWER_CASE, Prefix, Words, find_words, mixed, row_blocks, text_buffers
from quire.llm.tables import stored

BLOCK_BYTES = 1 << 21
UNIT = 16  # bytes at most, the first one for the class
MARKERS = 256  # frequent words that can tell a class
CLASSES = 8
APART = 0.25  # most of a class's first word's texts that may hold the first word of another
TELLING = 4.0  # times as often with the own class as with any other
ORDERS = 4  # hashed contexts of 0 to 3 bytes
PREDICTORS = ORDERS + 1  # the last one's context is the unit so far
SLOT_BITS = 20  # of each hashed table; there are few contexts of 3 bytes, whatever the corpus
END = 0xFF  # never occurs in UTF-8: stands for the end of a text and for what lies before a unit
UNITS_PER_RANGE = 1 << 18
LEVELS = 16  # of the times that a context was seen, in powers of two
UNSEEN = np.float32(0.05)  # added to the bits seen of either kind
STEPS = 33  # of probability in the refining table
# Words and units whose values every scoring task holds; rarer ones are looked up by a join.
FREQUENT = 1 << 19
LOG_TWO = float(np.log10(2))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = 8 * LEVELS * PREDICTORS
PRICED = "word boolean, key long, n long, seen long, value double"


class Units(NamedTuple):
    """Units of many texts in order: the bytes they lie in, classes, hashes, byte ranges, and each text's first unit."""

    line: np.ndarray
    kind: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _marked(words: Words, markers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which words are among the markers, and each one's place in them or its class."""
    keys, kinds = markers
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    slot = np.minimum(np.searchsorted(keys, words.hash), len(keys) - 1)
    found = np.flatnonzero(keys[slot] == words.hash)
    return found, kinds[slot[found]]


def find_units(data: np.ndarray, offsets: np.ndarray, words: Words, markers: tuple[np.ndarray, np.ndarray]) -> Units:
    """Cut texts, lower-cased and each followed by its end, after white space and after 15 bytes."""
    rows, most = len(offsets) - 1, UNIT - 1
    line = np.full(len(data) + rows, END, np.uint8)
    line[np.arange(len(data)) + np.repeat(np.arange(rows), np.diff(offsets))] = LOWER_CASE[data]
    stops = np.flatnonzero(IS_SPACE[line] | (line == END)) + 1
    begins = np.r_[0, stops[:-1]]
    pieces = -(-(stops - begins) // most)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(begins, pieces) + most * nth
    end = np.minimum(start + most, np.repeat(stops, pieces))
    first = np.searchsorted(start, offsets + np.arange(rows + 1))
    kind = np.zeros(len(start), np.int64)
    found, kinds = _marked(words, markers)
    if len(found):
        row = np.searchsorted(words.first, found, "right") - 1
        # A word counts once the white space after it is known too.
        last = np.searchsorted(words.end[found] + row, start) - 1
        kind = np.where((last >= 0) & (row[last] == np.repeat(np.arange(rows), np.diff(first))), kinds[last], 0)
    hashes = mixed(mixed(Prefix.of(line).hash(start, end)) + kind.astype(np.uint64))
    return Units(line, kind.astype(np.uint8), hashes, start, end, first)


def _binary(units: Units, chosen: np.ndarray) -> pa.Array:
    """The chosen units' classes and bytes."""
    start, size = units.start[chosen], units.end[chosen] - units.start[chosen] + 1
    place = np.minimum(start[:, None] + np.arange(-1, UNIT - 1), len(units.line) - 1)
    content = units.line[place]
    content[:, 0] = units.kind[chosen]
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    data = content[np.arange(UNIT) < size[:, None]]
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _counter(markers: tuple[np.ndarray, np.ndarray] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts distinct words, or with markers units, of each block of texts, in training texts and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            training = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last in row_blocks(offsets, BLOCK_BYTES):
                at = offsets[first : last + 1]
                text, rows, known = data[at[0] : at[-1]], at - at[0], training[first:last]
                found = find_words(text, rows)
                if markers is not None:
                    found = find_units(text, rows, found, markers)
                keys, where, place, seen = np.unique(found.hash, return_index=True, return_inverse=True, return_counts=True)
                n = np.bincount(place, np.repeat(known, np.diff(found.first)), len(keys)).astype(np.int64)
                columns = {"key": pa.array(keys.view(np.int64)), "n": pa.array(n), "seen": pa.array(seen)}
                if markers is not None:
                    columns["unit"] = _binary(found, where)
                yield pa.RecordBatch.from_pydict(columns)

    return count


def _companions(keys: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each two of the words, the number of texts that hold both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((len(keys), len(keys)))
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for first, last in row_blocks(offsets, BLOCK_BYTES):
                at = offsets[first : last + 1]
                words = find_words(data[at[0] : at[-1]], at - at[0])
                found, which = _marked(words, (keys, np.arange(len(keys))))
                holds = np.zeros((last - first, len(keys)), np.float32)
                holds[np.searchsorted(words.first, found, "right") - 1, which] = 1
                texts += holds.T @ holds
        pair = np.flatnonzero(texts)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pair), "n": pa.array(texts.ravel()[pair].astype(np.int64))})

    return count


def classes_of(texts: np.ndarray) -> np.ndarray:
    """The class of each word, from 1, or 0 where it tells none, by the texts that hold each two words."""
    held = np.maximum(np.diag(texts), 1)
    heads: list[int] = []
    for word in np.argsort(-held, kind="stable"):
        if len(heads) < CLASSES and all(texts[word, head] < APART * held[word] for head in heads):
            heads.append(int(word))
    shares = np.c_[np.zeros(len(held)), texts[:, heads] / held[heads]]
    best = np.sort(shares, axis=1)
    return np.where(best[:, -1] > TELLING * best[:, -2], np.argmax(shares, axis=1), 0)


def find_markers(texts: DataFrame, words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and classes of the telling words among the most frequent ones of ``words`` (key, n)."""
    top = words.where("n > 0").orderBy(F.desc("n"), "key").limit(MARKERS).select("key").toArrow()
    keys = np.sort(top.column("key").to_numpy().view(np.uint64))
    pairs = texts.mapInArrow(_companions(keys), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    together = np.zeros(len(keys) ** 2)
    together[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    kinds = classes_of(together.reshape(len(keys), -1)) if len(keys) else np.zeros(0, np.int64)
    return keys[kinds > 0], kinds[kinds > 0]


class Level(NamedTuple):
    """Distinct beginnings of units, all of one length.

    ``rows`` are the units that have one, ``node`` says which. For each beginning: its last byte,
    ``short`` (its class, the three bytes before it and itself), its count here, the context it extends, and how often that
    context was followed by the same first 0 to 8 bits anywhere.
    """

    rows: np.ndarray
    node: np.ndarray
    byte: np.ndarray
    short: np.ndarray
    n: np.ndarray
    context: np.ndarray
    same: np.ndarray


class Range:
    """Units of one range in order, as rows of bytes."""

    def __init__(self, units: pa.ChunkedArray, n: np.ndarray):
        column = pa.chunked_array(units).combine_chunks() if isinstance(units, list) else units.combine_chunks()
        _, ends, data = column.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(ends, np.int64, len(column) + 1)
        length = np.diff(offsets)
        bytes_ = np.zeros((len(column), UNIT), np.uint8)
        bytes_[np.arange(UNIT) < length[:, None]] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        halves = bytes_.view(">u8")
        self.order = np.lexsort((halves[:, 1], halves[:, 0]))
        self.bytes, self.length, self.n = bytes_[self.order], length[self.order], n[self.order]
        self.shared = np.r_[-1, np.argmax(self.bytes[1:] != self.bytes[:-1], axis=1)]

    def edges(self, depth: int) -> dict[bytes, int]:
        """The first ``depth`` bytes of the first and the last unit, and the row of that unit."""
        return {self.bytes[row, :depth].tobytes(): row for row in (0, len(self.n) - 1) if self.length[row] > depth}

    def levels(self, totals: dict[bytes, np.ndarray]) -> Iterator[Level]:
        """``totals``: counts by next byte, over all ranges, for contexts that other ranges share."""
        kind = self.bytes[:, 0].astype(np.uint64) << np.uint64(24)
        wide = np.pad(self.bytes[:, 1:], ((0, 0), (ORDERS, 0)), constant_values=END).astype(np.uint64)
        for depth in range(1, UNIT):
            rows = np.flatnonzero(self.length > depth)
            if not len(rows):
                return
            begins = self.shared[rows] <= depth
            first = np.flatnonzero(begins)
            at, node = rows[first], np.cumsum(begins) - 1
            n, byte = np.add.reduceat(self.n[rows], first), self.bytes[at, depth].astype(np.int64)
            context = np.cumsum(self.shared[at] < depth) - 1
            same = np.empty((9, len(n)), np.int64)
            for bits in range(9):
                group = context << 8 | byte >> (8 - bits)
                start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
                same[bits] = np.repeat(np.add.reduceat(n, start), np.diff(np.r_[start, len(n)]))
            for name, row in self.edges(depth).items():
                if name in totals:
                    here = context == context[node[np.searchsorted(rows, row)]]
                    for bits in range(9):
                        same[bits, here] = totals[name].reshape(1 << bits, -1).sum(axis=1)[byte[here] >> (8 - bits)]
            tail = kind[at]
            for back in range(1, ORDERS):
                tail = tail | wide[at, depth + ORDERS - 1 - back] << np.uint64(8 * (back - 1))
            yield Level(rows, node, byte, tail << np.uint64(8) | byte.astype(np.uint64), n, context, same)


def slots_of(short: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each bit of the bytes after short contexts: its place, its value, and its slot in each hashed table."""
    tail, byte, kind = short >> np.uint64(8), (short & np.uint64(0xFF)).astype(np.int64), np.uint64(0xFF << 24)
    names = [mixed((tail & (kind | np.uint64((1 << 8 * order) - 1))) + np.uint64(order << 56)) for order in range(ORDERS)]
    for place in range(8):
        step = mixed((byte >> (8 - place) | 1 << place).astype(np.uint64))
        slots = np.stack([((name + step) * _FACTOR) >> np.uint64(64 - SLOT_BITS) for name in names])
        yield place, byte >> (7 - place) & 1, slots.astype(np.int64)


def _summary(table: pa.Table) -> pa.Table:
    """Of a range: counts after the beginnings of its first and last unit, and bits by hashed slot."""
    units = Range(table.column("unit"), table.column("n").to_numpy())
    names, items, edge_counts = [], [], []
    short, short_counts = [], []
    for depth, level in enumerate(units.levels({}), 1):
        for name, row in units.edges(depth).items():
            here = level.context == level.context[level.node[np.searchsorted(level.rows, row)]]
            names += [name] * int(here.sum())
            items.append(level.byte[here])
            edge_counts.append(level.n[here])
        short.append(level.short)
        short_counts.append(level.n)
    distinct, place = np.unique(np.concatenate(short), return_inverse=True)
    counts = np.bincount(place, np.concatenate(short_counts), len(distinct)).astype(np.int64)
    seen = np.zeros((2, ORDERS << SLOT_BITS), np.int64)
    for _, bit, slots in slots_of(distinct):
        for value in (0, 1):
            some = bit == value
            for order in range(ORDERS):
                np.add.at(seen[value], slots[order, some] + (order << SLOT_BITS), counts[some])
    slot = np.flatnonzero(seen.any(axis=0))
    zeros, ones = np.concatenate([*edge_counts, seen[0, slot]]), np.concatenate([np.zeros(len(names), np.int64), seen[1, slot]])
    return pa.table({
        "part": pa.array(np.full(len(zeros), table.column("part")[0].as_py(), np.int32)),
        "context": pa.array(names + [None] * len(slot), pa.binary()),
        "item": pa.array(np.concatenate([*items, slot])), "zeros": pa.array(zeros), "ones": pa.array(ones),
    })


def _totals(edges: pa.Table) -> dict[bytes, np.ndarray]:
    found: dict[bytes, np.ndarray] = {}
    for name, byte, n in zip(*(edges.column(c).to_pylist() for c in ("context", "item", "n"))):
        found.setdefault(name, np.zeros(256, np.int64))[byte] = n
    return found


def stretched(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log-odds of a one after such counts; 0 where nothing was seen."""
    return np.log(ones.astype(np.float32) + UNSEEN) - np.log(zeros.astype(np.float32) + UNSEEN)


def predictions(level: Level, seen: np.ndarray, left_out: int, chunk: int, only: np.ndarray | None = None) -> Iterator[tuple]:
    """Chunks of a level's beginnings, or of some, with for each bit: place, value, gate, and log-odds by predictor.

    ``left_out`` is 1 to predict a training byte as if this one occurrence had not been counted.
    """
    distinct, which = np.unique(level.short, return_inverse=True)
    orders = np.arange(ORDERS)[:, None]
    hashed = [[seen[value].reshape(ORDERS, -1)[orders, slots] for value in (0, 1)] for _, _, slots in slots_of(distinct)]

    def bits(chosen: np.ndarray) -> Iterator[tuple]:
        same, byte, short = level.same[:, chosen], level.byte[chosen], which[chosen]
        for place in range(8):
            bit = byte >> (7 - place) & 1
            alike, other = same[place + 1] - left_out, same[place] - same[place + 1]
            own = np.where(bit, other, alike), np.where(bit, alike, other)
            off = np.float32(left_out) * (1 - bit).astype(np.float32), np.float32(left_out) * bit.astype(np.float32)
            zeros, ones = (
                np.vstack([hashed[place][value][:, short] - off[value], own[value].astype(np.float32)]) for value in (0, 1)
            )
            times = np.log2((alike + other + 1).astype(np.float32)).astype(np.int64)
            yield place, bit, place * LEVELS + np.minimum(times, LEVELS - 1), stretched(zeros, ones)

    wanted = np.arange(len(level.n)) if only is None else only
    for at in range(0, len(wanted), chunk):
        yield wanted[at : at + chunk], bits(wanted[at : at + chunk])


def _mixed_odds(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(np.einsum("on,no->n", inputs, weights), -16, 16)


def _step_of(total: np.ndarray) -> np.ndarray:
    return np.rint((total + 16) * ((STEPS - 1) / 32)).astype(np.int64)


def _starting_weights() -> np.ndarray:
    """The unit so far decides where it was seen before; elsewhere all predictors count alike."""
    weights = np.full((8, LEVELS, PREDICTORS), 1 / PREDICTORS)
    weights[:, 1:] = np.eye(PREDICTORS)[-1]
    return weights.reshape(-1, PREDICTORS)


def _learner(sent: Broadcast) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Learns weights online from a range, block after block, and counts what came true.

    Each step is scaled by the curvature met so far, since the predictors agree much of the time.
    The curvature of a bit counts as its error at least. So one frequent unit that was predicted
    wrong with confidence moves its log-odds by no more than 1, and cannot throw the weights off.
    """

    def learn(table: pa.Table, edges: pa.Table) -> pa.Table:
        weights = _starting_weights()
        curves = np.tile(500.0 * np.eye(PREDICTORS), (len(weights), 1, 1))
        refined, met = np.zeros((8, STEPS, 2)), np.zeros(len(weights))
        for level in Range(table.column("unit"), table.column("n").to_numpy()).levels(_totals(edges)):
            known = np.random.default_rng(0).permutation(np.flatnonzero(level.n))
            for chosen, steps in predictions(level, sent.value, 1, 1 << 14, known):
                counts = level.n[chosen].astype(np.float64)
                for place, bit, gate, inputs in steps:
                    total = _mixed_odds(inputs, weights[gate])
                    chance = 1 / (1 + np.exp(-total))
                    for own in np.unique(gate):
                        here = gate == own
                        odds, times, even = inputs[:, here].astype(np.float64), counts[here], chance[here]
                        error = bit[here] - even
                        curves[own] += (odds * np.maximum(even * (1 - even), np.abs(error)) * times) @ odds.T
                        weights[own] += np.linalg.solve(curves[own], odds @ (error * times))
                        met[own] += times.sum()
                    np.add.at(refined, (place, _step_of(total), bit), counts)
        shares = np.r_[np.repeat(met, PREDICTORS), np.ones(refined.size)]
        values = np.r_[weights.ravel() * np.repeat(met, PREDICTORS), refined.ravel()]
        return pa.table({"item": pa.array(np.arange(len(values))), "value": pa.array(values), "share": pa.array(shares)})

    return learn


def unit_bits(units: Range, totals: dict[bytes, np.ndarray], seen: np.ndarray, weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The cost in bits of each unit, in the order in which the range was given."""
    cost = np.zeros(len(units.n))
    for level in units.levels(totals):
        bits = np.zeros(len(level.n))
        for chosen, steps in predictions(level, seen, 0, 1 << 15):
            for place, bit, gate, inputs in steps:
                total = _mixed_odds(inputs, weights[gate])
                chance = (1 / (1 + np.exp(-total)) + chances[place, _step_of(total)]) / 2
                bits[chosen] -= np.log2(np.where(bit > 0, chance, 1 - chance))
        cost[units.order[level.rows]] += bits[level.node]
    return cost


def _pricer(sent: Broadcast, weights: np.ndarray, chances: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def price(table: pa.Table, edges: pa.Table) -> pa.Table:
        units = Range(table.column("unit"), table.column("n").to_numpy())
        value = unit_bits(units, _totals(edges), sent.value, weights, chances) * -LOG_TWO
        return pa.table({
            "word": pa.array(np.zeros(len(value), bool)), "key": table.column("key"), "n": table.column("n"),
            "seen": table.column("seen"), "value": pa.array(value),
        })

    return price


def priced_units(units: DataFrame) -> DataFrame:
    """``units`` (key, unit, n in training, seen in all) with the log10 probability of each as ``value``."""
    spark = units.sparkSession
    ranges = 1 + units.count() // UNITS_PER_RANGE
    dealt = units.repartitionByRange(ranges, "unit").withColumn("part", F.spark_partition_id())
    ranged = stored(dealt.select("part", "key", "unit", "n", "seen"), "unit-ranges")
    summary = "part int, context binary, item long, zeros long, ones long"
    found = stored(ranged.groupBy("part").applyInArrow(_summary, summary), "unit-contexts")
    edges = found.where("context is not null")
    shared = edges.groupBy("context", "item").agg(F.sum("zeros").alias("n"))
    own_edges = stored(edges.select("part", "context").distinct().join(shared, "context"), "shared-contexts")
    slots = found.where("context is null").groupBy("item").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    table = slots.toArrow()  # a row for each slot at most
    seen = np.zeros((2, ORDERS << SLOT_BITS), np.float32)
    for value, name in enumerate(("zeros", "ones")):
        seen[value, table.column("item").to_numpy()] = table.column(name).to_numpy()
    sent = spark.sparkContext.broadcast(seen)
    both = ranged.groupBy("part").cogroup(own_edges.groupBy("part"))
    learned = both.applyInArrow(_learner(sent), "item long, value double, share double").groupBy("item")
    values = np.zeros(_WEIGHTS + 16 * STEPS)
    values[:_WEIGHTS] = _starting_weights().ravel()
    for item, value, share in learned.agg(F.sum("value"), F.sum("share")).collect():
        if item >= _WEIGHTS:
            values[item] = value
        elif share:
            values[item] = value / share
    refined = values[_WEIGHTS:].reshape(8, STEPS, 2)
    even = 1 / (1 + np.exp(-np.linspace(-16, 16, STEPS)))
    chances = (refined[..., 1] + even) / (refined.sum(axis=-1) + 1)
    return both.applyInArrow(_pricer(sent, values[:_WEIGHTS].reshape(-1, PREDICTORS), chances), PRICED)


def _scorer(sent: Broadcast, markers: tuple[np.ndarray, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums the values of frequent words and units by text, and lists the rare ones."""

    def looked_up(hashes: np.ndarray, first: np.ndarray, table: tuple) -> tuple:
        keys, values, known = table
        distinct, which = np.unique(hashes, return_inverse=True)
        slot = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
        found = keys[slot] == distinct
        sums = np.concatenate([[0.0], np.cumsum(np.where(found, values[slot], 0.0)[which])])[first]
        hits = np.concatenate([[0], np.cumsum((found & known[slot])[which])])[first]
        rare = ~found[which]
        ends = np.concatenate([[0], np.cumsum(rare)])[first].astype(np.int32)
        return np.diff(sums), np.diff(hits), pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last in row_blocks(offsets, BLOCK_BYTES):
                at = offsets[first : last + 1]
                text, rows = data[at[0] : at[-1]], at - at[0]
                words = find_words(text, rows)
                units = find_units(text, rows, words, markers)
                base, known, rare_words = looked_up(words.hash, words.first, sent.value[True])
                total, _, rare_units = looked_up(units.hash, units.first, sent.value[False])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(2).slice(first, last - first), batch.column(0).slice(first, last - first),
                        pa.array(np.diff(words.first)), pa.array(known), pa.array(base), pa.array(total), pa.array(np.diff(rows)),
                        rare_words, rare_units,
                    ],
                    ["id", "row", "words", "known", "base", "score", "bytes", "rare_words", "rare_units"],
                )

    return score


def _frequent(priced: DataFrame, least: float) -> dict[bool, tuple]:
    """Sorted keys, their values and whether training texts hold them, of words and of units."""
    table = priced.where(F.col("seen") >= least).select("word", "key", "value", F.col("n") > 0).toArrow()
    word, key, value, known = (c.to_numpy() for c in table.columns)
    found = {}
    for kind in (True, False):
        own = np.flatnonzero(word == kind)
        own = own[np.argsort(key[own].view(np.uint64))]
        # A last entry that no hash equals but by chance keeps empty tables searchable.
        keys = np.r_[key[own].view(np.uint64), np.uint64(2**64 - 1)]
        found[kind] = keys, np.r_[value[own], 0.0], np.r_[known[own], False].astype(bool)
    return found


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all rows after learning from those where ``training`` holds.

    Returns per row: id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies),
    ``score`` (log10 probability of the whole text under the mix) and ``bits_per_byte``. Null
    texts are empty; they still have an end. Without training rows every bit has an even chance.
    """
    spark, learned_from = docs.sparkSession, F.coalesce(training, F.lit(False))
    marked = docs.select(F.col(text_col).alias("text"), learned_from.alias("training"))
    sums = F.sum("n").alias("n"), F.sum("seen").alias("seen")
    words = stored(marked.mapInArrow(_counter(None), "key long, n long, seen long").groupBy("key").agg(*sums), "word-counts")
    markers = find_markers(marked.where("training").select("text"), words)
    found = marked.mapInArrow(_counter(markers), "key long, n long, seen long, unit binary")
    units = stored(found.groupBy("key", "unit").agg(*sums), "unit-counts")
    ends = docs.where(learned_from).count()
    known = words.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, total = known[0] + (ends > 0), known[1] + ends

    def value(count: Column) -> Column:
        return F.log10((count + 0.5) / F.lit(total + 0.5 * (distinct + 1)))

    priced = stored(
        priced_units(units)
        .unionByName(words.select(F.lit(True).alias("word"), "key", "n", "seen", value(F.col("n")).alias("value"))), "text-values",
    )
    # The most frequent words and units, as whole powers of two of their counts, within FREQUENT.
    least, room = 2.0**63, FREQUENT
    size = F.floor(F.log2("seen")).cast("int").alias("size")
    for power, rows in sorted(priced.groupBy(size).count().collect(), reverse=True):
        room -= rows
        if room < 0:
            break
        least = 2.0**power
    sent = spark.sparkContext.broadcast(_frequent(priced, least))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    schema = (
        f"id {docs.schema[id_col].dataType.simpleString()}, row long, words long, known long, base double, score double, "
        "bytes long, rare_words array<long>, rare_units array<long>"
    )
    scored = stored(texts.mapInArrow(_scorer(sent, markers), schema), "text-scores")
    rare = scored.select("row", F.lit(True).alias("word"), F.explode("rare_words").alias("key")).unionByName(
        scored.select("row", F.lit(False).alias("word"), F.explode("rare_units").alias("key"))
    )
    rest = (
        rare.join(priced.where(F.col("seen") < least), ["word", "key"]).groupBy("row").agg(
            F.count(F.when(F.col("word") & (F.col("n") > 0), 1)).alias("more"),
            F.sum(F.when(F.col("word"), F.col("value")).otherwise(0.0)).alias("rest_base"),
            F.sum(F.when(F.col("word"), 0.0).otherwise(F.col("value"))).alias("rest_score"),
        )
    )
    score = F.col("score") + F.coalesce("rest_score", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest_base", F.lit(0.0)) + value(F.lit(ends))).alias("base_score"), score.alias("score"),
        (score / (-LOG_TWO * (F.col("bytes") + 1))).alias("bits_per_byte"),
    )
