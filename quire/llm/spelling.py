"""Grouping spelling variants: words one edit apart, found by products of letter-count blocks.

A word is a vector of letter counts. One inserted, deleted or replaced letter moves it by a
squared distance of at most two, which a NumPy product of two blocks of vectors gives for all
their pairs at once. So that only promising blocks meet, the alphabet is split in four: an edit
touches at most two of the parts, so near words have equal counts in the other two. Words are
grouped by the counts in every two parts and sorted by length, and only blocks of adjacent
lengths are multiplied. Pairs that pass are compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import mixed, text_buffers
from quire.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Counted letters by code point modulo 32; letters with marks share a count with plain ones.
LETTERS = 32
# Parts of the alphabet that hold about as many letters of a text each.
PARTS = ("ehmkvx", "tsldyz", "aiupbj", "onrcgfwq")
PART_OF = np.arange(LETTERS) % len(PARTS)
for _part, _letters in enumerate(PARTS):
    PART_OF[[ord(letter) % 32 for letter in _letters]] = _part
PAIRS_OF_PARTS = list(combinations(range(len(PARTS)), 2))

ROWS = 512  # height of a block; the other one is COLUMNS high
COLUMNS = 4096
GROUP_ROWS = 1 << 17  # about as many a task holds at once
LARGEST_BUCKET = 50_000  # words of equal keys that are compared in one task


class Spellings:
    """Some words as arrays: letters as single bytes, letter counts, and a hash of each part's counts."""

    def __init__(self, words: pa.Array):
        data, offsets = text_buffers(words)
        two = data == 0xC3  # the first byte of U+00C0 to U+00FF, which the second one tells apart
        self.letters = np.where(data >= 0x80, data + 0x40, data)[~two].astype(np.uint8)
        self.start = offsets - np.r_[0, np.cumsum(two)][offsets]
        self.size = np.diff(self.start)
        row = np.repeat(np.arange(len(words)), self.size)
        counts = np.bincount(row * LETTERS + self.letters % LETTERS, minlength=len(words) * LETTERS)
        self.counts = counts.reshape(-1, LETTERS)
        weights = mixed(np.arange(1, LETTERS + 1, dtype=np.uint64))
        self.parts = np.stack(
            [self.counts[:, PART_OF == part].astype(np.uint64) @ weights[PART_OF == part] for part in range(len(PARTS))], axis=1
        )

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether a[i] becomes b[i] by one inserted or replaced letter; b[i] is as long or longer by one."""
        shorter = self.size[a]
        ahead = self._common(self.start[a], self.start[b], shorter, 1)
        behind = self._common(self.start[a + 1] - 1, self.start[b + 1] - 1, shorter - ahead, -1)
        return ahead + behind == shorter - (self.size[b] == shorter)

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many letters agree from positions ``a`` and ``b`` on, in the direction of ``step``."""
        length = np.zeros(len(a), np.int64)
        open_pairs = np.flatnonzero(most > 0)
        while len(open_pairs):
            at = length[open_pairs] * step
            open_pairs = open_pairs[self.letters[a[open_pairs] + at] == self.letters[b[open_pairs] + at]]
            length[open_pairs] += 1
            open_pairs = open_pairs[length[open_pairs] < most[open_pairs]]
        return length


def _keys(batches):
    """Every word once for each two parts of the alphabet, with a hash of its letters in them."""
    for batch in batches:
        parts = Spellings(batch.column(0)).parts
        for number, (i, j) in enumerate(PAIRS_OF_PARTS):
            key = mixed(mixed(parts[:, i] + np.uint64(number)) + parts[:, j])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(key), number, np.int8)), pa.array(key.view(np.int64))],
                ["word", "n", "pair", "key"],
            )


def _near_pairs(table: pa.Table) -> pa.Table:
    """Pairs of near words with equal keys, each in both directions."""
    words = Spellings(table["word"])
    _, bucket = np.unique(np.stack([table[c].to_numpy() for c in ("key", "row_part", "column_part")]), axis=1, return_inverse=True)
    part, pair = table["part"].to_numpy(), table["pair"].to_numpy()
    across = table["row_part"].to_numpy() != table["column_part"].to_numpy()
    longest = int(words.size.max())
    place = bucket.ravel() * (longest + 3) + words.size
    order = np.argsort(place, kind="stable")
    place = place[order]
    until = np.searchsorted(place, place + 2)  # where its bucket, or the next length in it, ends
    counts = words.counts[order].astype(np.float32 if longest < 2048 else np.float64)  # exact in both
    norms = (counts**2).sum(axis=1)
    found = []
    for top in range(0, len(order), ROWS):
        rows = slice(top, min(top + ROWS, len(order)))
        for left in range(top, int(until[rows][-1]), COLUMNS):
            columns = slice(left, min(left + COLUMNS, int(until[rows][-1])))
            distance = norms[rows, None] + norms[columns] - 2 * (counts[rows] @ counts[columns].T)
            a, b = np.nonzero(distance <= 2)
            a, b = a + top, b + left
            inside = (b > a) & (b < until[a])
            a, b = order[a[inside]], order[b[inside]]
            # Words that agree in more than two parts meet several times; the first time counts.
            agree = np.argsort(words.parts[a] != words.parts[b], axis=1, kind="stable")[:, :2]
            own = (agree == np.array(PAIRS_OF_PARTS)[pair[a]]).all(axis=1) & (~across[a] | (part[a] != part[b]))
            a, b = a[own], b[own]
            near = words.one_edit(a, b)
            found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    one, other = np.r_[a, b], np.r_[b, a]
    return pa.table({"word": table["word"].take(one), "near": table["word"].take(other), "near_n": table["n"].take(other)})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words one edit apart, in both directions.

    ``words`` has distinct ``word`` of letters up to U+00FF and their counts ``n``. Buckets of
    more than ``LARGEST_BUCKET`` words are split, and every two splits meet in a task of their own.
    """
    keyed = stored(words.select("word", "n").mapInArrow(_keys, "word string, n long, pair byte, key long"), "word-keys")
    splits = F.ceil(F.col("count") / LARGEST_BUCKET).cast("int")
    large = keyed.groupBy("key").count().where(F.col("count") > LARGEST_BUCKET).select("key", splits.alias("splits"))
    dealt = keyed.join(large, "key", "left").withColumn("splits", F.coalesce("splits", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("word"), "splits").cast("int"))
    meeting = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("with_part")).select(
        "word", "n", "pair", "key", "part",
        F.least("part", "with_part").alias("row_part"), F.greatest("part", "with_part").alias("column_part"),
    )
    groups = max(1, keyed.count() // GROUP_ROWS)
    group = F.pmod(F.xxhash64("key", "row_part", "column_part"), F.lit(groups))
    return meeting.groupBy(group).applyInArrow(_near_pairs, "word string, near string, near_n long")


def letter_runs(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 7) -> DataFrame:
    """``id`` and ``word`` for every run of at least ``shortest`` letters up to U+00FF, A-Z lower-cased.

    Null texts have none.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    found = texts.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", UPPER, LOWER))


def count_words(runs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word`` and ``n``, its rows, for words that are long and frequent enough."""
    counts = runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= fewest)


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word's usual ``form`` and the ``root`` that forms lead to.

    ``words`` has distinct ``word`` and counts ``n``. A word's form is its most frequent near
    word, ties going to the first in code-point order, if that is at least ``ratio`` times as
    frequent; else null. Also returns ``n_near``, the number of near words, and ``form_n``. A
    word without a form is its own root. Without words the result is empty.
    """
    words = stored(words.where("word is not null"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each step doubles how far a link reaches. Counts grow by ``ratio`` from link to link, so few are needed.
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if links.where("next is not null").isEmpty():
            break
        links = links.drop("next")
    return formed.join(links.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
