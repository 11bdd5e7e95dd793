"""Removing sentences and lines that other documents, or earlier parts of one, already hold.

Texts are cut into sentences at line ends and after sentence marks. A short sentence recurs by
chance, so it is compared together with as many neighbours as make up a unit of enough words,
once with those after it and once with those before it: a copied passage then goes whole,
whatever its sentences' lengths. Short lines are units too. Units are compared by the lower-cased
words in them, whatever white space parts these; the earliest occurrence, by document id and
place, stays, and later ones go with their original offsets on record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import Prefix, find_words, mixed, row_blocks, text_buffers
from quire.llm.suffixes import RANKED, REPEATED, cut_spans, settle, settle_groups
from quire.llm.tables import apply_by_key, stored

MIN_WORDS = 8  # of a unit, unless it is a whole line
_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ".!?"]] = True


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, start and end of every unit, offsets within the row. Units can overlap."""
    words = find_words(data, offsets)
    count = len(words.hash)
    if not count:
        return words.hash, words.start, words.start, words.start
    lines = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    new_line = np.ones(count, bool)
    new_line[1:] = lines[words.start[1:]] > lines[words.end[:-1]]
    new_line[words.first[:-1][np.diff(words.first) > 0]] = True
    new_sentence = new_line.copy()
    new_sentence[1:] |= _MARKS[data[words.end[:-1] - 1]]
    first, line = np.flatnonzero(new_sentence), np.flatnonzero(new_line)
    last, line_end = np.r_[first[1:], count], np.r_[line[1:], count]
    short = line_end - line < MIN_WORDS
    # From each sentence on to the first sentence end that is far enough, and back in the same way.
    on = np.searchsorted(last, first + MIN_WORDS)
    back = np.searchsorted(first, last - MIN_WORDS, "right") - 1
    begins = np.r_[first[on < len(last)], first[back[back >= 0]], line[short]]
    ends = np.r_[last[on[on < len(last)]], last[back >= 0], line_end[short]]
    begins, ends = np.divmod(np.unique(begins * (count + 1) + ends), count + 1)
    row = np.searchsorted(words.first, begins, "right") - 1
    inside = ends <= words.first[row + 1]
    begins, ends, row = begins[inside], ends[inside], row[inside]
    digest = mixed(Prefix.over(words.hash).hash(begins, ends))
    return digest, row, words.start[begins] - offsets[row], words.end[ends - 1] - offsets[row]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, (data, offsets) = batch.column(0).to_numpy(), text_buffers(batch.column(1))
        found = []
        for first, last in row_blocks(offsets):
            at = offsets[first : last + 1]
            digest, row, start, end = units(data[at[0] : at[-1]], at - at[0])
            found.append((digest, np.zeros(len(digest), np.uint64), ids[first + row], start, end))
        if found:
            yield settle(*(np.concatenate(x) for x in zip(*found)))


def without_repeated_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id``, ``n_bytes``, ``n_removed``, ``removed`` byte spans, and ``kept`` text.

    Null texts are empty; rows without an id, and texts without repeated units, stay whole. Rows
    that share an id count as copies of one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranked = texts.where("id is not null").mapInArrow(_digests, RANKED)
    later = stored(apply_by_key(ranked, ["rank"], settle_groups, RANKED), "repeated-units").where(F.col("state") == REPEATED)
    spans = later.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    schema = "id long, n_bytes long, n_removed long, removed array<struct<start:long,stop:long>>, kept binary"
    cut = texts.join(spans.hint("merge"), "id", "left").mapInArrow(cut_spans, schema)
    return cut.withColumn("kept", F.col("kept").cast("string"))
