"""Token counts of whole texts under a byte-level BPE tokenizer, huge texts in overlapping chunks.

A text longer than a chunk is encoded piece by piece, each piece starting some way back in the
one before. Where both have the same token at the same bytes, the first is left and the second
is followed. That splice gives the tokens of the undivided text:

- a row of tokens is the encoding of its text exactly if each two neighbours are the encoding of
  theirs, and every two neighbours of the spliced row are neighbours in one of the pieces;
- text is split into words before merging, and where a word ends depends only on what follows
  its last characters, which the second piece sees.

Where no token agrees, the next chunk starts further back, and in the end at the text's start.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.buffers import row_blocks, text_buffers

CHUNK_BYTES = 1 << 18
OVERLAP_BYTES = 1 << 10


@lru_cache(maxsize=1)
def _load(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and the number of bytes that each of its tokens covers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives every core a task
    parts = json.loads(definition)
    added = {token["id"]: len(token["content"].encode()) for token in parts["added_tokens"]}
    # In a byte-level vocabulary every character of a token stands for one byte.
    sizes = {i: len(token) for token, i in parts["model"]["vocab"].items()} | added
    covered = np.zeros(max(sizes) + 1, np.int64)
    covered[list(sizes)] = list(sizes.values())
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, covered


def count_in_chunks(
    data: bytes, encode: Callable[[str], list[int]], covered: np.ndarray, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES,
) -> int:
    """Tokens of UTF-8 ``data``, encoding about ``chunk`` bytes at a time."""

    def piece(start: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        end = min(end, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        ids = np.array(encode(data[start:end].decode()), np.int64)
        return ids, start + np.cumsum(covered[ids]), end

    total = 0
    ids, ends, reached = piece(0, chunk)
    first = 0  # tokens of this piece before it are counted
    while reached < len(data):
        back = overlap
        while True:
            # Starting at a token's end keeps runs of one character in step.
            start = _character_end(data, ends, reached - back)
            if start is None:
                return len(encode(data.decode()))
            following, places, end = piece(start, reached + chunk)
            _, mine, theirs = np.intersect1d(ends[first:], places, assume_unique=True, return_indices=True)
            same = np.flatnonzero(ids[first + mine] == following[theirs])
            if len(same):
                break
            back *= 2
        total += int(mine[same[-1]]) + 1
        first = int(theirs[same[-1]]) + 1
        ids, ends, reached = following, places, end
    return total + len(ids) - first


def _character_end(data: bytes, ends: np.ndarray, limit: int) -> int | None:
    """The last token end up to ``limit`` that is also a character's end."""
    for end in ends[: np.searchsorted(ends, limit, "right")][::-1]:
        if data[end] & 0xC0 != 0x80:
            return int(end)
    return None


def token_counts(docs: DataFrame, definition: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_bytes``, ``n_tokens`` and ``over_limit``, whether it has more than ``limit`` tokens.

    ``definition`` is the JSON of a byte-level BPE tokenizer. Begin, end and padding tokens do
    not count, and special tokens written in a text do, as one each. Null and empty texts have
    no tokens. Every row is counted by itself, so repeated ids and texts are no matter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, covered = _load(definition)

        def encode(text: str) -> list[int]:
            return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            sizes = np.diff(offsets)
            counts = np.zeros(len(sizes), np.int64)
            for first, last in row_blocks(offsets, CHUNK_BYTES):
                if sizes[first] > CHUNK_BYTES:  # such a row has a block of its own
                    counts[first] = count_in_chunks(data[offsets[first] : offsets[last]].tobytes(), encode, covered)
                else:
                    texts = batch.column(1).slice(first, last - first).fill_null("").to_pylist()
                    counts[first:last] = [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(counts)], [id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
