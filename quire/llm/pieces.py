"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Text is cut where no merge can reach across: before white space, around characters that the
vocabulary lacks, and in long words between characters that no piece holds side by side. All units of a block of text are merged together in numpy: every round
takes the best merge of each unit's agenda, skipping candidates by a keyed hash; a skipped one
is gone for good, in units of any length. A unit's key
comes from the seed, its document's id and copy number and its place in the text, so the same
word is split anew wherever it occurs, and a rerun with the same seed gives the same pieces.
Units repeat, so each distinct one is first merged without dropout, and every occurrence that
skips none of those merges shares the result. Without dropout the pieces are those of the
SentencePiece library.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import mixed, row_blocks, text_buffers

BLOCK_BYTES = 1 << 20
SPACE_PIECE = "▁"
LONGEST_TOGETHER = 64  # longer units are merged one at a time
LAST = np.iinfo(np.int32).max  # priority of what cannot be merged
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """A BPE model with byte fallback as arrays, which tasks get with their function."""

    characters: np.ndarray  # piece id by code point, -1 for unknown ones
    pairs: np.ndarray  # open-addressing table of left << 32 | right, -1 where empty
    merges: np.ndarray  # beside it: the merged piece
    priorities: np.ndarray  # by piece id; lower is merged first
    first_byte: int  # id of the piece for byte 0; the others follow
    neighbours: np.ndarray  # sorted pairs of code points (first << 32 | second) that some piece holds side by side
    contents: np.ndarray  # bytes of all pieces, one after the other
    ends: np.ndarray  # offsets of the pieces in it

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(count)]
        plain = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ids = {names[i]: i for i in plain}
        first_byte = next(i for i in range(count) if model.is_byte(i))
        characters = np.full(0x110000, -1, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                characters[ord(name)] = i
        characters[ord(" ")] = characters[ord(SPACE_PIECE)]
        characters[ord(SPACE_PIECE)] = -1  # in a text it is not a space, and must not come back as one
        scores = np.array([model.get_score(i) for i in range(count)])
        merges = {
            ids[name[:k]] << 32 | ids[name[k:]]: i
            for name, i in ids.items() for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids
        }
        size = 1 << (len(merges) * 4).bit_length()
        pairs, merged = np.full(size, -1, np.int64), np.full(size, -1, np.int32)
        slots = _slot(np.array(list(merges), np.int64), size)
        for key, slot in zip(merges, slots.tolist()):
            while pairs[slot] >= 0:
                slot = (slot + 1) % size
            pairs[slot], merged[slot] = key, merges[key]
        contents = [bytes([i - first_byte]) if model.is_byte(i) else names[i].replace(SPACE_PIECE, " ").encode()
                    for i in range(count)]
        texts = [name.replace(SPACE_PIECE, " ") for name in ids]
        neighbours = np.array(sorted({ord(a) << 32 | ord(b) for text in texts for a, b in zip(text, text[1:])}), np.int64)
        return cls(characters, pairs, merged, np.unique(-scores, return_inverse=True)[1].astype(np.int32), first_byte, neighbours,
                   np.frombuffer(b"".join(contents), np.uint8), np.cumsum([0] + [len(c) for c in contents]))

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges to, -1 for none."""
        key = left.astype(np.int64) << 32 | right
        slot = _slot(key, len(self.pairs))
        found = np.where(self.pairs[slot] == key, self.merges[slot], -1)
        open_ = np.flatnonzero((self.pairs[slot] != key) & (self.pairs[slot] >= 0) & (left >= 0) & (right >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.pairs)
            there = self.pairs[slot[open_]]
            hit = there == key[open_]
            found[open_[hit]] = self.merges[slot[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return found


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * _STEP) >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)


def _merged_together(
    units: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary, skipped: int, path: list | None = None,
) -> np.ndarray:
    """Merge rows of piece ids, padded with -1, until no row has a candidate left.

    ``path``, if given, gets the rows of every turn, where their merges begin, and the merged pieces.
    """
    units = np.concatenate([units, np.full((len(units), 1), -1, np.int32)], axis=1)
    begins = np.broadcast_to(np.arange(units.shape[1], dtype=np.uint8), units.shape).copy()
    done = np.full_like(units, -1)
    active = np.arange(len(units))
    columns = np.arange(units.shape[1] - 1)
    merged = np.full((len(units), len(columns)), -1, np.int32)
    there = units[:, 1:] >= 0
    merged[there] = vocabulary.merge_of(units[:, :-1][there], units[:, 1:][there])
    while True:
        order = np.where(merged >= 0, vocabulary.priorities[merged], LAST)
        best = order.argmin(axis=1)
        open_ = np.flatnonzero(order[np.arange(len(units)), best] < LAST) if skipped else []
        while len(open_):  # those whose best candidate is skipped take the next one
            at = best[open_]
            open_ = open_[_draw(keys[open_], begins[open_, at], merged[open_, at]) < skipped]
            order[open_, best[open_]] = LAST
            best[open_] = order[open_].argmin(axis=1)
            open_ = open_[order[open_, best[open_]] < LAST]
        more = order[np.arange(len(units)), best] < LAST
        done[active[~more]] = units[~more]
        if not more.any():
            break
        active, units, begins, keys, best, merged = (x[more] for x in (active, units, begins, keys, best, merged))
        rows = np.arange(len(units))
        piece = merged[rows, best]
        if path is not None:
            path.append((active, begins[rows, best], piece))
        after = columns > best[:, None]
        units[:, :-1] = np.where(after, units[:, 1:], units[:, :-1])
        units[rows, best] = piece
        units[:, -1] = -1
        begins[:, :-1] = np.where(after, begins[:, 1:], begins[:, :-1])
        merged[:, :-1] = np.where(after[:, :-1], merged[:, 1:], merged[:, :-1])
        merged[:, -1] = -1
        merged[rows, best] = vocabulary.merge_of(piece, units[rows, best + 1])
        inner = np.flatnonzero(best)
        merged[inner, best[inner] - 1] = vocabulary.merge_of(units[inner, best[inner] - 1], piece[inner])
    return done[:, :-1]


def _skipping(unit: np.ndarray, keys: np.ndarray, path: list, skipped: int) -> np.ndarray:
    """The occurrences that skip a merge on the path of their distinct unit."""
    found = [np.zeros(0, np.int64)]
    if not path:
        return found[0]
    merging, at, piece = (np.concatenate(x) for x in zip(*path))
    order = np.argsort(merging, kind="stable")  # each unit's merges stay in their order
    at, piece = at[order], piece[order]
    merges = np.bincount(merging, minlength=unit.max() + 1)
    first = np.cumsum(merges) - merges
    here = np.arange(len(unit))
    for turn in range(merges.max()):
        here = here[merges[unit[here]] > turn]
        step = first[unit[here]] + turn
        skips = _draw(keys[here], at[step], piece[step]) < skipped
        found.append(here[skips])
        here = here[~skips]
    return np.concatenate(found)


def _draw(keys: np.ndarray, at: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """A number below 2**32 for the merge that gives a piece at a place: once skipped, it stays so."""
    return mixed(keys + at.astype(np.uint64) * _STEP ^ (merged.astype(np.uint64) << np.uint64(20))) >> np.uint64(32)


def _merged_alone(unit: np.ndarray, key: int, vocabulary: Vocabulary, skipped: int) -> np.ndarray:
    """Merge one long unit with a heap as agenda."""
    piece = unit.tolist()
    after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))

    def candidates(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        merged = vocabulary.merge_of(left, right)
        keep = merged >= 0
        if skipped:
            keep &= _draw(np.uint64(key), at, merged) >= skipped
        return list(zip(*(x[keep].tolist() for x in (vocabulary.priorities[merged], at, left, right, merged))))

    agenda = candidates(np.arange(len(unit) - 1), unit[:-1], unit[1:])
    heapq.heapify(agenda)
    while agenda:
        _, at, left, right, merged = heapq.heappop(agenda)
        other = after[at]
        if piece[at] != left or other >= len(piece) or piece[other] != right:
            continue
        piece[at], piece[other] = merged, -1
        after[at] = after[other]
        if after[at] < len(piece):
            before[after[at]] = at
        near = [(a, after[a]) for a in (before[at], at) if a >= 0 and after[a] < len(piece)]
        if near:
            starts, left, right = (np.array(x) for x in ([a for a, _ in near], [piece[a] for a, _ in near], [piece[b] for _, b in near]))
            for new in candidates(starts, left, right):
                heapq.heappush(agenda, new)
    return np.array([p for p in piece if p >= 0], np.int32)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def encode_block(
    data: np.ndarray, offsets: np.ndarray, row_keys: np.ndarray, vocabulary: Vocabulary, dropout: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all rows and the row offsets into them. An empty text has no pieces.

    The dropout of a row follows from its 64-bit key.
    """
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    firsts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    full = np.flatnonzero(np.diff(firsts))
    code = np.insert(code, firsts[full], ord(" "))  # the model puts a space before every text
    sizes = np.diff(firsts)
    sizes[full] += 1
    row_start = np.concatenate([[0], np.cumsum(sizes)])
    if not len(code):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    ids = vocabulary.characters[code]
    space = code == ord(" ")
    begins = np.ones(len(code), bool)
    begins[1:] = (space[1:] & ~space[:-1]) | (ids[1:] < 0) | (ids[:-1] < 0)
    begins[row_start[:-1][full]] = True
    start = np.flatnonzero(begins)
    size = np.diff(np.r_[start, len(code)])
    long = size > LONGEST_TOGETHER
    if long.any():  # most scripts without spaces fall apart where no piece holds two characters side by side
        inside = _ragged(start[long] + 1, size[long] - 1)
        pairs = code[inside - 1].astype(np.int64) << 32 | code[inside]
        begins[inside[~np.isin(pairs, vocabulary.neighbours)]] = True
        start = np.flatnonzero(begins)
        size = np.diff(np.r_[start, len(code)])
    hashes = np.add.reduceat(mixed(code + (_ragged(np.zeros(len(start), np.int64), size).astype(np.uint64) << np.uint64(32))), start)
    first_unit = np.searchsorted(start, row_start)
    _, example, unit = np.unique(hashes, return_index=True, return_inverse=True)
    path: list = []
    pieces, counts = _encode_units(code, ids, start[example], size[example], np.zeros(len(example), np.uint64), vocabulary, 0, path if dropout else None)
    if dropout:
        skipped, units_of = int(dropout * 2**32), np.diff(first_unit)
        place = np.arange(len(start)) - np.repeat(first_unit[:-1], units_of)
        keys = mixed(np.repeat(mixed(row_keys.astype(np.uint64)), units_of) + place.astype(np.uint64) * _STEP)
        long = np.flatnonzero((size > LONGEST_TOGETHER) & (ids[start] >= 0))
        own = np.concatenate([_skipping(unit, keys, path, skipped), long])
        if len(own):
            more, sizes = _encode_units(code, ids, start[own], size[own], keys[own], vocabulary, skipped)
            unit[own] = len(counts) + np.arange(len(own))
            pieces, counts = np.concatenate([pieces, more]), np.concatenate([counts, sizes])
    places = np.cumsum(counts) - counts
    taken = counts[unit]
    totals = np.concatenate([[0], np.cumsum(taken)])
    return pieces[_ragged(places[unit], taken)], totals[first_unit]


def _encode_units(
    code, ids, start, size, keys, vocabulary: Vocabulary, skipped: int, path: list | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of units, one after the other, and how many each has; ``path`` gets the merges of all but long ones."""
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # units, their counts, their pieces
    unknown = ids[start] < 0
    for u in np.flatnonzero(unknown):
        raw = np.frombuffer(chr(code[start[u]]).encode("utf-8"), np.uint8).astype(np.int32) + vocabulary.first_byte
        parts.append((np.array([u]), np.array([len(raw)]), raw))
    for low, high in ((0, 6), (6, 10), (10, 16), (16, 24), (24, 40), (40, LONGEST_TOGETHER)):
        some = np.flatnonzero(~unknown & (size > low) & (size <= high))
        if len(some):
            columns = np.arange(high)
            inside = columns < size[some][:, None]
            rows = np.where(inside, ids[np.minimum(start[some][:, None] + columns, len(ids) - 1)], -1)
            steps: list | None = None if path is None else []
            rows = _merged_together(rows, keys[some], vocabulary, skipped, steps)
            if path is not None:
                path += [(some[active], at, piece) for active, at, piece in steps]
            parts.append((some, (rows >= 0).sum(axis=1), rows[rows >= 0]))
    for u in np.flatnonzero(~unknown & (size > LONGEST_TOGETHER)):
        own = _merged_alone(ids[start[u] : start[u] + size[u]], int(keys[u]), vocabulary, skipped)
        parts.append((np.array([u]), np.array([len(own)]), own))
    units, counts, pieces = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(units)
    places = (np.cumsum(counts) - counts)[order]
    return pieces[_ragged(places, counts[order])], counts[order]


def decode_block(pieces: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the row offsets into them; the space before each text is taken off."""
    sizes = np.diff(vocabulary.ends)[pieces]
    data = vocabulary.contents[_ragged(vocabulary.ends[pieces], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
    full = np.diff(ends) > 0
    return np.delete(data, ends[:-1][full]), ends - np.concatenate([[0], np.cumsum(full)])


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
    copy_col: str | None = None,
) -> DataFrame:
    """Per row: id, ``pieces`` (ids) and ``lossless``, whether decoding them gave the text again.

    Null and empty texts have no pieces. Rows that share an id are split alike, unless
    ``copy_col`` names a column that numbers them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            row_keys = batch.column(2).to_numpy()
            for first, last in row_blocks(offsets, BLOCK_BYTES):
                at = offsets[first : last + 1]
                text, rows = data[at[0] : at[-1]], at - at[0]
                pieces, ends = encode_block(text, rows, row_keys[first:last], vocabulary, dropout)
                back, places = decode_block(pieces, ends, vocabulary)
                same = np.ones(last - first, bool)
                if not (np.array_equal(back, text) and np.array_equal(places, rows)):
                    same = [np.array_equal(back[a:b], text[c:d]) for a, b, c, d in zip(places, places[1:], rows, rows[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces, pa.int32())), pa.array(same)],
                    [id_col, "pieces", "lossless"],
                )

    row_key = F.xxhash64(F.lit(seed), id_col, *([copy_col] if copy_col else [])).alias("_key")
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, row_key).mapInArrow(encode, f"`{id_col}` {kind}, pieces array<int>, lossless boolean")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id") -> DataFrame:
    """Per row of ids and ``pieces``: the id and the ``text``; null pieces give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1).fill_null([])
            data, ends = decode_block(lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths())], vocabulary)
            texts = [data[a:b].tobytes().decode("utf-8") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "pieces").mapInArrow(decode, f"`{id_col}` {kind}, text string")
