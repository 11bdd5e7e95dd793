"""Removing byte strings that repeat anywhere in a corpus, by 64-bit ranks of the strings.

Equal strings get equal ranks wherever they are seen, because a rank is a hash. A rank for every
byte would be many times the corpus, and so would rounds of prefix doubling, which rank all
positions again and again. So a sample of positions that depends on the text alone is ranked
first. Each 100-byte string is named by its anchor, the 36-byte string in it with the smallest
hash; equal strings have equal anchors. Neighbouring strings share anchors: about one row for
33 bytes stands for them, with the rank of the anchor and the rank of everything those strings
cover. Only where the first recurs and the second does not, at the edges of a repeated passage,
are single positions ranked, by the hashes of their 100 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.buffers import BLOCK_BYTES, Prefix, mixed, row_blocks, text_buffers
from quire.llm.tables import apply_by_key, stored

LENGTH = 100
ANCHOR = 36
HALF = LENGTH // 2

REPEATED, OPEN = 1, 2
RANKED = "rank long, next long, id long, start long, stop long, state int"
_MORE = np.uint64(0xD6E8FEB86659FD93)


def ranked_rows(rank, following, ids, start, stop, state) -> pa.RecordBatch:
    columns = [x.view(np.int64) if x.dtype == np.uint64 else x for x in (rank, following, ids, start, stop)]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, pa.int64()) for x in columns] + [pa.array(state, pa.int32())],
        ["rank", "next", "id", "start", "stop", "state"],
    )


def _anchored(block: np.ndarray, offsets: np.ndarray):
    """Runs of neighbouring strings with one anchor: rank, rank of all they cover, row, first, last start."""
    prefix, size = Prefix.of(block), len(block)
    at = np.arange(size - ANCHOR + 1)
    ranks = mixed(prefix.hash(at, at + ANCHOR))
    least = (ranks >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    span, width = 1, LENGTH - ANCHOR + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    inside = np.ones(size + 1, bool)
    for end in offsets[1:]:
        inside[max(0, end - LENGTH + 1) : end] = False
    start = np.flatnonzero(inside[: len(least)])
    chosen = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]]) if len(start) else start
    first, last = start[new], start[np.r_[new[1:], len(start)] - 1] if len(start) else start
    anchor = chosen[new]
    covered = prefix.hash(first, last + LENGTH) + (last - first).astype(np.uint64) * _MORE
    place = (anchor - first).astype(np.uint64)
    return ranks[anchor], mixed(covered ^ mixed(place)), np.searchsorted(offsets, first, "right") - 1, first, last


def _pieces(offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, int]]:
    """Byte ranges to work on: whole rows, or parts of a very long one that overlap by a string."""
    for first, last in row_blocks(offsets):
        lo, hi = int(offsets[first]), int(offsets[last])
        if hi - lo <= 4 * BLOCK_BYTES:
            yield lo, hi, offsets[first : last + 1] - lo, first
            continue
        for at in range(lo, hi, BLOCK_BYTES):
            end = min(at + BLOCK_BYTES + LENGTH - 1, hi)
            yield at, end, np.array([0, end - at]), first


def settle(rank, following, ids, start, stop) -> pa.RecordBatch:
    """One row for each distinct rank pair, its first in the corpus's order, and merged later ones.

    Later ones are REPEATED: the same strings start earlier. A row that stands alone keeps state 0.
    """
    order = np.lexsort((start, ids, following, rank))
    rank, following, ids, start, stop = (x[order] for x in (rank, following, ids, start, stop))
    same = np.r_[False, (rank[1:] == rank[:-1]) & (following[1:] == following[:-1])][: len(rank)]
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(rank))))
    # Copies of one row have the same place; neither starts before the other.
    later = same & ((ids != ids[leader]) | (start != start[leader]))
    first = ~same
    ends = merged(ids[later], start[later], stop[later])
    lead = np.zeros(int(first.sum()), np.int32)
    return ranked_rows(
        np.r_[rank[first], mixed(ends[1].astype(np.uint64) + ends[0].astype(np.uint64) * _MORE)],
        np.r_[following[first], np.zeros(len(ends[0]), np.uint64)],
        *(np.r_[x[first], y] for x, y in zip((ids, start, stop), ends)),
        np.r_[lead, np.full(len(ends[0]), REPEATED, np.int32)],
    )


def merged(ids: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges united where they overlap or touch, in order."""
    if not len(ids):
        return ids, start, stop
    order = np.lexsort((start, ids))
    ids, start, stop = ids[order], start[order], stop[order]
    # Ends are compared within an id: each id's values are lifted above those of the one before.
    lift = np.cumsum(np.r_[0, ids[1:] != ids[:-1]]) * (int(stop.max()) + 1)
    reach = np.maximum.accumulate(stop + lift)
    new = np.flatnonzero(np.r_[True, start[1:] + lift[1:] > reach[:-1]])
    new = np.unique(np.r_[new, np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])])
    last = np.r_[new[1:], len(ids)] - 1
    return ids[new], start[new], reach[last] - lift[last]


def _ranked_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, (data, offsets) = batch.column(0).to_numpy(), text_buffers(batch.column(1))
        found = []
        for lo, hi, inner, row in _pieces(offsets):
            if hi - lo >= LENGTH:
                rank, covered, of, first, last = _anchored(data[lo:hi], inner)
                back = lo - offsets[row + of]
                found.append((rank, covered, ids[row + of], first + back, last + back + LENGTH))
        if found:
            yield settle(*(np.concatenate(x) for x in zip(*found)))


def _ranked_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rank pair, as one number, of every position in a document's open ranges."""
    for batch in batches:
        ids, (data, offsets) = batch.column(0).to_numpy(), text_buffers(batch.column(1))
        ranges = batch.column(2).to_pylist()
        found = []
        for row, (document, spans) in enumerate(zip(ids, ranges)):
            text = data[offsets[row] : offsets[row + 1]]
            for span in spans:
                part = text[span["start"] : span["stop"]]
                if len(part) < LENGTH:
                    continue
                prefix, at = Prefix.of(part), np.arange(len(part) - LENGTH + 1)
                start = at + span["start"]
                ranks = mixed(prefix.hash(at, at + HALF)), mixed(prefix.hash(at + HALF, at + LENGTH))
                found.append((mixed(ranks[0] + ranks[1] * _MORE), np.full(len(at), document), start))
        if found:
            rank, document, start = (np.concatenate(x) for x in zip(*found))
            rows = settle(rank, np.zeros(len(rank), np.uint64), document, start, start + LENGTH)
            stop = np.where(rows.column("state").to_numpy() == REPEATED, rows.column("stop").to_numpy(), 0)
            columns = [*(rows.column(c) for c in ("rank", "id", "start")), pa.array(stop)]
            yield pa.RecordBatch.from_arrays(columns, ["rank", "id", "start", "stop"])


def _edges_settled(table: pa.Table) -> pa.Table:
    """The repeated ranges among single positions (stop 0) and ranges already known."""
    rank, ids, start, stop = (table.column(c).to_numpy() for c in ("rank", "id", "start", "stop"))
    one = stop == 0
    rows = settle(rank[one].view(np.uint64), np.zeros(int(one.sum()), np.uint64), ids[one], start[one], start[one] + LENGTH)
    later = rows.column("state").to_numpy() == REPEATED
    columns = [np.r_[rows.column(c).to_numpy()[later], x[~one]] for c, x in (("id", ids), ("start", start), ("stop", stop))]
    return pa.table(dict(zip(("id", "start", "stop"), merged(*columns))))


def settle_groups(table: pa.Table) -> pa.Table:
    """Decide the rows of all ranks of a group: REPEATED, or OPEN where only the first rank recurs."""
    state = table.column("state").to_numpy()
    columns = [table.column(c).to_numpy().view(np.uint64) for c in ("rank", "next")]
    columns += [table.column(c).to_numpy() for c in ("id", "start", "stop")]
    known = state == REPEATED
    rows = pa.Table.from_batches([settle(*(x[~known] for x in columns))])
    rank = rows.column("rank").to_numpy()
    again, alone = rows.column("state").to_numpy() == REPEATED, np.zeros(len(rank), bool)
    first = np.flatnonzero(~again)  # in the order of their ranks
    twin = rank[first][1:] == rank[first][:-1]
    alone[first] = ~(np.r_[False, twin] | np.r_[twin, False])[: len(first)]
    new_state = pa.array(np.where(again, REPEATED, OPEN).astype(np.int32))
    rows = rows.set_column(5, "state", new_state).filter(pa.array(~alone))
    return pa.concat_tables([rows, table.select(rows.column_names).filter(pa.array(known)).cast(rows.schema)])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans``, an array of (start, stop) byte ranges, unsorted, that may overlap.

    They cover each byte in a 100-byte string that also starts earlier: in a document with a
    smaller id, or before it in the same one. Documents without such bytes have no row. Texts
    shorter than 100 bytes, null texts and rows without an id take no part. Rows that share an
    id count as copies of one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    anchors = texts.mapInArrow(_ranked_anchors, RANKED)
    settled = stored(apply_by_key(anchors, ["rank"], settle_groups, RANKED), "anchor-ranks")
    span = F.struct("start", "stop")
    open_ranges = settled.where(F.col("state") == OPEN).groupBy("id").agg(F.collect_set(span).alias("ranges"))
    # Open ranges grow with the documents, so they are shuffled at every size, never broadcast.
    halves = texts.join(open_ranges.hint("merge"), "id").mapInArrow(
        _ranked_halves, "rank long, id long, start long, stop long"
    )
    edges = stored(apply_by_key(halves, ["rank"], _edges_settled, "id long, start long, stop long"), "edge-ranks")
    found = settled.where(F.col("state") == REPEATED).select("id", "start", "stop").unionByName(edges)
    return found.groupBy("id").agg(F.collect_set(span).alias("spans"))


def cut_text(text: np.ndarray, spans: list[dict] | None) -> tuple[bytes, list[dict]]:
    """The bytes of a text outside ``spans``, and these united and sorted."""
    if not spans:
        return text.tobytes(), []
    ranges = np.array([(s["start"], s["stop"]) for s in spans], np.int64)
    _, start, stop = merged(np.zeros(len(ranges), np.int64), ranges[:, 0], np.minimum(ranges[:, 1], len(text)))
    keep = np.ones(len(text), bool)
    for a, b in zip(start, stop):
        keep[a:b] = False
    return text[keep].tobytes(), [{"start": int(a), "stop": int(b)} for a, b in zip(start, stop)]


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From id, text and spans to id, n_bytes, n_removed, removed and kept."""
    for batch in batches:
        data, offsets = text_buffers(batch.column(1))
        cuts = [cut_text(data[a:b], s) for a, b, s in zip(offsets, offsets[1:], batch.column(2).to_pylist())]
        sizes = np.diff(offsets)
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(sizes), pa.array(sizes - np.array([len(k) for k, _ in cuts], np.int64)),
                pa.array([r for _, r in cuts], spans_type), pa.array([k for k, _ in cuts], pa.binary()),
            ],
            ["id", "n_bytes", "n_removed", "removed", "kept"],
        )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id``, ``n_bytes``, ``n_removed``, ``removed`` spans, sorted, and ``kept`` bytes.

    A cut can fall inside a character, so the kept part is binary. Rows without repeated
    strings, null texts (as empty ones) and rows without an id are whole.
    """
    spans = repeated_spans(docs, id_col, text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_bytes long, n_removed long, removed array<struct<start:long,stop:long>>, kept binary"
    return texts.join(spans.hint("merge"), "id", "left").mapInArrow(cut_spans, schema)


def with_kept_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated strings cut out of the texts; characters cut in half go as a whole."""
    spans = repeated_spans(docs, id_col, text_col).select(F.col("id").alias("_id"), F.col("spans").alias("_spans"))
    place, names = docs.columns.index(text_col), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(place))
            texts = [
                cut_text(data[a:b], s)[0].decode("utf-8", "ignore")
                for a, b, s in zip(offsets, offsets[1:], batch.column(batch.num_columns - 1).to_pylist())
            ]
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # whatever their names, none clashes
    own = F.col(f"c{docs.columns.index(id_col)}").cast("long")
    joined = numbered.join(spans.hint("merge"), own == F.col("_id"), "left").drop("_id")
    return joined.mapInArrow(cut, docs.schema)
