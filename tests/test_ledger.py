"""The delivery ledger under any order of arrival, stops and restarts."""

import collections
import datetime as dt
import os
import random

import pytest

from quire.plans import register as plan
from quire.schema import REGISTER_HEADERS
from quire.sources import register as src
from quire.streaming import ledger

LINES = "file_name string, delivered_at timestamp, line_no long, line string"
ANNOUNCED = "file_name string, delivered_at timestamp, line_count long"
HEAD = ",".join(REGISTER_HEADERS)


def at(day):
    return dt.datetime(2026, 1, day)


def entry(number):
    return f"1863b,1,1,{number},Title {number},P"


# Made-up deliveries: (file, day) -> lines, and what the manifest announces for each.
DELIVERIES = {
    ("a.csv", 1): [HEAD, entry(1), entry(2)],
    ("a.csv", 2): [HEAD, entry(1), '1863b,1,1,3,"Two', 'lines",P'],
    ("a.csv", 3): [HEAD, entry(1)],  # one line is still missing
    ("a.csv", 4): ["Wrong,header", entry(1)],
    ("b.csv", 1): [HEAD, entry(1)],
    ("b.csv", 2): [HEAD],  # empties the file
    ("c.csv", 1): [HEAD, entry(1)],  # never announced
}
COUNTS = {("a.csv", 1): 3, ("a.csv", 2): 4, ("a.csv", 3): 3, ("a.csv", 4): 2, ("b.csv", 1): 2, ("b.csv", 2): 1, ("d.csv", 1): 5}
EXPECTED = {
    ("a.csv", 1): (3, 3, "superseded", 2), ("a.csv", 2): (4, 4, "current", 2), ("a.csv", 3): (3, 2, "incomplete", None),
    ("a.csv", 4): (2, 2, "rejected", None), ("b.csv", 1): (2, 2, "superseded", 1), ("b.csv", 2): (1, 1, "current", 0),
    ("c.csv", 1): (None, 2, "incomplete", None), ("d.csv", 1): (5, 0, "incomplete", None),
}


def rows(frame):
    return {(r.file_name, r.delivered_at.day): (r.announced, r.arrived, r.outcome, r.entries) for r in frame.collect()}


def append(spark, folder, name, records, schema, parts):
    """Add records to a table, dealt over some files."""
    for i in range(parts):
        spark.createDataFrame(records[i::parts], schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_stops_change_nothing(spark, scratch, monkeypatch, seed):
    lines = [(f, at(d), i, t) for (f, d), texts in DELIVERIES.items() for i, t in enumerate(texts)]
    counts = [(f, at(d), n) for (f, d), n in COUNTS.items()]
    random.Random(seed).shuffle(lines)
    random.Random(seed).shuffle(counts)
    state = os.path.join(scratch, "state")
    paths = [os.path.join(scratch, "lines"), os.path.join(scratch, "manifest")]

    append(spark, scratch, "lines", lines[:9], LINES, 3)
    append(spark, scratch, "manifest", counts[:3], ANNOUNCED, 1)
    early = rows(ledger.update_ledger(spark, *paths, state, max_files_per_trigger=1))
    assert sum(arrived for _, arrived, _, _ in early.values()) == 9

    append(spark, scratch, "lines", lines[9:], LINES, 2)
    append(spark, scratch, "manifest", counts[3:], ANNOUNCED, 2)
    # The run stops after it has written some of a batch.
    with monkeypatch.context() as broken:
        def stop(*_):
            raise RuntimeError("stopped")
        broken.setattr(ledger.src, "split_deliveries", stop)
        with pytest.raises(Exception):
            ledger.update_ledger(spark, *paths, state)
    assert rows(ledger.update_ledger(spark, *paths, state)) == EXPECTED
    assert rows(ledger.update_ledger(spark, *paths, state)) == EXPECTED

    held = collections.Counter((r.file_name, r.delivered_at.day, r.position, r.title) for r in ledger.current_entries(spark, state).collect())
    assert held == {("a.csv", 2, 0, "Title 1"): 1, ("a.csv", 2, 1, "Two\nlines"): 1}


def test_a_missing_line_completes_and_replaces_the_file(spark, scratch):
    state, paths = os.path.join(scratch, "state"), [os.path.join(scratch, "lines"), os.path.join(scratch, "manifest")]
    append(spark, scratch, "lines", [("a.csv", at(1), 0, HEAD), ("a.csv", at(1), 1, entry(1)), ("a.csv", at(2), 1, entry(7))], LINES, 1)
    append(spark, scratch, "manifest", [("a.csv", at(1), 2), ("a.csv", at(2), 2)], ANNOUNCED, 1)
    ledger.update_ledger(spark, *paths, state)
    assert [r.title for r in ledger.current_entries(spark, state).collect()] == ["Title 1"]
    append(spark, scratch, "lines", [("a.csv", at(2), 0, HEAD)], LINES, 1)
    assert rows(ledger.update_ledger(spark, *paths, state)) == {("a.csv", 1): (2, 2, "superseded", 1), ("a.csv", 2): (2, 2, "current", 1)}
    assert [r.title for r in ledger.current_entries(spark, state).collect()] == ["Title 7"]


def test_nothing_has_arrived_yet(spark, scratch):
    append(spark, scratch, "lines", [], LINES, 1)
    append(spark, scratch, "manifest", [], ANNOUNCED, 1)
    state = os.path.join(scratch, "state")
    assert ledger.update_ledger(spark, os.path.join(scratch, "lines"), os.path.join(scratch, "manifest"), state).count() == 0
    assert ledger.current_entries(spark, state).count() == 0


def test_entries_equal_those_of_a_batch_read(spark, small, scratch):
    """Where everything has arrived, the ledger and the batch job agree on each current delivery."""
    found = ledger.update_ledger(spark, f"{small}/register_lines.parquet", f"{small}/register_manifest.parquet", scratch)
    current = found.where("outcome = 'current'").select(*src.DELIVERY)
    batch, _ = plan.delivery_rows(spark.read.parquet(f"{small}/register_lines.parquet"))
    expected = collections.Counter(map(tuple, batch.join(current, src.DELIVERY, "left_semi").select(*plan.CURRENT_COLUMNS).collect()))
    assert collections.Counter(map(tuple, ledger.current_entries(spark, scratch).collect())) == expected
