"""Ids that survive re-deliveries, and the changes these make to the exports."""

import collections
import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from quire.plans import catalogue_queries as cq
from quire.plans import redeliveries as red
from quire.schema import CATALOGUE_EXPORT_COLUMNS
from quire.sources import tables
from tests.rules import prefix_of, split_catalogue_line

SCHEMA = "file_name string, delivered_at timestamp, line_no long, line string"


def day(n):
    return None if n == 0 else dt.datetime(2026, 1, n)


def lines(spark, deliveries):
    """Made-up one-field records: {(file, day): [line, ...]}."""
    rows = [(f, day(n), i * 3, t) for (f, n), texts in deliveries.items() for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids(frame):
    return sorted((r.file_name, r.line_no, r.id) for r in frame.collect())


def expected_ids(rows):
    """Follow every file's deliveries in order, one line at a time."""
    files = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in rows:
        files[r.file_name][r.delivered_at].append((r.line_no, r.line))
    out = []
    for name, deliveries in files.items():
        held, highest = {}, -1
        for time in sorted(deliveries, key=lambda t: (t is not None, t)):
            free, current, placed = {k: list(v) for k, v in held.items()}, collections.defaultdict(list), []
            for line_no, line in sorted(deliveries[time]):
                if split_catalogue_line(line)[0] != "record":
                    continue
                if free.get(line):
                    position = free[line].pop(0)
                else:
                    highest += 1
                    position = highest
                current[line].append(position)
                placed.append((name, line_no, f"{prefix_of(name)}:{position}"))
            held = current
        out += placed
    return sorted(out)


def test_ids_equal_a_line_by_line_account(spark, small, odd, scratch):
    for n, folder in enumerate((small, odd)):
        given = red.all_deliveries(spark, folder)
        result = red.compile_deliveries(spark, given, os.path.join(scratch, str(n)))
        assert ids(result.latest) == expected_ids(given.collect())
        whole = ids(cq.catalogue_row_ids(spark, folder))
        assert ids(result.first) == whole


def test_equal_lines_keep_their_order_and_old_ids_never_return(spark, scratch):
    given = lines(spark, {
        ("a_01.txt", 0): ["x", "y", "x", '"open', "z"],
        ("a_01.txt", 2): ["x", "x", "x", "w"],  # y and z go, a third x and w are new
        ("a_01.txt", 3): ["y", "x", "z"],  # y and z come back as new records
        ("b_02.txt", 0): ["x", ""],
    })
    result = red.compile_deliveries(spark, given, scratch)
    assert ids(result.latest) == [
        ("a_01.txt", 0, "01:6"), ("a_01.txt", 3, "01:0"), ("a_01.txt", 6, "01:7"), ("b_02.txt", 0, "02:0"),
    ]
    assert [r.line for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ['"open']


def test_a_later_run_goes_on_from_the_stored_ids(spark, scratch):
    one = {("a_01.txt", 0): ["x", "y"], ("a_01.txt", 2): ["y", "v"], ("b_02.txt", 0): ["q"]}
    two = {("a_01.txt", 1): ["late"], ("a_01.txt", 3): ["u", "y", "x"], ("c_03.txt", 3): ["new"]}
    three = {("b_02.txt", 4): ["p", "q"], ("a_01.txt", 4): ["u", "y", "x"]}
    folders = [os.path.join(scratch, str(i)) for i in range(4)]
    red.compile_deliveries(spark, lines(spark, one), folders[0])
    second = red.compile_deliveries(spark, lines(spark, two), folders[1], earlier=folders[0])
    third = red.compile_deliveries(spark, lines(spark, three), folders[2], earlier=folders[1])
    assert ids(second.latest) == [("a_01.txt", 0, "01:3"), ("a_01.txt", 3, "01:1"), ("a_01.txt", 6, "01:4"), ("c_03.txt", 0, "03:0")]
    # Delivered unchanged, a file keeps every id.
    assert ids(third.latest) == [
        ("a_01.txt", 0, "01:3"), ("a_01.txt", 3, "01:1"), ("a_01.txt", 6, "01:4"), ("b_02.txt", 0, "02:1"), ("b_02.txt", 3, "02:0"),
    ]
    nothing = red.compile_deliveries(spark, lines(spark, one), folders[3], earlier=folders[2])
    assert nothing.latest.count() == 0
    assert spark.read.parquet(f"{folders[3]}/positions").count() == 6


def test_ids_are_found_without_the_text_of_the_lines(spark, scratch):
    """What is stored and compared for every delivery stays small; equal rows still get an id each."""
    given = lines(spark, {("a_01.txt", 0): ["x", "y"], ("a_01.txt", 2): ["y", "w"]})
    result = red.compile_deliveries(spark, given.unionByName(given), scratch)
    assert set(spark.read.parquet(f"{scratch}/records").columns) == {"file_name", "delivery", "turn", "line_no", "line_digest", "copy"}
    assert ids(result.first) == [("a_01.txt", 0, "01:0"), ("a_01.txt", 0, "01:1"), ("a_01.txt", 3, "01:2"), ("a_01.txt", 3, "01:3")]
    assert ids(result.latest) == [("a_01.txt", 0, "01:2"), ("a_01.txt", 0, "01:3"), ("a_01.txt", 3, "01:4"), ("a_01.txt", 3, "01:5")]


def test_a_run_goes_on_from_digests_stored_as_text(spark, scratch):
    folders = [os.path.join(scratch, name) for name in ("first", "text", "second")]
    red.compile_deliveries(spark, lines(spark, {("a_01.txt", 0): ["x", "y"]}), folders[0])
    spark.read.parquet(f"{folders[0]}/files").write.parquet(f"{folders[1]}/files")
    stored = [("a_01.txt", 1, hashlib.sha256(t.encode()).hexdigest(), 0, i) for i, t in enumerate("xy")]
    spark.createDataFrame(stored, "file_name string, delivery int, line_digest string, copy long, position long").write.parquet(f"{folders[1]}/positions")
    second = red.compile_deliveries(spark, lines(spark, {("a_01.txt", 2): ["y", "z"]}), folders[2], earlier=folders[1])
    assert ids(second.latest) == [("a_01.txt", 0, "01:1"), ("a_01.txt", 3, "01:2")]


def test_only_records_with_other_ids_are_compared(spark, scratch):
    given = lines(spark, {("a_01.txt", 0): ["x", "y"], ("a_01.txt", 2): ["y", "w"], ("b_02.txt", 0): ["q"]})
    result = red.compile_deliveries(spark, given, scratch)
    assert ids(result.removed) == [("a_01.txt", 0, "01:0")]
    assert ids(result.added) == [("a_01.txt", 3, "01:2")]


def test_before_less_removed_plus_added_is_after(spark, small, scratch):
    windows = tables.register_windows(spark, small)
    result = red.compile_deliveries(spark, red.all_deliveries(spark, small), scratch)
    changes = red.export_changes(result, windows, scratch).collect()
    left_out = {r.register for r in spark.read.parquet(f"{scratch}/repeated_ids").collect()}

    def exported(state):
        slices = red.plan.floored_slices(red.win.assign_registers(state, windows), windows)
        rows = red.plan.format_export_rows(slices, windows).where(~F.col("register").isin(list(left_out) or [""]))
        return collections.Counter(tuple(r) for r in rows.collect())

    before, after = exported(result.first), exported(result.latest)
    sides = {c: collections.Counter(tuple(r[x] for x in CATALOGUE_EXPORT_COLUMNS) for r in changes if r.change == c) for c in ("removed", "added")}
    assert sides["removed"] == before - after and sides["added"] == after - before
    assert changes and not left_out & {r.register for r in changes}
