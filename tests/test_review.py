"""The review set against its rules, and the lasting register table under late deliveries."""

import collections
import datetime as dt
import os
from quire.plans import register as plan
from quire.plans import register_table
from quire.schema import CATALOGUE_EXPORT_COLUMNS, REGISTER_HEADERS

HEAD = ",".join(REGISTER_HEADERS)


def sides(spark, entries, records):
    """Made-up register rows and export rows of one window."""
    rows = [("f.csv", i, f"w:{i}", "w", t) for i, t in enumerate(entries)]
    register = spark.createDataFrame(rows, "file_name string, position int, id string, register string, clean_title string")
    held = [tuple({"id": f"NLS:{i}", "clean_title": t, "register": "w"}.get(c) for c in CATALOGUE_EXPORT_COLUMNS) for i, t in enumerate(records)]
    exported = spark.createDataFrame(held, ", ".join(f"{c} string" for c in CATALOGUE_EXPORT_COLUMNS))
    return register, exported, spark.createDataFrame([("w", 1863, 1.0)], "register string, year int, tolerance double")


def test_late_and_repeated_deliveries_change_nothing(spark, scratch):
    def merge(*deliveries):
        rows = [(name, dt.datetime(2026, 1, day), i, t) for name, day, lines in deliveries for i, t in enumerate(lines)]
        lines = spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_no long, line string")
        table = register_table.merge_deliveries(spark, lines, scratch)
        return sorted((r.file_name, r.position, r.delivered_at.day, r.title) for r in table.collect())

    def entries(*titles):
        return [HEAD, *[f"w,1,1,1,{t},P" for t in titles]]

    first = ("a.csv", 2, entries("one", "two")), ("b.csv", 2, entries("three"))
    assert merge(*first) == [("a.csv", 0, 2, "one"), ("a.csv", 1, 2, "two"), ("b.csv", 0, 2, "three")]
    assert merge(*first, ("a.csv", 1, entries("late"))) == merge(*first)
    assert merge(("b.csv", 4, [HEAD]), ("a.csv", 5, ["bad header", "x"])) == [("a.csv", 0, 2, "one"), ("a.csv", 1, 2, "two")]
    # The file stays empty although this delivery is newer than the last one with entries.
    assert merge(("b.csv", 3, entries("late")), ("a.csv", 3, entries("new"))) == [("a.csv", 0, 3, "new")]
    written = collections.Counter(r.file_name for r in spark.read.parquet(os.path.join(scratch, "rows")).collect())
    assert written == {"a.csv": 3, "b.csv": 1}  # unchanged files are not written again
