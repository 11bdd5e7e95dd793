import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quire.operators import register as reg
from quire.plans import register as plan
from quire.schema import REGISTER_HEADERS
from quire.sources import register as src
from quire.sources import tables
from tests import rules


def _python_current(spark, folder):
    rows = tables.register_lines(spark, folder).collect()
    deliveries = collections.defaultdict(list)
    for r in rows:
        deliveries[(r.file_name, r.delivered_at)].append((r.line_no, r.line))
    valid = {}
    for key, items in deliveries.items():
        header, data = rules.parse_delivery([ln for _, ln in sorted(items)])
        if all(h in header for h in rules.REQUIRED):
            valid[key] = (header, data)
    newest = {}
    for (name, at) in valid:
        if name not in newest or at > newest[name]:
            newest[name] = at
    out = {}
    for name, at in newest.items():
        header, data = valid[(name, at)]
        for pos, rec in enumerate(data):
            def val(h):
                if h not in header:
                    return None
                i = header.index(h)
                v = rec[i] if i < len(rec) else None
                return None if v == "" else v
            register = val("Register Year")
            out[(name, pos)] = (
                None if register is None else f"{register}:{pos}", register, val("Register Block"),
                val("Page in PDF"), val("Line number"), val("Book Title"), val("Publisher"), val("creator"),
                rules.clean_title(val("Book Title")),
            )
    return out, {k for k in deliveries if k not in valid}


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_no long, line string")


def test_multiline_values_bom_and_blank_lines(spark):
    t = dt.datetime(2025, 5, 1, 12, 0)
    head = "﻿Register Year,Register Block,Page in PDF,Line number,Publisher,Book Title,creator\r"
    # Made-up transcription lines for the test.
    lines = _lines(spark, [
        ("r.csv", t, 0, head),
        ("r.csv", t, 1, '1863b,1,2,3,"Pub, Ltd","A ""quoted""\r'),
        ("r.csv", t, 2, 'title",Ann\r'),
        ("r.csv", t, 3, ""),
        ("r.csv", t, 4, ",,,,NA,,"),
    ])
    rows = sorted(plan.current_register(lines).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == [0, 1]
    assert rows[0].title == 'A "quoted"\ntitle' and rows[0].publisher == "Pub, Ltd" and rows[0].creator == "Ann"
    assert rows[0].id == "1863b:0" and rows[0].clean_title == "a quoted title"
    assert rows[1].register is None and rows[1].id is None and rows[1].publisher == "NA"


def test_header_check_lists_missing_and_extra(spark):
    lines = _lines(spark, [
        ("b.csv", dt.datetime(2025, 1, 1), 0, ",Register Block,Page in PDF,Line no,Book Title,Publisher,Notes"),
    ])
    r = src.header_check(src.assemble_records(lines)).collect()[0]
    assert not r.valid
    assert r.missing == ["Register Year", "Line number"]
    assert r.extra == ["", "Line no", "Notes"]
    message = src.rejections(src.header_check(src.assemble_records(lines))).first().message
    assert all(name in message for name in REGISTER_HEADERS)


def test_upsert_replaces_whole_files_and_ignores_late_deliveries(spark):
    cols = plan.CURRENT_COLUMNS
    def row(name, pos, day, title):
        return (name, pos, dt.datetime(2025, 1, day), f"x:{pos}", "x", "1", "1", str(pos), title, None, None, title.lower())
    schema = "file_name string, position int, delivered_at timestamp, id string, register string, block string, page string, line string, title string, publisher string, creator string, clean_title string"
    current = spark.createDataFrame([row("a", 0, 2, "A0"), row("a", 1, 2, "A1"), row("b", 0, 2, "B0")], schema)
    incoming = spark.createDataFrame(
        [row("a", 0, 3, "A0new"), row("b", 0, 1, "Bold"), row("b", 1, 1, "Bold1")], schema
    )
    merged = reg.upsert_deliveries(current, incoming).select(*cols)
    got = sorted((r.file_name, r.position, r.title) for r in merged.collect())
    assert got == [("a", 0, "A0new"), ("b", 0, "B0")]
    again = reg.upsert_deliveries(merged, incoming).select(*cols)
    assert sorted((r.file_name, r.position, r.title) for r in again.collect()) == got


def test_quality_checks(spark):
    schema = "file_name string, position int, delivered_at timestamp, id string, register string, block string, page string, line string, title string, publisher string, creator string, clean_title string"
    t = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([
        ("f", 0, t, "r:0", "r", "1", "1", "1", "T", "P", None, "t"),
        ("f", 1, t, "r:1", "r", "1", "1", "4", "T", "P", None, "t"),
        ("f", 2, t, "r:2", "r", "1", "1", "4", "T", "P", None, "t"),
        ("f", 3, t, "r:3", "r", " 7", "1O", None, "U", None, None, "u"),
    ], schema)
    gaps = sorted(r.missing_line for r in reg.page_gaps(rows).collect())
    assert gaps == [2, 3]
    dups = [(r.position, r.first_position) for r in reg.duplicate_entries(rows).collect()]
    assert dups == [(2, 1)]
    bad = reg.field_check(rows).collect()
    assert [(r.position, r.bad) for r in bad] == [(3, ["block", "page", "line"])]


def test_header_only_newest_delivery_empties_the_file(spark):
    head = "Register Year,Register Block,Page in PDF,Line number,Book Title,Publisher"
    # Made-up deliveries for the test: an older one with an entry, a newer one with the header only.
    lines = _lines(spark, [
        ("h.csv", dt.datetime(2025, 1, 1), 0, head),
        ("h.csv", dt.datetime(2025, 1, 1), 1, "1863b,1,1,1,Old title,Pub"),
        ("h.csv", dt.datetime(2025, 2, 1), 0, head),
    ])
    rows, checks = plan.delivery_rows(lines)
    empty = spark.createDataFrame([], rows.schema)
    merged = reg.upsert_deliveries(empty, rows, checks.where("valid").select("file_name", "delivered_at"))
    assert merged.count() == 0
    assert plan.current_register(lines).count() == 0


def test_stray_doubled_and_unclosed_quotes(spark, monkeypatch):
    # Made-up transcriptions for the test, with quotes wherever a value can hold them.
    monkeypatch.setattr(src, "LINE_BUCKET_BITS", 1)
    values = ['The 6" gun', '"a, ""b"""', '"two\nlines"', '"x\n""\n"', 'a"b"', "", '""', '"end" tail', '"\n,\n"']
    draw = random.Random(4)
    deliveries = {}
    for number in range(30):
        records = [",".join(draw.choice(values) for _ in REGISTER_HEADERS) for _ in range(6)]
        if number % 5 == 0:
            records.append('1863b,1,"never closed')
            records.append("1,2")
        deliveries[f"{number}.csv"] = "\n".join([",".join(REGISTER_HEADERS), *records]).split("\n")
    t = dt.datetime(2025, 1, 1)
    lines = _lines(spark, [(name, t, no, line) for name, text in deliveries.items() for no, line in enumerate(text)])
    found = {}
    for row in src.assemble_records(lines).where("position is not null").select(
        "file_name", "position", src.parse_values(F.col("text")).alias("values")
    ).collect():
        found.setdefault(row.file_name, {})[row.position] = row["values"]
    for name, text in deliveries.items():
        _, expected = rules.parse_delivery(text)
        assert [found[name][k] for k in sorted(found[name])] == expected
