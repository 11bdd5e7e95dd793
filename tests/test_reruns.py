"""Jobs run again into one folder, jobs on folders of files, and the register's audit tables."""

import csv
import datetime as dt
import os

import pytest

from quire.plans import catalogue as cat_plan
from quire.plans import register as reg_plan
from quire.schema import CATALOGUE_EXPORT_COLUMNS, REGISTER_EXPORT_COLUMNS, REGISTER_HEADERS
from quire.sinks import exports
from quire.sources import catalogue as cat

WINDOWS = "register string, year int, tolerance double"
HEAD = ",".join(REGISTER_HEADERS)


def record(title, year):
    return f"   Title: {title}\tCreator: c\tType: t\tPublisher: p\tDate: {year}"


def dump(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def export_texts(folder):
    """The lines of every export that a folder holds, by export name."""
    found = {}
    for part, _, names in os.walk(folder):
        for name in names:
            if name.startswith("part-"):
                with open(os.path.join(part, name), encoding="utf-8", newline="") as file:
                    found.setdefault(os.path.basename(part).removeprefix(exports.EXPORT_PARTITION + "="), []).extend(file.read().splitlines())
    return found


def test_a_catalogue_rerun_leaves_only_its_own_exports(spark, scratch):
    lines = dump(spark, {"a_01.txt": [record("one", 1863), record("two", 1900)], "b_02.txt": [record("three", 1863)]})
    windows = spark.createDataFrame([("w1863", 1863, 1.0), ("w1900", 1900, 1.0), ("w1700", 1700, 1.0)], WINDOWS)
    first = cat_plan.run_catalogue_job(spark, lines, windows, scratch)
    found = export_texts(first.exports_folder)
    assert {n: len(t) for n, t in found.items()} == {
        "catalogue_w1863_export.tsv": 3, "catalogue_w1900_export.tsv": 2, "catalogue_w1700_export.tsv": 1,
    }
    assert found["catalogue_w1700_export.tsv"] == ["\t".join(CATALOGUE_EXPORT_COLUMNS)]
    # The second run repeats an id in 1863, lost its record of 1900 and has one window less.
    lines = dump(spark, {"a_01.txt": [record("one", 1863)], "b_01.txt": [record("three", 1863)]})
    second = cat_plan.run_catalogue_job(spark, lines, windows.where("register != 'w1700'"), scratch)
    assert export_texts(second.exports_folder) == {"catalogue_w1900_export.tsv": ["\t".join(CATALOGUE_EXPORT_COLUMNS)]}
    assert second.rejected == ["w1863"] and second.rows.count() == 0
    assert [tuple(r) for r in second.repeated_ids.collect()] == [("w1863", "01:0", 2)]
    counts = {r.register: r.records for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert counts == {None: 2, "w1863": 2, "w1900": 0}


def test_a_register_rerun_leaves_only_its_own_exports(spark, scratch):
    def run(deliveries):
        rows = [(n, dt.datetime(2026, 1, 1), i, t) for n, lines in deliveries.items() for i, t in enumerate(lines)]
        lines = spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_no long, line string")
        return reg_plan.run_register_job(spark, lines, scratch)

    entry = "1863b,1,1,1,A title,P"
    assert set(export_texts(run({"a.csv": [HEAD, entry], "b.csv": [HEAD, entry], "c.csv": [HEAD]}).exports_folder)) == {
        "a_export.csv", "b_export.csv", "c_export.csv",
    }
    second = run({"a.csv": [HEAD], "b.csv": ["No header", entry], "d.csv": [HEAD, entry]})
    found = export_texts(second.exports_folder)
    assert found["a_export.csv"] == [",".join(REGISTER_EXPORT_COLUMNS)]
    assert set(found) == {"a_export.csv", "d_export.csv"} and len(found["d_export.csv"]) == 2
    rejected = second.rejected.collect()
    assert [r.file_name for r in rejected] == ["b.csv"] and all(name in rejected[0].message for name in REGISTER_HEADERS)


def test_catalogue_job_on_a_folder_of_files(spark, scratch):
    """Made-up dumps with an empty first line and a carriage return inside a title."""
    folder = os.path.join(scratch, "dumps")
    os.makedirs(folder)
    with open(os.path.join(folder, "a_01.txt"), "w", newline="") as file:
        file.write("\n".join(["", record("lost", 1863), record("first\rline", 1863), '"open', record("second", 1863)]) + "\n")
    with open(os.path.join(folder, "notes.md"), "w") as file:
        file.write("not a dump\n")
    windows = spark.createDataFrame([("w", 1863, 1.0)], WINDOWS)
    for n, path in enumerate((folder, folder + "/")):
        result = cat_plan.run_catalogue_job(
            spark, cat.read_dump_files(spark, path), windows, os.path.join(scratch, str(n)), skip_first_line=True, drop=["Creator", "source"]
        )
        assert sorted((r.id, r.title) for r in result.rows.collect()) == [("NLS:01:0", " first\rline"), ("NLS:01:1", " second")]
        assert result.rows.columns == [c for c in CATALOGUE_EXPORT_COLUMNS if c not in ("creator", "source")]
    with pytest.raises(KeyError, match="nothing"):
        cat_plan.run_catalogue_job(spark, cat.read_dump_files(spark, folder), windows, scratch, drop=["nothing"])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        cat.read_dump_files(spark, os.path.join(scratch, "0"))


def test_register_job_on_a_folder_of_files(spark, scratch):
    """Made-up transcriptions with a byte-order mark, carriage returns and quoted newlines."""
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    texts = {
        "a.csv": f"﻿{HEAD}\r\n1863b,1,2,3,\"Two\nlines\",P\r\n\r\n1863b,1,2,4,The 6\" gun,P\r\n", "b.csv": HEAD + "\n", "c.csv": "Title\nx\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    result = reg_plan.run_register_job(spark, reg_plan.read_register_files(spark, folder), os.path.join(scratch, "out"))
    rows = sorted((r.file_name, r.position, r.id, r.title) for r in result.rows.collect())
    assert rows == [("a.csv", 0, "1863b:0", "Two\nlines"), ("a.csv", 1, "1863b:1", 'The 6" gun')]
    assert [r.file_name for r in result.rejected.collect()] == ["c.csv"]
    assert set(export_texts(result.exports_folder)) == {"a_export.csv", "b_export.csv"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        reg_plan.read_register_files(spark, scratch)


def test_audit_tables_keep_every_column(spark, scratch):
    """Made-up headers with extra, blank and repeated names."""
    odd = f'creator,{HEAD},Notes,,notes,"a,b"'
    deliveries = {
        "a.csv": [HEAD, "1863b,1,1,1,Vol. 2 Poems,P"], "b.csv": [odd, "me,1863b,1,1,1,T,P,n,x,y,z", "me"], "c.csv": [odd], "d.csv": ["Title", "x"],
    }
    rows = [(n, dt.datetime(2026, 1, 1), i, t) for n, lines in deliveries.items() for i, t in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, delivered_at timestamp, line_no long, line string")
    for _ in range(2):
        saved = {r.file_name: (r.columns, r.row_count) for r in reg_plan.write_stage_tables(spark, lines, scratch).collect()}
    plain = ["clean_title", "register", "block", "page", "line", "title", "publisher"]
    names = ["clean_title", "creator", *plain[1:], "Notes", "_9", "notes_10", "a,b"]
    assert saved == {"a.csv": (plain, 1), "b.csv": (names, 2), "c.csv": (names, 0)}
    found = {name: list(csv.reader(text)) for name, text in export_texts(os.path.join(scratch, "clean_titles")).items()}
    assert found == {
        "a.csv": [plain, ["poems", "1863b", "1", "1", "1", "Vol. 2 Poems", "P"]],
        "b.csv": [names, ["t", "me", "1863b", "1", "1", "1", "T", "P", "n", "x", "y", "z"], ["", "me", *[""] * 10]],
        "c.csv": [names],
    }
