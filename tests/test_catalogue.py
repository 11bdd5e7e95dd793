import collections

import pytest
from pyspark.sql import functions as F

from quire.operators import records as rec
from quire.plans import catalogue_queries as cq
from quire.sources import catalogue as cat
from quire.sources import tables
from tests import rules


def _python_records(spark, folder):
    lines = tables.catalogue_lines(spark, folder).collect()
    by_file = collections.defaultdict(list)
    for r in lines:
        by_file[r.file_name].append((r.line_no, r.line))
    out, malformed = {}, set()
    for name, items in by_file.items():
        pos = 0
        for line_no, line in sorted(items):
            status, fields = rules.split_catalogue_line(line)
            if status == "malformed":
                malformed.add((name, line_no))
            if status != "record":
                continue
            out[(name, line_no)] = (f"{rules.prefix_of(name)}:{pos}", rules.tagged_record(fields))
            pos += 1
    return out, malformed


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_records_ids_and_quarantine_match_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected, malformed = _python_records(spark, path)
    got = cq.union_catalogue_parts(spark, path).collect()
    assert len(got) == len(expected)
    tagged = {(r.file_name, r.line_no): r for r in cq.read_catalogue(spark, path).collect()}
    for r in got:
        want_id, want_fields = expected[(r.file_name, r.line_no)]
        assert r.id == want_id
        assert [r[f] for f in rules.FIELDS] == [rules.untag(v) for v in want_fields]
        assert [tagged[(r.file_name, r.line_no)][f] for f in rules.FIELDS] == want_fields
    quarantined = {(r.file_name, r.line_no) for r in cq.catalogue_quarantine(spark, path).collect()}
    assert quarantined == malformed


def test_quoted_fields_and_ragged_lines(spark):
    # Made-up dump lines for the test: a quoted tab, doubled quotes, a short and a long line.
    lines = spark.createDataFrame(
        [
            ("f_01.txt", 0, '   Title: A\t"Creator: B\tC ""x"""\tType: text'),
            ("f_01.txt", 1, ""),
            ("f_01.txt", 2, '   Title: Broken\t"Creator: never closed'),
            ("f_01.txt", 3, "   Title: Long" + "\tX: y" * 16 + "\t\t"),
            ("f_01.txt", 4, "NoColon\tSource:"),
        ],
        "file_name string, line_no long, line string",
    )
    recs = {r.line_no: r for r in rec.catalogue_row_ids(rec.untag_fields(cat.read_catalogue(lines))).collect()}
    assert sorted(recs) == [0, 3, 4]
    assert recs[0].creator == ' B\tC "x"' and recs[0].type == " text" and recs[0].publisher is None
    assert recs[0].id == "01:0" and recs[3].id == "01:1" and recs[4].id == "01:2"
    assert recs[4].title == "" and recs[4].creator == ""
    profile = cat.classify_lines(lines)
    from quire.operators.profiles import file_profile

    p = file_profile(profile).collect()[0]
    assert (p.lines, p.empty_lines, p.malformed_lines, p.records) == (5, 1, 1, 3)
    assert (p.short_records, p.long_records, p.prefix) == (2, 1, "01")


def test_ids_do_not_depend_on_split(spark, small):
    lines = tables.catalogue_lines(spark, small)
    base = {(r.file_name, r.line_no, r.id) for r in rec.catalogue_row_ids(cat.read_catalogue(lines)).collect()}
    shuffled = lines.repartition(13, "line")
    tiny = {
        (r.file_name, r.line_no, r.id)
        for r in rec.catalogue_row_ids(cat.read_catalogue(shuffled)).collect()
    }
    assert base == tiny


def test_prefixes(spark):
    df = spark.createDataFrame(
        [("catalogue_07.txt",), ("catalogue_100.txt",), ("catalogue_7.txt",), ("cat_p0a.txt",), ("x_12.TXT",)],
        "f string",
    )
    assert [r[0] for r in df.select(rec.id_prefix("f")).collect()] == ["07", "00", "catalogue_7", "cat_p0a", "x_12"]


def test_no_dump_files_fails(spark):
    empty = spark.createDataFrame([], "file_name string, line_no long, line string")
    with pytest.raises(cat.NoDumpFilesError):
        cat.require_dump_files(empty)


def test_file_profile_law_and_collisions(spark, small):
    prof = cq.catalogue_file_profile(spark, small)
    assert prof.where(F.col("lines") != F.col("empty_lines") + F.col("malformed_lines") + F.col("records")).count() == 0
    for r in cq.id_prefix_collisions(spark, small).collect():
        assert len(r.files) >= 2 and r.files == sorted(r.files)


def test_distinct_records_law(spark, odd):
    records = cq.read_catalogue(spark, odd).count()
    groups = cq.catalogue_duplicate_records(spark, odd).collect()
    distinct = cq.catalogue_distinct_records(spark, odd).count()
    assert distinct == records - sum(g.copies - 1 for g in groups)


def test_dump_files_read_in_line_order(spark, scratch):
    import os

    folder = os.path.join(scratch, "dumps")
    os.makedirs(folder)
    # Made-up dump files for the test.
    with open(os.path.join(folder, "c_01.txt"), "w") as fh:
        fh.write("\n".join(f"   Title: t{i}\tCreator: c" for i in range(500)) + "\n")
    with open(os.path.join(folder, "c_02.txt"), "w") as fh:
        fh.write("   Title: only\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        lines = cat.read_dump_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = sorted((r.line_no, r.line) for r in lines if r.file_name == "c_01.txt")
    assert [ln for _, ln in first] == [f"   Title: t{i}\tCreator: c" for i in range(500)]
    assert [r.line for r in lines if r.file_name == "c_02.txt"] == ["   Title: only"]
    with pytest.raises(Exception):
        cat.read_dump_files(spark, os.path.join(scratch, "none")).count()


def test_union_of_parts_equals_whole(spark, small):
    lines = tables.catalogue_lines(spark, small)
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    parts = [
        rec.catalogue_row_ids(rec.untag_fields(cat.read_catalogue(lines.where(F.col("file_name") == n))))
        for n in names
    ]
    whole = rec.catalogue_row_ids(rec.untag_fields(cat.read_catalogue(lines)))
    combined = rec.union_catalogue_parts(parts)
    assert sorted(map(tuple, combined.collect())) == sorted(map(tuple, whole.select(*combined.columns).collect()))


def test_skip_first_line(spark, small):
    lines = tables.catalogue_lines(spark, small)
    kept = cat.read_catalogue(lines, skip_first_line=True)
    files = lines.select("file_name").distinct().count()
    first_records = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no")).join(
        cat.read_catalogue(lines), ["file_name", "line_no"], "left_semi"
    ).count()
    assert kept.count() == cat.read_catalogue(lines).count() - first_records
    assert files >= first_records
