import pytest
from pyspark.sql import functions as F

from quire.operators import windows as win
from quire.plans import catalogue_queries as cq
from quire.sources import tables


def _spans(spark):
    # Year spans for the test, including undated records and a sub-1678 span.
    rows = [("a", 1, 1862, 1862), ("a", 2, 1710, 1969), ("a", 3, None, None), ("a", 4, 1499, 1501),
            ("a", 5, 1865, 1870), ("a", 6, 1907, 1907), ("a", 7, 1850, 9999), ("a", 8, 1864, 1864)]
    return spark.createDataFrame(rows, "file_name string, line_no long, min_date int, max_date int")


def _windows(spark):
    return spark.createDataFrame(
        [("1863b", 1863, 1.0), ("1500", 1500, 1.0), ("1907a|1907b", 1907, 0.5), ("undated", None, 1.0), ("1440", 1440, 1.0),
         ("below year 0", 1500, 2000.0), ("all years", 1800, 1e9), ("after all years", 12000, 1.0)],
        "register string, year int, tolerance double",
    )


def test_assign_registers_brute_force(spark):
    spans, windows = _spans(spark), _windows(spark)
    got = {(r.register, r.line_no) for r in win.assign_registers(spans, windows).collect()}
    expected = set()
    for s in spans.collect():
        for w in windows.collect():
            if w.year is None:
                if s.min_date is None:
                    expected.add((w.register, s.line_no))
            elif s.min_date is not None:
                import math
                k = math.ceil(w.tolerance + 0.1) - 1
                if s.min_date <= w.year + k and s.max_date >= w.year - k:
                    expected.add((w.register, s.line_no))
    assert got == expected


def test_floor_and_counts(spark):
    spans, windows = _spans(spark), _windows(spark)
    floored = win.floor_dated_slices(win.assign_registers(spans, windows), windows)
    rows = {(r.register, r.line_no): (r.min_date, r.max_date) for r in floored.collect()}
    assert rows[("1500", 4)] == (1678, 1501)
    assert rows[("undated", 3)] == (None, None)
    counts = {r.register: (r.records, r.total) for r in win.register_counts(spans, windows).collect()}
    assert counts["1440"] == (0, 8) and counts["undated"] == (1, 8)
    assert counts["1863b"][0] == 4


def test_sweep_never_decreases(spark, small):
    sweep = cq.window_tolerance_sweep(spark, small).collect()
    by = {}
    for r in sweep:
        by.setdefault(r.register, {})[r.tolerance] = r.records
    for counts in by.values():
        assert sorted(counts) == [0, 1, 2, 3, 4, 5]
        assert all(counts[t] <= counts[t + 1] for t in range(5))


def test_assign_is_union_of_filters(spark, small):
    assigned = {(r.register, r.file_name, r.line_no) for r in cq.assign_registers(spark, small).collect()}
    dated = {(r.register, r.file_name, r.line_no) for r in cq.filter_year_window(spark, small).collect()}
    names = [r.register for r in tables.register_windows(spark, small).where(F.col("year").isNull()).collect()]
    undated = {(n, r.file_name, r.line_no) for r in cq.filter_undated(spark, small).collect() for n in names}
    assert assigned == dated | undated


def test_windows_broadcast_in_plan(spark, small):
    plan = cq.assign_registers(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_export_job_rejects_slices_with_repeated_ids(spark, small):
    rows = cq.format_library_export(spark, small)
    dupes = cq.duplicate_ids(spark, small).where(F.col("scope") != "catalogue").select("scope").distinct().collect()
    rejected = {r.scope for r in dupes}
    present = {r.register for r in rows.select("register").distinct().collect()}
    assert not (present & rejected)
    assert rows.groupBy("register", "id").count().where("count > 1").count() == 0
    assert rows.where(~F.col("id").startswith("NLS:")).count() == 0


def test_format_library_export_single_window(spark):
    from quire.operators import records as rec

    # Made-up slice rows for the test.
    slice_df = spark.createDataFrame(
        [("07:1", "T", 1600, 1900, "x"), ("07:2", "U", 1850, 9999, "y")],
        "ID string, Title string, min_date int, max_date int, Extra string",
    )
    out = rec.format_library_export(slice_df, "1863b", library="BTL", drop=["Extra"]).collect()
    by_id = {r.id: r for r in out}
    assert set(by_id) == {"BTL:07:1", "BTL:07:2"}
    assert by_id["BTL:07:1"].min_date is None and by_id["BTL:07:1"].max_date.year == 1900
    assert by_id["BTL:07:2"].max_date is None
    assert all(r.register == "1863b" and r.source_library == "BTL" for r in out)
    undated = rec.format_library_export(slice_df.drop("Extra"), "undated").collect()
    assert all(r.min_date is None and r.max_date is None for r in undated)
    with pytest.raises(KeyError):
        rec.format_library_export(slice_df, "1863b", drop=["nope"])
    twice = slice_df.unionByName(slice_df)
    with pytest.raises(rec.DuplicateIdError, match="07:1"):
        rec.format_library_export(twice, "1863b")
