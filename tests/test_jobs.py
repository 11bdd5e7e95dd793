import collections
import os

from pyspark.sql import functions as F

from quire.plans import catalogue as cat_plan
from quire.plans import catalogue_queries as cq
from quire.plans import register as reg_plan
from quire.schema import CATALOGUE_EXPORT_COLUMNS, REGISTER_EXPORT_COLUMNS
from quire.sinks import exports
from quire.sources import tables


def _blank_to_null(rows, cols):
    return collections.Counter(tuple(None if r[c] == "" else r[c] for c in cols) for r in rows)


def test_catalogue_job_exports_read_back(spark, small, scratch):
    lines, windows = tables.catalogue_lines(spark, small), tables.register_windows(spark, small)
    result = cat_plan.run_catalogue_job(spark, lines, windows, os.path.join(scratch, "job"), folder_name="cat")
    rows = result.rows.collect()
    assert _blank_to_null(rows, CATALOGUE_EXPORT_COLUMNS) == _blank_to_null(
        cq.format_library_export(spark, small).collect(), CATALOGUE_EXPORT_COLUMNS
    )
    back = exports.read_exports(spark, result.exports_folder, result.rows.schema, "\t")
    assert _blank_to_null(back.collect(), CATALOGUE_EXPORT_COLUMNS) == _blank_to_null(rows, CATALOGUE_EXPORT_COLUMNS)
    names = {r.export for r in back.select("export").distinct().collect()}
    for w in result.per_window:
        folder = exports.export_path(result.exports_folder, f"cat_{w}_export.tsv")
        assert os.path.isdir(folder) == (w not in result.rejected)
    assert sum(result.per_window.values()) >= len(rows)
    assert names <= {f"cat_{w}_export.tsv" for w in result.per_window}
    first_count = back.count()
    again = cat_plan.run_catalogue_job(spark, lines, windows, os.path.join(scratch, "job"), folder_name="cat")
    back2 = exports.read_exports(spark, again.exports_folder, again.rows.schema, "\t")
    assert back2.count() == first_count


def test_register_job_exports_read_back(spark, small, scratch):
    result = reg_plan.run_register_job(spark, tables.register_lines(spark, small), os.path.join(scratch, "reg"))
    cols = ["file_name", "position", *REGISTER_EXPORT_COLUMNS]
    back = reg_plan.read_register_exports(spark, result).collect()
    assert _blank_to_null(back, cols) == _blank_to_null(result.rows.collect(), cols)


def test_stage_audit_counts(spark, small):
    stages = {r.stage: r.row_count for r in cq.catalogue_stage_audit(spark, small).collect()}
    records = cq.read_catalogue(spark, small).count()
    assert stages["columnar"] == stages["compiled"] == stages["processed_dates"] == records
    assert stages["datetypes"] == cq.year_mentions(spark, small).count()
    windows = [r.register for r in tables.register_windows(spark, small).collect()]
    counts = {r.register: r.records for r in cq.register_counts(spark, small).collect()}
    for w in windows:
        assert stages[f"filtered_{w}"] == counts[w]


def test_stage_tables_read_each_line_once(spark, small, scratch):
    seen = spark.sparkContext.accumulator(0)

    def passed(line):
        seen.add(1)
        return line

    lines = tables.catalogue_lines(spark, small)
    counted = lines.withColumn("line", F.udf(passed, "string").asNondeterministic()("line"))
    cat_plan.write_stage_tables(spark, counted, tables.register_windows(spark, small), scratch)
    assert seen.value == lines.count()
    stored = spark.read.parquet(os.path.join(scratch, "compiled"))
    expected = cq.compiled_catalogue(spark, small)
    assert stored.columns == expected.columns
    assert collections.Counter(map(tuple, stored.collect())) == collections.Counter(map(tuple, expected.collect()))


def test_register_counts_sum_and_total(spark, small):
    counts = cq.register_counts(spark, small).collect()
    assigned = cq.assign_registers(spark, small).groupBy("register").count().collect()
    per = {r.register: r["count"] for r in assigned}
    for r in counts:
        assert r.records == per.get(r.register, 0)
        assert r.total == cq.read_catalogue(spark, small).count()
