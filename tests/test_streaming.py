import os

from pyspark.sql import functions as F

from quire.plans import catalogue as cat_plan
from quire.plans import register as reg_plan
from quire.sources import tables
from quire.streaming import catalogue_compile, deliveries, register_ingest


def _split_copy(spark, source, folder, parts):
    """Write ``source`` shuffled into ``parts`` files, so a stream sees several batches."""
    df = spark.read.parquet(source).withColumn("_k", F.xxhash64("line_no", "file_name") % parts)
    df.repartition(parts, "_k").drop("_k").write.mode("overwrite").parquet(folder)


def test_register_stream_equals_batch(spark, small, scratch):
    src = os.path.join(scratch, "reg_src")
    _split_copy(spark, tables.table_path(small, "register_lines"), src, 4)
    state = os.path.join(scratch, "reg_state")
    got = register_ingest.ingest_register_stream(spark, src, state, max_files_per_trigger=1)
    want = reg_plan.current_register(spark.read.parquet(src)).select(*reg_plan.CURRENT_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    again = register_ingest.ingest_register_stream(spark, src, state, max_files_per_trigger=1)
    assert again.count() == want.count()


def test_catalogue_stream_equals_batch(spark, small, scratch):
    src = os.path.join(scratch, "cat_src")
    _split_copy(spark, tables.table_path(small, "catalogue_lines"), src, 3)
    got = catalogue_compile.ingest_catalogue_stream(spark, src, os.path.join(scratch, "cat_state"), 1)
    want = cat_plan.compiled_catalogue(spark.read.parquet(src))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_deliveries_per_day_equals_batch(spark, small, scratch):
    src = os.path.join(scratch, "day_src")
    _split_copy(spark, tables.table_path(small, "register_lines"), src, 3)
    got = {tuple(r) for r in deliveries.count_deliveries_stream(spark, src, os.path.join(scratch, "d"), 1).collect()}
    lines = spark.read.parquet(src)
    want = lines.groupBy(deliveries.utc_day(F.col("delivered_at")).alias("day")).agg(
        F.countDistinct("file_name", "delivered_at"), F.countDistinct("file_name"), F.count(F.lit(1))
    )
    assert got == {tuple(r) for r in want.collect()}
