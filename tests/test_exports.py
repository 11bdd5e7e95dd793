import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quire.sinks import exports


def test_round_trip_keeps_spaces_quotes_tabs_and_newlines(spark, scratch):
    # Made-up values for the test.
    values = [(" lead", "trail ", 'say "hi"', "a\tb", "x,y", "two\nlines"), (None, "", "", "plain", "p", "q")]
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(6)])
    df = spark.createDataFrame(values, schema).withColumn("name", F.lit("one.csv"))
    folder = os.path.join(scratch, "out")
    exports.write_partitioned_exports(df, F.col("name"), schema.fieldNames(), folder, ",", all_names=["one.csv", "empty.csv"])
    back = exports.read_exports(spark, folder, schema, ",")
    rows = {r.export: [] for r in back.collect()}
    for r in back.collect():
        rows[r.export].append(tuple(r[c] for c in schema.fieldNames()))
    assert sorted(rows["one.csv"], key=str) == sorted(
        [values[0], (None, None, None, "plain", "p", "q")], key=str
    )
    assert os.path.isdir(exports.export_path(folder, "empty.csv"))
    text = open([os.path.join(exports.export_path(folder, "empty.csv"), f)
                 for f in os.listdir(exports.export_path(folder, "empty.csv")) if f.endswith(".csv")][0]).read()
    assert text.strip() == ",".join(schema.fieldNames())


def test_rewrite_replaces_export_whole(spark, scratch):
    schema = StructType([StructField("v", StringType())])
    folder = os.path.join(scratch, "out")
    first = spark.createDataFrame([("a",), ("b",), ("c",)], schema).withColumn("n", F.lit("e|1"))
    exports.write_partitioned_exports(first, F.col("n"), ["v"], folder, "\t")
    second = spark.createDataFrame([("z",)], schema).withColumn("n", F.lit("e|1"))
    exports.write_partitioned_exports(second, F.col("n"), ["v"], folder, "\t")
    back = exports.read_exports(spark, folder, schema, "\t").collect()
    assert [(r.export, r.v) for r in back] == [("e|1", "z")]


def test_positions_restored_in_order(spark, scratch):
    schema = StructType([StructField("v", StringType())])
    df = spark.range(300).select(F.col("id").cast("string").alias("v"), F.col("id").alias("position"))
    folder = os.path.join(scratch, "ordered")
    exports.write_partitioned_exports(df, F.lit("f_export.csv"), ["v"], folder, ",", order_by=["position"])
    back = exports.positions_in_exports(exports.read_exports(spark, folder, schema, ","))
    assert all(int(r.v) == r.position for r in back.collect())
