"""Register deliveries as they arrive: what became of each, and the entries that count now.

A manifest announces how many lines a delivery has. Lines are first copied to a table of our own,
split by file, and that table and the manifest are then read as one stream. Spark keeps the
running totals of every delivery as the stream's state and passes on those that changed. A
delivery whose totals meet is read and checked, whole and only then. What a batch finds goes to a
folder of its own, so a batch that runs again after a stop replaces what it wrote, and the last
word on a delivery is that of the latest batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import register as reg
from quire.operators.windows import broadcast_if_small
from quire.plans import register as plan
from quire.schema import REGISTER_EXPORT_COLUMNS
from quire.session import work_folder
from quire.sources import register as src
from quire.sources import tables
from quire.streaming import versioned

BUCKETS = 64  # of files, so that complete deliveries are read without the rest
LINES = "file_name string, delivered_at timestamp, line_no long, line string, bucket int"
ENTRIES = "delivered_at timestamp, file_name string, position int, epoch long, " + ", ".join(f"{c} string" for c in REGISTER_EXPORT_COLUMNS)
STATES = "file_name string, delivered_at timestamp, announced long, arrived long, valid boolean, entries long, epoch long"


def _bucket(file_name: str):
    return F.pmod(F.xxhash64(file_name), F.lit(BUCKETS)).cast("int")


def _stage_lines(spark: SparkSession, lines_path: str, folder: str, max_files: int | None) -> None:
    """Copy lines that arrived since the last run; Spark's file sink neither loses nor repeats any."""
    schema = spark.read.parquet(lines_path).select(*src.DELIVERY, "line_no", "line").schema
    lines = versioned.stream_source(spark, lines_path, schema, max_files).withColumn("bucket", _bucket("file_name"))
    writer = lines.writeStream.format("parquet").partitionBy("bucket").option("path", f"{folder}/lines")
    writer.option("checkpointLocation", f"{folder}/lines-progress").trigger(availableNow=True).start().awaitTermination()


def update_ledger(
    spark: SparkSession, lines_path: str, manifest_path: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all lines and announcements that arrived, and return the ledger of all deliveries.

    ``folder`` keeps the progress and the tables; a later call with it goes on from there. The
    result has a row for each (file_name, delivered_at): ``announced`` and ``arrived`` lines, the
    ``outcome`` (incomplete, rejected, superseded or current) and the number of ``entries``. It
    depends on what has arrived, not on the order. A delivery announced more than once has the
    greatest of the announced counts.
    """
    versioned.ensure_folders(spark, *[f"{folder}/{table}" for table in ("lines", "entries", "states")])
    _stage_lines(spark, lines_path, folder, max_files_per_trigger)
    lines = versioned.stream_source(spark, f"{folder}/lines", LINES, max_files_per_trigger)
    manifest = versioned.stream_source(spark, manifest_path, spark.read.parquet(manifest_path).schema, max_files_per_trigger)
    none = F.lit(None).cast("long")
    seen = lines.select(*src.DELIVERY, none.alias("line_count"), F.lit(1).alias("n")).unionByName(
        manifest.select(*src.DELIVERY, "line_count", F.lit(0).alias("n"))
    )
    totals = seen.groupBy(*src.DELIVERY).agg(F.max("line_count").alias("announced"), F.sum("n").alias("arrived"))
    query = totals.writeStream.outputMode("update").foreachBatch(_record(folder)).option("checkpointLocation", f"{folder}/totals-progress")
    query.trigger(availableNow=True).start().awaitTermination()
    return ledger(spark, folder)


def _record(folder: str):
    """Write the state of the deliveries that a batch changed, and the entries of those it completed."""

    def record(changed: DataFrame, epoch: int) -> None:
        spark = changed.sparkSession
        changed.write.mode("overwrite").parquet(f"{folder}/changed/epoch={epoch}")
        changed = spark.read.parquet(f"{folder}/changed/epoch={epoch}")
        complete = changed.where("announced = arrived").withColumn("bucket", _bucket("file_name"))
        buckets = [r[0] for r in complete.select("bucket").distinct().collect()]
        lines = spark.read.schema(LINES).parquet(f"{folder}/lines").where(F.col("bucket").isin(buckets))
        whole = lines.join(broadcast_if_small(complete.select(*src.DELIVERY)), src.DELIVERY, "left_semi")
        src.assemble_records(whole.drop("bucket")).write.mode("overwrite").parquet(f"{folder}/records/epoch={epoch}")
        records = spark.read.parquet(f"{folder}/records/epoch={epoch}")
        entries, checks = src.split_deliveries(records)
        reg.export_rows(reg.conform_register(entries)).write.mode("overwrite").parquet(f"{folder}/entries/epoch={epoch}")
        counts = records.groupBy(*src.DELIVERY).agg(F.count("position").alias("entries"))
        found = checks.select(*src.DELIVERY, "valid").join(counts, src.DELIVERY)
        # Written last: without it the batch did not happen.
        changed.join(found, src.DELIVERY, "left").write.mode("overwrite").parquet(f"{folder}/states/epoch={epoch}")

    return record


def _latest_states(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery as the last batch left it, with its outcome."""
    states = spark.read.schema(STATES).parquet(f"{folder}/states")
    columns = [c for c in states.columns if c not in src.DELIVERY]
    last = states.groupBy(*src.DELIVERY).agg(F.max_by(F.struct(*columns), "epoch").alias("s")).select(*src.DELIVERY, "s.*")
    usable = F.coalesce(F.col("announced") == F.col("arrived"), F.lit(False)) & F.coalesce("valid", F.lit(False))
    newest = F.max(F.when(usable, F.col("delivered_at"))).over(Window.partitionBy("file_name"))
    outcome = (
        F.when(F.col("announced").isNull() | (F.col("announced") != F.col("arrived")), "incomplete")
        .when(~usable, "rejected")
        .when(F.col("delivered_at") == newest, "current")
        .otherwise("superseded")
    )
    return last.withColumn("outcome", outcome)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger that earlier calls of :func:`update_ledger` left under ``folder``."""
    counted = F.when(F.col("outcome").isin("current", "superseded"), F.col("entries"))
    return _latest_states(spark, folder).select(*src.DELIVERY, "announced", "arrived", "outcome", counted.alias("entries"))


def current_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The export rows of every file's current delivery: the newest valid one that arrived whole."""
    current = _latest_states(spark, folder).where("outcome = 'current'").select(*src.DELIVERY, "epoch")
    entries = spark.read.schema(ENTRIES).parquet(f"{folder}/entries")
    return entries.join(broadcast_if_small(current), [*src.DELIVERY, "epoch"], "left_semi").select(*plan.CURRENT_COLUMNS)


def register_delivery_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's register lines and manifest into a fresh ledger."""
    return update_ledger(
        spark, tables.table_path(folder, "register_lines"), tables.table_path(folder, "register_manifest"), work_folder(spark, "ledger")
    )
