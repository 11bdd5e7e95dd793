"""A per-file versioned table kept up to date by a stream of line batches.

Lines arrive in micro-batches in any order. Each batch is staged under its own
epoch folder, then every file the batch touched is recomputed from all of its
staged lines and written as that epoch's version of the file, and a manifest
row records which epoch holds each file's current rows. Writes of an epoch
overwrite that epoch's folders, so a batch replayed after a restart leaves the
same state, and the current table never depends on where batch boundaries fell.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

STAGED, VERSIONS, MANIFEST, QUARANTINE, CHECKPOINT = "staged", "versions", "manifest", "quarantine", "checkpoint"


def _with_epoch(schema: StructType) -> StructType:
    """A copy of ``schema`` with the epoch partition column appended."""
    return StructType([f for f in schema.fields if f.name != "epoch"] + [StructField("epoch", LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def ensure_folders(spark: SparkSession, *paths: str) -> None:
    """Create folders that are not there yet, so that tables without any rows so far can be read."""
    for path in paths:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table, which may be a folder or a single file.

    A single file is read by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(hadoop_path.getParent().toString())
    return reader.parquet(path)


def staged_lines(spark: SparkSession, folder: str, schema, up_to_epoch: int | None = None) -> DataFrame:
    """Every staged line (up to an epoch), read with the source schema."""
    path = f"{folder}/{STAGED}"
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(_with_epoch(schema)).parquet(path)
    if up_to_epoch is not None:
        df = df.where(F.col("epoch") <= up_to_epoch)
    return df.drop("epoch")


def batch_writer(
    folder: str,
    schema,
    rebuild: Callable[[DataFrame], DataFrame],
    quarantine: Callable[[DataFrame], DataFrame] | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stages a batch and rebuilds the files it touches.

    ``stage`` turns the raw batch into the rows kept for later rebuilds (by
    default the raw lines); work that depends on one line only belongs there, so
    it runs once per line. ``schema`` is the schema of the staged rows.
    ``rebuild`` turns all staged rows of some files into those files' current
    rows (it must keep a ``file_name`` column). ``quarantine`` picks rows to set
    aside from each raw batch.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if quarantine is not None:
            quarantine(batch).write.mode("overwrite").parquet(f"{folder}/{QUARANTINE}/epoch={epoch}")
        staged = stage(batch) if stage is not None else batch
        staged.write.mode("overwrite").parquet(f"{folder}/{STAGED}/epoch={epoch}")
        staged_now = spark.read.schema(schema).parquet(f"{folder}/{STAGED}/epoch={epoch}")
        touched = staged_now.select("file_name").distinct()
        touched.write.mode("overwrite").parquet(f"{folder}/{MANIFEST}/epoch={epoch}")
        files = spark.read.parquet(f"{folder}/{MANIFEST}/epoch={epoch}")
        rows = staged_lines(spark, folder, schema, epoch).join(files, "file_name", "left_semi")
        rebuild(rows).write.mode("overwrite").parquet(f"{folder}/{VERSIONS}/epoch={epoch}")

    return write


def current_rows(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The current table: for each file, the rows of the latest epoch that rebuilt it."""
    if not _exists(spark, f"{folder}/{MANIFEST}"):
        return spark.createDataFrame([], schema)
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    latest = manifest.groupBy("file_name").agg(F.max("epoch").alias("epoch"))
    versions = spark.read.schema(_with_epoch(schema)).parquet(f"{folder}/{VERSIONS}")
    return versions.join(latest, ["file_name", "epoch"], "left_semi").drop("epoch")


def run_available(
    spark: SparkSession,
    source: DataFrame,
    folder: str,
    writer: Callable[[DataFrame, int], None],
) -> None:
    """Process everything the source holds now, checkpointing progress under ``folder``."""
    query = (
        source.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{folder}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
