"""Streaming delivery counts per UTC day.

Each micro-batch is reduced to line counts per (day, file, delivery) and
stored under its epoch; a rerun of an epoch overwrites its own partial counts.
The day totals merge all partial counts, so lines arriving late, after lines
of later days, still count in their own day and none is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import work_folder
from quire.sources import tables
from quire.streaming import versioned

PARTIALS = "partials"


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _partial_writer(folder: str):
    def write(batch: DataFrame, epoch: int) -> None:
        partial = batch.groupBy(utc_day(F.col("delivered_at")).alias("day"), "file_name", "delivered_at").agg(
            F.count(F.lit(1)).alias("lines")
        )
        partial.write.mode("overwrite").parquet(f"{folder}/{PARTIALS}/epoch={epoch}")

    return write


def day_totals(partials: DataFrame) -> DataFrame:
    """day, deliveries, files, lines from partial counts per (day, file, delivery)."""
    return partials.groupBy("day").agg(
        F.countDistinct("file_name", "delivered_at").alias("deliveries"),
        F.countDistinct("file_name").alias("files"),
        F.sum("lines").cast("long").alias("lines"),
    )


def count_deliveries_stream(
    spark: SparkSession, source_path: str, state_folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count deliveries, files and lines per UTC day over a stream of register lines."""
    schema = spark.read.parquet(source_path).schema
    source = versioned.stream_source(spark, source_path, schema, max_files_per_trigger).select("file_name", "delivered_at")
    versioned.run_available(spark, source, state_folder, _partial_writer(state_folder))
    partial_schema = "day date, file_name string, delivered_at timestamp, lines long, epoch long"
    partials = spark.read.schema(partial_schema).parquet(f"{state_folder}/{PARTIALS}")
    return day_totals(partials)


def deliveries_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's register lines into per-day delivery counts."""
    return count_deliveries_stream(
        spark, tables.table_path(folder, "register_lines"), work_folder(spark, "deliveries-per-day")
    )
