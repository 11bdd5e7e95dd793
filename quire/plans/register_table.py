"""The current register as a lasting table that deliveries are merged into.

``log`` has a line for each accepted delivery, also one without entries, and ``rows`` the export
rows of accepted deliveries. A file's current rows are those of the newest delivery in the log.
A merge writes only the files that it changes, and its log lines last, so a merge that stops
half-way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import register as plan
from quire.schema import REGISTER_EXPORT_COLUMNS
from quire.sources import register as src
from quire.streaming.versioned import ensure_folders

LOG = "file_name string, delivered_at timestamp, merge string"
ROWS = "file_name string, position int, delivered_at timestamp, merge string, " + ", ".join(f"{c} string" for c in REGISTER_EXPORT_COLUMNS)


def merge_deliveries(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Merge the deliveries in ``lines`` into the register table under ``folder`` and return it.

    Of each file the newest delivery that passes the header check replaces all its rows, if it is
    newer than the one accepted last. Late, repeated and rejected deliveries change nothing.
    """
    ensure_folders(spark, f"{folder}/log", f"{folder}/rows")
    merge = uuid.uuid4().hex
    rows, checks = plan.delivery_rows(lines)
    checks.write.parquet(f"{folder}/checks/{merge}")
    checks = spark.read.parquet(f"{folder}/checks/{merge}")
    accepted = _log(spark, folder).groupBy("file_name").agg(F.max("delivered_at").alias("_last"))
    newest = checks.where("valid").groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    newer = newest.join(accepted, "file_name", "left").where("_last is null or delivered_at > _last").drop("_last")
    changed = rows.join(newer, src.DELIVERY, "left_semi").withColumn("merge", F.lit(merge))
    changed.write.mode("append").parquet(f"{folder}/rows")
    newer.withColumn("merge", F.lit(merge)).write.mode("append").parquet(f"{folder}/log")
    return register_table(spark, folder)


def register_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of the register table under ``folder``."""
    newest = _log(spark, folder).groupBy("file_name").agg(F.max(F.struct("delivered_at", "merge")).alias("_n"))
    current = newest.select("file_name", "_n.*")
    rows = spark.read.schema(ROWS).parquet(f"{folder}/rows")
    return rows.join(current, ["file_name", "delivered_at", "merge"], "left_semi").select(*plan.CURRENT_COLUMNS)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LOG).parquet(f"{folder}/log")
