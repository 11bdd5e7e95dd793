"""Streaming register ingestion: delivered transcription lines in, current register out.

Lines may arrive in any order and any batching. Every batch is staged, and
each transcription file it touched is rebuilt from all of that file's staged
lines: its newest delivery that passes the header check gives the file's
current rows. Deliveries still missing lines are rebuilt again when the rest
arrives, so the final register does not depend on batch boundaries. Rejected
deliveries are set aside under ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import register as plan
from quire.session import work_folder
from quire.sources import register as src
from quire.sources import tables
from quire.streaming import versioned


def _rebuild(lines: DataFrame) -> DataFrame:
    return plan.current_register(lines)


def _rejected(batch: DataFrame) -> DataFrame:
    """Deliveries whose header line arrived in this batch and fails the check."""
    heads = batch.where(F.col("line_no") == 0).select(*src.DELIVERY)
    _, checks = src.read_deliveries(batch.join(heads, src.DELIVERY, "left_semi"))
    return checks.where(~F.col("valid"))


def ingest_register_stream(
    spark: SparkSession, source_path: str, state_folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read register lines under ``source_path`` as a stream into the current register.

    Progress is checkpointed under ``state_folder``; rerunning with the same
    folder resumes where the last run stopped. Returns the current register.
    """
    schema = spark.read.parquet(source_path).schema
    source = versioned.stream_source(spark, source_path, schema, max_files_per_trigger)
    writer = versioned.batch_writer(state_folder, schema, _rebuild, _rejected)
    versioned.run_available(spark, source, state_folder, writer)
    result_schema = _rebuild(spark.createDataFrame([], schema)).schema
    return versioned.current_rows(spark, state_folder, result_schema).select(*plan.CURRENT_COLUMNS)


def register_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's register lines into a fresh current register."""
    return ingest_register_stream(
        spark, tables.table_path(folder, "register_lines"), work_folder(spark, "register-stream")
    )
