"""Register job: from delivered transcription lines to the current register and its exports.

The current register holds, for every transcription file, the entries of its
newest delivery that passes the header check. Rejected deliveries are reported
and never change the register.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quire.functions import titles
from quire.operators import register as reg
from quire.schema import REGISTER_EXPORT_COLUMNS, REGISTER_RENAMES
from quire.sinks import exports
from quire.sources import register as src
from quire.sources.files import read_lines

log = logging.getLogger(__name__)

CURRENT_COLUMNS = ["file_name", "position", "delivered_at", *REGISTER_EXPORT_COLUMNS]
JOB_COLUMNS = ["file_name", "position", *REGISTER_EXPORT_COLUMNS]


def delivery_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Export rows of every valid delivery, and the header check of every delivery."""
    entries, checks = src.read_deliveries(lines)
    return reg.export_rows(reg.conform_register(entries)), checks


def current_register(lines: DataFrame) -> DataFrame:
    """Rows of each file's newest valid delivery, with the delivered_at that gave them."""
    rows, checks = delivery_rows(lines)
    return src.newest_valid(rows, checks).select(*CURRENT_COLUMNS)


@dataclass
class RegisterJobResult:
    """What a register job run produced."""

    rows: DataFrame  # the current register's export rows: file_name, position and the nine columns
    rejected: DataFrame  # every rejected delivery with a message: file_name, delivered_at, missing, message
    exports_folder: str


def export_name(file_name: F.Column) -> F.Column:
    """Export name of a transcription file: its stem plus '_export.csv'."""
    stem = F.regexp_replace(file_name, r"(?<=.)\.[^.]*$", "")
    return F.concat(stem, F.lit("_export.csv"))


def stored_deliveries(spark: SparkSession, lines: DataFrame, out_folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The CSV records, header checks and rejections of all deliveries, stored under ``out_folder``.

    Records are put together from their lines once; everything else reads them.
    """
    records = _stored(src.assemble_records(lines), _path(out_folder, "records"))
    checks = _stored(src.header_check(records), _path(out_folder, "header_checks"))
    rejected = _stored(src.rejections(checks), _path(out_folder, "rejected"))
    number = rejected.count()
    if number:
        log.error("%d register deliveries rejected; they are listed in %s", number, _path(out_folder, "rejected"))
    return records, checks, rejected


def run_register_job(spark: SparkSession, lines: DataFrame, out_folder: str) -> RegisterJobResult:
    """Build the current register, write it, and write one CSV export per file.

    Writes ``records`` (the CSV records of all deliveries), ``header_checks``,
    ``rejected`` (rejected deliveries), ``current`` (the current register) and
    ``exports`` (``<stem>_export.csv`` per file with a valid delivery, rows in position
    order, header-only without rows). Stored tables are read back before use to cut lineage.
    """
    records, checks, rejected = stored_deliveries(spark, lines, out_folder)
    entries, _ = src.split_deliveries(records)
    rows = reg.export_rows(reg.conform_register(entries))
    current = _stored(src.newest_valid(rows, checks).select(*CURRENT_COLUMNS), _path(out_folder, "current"))

    exports_folder = _path(out_folder, "exports")
    exports.write_partitioned_exports(
        current,
        export_name(F.col("file_name")),
        REGISTER_EXPORT_COLUMNS,
        exports_folder,
        ",",
        all_names=checks.where("valid").select(export_name(F.col("file_name"))),
        order_by=["position"],
    )
    return RegisterJobResult(current.select(*JOB_COLUMNS), rejected, exports_folder)


def read_register_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The lines of a folder's transcription files, each file one delivery at the time it was last changed.

    Fails when no file matches ``pattern``.
    """
    lines = read_lines(spark, folder, pattern)
    return lines.select("file_name", F.col("modified").alias("delivered_at"), "line_no", "line")


# ---------------------------------------------------------------- audit


def stage_columns(header: Column) -> Column:
    """The saved names of a file's columns: required ones under their export names, others as they are.

    A blank name, or one that an earlier column or the partition column has in any case, gets the
    column's number.
    """
    renames = F.create_map(*[F.lit(x) for pair in REGISTER_RENAMES.items() for x in pair])
    renamed = F.transform(header, lambda name: F.coalesce(renames[name], name))
    taken = F.concat(F.array(F.lit("clean_title"), F.lit(exports.EXPORT_PARTITION)), F.transform(renamed, F.lower))

    def unique(name: Column, i: Column) -> Column:
        unusable = (name == "") | (F.array_position(taken, F.lower(name)) != i + 3)
        return F.when(unusable, F.concat_ws("_", name, (i + 1).cast("string"))).otherwise(name)

    return F.concat(F.array(F.lit("clean_title")), F.transform(renamed, unique))


def write_stage_tables(spark: SparkSession, lines: DataFrame, out_folder: str) -> DataFrame:
    """Save each current file's records with all their columns for audit; returns what was saved.

    Writes ``clean_titles`` with one headed CSV table for each file that has a valid delivery, also
    when it has no records. Files with equal headers are written together. Returns file_name,
    stage, columns and row_count.
    """
    records, checks, _ = stored_deliveries(spark, lines, out_folder)
    current = src.newest_valid(checks.where("valid"), checks).select(*src.DELIVERY, "header", stage_columns(F.col("header")).alias("columns"))
    values = src.delivery_values(records, checks).join(current.select(*src.DELIVERY, "columns"), src.DELIVERY)
    titled = _stored(
        values.withColumn("clean_title", titles.clean_title(src.value_under(F.lit("Book Title")))), _path(out_folder, "values")
    )
    target, replace = _path(out_folder, "clean_titles"), True
    for (names,) in current.select("columns").distinct().orderBy("columns").collect():
        same = F.col("columns") == F.array(*[F.lit(n) for n in names])
        cells = [F.get("_values", F.lit(i)).alias(f"_{i}") for i in range(len(names) - 1)]
        exports.write_partitioned_exports(
            titled.where(same).select("file_name", "position", "clean_title", *cells), F.col("file_name"),
            ["clean_title", *[f"_{i}" for i in range(len(cells))]], target, ",", header=names,
            all_names=current.where(same).select("file_name"), order_by=["position"], replace=replace,
        )
        replace = False
    counts = titled.groupBy("file_name").agg(F.count("*").alias("_rows"))
    return current.join(counts, "file_name", "left").select(
        "file_name", F.lit("clean_titles").alias("stage"), "columns", F.coalesce("_rows", F.lit(0)).cast("long").alias("row_count")
    )


def read_register_exports(spark: SparkSession, result: RegisterJobResult) -> DataFrame:
    """Every register export read back, with file_name and position restored."""
    schema = StructType([StructField(c, StringType()) for c in REGISTER_EXPORT_COLUMNS])
    back = exports.positions_in_exports(exports.read_exports(spark, result.exports_folder, schema, ","))
    names = result.rows.select("file_name").distinct().withColumn(exports.EXPORT_PARTITION, export_name(F.col("file_name")))
    joined = back.join(names, exports.EXPORT_PARTITION, "inner")
    return joined.select("file_name", F.col("position").cast("int").alias("position"), *REGISTER_EXPORT_COLUMNS)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _path(folder: str, name: str) -> str:
    if "://" in folder:
        return folder.rstrip("/") + "/" + name
    return os.path.join(folder, name)
