"""Catalogue dumps: raw lines in, tagged records and quarantined lines out.

A dump file holds one record per line: 15 tab-separated ``Key: value`` fields
with CSV quoting and no header. The reader works on a table of lines
(file_name, line_no, line), which is how dumps arrive in the warehouse; text
files on disk are first turned into that table by :func:`read_dump_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.delimited import split_fields, unquote
from quire.schema import CATALOGUE_FIELDS
from quire.sources.files import read_lines

EMPTY, MALFORMED, RECORD = "empty", "malformed", "record"


class NoDumpFilesError(FileNotFoundError):
    """Raised when a catalogue job finds no dump file to read."""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (empty, malformed or record) and the raw ``fields`` of each line.

    A line is empty when it is ''. Its fields are split at tabs outside quotes in
    one regex pass; when a quoted field is never closed the split skips text, so
    a line is well-formed exactly when its fields joined by tabs give the line
    back. Fields keep their quotes here.
    """
    line = F.col("line")
    fields = split_fields(line, "\t")
    staged = lines.withColumn("_fields", fields)
    status = (
        F.when(line == "", F.lit(EMPTY))
        .when(line.contains('"') & (F.array_join(F.col("_fields"), "\t") != line), F.lit(MALFORMED))
        .otherwise(F.lit(RECORD))
    )
    return staged.withColumn("status", status).withColumn(
        "fields", F.when(F.col("status") == RECORD, F.col("_fields"))
    ).drop("_fields")


def tagged_records(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records with their first 15 fields as title..source, still tagged.

    Quoted fields lose their quotes, fields past the 15th are dropped, missing
    trailing fields and empty fields are null. Text is otherwise kept exactly.
    """
    cols = [F.col(c) for c in (keep or [])]
    fields = [
        F.nullif(unquote(F.get(F.col("fields"), i)), F.lit("")).alias(name)
        for i, name in enumerate(CATALOGUE_FIELDS)
    ]
    return classified.where(F.col("status") == RECORD).select(
        "file_name", "line_no", *cols, *fields
    )


def read_catalogue(lines: DataFrame, skip_first_line: bool = False) -> DataFrame:
    """Tagged records of every well-formed, non-empty line: file_name, line_no, title..source.

    See :func:`without_first_lines` for ``skip_first_line``.
    """
    return tagged_records(classify_lines(without_first_lines(lines) if skip_first_line else lines))


def without_first_lines(lines: DataFrame) -> DataFrame:
    """Drop the first non-empty line of every file, whatever it holds.

    That is what happens to a headerless dump that is read as if it had a header; positions, and
    so ids, then start at the next record.
    """
    firsts = lines.where("line != ''").groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return lines.join(firsts, ["file_name", "line_no"], "left_anti")


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed because a quoted field is never closed, unchanged."""
    return classify_lines(lines).where(F.col("status") == MALFORMED).select(
        "file_name", "line_no", "line"
    )


def require_dump_files(lines: DataFrame) -> None:
    """Fail when the lines table holds no dump file at all."""
    if lines.select("file_name").limit(1).count() == 0:
        raise NoDumpFilesError("no catalogue dump file to read")


def read_dump_files(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Turn a folder of dump files into the lines table (file_name, line_no, line).

    ``line_no`` is the 0-based line order within each file. Fails when no file matches ``pattern``.
    """
    return read_lines(spark, folder, pattern).select("file_name", "line_no", "line")
