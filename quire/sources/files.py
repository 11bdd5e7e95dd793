"""Folders of delivered text files as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.ordering import position_within


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``file_name``, ``modified``, ``line_no`` and ``line`` of every file of a folder.

    Only a newline ends a line, and a carriage return before it belongs to it; any other carriage
    return is text. ``line_no`` counts from 0 and is rebuilt from the split that a line came from
    and its order in there, so large files are read in parallel and no file needs a task of its
    own. Fails when no file matches ``pattern``.
    """
    raw = spark.read.option("lineSep", "\n").text(folder.rstrip("/") + "/" + pattern).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("_block_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
    )
    ordered = position_within(raw, ["file_name"], ["_block_start", "_row"], "line_no")
    return ordered.select("file_name", "modified", "line_no", "line")
