"""Loading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def spread_small_scan(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a scan that yields fewer partitions than the cluster has cores.

    A small table stored as one row group is read by a single task, which would
    then parse every line alone. Large inputs are read as many splits and pass
    through untouched, so this adds no shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD view (Spark Connect) keep the scan as it is.
        return df
    if splits < cores:
        return df.repartition(cores, *keys)
    return df


def catalogue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalogue dump lines: file_name, line_no, line."""
    lines = load_table(spark, folder, "catalogue_lines").select("file_name", "line_no", "line")
    return spread_small_scan(lines, ["file_name", "line_no"])


def register_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw register delivery lines: file_name, delivered_at, line_no, line."""
    lines = load_table(spark, folder, "register_lines").select(
        "file_name", "delivered_at", "line_no", "line"
    )
    return spread_small_scan(lines, ["file_name", "delivered_at", "line_no"])


def register_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Configured year windows: register, year, tolerance."""
    return load_table(spark, folder, "register_windows").select(
        "register", "year", "tolerance"
    )
