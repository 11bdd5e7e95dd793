"""Reading the corpus tables, storing intermediate tables, and grouping rows for Arrow functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import work_folder

# Arrow groups per shuffle partition. A partition is sized to fit an executor's memory
# many times over; a group, which a Python worker holds whole, is a fraction of it.
GROUPS_PER_PARTITION = 4


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Spark's setting that drops an execution's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Rows that an Arrow function is handed at a time, where these are not a few values each but whole blocks.
ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str, rows_per_batch: int | None = None) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so that a lost executor
    costs one step and later readers do not compute it again. Once the table is written,
    nothing needs the shuffle files behind it, and they go. ``rows_per_batch`` holds for the
    Arrow functions on the way."""
    spark = df.sparkSession
    settings = {SHUFFLE_CLEANUP: "true"} | ({ROWS_PER_BATCH: str(rows_per_batch)} if rows_per_batch else {})
    path, before = work_folder(spark, purpose), {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def apply_by_key(df: DataFrame, keys: list[str], function: Callable, schema: str) -> DataFrame:
    """Call an Arrow table function on groups that hold every row of the keys in them.

    Many small keys share a group, so that the cost of a call is spread over thousands of
    rows. Callers reduce frequent keys before, which keeps groups of even size.
    """
    groups = GROUPS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
        .groupBy("_group")
        .applyInArrow(function, schema)
    )
