"""Export writers: headed delimited text, one export directory per window or per file.

Every export is a directory of part files. A run writes all its exports as one set that
replaces whatever the folder held, so an export that is no longer due does not stay behind
from an earlier run. Values keep their leading and trailing
spaces; quotes, delimiters and newlines inside values are quoted. Null and ''
are both written as an empty cell.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quire.operators.ordering import position_within

EXPORT_PARTITION = "export"

_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def export_path(folder: str, name: str, spark: SparkSession | None = None) -> str:
    """Directory that holds the export called ``name`` under ``folder``.

    The name is escaped exactly as Spark escapes partition directory names.
    """
    session = spark or SparkSession.getActiveSession()
    utils = session.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return folder.rstrip("/") + f"/{EXPORT_PARTITION}={utils.escapePathName(name)}"


def write_partitioned_exports(
    rows: DataFrame,
    export_name,
    columns: list[str],
    folder: str,
    sep: str,
    *,
    all_names: DataFrame | Iterable[str] = (),
    order_by: list[str] | None = None,
    header: list[str] | None = None,
    replace: bool = True,
) -> None:
    """Write ``rows`` as one headed export per value of ``export_name``, and nothing else, to ``folder``.

    ``all_names`` lists exports that must exist even without rows (a table has them in its
    only column); they get a header-only file. With ``order_by`` the rows of each export are written in
    that order, spread over range partitions so a large export is written by
    several tasks. ``header`` names the columns otherwise than ``rows`` does. Without ``replace``
    the exports join those that the folder holds, as when a set is written in several calls.
    """
    header = header or columns
    staged = rows.select(*columns, export_name.alias(EXPORT_PARTITION))
    if order_by:
        staged = staged.repartitionByRange(EXPORT_PARTITION, *order_by).sortWithinPartitions(
            EXPORT_PARTITION, *order_by
        )
    # The whole folder is replaced, not only the exports that have rows now.
    mode = "overwrite" if replace else "append"
    whole = staged.toDF(*header, EXPORT_PARTITION).write.mode(mode).option("partitionOverwriteMode", "static")
    whole.options(**_TEXT_OPTIONS).option("sep", sep).partitionBy(EXPORT_PARTITION).csv(folder)
    if not isinstance(all_names, DataFrame):
        all_names = rows.sparkSession.createDataFrame([(name,) for name in all_names], f"{EXPORT_PARTITION} string")
    empty = all_names.toDF(EXPORT_PARTITION).distinct().join(staged.select(EXPORT_PARTITION).distinct(), EXPORT_PARTITION, "left_anti")
    # One job writes the headers of all exports without rows, as the only line of each.
    line = sep.join(_cell(name, sep) for name in header)
    empty.select(F.lit(line).alias("header"), EXPORT_PARTITION).write.mode("append").option("sep", "\u0001").option("quote", "").partitionBy(EXPORT_PARTITION).csv(folder)


def _cell(text: str, sep: str) -> str:
    return '"' + text.replace('"', '""') + '"' if set(text) & {sep, '"', "\n"} else text


def read_exports(spark: SparkSession, folder: str, schema: StructType, sep: str) -> DataFrame:
    """Read every export under ``folder`` back; '' comes back as null.

    Adds ``export`` (the export's name), ``_part`` (index of the part file) and
    ``_block`` and ``_row`` (where the row sits in it), so callers can restore order.
    """
    opts = dict(_TEXT_OPTIONS, sep=sep, multiLine="true", mode="FAILFAST")
    full = StructType(schema.fields + [StructField(EXPORT_PARTITION, StringType())])
    df = spark.read.options(**opts).option("basePath", folder).schema(full).csv(folder)
    return df.select(
        *full.fieldNames(),
        F.regexp_extract(F.col("_metadata.file_name"), r"^part-([0-9]+)", 1).cast("long").alias("_part"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def positions_in_exports(read_back: DataFrame) -> DataFrame:
    """Add ``position``: the 0-based order of each row within its export.

    Part files are numbered in write order, so rows are ordered by part file,
    then by where they sit in it; each part file is numbered on its own.
    """
    return position_within(
        read_back, [EXPORT_PARTITION], ["_part", "_block", "_row"], "position", bucket_bits=0
    )
