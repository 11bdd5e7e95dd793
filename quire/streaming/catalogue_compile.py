"""Streaming catalogue compile: new dump lines are added to the compiled catalogue.

Each batch is parsed once as it arrives: its records are untagged and get their
clean titles and year spans, and its malformed lines are set aside under
``quarantine``. Record ids depend on a record's position among all records of
its file, so a line that arrives late can shift the ids of later records in its
file; each batch therefore renumbers the staged records of every file it
touched, without parsing them again. Untouched files keep their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.functions import titles
from quire.operators import records as rec
from quire.plans import catalogue as plan
from quire.schema import COMPILED_FIELDS
from quire.session import work_folder
from quire.sources import catalogue as cat
from quire.sources import tables
from quire.streaming import versioned


def parse_records(lines: DataFrame) -> DataFrame:
    """Per-line work: records untagged, with clean title and year span, not yet numbered."""
    untagged = plan.untagged_records(lines)
    return rec.year_span(untagged).withColumn("clean_title", titles.clean_title("title")).select(
        "file_name", "line_no", *COMPILED_FIELDS
    )


def number_records(parsed: DataFrame) -> DataFrame:
    """Give staged records their ids from their positions in their files."""
    return rec.catalogue_row_ids(parsed).select("file_name", "line_no", "id", *COMPILED_FIELDS)


def ingest_catalogue_stream(
    spark: SparkSession, source_path: str, state_folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read catalogue lines under ``source_path`` as a stream into the compiled catalogue."""
    schema = spark.read.parquet(source_path).select("file_name", "line_no", "line").schema
    source = versioned.stream_source(spark, source_path, schema, max_files_per_trigger)
    staged_schema = parse_records(spark.createDataFrame([], schema)).schema
    writer = versioned.batch_writer(
        state_folder, staged_schema, number_records, cat.quarantine, stage=parse_records
    )
    versioned.run_available(spark, source, state_folder, writer)
    result_schema = plan.compiled_catalogue(spark.createDataFrame([], schema)).schema
    return versioned.current_rows(spark, state_folder, result_schema)


def catalogue_stream_compile(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's catalogue lines into a fresh compiled catalogue."""
    return ingest_catalogue_stream(
        spark, tables.table_path(folder, "catalogue_lines"), work_folder(spark, "catalogue-stream")
    )
