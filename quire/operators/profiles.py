"""Profiles and frequency tables over the catalogue, for data quality and matching design."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.records import id_prefix
from quire.schema import CATALOGUE_FIELDS

DATE_KINDS = ["undated", "circa", "questioned", "unqualified", "mixed"]


def date_kind(question: Column, circa: Column, min_uq: Column) -> Column:
    """The kind of year information a record's summary holds."""
    n = (
        question.isNotNull().cast("int") + circa.isNotNull().cast("int") + min_uq.isNotNull().cast("int")
    )
    return (
        F.when(n == 0, F.lit("undated"))
        .when(n >= 2, F.lit("mixed"))
        .when(circa.isNotNull(), F.lit("circa"))
        .when(question.isNotNull(), F.lit("questioned"))
        .otherwise(F.lit("unqualified"))
    )


def date_kind_counts(summary: DataFrame) -> DataFrame:
    """kind, records for all five kinds, 0 included."""
    counts = summary.groupBy(
        date_kind(F.col("question_date"), F.col("circa_date"), F.col("min_uq_date")).alias("kind")
    ).agg(F.count(F.lit(1)).alias("_n"))
    kinds = summary.sparkSession.createDataFrame([(k,) for k in DATE_KINDS], "kind string")
    return kinds.join(counts, "kind", "left").select(
        "kind", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("records")
    )


def top_k(counts: DataFrame, value_col: str, count_col: str, k: int) -> DataFrame:
    """The k rows with most ``count_col``, ties by ``value_col`` ascending, with a 1-based rank."""
    top = counts.orderBy(F.col(count_col).desc(), F.col(value_col).asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), value_col, count_col)


def word_frequencies(df: DataFrame, title_col: str, count_name: str) -> DataFrame:
    """word, <count_name> (rows using the word), occurrences (total uses) over space-separated words.

    Each row contributes its distinct words once, with the number of times it
    uses each, so a single partially aggregated shuffle counts both.
    """
    words = F.split(F.col(title_col), " ")
    titled = df.where(F.col(title_col).isNotNull() & (F.col(title_col) != "")).select(words.alias("_words"))
    exploded = titled.select("_words", F.explode(F.array_distinct("_words")).alias("word"))
    per_row = exploded.select(
        "word", (F.size("_words") - F.size(F.array_remove("_words", F.col("word")))).alias("_uses")
    )
    return per_row.groupBy("word").agg(
        F.count(F.lit(1)).alias(count_name), F.sum("_uses").cast("long").alias("occurrences")
    )


def record_key(fields: Sequence[str] = CATALOGUE_FIELDS) -> Column:
    """A digest of all field values, nulls told apart from text, for grouping exact copies."""
    return F.sha2(F.to_json(F.struct(*[F.col(f) for f in fields])), 256)


def duplicate_record_groups(untagged: DataFrame) -> DataFrame:
    """Groups of two or more records with all 15 untagged values equal.

    first_file and first_line_no name the member with the smallest file_name,
    then line_no; copies counts members and files lists their file names.
    """
    grouped = untagged.groupBy(record_key().alias("_key")).agg(
        F.min(F.struct("file_name", "line_no")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_set("file_name")).alias("files"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
        "copies",
        "files",
    )


def first_of_copies(compiled: DataFrame) -> DataFrame:
    """The compiled catalogue with exact copies removed, keeping each group's first member."""
    cols = compiled.columns
    ordered = ["file_name", "line_no"] + [c for c in cols if c not in ("file_name", "line_no")]
    grouped = compiled.groupBy(record_key().alias("_key")).agg(
        F.min(F.struct(*ordered)).alias("_first")
    )
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in cols])


def file_profile(classified: DataFrame) -> DataFrame:
    """Per dump file: line, empty, malformed and record counts, short and long records,
    repeated records and the id prefix."""
    status = F.col("status")
    n_fields = F.size(F.col("fields"))
    is_record = status == "record"
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(status == "empty", 1)).alias("empty_lines"),
        F.count(F.when(status == "malformed", 1)).alias("malformed_lines"),
        F.count(F.when(is_record, 1)).alias("records"),
        F.count(F.when(is_record & (n_fields < len(CATALOGUE_FIELDS)), 1)).alias("short_records"),
        F.count(F.when(is_record & (n_fields > len(CATALOGUE_FIELDS)), 1)).alias("long_records"),
    )
    repeats = (
        classified.where(is_record)
        .groupBy("file_name", F.sha2(F.col("line"), 256).alias("_line"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("file_name")
        .agg(F.sum(F.col("_n") - 1).cast("long").alias("repeated_records"))
    )
    return per_file.join(repeats, "file_name", "left").select(
        "file_name",
        *[F.col(c).cast("long").alias(c) for c in
          ["lines", "empty_lines", "malformed_lines", "records", "short_records", "long_records"]],
        F.coalesce(F.col("repeated_records"), F.lit(0)).cast("long").alias("repeated_records"),
        id_prefix("file_name").alias("prefix"),
    )


def prefix_collisions(records: DataFrame) -> DataFrame:
    """Id prefixes shared by two or more files: prefix, files, colliding_ids.

    Positions run 0..n-1 in every file, so the ids present in two or more files
    of a prefix are exactly the positions below the second-largest file size.
    """
    per_file = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "prefix", id_prefix("file_name")
    )
    grouped = per_file.groupBy("prefix").agg(
        F.sort_array(F.collect_list("file_name")).alias("files"),
        F.sort_array(F.collect_list("n"), asc=False).alias("_sizes"),
    )
    return grouped.where(F.size("files") >= 2).select(
        "prefix", "files", F.get(F.col("_sizes"), 1).cast("long").alias("colliding_ids")
    )


def title_variants(compiled: DataFrame, min_variants: int = 2) -> DataFrame:
    """Clean titles that two or more distinct raw titles reduce to.

    clean_title, records (records with that key), variants (distinct raw
    titles) and sample (the smallest raw title, in code point order). Counting
    distinct raw titles first groups by (key, title), so a hot key is spread
    over its titles before the per-key count.
    """
    keyed = compiled.where(F.col("clean_title").isNotNull() & (F.col("clean_title") != ""))
    per_title = keyed.groupBy("clean_title", "title").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_title.groupBy("clean_title").agg(
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("variants"),
        F.min("title").alias("sample"),
    )
    return per_key.where(F.col("variants") >= min_variants)
