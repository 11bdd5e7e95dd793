"""Named catalogue queries over a data folder.

Each function takes a Spark session and a folder holding ``catalogue_lines``
and ``register_windows`` Parquet tables, and returns a DataFrame. Jobs with
side effects write under a fresh folder inside the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import titles, years
from quire.operators import profiles as prof
from quire.operators import records as rec
from quire.operators import windows as win
from quire.plans import catalogue as plan
from quire.schema import CATALOGUE_EXPORT_COLUMNS, COMPILED_FIELDS
from quire.session import work_folder
from quire.sinks import exports
from quire.sources import catalogue as cat
from quire.sources import tables

# ---------------------------------------------------------------- reading and identity


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged records of every dump file, with file and line position; malformed lines are set aside.

    The lines are split into fields once and stored by status, and the records read from there.
    """
    lines = tables.catalogue_lines(spark, folder)
    cat.require_dump_files(lines)
    out = work_folder(spark, "catalogue-lines")
    classified = cat.classify_lines(lines)
    classified.write.partitionBy("status").parquet(out)
    return cat.tagged_records(spark.read.schema(classified.schema).parquet(out))


def catalogue_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose quoted field is never closed, unchanged."""
    return cat.quarantine(tables.catalogue_lines(spark, folder))


def untag_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Records with every field reduced to the text after its key."""
    return plan.untagged_records(tables.catalogue_lines(spark, folder))


def catalogue_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no, position and id of every record."""
    records = cat.read_catalogue(tables.catalogue_lines(spark, folder))
    return rec.catalogue_row_ids(records, keep_position=True).select("file_name", "line_no", "position", "id")


def union_catalogue_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every file read, untagged and identified, combined with nothing removed.

    A multi-file table is already the union of its files, and ids are numbered
    per file, so identifying the whole table equals identifying each part.
    """
    return plan.identified_records(tables.catalogue_lines(spark, folder))


def catalogue_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Fields whose key does not name the column their position gives."""
    return rec.key_mismatches(cat.read_catalogue(tables.catalogue_lines(spark, folder)))


# ---------------------------------------------------------------- titles


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return plan.untagged_records(tables.catalogue_lines(spark, folder)).select("file_name", "line_no", "title")


def strip_title_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Titles lower-cased with tags, volume words and numbers removed."""
    return _titles(spark, folder).withColumn("stripped", titles.strip_title_metadata("title"))


def normalize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles reduced to lower-case ASCII words."""
    return _titles(spark, folder).withColumn("normalized", titles.normalize_title("title"))


def clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The clean title key of every record."""
    return _titles(spark, folder).select(
        "file_name", "line_no", titles.clean_title("title").alias("clean_title"), "title"
    )


# ---------------------------------------------------------------- years


def year_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every four-digit year in a record's date, classified."""
    return plan.year_mentions(plan.untagged_records(tables.catalogue_lines(spark, folder)))


def year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: first questioned year, first circa year, lowest and highest unqualified year."""
    return plan.year_summary(plan.untagged_records(tables.catalogue_lines(spark, folder)))


def year_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: date text and the integer span min_date..max_date."""
    untagged = plan.untagged_records(tables.catalogue_lines(spark, folder))
    return rec.year_span(untagged).select("file_name", "line_no", "date", "min_date", "max_date")


def years_to_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Span years as 1 January dates, null outside the exportable years."""
    spans = year_span(spark, folder)
    return spans.select(
        "file_name", "line_no", years.year_to_date("min_date").alias("min_date"),
        years.year_to_date("max_date").alias("max_date"),
    )


def date_kind_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records per kind of year information: undated, circa, questioned, unqualified, mixed."""
    return prof.date_kind_counts(year_summary(spark, folder))


def year_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Dated records per earliest year."""
    compiled = unnumbered_records(spark, folder, span=True)
    return compiled.where(F.col("min_date").isNotNull()).groupBy(F.col("min_date").alias("year")).agg(
        F.count(F.lit(1)).alias("records")
    )


def wide_year_spans(spark: SparkSession, folder: str, width: int = 50) -> DataFrame:
    """Records whose year span is wider than ``width`` years."""
    compiled = compiled_frame(spark, folder)
    spread = F.col("max_date") - F.col("min_date")
    return compiled.where(spread > width).select(
        "file_name", "line_no", "id", "date", "min_date", "max_date", spread.cast("int").alias("width")
    )


def undated_date_texts_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent non-blank date texts that yield no year."""
    undated = win.filter_undated(year_span(spark, folder))
    texts = undated.select(F.trim(F.col("date")).alias("date_text")).where(
        F.col("date_text").isNotNull() & (F.col("date_text") != "")
    )
    counts = texts.groupBy("date_text").agg(F.count(F.lit(1)).alias("records"))
    return prof.top_k(counts, "date_text", "records", k)


# ---------------------------------------------------------------- compiled catalogue


def compiled_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The compiled catalogue, computed (not stored)."""
    return plan.compiled_catalogue(tables.catalogue_lines(spark, folder))


def unnumbered_records(spark: SparkSession, folder: str, *, title: bool = False, span: bool = False) -> DataFrame:
    """Records with their untagged fields but no ids, for queries that return none.

    Numbering needs a shuffle and a second look at the lines. With ``title`` and ``span`` they get
    their clean title and year span.
    """
    records = plan.untagged_records(tables.catalogue_lines(spark, folder))
    if title:
        records = rec.computed_once(records, clean_title=titles.clean_title("title"))
    return rec.computed_once(records, **rec.span_columns("date")) if span else records


def stored_compiled(spark: SparkSession, folder: str) -> DataFrame:
    """The compiled catalogue written once to the checkpoint folder and read back.

    Queries that use the compiled catalogue more than once read this table, so
    the dump lines are parsed once and later steps start from plain columns.
    """
    out = work_folder(spark, "compiled")
    compiled_frame(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def compiled_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Compile the catalogue, store it with the quarantined lines, and read the stored table."""
    lines = tables.catalogue_lines(spark, folder)
    cat.require_dump_files(lines)
    out = work_folder(spark, "compiled-catalogue")
    plan.run_concurrently(
        lambda: cat.quarantine(lines).write.mode("overwrite").parquet(out + "/quarantine"),
        lambda: plan.compiled_catalogue(lines).write.mode("overwrite").parquet(out + "/compiled"),
    )
    return spark.read.parquet(out + "/compiled")


def window_titles_1863(spark: SparkSession, folder: str) -> DataFrame:
    """Records that could have been published within a year of 1863, with clean titles."""
    return titles_near_year(plan.compiled_catalogue(tables.catalogue_lines(spark, folder)), 1863, 1)


def titles_near_year(compiled: DataFrame, year: int, reach: int) -> DataFrame:
    """Records whose span overlaps year - reach .. year + reach: ids, clean titles, years."""
    hit = years.overlaps_window(F.col("min_date"), F.col("max_date"), F.lit(year), F.lit(reach))
    return compiled.where(hit).select("file_name", "line_no", "id", "clean_title", "min_date", "max_date")


def empty_clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose clean title is empty and so can never match by title."""
    return compiled_frame(spark, folder).where(F.col("clean_title") == "").select(
        "file_name", "line_no", "id", "title"
    )


def title_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Records and occurrences per clean-title word."""
    return prof.word_frequencies(unnumbered_records(spark, folder, title=True), "clean_title", "records")


def clean_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Clean titles shared by two or more distinct raw titles, to review how much the key merges."""
    return prof.title_variants(unnumbered_records(spark, folder, title=True))


def catalogue_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of records whose 15 untagged values are identical."""
    return prof.duplicate_record_groups(plan.untagged_records(tables.catalogue_lines(spark, folder)))


def catalogue_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """The compiled catalogue with repeated records removed, first copy kept."""
    return prof.first_of_copies(compiled_frame(spark, folder))


def catalogue_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: lines, empty and malformed lines, records, short, long and repeated records, prefix."""
    return prof.file_profile(cat.classify_lines(tables.catalogue_lines(spark, folder)))


def id_prefix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Id prefixes shared by two or more files, and how many ids collide."""
    return prof.prefix_collisions(cat.read_catalogue(tables.catalogue_lines(spark, folder)))


# ---------------------------------------------------------------- windows


def _assigned_unnumbered(spark: SparkSession, folder: str, *, title: bool = False) -> DataFrame:
    return win.assign_registers(unnumbered_records(spark, folder, title=title, span=True), tables.register_windows(spark, folder))


def _assigned(spark: SparkSession, folder: str) -> DataFrame:
    return win.assign_registers(compiled_frame(spark, folder), tables.register_windows(spark, folder))


def filter_year_window(spark: SparkSession, folder: str) -> DataFrame:
    """(window, record) pairs of dated windows, unfloored years."""
    rows = win.filter_year_window(unnumbered_records(spark, folder, span=True), tables.register_windows(spark, folder))
    return rows.select("register", "file_name", "line_no", "min_date", "max_date")


def filter_undated(spark: SparkSession, folder: str) -> DataFrame:
    """Records with no parsed year: ids and date texts."""
    return win.filter_undated(compiled_frame(spark, folder)).select("file_name", "line_no", "id", "date")


def floor_min_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dated window rows with min_date raised to the floor year."""
    rows = filter_year_window(spark, folder)
    return rows.withColumn("min_date", years.floor_min_year("min_date"))


def assign_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Every (window, record) pair, with the compiled columns."""
    return _assigned(spark, folder).select(
        "register", "file_name", "line_no", "id", *COMPILED_FIELDS
    )


def register_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per window, zero included, and the catalogue total.

    The catalogue is reduced to record counts per distinct year span, stored
    once, and both the window counts and the total read that small table.
    """
    out = work_folder(spark, "span-counts")
    win.span_counts(unnumbered_records(spark, folder, span=True)).write.mode("overwrite").parquet(out)
    return win.register_counts_from_spans(spark.read.parquet(out), tables.register_windows(spark, folder))


def window_tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Records per dated window for tolerances 0..5."""
    return win.tolerance_sweep(unnumbered_records(spark, folder, span=True), tables.register_windows(spark, folder))


def multi_window_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that fall into two or more windows, with the sorted window names."""
    assigned = _assigned(spark, folder)
    grouped = assigned.groupBy("file_name", "line_no", "id", "min_date", "max_date").agg(
        F.sort_array(F.collect_list("register")).alias("windows")
    )
    return grouped.where(F.size("windows") >= 2)


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids in the whole catalogue and in each window slice."""
    compiled = stored_compiled(spark, folder)
    slices = win.assign_registers(compiled, tables.register_windows(spark, folder))
    return plan.window_duplicate_ids(slices, compiled)


def approx_distinct_titles_per_window(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty clean titles per window (HyperLogLog++), 0 for none."""
    assigned = _assigned_unnumbered(spark, folder, title=True).where(F.col("clean_title") != "")
    est = assigned.groupBy("register").agg(F.approx_count_distinct("clean_title", rsd).alias("_n"))
    names = win.prepare_windows(tables.register_windows(spark, folder)).select("register")
    return names.join(est, "register", "left").select(
        "register", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("distinct_titles")
    )


def approx_year_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of unfloored min_date per dated window with rows."""
    rows = win.filter_year_window(unnumbered_records(spark, folder, span=True), tables.register_windows(spark, folder))
    q = F.percentile_approx("min_date", [0.5, 0.9], accuracy)
    agg = rows.groupBy("register").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return agg.select(
        "register", "records", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def clean_title_frequencies(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent non-empty clean titles per window."""
    assigned = _assigned_unnumbered(spark, folder, title=True).where(F.col("clean_title") != "")
    counts = assigned.groupBy("register", "clean_title").agg(F.count(F.lit(1)).alias("records"))
    return win.top_per_window(counts, "clean_title", "records", k)


def publisher_top_per_window(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent publishers per window, spaces trimmed."""
    assigned = _assigned_unnumbered(spark, folder).select("register", F.trim("publisher").alias("_trimmed"))
    assigned = rec.computed_once(assigned, publisher=F.col("_trimmed"))
    named = assigned.where(F.col("publisher").isNotNull() & (F.col("publisher") != ""))
    counts = named.groupBy("register", "publisher").agg(F.count(F.lit(1)).alias("records"))
    return win.top_per_window(counts, "publisher", "records", k)


def language_counts_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Records per window and trimmed language code; blank codes form a null group."""
    assigned = _assigned_unnumbered(spark, folder)
    lang = F.nullif(F.trim(F.col("language")), F.lit(""))
    return assigned.groupBy("register", lang.alias("language")).agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- export job


def format_library_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every window slice formatted for the matching database; slices with repeated ids are left out, and the ids stored."""
    compiled = stored_compiled(spark, folder)
    windows = tables.register_windows(spark, folder)
    slices = plan.floored_slices(win.assign_registers(compiled, windows), windows)
    repeated = work_folder(spark, "repeated-ids")
    rec.duplicate_ids(slices, ["register"]).write.parquet(repeated)
    kept = slices.join(spark.read.parquet(repeated).select("register").distinct(), "register", "left_anti")
    return plan.format_export_rows(kept, windows)


def catalogue_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole catalogue job into a fresh work folder; returns the exported rows."""
    result = plan.run_catalogue_job(
        spark,
        tables.catalogue_lines(spark, folder),
        tables.register_windows(spark, folder),
        work_folder(spark, "catalogue-job"),
        folder_name=_folder_name(folder),
    )
    return result.rows


def write_catalogue_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the catalogue job and read every export back."""
    result = plan.run_catalogue_job(
        spark,
        tables.catalogue_lines(spark, folder),
        tables.register_windows(spark, folder),
        work_folder(spark, "catalogue-exports"),
        folder_name=_folder_name(folder),
    )
    schema = result.rows.schema
    back = exports.read_exports(spark, result.exports_folder, schema, "\t")
    return back.select(*CATALOGUE_EXPORT_COLUMNS)


def catalogue_stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Save every stage table of the catalogue job and return their row counts."""
    out = work_folder(spark, "catalogue-audit")
    counts = plan.write_stage_tables(
        spark, tables.catalogue_lines(spark, folder), tables.register_windows(spark, folder), out
    )
    return spark.createDataFrame(counts, "stage string, row_count bigint")


def _folder_name(folder: str) -> str:
    return folder.rstrip("/").rsplit("/", 1)[-1] or "catalogue"

