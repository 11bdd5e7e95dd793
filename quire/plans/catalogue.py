"""Catalogue job: from raw dump lines to the compiled catalogue and window exports.

The pure builders at the top take DataFrames and return DataFrames; the job at
the bottom adds the side effects (quarantine, stored tables, checks, exports).
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import titles, years
from quire.operators import records as rec
from quire.operators import windows as win
from quire.schema import CATALOGUE_EXPORT_COLUMNS, CATALOGUE_FIELDS, COMPILED_FIELDS, DEFAULT_LIBRARY, EXPORT_YEAR_BOUNDS
from quire.sinks import exports
from quire.sources import catalogue as cat

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- builders


def untagged_records(lines: DataFrame) -> DataFrame:
    """Records with untagged fields: file_name, line_no, title..source."""
    return rec.untag_fields(cat.read_catalogue(lines))


def identified_records(lines: DataFrame) -> DataFrame:
    """Untagged records with their ids: file_name, line_no, id, title..source."""
    ided = rec.catalogue_row_ids(untagged_records(lines))
    return ided.select("file_name", "line_no", "id", *CATALOGUE_FIELDS)


def compiled_catalogue(lines: DataFrame) -> DataFrame:
    """The compiled catalogue: ids, clean titles, untagged fields and integer year spans."""
    return rec.compile_catalogue(untagged_records(lines))


def year_mentions(untagged: DataFrame) -> DataFrame:
    """One row per year mention: file_name, line_no, match, circa/question/unqualified year."""
    arrays = years.mention_arrays("date")
    zipped = F.arrays_zip(*[arrays[k].alias(k) for k in years.MENTION_KINDS])
    exploded = untagged.select("file_name", "line_no", F.posexplode(zipped).alias("match", "m"))
    return exploded.select(
        "file_name",
        "line_no",
        F.col("match").cast("int").alias("match"),
        *[F.nullif(F.col(f"m.{k}"), F.lit("")).cast("int").alias(k) for k in years.MENTION_KINDS],
    )


def year_summary(untagged: DataFrame) -> DataFrame:
    """Per record: first questioned and circa year, lowest and highest unqualified year."""
    arrays = years.mention_arrays("date")
    summary = years.year_summary_columns(
        arrays["circa_date"], arrays["question_date"], arrays["unqualified_date"]
    )
    return untagged.select("file_name", "line_no", *[c.alias(n) for n, c in summary.items()])


def assigned_records(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Every (window, record) pair of the compiled catalogue."""
    return win.assign_registers(compiled_catalogue(lines), windows)


def dated_flags(windows: DataFrame) -> DataFrame:
    """register, dated: whether each window has a year."""
    return win.prepare_windows(windows).select("register", F.col("year").isNotNull().alias("dated"))


def floored_slices(assigned: DataFrame, windows: DataFrame) -> DataFrame:
    """Window slices before formatting, with min_date floored in dated windows."""
    return win.floor_dated_slices(assigned, windows)


def format_export_rows(
    slices: DataFrame,
    windows: DataFrame,
    library: str = DEFAULT_LIBRARY,
    bounds: tuple[int, int] = EXPORT_YEAR_BOUNDS,
    columns: Sequence[str] = tuple(CATALOGUE_EXPORT_COLUMNS),
) -> DataFrame:
    """The export ``columns`` for slices of many windows at once (see format_library_export)."""
    flags = win.broadcast_if_small(dated_flags(windows).withColumnRenamed("register", "_w"))
    flagged = slices.join(flags, slices["register"] == F.col("_w"), "left")
    dated = F.coalesce(F.col("dated"), F.lit(False))
    out = flagged.withColumns(
        {
            "id": F.concat(F.lit(f"{library}:"), F.col("id")),
            "min_date": F.when(dated, years.year_to_date("min_date", bounds)).cast("date"),
            "max_date": F.when(dated, years.year_to_date("max_date", bounds)).cast("date"),
            "source_library": F.lit(library),
        }
    )
    return out.select(*columns)


def export_columns(drop: Sequence[str] = ()) -> list[str]:
    """The export columns without those to ``drop``, in any case; an unknown name fails."""
    dropped = {name.lower() for name in drop}
    unknown = sorted(dropped - set(COMPILED_FIELDS))
    if unknown:
        raise KeyError(f"columns to drop not found: {unknown}")
    return [c for c in CATALOGUE_EXPORT_COLUMNS if c not in dropped]


def window_duplicate_ids(slices: DataFrame, compiled: DataFrame | None = None) -> DataFrame:
    """scope, id, occurrences: ids repeated in the whole catalogue and in each window slice."""
    per_window = rec.duplicate_ids(slices, ["register"]).withColumnRenamed("register", "scope")
    if compiled is None:
        return per_window
    whole = rec.duplicate_ids(compiled).select(F.lit("catalogue").alias("scope"), "id", "occurrences")
    return whole.unionByName(per_window)


# ---------------------------------------------------------------- the job


def run_concurrently(*actions, max_jobs: int = 8) -> list:
    """Run independent Spark actions as concurrent jobs from driver threads.

    Returns their results in order and re-raises the first failure.
    """
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


@dataclass
class CatalogueJobResult:
    """What a catalogue job run produced."""

    rows: DataFrame  # formatted export rows of every window that was written
    total: int  # records in the whole catalogue
    per_window: dict[str, int]  # records per window, zero included
    rejected: list[str]  # windows that hold an id twice and are not exported
    repeated_ids: DataFrame  # all of these ids: register, id, occurrences
    exports_folder: str


def run_catalogue_job(
    spark: SparkSession,
    lines: DataFrame,
    windows: DataFrame,
    out_folder: str,
    *,
    folder_name: str = "catalogue",
    library: str = DEFAULT_LIBRARY,
    skip_first_line: bool = False,
    drop: Sequence[str] = (),
) -> CatalogueJobResult:
    """Run the whole catalogue job and write its outputs under ``out_folder``.

    Writes ``quarantine`` (malformed lines), ``compiled`` (the compiled
    catalogue), ``slices`` (window slices, partitioned by register), ``counts``
    (records per window, and in total under a null register), ``repeated_ids``
    and ``exports`` (one headed TSV export per window, named
    ``<folder_name>_<window>_export.tsv``). Windows whose slice repeats an id
    are reported and not exported. Every stored table is read back before the
    next step uses it, which cuts lineage so lost executors only redo a step.
    ``skip_first_line`` leaves out the first non-empty line of each file, and
    ``drop`` names columns that the exports do without. A rerun into the same
    folder replaces everything that the last one wrote.
    """
    columns = export_columns(drop)
    cat.require_dump_files(lines)
    classified = cat.classify_lines(cat.without_first_lines(lines) if skip_first_line else lines)
    quarantine_path = _path(out_folder, "quarantine")
    compiled_path = _path(out_folder, "compiled")
    malformed = classified.where(F.col("status") == cat.MALFORMED).select("file_name", "line_no", "line")
    compiled_rows = rec.compile_catalogue(rec.untag_fields(cat.tagged_records(classified)))
    # The quarantine and the compiled table share only the scan; write them as concurrent jobs.
    run_concurrently(
        lambda: malformed.write.mode("overwrite").parquet(quarantine_path),
        lambda: compiled_rows.write.mode("overwrite").parquet(compiled_path),
    )
    compiled = spark.read.parquet(compiled_path)

    slices_path = _path(out_folder, "slices")
    slices = _store_slices(spark, floored_slices(win.assign_registers(compiled, windows), windows), slices_path)

    repeated_path = _path(out_folder, "repeated_ids")
    # The window names, counts, total and repeated-id check only read stored tables; run them together.
    names_rows, count_rows, total, _ = run_concurrently(
        lambda: win.prepare_windows(windows).select("register").collect(),
        lambda: slices.groupBy("register").agg(F.count(F.lit(1)).alias("n")).collect(),
        compiled.count,
        lambda: rec.duplicate_ids(slices, ["register"]).write.mode("overwrite").parquet(repeated_path),
    )
    repeated = spark.read.parquet(repeated_path)
    window_names = [r[0] for r in names_rows]
    counts = {r["register"]: r["n"] for r in count_rows}
    per_window = {w: int(counts.get(w, 0)) for w in window_names}
    reported = spark.createDataFrame([(None, total), *per_window.items()], "register string, records long")
    reported.coalesce(1).write.mode("overwrite").parquet(_path(out_folder, "counts"))
    rejected = sorted(r[0] for r in repeated.select("register").distinct().collect())
    for window in rejected:
        log.error("window %s holds repeated ids and is not exported; they are listed in %s", window, repeated_path)

    kept = slices.where(~F.col("register").isin(rejected)) if rejected else slices
    rows = format_export_rows(kept, windows, library, columns=columns)
    exports_folder = _path(out_folder, "exports")
    name = F.concat(F.lit(f"{folder_name}_"), F.col("register"), F.lit("_export.tsv"))
    exports.write_partitioned_exports(
        rows,
        name,
        columns,
        exports_folder,
        "\t",
        all_names=[f"{folder_name}_{w}_export.tsv" for w in window_names if w not in rejected],
    )
    return CatalogueJobResult(rows, total, per_window, rejected, repeated, exports_folder)


def write_stage_tables(
    spark: SparkSession, lines: DataFrame, windows: DataFrame, folder: str
) -> list[tuple[str, int]]:
    """Save the catalogue job's intermediate tables for audit; returns (stage, row_count).

    Each stage reads the stored table of the stage before it, so every line is split and every
    title cleaned once.
    """
    def save(name: str, df: DataFrame, path: str) -> tuple[str, int]:
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    def save_stages(**stages: DataFrame) -> list[tuple[str, int]]:
        # Stages that read the same table do not depend on each other and are written as concurrent jobs.
        return run_concurrently(*[
            (lambda stage=stage, df=df: save(stage, df, _path(folder, stage))) for stage, df in stages.items()
        ])

    out = save_stages(columnar=untagged_records(lines))
    untagged = spark.read.parquet(_path(folder, "columnar"))
    out += save_stages(
        clean_titles=untagged.select("file_name", "line_no", titles.clean_title("title").alias("clean_title"), *CATALOGUE_FIELDS),
        datetypes=year_mentions(untagged),
        processed_dates=year_summary(untagged),
        cleaned_dates=rec.year_span(untagged),
    )
    titled = spark.read.parquet(_path(folder, "clean_titles"))
    out += save_stages(compiled=rec.number_records(rec.year_span(titled)))
    compiled_stored = spark.read.parquet(_path(folder, "compiled"))
    slices = _store_slices(
        spark, floored_slices(win.assign_registers(compiled_stored, windows), windows), _path(folder, "_slices")
    )
    names = [r[0] for r in win.prepare_windows(windows).select("register").collect()]
    out += run_concurrently(*[
        (lambda w=w: save(f"filtered_{w}", slices.where(F.col("register") == w), _path(folder, f"filtered_{_safe(w)}")))
        for w in names
    ])
    return out


def _store_slices(spark: SparkSession, slices: DataFrame, path: str) -> DataFrame:
    """Write window slices partitioned by register and read them back with the same schema.

    Reading with the written schema keeps register a string (no partition type
    inference), and a filter on one window only reads its partition.
    """
    schema = slices.schema
    slices.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("register").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else "%" + format(ord(ch), "02X") for ch in name)


def _path(folder: str, name: str) -> str:
    if "://" in folder:
        return folder.rstrip("/") + "/" + name
    return os.path.join(folder, name)
