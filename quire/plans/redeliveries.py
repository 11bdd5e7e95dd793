"""Catalogue dump files that are delivered again: stable ids, and changes to the exports.

The compile job keeps three tables under its folder: ``positions`` (each record of each file's
latest delivery, known by a digest of its line), ``files`` (the latest delivery and the highest
position ever used) and ``quarantine``. A later run with new deliveries starts from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quire.functions import titles
from quire.operators import identity
from quire.operators import records as rec
from quire.operators import windows as win
from quire.plans import catalogue as plan
from quire.schema import CATALOGUE_EXPORT_COLUMNS, COMPILED_FIELDS
from quire.session import work_folder
from quire.sources import catalogue as cat
from quire.sources import tables

POSITION_COLUMNS = "file_name string, delivery int, line_digest binary, copy long, position long"
FILE_COLUMNS = "file_name string, delivered_at timestamp, delivery int, highest long"
COMPILED_COLUMNS = ["file_name", "line_no", "delivered_at", "id", *COMPILED_FIELDS]


@dataclass
class RedeliveryResult:
    """What a compile of repeated deliveries produced."""

    first: DataFrame  # the compiled records of each file's first delivery in this run
    latest: DataFrame  # those of each file's latest delivery
    removed: DataFrame  # those of ``first`` whose ids ``latest`` lacks
    added: DataFrame  # those of ``latest`` whose ids ``first`` lacks
    folder: str  # holds what the next run starts from


def compile_deliveries(spark: SparkSession, deliveries: DataFrame, out_folder: str, earlier: str | None = None) -> RedeliveryResult:
    """Compile the latest delivery of every dump file, with ids that unchanged lines keep.

    ``deliveries`` has file_name, delivered_at, line_no and line, any number of deliveries for each
    file; the first ones may have a null time. ``earlier`` is the folder of an earlier run, whose
    ids and positions this one goes on from; deliveries no newer than what it has seen change
    nothing. Files of that run without a new delivery keep their state, but as their lines
    are not given here, only files delivered now are compiled.

    Positions are found from digests of the lines alone. The lines themselves are parsed when a
    result is read, and only those of the deliveries that it holds.
    """
    known, known_files = _state(spark, earlier)
    order = Window.partitionBy("file_name").orderBy(F.asc_nulls_first("delivered_at"))
    new = (deliveries.select("file_name", "delivered_at").distinct()
           .join(known_files.select("file_name", F.col("delivered_at").alias("_seen"), F.col("delivery").alias("_last")), "file_name", "left")
           .where("_last is null or delivered_at > coalesce(_seen, timestamp'0001-01-01')"))
    numbered = new.select("file_name", "delivered_at", (F.coalesce("_last", F.lit(0)) + F.row_number().over(order)).alias("delivery"),
                          F.row_number().over(order).alias("turn"))
    schedule = _store(numbered, f"{out_folder}/schedule")

    told = deliveries.select("file_name", "delivered_at", "line_no", "line").withColumn("_time", _sortable("delivered_at"))
    times = win.broadcast_if_small(schedule.withColumn("_time", _sortable("delivered_at")).drop("delivered_at"))
    classified = cat.classify_lines(told.join(times, ["file_name", "_time"]).drop("_time"))
    malformed = classified.where(F.col("status") == cat.MALFORMED).select("file_name", "delivered_at", "line_no", "line")
    digests = identity.number_copies(
        classified.where(F.col("status") == cat.RECORD).select("file_name", "delivery", "turn", "line_no", "line")
    )
    _, records = plan.run_concurrently(
        lambda: _store(malformed, f"{out_folder}/quarantine"), lambda: _store(digests, f"{out_folder}/records")
    )

    # Each turn takes one delivery of every file that has so many; files do not wait for each other.
    turns = schedule.agg(F.max("turn")).first()[0] or 0
    before, highest, done = known, known_files.select("file_name", "highest"), []
    for turn in range(1, turns + 1):
        placed = identity.carry_positions(records.where(F.col("turn") == turn), before, highest)
        before = _store(placed.select(*known.columns, "turn", "line_no"), f"{out_folder}/turn-{turn}")
        used = highest.unionByName(before.select("file_name", F.col("position").alias("highest")))
        highest = _store(used.groupBy("file_name").agg(F.max("highest").alias("highest")), f"{out_folder}/highest-{turn}")
        done.append(before)
    positions = rec.union_catalogue_parts([known, *[turn.select(known.columns) for turn in done]])

    newest = schedule.groupBy("file_name").agg(F.max("turn").alias("turn"), F.max_by("delivery", "turn").alias("delivery"),
                                               F.max_by("delivered_at", "turn").alias("delivered_at"))
    untouched = known_files.join(newest, "file_name", "left_anti").select("file_name", "delivered_at", "delivery")
    files = newest.select("file_name", "delivered_at", "delivery").unionByName(untouched)
    _store(positions.join(win.broadcast_if_small(files.select("file_name", "delivery")), ["file_name", "delivery"], "left_semi").select(known.columns),
           f"{out_folder}/positions")
    _store(files.join(highest, "file_name", "left").select(known_files.columns), f"{out_folder}/files")

    def placed_in(turns: DataFrame) -> DataFrame:
        # Without a new delivery there is no turn, and no record either.
        every = rec.union_catalogue_parts(done) if done else records.withColumn("position", F.lit(0))
        return every.join(win.broadcast_if_small(turns), ["file_name", "turn"], "left_semi")

    def compiled(turns: DataFrame, placed: DataFrame) -> DataFrame:
        wanted = classified.join(win.broadcast_if_small(turns), ["file_name", "turn"], "left_semi")
        parsed = rec.year_span(rec.untag_fields(cat.tagged_records(wanted, keep=["delivered_at", "delivery", "line"])))
        keyed = parsed.withColumn("clean_title", titles.clean_title("title")).withColumn("line_digest", identity.line_digest("line"))
        return _with_ids(keyed.drop("line"), placed).select(*COMPILED_COLUMNS)

    first, latest = schedule.where("turn = 1").select("file_name", "turn"), newest.select("file_name", "turn")
    # Only files delivered more than once can have lost or gained records.
    again = newest.where("turn > 1").select("file_name")
    first_again, latest_again = (turns.join(again, "file_name", "left_semi") for turns in (first, latest))

    def only_in(one: DataFrame, other: DataFrame) -> DataFrame:
        gone = placed_in(one).join(placed_in(other).select("file_name", "position"), ["file_name", "position"], "left_anti")
        return compiled(one, gone)

    return RedeliveryResult(
        compiled(first, placed_in(first)), compiled(latest, placed_in(latest)),
        only_in(first_again, latest_again), only_in(latest_again, first_again), out_folder,
    )


def _with_ids(records: DataFrame, placed: DataFrame) -> DataFrame:
    """Add ``id`` to the records that ``placed`` has a position for; equal rows take one each."""
    row = ["file_name", "delivery", "line_no", "line_digest"]
    positions = placed.groupBy(*row).agg(F.sort_array(F.collect_list("position")).alias("_positions"))
    nth = F.row_number().over(Window.partitionBy(*row).orderBy("line_no"))
    found = records.join(positions, row).withColumn("_position", F.get("_positions", nth - 1)).where("_position is not null")
    return found.withColumn("id", F.concat(rec.id_prefix("file_name"), F.lit(":"), F.col("_position").cast("string")))


def export_changes(result: RedeliveryResult, windows: DataFrame, out_folder: str) -> DataFrame:
    """Export rows that the latest deliveries add to or remove from each window's export.

    A window whose slice holds an id twice before or after has no export to update: it gives no
    rows, and all its repeated ids are stored under ``repeated_ids``. Records that keep their id
    have equal lines, so only the others are formatted and compared.
    """
    states = {"before": result.first, "after": result.latest}
    spans = [s.select(F.lit(name).alias("state"), "id", "min_date", "max_date") for name, s in states.items()]
    slices = win.assign_registers(rec.union_catalogue_parts(spans), windows)
    repeated = _store(rec.duplicate_ids(slices, ["register", "state"]), f"{out_folder}/repeated_ids")
    left_out = repeated.select("register").distinct()

    def exported(records: DataFrame) -> DataFrame:
        rows = plan.floored_slices(win.assign_registers(records, windows), windows)
        return plan.format_export_rows(rows.join(left_out, "register", "left_anti"), windows)

    removed = _store(exported(result.removed), f"{out_folder}/removed")
    added = _store(exported(result.added), f"{out_folder}/added")
    # Two files may share an id prefix, so that a row leaves with one of them and comes with the other.
    changes = {"removed": removed.exceptAll(added), "added": added.exceptAll(removed)}
    return rec.union_catalogue_parts([rows.select(F.lit(name).alias("change"), *CATALOGUE_EXPORT_COLUMNS) for name, rows in changes.items()])


def _state(spark: SparkSession, folder: str | None) -> tuple[DataFrame, DataFrame]:
    if folder is None:
        # Spark leaves joins with nothing out where it can tell that there is nothing.
        return spark.createDataFrame([], POSITION_COLUMNS).limit(0), spark.createDataFrame([], FILE_COLUMNS).limit(0)
    known = spark.read.parquet(f"{folder}/positions")
    if known.schema["line_digest"].dataType == StringType():  # stored when digests were kept whole, as text
        known = known.withColumn("line_digest", identity.short_digest("line_digest"))
    return known, spark.read.parquet(f"{folder}/files")


def _sortable(time: str) -> Column:
    """Microseconds since 1970, so that first deliveries without a time can be joined too."""
    return F.coalesce(F.unix_micros(time), F.lit(-(2**63)))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- queries


def all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every delivery; the first of each file has no time."""
    first = tables.catalogue_lines(spark, folder).withColumn("delivered_at", F.lit(None).cast("timestamp"))
    later = tables.load_table(spark, folder, "catalogue_redeliveries").select("file_name", "delivered_at", "line_no", "line")
    return first.unionByName(later)


def catalogue_compile_incremental_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The compiled catalogue after all re-deliveries; unchanged records keep their ids."""
    return compile_deliveries(spark, all_deliveries(spark, folder), work_folder(spark, "redeliveries")).latest


def catalogue_export_delta(spark: SparkSession, folder: str) -> DataFrame:
    """What re-delivered dump files add to and remove from each window's export."""
    out = work_folder(spark, "export-changes")
    result = compile_deliveries(spark, all_deliveries(spark, folder), out)
    return export_changes(result, tables.register_windows(spark, folder), out)
