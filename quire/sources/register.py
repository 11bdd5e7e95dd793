"""Register transcriptions: delivered CSV lines in, header checks and entries out.

A delivery is the lines of one (file_name, delivered_at) in line_no order. Its
first line is the CSV header; a quoted value may hold commas and newlines, so a
record can span several physical lines. A line starts a new record unless it starts inside
a quoted value. Each line alone tells where it ends, inside or outside quotes,
for either start; chaining these answers gives every line's start. They are
chained per bucket of lines, so one huge delivery never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quire.functions.delimited import quotes_closed, split_fields, unquote
from quire.operators.ordering import DEFAULT_BUCKET_BITS
from quire.schema import REGISTER_CREATOR_HEADER, REGISTER_HEADERS, REGISTER_RAW_COLUMNS

DELIVERY = ["file_name", "delivered_at"]
# Lines per bucket of the running quote and record counts, as a power of two.
LINE_BUCKET_BITS = DEFAULT_BUCKET_BITS
BOM = "﻿"


class InvalidDeliveryError(ValueError):
    """Raised when a register delivery lacks required headers."""


def clean_physical_lines(lines: DataFrame) -> DataFrame:
    """Drop a trailing carriage return from each line and a byte-order mark from line 0."""
    line = F.regexp_replace(F.col("line"), r"\r$", "")
    line = F.when(F.col("line_no") == 0, F.regexp_replace(line, f"^{BOM}", "")).otherwise(line)
    return lines.withColumn("line", line)


def _chain_quotes(rows: DataFrame, before: WindowSpec) -> DataFrame:
    """Add _from_outside and _from_inside: whether a row starts inside quotes (1 or 0) when its
    window starts outside or inside them.

    _outside and _inside say where the row itself ends for either start. Where these agree the
    state is fixed, whatever came before; a row where both are the other way round turns it over.
    """
    turned = F.coalesce(F.sum((F.col("_outside") > F.col("_inside")).cast("int")).over(before), F.lit(0)) % 2
    fixed = F.when(F.col("_outside") == F.col("_inside"), (F.col("_outside") + F.col("_turned")) % 2)
    chained = rows.withColumn("_turned", turned).withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before))
    return chained.withColumns(
        {
            name: (F.coalesce("_fixed", F.lit(start)) + F.col("_turned")) % 2
            for start, name in enumerate(["_from_outside", "_from_inside"])
        }
    ).drop("_turned", "_fixed")


def _record_numbers(cleaned: DataFrame, bits: int) -> DataFrame:
    """Add _start, _open, record_no, _data_start and _data_count to delivery lines in one shuffle.

    Lines are numbered within (delivery, bucket of line numbers). Inside a bucket
    it is not known yet whether the bucket starts inside quotes, so every line
    gets its record-start flags and running counts for both cases. A small
    per-bucket table then settles each bucket's case and its record offsets from
    the buckets before it, and each line picks the matching variant. _open marks
    lines that end inside quotes.
    """
    bucket = "_bucket"
    line = F.coalesce("line", F.lit(""))
    staged = cleaned.withColumn(bucket, F.shiftright(F.col("line_no"), bits)).withColumns(
        {
            "_outside": (~quotes_closed(line, ",")).cast("int"),
            "_inside": (~quotes_closed(F.concat(F.lit('"'), line), ",")).cast("int"),
        }
    )
    in_bucket = Window.partitionBy(*DELIVERY, bucket)
    ordered = in_bucket.orderBy("line_no")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    data_line = ((F.col("line") != "") & (F.col("line_no") > 0)).cast("long")

    def end(start: str) -> Column:
        return F.when(F.col(start) == 0, F.col("_outside")).otherwise(F.col("_inside"))

    flagged = _chain_quotes(staged, before).withColumns(
        {
            "_s0": (F.col("_from_outside") == 0).cast("long"),
            "_s1": (F.col("_from_inside") == 0).cast("long"),
            "_e0": end("_from_outside"),
            "_e1": end("_from_inside"),
        }
    ).withColumns({"_d0": F.col("_s0") * data_line, "_d1": F.col("_s1") * data_line})
    counts = ["_s0", "_s1", "_d0", "_d1"]
    running = flagged.withColumns({f"_r{c}": F.sum(c).over(upto) for c in counts})
    totals = running.groupBy(*DELIVERY, bucket).agg(
        *[F.sum(c).alias(f"_t{c}") for c in counts],
        F.max_by("_e0", "line_no").alias("_outside"),
        F.max_by("_e1", "line_no").alias("_inside"),
    )
    earlier = Window.partitionBy(*DELIVERY).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    chosen = _chain_quotes(totals, earlier).withColumn("_e", F.col("_from_outside")).withColumns(
        {
            "_ts": F.when(F.col("_e") == 0, F.col("_t_s0")).otherwise(F.col("_t_s1")),
            "_td": F.when(F.col("_e") == 0, F.col("_t_d0")).otherwise(F.col("_t_d1")),
        }
    )
    offsets = chosen.select(
        *DELIVERY,
        bucket,
        "_e",
        F.coalesce(F.sum("_ts").over(earlier), F.lit(0)).alias("_or"),
        F.coalesce(F.sum("_td").over(earlier), F.lit(0)).alias("_od"),
    )
    joined = running.join(offsets, [*DELIVERY, bucket], "inner")
    outside = F.col("_e") == 0
    return joined.select(
        *cleaned.columns,
        F.when(outside, F.col("_s0")).otherwise(F.col("_s1")).alias("_start"),
        F.when(outside, F.col("_e0")).otherwise(F.col("_e1")).alias("_open"),
        (F.col("_or") + F.when(outside, F.col("_r_s0")).otherwise(F.col("_r_s1"))).alias("record_no"),
        F.when(outside, F.col("_d0")).otherwise(F.col("_d1")).alias("_data_start"),
        (F.col("_od") + F.when(outside, F.col("_r_d0")).otherwise(F.col("_r_d1"))).alias("_data_count"),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group physical lines into CSV records.

    Returns one row per record of every delivery: file_name, delivered_at,
    record_no (1-based order among all records, the header is 1), position
    (0-based order among non-blank data records, null for the header and blank
    records), blank (the record is an empty line) and text (its lines joined by
    newlines). A quote that is never closed runs to the delivery's end and is closed there.
    """
    numbered = _record_numbers(clean_physical_lines(lines), LINE_BUCKET_BITS)
    grouped = numbered.groupBy(*DELIVERY, "record_no").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"),
        F.max(F.when(F.col("_data_start") == 1, F.col("_data_count") - 1)).alias("position"),
        F.max_by("_open", "line_no").alias("_open"),
    )
    closing = F.when(F.col("_open") == 1, F.lit('"')).otherwise(F.lit(""))
    text = F.concat(F.array_join(F.col("_lines.line"), "\n"), closing)
    return grouped.select(
        *DELIVERY,
        "record_no",
        F.col("position").cast("int").alias("position"),
        ((F.size("_lines") == 1) & (F.col("_lines")[0]["line"] == "")).alias("blank"),
        text.alias("text"),
    )


def parse_values(text: Column) -> Column:
    """The CSV values of one record, quotes removed, as array<string> ('' kept)."""
    return F.transform(split_fields(text, ","), unquote)


def header_check(records: DataFrame) -> DataFrame:
    """One row per delivery: file_name, delivered_at, valid, missing, extra, header.

    missing lists the required headers that do not occur exactly, in their
    canonical order; extra lists the other names in header order, blanks as ''.
    """
    required = F.array(*[F.lit(h) for h in REGISTER_HEADERS])
    header = records.where(F.col("record_no") == 1).select(*DELIVERY, parse_values(F.col("text")).alias("header"))
    return header.select(
        *DELIVERY,
        F.filter(required, lambda h: ~F.array_contains(F.col("header"), h)).alias("missing"),
        F.filter(F.col("header"), lambda h: ~F.array_contains(required, h)).alias("extra"),
        "header",
    ).withColumn("valid", F.size("missing") == 0)


def delivery_values(records: DataFrame, checks: DataFrame) -> DataFrame:
    """The data records of valid deliveries: file_name, delivered_at, position, _values and header."""
    data = records.where(F.col("position").isNotNull()).select(
        *DELIVERY, "position", parse_values(F.col("text")).alias("_values")
    )
    return data.join(checks.where("valid").select(*DELIVERY, "header"), DELIVERY, "inner")


def value_under(name: Column) -> Column:
    """A record's value under the header ``name``, null when it is empty or the header is absent."""
    place = F.array_position(F.col("header"), name).cast("int")
    return F.nullif(F.get(F.col("_values"), place - 1), F.lit(""))


def read_deliveries(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of every valid delivery and the header check of every delivery (see split_deliveries)."""
    return split_deliveries(assemble_records(lines))


def split_deliveries(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of valid deliveries and the header check of all, from assembled records.

    Entries hold file_name, delivered_at, position and the values under the six
    required headers plus ``creator`` (a column named exactly so; else null).
    Empty cells are null; every other value is kept exactly as transcribed.
    Both results read ``records``, which jobs store first.
    """
    checks = header_check(records)
    entries = delivery_values(records, checks).select(
        *DELIVERY,
        "position",
        *[value_under(F.lit(h)).alias(REGISTER_RAW_COLUMNS[h]) for h in REGISTER_HEADERS],
        value_under(F.lit(REGISTER_CREATOR_HEADER)).alias("creator"),
    )
    return entries, checks.select(*DELIVERY, "valid", "missing", "extra")


def newest_valid(entries_or_checks: DataFrame, checks: DataFrame) -> DataFrame:
    """Rows of each file's newest valid delivery only."""
    newest = checks.where("valid").groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return entries_or_checks.join(newest, DELIVERY, "left_semi")


def rejections(checks: DataFrame) -> DataFrame:
    """Every rejected delivery: file_name, delivered_at, missing and a message with the expected headers."""
    message = F.concat(
        F.lit("lacks the headers "), F.array_join("missing", ", "), F.lit("; expected are all of "), F.lit(", ".join(REGISTER_HEADERS))
    )
    return checks.where(~F.col("valid")).select(*DELIVERY, "missing", message.alias("message"))
