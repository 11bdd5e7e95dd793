"""Register year windows: slicing the compiled catalogue by publication year.

A window has a name, a centre year and a tolerance. A dated record falls in a
window when its span overlaps year +/- reach (see ``years.window_reach``); a
window with a null year collects the undated records. A record may fall in
several windows, or none.

Records and windows meet in an exact equi-join on year bins, whatever their
numbers; the planner broadcasts the windows when they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import years

# Most rows of a small table that get a broadcast hint.
MAX_BROADCAST_ROWS = 10_000
# Width of the year bins of the window join, as a power of two.
YEAR_BIN_BITS = 8
LAST_YEAR = 9999


def prepare_windows(windows: DataFrame) -> DataFrame:
    """Window rows with their whole-year reach: register, year, tolerance, reach."""
    return windows.select(
        F.col("register").cast("string").alias("register"),
        F.col("year").cast("int").alias("year"),
        F.col("tolerance").cast("double").alias("tolerance"),
        years.window_reach("tolerance").alias("reach"),
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows, else unchanged.

    The count stops at ``max_rows + 1``, so checking a large table stays cheap;
    above the bound the planner keeps its own shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _year_bins(first: Column, last: Column) -> Column:
    """The bins that years of four digits between ``first`` and ``last`` fall in; none when there are none."""
    first, last = F.greatest(first, F.lit(0)), F.least(last, F.lit(LAST_YEAR))
    return F.when(first <= last, F.sequence(F.shiftright(first, YEAR_BIN_BITS), F.shiftright(last, YEAR_BIN_BITS)))


def assign_registers(compiled: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per (window, record) pair: register first, then the record's columns.

    Dated windows take records whose span overlaps them; windows with a null year
    take the undated records. Years stay integers and unfloored.

    Each dated record is repeated once per bin its span touches, each window once
    per bin of its year range, and a pair is kept only in the bin where their
    overlap begins, so no pair appears twice. Undated records and windows have a
    key of their own.
    """
    undated = F.col("min_date").isNull() & F.col("max_date").isNull()
    recs = compiled.select(
        "*", undated.alias("_undated"),
        F.explode(F.when(undated, F.array(F.lit(0))).otherwise(_year_bins(F.col("min_date"), F.col("max_date")))).alias("_bin"),
    )
    prepared = prepare_windows(windows).select(
        F.col("register").alias("_register"), F.col("year").isNull().alias("_undated"),
        (F.col("year").cast("long") - F.col("reach")).alias("_first"), (F.col("year").cast("long") + F.col("reach")).alias("_last"),
    )
    bins = F.when(F.col("_undated"), F.array(F.lit(0))).otherwise(
        _year_bins(F.col("_first"), F.col("_last")).cast("array<int>")
    )
    wins = prepared.withColumn("_bin", F.explode(bins))
    begins = F.shiftright(F.greatest(F.col("min_date"), F.col("_first"), F.lit(0)), YEAR_BIN_BITS)
    overlap = (F.col("min_date") <= F.col("_last")) & (F.col("max_date") >= F.col("_first")) & (F.col("_bin") == begins)
    joined = recs.join(wins, ["_undated", "_bin"]).where(F.col("_undated") | overlap)
    return joined.select(F.col("_register").alias("register"), *compiled.columns)


def filter_year_window(compiled: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows of dated windows only: the records each dated window takes."""
    dated = windows.where(F.col("year").isNotNull())
    return assign_registers(compiled, dated)


def filter_undated(compiled: DataFrame) -> DataFrame:
    """Records with no parsed year."""
    return compiled.where(F.col("min_date").isNull() & F.col("max_date").isNull())


def floor_dated_slices(assigned: DataFrame, windows: DataFrame) -> DataFrame:
    """Raise min_date below the floor to the floor on rows of dated windows only."""
    dated_names = prepare_windows(windows).where(F.col("year").isNotNull()).select(
        F.col("register").alias("_dated")
    )
    flagged = assigned.join(broadcast_if_small(dated_names), assigned["register"] == F.col("_dated"), "left")
    return flagged.withColumn(
        "min_date",
        F.when(F.col("_dated").isNotNull(), years.floor_min_year("min_date")).otherwise(F.col("min_date")),
    ).drop("_dated")


def span_counts(compiled: DataFrame) -> DataFrame:
    """Records per distinct (min_date, max_date): the catalogue pre-aggregated for window counts."""
    return compiled.groupBy("min_date", "max_date").agg(F.count(F.lit(1)).alias("n"))


def records_per_window(spans: DataFrame, windows: DataFrame) -> DataFrame:
    """register, records: how many records each window takes, 0 included, from span counts."""
    prepared = prepare_windows(windows)
    # Span counts are bounded by the number of distinct year pairs, so the
    # assignment of spans to windows stays small.
    assigned = assign_registers(spans, prepared.select("register", "year", "tolerance"))
    sums = assigned.groupBy("register").agg(F.sum("n").cast("long").alias("_records"))
    return prepared.select("register").join(sums, "register", "left").select(
        "register", F.coalesce(F.col("_records"), F.lit(0)).cast("long").alias("records")
    )


def register_counts(compiled: DataFrame, windows: DataFrame) -> DataFrame:
    """register, records, total: records per window (0 included) and the catalogue total."""
    return register_counts_from_spans(span_counts(compiled), windows)


def register_counts_from_spans(spans: DataFrame, windows: DataFrame) -> DataFrame:
    """The same counts from the catalogue reduced to records per distinct year span."""
    per_window = records_per_window(spans, windows)
    total = spans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long")).first()[0]
    return per_window.select("register", "records", F.lit(total).cast("long").alias("total"))


def tolerance_sweep(compiled: DataFrame, windows: DataFrame, tolerances: range = range(0, 6)) -> DataFrame:
    """register, tolerance, records: each dated window's size for whole tolerances 0..5.

    The window's own tolerance is ignored. The catalogue is first reduced to
    record counts per distinct span, so the sweep joins a small table; the grid
    of windows and tolerances is six times the window table.
    """
    spans = span_counts(compiled).where(F.col("min_date").isNotNull())
    grid = prepare_windows(windows).where(F.col("year").isNotNull()).select(
        "register", "year", F.explode(F.array(*[F.lit(t) for t in tolerances])).alias("tolerance")
    )
    # A name for each window and tolerance, so that the grid is a table of windows itself.
    cells = grid.select(F.to_json(F.struct("register", "tolerance")).alias("register"), "year", "tolerance")
    cell = F.from_json("register", "register string, tolerance int")
    sums = assign_registers(spans, cells).groupBy("register").agg(F.sum("n").cast("long").alias("_records")).select(
        cell["register"].alias("register"), cell["tolerance"].alias("tolerance"), "_records"
    )
    return grid.join(sums, ["register", "tolerance"], "left").select(
        "register", F.col("tolerance").cast("int").alias("tolerance"),
        F.coalesce(F.col("_records"), F.lit(0)).cast("long").alias("records"),
    )


def top_per_window(counts: DataFrame, value_col: str, count_col: str, k: int) -> DataFrame:
    """The k most frequent values per register: register, rank, value, count; ties by value."""
    w = Window.partitionBy("register").orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "register", F.col("rank").cast("int").alias("rank"), value_col, count_col
    )
