"""Register entries: export shape, ids, the current table and quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import titles
from quire.operators.windows import broadcast_if_small
from quire.schema import REGISTER_EXPORT_COLUMNS, REGISTER_HEADERS, REGISTER_RAW_COLUMNS, REGISTER_RENAMES

COMPARED = ["register", "block", "page", "line", "title", "publisher"]


def conform_register(entries: DataFrame) -> DataFrame:
    """Rename raw values to export names and fix the column order.

    Keeps file_name, delivered_at and position, then register, block, page,
    line, title, publisher and creator; any other column is dropped.
    """
    renamed = [F.col(REGISTER_RAW_COLUMNS[h]).alias(REGISTER_RENAMES[h]) for h in REGISTER_HEADERS]
    return entries.select("file_name", "delivered_at", "position", *renamed, "creator")


def register_row_ids(conformed: DataFrame) -> DataFrame:
    """Add ``id`` = register ':' position; null when register is null."""
    return conformed.withColumn("id", F.concat(F.col("register"), F.lit(":"), F.col("position").cast("string")))


def export_rows(conformed: DataFrame) -> DataFrame:
    """The nine export columns with file_name, delivered_at and position in front."""
    with_ids = register_row_ids(conformed).withColumn("clean_title", titles.clean_title("title"))
    return with_ids.select("file_name", "delivered_at", "position", *REGISTER_EXPORT_COLUMNS)


def upsert_deliveries(
    current: DataFrame, incoming: DataFrame, incoming_deliveries: DataFrame | None = None
) -> DataFrame:
    """Merge delivery rows into a current table keyed by (file_name, position).

    Both sides hold export rows with the delivered_at of the delivery that gave
    them; ``incoming`` may hold several deliveries per file. ``incoming_deliveries``
    (file_name, delivered_at) lists the incoming valid deliveries, so one with a
    header and no entries still counts. For every file the newest delivery wins
    as a whole: its rows replace all rows of the file, so positions an older
    delivery had beyond the newer one's length disappear. An incoming delivery
    no newer than the current one changes nothing, which also makes replaying
    the same deliveries a no-op.
    """
    both = current.withColumn("_incoming", F.lit(False)).unionByName(incoming.withColumn("_incoming", F.lit(True)))
    # One row per file and delivery, so the winner is chosen over a small table.
    deliveries = both.select("file_name", "delivered_at", "_incoming")
    if incoming_deliveries is not None:
        deliveries = deliveries.unionByName(
            incoming_deliveries.select("file_name", "delivered_at", F.lit(True).alias("_incoming"))
        )
    deliveries = deliveries.groupBy("file_name", "delivered_at").agg(F.min("_incoming").alias("_incoming"))
    winners = deliveries.groupBy("file_name").agg(
        F.max(F.struct("delivered_at", (~F.col("_incoming")).alias("_current"))).alias("_w")
    ).select(
        "file_name",
        F.col("_w.delivered_at").alias("delivered_at"),
        (~F.col("_w._current")).alias("_incoming"),
    )
    return both.join(winners, ["file_name", "delivered_at", "_incoming"], "left_semi").drop("_incoming")


def delivery_changes(rows: DataFrame) -> DataFrame:
    """Differences between each valid delivery and the previous one of the same file.

    ``rows`` holds the export rows of every valid delivery. For every delivery but
    a file's earliest, compare with the delivery just before it at equal
    position: 'added', 'removed' or 'changed' (any export column differs, nulls
    equal). Unchanged positions give no row.
    """
    deliveries = rows.select("file_name", "delivered_at").distinct()
    # A file has few deliveries, so ordering them per file is a small window.
    w = Window.partitionBy("file_name").orderBy("delivered_at")
    pairs = deliveries.withColumn("_previous", F.lag("delivered_at").over(w)).where(F.col("_previous").isNotNull())
    key = ["file_name", "delivered_at", "position"]
    newer = rows.join(pairs.select("file_name", "delivered_at"), ["file_name", "delivered_at"], "inner").select(
        *key, *[F.col(c).alias(f"_n_{c}") for c in REGISTER_EXPORT_COLUMNS], F.lit(True).alias("_in_new")
    )
    older = rows.join(
        pairs.select("file_name", F.col("_previous").alias("delivered_at"), F.col("delivered_at").alias("_newer")),
        ["file_name", "delivered_at"],
        "inner",
    ).select(
        "file_name",
        F.col("_newer").alias("delivered_at"),
        "position",
        *[F.col(c).alias(f"_o_{c}") for c in REGISTER_EXPORT_COLUMNS],
        F.lit(True).alias("_in_old"),
    )
    joined = newer.join(older, key, "full_outer")
    differs = F.lit(False)
    for c in REGISTER_EXPORT_COLUMNS:
        differs = differs | ~F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return joined.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def _plain_number(c: Column) -> Column:
    return c.isNotNull() & c.rlike(r"^[0-9]+$")


def field_check(rows: DataFrame) -> DataFrame:
    """Entries whose block, page or line is missing or not made only of ASCII digits."""
    parts = ["block", "page", "line"]
    bad = F.filter(
        F.array(*[F.when(~_plain_number(F.col(p)), F.lit(p)) for p in parts]), lambda x: x.isNotNull()
    )
    return rows.select("file_name", "position", "id", *parts, bad.alias("bad")).where(F.size("bad") > 0)


def duplicate_entries(rows: DataFrame) -> DataFrame:
    """Entries that repeat an earlier entry of the same file in all six transcribed values.

    Entries are grouped by file and a digest of the six values (nulls told apart
    from text); the lowest position of each group is the first occurrence.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in COMPARED])), 256)
    keyed = rows.withColumn("_key", digest)
    firsts = keyed.groupBy("file_name", "_key").agg(
        F.min("position").alias("first_position"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    joined = keyed.join(firsts, ["file_name", "_key"], "inner")
    return joined.where(F.col("position") != F.col("first_position")).select(
        "file_name", "position", F.col("first_position").cast("int").alias("first_position"), "id"
    )


def page_gaps(rows: DataFrame) -> DataFrame:
    """Line numbers 1..max missing from each transcribed page.

    Pages are (file_name, register, block, page) over entries whose block, page
    and line are plain numbers. Missing lines are found as the gaps between
    consecutive present line numbers, so work grows with the gaps, not with the
    page's highest line number times the number of pages.
    """
    good = rows.where(
        F.col("register").isNotNull()
        & _plain_number(F.col("block"))
        & _plain_number(F.col("page"))
        & _plain_number(F.col("line"))
    ).select(
        "file_name",
        "register",
        F.col("block").try_cast("int").alias("block"),
        F.col("page").try_cast("int").alias("page"),
        F.col("line").try_cast("int").alias("line"),
    ).where(F.col("block").isNotNull() & F.col("page").isNotNull() & F.col("line").isNotNull())
    page = ["file_name", "register", "block", "page"]
    present = good.where(F.col("line") >= 1).select(*page, "line").distinct()
    w = Window.partitionBy(*page).orderBy("line")
    with_prev = present.withColumn("_prev", F.coalesce(F.lag("line").over(w), F.lit(0)))
    gaps = with_prev.where(F.col("line") - F.col("_prev") > 1)
    return gaps.select(
        *page, F.explode(F.sequence(F.col("_prev") + 1, F.col("line") - 1)).alias("missing_line")
    )


def entries_per_label(rows: DataFrame) -> DataFrame:
    """Per register label (null included): entries, files and entries with an empty title."""
    return rows.groupBy("register").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("file_name").alias("files"),
        F.count(F.when(F.col("clean_title").isNull() | (F.col("clean_title") == ""), 1)).alias("empty_titles"),
    )


def window_parts(windows: DataFrame) -> DataFrame:
    """label, window: every window name and each of its '|'-separated parts, for dated windows."""
    dated = windows.where(F.col("year").isNotNull())
    parts = dated.select(F.col("register").alias("window"), F.explode(F.split("register", r"\|")).alias("label"))
    whole = dated.select(F.col("register").alias("window"), F.col("register").alias("label"))
    return parts.unionByName(whole).distinct()


def labels_without_window(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Register labels with no window of that name or part: register, entries, files."""
    parts = windows.select(F.explode(F.split("register", r"\|")).alias("label"))
    labels = parts.unionByName(windows.select(F.col("register").alias("label"))).distinct()
    labelled = rows.where(F.col("register").isNotNull())
    orphan = labelled.join(broadcast_if_small(labels), labelled["register"] == F.col("label"), "left_anti")
    return orphan.groupBy("register").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("file_name").alias("files")
    )
