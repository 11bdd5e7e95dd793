"""Mixing sources to target weights by repeating or thinning their documents.

Words are summed for each source, every source's target divided by its size gives a
repetition rate, and a document is emitted floor(rate) times plus once more if its draw, a
seeded hash of its id, falls below the rate's fraction. Documents differ so much in length
that the words such draws take can miss the target widely, so the fraction is measured in
words: the cut lies where the documents drawn below it hold that share of their source.
Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# Steps in which a source's cut is set; a source has at most one row for each of them.
DRAW_STEPS = 4096


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    All sizes together are shared out by weight. No target exceeds ``max_repeats`` times its
    source's size; what such sources leave over goes to the others by weight. The shares are
    then min(limit, level * weight) for one common level: with sources in the order in which
    they reach their limits, the level is what the limits before a source leave, divided by
    the weights from it on, at the first source that stays within its limit. Later sources
    would give lower levels, so it is the highest that fits.
    """
    limit = F.col("source_size") * F.lit(max_repeats)
    filling = Window.orderBy(limit / F.col("weight"), F.col("_rank"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.col("_total") - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_level", level)
        .withColumn("_level", F.when(F.col("_level") * F.col("weight") <= limit, F.col("_level")))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.col("_level") * F.col("weight")))
        .drop("_total", "_level")
    )


def repetition_plan(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each row: ``row`` (a struct of the row's own columns), ``size``,
    ``source_size``, ``target`` and ``copies``.

    Sources take the weights in turn, by code point with null, a source of its own, last.
    The table of sources has one row for each, whatever its documents, and is stored, so that
    Spark knows its size when it plans the join. Rows without words have size 0; in a source
    without any words they are taken once. Rows that share an id share its draw. An empty
    table gives an empty one.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(DRAW_STEPS)).cast("int")
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(source_col).alias("_of"), draw.alias("_draw"), word_count(F.col(text_col)).alias("size"),
    )
    drawn = stored(sized.groupBy(F.col("_of").alias("_source"), "_draw").agg(F.sum("size").alias("_words")), "draws")
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[F.pmod(F.col("_rank") - 1, F.lit(len(weights)))]
    sources = (
        drawn.groupBy("_source").agg(F.sum("_words").alias("source_size"))
        .withColumn("_rank", F.row_number().over(by_name)).withColumn("weight", turn)
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    targets = source_targets(sources, max_repeats).select(
        "_source", "source_size", "target", F.floor(rate).cast("int").alias("_whole"),
        ((rate - F.floor(rate)) * F.col("source_size")).alias("_extra"),
    )
    plan = stored(_with_cuts(drawn, targets), "source-plan")
    copies = F.col("_whole") + (F.col("_draw") < F.col("_cut")).cast("int")
    return sized.join(plan, F.col("_of").eqNullSafe(F.col("_source"))).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def _with_cuts(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``_cut`` to ``targets``: documents drawn below it hold nearly ``_extra`` words."""
    up_to = Window.partitionBy("_source").orderBy("_draw")
    sums = drawn.select(F.col("_source").alias("_s"), "_draw", F.sum("_words").over(up_to).alias("_below"))
    miss = F.abs(F.col("_below") - F.col("_extra"))
    best = F.min(F.struct(miss.alias("miss"), (F.col("_draw") + 1).alias("cut")))
    return (
        targets.join(sums, F.col("_source").eqNullSafe(F.col("_s")))
        .groupBy(*targets.columns).agg(best.alias("_best"))
        .withColumn("_cut", F.when(F.col("_best.miss") < F.col("_extra"), F.col("_best.cut")).otherwise(0))
        .drop("_best", "_extra")
    )


def mix_sources(docs: DataFrame, copy_col: str | None = None, **options: object) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``repetition_plan`` says.

    ``copy_col`` names a column to add that numbers a row's copies from 0.
    """
    plan = repetition_plan(docs, **options)
    copies = plan.select("row", F.posexplode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy", "_"))
    return copies.select("row.*", *([F.col("_copy").alias(copy_col)] if copy_col else []))
