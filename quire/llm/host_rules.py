"""Quality rules for documents and for the hosts they come from.

Every document gets counts and rule failures from its own text. Failures are summed for
each host, the hosts' failure rates are shrunk towards their common mean with a beta prior
fitted to them, and hosts whose shrunk rate is high lose all their documents. Everything
is built-in Spark functions, one row per document throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.5
WINDOW = 3


def _let(value: Column, body) -> Column:
    """body(value) with ``value`` computed once for a row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that the text holds twice or more, the first one included.

    Windows are sorted by hash, so equal ones are neighbours. Each repeated window adds the
    words up to the next repeated one, three at most.
    """

    def windows(w: Column) -> Column:
        size = F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))
        return F.transform(
            F.slice(w, F.lit(1), size),
            lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
        )

    def repeated(s: Column) -> Column:
        same = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(p: Column) -> Column:
        return F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x,
        )

    return _let(words, lambda w: _let(F.sort_array(windows(w)), lambda s: _let(repeated(s), covered)))


def document_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row of ``docs``: id, ``host``, word and symbol counts, repetition, and ``base_failed``.

    Null and empty texts have no words and fail. Rows with the same id each get a row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.select(F.col(id_col), F.col(host_col).alias("host"), text.alias("_text"))
        .select(id_col, "host", "_text", F.array_remove(F.split("_text", SPACE), "").alias("_words"))
        .select(
            id_col, "host",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        )
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    return counted.withColumn("base_failed", failed)


def host_rates(rules: DataFrame) -> DataFrame:
    """Per host: documents, failures and ``host_rate``, the failure rate under a fitted beta prior.

    The prior's mean is the overall rate, and its weight in documents follows from how much
    the hosts' rates vary beyond what chance alone gives (method of moments). Hosts that
    differ little are pulled close to the mean; a host with few documents always is.
    """
    hosts = rules.groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("host_failed")
    )
    n, k = F.col("host_docs"), F.col("host_failed")
    totals = hosts.agg(
        F.sum(n).alias("_n"), F.sum(k).alias("_k"), F.count(F.lit(1)).alias("_hosts"),
        F.sum(n.cast("double") * n).alias("_nn"), F.sum(k.cast("double") * k / n).alias("_kk"),
    )
    mean = F.col("_k") / F.col("_n")
    within = mean * (1 - mean)
    # Between-host variance from the weighted sum of squares of the rates around the mean.
    spread = F.col("_kk") - F.col("_k") * mean - (F.col("_hosts") - 1) * within
    between = spread / F.nullif(F.col("_n") - F.col("_nn") / F.col("_n"), F.lit(0.0))
    weight = F.when(between > 0, F.greatest(within / between - 1, F.lit(1.0))).otherwise(F.lit(1e9))
    prior = totals.select(mean.alias("_mean"), F.coalesce(weight, F.lit(1e9)).alias("_weight"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is a single row
        "host", "host_docs", "host_failed",
        ((k + F.col("_mean") * F.col("_weight")) / (n + F.col("_weight"))).alias("host_rate"),
    )


def apply_rules(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE, **columns: str) -> DataFrame:
    """``document_rules`` with ``host_rate`` and ``kept``: neither the text nor its host failed.

    A null host is a host of its own. An empty table gives an empty one. The counts are
    stored first, so texts are read once; the join with the verdicts moves only counts.
    """
    rules = stored(document_rules(docs, **columns), "document-rules")
    verdicts = stored(host_rates(rules), "host-rates").select(F.col("host").alias("_host"), "host_rate")
    return (
        rules.join(verdicts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))
    )
