"""A corpus from raw documents to token ids, as stages that each read what the one before wrote.

Toxic documents go, one document of each group of near-duplicates stays, strings that occur
earlier in the corpus are cut out, sources are repeated or thinned to their target weights,
and the rest is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import minhash, mixing, pieces, suffixes, toxicity
from quire.llm.tables import read_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches their language's threshold, learned from ``labels``.

    Null texts are scored as empty ones.
    """
    net = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.keep_clean(docs, net)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows without an id stay; of rows that share an id and a text, one does.
    """
    classes = minhash.near_duplicates(docs)
    kept = docs.join(classes.where("kept").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings of 100 bytes that start earlier; documents left without text go."""
    return suffixes.with_kept_text(docs).where("text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")


# Numbers the copies that the source mix makes of a document.
COPY = "_mixed_copy"


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin each source's documents to its target share of words, and number the copies.

    Documents without words stay once in a source without any; elsewhere they are drawn like others.
    """
    return mixing.mix_sources(docs, copy_col=COPY)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with merge-dropout; null and empty texts have none.

    The model file is in the folder TOKENIZER_DIR.
    """
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_texts(docs, vocabulary, copy_col=COPY if COPY in docs.columns else None)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated strings", without_repeated_strings),
    ("source mix", mixed_sources),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
