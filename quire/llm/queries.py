"""The corpus operators applied to the tables of a data folder; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import centroids, context_mixing, host_rules, minhash, mixing, pieces, repeated_units, suffixes
from quire.llm import token_counts, top_scores, toxicity
from quire.llm.tables import read_table


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    plan = mixing.repetition_plan(read_table(spark, folder, "documents"))
    return plan.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept; its source stands for its host."""
    rules = host_rules.apply_rules(read_table(spark, folder, "documents"))
    return rules.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_rate",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates and whether it is the one that stays."""
    found = minhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document when strings of 100 bytes that occur earlier are removed."""
    cut = suffixes.without_repeats(read_table(spark, folder, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, from a model that never sees the labels of a fourth of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_documents(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "threshold", (F.col("score") >= F.col("threshold")).alias("rejected"),
    )


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Each document's pieces under merge-dropout. ``model`` is a SentencePiece BPE file, by
    default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    vocabulary = pieces.Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "lossless", "pieces")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under a model that never learns from a fifth of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return context_mixing.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def texts_without_repeated_units(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the sentences and lines that occur earlier, and where these were."""
    cut = repeated_units.without_repeated_units(read_table(spark, folder, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "removed", F.col("kept").alias("text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    best = top_scores.top_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def counted_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it has more than 1,024 tokens.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer on the driver, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_counts.token_counts(read_table(spark, folder, "documents"), file.read(), limit=1024)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components after 10 rounds."""
    found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"), clusters=8, rounds=10)
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
