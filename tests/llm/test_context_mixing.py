"""Text scores: a code over all texts, the same however Spark deals out the units, with a word baseline."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import context_mixing as cm
from quire.llm.buffers import find_words, text_buffers

SCHEMA = "doc_id long, text string"
NO_MARKERS = np.zeros(0, np.uint64), np.zeros(0, np.int64)


def lower_words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up prose in two vocabularies, and odd rows."""
    random = np.random.default_rng(5)
    words = [["".join(random.choice(list(letters), random.integers(1, 9))) for _ in range(60)] for letters in ("abcde", "vwxyzé")]
    prose = [" ".join(random.choice(words[i % 2], 80)) for i in range(30)]
    return prose + [None, "", " \n\t ", "A b\x00c", "é" * 150, "x" * 5000, prose[0]]


def test_scores_do_not_depend_on_ranges_and_words_match_a_plain_count(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    rows = {r["doc_id"]: r for r in cm.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    training = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in [*lower_words(t), "\n"])
    size = sum(training.values()) + 0.5 * (len(training) + 1)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        tokens = [*lower_words(text), "\n"]
        assert (rows[i]["n_tokens"], rows[i]["train_tokens"]) == (len(tokens), sum(training.values()))
        assert rows[i]["n_known"] == sum(training[w] > 0 for w in tokens)
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((training[w] + 0.5) / size) for w in tokens))
        assert rows[i]["score"] < 0
    # Prices with given weights are the same from one range as from many, whatever is looked up by a join.
    monkeypatch.setattr(cm, "_learner", lambda sent: lambda table, edges: pa.table(
        {"item": pa.array([0]), "value": pa.array([0.2]), "share": pa.array([1.0])}
    ))
    whole = {r["doc_id"]: r["score"] for r in cm.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    monkeypatch.setattr(cm, "UNITS_PER_RANGE", 40)
    monkeypatch.setattr(cm, "FREQUENT", 20)
    parts = {r["doc_id"]: r["score"] for r in cm.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    assert parts == pytest.approx(whole)


def test_chances_of_all_continuations_add_up_to_one():
    random = np.random.default_rng(1)
    seen = random.integers(0, 50, (2, cm.ORDERS << cm.SLOT_BITS)).astype(np.float32)
    weights = random.uniform(0, 0.5, (8 * cm.LEVELS, cm.PREDICTORS))
    chances = random.uniform(0.1, 0.9, (8, cm.STEPS))
    every = [bytes([3, b]) for b in range(256) if b != 97] + [bytes([3, 97, b]) for b in range(256)]
    counts = random.integers(0, 3, len(every))
    units = cm.Range(pa.chunked_array([pa.array(every, pa.binary())]), counts)
    assert np.exp2(-cm.unit_bits(units, {}, seen, weights, chances)).sum() == pytest.approx(1)


def test_frequent_units_that_surprise_do_not_throw_the_weights_off(spark):
    """Made-up units of large counts, and tables that are sure of their next bits and often wrong."""
    random = np.random.default_rng(3)
    names = sorted({b"\x01" + bytes(random.choice(list(b"adinorst"), 3).tolist()) + b" " for _ in range(300)})
    table = pa.table({"unit": pa.array(names, pa.binary()), "n": pa.array(random.choice([1, 100_000], len(names)))})
    ones = random.integers(0, 2, cm.ORDERS << cm.SLOT_BITS) * np.float32(1e6)
    sent = spark.sparkContext.broadcast(np.stack([np.float32(1e6) - ones, ones]) + 1)
    learned = cm._learner(sent)(table, pa.table({c: [] for c in ("context", "item", "n")}))
    value, share = (learned.column(c).to_numpy()[: cm._WEIGHTS] for c in ("value", "share"))
    assert np.abs(value[share > 0] / share[share > 0]).max() < 3


def test_units_hold_every_byte_once_and_none_begins_another(texts):
    data, offsets = text_buffers(pa.array(texts, pa.string()))
    units = cm.find_units(data, offsets, find_words(data, offsets), NO_MARKERS)
    cut = [u[1:] for u in cm._binary(units, np.arange(len(units.start))).to_pylist()]
    for text, first, last in zip(texts, units.first, units.first[1:]):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        assert b"".join(cut[first:last]) == low.encode() + b"\xff"
    distinct = sorted(set(cut))
    assert not any(b.startswith(a) for a, b in zip(distinct, distinct[1:]))


def test_classes_part_words_that_do_not_share_texts():
    # Words 0 and 1 share texts, as do 2 and 3; word 4 is in all of them.
    texts = np.array([[90, 80, 1, 0, 90], [80, 85, 0, 1, 85], [1, 0, 60, 50, 60], [0, 1, 50, 55, 55], [90, 85, 60, 55, 150]])
    kinds = cm.classes_of(texts[:4, :4])
    assert kinds[0] == kinds[1] != kinds[2] == kinds[3] and kinds.all()


def test_tables_without_rows_or_training_rows(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts[-6:])), SCHEMA)
    assert cm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    scores = cm.score_texts(docs, F.lit(False)).collect()
    assert len(scores) == 6 and all(r["n_known"] == 0 and r["bits_per_byte"] == pytest.approx(8) for r in scores)
