"""The corpus pipeline from end to end, on made-up documents with odd rows and clashing names."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from quire.llm import pieces


def test_every_stage_takes_effect_and_odd_rows_pass(spark, scratch):
    random = np.random.default_rng(6)
    words = ["".join(random.choice(list("abcdeinorst"), random.integers(3, 8))) for _ in range(500)]
    prose = [" ".join(random.choice(words, 150)) for _ in range(80)]
    # Every fourth document is labelled toxic and has words that no other has.
    prose = [t + " vile nasty rotten" * 15 if i % 4 == 0 else t for i, t in enumerate(prose)]
    passage = " ".join(random.choice(words, 60))
    clean = [i for i in range(80) if i % 4]
    texts = dict(enumerate(prose)) | {100: prose[1], 101: prose[2] + "\n" + passage, 102: passage + "\n" + " ".join(random.choice(words, 200)), 103: None, 104: ""}
    rows = [(i, t, "en" if i % 5 else None, ["a", "b", None][i % 3], i, "own", 1) for i, t in texts.items()] + [(None, prose[3][::-1], "en", "a", 0, "own", 1)]
    schema = "doc_id long, text string, lang string, source string, copy long, _id string, _spans int"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))

    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    kept = corpus_pipeline.without_toxic(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert not {i for i in range(80) if i % 4 == 0} & {r.doc_id for r in kept.select("doc_id").collect()}

    encoded = corpus_pipeline.run(spark, scratch).collect()
    assert encoded and all(r["lossless"] for r in encoded)
    found = {r["doc_id"] for r in encoded}
    assert found <= {*clean, 101, 102, None} and 100 not in found  # the toxic, the copy and the empty are gone
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = pieces.decode_texts(spark.createDataFrame(encoded, "doc_id long, pieces array<int>, lossless boolean"), vocabulary)
    text = {r["doc_id"]: r["text"] for r in decoded.collect()}
    # The passage stays only where it occurs first.
    assert not any(passage in t for i, t in text.items() if i == 102)
