"""Token counts against the tokenizer applied to undivided texts."""

from __future__ import annotations

import os
import random

import pytest

from quire.llm import token_counts


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize(
    "parts",
    [["a"], ["a", "b"], list(" \n\t'sdlmtrev!"), ["中", "文", "a", " "], ["'s", "'re", " ", "  ", "\n", "x", "!", "é"],
     ["<|endoftext|>", "<|", "a", " "], list("0123456789 "), ["the ", "quick", "brown", " "], ["😀", "👍🏽", " ", "'ll"]],
)
def test_spliced_chunks_count_as_the_whole_text_does(definition, parts):
    """Made-up texts of few characters, which give chunks the most chances to disagree."""
    tokenizer, covered = token_counts._load(definition)

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    draw = random.Random(7)
    for _ in range(200):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 300)))
        chunk, overlap = draw.choice([30, 64, 100]), draw.choice([15, 20])
        assert token_counts.count_in_chunks(text.encode(), encode, covered, chunk, overlap) == len(encode(text))


def test_every_row_is_counted_whole(spark, definition):
    texts = [None, "", " ", "one two", "one two", "a<|endoftext|>b", "é" * 1023 + "z", "word " * 300_000, "x" * 700_000]
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    tokenizer, _ = token_counts._load(definition)
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    found = token_counts.token_counts(docs, definition, limit=4).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        (i // 2, len((t or "").encode()), n, n > 4) for i, (t, n) in enumerate(zip(texts, sizes))
    )
    assert sizes[5] == 3  # the special token counts once
    assert token_counts.token_counts(docs.limit(0), definition).count() == 0
