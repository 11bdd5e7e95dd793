"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(short, long)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Made-up words with misspellings of each other, marked letters, anagrams and very long runs."""
    random = np.random.default_rng(5)
    letters = list("abcdeilnorstyéÉ÷")
    words = {"".join(random.choice(letters, random.integers(7, 11))) for _ in range(150)}
    for word in sorted(words):
        for _ in range(4):
            i, letter = random.integers(len(word)), random.choice(letters)
            word = str(random.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]]))
            words.add(word)
    words |= {"x" * 3000, "x" * 2999 + "y", "x" * 3001, "aaaaaaa", "aaaaaaaa", "gardens", "gardnes"}
    return {w: int(n) for w, n in zip(sorted(words), 10 ** random.integers(0, 5, len(words)) * 2)}


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and x != w and one_edit_apart(w, x)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("largest", [spelling.LARGEST_BUCKET, 20])
def test_groups_equal_a_comparison_of_all_pairs(spark, counts, monkeypatch, largest):
    """Also with buckets so small that most are split over several tasks."""
    monkeypatch.setattr(spelling, "LARGEST_BUCKET", largest)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = [tuple(r) for r in spelling.group_variants(words).collect()]
    assert len(found) == len(counts)
    assert set(found) == expected(counts)
    assert any(form and root != form for _, form, root, *_ in found)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Gardens gardens, GARDENS_Éventail Éventail9éventail short", None, "", "x" * 20000 + " " + "x" * 20000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    counted = spelling.count_words(spelling.letter_runs(docs)).collect()
    assert {(r["word"], r["n"]) for r in counted} == {("gardens", 3), ("Éventail", 2), ("x" * 20000, 2)}


def test_no_words_give_no_groups(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(nothing).count() == 0
    alone = spark.createDataFrame([("gardens", 4), (None, 3)], "word string, n long")
    assert [tuple(r) for r in spelling.group_variants(alone).collect()] == [("gardens", None, "gardens", 4, 0, None)]
    assert spelling.letter_runs(spark.createDataFrame([], "doc_id long, text string")).agg(F.count("*")).first()[0] == 0
