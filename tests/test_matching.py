import itertools
import random
from quire.operators.graph import connected_components


def _sides(spark):
    # Made-up clean titles for the test: hot repeated titles, near copies, empty and one-word titles.
    entries = spark.createDataFrame(
        [("r", i, f"x:{i}", "x", "w1", t) for i, t in enumerate([
            "poems", "poems", "the tin kettle", "tin kettle the", "a b c d e", "a b c d", "sermons on x",
            "one two three four five six seven eight nine ten", "one two three four five six seven eight nine",
            "poems of old", "z",
        ])] + [("r", 100, "x:100", "x", "w2", "poems")],
        "file_name string, position int, register_id string, register string, window string, clean_title string",
    )
    catalogue = spark.createDataFrame(
        [("w1", f"NLS:{i}", t) for i, t in enumerate([
            "poems", "poems", "poems", "the tin kettle", "a b c d e", "a b c d e f g", "sermons on x y",
            "one two three four five six seven eight nine ten", "poems of old", "old poems of", "zz",
        ])] + [("w2", "NLS:w2", "poems"), ("w3", "NLS:w3", "poems")],
        "window string, catalogue_id string, clean_title string",
    )
    return entries, catalogue


def _brute(entries, catalogue, t=0.8):
    out = {}
    for e in entries.collect():
        for c in catalogue.collect():
            if e.window != c.window:
                continue
            a, b = set(e.clean_title.split(" ")), set(c.clean_title.split(" "))
            j = len(a & b) / len(a | b)
            if j >= t:
                out[(e.file_name, e.position, e.window, c.catalogue_id)] = j
    return out


def test_components_equal_union_find(spark):
    # Made-up edges for the test: a chain, a star and an isolated pair.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("s", "x1"), ("s", "x2"), ("s", "x3"), ("p", "q")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(spark, df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = set(itertools.chain.from_iterable(edges))
    expected = {n: min(x for x in nodes if find(x) == find(n)) for n in nodes}
    assert got == expected
