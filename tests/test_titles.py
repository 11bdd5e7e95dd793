import pytest
from pyspark.sql import functions as F

from quire.functions import titles
from quire.plans import catalogue_queries as cq
from tests import rules

CASES = [
    ("The Tin Kettle [Microform] : Vols. 2 - 14", "the tin kettle"),
    ("Harbour Notes, No 7. Vol. 3.", "harbour notes no"),
    ("Salt &amp; Pepper", "salt and pepper"),
    ("R&D, &c.", "randd andc"),
    ("&quot;Hi&quot;", "andquot hiandquot"),
    ("Rock 'n' Roll", "rock roll"),
    ("The 15th Regiment", "the th regiment"),
    ("vol2 notes", "vol notes"),
    ("a1-2b", "ab"),
    ("Miller's Tale", "millers tale"),
    ("Miller’s Tale", "miller s tale"),
    ("Café Société", "caf soci t"),
    ("añn ed", "a n"),
    ("1863", ""),
    ("NA", "na"),
    (None, None),
]


def test_clean_title_cases(spark):
    df = spark.createDataFrame(CASES, "title string, expected string")
    got = df.select("expected", titles.clean_title("title").alias("got")).collect()
    for row in got:
        assert row["got"] == row["expected"]


def test_strip_keeps_lone_inner_tab_and_strips_separators(spark):
    df = spark.createDataFrame([("a\tb  c\x1c\x1d",), ("　x  y ",)], "title string")
    got = [r[0] for r in df.select(titles.strip_title_metadata("title")).collect()]
    assert got == ["a\tb c", "x y"]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_titles_match_python_rules(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = cq.clean_titles(spark, path).collect()
    stripped = {(r.file_name, r.line_no): r.stripped for r in cq.strip_title_metadata(spark, path).collect()}
    assert rows
    for r in rows:
        assert r.clean_title == rules.clean_title(r.title), r.title
        assert stripped[(r.file_name, r.line_no)] == rules.strip_metadata(r.title), r.title


def test_clean_title_laws(spark, small):
    df = cq.clean_titles(spark, small)
    bad = df.where(F.col("clean_title").isNotNull() & ~F.col("clean_title").rlike("^([a-z]+( [a-z]+)*)?$"))
    assert bad.count() == 0
    flipped = df.select(titles.clean_title(F.upper("title")).alias("u"), "clean_title")
    assert flipped.where(~F.col("u").eqNullSafe(F.col("clean_title"))).count() == 0
