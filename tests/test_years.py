import pytest

from quire.functions import years
from quire.operators import records as rec
from quire.plans import catalogue_queries as cq
from tests import rules

SPANS = [
    ("1862", 1862, 1862), ("[1864]", 1864, 1864), ("c1984", 1984, 1984), ("ca. 1850", 1850, 1850),
    ("circa 1850", 1850, 1850), ("c1850?", 1850, 1850), ("c. 1850", 1850, 1850), ("Dec 1863", 1863, 1863),
    ("1863?", 1863, 1863), ("1863-64", 1863, 1863), ("C1863", 1863, 1863), ("18631864", 1863, 1864),
    ("c1850, c1870", 1850, 1850), ("1850? 1870?", 1850, 1850), ("1600-1900", 1600, 1900),
    ("1850-9999", 1850, 9999), ("Sep 85", None, None), ("[186-?]", None, None), ("", None, None),
    ("１８６３", None, None), (None, None, None),
]


def test_year_span_cases(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in SPANS], "date string")
    got = [(r.min_date, r.max_date) for r in rec.year_span(df).collect()]
    assert got == [(lo, hi) for _, lo, hi in SPANS]


def test_export_dates_and_floor(spark):
    df = spark.createDataFrame([(1600,), (1678,), (2262,), (2263,), (None,)], "y int")
    dates = [r[0] for r in df.select(years.year_to_date("y")).collect()]
    assert [d.year if d else None for d in dates] == [None, 1678, 2262, None, None]
    floored = [r[0] for r in df.select(years.floor_min_year("y")).collect()]
    assert floored == [1678, 1678, 2262, 2263, None]


def test_reach_values(spark):
    df = spark.createDataFrame([(1.0,), (0.5,), (2.0,), (0.0,), (1.5,)], "t double")
    assert [r[0] for r in df.select(years.window_reach("t")).collect()] == [1, 0, 2, 0, 1]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_mentions_and_spans_match_python_rules(spark, request, folder):
    path = request.getfixturevalue(folder)
    spans = cq.year_span(spark, path).collect()
    assert spans
    for r in spans:
        assert (r.min_date, r.max_date) == rules.year_span(r.date), r.date
    mentions = {}
    for m in cq.year_mentions(spark, path).collect():
        mentions.setdefault((m.file_name, m.line_no), []).append(
            (m.match, (m.circa_date, m.question_date, m.unqualified_date))
        )
    for r in spans:
        expected = rules.year_mentions(r.date)
        got = [v for _, v in sorted(mentions.get((r.file_name, r.line_no), []))]
        assert got == expected, r.date


def test_date_kinds_sum_to_records(spark, small):
    kinds = {r.kind: r.records for r in cq.date_kind_profile(spark, small).collect()}
    assert set(kinds) == {"undated", "circa", "questioned", "unqualified", "mixed"}
    assert sum(kinds.values()) == cq.read_catalogue(spark, small).count()
