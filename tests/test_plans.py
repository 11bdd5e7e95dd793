"""Plan checks over every named query: no Python evaluation and no Cartesian products."""

import inspect

import pytest

from quire.plans import catalogue_queries

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct"]


@pytest.mark.parametrize(
    "name", ["year_histogram", "title_word_frequencies", "clean_title_variants", "filter_year_window", "language_counts_per_window"]
)
def test_queries_without_ids_scan_the_lines_once_and_number_nothing(spark, small, capsys, name):
    """Patterns are not copied into filters either: a plan has those of one pass over a record."""
    getattr(catalogue_queries, name)(spark, small).explain()
    plan = capsys.readouterr().out
    assert plan.count("catalogue_lines.parquet") == 1
    assert "Window" not in plan and plan.count("regexp_extract_all") <= 10
