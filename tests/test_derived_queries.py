"""Derived queries checked against plain-Python computations over their (already checked) inputs."""

import collections
import math

import pytest

from quire.plans import catalogue_queries as cq
from quire.schema import CATALOGUE_FIELDS
from quire.sources import tables

FOLDERS = ["small", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalogue_groupings(spark, request, folder):
    path = request.getfixturevalue(folder)
    ided = cq.union_catalogue_parts(spark, path).collect()
    per_file = collections.Counter(r.file_name for r in ided)
    prefixes = collections.defaultdict(list)
    from tests import rules

    for name, n in per_file.items():
        prefixes[rules.prefix_of(name)].append((name, n))
    expected = {}
    for prefix, members in prefixes.items():
        if len(members) >= 2:
            sizes = sorted((n for _, n in members), reverse=True)
            expected[prefix] = (sorted(m for m, _ in members), sizes[1])
    got = {r.prefix: (r.files, r.colliding_ids) for r in cq.id_prefix_collisions(spark, path).collect()}
    assert got == expected

    groups = collections.defaultdict(list)
    for r in ided:
        groups[tuple(r[f] for f in CATALOGUE_FIELDS)].append((r.file_name, r.line_no))
    dup = {}
    for members in groups.values():
        if len(members) >= 2:
            first = min(members)
            dup[first] = (len(members), sorted({m for m, _ in members}))
    got = {(r.first_file, r.first_line_no): (r.copies, r.files) for r in cq.catalogue_duplicate_records(spark, path).collect()}
    assert got == dup


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_aggregates(spark, request, folder):
    path = request.getfixturevalue(folder)
    assigned = cq.assign_registers(spark, path).collect()
    windows = collections.defaultdict(list)
    for r in assigned:
        windows[(r.file_name, r.line_no)].append(r.register)
    multi = {k: sorted(v) for k, v in windows.items() if len(v) >= 2}
    got = {(r.file_name, r.line_no): r.windows for r in cq.multi_window_records(spark, path).collect()}
    assert got == multi

    titles = collections.defaultdict(set)
    for r in assigned:
        if r.clean_title:
            titles[r.register].add(r.clean_title)
    for r in cq.approx_distinct_titles_per_window(spark, path).collect():
        exact = len(titles.get(r.register, ()))
        assert (r.distinct_titles == 0) if exact == 0 else abs(r.distinct_titles - exact) <= 0.05 * exact

    years = collections.defaultdict(list)
    dated = {r.register for r in tables.register_windows(spark, path).collect() if r.year is not None}
    for r in assigned:
        if r.register in dated:
            years[r.register].append(r.min_date)
    for r in cq.approx_year_quantiles(spark, path).collect():
        vals = years[r.register]
        n = len(vals)
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n
