"""Estimates against exact counts, within their stated tolerances."""

from __future__ import annotations

import os

import pytest

from hublink.plans import sketches
from hublink.sources.tables import Tables

from oracle import duckdb_views


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    return Tables(spark, path), duckdb_views(path)


def test_household_member_counts_within_five_percent(dataset):
    tables, con = dataset
    exact = dict(con.execute(sketches.EXACT_HOUSEHOLD_MEMBER_COUNTS_SQL).fetchall())
    got = {r[0]: r[1] for r in sketches.approx_household_member_counts(tables).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n == 0:
            assert got[key] == 0
        else:
            assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_link_count_quantiles_rank_error(dataset):
    tables, con = dataset
    population = sorted(r[0] for r in con.execute(sketches.EXACT_LINKS_PER_PARTY_SQL).fetchall())
    n = len(population)
    rows = {r.q: r.links for r in sketches.approx_link_count_quantiles(tables).collect()}
    assert set(rows) == set(sketches.LINK_COUNT_QUANTILES)
    assert rows[1.0] == population[-1]
    for q, value in rows.items():
        ranks = [i + 1 for i, v in enumerate(population) if v == value]
        assert ranks, (q, value)
        target = q * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (q, value)


def test_distinct_column_counts_within_five_percent(dataset):
    tables, con = dataset
    df = tables.household_prty_rel
    got = {r.column_name: (r.n_rows, r.approx_distinct)
           for r in sketches.approx_distinct_column_counts(df).collect()}
    assert list(got) == df.columns
    n_rows = con.execute("SELECT count(*) FROM household_prty_rel").fetchone()[0]
    for col in df.columns:
        exact = con.execute(f"SELECT count(DISTINCT {col}) FROM household_prty_rel").fetchone()[0]
        assert got[col][0] == n_rows
        assert abs(got[col][1] - exact) <= 0.05 * exact, (col, got[col], exact)


def test_heavy_hitters_cover_every_one_percent_household(dataset):
    tables, con = dataset
    counts = dict(con.execute(
        "SELECT rowid_cdh_household, count(*) FROM household_prty_rel "
        "WHERE rowid_cdh_household IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.rowid_cdh_household: r for r in sketches.heavy_hitter_households(tables).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= set(got)
    for key, row in got.items():
        assert counts[key] >= 0.009 * total
        assert abs(row.est_links - counts[key]) <= 0.001 * total
        assert row.share == pytest.approx(row.est_links / total)
