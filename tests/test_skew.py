"""Salting hot parties changes no result: every bridge with a tiny hot threshold equals the plain plan."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from hublink.operators.skew import hot_keys, join_branches, join_per_key, salt_rows
from hublink.plans import bridges
from hublink.sources.tables import Tables


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root) -> Tables:
    return Tables(spark, os.path.join(data_root, request.param))


BUILDS = {
    "contact": lambda t, h: bridges.contact_bridge(t, hot_rows=h),
    "month": lambda t, h: bridges.contact_bridge(t, "2010-05", hot_rows=h),
    "distinct": lambda t, h: bridges.distinct_bridge(t, hot_rows=h),
    "address": lambda t, h: bridges.address_bridge(t, hot_rows=h),
    "person": lambda t, h: bridges.person_bridge(t, hot_rows=h),
    "person_email": lambda t, h: bridges.person_email_bridge(t, hot_rows=h),
}


@pytest.mark.parametrize("name", sorted(BUILDS))
def test_salted_equals_plain(tables, name):
    build = BUILDS[name]
    assert _rows(build(tables, 3)) == _rows(build(tables, None))


def test_hot_keys_are_found_by_their_output(spark):
    """Salts come from the product of the counts; the largest side is the one to spread."""
    # Made-up keys: "p" is hot in its second side, "q" in its third; "r" is not in the first side.
    first = spark.createDataFrame([("p",), ("q",), ("s",), (None,)], "k string")
    second = spark.createDataFrame([("p",)] * 9 + [("q",)] * 2 + [("r",)] * 50, "k string")
    third = spark.createDataFrame([("p",)] * 2 + [("q",)] * 7 + [("s",)] * 4, "k string")
    sides = [(first, "k"), (second, "k"), (third, "k")]
    assert sorted(map(tuple, hot_keys(sides, 4).collect())) == [("p", 5, 1), ("q", 4, 2)]
    assert {r[0] for r in hot_keys(sides, 4, anchored=False).collect()} == {"p", "q", "r"}
    assert hot_keys(sides, 18) is None


def test_party_hot_only_in_phones_is_split(spark):
    """One party with one household and many phones: its rows meet in several salts, none lost."""
    party = spark.createDataFrame([("p",), ("q",)], "party string")
    households = spark.createDataFrame([("p", "h")], "hp string, household string")
    phones = spark.createDataFrame([("p", i) for i in range(1000)], "pp string, phone int")
    sides = [(party, "party"), (households, "hp"), (phones, "pp")]
    hot = hot_keys(sides, 100)
    sizes = {r[0]: r[1] for r in salt_rows(phones, "pp", hot, 2).groupBy("_salt").count().collect()}
    assert len(sizes) == 10 and max(sizes.values()) < 200
    joined = join_branches(party, "party", sides[1:], "left", hot)
    assert _rows(joined) == Counter([("p", "h", i) for i in range(1000)] + [("q", None, None)])


@pytest.mark.parametrize("key", ["coalesce", "anchor"])
@pytest.mark.parametrize("job", ["household_phone_as_of", "bridge_as_of"])
def test_salted_point_in_time_bridges(tables, key, job):
    from hublink.plans import asof
    build = getattr(asof, job)
    for cutoff in (asof.STANDARD_CUTOFF, asof.LATER_CUTOFF):
        assert _rows(build(tables, cutoff, key, hot_rows=1)) == _rows(build(tables, cutoff, key, hot_rows=None))


def test_salted_complete_contacts(tables):
    from hublink.plans import asof
    for cutoff in (asof.STANDARD_CUTOFF, asof.LATER_CUTOFF):
        assert (_rows(asof.complete_contacts(tables, cutoff, hot_rows=1))
                == _rows(asof.complete_contacts(tables, cutoff, hot_rows=None)))


def test_backfill_chunks_share_one_hot_count(tables):
    hot = bridges.hot_parties(tables, hot_rows=3)
    months = sorted({r[0] for r in bridges.snapshot_bridge(tables).select("snapshot_month").collect()})[:4]
    salted = bridges.snapshot_bridge(tables, months, hot=hot)
    plain = bridges.snapshot_bridge(tables, months, hot=None)
    assert _rows(salted) == _rows(plain)


def test_person_bridges_for_one_month(tables):
    month_rows = _rows(bridges.person_email_bridge(tables, "2010-05", hot_rows=3))
    whole = bridges.person_email_bridge(tables, hot_rows=None)
    assert month_rows == _rows(whole.where(whole.Customer_create_date.startswith("2010-05")))


def test_hot_key_of_a_summary_join_is_split(spark):
    """One key with most rows is read by several tasks, each with a copy of its summary row."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 200_000, 1, 16).selectExpr("if(id % 10 < 8, 0, id % 1000) AS k", "id AS v")
        joined = join_per_key(rows, rows.groupBy("k").count(), "k")
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
