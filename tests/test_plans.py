"""Plan shape: filters reach the scan, the latest-row window is limited early, no Python in plans."""

from __future__ import annotations

import pytest

from hublink.plans import asof, audit, bridges, quality
from hublink.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001) -> Tables:
    return Tables(spark, sf001)


def test_month_filter_is_pushed_to_the_party_scan(tables):
    plan = _plan(bridges.monthly_snapshot(tables, "2010-05"))
    assert "StringStartsWith(create_date,2010-05)" in plan


def test_cutoff_filter_is_pushed_and_latest_rows_need_no_window(tables):
    plan = _plan(asof.latest_households_as_of(tables, asof.STANDARD_CUTOFF))
    assert "LessThan(last_update_date,2012-10-09 10:10:01)" in plan
    # The newest time per party is an aggregate joined back, not a sort of each party's rows.
    assert "Window" not in plan
    assert "partial_max(last_update_date" in plan


def test_recency_rank_windows_only_the_per_time_counts(tables):
    plan = _plan(asof.household_recency_rank(tables, asof.LATER_CUTOFF))
    window_at = plan.index("Window [")
    # Below the window sits the grouped count per (party, time).
    assert "HashAggregate" in plan[window_at:]


def test_key_lookup_prunes_with_prefix(tables):
    plan = _plan(audit.link_key_lookup(tables, "1000000088"))
    assert "StringStartsWith(rowid_cdh_party,1000000088)" in plan


def test_bridge_scans_only_needed_columns(tables):
    plan = _plan(bridges.contact_bridge(tables))
    assert "ReadSchema: struct<rowid_object:string,create_date:string>" in plan
    assert "ReadSchema: struct<rowid_cdh_household:string,rowid_cdh_party:string>" in plan


@pytest.mark.parametrize("build", [
    lambda t: bridges.contact_bridge(t),
    lambda t: bridges.distinct_bridge(t),
    lambda t: asof.bridge_as_of(t, asof.STANDARD_CUTOFF),
    lambda t: audit.join_fanout(t),
    lambda t: audit.column_profile(t.auto_policy_hist),
    lambda t: quality.quarantine_bad_link_rows(t),
])
def test_no_python_evaluation_or_cartesian_product(tables, build):
    plan = _plan(build(tables))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_hot_parties_are_salted(tables):
    hot = bridges.hot_parties(tables, 10)
    assert hot is not None and hot.count() > 0
    plan = _plan(bridges.contact_bridge(tables, hot_rows=10))
    assert "xxhash64" in plan and "explode" in plan
    assert "xxhash64" not in _plan(bridges.contact_bridge(tables, hot_rows=None))


def test_month_keys_filter_link_rows_before_any_shuffle(tables):
    plan = _plan(bridges.monthly_snapshot(tables, "2010-05"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


@pytest.mark.parametrize("key", ["coalesce", "anchor"])
def test_point_in_time_combinations_are_not_shuffled(tables, key):
    plan = _plan(asof.bridge_as_of(tables, asof.STANDARD_CUTOFF, key))
    assert plan.count("Generate explode") == 3
    # Plans are printed from the result down.
    assert plan.rindex("Generate explode") < plan.index("Exchange")


def test_recency_windows_hold_one_month_or_one_row_per_month(tables):
    plan = _plan(asof.household_recency_rank(tables, asof.LATER_CUTOFF))
    assert plan.count("Window [") == 2 and "Exchange hashpartitioning(_k" in plan


def test_point_in_time_bridge_reads_each_link_table_twice_at_most(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(asof.bridge_as_of(Tables(spark, sf001), asof.STANDARD_CUTOFF))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for table in ("household_prty_rel", "prty_phone_contact", "prty_email"):
        # One scan for the rows, one for the newest time per party.
        assert plan.count(f"{table}.parquet") <= 2, table
