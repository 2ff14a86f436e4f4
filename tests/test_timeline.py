"""Jobs over many points in time: limits at equal times, months without updates, and plans without ranking."""

from __future__ import annotations

import pytest

from hublink.operators.recency import latest_before
from hublink.plans import asof, timeline
from hublink.plans.saved import contact_link_history
from hublink.sources.tables import Tables

from oracle import rows_of_spark

LINKS = "party_id string, target string, last_update_date string"


def hub(spark, households=(), phones=(), emails=(), parties=()):
    def links(rows, party, target):
        return spark.createDataFrame(list(rows), LINKS).toDF(party, target, "last_update_date")
    return Tables(spark, frames={
        "party": spark.createDataFrame(list(parties), "rowid_object string, last_update_date string"),
        "household_prty_rel": links(households, "rowid_cdh_party", "rowid_cdh_household"),
        "prty_phone_contact": links(phones, "party_id", "phone_contact_id"),
        "prty_email": links(emails, "party_id", "email_id")})


def test_links_at_cutoffs_equal_ranking_at_each_of_them(spark, sf001):
    tables = Tables(spark, sf001)
    cutoffs = ["2007-03-01 00:00:00", "2012-10-09 10:10:01", "2012-10-09 10:10:02", "2030-01-01 00:00:00"]
    found = timeline.links_at(contact_link_history(tables), cutoffs).where("link_table = 'household_prty_rel'")
    for cutoff in cutoffs:
        latest = asof.latest_households_as_of(tables, cutoff).select("rowid_cdh_party", "rowid_cdh_household")
        assert rows_of_spark(found.where(f"cutoff = '{cutoff}'").select("party_id", "target_id")) == rows_of_spark(latest)


def test_look_up_in_saved_history_needs_no_shuffle(spark, scratch_dir):
    contact_link_history(hub(spark, households=[("1", "h", "2010-01-05 00:00:00")])).write.parquet(f"{scratch_dir}/history")
    found = timeline.links_at(spark.read.parquet(f"{scratch_dir}/history"), ["2011-01-01 00:00:00"] * 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan and "LessThan(valid_from" in plan
    assert found.count() == 1
    for wrong in ([], ["2011"]):
        with pytest.raises(ValueError):
            timeline.links_at(found, wrong)


def test_latest_before_looks_past_months_and_never_at_the_moment_itself(spark):
    def frame(*times):
        return spark.createDataFrame([("a", t) for t in times], "k string, t string")
    events = frame("2010-01-05", "2010-01-20", "2010-06-01", "2010-06-01", None)
    moments = frame("2010-01-05", "2010-01-06", "2010-05-09", "2010-06-01", "2010-06-02", "2011-01-01", None)
    found = {r.t: r.found for r in latest_before(moments, events, ["k"], "t", "found").collect()}
    assert found == {"2010-01-05": None, "2010-01-06": "2010-01-05", "2010-05-09": "2010-01-20", "2010-06-01": "2010-01-20",
                     "2010-06-02": "2010-06-01", "2011-01-01": "2010-06-01"}


def test_a_version_sees_only_links_before_it(spark):
    tables = hub(spark, parties=[("1", "2010-05-01 00:00:00"), ("1", "2010-05-01 00:00:01"), ("2", "2010-05-01 00:00:00")],
                 households=[("1", "h2", "2010-05-01 00:00:00"), ("1", "h1", "2010-05-01 00:00:00"), ("1", None, "2010-05-01 00:00:00")],
                 phones=[("1", "p", "2009-01-01 00:00:00"), ("3", "q", "2009-01-01 00:00:00")])
    rows = {(r.party_id, r.version_date[-1]): (r.household_ids, r.phone_contact_ids, r.email_ids)
            for r in timeline.party_version_contacts(tables).collect()}
    assert rows == {("1", "0"): ([], ["p"], []), ("1", "1"): (["h1", "h2"], ["p"], []), ("2", "0"): ([], [], [])}


def test_reach_counts_carry_over_and_can_fall(spark):
    tables = hub(spark, households=[("1", "h", "2010-01-01 00:00:00"), ("1", None, "2010-03-01 00:00:00"), (None, "h", "2009-01-01 00:00:00")],
                 phones=[("1", "p", "2010-01-31 00:00:00"), ("1", "q", "2010-01-31 00:00:00"), (None, "p", "2010-02-28 00:00:00")],
                 emails=[("1", "e", "2010-01-31 23:59:59"), ("1", "e", "2010-12-31 23:59:59")])
    rows = [tuple(r) for r in timeline.contact_reach_over_time(tables, "2010-01", "2010-04").orderBy("month").collect()]
    assert rows == [("2010-01", 0, 0, 0, 0, 1), ("2010-02", 1, 1, 1, 1, 3), ("2010-03", 1, 1, 1, 1, 4), ("2010-04", 0, 1, 1, 0, 4)]
    with pytest.raises(ValueError):
        timeline.contact_reach_over_time(tables, "2010-04", "2010-01")


def test_policy_changes_show_all_decimals_and_nulls_first(spark):
    rows = [("A", "2010-01-01", None, "x"), ("A", "2010-01-01", 0, "x"), ("A", "2010-02-01", 1234, "x"), ("A", "2010-02-01", 1234, "x"),
            ("A", None, 7, "y"), ("B", "2010-01-01", 1, "x")]
    frame = spark.createDataFrame(rows, "policy_num string, updated_on string, amount int, code string").withColumn(
        "amount", timeline.F.col("amount").cast("decimal(18,8)"))
    log = timeline.policy_change_log(Tables(spark, frames={"auto_policy_hist": frame})).collect()
    assert [tuple(r) for r in log] == [("A", "2010-02-01", "amount", "2010-01-01", [None, "0.00000000"], ["1234.00000000"])]
