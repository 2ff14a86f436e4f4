"""Saved tables: refreshed bridges, snapshots per month, streams that see new links; traces of one party."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hublink.operators import joins
from hublink.operators.links import CONTACT_LINKS, resolve_link
from hublink.plans import bridges, contacts, saved
from hublink.sources import sinks
from hublink.sources.branches import save_branches
from hublink.sources.tables import Tables
from hublink.streaming.jobs import streaming_contact_bridge

from oracle import rows_of_spark

COLUMNS = {
    "party": ["rowid_object", "create_date", "last_update_date"],
    "household": ["rowid_object"],
    "household_prty_rel": ["rowid_object", "rowid_cdh_party", "rowid_cdh_household", "last_update_date"],
    "phone_contact": ["rowid_object", "phone_area_cd", "phone_num"],
    "prty_phone_contact": ["rowid_object", "party_id", "phone_contact_id", "last_update_date"],
    "email": ["rowid_object", "email_addr_nm"],
    "prty_email": ["rowid_object", "party_id", "email_id", "last_update_date"],
}
TIME = "2012-01-01 00:00:00"


def frame(spark, name, rows=()):
    return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in COLUMNS[name]))


def hub(spark, **rows):
    return Tables(spark, frames={name: frame(spark, name, rows.get(name, ())) for name in COLUMNS})


def new_name(prefix):
    return f"{prefix}_{uuid.uuid4().hex}"


def test_refreshed_bridge_equals_a_rebuild_and_a_second_refresh_changes_nothing(spark, sf001, scratch_dir):
    tables, name = Tables(spark, sf001), new_name("bridge")
    since = "2015-01-01 00:00:00"
    saved.save_contact_bridge(bridges.contact_bridge(saved._before_or_undated(tables, since)), name, f"{scratch_dir}/bridge")
    assert saved.refresh_contact_bridge(tables, name, scratch_dir, since).count() > 0
    assert rows_of_spark(spark.table(name).drop("party_part")) == rows_of_spark(bridges.contact_bridge(tables))
    assert saved.refresh_contact_bridge(tables, name, scratch_dir, since).count() == 0


def test_a_refresh_writes_only_the_partitions_of_changed_parties(spark, scratch_dir):
    name, people = new_name("bridge"), [(str(i), TIME, TIME) for i in range(20)]
    saved.save_contact_bridge(bridges.contact_bridge(hub(spark, party=people)), name, f"{scratch_dir}/bridge", parts=16)

    def files():
        return {r[0] for r in spark.table(name).select(F.input_file_name()).distinct().collect()}

    first = files()
    later = hub(spark, party=people, household=[("h",)], household_prty_rel=[("l", "3", "h", TIME)])
    assert saved.refresh_contact_bridge(later, name, scratch_dir, TIME).count() == 2
    assert len(first) > 5 and len(first - files()) == 1 and len(files() - first) == 1
    assert rows_of_spark(spark.table(name).drop("party_part")) == rows_of_spark(bridges.contact_bridge(later))


def test_a_refresh_empties_and_fills_partitions(spark, scratch_dir):
    name, link = new_name("bridge"), ("l", "1", "h", TIME)
    one = hub(spark, party=[("1", TIME, TIME)], household_prty_rel=[link])
    saved.save_contact_bridge(bridges.contact_bridge(one), name, f"{scratch_dir}/bridge", parts=4)
    saved.refresh_contact_bridge(hub(spark, household_prty_rel=[link]), name, scratch_dir, TIME)
    assert spark.table(name).count() == 0
    saved.refresh_contact_bridge(one, name, scratch_dir, TIME)
    assert [r.People_id for r in spark.table(name).collect()] == ["1"]


def test_changes_set_the_number_of_copies(spark, monkeypatch):
    monkeypatch.setattr(saved, "COPY_BLOCK", 2)
    schema = ", ".join(f"{c} string" for c in bridges.BRIDGE_COLUMNS)
    row, gone, kept = ("t", "1", None, None, None, "a"), ("t", "1", "h", None, None, "a"), ("t", "2", None, None, None, None)
    before = spark.createDataFrame([row, gone, kept, kept], schema)
    changes = spark.createDataFrame([(*row, 1, 5), (*gone, 1, 0)], schema + ", n_old long, n_new long")
    assert rows_of_spark(saved.apply_bridge_changes(before, changes)) == {row: 5, kept: 2}


def test_publishing_a_month_again_leaves_other_months(spark, scratch_dir):
    prefix = new_name("snap")
    early, late = ("1", "2010-05-01 00:00:00", TIME), ("2", "2010-05-09 00:00:00", TIME)
    june, june_late = ("3", "2010-06-01 00:00:00", TIME), ("4", "2010-06-02 00:00:00", TIME)

    def people(months):
        return sorted((r.snapshot_month, r.People_id) for r in sinks.read_monthly_snapshots(spark, prefix, months).collect())

    with pytest.raises(ValueError):
        sinks.publish_monthly_snapshots(hub(spark, party=[early]), prefix, scratch_dir, ["2010-05", "2010-13"])
    assert not spark.catalog.tableExists(f"{prefix}_2010_05")
    months = sinks.publish_monthly_snapshots(hub(spark, party=[early, june]), prefix, scratch_dir,
                                             ["2010-05", "2010-06", "2010-05", "2011-01"])
    assert months == ["2010-05", "2010-06", "2011-01"]
    assert people(months) == [("2010-05", "1"), ("2010-06", "3")]
    everyone = hub(spark, party=[early, late, june, june_late])
    sinks.publish_monthly_snapshots(everyone, prefix, scratch_dir, ["2010-05"])
    assert people(months) == [("2010-05", "1"), ("2010-05", "2"), ("2010-06", "3")]
    sinks.publish_monthly_snapshots(hub(spark, party=[june]), prefix, scratch_dir, ["2010-05"])
    assert people(months) == [("2010-06", "3")]


def test_a_large_key_set_still_drops_other_parties(spark):
    links = frame(spark, "prty_email", [("1", "a", "x", TIME), ("2", "b", "y", TIME), ("3", None, "z", TIME)])
    keys = joins.key_set(links.where("party_id = 'a'"), "party_id", max_keys=0)
    kept = joins.semi_join_keys(links, "party_id", keys)
    assert [r.rowid_object for r in kept.collect()] == ["1"]


def test_trace_matches_ids_exactly(spark):
    tables = hub(spark, party=[("12  ", TIME, TIME), ("012 ", TIME, TIME)],
                 household_prty_rel=[("l1", "12  ", "h1", TIME), ("l2", "12  ", "h2", TIME), ("l3", "012 ", "h1", TIME)],
                 prty_email=[("l4", "12  ", "7", TIME), ("l5", None, "7", TIME)])
    rows = contacts.bridge_row_trace(tables, "12", "2013-01-01 00:00:00", household="h2").collect()
    assert sorted((r.source, r.rowid_object, r.household_id, r.email_id) for r in rows if r.source != "bridge_as_of") == [
        ("household_prty_rel", "l2", "h2", None), ("party", "12  ", None, None), ("prty_email", "l4", None, "7")]
    assert [(r.household_id, r.email_id) for r in rows if r.source == "bridge_as_of"] == [("h2", "7")]


def test_contact_bridge_stream_sees_links_added_between_batches(spark, scratch_dir):
    def add(name, *rows):
        frame(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")

    def run():
        streaming_contact_bridge(spark, f"{scratch_dir}/party.parquet", Tables(spark, scratch_dir), f"{scratch_dir}/out",
                                 f"{scratch_dir}/checkpoint", file_glob="*.parquet")
        rows = spark.read.parquet(f"{scratch_dir}/out").collect()
        return sorted((r.People_id, r.Household_id or "") for r in rows)

    for name in COLUMNS:
        add(name)
    add("household", ("h",))
    add("party", ("1", "2010-05-01 00:00:00", TIME))
    assert run() == [("1", "")]
    add("household_prty_rel", ("l", "2", "h", TIME))
    add("party", ("2", "2010-05-01 00:00:00", TIME))
    assert run() == [("1", ""), ("2", "h")]
    # As after a stop between the last batch's write and its commit.
    commits = f"{scratch_dir}/checkpoint/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    os.remove(f"{commits}/.{last}.crc")
    assert run() == [("1", ""), ("2", "h")]


def test_bridges_from_saved_links_shuffle_only_parties(spark, sf001, scratch_dir):
    tables = Tables(spark, sf001)
    names = save_branches(tables, "saved_links", scratch_dir)
    assert [spark.table(n).count() for n in names] == [
        resolve_link(tables, link).count() for link in CONTACT_LINKS]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole = bridges.contact_bridge(tables, branches="saved_links")
        plan = whole._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 3 and plan.count("Exchange") == 1
        assert rows_of_spark(whole) == rows_of_spark(bridges.contact_bridge(tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for hot_rows in (None, 3):
        month = bridges.contact_bridge(tables, "2010-05", hot_rows, "saved_links")
        assert rows_of_spark(month) == rows_of_spark(bridges.monthly_snapshot(tables, "2010-05"))
    with pytest.raises(AnalysisException):
        save_branches(tables, "saved_links", scratch_dir)
