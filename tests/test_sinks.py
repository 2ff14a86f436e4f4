"""Writes: monthly snapshot tables, saved bridges, the resumable backfill, link validation."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hublink.plans import asof, bridges, quality
from hublink.sources import sinks
from hublink.sources.tables import Tables


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(spark, sf001) -> Tables:
    return Tables(spark, sf001)


def test_snapshot_table_name():
    assert sinks.snapshot_table_name("contact_snapshot", "2010-05") == "contact_snapshot_2010_05"
    with pytest.raises(ValueError):
        sinks.snapshot_table_name("contact_snapshot", "2010-5")


def test_monthly_snapshot_tables_are_independent(spark, small, scratch_dir):
    prefix = "snap_independent"
    first = sinks.publish_monthly_snapshot(small, "2010-05", prefix, path=scratch_dir)
    second = sinks.publish_monthly_snapshot(small, "2011-02", prefix, path=scratch_dir)
    before = _rows(spark.table(first))
    # Rerunning a month replaces its table with the same rows and leaves the other alone.
    sinks.publish_monthly_snapshot(small, "2011-02", prefix, path=scratch_dir)
    assert _rows(spark.table(first)) == before
    assert _rows(spark.table(second)) == _rows(bridges.monthly_snapshot(small, "2011-02"))
    assert _rows(spark.table(first)) == _rows(bridges.monthly_snapshot(small, "2010-05"))


def test_empty_month_writes_an_empty_typed_table(spark, small, scratch_dir):
    name = sinks.publish_monthly_snapshot(small, "1990-01", "snap_empty", path=scratch_dir)
    table = spark.table(name)
    assert table.count() == 0
    assert table.columns == bridges.BRIDGE_COLUMNS


def test_bad_month_writes_nothing(spark, small):
    with pytest.raises(ValueError):
        sinks.publish_monthly_snapshot(small, "2010-13", "snap_bad")
    assert not spark.catalog.tableExists("snap_bad_2010_13")


def test_saved_bridge_fails_if_present_unless_overwrite(spark, small, scratch_dir):
    df = asof.bridge_as_of(small, asof.STANDARD_CUTOFF)
    target = os.path.join(scratch_dir, "bridge_as_of")
    sinks.save_table(df, "bridge_as_of_saved", path=target)
    with pytest.raises(AnalysisException):
        sinks.save_table(df, "bridge_as_of_saved", path=target)
    sinks.save_table(df, "bridge_as_of_saved", overwrite=True, path=target)
    assert _rows(spark.table("bridge_as_of_saved")) == _rows(df)


def test_distinct_bridge_table(spark, small, scratch_dir):
    sinks.save_distinct_bridge(small, "distinct_bridge_saved", path=os.path.join(scratch_dir, "db"))
    assert _rows(spark.table("distinct_bridge_saved")) == _rows(bridges.distinct_bridge(small))


def test_backfill_resumes_without_duplicates(spark, small, scratch_dir):
    out = os.path.join(scratch_dir, "backfill")
    months = sinks.snapshot_months(small)
    # A first run stops after a few months.
    assert sinks.backfill_snapshots(small, out, months_per_job=2, months=months[:3]) == months[:3]
    # The restart completes the rest and rewrites nothing already recorded.
    written = sinks.backfill_snapshots(small, out, months_per_job=12)
    assert written == months[3:]
    assert sinks.backfill_snapshots(small, out) == []
    got = sinks.read_backfill(spark, out)
    assert _rows(got) == _rows(bridges.snapshot_bridge(small))
    # Every partition equals that month's snapshot.
    for month in months[:5]:
        part = got.where(got.snapshot_month == month).drop("snapshot_month")
        assert _rows(part) == _rows(bridges.monthly_snapshot(small, month))


def test_backfill_brings_one_month_up_to_date(spark, small, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "backfill_one")
    sinks.backfill_snapshots(small, out)
    before = _rows(sinks.read_backfill(spark, out))
    month = sinks.snapshot_months(small)[0]
    assert sinks.backfill_snapshots(small, out, months=[month], rewrite=True) == [month]
    assert _rows(sinks.read_backfill(spark, out)) == before
    # A party arrives late for the month, then all of its parties go.
    in_month = small.party.create_date.startswith(month)
    others = {r: n for r, n in before.items() if r[-1] != month}
    late = Tables(spark, sf001, {"party": small.party.unionByName(small.party.where(in_month).limit(1))})
    assert sinks.backfill_snapshots(late, out) == [month]
    after = _rows(sinks.read_backfill(spark, out))
    assert after.total() > before.total() and {r: n for r, n in after.items() if r[-1] != month} == others
    gone = Tables(spark, sf001, {"party": small.party.where(~in_month | small.party.create_date.isNull())})
    assert sinks.backfill_snapshots(gone, out) == [month]
    assert _rows(sinks.read_backfill(spark, out)) == others


def test_backfill_writes_a_month_again_when_a_party_replaces_another(spark, sf001, small, scratch_dir):
    out = os.path.join(scratch_dir, "backfill_replaced")
    month = "2010-05"
    first, second = small.party.withColumn("create_date", F.lit(f"{month}-01 00:00:00")).dropDuplicates(["rowid_object"]).take(2)
    for row in (first, second):
        tables = Tables(spark, sf001, {"party": spark.createDataFrame([row], small.party.schema)})
        assert sinks.backfill_snapshots(tables, out) == [month]
        assert {r.People_id for r in sinks.read_backfill(spark, out).collect()} == {row.rowid_object}
    assert sinks.backfill_snapshots(tables, out) == []


def test_quarantine_is_emptied_by_a_clean_source(spark, sf001, scratch_dir):
    names, columns = quality.LINK_TABLES, Tables(spark, sf001, use_declared_schema=True)
    for source, key in (("first", "1234567890123\n"), ("second", "1234567890123 ")):
        for name in names:
            rows = columns[name].limit(1)
            key_columns = [c for c in rows.columns if c == "rowid_object" or c in ("party_id", "rowid_cdh_party", "rowid_cdh_household", "phone_contact_id", "email_id", "addr_id")]
            rows = rows.withColumns({c: F.lit(key) for c in key_columns}).withColumn("last_update_date", F.lit("2010-01-01 00:00:00"))
            rows.write.parquet(f"{scratch_dir}/{source}/{name}.parquet")
        quality.write_validated_links(Tables(spark, f"{scratch_dir}/{source}"), f"{scratch_dir}/out")
        bad = spark.read.parquet(f"{scratch_dir}/out/quarantine").count()
        assert bad == (len(names) if source == "first" else 0)


def test_validated_links_are_replaced_on_rerun(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "validated")
    quality.write_validated_links(Tables(spark, sf001), out)
    quality.write_validated_links(Tables(spark, sf001), out)
    status = quality.quarantine_bad_link_rows(Tables(spark, sf001, use_declared_schema=True))
    for name in ("household_prty_rel", "prty_email"):
        clean = spark.read.parquet(os.path.join(out, "validated", name))
        expected_clean = status.where((status.link_table == name) & (status.status == "clean")).count()
        assert clean.count() == expected_clean
        assert clean.columns == Tables(spark, sf001)[name].columns
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantined.count() == status.where(status.status == "quarantined").count()
