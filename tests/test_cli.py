"""The command-line jobs: argument checks first, schema gate, then the write."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from hublink import cli
from hublink.plans import bridges
from hublink.sources.tables import Tables, register_tables


def test_bad_month_stops_before_any_session_work(spark, sf001):
    with pytest.raises(ValueError):
        cli.run(["--tables", sf001, "monthly-snapshot", "--month", "2010-13"], spark)


def test_monthly_snapshot_job(spark, sf001, scratch_dir):
    out = cli.run(["--tables", sf001, "monthly-snapshot", "--month", "2010-05", "--prefix", "cli_snap",
                   "--path", scratch_dir], spark)
    assert out["table"] == "cli_snap_2010_05"
    assert spark.table("cli_snap_2010_05").count() == bridges.monthly_snapshot(
        Tables(spark, sf001), "2010-05").count()


def test_bridge_as_of_job_refuses_to_overwrite(spark, sf001):
    cli.run(["--tables", sf001, "bridge-as-of", "--name", "cli_pit"], spark)
    with pytest.raises(AnalysisException):
        cli.run(["--tables", sf001, "bridge-as-of", "--name", "cli_pit"], spark)
    cli.run(["--tables", sf001, "bridge-as-of", "--name", "cli_pit", "--overwrite"], spark)


def test_jobs_read_catalog_tables(spark, sf001, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_hub")
    register_tables(spark, sf001, "cli_hub.c_")
    cli.run(["--catalog-prefix", "cli_hub.c_", "monthly-snapshot", "--month", "2010-05", "--prefix", "cli_from_catalog",
             "--path", scratch_dir], spark)
    want = bridges.monthly_snapshot(Tables(spark, sf001), "2010-05")
    saved = spark.table("cli_from_catalog_2010_05")
    assert saved.count() == want.count() and saved.exceptAll(want).isEmpty()
    with pytest.raises(SystemExit):
        cli.run(["--tables", sf001, "--catalog-prefix", "cli_hub.c_", "fanout"], spark)


def test_fanout_job(spark, sf001):
    out = cli.run(["--tables", sf001, "fanout"], spark)
    assert [s["stage_no"] for s in out["stages"]] == list(range(1, 8))
    assert out["stages"][-1]["n_rows"] == bridges.contact_bridge(Tables(spark, sf001)).count()


def test_schema_gate_blocks_jobs(spark, sf001, scratch_dir):
    # A made-up copy of the party table with a column retyped.
    folder = os.path.join(scratch_dir, "drifted")
    for name in ("household_prty_rel", "household", "prty_phone_contact", "phone_contact",
                 "prty_email", "email"):
        Tables(spark, sf001)[name].write.parquet(os.path.join(folder, f"{name}.parquet"))
    party = Tables(spark, sf001).party
    party.withColumn("deleted_ind", party.deleted_ind.cast("string")).write.parquet(
        os.path.join(folder, "party.parquet"))
    from hublink.plans.quality import SchemaMismatch
    with pytest.raises(SchemaMismatch):
        cli.run(["--tables", folder, "fanout"], spark)


def test_backfill_distinct_and_validation_jobs(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "backfill")
    first = cli.run(["--tables", sf001, "backfill", "--output", out, "--months-per-job", "40"], spark)
    assert first["months_written"]
    again = cli.run(["--tables", sf001, "backfill", "--output", out], spark)
    assert again["months_written"] == []
    one = ["--tables", sf001, "backfill", "--output", out, "--month", first["months_written"][0]]
    assert cli.run(one, spark)["months_written"] == []
    assert cli.run([*one, "--rewrite"], spark)["months_written"] == first["months_written"][:1]
    with pytest.raises(ValueError):
        cli.run([*one[:-1], "2010-13"], spark)
    tables = Tables(spark, sf001)
    assert spark.read.parquet(out).count() == bridges.snapshot_bridge(tables).count()

    cli.run(["--tables", sf001, "distinct-bridge", "--name", "cli_distinct"], spark)
    assert spark.table("cli_distinct").count() == bridges.distinct_bridge(tables).count()

    checked = os.path.join(scratch_dir, "checked")
    cli.run(["--tables", sf001, "validate-links", "--output", checked], spark)
    assert spark.read.parquet(os.path.join(checked, "validated", "prty_email")).count() > 0
