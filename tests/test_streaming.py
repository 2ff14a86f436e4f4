"""Streaming jobs: results after a stop and restart equal the batch results, nothing twice.

A table is cut into chunk files in stored order; the first run sees some
chunks (one file per micro-batch), then the rest arrive and a second run
resumes from the same checkpoint.
"""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from hublink.plans import asof, bridges
from hublink.sources.tables import Tables, declared_schema
from hublink.streaming import jobs


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _chunks(source: str, name: str, n: int, reverse: bool = False) -> list:
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    size = -(-table.num_rows // n)
    parts = [table.slice(i * size, size) for i in range(n)]
    return parts[::-1] if reverse else parts


def _drop(folder: str, name: str, parts, start: int) -> None:
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"{name}-{start + i:03d}.parquet"))


@pytest.fixture()
def run_dirs(scratch_dir):
    folders = {k: os.path.join(scratch_dir, k) for k in ("in", "out", "ck")}
    os.makedirs(folders["in"])
    return folders


def _two_runs(run_dirs, name, parts, start_job):
    _drop(run_dirs["in"], name, parts[:2], 0)
    start_job()
    _drop(run_dirs["in"], name, parts[2:], 2)
    start_job()


def test_latest_households_resume(spark, sf001, run_dirs):
    name = "household_prty_rel"
    cutoff = asof.STANDARD_CUTOFF
    parts = _chunks(sf001, name, 4)

    def start():
        jobs.streaming_latest_households(spark, run_dirs["in"], run_dirs["out"], run_dirs["ck"],
                                         cutoff, file_glob=f"{name}-*.parquet", max_files_per_trigger=1)

    _two_runs(run_dirs, name, parts, start)
    got = jobs.read_state_table(spark, run_dirs["out"])
    assert _rows(got) == _rows(asof.latest_households_as_of(Tables(spark, sf001), cutoff))


def test_link_dedup_emits_each_row_once(spark, sf001, run_dirs):
    name = "prty_phone_contact"
    parts = _chunks(sf001, name, 4)

    def start():
        jobs.streaming_link_dedup(spark, run_dirs["in"], run_dirs["out"], run_dirs["ck"],
                                  file_glob=f"{name}-*.parquet", max_files_per_trigger=1)

    _two_runs(run_dirs, name, parts, start)
    got = _rows(spark.read.parquet(run_dirs["out"]))
    want = _rows(Tables(spark, sf001)[name].distinct())
    assert got == want
    assert max(got.values()) == 1


def test_monthly_link_counts_resume(spark, sf001, run_dirs):
    name = "household_prty_rel"
    parts = _chunks(sf001, name, 4)

    def start():
        jobs.streaming_monthly_link_counts(spark, run_dirs["in"], run_dirs["out"], run_dirs["ck"],
                                           file_glob=f"{name}-*.parquet", max_files_per_trigger=1)

    _two_runs(run_dirs, name, parts, start)
    got = {(r.month, r.n_rows) for r in spark.read.parquet(run_dirs["out"]).collect()}
    links = Tables(spark, sf001)[name]
    from hublink.functions.months import month_key
    want = {(r.month, r["count"]) for r in
            links.groupBy(month_key("last_update_date").alias("month")).count().collect()}
    assert got == want


def test_contact_bridge_stream_resume(spark, sf001, run_dirs):
    name = "party"
    tables = Tables(spark, sf001)
    parts = _chunks(sf001, name, 4)

    def start():
        jobs.streaming_contact_bridge(spark, run_dirs["in"], tables, run_dirs["out"], run_dirs["ck"],
                                      file_glob=f"{name}-*.parquet", max_files_per_trigger=1)

    _two_runs(run_dirs, name, parts, start)
    out = spark.read.parquet(run_dirs["out"])
    assert _rows(out.select(*bridges.BRIDGE_COLUMNS)) == _rows(bridges.contact_bridge(tables))
    # Each row sits in its creation month's partition.
    month_rows = out.where(out.snapshot_month == "2010-05").select(*bridges.BRIDGE_COLUMNS)
    assert _rows(month_rows) == _rows(bridges.monthly_snapshot(tables, "2010-05"))


def test_policy_state_ignores_late_older_rows(spark, sf001, run_dirs):
    name = "auto_policy_hist"
    # Newest changes arrive first, so older rows come late and must change nothing.
    parts = _chunks(sf001, name, 4, reverse=True)

    def start():
        jobs.streaming_policy_current_state(spark, run_dirs["in"], run_dirs["out"], run_dirs["ck"],
                                            file_glob=f"{name}-*.parquet", max_files_per_trigger=1)

    _two_runs(run_dirs, name, parts, start)
    got = jobs.read_state_table(spark, run_dirs["out"])
    hist = Tables(spark, sf001).auto_policy_hist
    from hublink.operators.recency import current_version
    assert _rows(got) == _rows(current_version(hist, "policy_num", "updated_on"))


def test_contact_bridge_stream_with_salted_hot_parties(spark, sf001, run_dirs):
    name = "party"
    tables = Tables(spark, sf001)
    _drop(run_dirs["in"], name, _chunks(sf001, name, 2), 0)
    jobs.streaming_contact_bridge(spark, run_dirs["in"], tables, run_dirs["out"], run_dirs["ck"],
                                  file_glob=f"{name}-*.parquet", hot_rows=3)
    out = spark.read.parquet(run_dirs["out"]).select(*bridges.BRIDGE_COLUMNS)
    assert _rows(out) == _rows(bridges.contact_bridge(tables, hot_rows=None))


def test_latest_households_stream_hand_made(spark, run_dirs):
    cutoff = "2013-01-01 00:00:00"
    schema = declared_schema("household_prty_rel")
    names = schema.fieldNames()

    def rows(*links):
        # Made-up links: (party, household, time); other columns stay NULL.
        out = []
        for party, household, ts in links:
            row = dict.fromkeys(names)
            row.update(rowid_object="r", rowid_cdh_party=party, rowid_cdh_household=household,
                       last_update_date=ts)
            out.append(tuple(row[n] for n in names))
        return spark.createDataFrame(out, schema)

    batches = [
        rows(("p1", "h1", "2011-01-01 00:00:00"), (None, "h7", "2011-05-01 00:00:00")),
        rows(("p1", "h2", "2012-01-01 00:00:00"), ("p1", "h3", "2012-01-01 00:00:00"),
             (None, "h8", "2011-05-01 00:00:00")),
        # A late older row and a row on the cutoff change nothing.
        rows(("p1", "h4", "2010-01-01 00:00:00"), ("p1", "h5", cutoff), ("p2", "h1", None)),
    ]
    for i, batch in enumerate(batches):
        pq.write_table(batch.toArrow(), f"{run_dirs['in']}/household_prty_rel-{i:03d}.parquet")
        jobs.streaming_latest_households(spark, run_dirs["in"], run_dirs["out"], run_dirs["ck"],
                                         cutoff, file_glob="*.parquet")
    import functools
    whole = functools.reduce(lambda a, b: a.unionByName(b), batches)
    got = _rows(jobs.read_state_table(spark, run_dirs["out"]))
    want = _rows(asof.latest_households_as_of(Tables(spark, frames={"household_prty_rel": whole}), cutoff))
    assert got == want
    assert got == Counter({("h2", "p1", "2012-01-01 00:00:00"): 1, ("h3", "p1", "2012-01-01 00:00:00"): 1,
                           ("h7", None, "2011-05-01 00:00:00"): 1, ("h8", None, "2011-05-01 00:00:00"): 1})


def test_state_survives_a_stop_while_the_marker_is_written(spark, scratch_dir):
    """A replayed batch starts from its predecessor's state, not from nothing."""
    table = os.path.join(scratch_dir, "state")
    write = jobs._state_batch_writer(table, "k long", lambda prior, batch: prior.unionByName(batch))
    batches = [spark.createDataFrame([(i,)], "k long") for i in range(3)]
    for i in (0, 1, 2):
        write(batches[i], i)
    shutil.rmtree(os.path.join(table, "_current", "slot=0"))
    assert sorted(r.k for r in jobs.read_state_table(spark, table).collect()) == [0, 1]
    write(batches[2], 2)
    assert sorted(r.k for r in jobs.read_state_table(spark, table).collect()) == [0, 1, 2]


def test_streams_read_tables_kept_as_folders_of_part_files(spark, scratch_dir):
    # Made-up ids, numbers and times; each table lies in two part files.
    known = {
        "party": [{"rowid_object": p, "create_date": f"2010-0{p}-01 00:00:00"} for p in "1223"],
        "household_prty_rel": [{"rowid_cdh_party": p, "rowid_cdh_household": "h", "last_update_date": t}
                               for p, t in [("1", "2010-05-01 00:00:00"), ("2", "2011-06-01 00:00:00"), ("2", "2010-05-09 00:00:00")]],
        "household": [{"rowid_object": "h"}] * 2,
        "prty_phone_contact": [{"party_id": "1", "phone_contact_id": "c"}] * 3,
        "phone_contact": [{"rowid_object": "c", "phone_area_cd": "202", "phone_num": "5550101"}],
        "prty_email": [], "email": [],
        "auto_policy_hist": [{"policy_num": "a", "updated_on": t} for t in ("2010-01-01", "2011-01-01")],
    }
    for name, rows in known.items():
        schema = declared_schema(name)
        full = [tuple(row.get(c) for c in schema.fieldNames()) for row in rows]
        spark.createDataFrame(full, schema).repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    bridge = _rows(jobs.run_streaming_contact_bridge(spark, scratch_dir))
    assert bridge == _rows(bridges.run_contact_bridge(spark, scratch_dir)) and bridge.total() == 2 * 3 + 2 * 4 + 1
    assert _rows(jobs.run_streaming_monthly_link_counts(spark, scratch_dir)) == Counter({("2010-05", 2): 1, ("2011-06", 1): 1})
    assert jobs.run_streaming_link_dedup(spark, scratch_dir).count() == 1
    assert _rows(jobs.run_streaming_latest_households(spark, scratch_dir)) == Counter(
        {("h", "1", "2010-05-01 00:00:00"): 1, ("h", "2", "2011-06-01 00:00:00"): 1})
    assert [r.updated_on for r in jobs.run_streaming_policy_current_state(spark, scratch_dir).collect()] == ["2011-01-01"]


def test_monthly_link_counts_of_a_table_without_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/household_prty_rel.parquet")
    counts = jobs.run_streaming_monthly_link_counts(spark, scratch_dir)
    assert counts.columns == ["month", "n_rows"] and counts.collect() == []
