"""Laws of the bridge and the audits, checked on random small tables against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import product

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from hublink.plans import asof, audit, bridges
from hublink.sources.tables import Tables

# Tiny key spaces make repeats, dangling links and NULLs likely.  All values,
# including the example.com addresses, are made up for the test.
PARTY_KEYS = st.sampled_from(["p1", "p2", "p3", None])
TARGETS = st.sampled_from(["t1", "t2", "t3", None])
TIMES = st.sampled_from(["2011-01-01 00:00:00", "2012-01-01 00:00:00", "2013-06-01 00:00:00", None])
CREATED = st.sampled_from(["2010-05-03 09:00:00", "2010-06-01 00:00:00", "2010-5-3 09:00:00", None])


def _links(max_size=6):
    return st.lists(st.tuples(PARTY_KEYS, TARGETS, TIMES), max_size=max_size)


inputs = st.fixed_dictionaries({
    "party": st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3", "p4"]), CREATED), max_size=5),
    "hh": _links(), "ph": _links(), "em": _links(),
    "household": st.lists(TARGETS, max_size=4),
    "phone": st.lists(TARGETS, max_size=4),
    "email": st.lists(TARGETS, max_size=4),
    "person": st.lists(st.tuples(PARTY_KEYS, st.sampled_from(["p1", "n1", "n2"])), max_size=4),
})


def _tables(spark, d) -> Tables:
    link = "party {0} string, target {0} string, last_update_date string"
    return Tables(spark, frames={
        "party": spark.createDataFrame(d["party"], "rowid_object string, create_date string"),
        "household_prty_rel": spark.createDataFrame(d["hh"], link.replace("party {0}", "rowid_cdh_party")
                                                     .replace("target {0}", "rowid_cdh_household")),
        "prty_phone_contact": spark.createDataFrame(d["ph"], link.replace("party {0}", "party_id")
                                                    .replace("target {0}", "phone_contact_id")),
        "prty_email": spark.createDataFrame(d["em"], link.replace("party {0}", "party_id")
                                            .replace("target {0}", "email_id")),
        "household": spark.createDataFrame([(k,) for k in d["household"]], "rowid_object string"),
        "phone_contact": spark.createDataFrame(
            [(k, "202", f"555{i}") for i, k in enumerate(d["phone"])],
            "rowid_object string, phone_area_cd string, phone_num string"),
        "email": spark.createDataFrame([(k, f"{k}@example.com") for k in d["email"]],
                                       "rowid_object string, email_addr_nm string"),
        "person": spark.createDataFrame(d["person"], "party_id string, rowid_object string"),
    })


def _branch(links, entities, values):
    def rows(pid):
        out = []
        for party, target, _ in links:
            if party is not None and party == pid:
                hits = [values(i, e) for i, e in enumerate(entities) if e is not None and e == target]
                out += hits or [None]
        return out or [None]
    return rows


def _brute_bridge(d):
    hh = _branch(d["hh"], d["household"], lambda i, e: e)
    ph = _branch(d["ph"], d["phone"], lambda i, e: ("202", f"555{i}"))
    em = _branch(d["em"], d["email"], lambda i, e: f"{e}@example.com")
    out = Counter()
    for pid, created in d["party"]:
        for h, p, e in product(hh(pid), ph(pid), em(pid)):
            area, num = p if p else (None, None)
            out[(created, pid, h, area, num, e)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(inputs)
def test_bridge_equals_brute_force_and_fanout_predicts_it(spark, d):
    tables = _tables(spark, d)
    want = _brute_bridge(d)
    got = Counter(tuple(r) for r in bridges.contact_bridge(tables).collect())
    assert got == want
    # Salting every party with more than one household link changes nothing.
    salted = Counter(tuple(r) for r in bridges.contact_bridge(tables, hot_rows=1).collect())
    assert salted == want
    salted_distinct = bridges.distinct_bridge(tables, hot_rows=1)
    assert Counter(tuple(r) for r in salted_distinct.collect()) == Counter(set(want))
    stages = [r.n_rows for r in audit.join_fanout(tables).orderBy("stage_no").collect()]
    assert stages[-1] == sum(want.values())
    assert stages == sorted(stages)
    assert Counter(tuple(r) for r in bridges.distinct_bridge(tables).collect()) == Counter(set(want))
    per_party = {r.party_id: r.n_bridge_rows for r in audit.bridge_fanout_per_party(tables).collect()}
    for pid in per_party:
        assert per_party[pid] == sum(v for k, v in want.items() if k[1] == pid)


def _brute_people(d):
    """Person bridge rows, the party's emails, and both together by party key and by person key."""
    def found(links, entities, pid, value):
        return [value(i, e) for p, t, _ in links if p == pid for i, e in enumerate(entities) if t is not None and e == t]

    people = [(created, person, pid, h, "202", number)
              for pid, created in d["party"]
              for party, person in d["person"] if party == pid
              for h in found(d["hh"], d["household"], pid, lambda i, e: e)
              for number in found(d["ph"], d["phone"], pid, lambda i, e: f"555{i}")]
    emails = [(address, pid) for pid, _ in d["party"]
              for address in found(d["em"], d["email"], pid, lambda i, e: f"{e}@example.com")]
    by_party = [(*row, address) for row in people for address, pid in emails if pid == row[2]]
    by_person = [(*row, address) for row in people for address, pid in emails if pid == row[1]]
    return tuple(map(Counter, (people, emails, by_party, by_person)))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(inputs)
@example({"party": [("p1", "2010-05-03 09:00:00"), ("p1", "2010-06-01 00:00:00"), ("p2", None)],
          "hh": [("p1", "t1", None), ("p1", "t1", None), ("p2", "t2", None)],
          "ph": [("p1", "t1", None), ("p1", "t2", None)],
          "em": [("p1", "t3", None), ("p2", "t1", None), ("p1", None, None)],
          "household": ["t1", "t1"], "phone": ["t1", "t2"], "email": ["t3", "t1", None],
          "person": [("p1", "n1"), ("p1", "p1"), (None, "n2")]})
def test_person_bridges_equal_brute_force(spark, d):
    tables = _tables(spark, d)
    people, emails, by_party, by_person = _brute_people(d)
    assert Counter(tuple(r) for r in bridges.person_bridge(tables).collect()) == people
    assert Counter(tuple(r) for r in bridges.party_emails(tables).collect()) == emails
    assert Counter(tuple(r) for r in bridges.person_email_bridge(tables).collect()) == by_party
    assert Counter(tuple(r) for r in bridges.person_email_bridge(tables, on="person_id").collect()) == by_person
    may = Counter({row: n for row, n in people.items() if (row[0] or "").startswith("2010-05")})
    assert Counter(tuple(r) for r in bridges.person_bridge(tables, "2010-05").collect()) == may


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(inputs)
def test_join_cardinality_laws_and_latest_idempotent(spark, d):
    tables = _tables(spark, d)
    cutoff = "2013-01-01 00:00:00"
    counts = {r.join_type: r.n_rows for r in audit.join_cardinality(tables, cutoff).collect()}
    assert counts["full"] == counts["left"] + counts["right"] - counts["inner"]
    assert counts["left"] >= counts["inner"] and counts["right"] >= counts["inner"]
    assert counts["full"] == asof.household_phone_as_of(tables, cutoff).count()
    latest = asof.latest_households_as_of(tables, cutoff)
    again = asof.latest_households_as_of(tables.with_frames(household_prty_rel=latest), cutoff)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in latest.collect())


def test_monthly_snapshots_partition_the_bridge(spark, sf001):
    tables = Tables(spark, sf001)
    whole = bridges.snapshot_bridge(tables)
    months = [r.m for r in tables.party.select(
        __import__("hublink.functions.months", fromlist=["valid_month_key"])
        .valid_month_key("create_date").alias("m")).where("m IS NOT NULL").distinct().collect()]
    total = sum(bridges.monthly_snapshot(tables, m).count() for m in months)
    assert total == whole.count()
