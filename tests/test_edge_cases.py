"""Hand-sized inputs with known answers: repeats, dangling links, ties, the cutoff boundary.

Ids are short for reading.  A bare year means January 1 of that year at
00:00:00.  Month 2010-05 and cutoff 2013-01-01 00:00:00 are used throughout.
"""

from __future__ import annotations

from collections import Counter

import pytest

from hublink.functions.months import validate_month
from hublink.plans import asof, audit, bridges, quality
from hublink.sources.tables import Tables

MONTH = "2010-05"
CUTOFF = "2013-01-01 00:00:00"


def _y(year: int | None) -> str | None:
    return None if year is None else f"{year}-01-01 00:00:00"


@pytest.fixture(scope="module")
def tables(spark) -> Tables:
    # Every id, phone number and address below is made up for the test.
    frames = {
        "party": spark.createDataFrame(
            [("1", "2010-05-03 09:00:00", _y(2010)), ("2", "2010-05-31 23:59:59", _y(2010)),
             ("3", "2010-06-01 00:00:00", _y(2010)), ("4", None, _y(2010))],
            "rowid_object string, create_date string, last_update_date string"),
        "household_prty_rel": spark.createDataFrame(
            [("r1", "1", "H1", _y(2011)), ("r2", "1", "H9", _y(2012)),
             ("r3", "3", "H1", _y(2013)), ("r4", "9", "H1", _y(2011))],
            "rowid_object string, rowid_cdh_party string, rowid_cdh_household string, "
            "last_update_date string"),
        "household": spark.createDataFrame([("H1",), ("H1",)], "rowid_object string"),
        "prty_phone_contact": spark.createDataFrame(
            [("1", "P1", _y(2012)), ("1", "P1", _y(2012)), ("1", "P2", _y(2012)),
             ("3", "P3", _y(2011)), ("4", "P3", None)],
            "party_id string, phone_contact_id string, last_update_date string"),
        "phone_contact": spark.createDataFrame(
            [("P1", "202", "5550101"), ("P2", "202", "5550102"), ("P3", "202", "5550103")],
            "rowid_object string, phone_area_cd string, phone_num string"),
        "prty_email": spark.createDataFrame(
            [("1", "E1", _y(2011)), ("3", "E2", _y(2011))],
            "party_id string, email_id string, last_update_date string"),
        "email": spark.createDataFrame(
            [("E1", "a@example.com"), ("E2", "b@example.com")],
            "rowid_object string, email_addr_nm string"),
    }
    return Tables(spark, frames=frames)


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_contact_bridge_keeps_repeats_and_dangling_links(tables):
    rows = bridges.contact_bridge(tables).collect()
    per_party = Counter(r.People_id for r in rows)
    assert per_party == {"1": 9, "2": 1, "3": 2, "4": 1}
    # H9 has no household row: the link survives with a NULL household.
    assert {r.Household_id for r in rows if r.People_id == "1"} == {"H1", None}


def test_monthly_snapshot_slices_by_creation_text(tables):
    assert bridges.monthly_snapshot(tables, MONTH).count() == 10
    empty = bridges.monthly_snapshot(tables, "2010-07")
    assert empty.count() == 0
    assert empty.columns == bridges.BRIDGE_COLUMNS


@pytest.mark.parametrize("month", ["2010-13", "abcdefg", "2010-05-01", "2010-5", "2010-00", ""])
def test_bad_months_are_rejected(tables, month):
    with pytest.raises(ValueError):
        validate_month(month)
    with pytest.raises(ValueError):
        bridges.monthly_snapshot(tables, month)


def test_distinct_bridge_equals_distinct_of_bridge(tables):
    distinct = bridges.distinct_bridge(tables)
    assert distinct.count() == 7
    assert _rows(distinct) == Counter(set(_rows(bridges.contact_bridge(tables))))


def test_join_fanout_stages(tables):
    rows = audit.join_fanout(tables).orderBy("stage_no").collect()
    assert [r.n_rows for r in rows] == [4, 5, 7, 13, 13, 13, 13]
    assert rows[0].growth is None
    assert rows[1].growth == pytest.approx(5 / 4)


def test_latest_households_drop_the_cutoff_instant(tables):
    got = {(r.rowid_cdh_party, r.rowid_cdh_household)
           for r in asof.latest_households_as_of(tables, CUTOFF).collect()}
    assert got == {("1", "H9"), ("9", "H1")}


def test_latest_phones_keep_ties_and_repeats(tables):
    links = tables.prty_phone_contact
    from hublink.operators.recency import latest_rows
    assert latest_rows(links, "party_id", "last_update_date", CUTOFF).count() == 4
    assert asof.latest_phones_as_of(tables, CUTOFF).count() == 3


def test_bridge_as_of_coalesced_key(tables):
    got = _rows(asof.bridge_as_of(tables, CUTOFF))
    assert got == Counter({("1", "H9", "P1", "E1"): 1, ("1", "H9", "P2", "E1"): 1,
                           ("9", "H1", None, None): 1, ("3", None, "P3", "E2"): 1})


def test_bridge_as_of_anchored_key(tables):
    got = _rows(asof.bridge_as_of(tables, CUTOFF, key="anchor"))
    assert got == Counter({("1", "H9", "P1", "E1"): 1, ("1", "H9", "P2", "E1"): 1,
                           ("9", "H1", None, None): 1, (None, None, "P3", None): 1,
                           (None, None, None, "E2"): 1})


def test_complete_contacts(tables):
    assert _rows(asof.complete_contacts(tables, CUTOFF)) == Counter(
        {("1", "H9", "P1", "E1"): 1, ("1", "H9", "P2", "E1"): 1})


def test_join_cardinality_identity(tables):
    got = {r.join_type: r.n_rows for r in asof_join_cardinality(tables).collect()}
    assert got == {"inner": 2, "left": 3, "right": 3, "full": 4}
    assert got["full"] == got["left"] + got["right"] - got["inner"]


def asof_join_cardinality(tables):
    return audit.join_cardinality(tables, CUTOFF)


def test_parties_without_household(tables):
    assert {r.rowid_object for r in quality.parties_without_household(tables).collect()} == {"2", "4"}


def test_null_party_link_does_not_hide_parties(spark, tables):
    # A NOT IN over a set holding NULL would return nothing; the anti-join must not.
    with_null = tables.household_prty_rel.unionByName(
        spark.createDataFrame([("r5", None, "H1", _y(2011))], tables.household_prty_rel.schema))
    t = tables.with_frames(household_prty_rel=with_null)
    assert {r.rowid_object for r in quality.parties_without_household(t).collect()} == {"2", "4"}


def test_bridge_as_of_changes_between_equal_cutoffs_is_empty(tables):
    assert asof.bridge_as_of_changes(tables, CUTOFF, CUTOFF).count() == 0


def test_bridge_as_of_changes_swaps_labels(tables):
    later = "2014-01-01 00:00:00"
    forward = _rows(asof.bridge_as_of_changes(tables, CUTOFF, later))
    backward = _rows(asof.bridge_as_of_changes(tables, later, CUTOFF))
    swap = {"added": "removed", "removed": "added"}
    assert backward == Counter({(swap[k[0]],) + k[1:]: v for k, v in forward.items()})
    # Party 3's 2013 household link appears after the later cutoff.
    assert ("added", "3", "H1", "P3", "E2") in forward


def test_any_link_rows_is_a_sub_multiset(spark, data_root):
    import os
    path = os.path.join(data_root, "odd")
    t = Tables(spark, path)
    table = _rows(t.household_prty_rel)
    for n in (0, 5, 20):
        sample = _rows(audit.any_link_rows(t, n))
        assert sum(sample.values()) == min(n, sum(table.values()))
        assert not sample - table


@pytest.mark.parametrize("cutoff", ["2013-01-01", "2013-1-1 00:00:00", "01/01/2013 00:00:00", ""])
def test_malformed_cutoffs_are_rejected(tables, cutoff):
    with pytest.raises(ValueError):
        asof.latest_households_as_of(tables, cutoff)
    with pytest.raises(ValueError):
        asof.bridge_as_of(tables, cutoff)


def test_ordered_jobs_return_their_rows_in_order(spark, sf001):
    tables = Tables(spark, sf001)
    times = [r.last_update_date for r in asof.sorted_household_links(tables, asof.LATER_CUTOFF).collect()]
    assert len(set(times)) > 1 and times == sorted(times, reverse=True)
    repeats = spark.createDataFrame(
        [("p1", "h1", "2012-01-01 00:00:00"), ("p2", "h1", "2012-01-01 00:00:00")] + [("p3", "h2", "2012-01-01 00:00:00")] * 3
        + [("p4", "h2", "2012-01-01 00:00:00")] * 2,
        "rowid_cdh_party string, rowid_cdh_household string, last_update_date string")
    counts = asof.household_pair_multiplicity(Tables(spark, frames={"household_prty_rel": repeats}), asof.LATER_CUTOFF)
    assert [r.cnt for r in counts.collect()] == [3, 2, 1, 1]
