"""Merged customers and contacts on small made-up records."""

from __future__ import annotations

import uuid

from hublink.plans import merging
from hublink.sources.tables import Tables


def test_customers_follow_confirmed_pairs_and_take_the_newest_values(spark, scratch_dir):
    records = [(1, "Old Name", None, "F", "2010"), (2, "New Name", None, None, "2012"), (3, None, "1980-01", "M", None),
               (4, "Other", None, None, "2012"), (5, "Alone", None, None, "2012")]
    # 1-2 and 2-3 are confirmed, 1-3 and 3-4 are judged different, 4-5 is disputed, 9 is unknown.
    reviews = [(1, 2, 1), (2, 1, 1), (3, 2, 1), (1, 3, 0), (3, 1, 0), (3, 4, 0), (4, 5, 1), (5, 4, 0), (5, 9, 1), (4, 4, 1), (1, 5, None)]
    contacts = [(1, "PHONE", 8), (3, "PHONE", 7), (3, "PHONE", 8), (2, "EMAIL", None), (9, "EMAIL", 1)]
    tables = Tables(spark, frames={
        "match_party": spark.createDataFrame(records, "match_id long, full_nm string, birth_dt string, gender_cd string, create_date string"),
        "match_review": spark.createDataFrame(reviews, "left_id long, right_id long, same_customer int"),
        "match_contact": spark.createDataFrame(contacts, "match_id long, contact_kind string, contact_id long")})
    name = f"customers_{uuid.uuid4().hex}"
    merging.save_customers(tables, name, scratch_dir)
    assert sorted(map(tuple, spark.table(name).collect())) == [
        (1, [1, 2, 3], "New Name", "1980-01", "F", [7, 8], [], [], 1),
        (4, [4], "Other", None, None, [], [], [], 0), (5, [5], "Alone", None, None, [], [], [], 0)]
    assert sorted(map(tuple, spark.table(f"{name}_members").collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)]


def test_contacts_with_one_value_share_a_master_and_no_link_is_lost(spark, scratch_dir):
    phones = [("p2", "555", "12-34", "2010"), ("p1", "555", "1234", "2010"), ("p3", "555", None, "2010"), ("p4", "555", "1234", "2009"), ("p4", "555", "9", "2010")]
    emails = [("p1", " A@b.c ", "2010"), ("e1", "a@B.C", "2010")]
    tables = Tables(spark, frames={
        "phone_contact": spark.createDataFrame(phones, "rowid_object string, phone_area_cd string, phone_num string, last_update_date string"),
        "email": spark.createDataFrame(emails, "rowid_object string, email_addr_nm string, last_update_date string"),
        "prty_phone_contact": spark.createDataFrame(
            [("x", "p2", "2011"), ("x", "p1", "2012"), ("x", "p2", None), ("x", "gone", None), ("x", "p4", "2010"), (None, "p1", "2010")],
            "party_id string, phone_contact_id string, last_update_date string"),
        "prty_email": spark.createDataFrame([("x", "p1", "2010")], "party_id string, email_id string, last_update_date string")})
    name = f"contacts_{uuid.uuid4().hex}"
    merging.save_consolidated_contacts(tables, name, scratch_dir)
    assert sorted(map(tuple, spark.table(name).collect())) == [
        ("EMAIL", "x", "e1", "a@b.c", 1, "2010"), ("PHONE", "x", "gone", None, 1, None), ("PHONE", "x", "p1", "5551234", 3, "2012"),
        ("PHONE", "x", "p4", "5559", 1, "2010")]
    masters = {(r.contact_kind, r.contact_id): r.master_id for r in spark.table(f"{name}_masters").collect()}
    assert masters == {("PHONE", "p1"): "p1", ("PHONE", "p2"): "p1", ("PHONE", "p3"): "p3", ("PHONE", "p4"): "p4",
                       ("PHONE", "gone"): "gone", ("EMAIL", "p1"): "e1", ("EMAIL", "e1"): "e1"}
