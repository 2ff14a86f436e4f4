"""Hand-made rows for the rule-based jobs: link validation, date validity, email and phone keys.

Every key, time, address and number below is made up for the test.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hublink.plans import audit, quality
from hublink.sources.tables import Tables, declared_schema

GOOD = "12345         "
GOOD_TIME = "2012-01-31 23:59:59"


def _link(spark, rows):
    schema = declared_schema("prty_email")
    full = [(r[0], r[1], r[2], None, r[3], 0, "Y") for r in rows]
    return spark.createDataFrame(full, schema)


def test_quarantine_reasons_in_rule_order(spark):
    rows = [
        ("a", GOOD, GOOD, GOOD_TIME),                      # clean
        ("b", None, None, None),                           # party first
        ("c", GOOD, None, "bad"),                          # then target
        ("d", "12345", GOOD, GOOD_TIME),                   # not padded to 14
        ("e", "1234567890123456", GOOD, GOOD_TIME),        # too long
        ("f", "12a45         ", GOOD, GOOD_TIME),          # not digits
        ("g", " 12345        ", GOOD, GOOD_TIME),          # leading space
        ("h", GOOD, GOOD, None),                           # no time
        ("i", GOOD, GOOD, "2012-02-30 10:00:00"),          # no such day
        ("j", GOOD, GOOD, "2012-2-3 10:00:00"),            # loose form
        ("k", GOOD, GOOD, "2012-01-31 24:00:00"),          # no such hour
        ("l", "00000000000000", GOOD, GOOD_TIME),          # 14 digits, no padding
    ]
    tables = Tables(spark, frames={"prty_email": _link(spark, rows)})
    got = {r.rowid_object: (r.status, r.reason)
           for r in quality.quarantine_bad_link_rows(tables, ("prty_email",)).collect()}
    assert got == {
        "a": ("clean", None), "b": ("quarantined", "null_party"), "c": ("quarantined", "null_target"),
        "d": ("quarantined", "bad_key"), "e": ("quarantined", "bad_key"),
        "f": ("quarantined", "bad_key"), "g": ("quarantined", "bad_key"),
        "h": ("quarantined", "bad_time"), "i": ("quarantined", "bad_time"),
        "j": ("quarantined", "bad_time"), "k": ("quarantined", "bad_time"), "l": ("clean", None),
    }


def test_date_validity_classes(spark):
    ints = [20100228, 20100231, 20101301, 0, 99999999, None, 2010022, -20100228, 20000229, 19000229]
    texts = ["2010-02-28 10:00:00", "2010-02-31 10:00:00", "   ", "", None, "0", "2010-2-28 10:00:00",
             "2010-02-28T10:00:00", "2000-02-29 00:00:00", "2010-02-28 10:00:00.0"]
    df = spark.createDataFrame(list(zip(ints, texts)), "d int, t string")
    got = {r.column_name: (r.n_valid, r.n_missing, r.n_sentinel, r.n_invalid)
           for r in audit.date_validity(df, (("d", "int"), ("t", "text"))).collect()}
    # 1900 is not a leap year, so 19000229 is invalid.
    assert got["d"] == (2, 1, 2, 5)
    assert got["t"] == (2, 3, 1, 4)
    assert all(sum(v) == len(ints) for v in got.values())


def test_column_profile_counts(spark):
    rows = [(Decimal("0.00000000"), 0, "", 99999999), (Decimal("0E-8"), None, "  ", 99999999),
            (None, 0, "x", 99999999)]
    df = spark.createDataFrame(rows, "amount decimal(18,8), yr int, note string, offline int")
    got = {r.column_name: r for r in audit.column_profile(df).collect()}
    assert got["amount"].n_zero == 2 and got["amount"].n_null == 1 and got["amount"].is_constant
    assert got["yr"].n_zero + got["yr"].n_null == 3
    assert got["note"].n_blank == 2 and not got["note"].is_constant
    assert got["offline"].n_sentinel == 3 and got["offline"].is_constant
    assert got["amount"].data_type == "decimal(18,8)"


def test_email_normal_form(spark):
    rows = [("e1", " ŁUKA@Example.com "), ("e2", "łuka@example.com"), ("e3", "łuka@example.com"),
            ("e4", "a b@example.com"), ("e5", "ab@example.com"), ("e6", "   "), ("e7", None),
            ("e1", "ŁUKA@EXAMPLE.COM")]
    email = spark.createDataFrame(rows, "rowid_object string, email_addr_nm string")
    got = {r.normalized_email: (r.n_ids, r.n_rows)
           for r in quality.email_address_duplicates(Tables(spark, frames={"email": email})).collect()}
    assert got == {"łuka@example.com": (3, 4)}


def test_phone_key_ignores_punctuation(spark):
    phones = spark.createDataFrame(
        [("p1", "202", "555-1234"), ("p2", "202", " 555 1234 "), ("p3", "", "5551234"),
         ("p4", "202", "---"), ("p5", None, "5551234")],
        "rowid_object string, phone_area_cd string, phone_num string")
    links = spark.createDataFrame(
        [("a", "p1"), ("b", "p2"), ("c", "p3"), ("d", "p4"), ("e", "p5"), (None, "p1"), ("a", "p2")],
        "party_id string, phone_contact_id string")
    tables = Tables(spark, frames={"phone_contact": phones, "prty_phone_contact": links})
    got = Counter({r.phone_key: r.n_parties for r in quality.phone_shared_by_parties(tables).collect()})
    assert got == Counter({"2025551234": 2})
