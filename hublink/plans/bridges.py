"""Contact bridges: every party row with every combination of its contacts.

The bridge multiplies a party's branches together (households x phones x
emails), keeping every repeat; that fan-out is the product.  Each branch is
resolved link-to-entity first and then joined to parties on the party key,
so the multiplying joins share one hash partitioning of the party key and the
growing result is written once, never reshuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.functions.months import in_month, in_months, valid_month_key, validate_month
from hublink.operators.joins import semi_join_keys, key_set
from hublink.operators.links import ADDRESS, CONTACT_LINKS, EMAIL, HOUSEHOLD, PHONE, Link, link_rows, resolve_link
from hublink.operators.skew import DEFAULT_HOT_ROWS, hot_keys, join_branches
from hublink.sources.branches import read_branch
from hublink.sources.tables import Tables

BRIDGE_COLUMNS = ["Customer_create_date", "People_id", "Household_id",
                  "phone_area_cd", "phone_num", "email_address"]
ADDRESS_BRIDGE_COLUMNS = ["Customer_create_date", "People_id", "Household_id",
                          "phone_area_cd", "phone_num", "addr_id", "email_address"]
PERSON_BRIDGE_COLUMNS = ["Customer_create_date", "person_id", "Party_id", "household_id",
                         "phone_area_cd", "phone_num"]

# Month used when the monthly jobs run with their documented example.
EXAMPLE_MONTH = "2010-05"


def _party_anchor(tables: Tables, party_filter: Column | None) -> DataFrame:
    party = tables.party
    if party_filter is not None:
        party = party.where(party_filter)
    return party.select(F.col("create_date").alias("Customer_create_date"),
                        F.col("rowid_object").alias("People_id"))


# Default for ``hot``: the bridge counts its hot parties itself.
_COUNT_HOT = object()


def hot_parties(tables: Tables, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame | None:
    """Parties whose contact bridge has more than ``hot_rows`` rows (see ``operators.skew``), or None.

    Jobs that build several bridges over the same tables (the backfill's
    month chunks) count once and pass the result to each bridge.
    """
    return _hot_parties(tables, _party_anchor(tables, None), CONTACT_LINKS, None, hot_rows)


def _hot_parties(tables: Tables, anchor: DataFrame, links: tuple[Link, ...], party_keys: DataFrame | None,
                 hot_rows: int | None, branches: str | None = None) -> DataFrame | None:
    if hot_rows is None:
        return None

    def side(link: Link) -> tuple[DataFrame, str]:
        rows = link_rows(tables, link) if branches is None else read_branch(tables.spark, branches, link)
        return semi_join_keys(rows, link.party_key, party_keys), link.party_key
    return hot_keys([(anchor, "People_id"), *map(side, links)], hot_rows)


def _bridge(tables: Tables, links: tuple[Link, ...], columns: list[str],
            month: str | list[str] | None = None, distinct: bool = False,
            hot_rows: int | None = DEFAULT_HOT_ROWS, hot=_COUNT_HOT, some_parties: bool = False,
            branches: str | None = None) -> DataFrame:
    """Party rows (optionally of some creation months) left-joined to each link's branch.

    With months, the party filter reaches the Parquet scan.  Then, or if the
    party table holds only ``some_parties``, their keys drop other parties'
    link rows before the entity joins.  Parties with more than ``hot_rows``
    bridge rows are salted (see ``operators.skew``) so their fan-out is
    built by several tasks; ``hot_rows=None`` turns the check off.  With
    ``branches`` the links come from tables that ``sources.branches`` saved.
    """
    party_filter = None
    if month is not None:
        party_filter = in_months("create_date", [month] if isinstance(month, str) else month)
    anchor = _party_anchor(tables, party_filter)
    party_keys = key_set(anchor, "People_id") if some_parties or party_filter is not None else None
    if hot is _COUNT_HOT:
        hot = _hot_parties(tables, anchor, links, party_keys, hot_rows, branches)
    row_ids = hot is not None and not distinct
    sides = [resolve_link(tables, link, "left", party_keys, row_ids) if branches is None
             else read_branch(tables.spark, branches, link, party_keys, row_ids) for link in links]
    if distinct:
        # Distinct inputs make every combination distinct already: a party
        # row's tuples are the product of its distinct branch value sets.
        # Repeats collapse before any row moves to its party's task.
        anchor, sides = anchor.distinct(), [b.distinct() for b in sides]
    return join_branches(anchor, "People_id", [(b, link.party_key) for link, b in zip(links, sides)],
                         "left", hot).select(*columns)


def contact_bridge(tables: Tables, month: str | None = None,
                   hot_rows: int | None = DEFAULT_HOT_ROWS, branches: str | None = None) -> DataFrame:
    """Every party row x its household, phone and email branches (left joins, repeats kept).

    ``branches`` is the name prefix of saved branches to use instead of resolving all links again.
    """
    if month is not None:
        validate_month(month)
    return _bridge(tables, (HOUSEHOLD, PHONE, EMAIL), BRIDGE_COLUMNS, month, hot_rows=hot_rows, branches=branches)


def bridge_of_parties(tables: Tables, parties: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """The contact bridge of the given party rows alone; other parties' links are dropped early."""
    return _bridge(tables.with_frames(party=parties), (HOUSEHOLD, PHONE, EMAIL), BRIDGE_COLUMNS,
                   hot_rows=hot_rows, some_parties=True)


def monthly_snapshot(tables: Tables, month: str, branches: str | None = None) -> DataFrame:
    """The contact bridge of parties whose creation time text begins with ``month``.

    The month is validated before any table is touched.  Its filter reaches
    the party scan, and the month's party keys drop other parties' link rows
    before the entity joins.  With saved ``branches`` no link is resolved or
    shuffled for the snapshot.
    """
    validate_month(month)
    return contact_bridge(tables, month, branches=branches)


def snapshot_bridge(tables: Tables, months: list[str] | None = None, hot=_COUNT_HOT) -> DataFrame:
    """Bridge rows whose creation time begins with a valid month, with that ``snapshot_month``.

    With ``months``, only those months (each validated) are built.  For
    every month the rows equal ``monthly_snapshot`` of that month.  ``hot``
    takes a ``hot_parties`` result computed once for several calls.
    """
    if months is not None:
        for m in months:
            validate_month(m)
        if not months:
            raise ValueError("months must not be empty")
    rows = _bridge(tables, (HOUSEHOLD, PHONE, EMAIL), BRIDGE_COLUMNS, months, hot=hot)
    month = valid_month_key("Customer_create_date")
    return rows.withColumn("snapshot_month", month).where(F.col("snapshot_month").isNotNull())


def distinct_bridge(tables: Tables, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """The contact bridge without repeated rows (NULL equal to NULL)."""
    return _bridge(tables, (HOUSEHOLD, PHONE, EMAIL), BRIDGE_COLUMNS, distinct=True,
                   hot_rows=hot_rows)


def address_bridge(tables: Tables, month: str | None = None,
                   hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """The contact bridge with the party's address ids as a fourth multiplying branch."""
    if month is not None:
        validate_month(month)
    return _bridge(tables, (HOUSEHOLD, PHONE, ADDRESS, EMAIL), ADDRESS_BRIDGE_COLUMNS, month,
                   hot_rows=hot_rows)


def _person_chain(tables: Tables, month: str | None, hot_rows: int | None,
                  with_emails: bool) -> DataFrame:
    if month is not None:
        validate_month(month)
    party = tables.party
    if month is not None:
        party = party.where(in_month("create_date", month))
    anchor = party.select(F.col("create_date").alias("Customer_create_date"),
                          F.col("rowid_object").alias("Party_id"))
    # With a month, its party keys (broadcast if few) drop
    # other parties' rows before the entity joins, as in the monthly snapshot.
    party_keys = key_set(anchor, "Party_id") if month is not None else None
    persons = semi_join_keys(
        tables.person.where(F.col("party_id").isNotNull())
        .select(F.col("party_id").alias("_person_party"), F.col("rowid_object").alias("person_id")),
        "_person_party", party_keys)
    branches = [(persons, "_person_party")]
    columns = list(PERSON_BRIDGE_COLUMNS)
    sides = [(anchor, "Party_id"), *branches] + [
        (semi_join_keys(link_rows(tables, link), link.party_key, party_keys), link.party_key)
        for link in ((PHONE, HOUSEHOLD, EMAIL) if with_emails else (PHONE, HOUSEHOLD))]
    hot = hot_keys(sides, hot_rows) if hot_rows is not None else None
    branches += [(resolve_link(tables, link, "inner", party_keys, row_ids=hot is not None), link.party_key)
                 for link in (PHONE, HOUSEHOLD)]
    if with_emails:
        # party_emails repeats an address once per version of its party,
        # and that multiplicity is part of the result.
        emails = semi_join_keys(party_emails(tables).withColumnRenamed("rowid_object", "_email_party"),
                                "_email_party", party_keys)
        branches.append((emails, "_email_party"))
        columns.append("email_addr_nm")
    return (join_branches(anchor, "Party_id", branches, "inner", hot)
            .withColumnRenamed("Household_id", "household_id").select(*columns))


def person_bridge(tables: Tables, month: str | None = None,
                  hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Parties with a household, a phone and a person row; inner matches only.

    Joins run from the least to the most multiplying branch (person, phone,
    household), all on the party key, so intermediate results stay small
    and share one partitioning.  Parties with more than ``hot_rows``
    household links are salted, as in the contact bridge.
    """
    return _person_chain(tables, month, hot_rows, with_emails=False)


def party_emails(tables: Tables) -> DataFrame:
    """Email versions linked to an existing party: ``(email_addr_nm, rowid_object)`` with the party key."""
    emails = resolve_link(tables, EMAIL, "inner").withColumnRenamed("email_address", "email_addr_nm")
    parties = tables.party.select(F.col("rowid_object"))
    return parties.join(emails, F.col("rowid_object") == F.col(EMAIL.party_key), "inner").select(
        "email_addr_nm", "rowid_object")


def person_email_bridge(tables: Tables, month: str | None = None, on: str = "Party_id",
                        hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Person bridge rows paired with the party's known email addresses.

    Matching on the party key (the default), ``party_emails`` joins as one
    more party-keyed branch of the same (salted) chain, so a hot party is not
    gathered again by a separate join.  ``on='person_id'``
    matches the email's party key to the person key instead, as a separate
    join.
    """
    if on == "Party_id":
        return _person_chain(tables, month, hot_rows, with_emails=True)
    people = person_bridge(tables, month, hot_rows)
    emails = party_emails(tables).withColumnRenamed("rowid_object", "_email_party")
    return (people.join(emails, F.col(on) == F.col("_email_party"), "inner")
            .select(*PERSON_BRIDGE_COLUMNS, "email_addr_nm"))


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------

def run_contact_bridge(spark: SparkSession, path: str) -> DataFrame:
    return contact_bridge(Tables(spark, path))


def run_monthly_snapshot(spark: SparkSession, path: str, month: str = EXAMPLE_MONTH) -> DataFrame:
    return monthly_snapshot(Tables(spark, path), month)


def run_snapshot_backfill_rows(spark: SparkSession, path: str) -> DataFrame:
    return snapshot_bridge(Tables(spark, path))


def run_distinct_bridge(spark: SparkSession, path: str) -> DataFrame:
    return distinct_bridge(Tables(spark, path))


def run_address_bridge(spark: SparkSession, path: str) -> DataFrame:
    return address_bridge(Tables(spark, path))


def run_person_bridge(spark: SparkSession, path: str) -> DataFrame:
    return person_bridge(Tables(spark, path))


def run_person_bridge_month(spark: SparkSession, path: str, month: str = EXAMPLE_MONTH) -> DataFrame:
    return person_bridge(Tables(spark, path), month)


def run_party_emails(spark: SparkSession, path: str) -> DataFrame:
    return party_emails(Tables(spark, path))


def run_person_email_bridge(spark: SparkSession, path: str) -> DataFrame:
    return person_email_bridge(Tables(spark, path))


# -- reference SQL (DuckDB), written as the plain join chain ----------------------

CONTACT_BRIDGE_SQL = """
SELECT a.create_date AS Customer_create_date, a.rowid_object AS People_id,
       c.rowid_object AS Household_id, e.phone_area_cd, e.phone_num,
       g.email_addr_nm AS email_address
FROM party a
LEFT JOIN household_prty_rel b ON b.rowid_cdh_party = a.rowid_object
LEFT JOIN household c ON c.rowid_object = b.rowid_cdh_household
LEFT JOIN prty_phone_contact d ON d.party_id = a.rowid_object
LEFT JOIN phone_contact e ON e.rowid_object = d.phone_contact_id
LEFT JOIN prty_email f ON f.party_id = a.rowid_object
LEFT JOIN email g ON g.rowid_object = f.email_id
"""

MONTHLY_SNAPSHOT_SQL = f"""
SELECT * FROM ({CONTACT_BRIDGE_SQL}) bridge
WHERE starts_with(Customer_create_date, '{EXAMPLE_MONTH}')
"""

DISTINCT_BRIDGE_SQL = f"SELECT DISTINCT * FROM ({CONTACT_BRIDGE_SQL}) bridge"

ADDRESS_BRIDGE_SQL = """
SELECT a.create_date AS Customer_create_date, a.rowid_object AS People_id,
       c.rowid_object AS Household_id, e.phone_area_cd, e.phone_num, x.addr_id,
       g.email_addr_nm AS email_address
FROM party a
LEFT JOIN household_prty_rel b ON b.rowid_cdh_party = a.rowid_object
LEFT JOIN household c ON c.rowid_object = b.rowid_cdh_household
LEFT JOIN prty_phone_contact d ON d.party_id = a.rowid_object
LEFT JOIN phone_contact e ON e.rowid_object = d.phone_contact_id
LEFT JOIN party_addr x ON x.party_id = a.rowid_object
LEFT JOIN prty_email f ON f.party_id = a.rowid_object
LEFT JOIN email g ON g.rowid_object = f.email_id
"""

SNAPSHOT_BACKFILL_SQL = f"""
SELECT *, substr(Customer_create_date, 1, 7) AS snapshot_month FROM ({CONTACT_BRIDGE_SQL}) bridge
WHERE regexp_full_match(substr(Customer_create_date, 1, 7), '[0-9]{{4}}-(0[1-9]|1[0-2])')
"""
