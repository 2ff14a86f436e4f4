"""Point-in-time jobs: each party's latest links before a cutoff, and bridges over them.

A cutoff is a time text ``yyyy-MM-dd HH:mm:ss``; a link counts when its
update time is not NULL and strictly before it.  Ties at the latest time all
survive (a party can have several latest phones).  The cutoff filter is
applied first and reaches the Parquet scan, so row groups after the cutoff
are skipped; the latest rows come from per-party aggregates joined back
(``operators.recency``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.functions.values import before
from hublink.operators.joins import full_join
from hublink.operators.links import CONTACT_LINKS, HOUSEHOLD, PHONE, Link
from hublink.operators.recency import current_version, latest_distinct, latest_rows, recency_rank
from hublink.operators.skew import (DEFAULT_HOT_ROWS, ORIGINAL, SALT, either_original, hot_keys, join_branches,
                                    salt_rows)
from hublink.sources.tables import Tables

# Cutoffs of the documented point-in-time runs: nightly batch instants.
STANDARD_CUTOFF = "2012-10-09 10:10:01"
LATER_CUTOFF = "2014-10-09 10:10:01"

AS_OF_COLUMNS = ["rowid_cdh_party", "Household_id", "phone_contact_id", "email_id"]


# -- latest links ---------------------------------------------------------------

def latest_households_as_of(tables: Tables, cutoff: str) -> DataFrame:
    """Distinct ``(rowid_cdh_household, rowid_cdh_party, last_update_date)`` at each party's latest time."""
    return latest_distinct(tables.household_prty_rel, "rowid_cdh_party", "rowid_cdh_household",
                           "last_update_date", cutoff).select(
        "rowid_cdh_household", "rowid_cdh_party", "last_update_date")


def latest_phones_as_of(tables: Tables, cutoff: str) -> DataFrame:
    """Distinct ``(party_id, phone_contact_id, last_update_date)`` at each party's latest time."""
    return latest_distinct(tables.prty_phone_contact, "party_id", "phone_contact_id",
                           "last_update_date", cutoff)


def latest_emails_as_of(tables: Tables, cutoff: str) -> DataFrame:
    """Distinct latest email links with their recency rank (always 1)."""
    return latest_distinct(tables.prty_email, "party_id", "email_id", "last_update_date",
                           cutoff, keep_rank=True)


def latest_household_links(tables: Tables, cutoff: str) -> DataFrame:
    """Each party's newest household link rows, ties and exact repeats kept, with rank."""
    links = tables.household_prty_rel.select("rowid_cdh_household", "rowid_cdh_party",
                                             "last_update_date")
    return latest_rows(links, "rowid_cdh_party", "last_update_date", cutoff)


def household_recency_rank(tables: Tables, cutoff: str) -> DataFrame:
    """Every household link before the cutoff ranked within its party, newest first."""
    links = tables.household_prty_rel.select("rowid_object", "rowid_cdh_household",
                                             "rowid_cdh_party", "last_update_date")
    return recency_rank(links, "rowid_cdh_party", "last_update_date", cutoff)


def tied_latest_phones(tables: Tables, cutoff: str) -> DataFrame:
    """Parties whose latest phone link is not unique: several phones share the newest time."""
    return (latest_phones_as_of(tables, cutoff)
            .where(F.col("party_id").isNotNull())
            .groupBy("party_id")
            .agg(F.count(F.lit(1)).alias("n_latest_phones"),
                 F.max("last_update_date").alias("latest_update_date"))
            .where(F.col("n_latest_phones") > 1))


# -- bridges over latest links ------------------------------------------------------

def _full_join_parties(sides: list[tuple[DataFrame, str]], key: str, hot: DataFrame | None) -> DataFrame:
    """Full-join ``(rows, party column)`` sides in order; the party goes to ``rowid_cdh_party`` per ``key`` mode.

    With hot parties every join is per salt (see ``operators.skew``).  A salt
    that got none of the spread side's rows holds copies alone; those are dropped.
    """
    (joined, party), *rest = sides
    if hot is not None:
        joined = salt_rows(joined, party, hot, 0)
    joined = joined.withColumnRenamed(party, "_party")
    for side, (right, right_party) in enumerate(rest, 1):
        if hot is None:
            joined = full_join(joined, "_party", right, right_party)
        else:
            right = salt_rows(right, right_party, hot, side).withColumnsRenamed(
                {SALT: "_right_salt", ORIGINAL: "_right_original"})
            joined = (full_join(joined, "_party", right, right_party, SALT, "_right_salt")
                      .withColumn(ORIGINAL, either_original("_right_original"))
                      .withColumn(SALT, F.coalesce(F.col(SALT), F.col("_right_salt")))
                      .drop("_right_salt", "_right_original"))
        if key == "coalesce":
            joined = joined.withColumn("_party", F.coalesce(F.col("_party"), F.col(right_party)))
        joined = joined.drop(right_party)
    if hot is not None:
        joined = joined.where(ORIGINAL).drop(SALT, ORIGINAL)
    return joined.withColumnRenamed("_party", "rowid_cdh_party")


def _check_key_mode(key: str) -> None:
    if key not in ("coalesce", "anchor"):
        raise ValueError(f"key must be 'coalesce' or 'anchor', got {key!r}")


def _latest_sides(tables: Tables, cutoff: str) -> list[tuple[DataFrame, str]]:
    """Each party's latest households, phones and emails, with the name of the party column."""
    return [
        (latest_households_as_of(tables, cutoff).select(
            F.col("rowid_cdh_party").alias("_household_party"), F.col("rowid_cdh_household").alias("Household_id")),
         "_household_party"),
        (latest_phones_as_of(tables, cutoff).select(
            F.col("party_id").alias("_phone_party"), "phone_contact_id"), "_phone_party"),
        (latest_emails_as_of(tables, cutoff).select(
            F.col("party_id").alias("_email_party"), "email_id"), "_email_party"),
    ]


def _hot_parties(tables: Tables, links: tuple[Link, ...], cutoff: str, hot_rows: int | None,
                 anchored: bool) -> DataFrame | None:
    """Parties whose links before the cutoff could give more than ``hot_rows`` bridge rows.

    Raw link rows bound the latest rows from above, so every party whose
    latest rows are many is found; counting the raw rows avoids computing
    the latest rows twice.  Salting a party that turns out to have few
    latest rows costs a little replication and changes no result.
    """
    if hot_rows is None:
        return None
    return hot_keys([(tables[link.link_table].where(before(link.time_col, cutoff)), link.party_col)
                     for link in links], hot_rows, anchored)


def household_phone_as_of(tables: Tables, cutoff: str, key: str = "coalesce",
                          hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Latest households beside latest phones, keeping parties that have only one of them.

    ``key='coalesce'`` keys a phone-only row by the phone's party;
    ``key='anchor'`` keeps only the household side's party id.  Parties that
    could have more than ``hot_rows`` rows are salted.
    """
    _check_key_mode(key)
    hot = _hot_parties(tables, (HOUSEHOLD, PHONE), cutoff, hot_rows, anchored=key == "anchor")
    return _full_join_parties(_latest_sides(tables, cutoff)[:2], key, hot).select(*AS_OF_COLUMNS[:3])


def _combine_per_party(sides: list[tuple[DataFrame, str]], key: str, hot: DataFrame | None) -> DataFrame:
    """Every combination of a party's rows from the ``sides``, as full joins by party would give them.

    All sides are stacked and grouped by party once, and a party's combinations are made from its lists, so
    they are never shuffled.  Hot parties are grouped per salt (see ``operators.skew``), which bounds the lists.
    A NULL party's rows match nothing and are spread by their hash.
    """
    stacked = []
    for side, (rows, party) in enumerate(sides):
        target = next(c for c in rows.columns if c != party)
        rows = salt_rows(rows, party, hot, side) if hot is not None else rows.withColumns({SALT: F.lit(0), ORIGINAL: F.lit(True)})
        alone = F.when(F.col(party).isNull(), F.struct(F.lit(side).alias("side"), F.xxhash64(target).alias("part")))
        stacked.append(rows.select(F.col(party).alias("rowid_cdh_party"), alone.alias("_alone"), SALT, ORIGINAL,
                                   F.lit(side).alias("_side"), F.col(target).alias("_target")))
    names = AS_OF_COLUMNS[1:len(sides) + 1]
    # A NULL target is a value of its own, so lists hold structs.
    lists = [F.collect_list(F.when(F.col("_side") == i, F.struct("_target"))).alias(name) for i, name in enumerate(names)]
    parties = (reduce(DataFrame.unionByName, stacked).groupBy("rowid_cdh_party", "_alone", SALT)
               .agg(*lists, F.max(ORIGINAL).alias(ORIGINAL)).where(ORIGINAL))
    if key == "anchor":
        # Without a household there is no party id to join on: each other row stands alone.
        nothing = F.array().cast(parties.schema[names[0]].dataType)
        apart = F.array(*[F.struct(*[(F.col(n) if n == own else nothing).alias(n) for n in names]) for own in names[1:]])
        together = F.array(F.struct(*names))
        known = F.size(names[0]) > 0
        parts = F.when(known, together).otherwise(F.filter(apart, lambda part: reduce(
            lambda a, b: a | b, [F.size(part[n]) > 0 for n in names[1:]])))
        parties = parties.select(F.when(known, F.col("rowid_cdh_party")).alias("rowid_cdh_party"), F.inline(parts))
    for name in names:
        parties = parties.withColumn(name, F.explode_outer(name)).withColumn(name, F.col(name)["_target"])
    return parties.select("rowid_cdh_party", *names)


def bridge_as_of(tables: Tables, cutoff: str, key: str = "coalesce",
                 hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Point-in-time contact bridge: each party's latest households, phones and emails in every combination.

    ``key`` works as in ``household_phone_as_of``.
    """
    _check_key_mode(key)
    hot = _hot_parties(tables, CONTACT_LINKS, cutoff, hot_rows, anchored=key == "anchor")
    return _combine_per_party(_latest_sides(tables, cutoff), key, hot)


def complete_contacts(tables: Tables, cutoff: str, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Parties with a latest household, phone and email at the cutoff; every combination.

    Inner joins on the party key; parties that could have more than
    ``hot_rows`` combinations are salted so these spread over tasks.
    """
    (households, party), (phones, phone_party), (emails, email_party) = _latest_sides(tables, cutoff)
    hot = _hot_parties(tables, CONTACT_LINKS, cutoff, hot_rows, anchored=True)
    joined = join_branches(households.where(F.col(party).isNotNull()), party,
                           [(phones.where(F.col("phone_contact_id").isNotNull()), phone_party),
                            (emails.where(F.col("email_id").isNotNull()), email_party)], "inner", hot)
    return joined.withColumnRenamed(party, "rowid_cdh_party").select(*AS_OF_COLUMNS)


def _links_of_changed_parties(tables: Tables, start: str, end: str) -> Tables:
    """The tables with only the links of parties that have a link updated from ``start`` until before ``end``."""
    changed = reduce(DataFrame.unionByName, [
        tables[link.link_table].where(before(link.time_col, end) & ~before(link.time_col, start))
        .select(F.col(link.party_col).alias("_changed")) for link in CONTACT_LINKS]).distinct()
    return tables.with_frames(**{
        link.link_table: tables[link.link_table].join(
            changed, F.col(link.party_col).eqNullSafe(F.col("_changed")), "left_semi") for link in CONTACT_LINKS})


def bridge_as_of_changes(tables: Tables, earlier: str, later: str) -> DataFrame:
    """Bridge combinations that appeared (``added``) or disappeared (``removed``) between cutoffs.

    Both bridges are tagged and grouped once on all columns (NULL equal to
    NULL); partial aggregation collapses repeats before the shuffle.  This is
    one exchange, where two set differences would need two anti-joins.  Only
    parties with a link updated between the cutoffs can differ, so both bridges
    are built from those parties' links (NULL parties being one group).
    """
    tables = _links_of_changed_parties(tables, *sorted((earlier, later)))
    a = bridge_as_of(tables, earlier).withColumn("_in_a", F.lit(1)).withColumn("_in_b", F.lit(0))
    b = bridge_as_of(tables, later).withColumn("_in_a", F.lit(0)).withColumn("_in_b", F.lit(1))
    grouped = a.unionByName(b).groupBy(*AS_OF_COLUMNS).agg(
        F.max("_in_a").alias("_in_a"), F.max("_in_b").alias("_in_b"))
    change = (F.when((F.col("_in_b") == 1) & (F.col("_in_a") == 0), F.lit("added"))
              .when((F.col("_in_a") == 1) & (F.col("_in_b") == 0), F.lit("removed")))
    return (grouped.withColumn("change", change).where(F.col("change").isNotNull())
            .select("change", *AS_OF_COLUMNS))


# -- household sizes at a cutoff ---------------------------------------------------

def household_size_as_of(tables: Tables, cutoff: str) -> DataFrame:
    """Per household (NULL one value), the number of latest member link rows with a party."""
    return (latest_household_links(tables, cutoff)
            .groupBy("rowid_cdh_household")
            .agg(F.first("rank").alias("rank"), F.count("rowid_cdh_party").alias("ct")))


def largest_households(tables: Tables, cutoff: str, k: int = 20) -> DataFrame:
    """The ``k`` households with the most latest member links (a top-k: sort and limit in one step)."""
    return household_size_as_of(tables, cutoff).orderBy(
        F.col("ct").desc(), F.col("rowid_cdh_household").asc_nulls_first()).limit(k)


def household_pair_multiplicity(tables: Tables, cutoff: str) -> DataFrame:
    """Repeats of each latest party-household pair; a pair containing NULL counts 0."""
    return (latest_household_links(tables, cutoff)
            .groupBy("rowid_cdh_party", "rowid_cdh_household")
            .agg(F.count_if(F.col("rowid_cdh_party").isNotNull()
                            & F.col("rowid_cdh_household").isNotNull()).alias("cnt"))
            .orderBy(F.col("cnt").desc()))


# -- plain selections before a cutoff ---------------------------------------------

def sorted_household_links(tables: Tables, cutoff: str) -> DataFrame:
    """Household links updated before the cutoff, newest first."""
    return (tables.household_prty_rel.where(before("last_update_date", cutoff))
            .select("rowid_object", "rowid_cdh_household", "rowid_cdh_party", "last_update_date")
            .orderBy(F.col("last_update_date").desc()))


def distinct_household_links(tables: Tables, cutoff: str) -> DataFrame:
    """Distinct four-column household link rows updated before the cutoff."""
    return (tables.household_prty_rel.where(before("last_update_date", cutoff))
            .select("rowid_object", "rowid_cdh_household", "rowid_cdh_party", "last_update_date")
            .distinct())


# -- current versions -----------------------------------------------------------------

def party_current_version(tables: Tables) -> DataFrame:
    return current_version(tables.party, "rowid_object", "last_update_date")


def phone_current_version(tables: Tables) -> DataFrame:
    return current_version(tables.phone_contact, "rowid_object", "last_update_date")


def email_current_version(tables: Tables) -> DataFrame:
    return current_version(tables.email, "rowid_object", "last_update_date")


def policy_state_as_of(tables: Tables, as_of: str) -> DataFrame:
    """Each policy's latest history rows strictly before ``as_of``, deduplicated on all columns."""
    hist = tables.auto_policy_hist
    rows = hist.where(F.col("policy_num").isNotNull() & before("updated_on", as_of))
    return latest_rows(rows, "policy_num", "updated_on", rank_col="_rank").select(
        *hist.columns).distinct()


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------

def run_latest_households_as_of(spark: SparkSession, path: str) -> DataFrame:
    return latest_households_as_of(Tables(spark, path), STANDARD_CUTOFF)


def run_latest_phones_as_of(spark: SparkSession, path: str) -> DataFrame:
    return latest_phones_as_of(Tables(spark, path), STANDARD_CUTOFF)


def run_latest_emails_as_of(spark: SparkSession, path: str) -> DataFrame:
    return latest_emails_as_of(Tables(spark, path), STANDARD_CUTOFF)


def run_latest_household_links(spark: SparkSession, path: str) -> DataFrame:
    return latest_household_links(Tables(spark, path), LATER_CUTOFF)


def run_household_recency_rank(spark: SparkSession, path: str) -> DataFrame:
    return household_recency_rank(Tables(spark, path), LATER_CUTOFF)


def run_household_phone_as_of(spark: SparkSession, path: str) -> DataFrame:
    return household_phone_as_of(Tables(spark, path), STANDARD_CUTOFF)


def run_bridge_as_of(spark: SparkSession, path: str) -> DataFrame:
    return bridge_as_of(Tables(spark, path), STANDARD_CUTOFF)


def run_bridge_as_of_anchored(spark: SparkSession, path: str) -> DataFrame:
    return bridge_as_of(Tables(spark, path), STANDARD_CUTOFF, key="anchor")


def run_complete_contacts(spark: SparkSession, path: str) -> DataFrame:
    return complete_contacts(Tables(spark, path), STANDARD_CUTOFF)


def run_tied_latest_phones(spark: SparkSession, path: str) -> DataFrame:
    return tied_latest_phones(Tables(spark, path), STANDARD_CUTOFF)


def run_bridge_as_of_changes(spark: SparkSession, path: str) -> DataFrame:
    return bridge_as_of_changes(Tables(spark, path), STANDARD_CUTOFF, LATER_CUTOFF)


def run_household_size_as_of(spark: SparkSession, path: str) -> DataFrame:
    return household_size_as_of(Tables(spark, path), LATER_CUTOFF)


def run_largest_households_top20(spark: SparkSession, path: str) -> DataFrame:
    return largest_households(Tables(spark, path), LATER_CUTOFF, 20)


def run_household_pair_multiplicity(spark: SparkSession, path: str) -> DataFrame:
    return household_pair_multiplicity(Tables(spark, path), LATER_CUTOFF)


def run_sorted_household_links(spark: SparkSession, path: str) -> DataFrame:
    return sorted_household_links(Tables(spark, path), LATER_CUTOFF)


def run_distinct_household_links(spark: SparkSession, path: str) -> DataFrame:
    return distinct_household_links(Tables(spark, path), LATER_CUTOFF)


def run_party_current_version(spark: SparkSession, path: str) -> DataFrame:
    return party_current_version(Tables(spark, path))


def run_phone_current_version(spark: SparkSession, path: str) -> DataFrame:
    return phone_current_version(Tables(spark, path))


def run_email_current_version(spark: SparkSession, path: str) -> DataFrame:
    return email_current_version(Tables(spark, path))


def run_policy_state_as_of(spark: SparkSession, path: str) -> DataFrame:
    return policy_state_as_of(Tables(spark, path), STANDARD_CUTOFF)


# -- reference SQL (DuckDB) -----------------------------------------------------------
# A link is a party's latest when no later link of that party exists before the cutoff.

def _newest_only(table: str, party: str, cutoff: str) -> str:
    return f"""
FROM {table} link
WHERE link.last_update_date < '{cutoff}' AND NOT EXISTS (
  FROM {table} later
  WHERE later.{party} IS NOT DISTINCT FROM link.{party}
    AND later.last_update_date > link.last_update_date AND later.last_update_date < '{cutoff}')
"""


def _latest_sql(table: str, party: str, target: str, cutoff: str) -> str:
    return f"SELECT DISTINCT {target}, {party}, last_update_date {_newest_only(table, party, cutoff)}"


LATEST_HOUSEHOLDS_AS_OF_SQL = _latest_sql("household_prty_rel", "rowid_cdh_party",
                                          "rowid_cdh_household", STANDARD_CUTOFF)
_LATEST_PHONES = _latest_sql("prty_phone_contact", "party_id", "phone_contact_id", STANDARD_CUTOFF)
_LATEST_EMAILS = _latest_sql("prty_email", "party_id", "email_id", STANDARD_CUTOFF)
LATEST_PHONES_AS_OF_SQL = (
    f"SELECT party_id, phone_contact_id, last_update_date FROM ({_LATEST_PHONES}) x")
LATEST_EMAILS_AS_OF_SQL = (
    f"SELECT party_id, email_id, last_update_date, 1 AS rank FROM ({_LATEST_EMAILS}) x")

LATEST_HOUSEHOLD_LINKS_SQL = f"""
SELECT rowid_cdh_household, rowid_cdh_party, last_update_date, 1 AS rank
{_newest_only("household_prty_rel", "rowid_cdh_party", LATER_CUTOFF)}
"""

HOUSEHOLD_RECENCY_RANK_SQL = f"""
SELECT l.rowid_object, l.rowid_cdh_household, l.rowid_cdh_party, l.last_update_date,
       CAST(1 + (SELECT count(*) FROM household_prty_rel o
                 WHERE o.rowid_cdh_party IS NOT DISTINCT FROM l.rowid_cdh_party
                   AND o.last_update_date < '{LATER_CUTOFF}'
                   AND o.last_update_date > l.last_update_date) AS INTEGER) AS rank
FROM household_prty_rel l
WHERE l.last_update_date < '{LATER_CUTOFF}'
"""

_H = f"SELECT rowid_cdh_party AS hp, rowid_cdh_household AS hh FROM ({LATEST_HOUSEHOLDS_AS_OF_SQL}) h"
_P = f"SELECT party_id AS pp, phone_contact_id FROM ({_LATEST_PHONES}) p"
_E = f"SELECT party_id AS ep, email_id FROM ({_LATEST_EMAILS}) e"

HOUSEHOLD_PHONE_AS_OF_SQL = f"""
SELECT coalesce(h.hp, p.pp) AS rowid_cdh_party, h.hh AS Household_id, p.phone_contact_id
FROM ({_H}) h FULL JOIN ({_P}) p ON h.hp = p.pp
"""

BRIDGE_AS_OF_SQL = f"""
SELECT coalesce(b.rowid_cdh_party, e.ep) AS rowid_cdh_party, b.Household_id,
       b.phone_contact_id, e.email_id
FROM ({HOUSEHOLD_PHONE_AS_OF_SQL}) b FULL JOIN ({_E}) e ON b.rowid_cdh_party = e.ep
"""

BRIDGE_AS_OF_ANCHORED_SQL = f"""
SELECT b.hp AS rowid_cdh_party, b.hh AS Household_id, b.phone_contact_id, e.email_id
FROM (SELECT h.hp, h.hh, p.phone_contact_id FROM ({_H}) h FULL JOIN ({_P}) p ON h.hp = p.pp) b
FULL JOIN ({_E}) e ON b.hp = e.ep
"""

COMPLETE_CONTACTS_SQL = f"""
SELECT h.hp AS rowid_cdh_party, h.hh AS Household_id, p.phone_contact_id, e.email_id
FROM ({_H}) h JOIN ({_P}) p ON h.hp = p.pp JOIN ({_E}) e ON h.hp = e.ep
WHERE p.phone_contact_id IS NOT NULL AND e.email_id IS NOT NULL
"""

TIED_LATEST_PHONES_SQL = f"""
SELECT party_id, count(*) AS n_latest_phones, max(last_update_date) AS latest_update_date
FROM ({_LATEST_PHONES}) p WHERE party_id IS NOT NULL
GROUP BY party_id HAVING count(*) > 1
"""

_BRIDGE_LATER = (BRIDGE_AS_OF_SQL.replace(STANDARD_CUTOFF, LATER_CUTOFF))
BRIDGE_AS_OF_CHANGES_SQL = f"""
(SELECT 'added' AS change, * FROM (SELECT * FROM ({_BRIDGE_LATER}) b
                                    EXCEPT SELECT * FROM ({BRIDGE_AS_OF_SQL}) a) x)
UNION ALL
(SELECT 'removed' AS change, * FROM (SELECT * FROM ({BRIDGE_AS_OF_SQL}) a
                                      EXCEPT SELECT * FROM ({_BRIDGE_LATER}) b) y)
"""

HOUSEHOLD_SIZE_AS_OF_SQL = f"""
SELECT rowid_cdh_household, 1 AS rank, count(rowid_cdh_party) AS ct
FROM ({LATEST_HOUSEHOLD_LINKS_SQL}) l GROUP BY rowid_cdh_household
"""

LARGEST_HOUSEHOLDS_TOP20_SQL = f"""
SELECT * FROM ({HOUSEHOLD_SIZE_AS_OF_SQL}) s
ORDER BY ct DESC, rowid_cdh_household ASC NULLS FIRST LIMIT 20
"""

HOUSEHOLD_PAIR_MULTIPLICITY_SQL = f"""
SELECT rowid_cdh_party, rowid_cdh_household,
       count(*) FILTER (WHERE rowid_cdh_party IS NOT NULL AND rowid_cdh_household IS NOT NULL) AS cnt
FROM ({LATEST_HOUSEHOLD_LINKS_SQL}) l GROUP BY rowid_cdh_party, rowid_cdh_household
"""

SORTED_HOUSEHOLD_LINKS_SQL = f"""
SELECT rowid_object, rowid_cdh_household, rowid_cdh_party, last_update_date
FROM household_prty_rel WHERE last_update_date < '{LATER_CUTOFF}'
"""

DISTINCT_HOUSEHOLD_LINKS_SQL = f"SELECT DISTINCT * FROM ({SORTED_HOUSEHOLD_LINKS_SQL}) l"


def _current_version_sql(table: str, key: str, ts: str) -> str:
    return f"""
SELECT DISTINCT * EXCLUDE (r) FROM (
  SELECT *, rank() OVER (PARTITION BY {key} ORDER BY {ts} DESC NULLS LAST) AS r
  FROM {table} WHERE {key} IS NOT NULL) ranked
WHERE r = 1
"""


PARTY_CURRENT_VERSION_SQL = _current_version_sql("party", "rowid_object", "last_update_date")
PHONE_CURRENT_VERSION_SQL = _current_version_sql("phone_contact", "rowid_object", "last_update_date")
EMAIL_CURRENT_VERSION_SQL = _current_version_sql("email", "rowid_object", "last_update_date")

POLICY_STATE_AS_OF_SQL = f"""
SELECT DISTINCT * EXCLUDE (r) FROM (
  SELECT *, rank() OVER (PARTITION BY policy_num ORDER BY updated_on DESC) AS r
  FROM auto_policy_hist WHERE policy_num IS NOT NULL AND updated_on < '{STANDARD_CUTOFF}') ranked
WHERE r = 1
"""
POLICY_CURRENT_STATE_SQL = _current_version_sql("auto_policy_hist", "policy_num", "updated_on")
