"""One party's contacts at a glance: contact cards, source traces and repeated pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.functions.values import key_equals_digits
from hublink.operators.links import EMAIL, HOUSEHOLD, PHONE, resolve_link
from hublink.operators.recency import latest_rows
from hublink.plans.asof import BRIDGE_AS_OF_SQL, STANDARD_CUTOFF, bridge_as_of
from hublink.sources.tables import Tables

EXAMPLE_PARTY = "1000000009"


def party_contact_card(tables: Tables) -> DataFrame:
    """One row per party with sorted lists of its distinct households, phones and emails.

    The lists hold what the contact bridge would show, without building its combinations: the three
    kinds of contact and the parties are stacked and grouped once, and repeats collapse before the
    shuffle.  A party without contacts of a kind has an empty list.
    """
    kinds = {"household_ids": (HOUSEHOLD, F.col("Household_id")),
             "phones": (PHONE, F.when(F.col("phone_area_cd").isNotNull() | F.col("phone_num").isNotNull(),
                                      F.struct("phone_area_cd", "phone_num"))),
             "emails": (EMAIL, F.col("email_address"))}
    parts = [tables.party.select(F.col("rowid_object").alias("party_id"), F.lit(True).alias("known"))]
    for name, (link, value) in kinds.items():
        parts.append(resolve_link(tables, link, "inner").select(F.col(link.party_key).alias("party_id"), value.alias(name)))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return (stacked.groupBy("party_id")
            .agg(F.max("known").alias("known"), *[F.sort_array(F.collect_set(name)).alias(name) for name in kinds])
            .where("known").drop("known"))


def contact_pair_multiplicity(tables: Tables, cutoff: str) -> DataFrame:
    """Repeats of each party-phone and party-email pair among the latest links before ``cutoff``, most first.

    A pair with a NULL in it counts 0.  Counts above 1 point to links that were loaded more than once.
    """
    def pairs(link):
        links = tables[link.link_table].select("party_id", F.col(link.target_col).alias("target_id"), link.time_col)
        complete = F.col("party_id").isNotNull() & F.col("target_id").isNotNull()
        return (latest_rows(links, "party_id", link.time_col, cutoff).groupBy("party_id", "target_id")
                .agg(F.count_if(complete).alias("cnt"))
                .select(F.lit(link.link_table).alias("link_table"), "party_id", "target_id", "cnt"))
    return pairs(PHONE).unionByName(pairs(EMAIL)).orderBy(F.col("cnt").desc())


def bridge_row_trace(tables: Tables, party: str, cutoff: str, household: str | None = None,
                     phone: str | None = None, email: str | None = None) -> DataFrame:
    """A party's rows in the point-in-time bridge beside the party and link rows that they come from.

    Ids are plain digits.  ``household``, ``phone`` and ``email`` narrow only the sources that hold such
    an id.  The links are filtered to the party at the scan, so its bridge rows are built from its own
    links alone.
    """
    wanted = {"household_id": household, "phone_contact_id": phone, "email_id": email}
    targets = {HOUSEHOLD: "household_id", PHONE: "phone_contact_id", EMAIL: "email_id"}
    own = {link.link_table: tables[link.link_table].where(key_equals_digits(link.party_col, party)) for link in targets}

    def rows(source: str, df: DataFrame, **columns: str) -> DataFrame:
        for name, digits in wanted.items():
            if digits is not None and name in columns:
                df = df.where(key_equals_digits(columns[name], digits))
        names = ["rowid_object", "party_id", *wanted, "last_update_date"]
        return df.select(F.lit(source).alias("source"),
                         *[(F.col(columns[n]) if n in columns else F.lit(None).cast("string")).alias(n) for n in names])

    stored = {"rowid_object": "rowid_object", "last_update_date": "last_update_date"}
    parts = [rows("party", tables.party.where(key_equals_digits("rowid_object", party)), party_id="rowid_object", **stored)]
    for link, target in targets.items():
        parts.append(rows(link.link_table, own[link.link_table],
                          **{"party_id": link.party_col, target: link.target_col}, **stored))
    bridge = bridge_as_of(tables.with_frames(**own), cutoff, hot_rows=None)
    parts.append(rows("bridge_as_of", bridge, party_id="rowid_cdh_party", household_id="Household_id",
                      phone_contact_id="phone_contact_id", email_id="email_id"))
    return reduce(DataFrame.unionByName, parts)


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------

def run_party_contact_card(spark: SparkSession, path: str) -> DataFrame:
    return party_contact_card(Tables(spark, path))


def run_contact_pair_multiplicity(spark: SparkSession, path: str) -> DataFrame:
    return contact_pair_multiplicity(Tables(spark, path), STANDARD_CUTOFF)


def run_bridge_row_trace(spark: SparkSession, path: str) -> DataFrame:
    return bridge_row_trace(Tables(spark, path), EXAMPLE_PARTY, STANDARD_CUTOFF)


# -- reference SQL (DuckDB) --------------------------------------------------------

PARTY_CONTACT_CARD_SQL = """
WITH h AS (
  SELECT l.rowid_cdh_party AS party_id, list(DISTINCT h.rowid_object ORDER BY h.rowid_object) AS household_ids
  FROM household_prty_rel l JOIN household h ON h.rowid_object = l.rowid_cdh_household GROUP BY 1
), t AS (
  SELECT party_id, list({'area': area, 'num': num} ORDER BY area NULLS FIRST, num NULLS FIRST) AS phones
  FROM (SELECT DISTINCT l.party_id, t.phone_area_cd AS area, t.phone_num AS num
        FROM prty_phone_contact l JOIN phone_contact t ON t.rowid_object = l.phone_contact_id
        WHERE coalesce(t.phone_area_cd, t.phone_num) IS NOT NULL) GROUP BY 1
), e AS (
  SELECT l.party_id, list(DISTINCT e.email_addr_nm ORDER BY e.email_addr_nm) AS emails
  FROM prty_email l JOIN email e ON e.rowid_object = l.email_id WHERE e.email_addr_nm IS NOT NULL GROUP BY 1
)
SELECT party_id, coalesce(household_ids, []), coalesce(phones, []), coalesce(emails, [])
FROM (SELECT DISTINCT rowid_object AS party_id FROM party)
LEFT JOIN h USING (party_id) LEFT JOIN t USING (party_id) LEFT JOIN e USING (party_id)
"""

CONTACT_PAIR_MULTIPLICITY_SQL = f"""
WITH links AS (
  SELECT 'prty_phone_contact' AS link_table, party_id, phone_contact_id AS target_id, last_update_date AS t
  FROM prty_phone_contact
  UNION ALL SELECT 'prty_email', party_id, email_id, last_update_date FROM prty_email
), newest AS (
  SELECT link_table, party_id, max(t) AS t FROM links WHERE t < '{STANDARD_CUTOFF}' GROUP BY ALL
)
SELECT l.link_table, l.party_id, l.target_id,
       count(CASE WHEN l.party_id IS NOT NULL THEN l.target_id END) AS cnt
FROM links l JOIN newest n
  ON n.link_table = l.link_table AND n.party_id IS NOT DISTINCT FROM l.party_id AND n.t = l.t
GROUP BY ALL
"""

BRIDGE_ROW_TRACE_SQL = f"""
WITH rows AS (
  SELECT 'party' AS source, rowid_object, rowid_object AS party_id, NULL AS household_id,
         NULL AS phone_contact_id, NULL AS email_id, last_update_date FROM party
  UNION ALL SELECT 'household_prty_rel', rowid_object, rowid_cdh_party, rowid_cdh_household, NULL, NULL, last_update_date
  FROM household_prty_rel
  UNION ALL SELECT 'prty_phone_contact', rowid_object, party_id, NULL, phone_contact_id, NULL, last_update_date
  FROM prty_phone_contact
  UNION ALL SELECT 'prty_email', rowid_object, party_id, NULL, NULL, email_id, last_update_date FROM prty_email
  UNION ALL SELECT 'bridge_as_of', NULL, rowid_cdh_party, Household_id, phone_contact_id, email_id, NULL
  FROM ({BRIDGE_AS_OF_SQL})
)
SELECT * FROM rows WHERE rtrim(party_id, ' ') = '{EXAMPLE_PARTY}'
"""
