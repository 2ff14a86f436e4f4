"""Merging what stands for the same thing: customer records that reviewers confirmed, and contacts with one value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.functions.values import normalized_email, phone_key
from hublink.operators.components import connected_components
from hublink.operators.skew import join_per_key
from hublink.plans.asof import EMAIL_CURRENT_VERSION_SQL, PHONE_CURRENT_VERSION_SQL, email_current_version, phone_current_version
from hublink.plans.saved import new_place
from hublink.sources.sinks import save_table
from hublink.sources.tables import Tables

CONTACT_LISTS = (("PHONE", "phone_ids"), ("EMAIL", "email_ids"), ("HOUSEHOLD", "household_ids"))


# -- customer records -------------------------------------------------------------------

def _reviewed_pairs(tables: Tables) -> DataFrame:
    """Each reviewed pair of different, known records once: whether some review judged it 1, and 0."""
    records = tables.match_party.select(F.col("match_id").alias("src")).distinct()
    pairs = (tables.match_review.where("left_id != right_id").groupBy(
        F.least("left_id", "right_id").alias("src"), F.greatest("left_id", "right_id").alias("dst"))
        .agg((F.count_if(F.col("same_customer") == 1) > 0).alias("same"),
             (F.count_if(F.col("same_customer") == 0) > 0).alias("different")))
    return pairs.join(records, "src", "left_semi").join(records.withColumnRenamed("src", "dst"), "dst", "left_semi")


def customer_ids(tables: Tables) -> DataFrame:
    """``(match_id, customer_id)``: records joined by confirmed pairs, directly or through others, are one customer.

    A pair is confirmed if a review judges it the same customer and none judges otherwise.  The smallest
    record names the customer; a record without confirmed pairs is one of its own.
    """
    joined = connected_components(_reviewed_pairs(tables).where("same AND NOT different").select("src", "dst"))
    return (tables.match_party.select("match_id").distinct().join(joined.withColumnRenamed("node", "match_id"), "match_id", "left")
            .select("match_id", F.coalesce("component", "match_id").alias("customer_id")))


def customer_merge(tables: Tables, members: DataFrame) -> DataFrame:
    """One master record per customer of ``members`` (see ``customer_ids``).

    Name, birth month and gender each come from the newest record that has one.  ``n_disputed`` counts the
    customer's pairs that a reviewer took for different people.
    """
    def newest(column):
        # NULL sorts first, so dated records win; of equal dates the smallest id does.
        ranked = F.struct("create_date", (-F.col("match_id")).alias("_order"), column)
        return F.max(F.when(F.col(column).isNotNull(), ranked))[column].alias(column)

    records = tables.match_party.join(members, "match_id").groupBy("customer_id").agg(
        F.sort_array(F.collect_set("match_id")).alias("match_ids"), *map(newest, ("full_nm", "birth_dt", "gender_cd")))
    contacts = tables.match_contact.select("match_id", "contact_kind", "contact_id").distinct().join(members, "match_id")
    lists = contacts.groupBy("customer_id").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("contact_kind") == kind, F.col("contact_id")))).alias(name)
        for kind, name in CONTACT_LISTS])
    disputed = (_reviewed_pairs(tables).where("different")
                .join(members.toDF("src", "customer_id"), "src").join(members.toDF("dst", "_other"), "dst")
                .where("customer_id = _other").groupBy("customer_id").agg(F.count("*").alias("n_disputed")))
    nothing = F.array().cast("array<bigint>")
    return records.join(lists, "customer_id", "left").join(disputed, "customer_id", "left").select(
        "customer_id", "match_ids", "full_nm", "birth_dt", "gender_cd",
        *[F.coalesce(name, nothing).alias(name) for _, name in CONTACT_LISTS],
        F.coalesce("n_disputed", F.lit(0).cast("long")).alias("n_disputed"))


def save_customers(tables: Tables, name: str, path: str) -> None:
    """Save the master records as table ``name`` and each record's customer as ``<name>_members``."""
    save_table(customer_ids(tables), f"{name}_members", path=f"{path}/members")
    save_table(customer_merge(tables, tables.spark.table(f"{name}_members")), name, path=f"{path}/customers")


# -- phones and emails --------------------------------------------------------------------

def contact_masters(tables: Tables) -> DataFrame:
    """``(contact_kind, contact_id, master_id, contact_value)`` for every phone and email id, linked or not.

    Ids of one kind whose current versions have the same number or address share the smallest of them as
    master.  An id without a value is its own master.
    """
    def values(kind, versions, value, links, link_col):
        linked = links.select(F.col(link_col).alias("contact_id"), F.lit(None).cast("string").alias("contact_value")).distinct()
        return (versions.select(F.col("rowid_object").alias("contact_id"), value.alias("contact_value")).unionByName(linked)
                .where("contact_id IS NOT NULL").groupBy("contact_id").agg(F.min("contact_value").alias("contact_value"))
                .select(F.lit(kind).alias("contact_kind"), "contact_id", "contact_value"))

    ids = values("PHONE", phone_current_version(tables), phone_key("phone_area_cd", "phone_num"),
                 tables.prty_phone_contact, "phone_contact_id").unionByName(
        values("EMAIL", email_current_version(tables), normalized_email("email_addr_nm"), tables.prty_email, "email_id"))
    ids = ids.withColumn("_shared", F.concat("contact_kind", F.lit(" "), "contact_value"))
    smallest = ids.where("_shared IS NOT NULL").groupBy("_shared").agg(F.min("contact_id").alias("_first"))
    return join_per_key(ids, smallest, "_shared", "left").select(
        "contact_kind", "contact_id", F.coalesce("_first", "contact_id").alias("master_id"), "contact_value")


def contact_consolidation(tables: Tables, masters: DataFrame) -> DataFrame:
    """Parties' phone and email links, pointed at the ``masters`` (see ``contact_masters``) and merged."""
    def links(kind, table, column):
        return (table.where(F.col("party_id").isNotNull() & F.col(column).isNotNull())
                .groupBy("party_id", F.col(column).alias("contact_id"))
                .agg(F.count("*").alias("n_links"), F.max("last_update_date").alias("last_update_date"))
                .withColumn("contact_kind", F.lit(kind)))

    rows = links("PHONE", tables.prty_phone_contact, "phone_contact_id").unionByName(
        links("EMAIL", tables.prty_email, "email_id"))
    return (rows.join(masters, ["contact_kind", "contact_id"]).groupBy("contact_kind", "party_id", "master_id")
            .agg(F.max("contact_value").alias("contact_value"), F.sum("n_links").alias("n_links"),
                 F.max("last_update_date").alias("last_update_date")))


def save_consolidated_contacts(tables: Tables, name: str, path: str) -> None:
    """Save the merged links as table ``name`` and each id's master as ``<name>_masters``."""
    save_table(contact_masters(tables), f"{name}_masters", path=f"{path}/masters")
    save_table(contact_consolidation(tables, tables.spark.table(f"{name}_masters")), name, path=f"{path}/links")


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------

def run_customer_merge(spark: SparkSession, path: str) -> DataFrame:
    name, folder = new_place(spark, "customers")
    save_customers(Tables(spark, path), name, folder)
    return spark.table(name)


def run_contact_consolidation(spark: SparkSession, path: str) -> DataFrame:
    name, folder = new_place(spark, "contacts")
    save_consolidated_contacts(Tables(spark, path), name, folder)
    return spark.table(name)


# -- reference SQL (DuckDB) --------------------------------------------------------

CUSTOMER_MERGE_SQL = """
WITH RECURSIVE pairs AS (
  SELECT least(left_id, right_id) AS a, greatest(left_id, right_id) AS b,
         coalesce(bool_or(same_customer = 1), false) AS same, coalesce(bool_or(same_customer = 0), false) AS different
  FROM match_review
  WHERE left_id <> right_id AND left_id IN (SELECT match_id FROM match_party) AND right_id IN (SELECT match_id FROM match_party)
  GROUP BY ALL),
edges AS (SELECT a, b FROM pairs WHERE same AND NOT different UNION SELECT b, a FROM pairs WHERE same AND NOT different),
reach AS (SELECT match_id AS a, match_id AS b FROM match_party
          UNION SELECT reach.a, edges.b FROM reach JOIN edges ON reach.b = edges.a),
members AS (SELECT a AS match_id, min(b) AS customer_id FROM reach GROUP BY a),
records AS (SELECT * FROM match_party JOIN members USING (match_id)),
contacts AS (SELECT DISTINCT customer_id, contact_kind, contact_id FROM match_contact JOIN members USING (match_id)
             WHERE contact_id IS NOT NULL)
SELECT customer_id, list(DISTINCT match_id ORDER BY match_id),
       first(full_nm ORDER BY create_date DESC NULLS LAST, match_id) FILTER (full_nm IS NOT NULL),
       first(birth_dt ORDER BY create_date DESC NULLS LAST, match_id) FILTER (birth_dt IS NOT NULL),
       first(gender_cd ORDER BY create_date DESC NULLS LAST, match_id) FILTER (gender_cd IS NOT NULL),
       coalesce((SELECT list(contact_id ORDER BY contact_id) FROM contacts c WHERE c.customer_id = r.customer_id AND contact_kind = 'PHONE'), []),
       coalesce((SELECT list(contact_id ORDER BY contact_id) FROM contacts c WHERE c.customer_id = r.customer_id AND contact_kind = 'EMAIL'), []),
       coalesce((SELECT list(contact_id ORDER BY contact_id) FROM contacts c WHERE c.customer_id = r.customer_id AND contact_kind = 'HOUSEHOLD'), []),
       (SELECT count(*) FROM pairs JOIN members x ON x.match_id = a JOIN members y ON y.match_id = b
        WHERE different AND x.customer_id = r.customer_id AND y.customer_id = r.customer_id)
FROM records r GROUP BY customer_id
"""

CONTACT_CONSOLIDATION_SQL = f"""
WITH vals AS (
  SELECT 'PHONE' AS kind, rowid_object AS id, min(phone_area_cd || nullif(regexp_replace(phone_num, '[^0-9]', '', 'g'), ''))
         FILTER (phone_area_cd <> '') AS v FROM ({PHONE_CURRENT_VERSION_SQL}) GROUP BY ALL
  UNION ALL
  SELECT 'EMAIL', rowid_object, min(nullif(lower(regexp_replace(email_addr_nm, '^\\s+|\\s+$', '', 'g')), ''))
  FROM ({EMAIL_CURRENT_VERSION_SQL}) GROUP BY ALL),
links AS (
  SELECT 'PHONE' AS kind, party_id, phone_contact_id AS id, last_update_date AS t FROM prty_phone_contact
  UNION ALL SELECT 'EMAIL', party_id, email_id, last_update_date FROM prty_email),
masters AS (SELECT kind, id, v, CASE WHEN v IS NULL THEN id ELSE min(id) OVER (PARTITION BY kind, v) END AS master FROM vals)
SELECT kind, party_id, coalesce(master, id) AS master_id, v, count(*), max(t)
FROM links LEFT JOIN masters USING (kind, id) WHERE party_id IS NOT NULL AND id IS NOT NULL GROUP BY ALL
"""
