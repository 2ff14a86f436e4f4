"""Graph jobs: identity clusters through shared contacts, household components.

Parties that share a phone, an email or a household are connected through
that shared value: each value links its parties to the smallest of them, so
a value held by k parties adds k edges, never the k*k party pairs.
Components are found on the resulting party graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.operators.components import connected_components
from hublink.operators.skew import join_per_key
from hublink.sources.tables import Tables


def _through_shared(links: DataFrame) -> DataFrame:
    """Party-to-party edges of ``(party, via)`` links: each party to the smallest party of its ``via``.

    Every party sharing a ``via`` value (a phone, an email, a household) is
    joined to that value's smallest party, so the parties sharing it form a
    star: the components are those of the bipartite graph, with k edges per
    value instead of k*k pairs.  The per-value minimum is a partial
    aggregate, and the join back is an equi-join adaptive execution can split
    for a value shared by very many parties.
    """
    smallest = links.groupBy("via").agg(F.min("party").alias("centre"))
    return join_per_key(links, smallest, "via").select(F.col("party").alias("src"), F.col("centre").alias("dst"))


def _labels(parties: DataFrame, links: DataFrame) -> DataFrame:
    """``(party, component)`` for every party in ``parties``; an unlinked party is its own component."""
    components = connected_components(_through_shared(links)).withColumnRenamed("node", "party")
    return (parties.join(components, "party", "left")
            .select("party", F.coalesce(F.col("component"), F.col("party")).alias("component")))


def party_identity_clusters(tables: Tables) -> DataFrame:
    """Each party with the smallest party key of its shared-contact component and its size."""
    phone_links = (tables.prty_phone_contact
                   .where(F.col("party_id").isNotNull() & F.col("phone_contact_id").isNotNull())
                   .select(F.col("party_id").alias("party"),
                           F.concat(F.lit("p"), F.col("phone_contact_id")).alias("via")))
    email_links = (tables.prty_email
                   .where(F.col("party_id").isNotNull() & F.col("email_id").isNotNull())
                   .select(F.col("party_id").alias("party"),
                           F.concat(F.lit("e"), F.col("email_id")).alias("via")))
    parties = (tables.party.select(F.col("rowid_object").alias("party"))
               .unionByName(tables.prty_phone_contact.select(F.col("party_id").alias("party")))
               .unionByName(tables.prty_email.select(F.col("party_id").alias("party")))
               .where(F.col("party").isNotNull()).distinct())
    labels = _labels(parties, phone_links.unionByName(email_links))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_per_key(labels, sizes, "component").select(
        F.col("party").alias("party_id"), F.col("component").alias("cluster_id"), "cluster_size")


def household_graph_components(tables: Tables) -> DataFrame:
    """Each linked party with its component's smallest household and its party and household counts."""
    links = (tables.household_prty_rel
             .where(F.col("rowid_cdh_party").isNotNull() & F.col("rowid_cdh_household").isNotNull())
             .select(F.col("rowid_cdh_party").alias("party"), F.col("rowid_cdh_household").alias("via")))
    parties = links.select("party").distinct()
    labels = _labels(parties, links)
    # Each household belongs to the component of any of its parties.
    households = (links.groupBy("via").agg(F.min("party").alias("party"))
                  .join(labels, "party").select("via", "component"))
    per_component = households.groupBy("component").agg(
        F.min("via").alias("component_id"), F.count(F.lit(1)).alias("n_households"))
    party_counts = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_parties"))
    return (join_per_key(labels, per_component.join(party_counts, "component"), "component")
            .select(F.col("party").alias("party_id"), "component_id", "n_parties", "n_households"))


def run_party_identity_clusters(spark: SparkSession, path: str) -> DataFrame:
    return party_identity_clusters(Tables(spark, path))


def run_household_graph_components(spark: SparkSession, path: str) -> DataFrame:
    return household_graph_components(Tables(spark, path))


# -- reference SQL (DuckDB): reachability closure, then the smallest reachable node --

PARTY_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
  e0 AS (SELECT 'a' || party_id AS s, 'p' || phone_contact_id AS d FROM prty_phone_contact
         WHERE party_id IS NOT NULL AND phone_contact_id IS NOT NULL
         UNION SELECT 'a' || party_id, 'e' || email_id FROM prty_email
         WHERE party_id IS NOT NULL AND email_id IS NOT NULL),
  e AS (SELECT s, d FROM e0 UNION SELECT d, s FROM e0),
  nodes AS (SELECT DISTINCT party_id FROM (SELECT rowid_object AS party_id FROM party
            UNION ALL SELECT party_id FROM prty_phone_contact UNION ALL SELECT party_id FROM prty_email)
            WHERE party_id IS NOT NULL),
  reach(node, r) AS (SELECT 'a' || party_id, 'a' || party_id FROM nodes
                     UNION SELECT reach.node, e.d FROM reach JOIN e ON e.s = reach.r),
  comp AS (SELECT node, min(r) FILTER (WHERE r LIKE 'a%') AS c FROM reach GROUP BY node)
SELECT substr(node, 2) AS party_id, substr(c, 2) AS cluster_id,
       count(*) OVER (PARTITION BY c) AS cluster_size
FROM comp
"""

HOUSEHOLD_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE
  e0 AS (SELECT DISTINCT 'p' || rowid_cdh_party AS s, 'h' || rowid_cdh_household AS d
         FROM household_prty_rel WHERE rowid_cdh_party IS NOT NULL AND rowid_cdh_household IS NOT NULL),
  e AS (SELECT s, d FROM e0 UNION SELECT d, s FROM e0),
  reach(node, r) AS (SELECT DISTINCT s, s FROM e0 UNION SELECT reach.node, e.d FROM reach JOIN e ON e.s = reach.r),
  comp AS (SELECT node, min(r) FILTER (WHERE r LIKE 'h%') AS c FROM reach GROUP BY node),
  sizes AS (SELECT c, count(*) FILTER (WHERE node LIKE 'p%') AS n_parties,
                   (SELECT count(DISTINCT r) FROM reach x WHERE x.node = min(comp.node)) AS n_all
            FROM comp GROUP BY c)
SELECT substr(comp.node, 2) AS party_id, substr(comp.c, 2) AS component_id, sizes.n_parties,
       sizes.n_all - sizes.n_parties AS n_households
FROM comp JOIN sizes ON sizes.c = comp.c WHERE comp.node LIKE 'p%'
"""
