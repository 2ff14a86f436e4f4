"""Predict join sizes from per-key counts instead of running the joins.

The contact bridge multiplies a party's branches.  Its size per party is
the product of branch sizes, and each branch size is a sum over link rows
of the matching entity rows.  Everything here is a grouped count joined on
one key.  Partial aggregation runs before every shuffle, and what is left of
a hot key (one row per party of the catch-all household) is joined in a
shuffle that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hublink.operators.links import Link, link_rows
from hublink.operators.skew import join_per_key
from hublink.sources.tables import Tables


def key_counts(df: DataFrame, key: str, out_key: str, out_count: str) -> DataFrame:
    """Rows per key value (NULL is one value), as ``(out_key, out_count)``."""
    return df.groupBy(F.col(key).alias(out_key)).agg(F.count(F.lit(1)).alias(out_count))


def branch_sizes(tables: Tables, link: Link, how: str = "left") -> DataFrame:
    """Per party key: ``_links`` link rows and ``_resolved`` branch rows after the entity join.

    With ``how='left'`` a link matching no entity row still gives one branch
    row; with ``how='inner'`` it gives none.  Link rows are first counted per
    (party, target) pair, so repeats collapse before the entity join.
    """
    pairs = link_rows(tables, link).groupBy(link.party_key, "_target").agg(
        F.count(F.lit(1)).alias("_n"))
    if link.entity_table is None:
        weight: Column = F.col("_n")
    else:
        entity = key_counts(tables[link.entity_table], "rowid_object", "_target", "_versions")
        pairs = join_per_key(pairs, entity, "_target", "left")
        versions = F.coalesce(F.col("_versions"), F.lit(0))
        weight = F.col("_n") * (F.greatest(versions, F.lit(1)) if how == "left" else versions)
    return pairs.groupBy(F.col(link.party_key).alias("_party")).agg(
        F.sum("_n").alias("_links"), F.sum(weight).alias("_resolved"))


def party_factors(tables: Tables, links: tuple[Link, ...], how: str = "left",
                  parties: DataFrame | None = None) -> DataFrame:
    """Per party key: its party rows and, per link, link and branch factors.

    Columns ``_party``, ``_party_rows`` and for each link ``<name>_links``,
    ``<name>_rows``: the multipliers of the link hop and of the entity hop.
    For left joins a party without links keeps one row (factor 1).
    """
    base = parties if parties is not None else key_counts(
        tables.party, "rowid_object", "_party", "_party_rows")
    for link in links:
        sizes = branch_sizes(tables, link, how).select(
            F.col("_party").alias("_bparty"), "_links", "_resolved")
        base = base.join(sizes, F.col("_party") == F.col("_bparty"), "left").drop("_bparty")
        n_links = F.coalesce(F.col("_links"), F.lit(0))
        n_rows = F.coalesce(F.col("_resolved"), F.lit(0))
        if how == "left":
            link_factor = F.greatest(n_links, F.lit(1))
            row_factor = F.when(n_links == 0, F.lit(1)).otherwise(n_rows)
        else:
            link_factor, row_factor = n_links, n_rows
        base = (base.withColumn(f"{link.name}_links", link_factor.cast("long"))
                .withColumn(f"{link.name}_rows", row_factor.cast("long"))
                .drop("_links", "_resolved"))
    return base
