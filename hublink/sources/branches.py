"""Parties' resolved links as saved tables, in buckets by party key.

Every bridge joins each link table to its entities and shuffles the result to its party.  Jobs that run
often, such as a snapshot for every month, can share that work: the resolved links are saved once, and
joins by party then read them without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.operators.joins import semi_join_keys
from hublink.operators.links import CONTACT_LINKS, Link, resolve_link
from hublink.operators.skew import ROW_ID
from hublink.sources.tables import Tables


def branch_table(prefix: str, link: Link) -> str:
    return f"{prefix}_{link.name}"


def save_branches(tables: Tables, prefix: str, path: str, buckets: int | None = None, overwrite: bool = False) -> list[str]:
    """Save the resolved household, phone and email links as tables ``<prefix>_<link>``, their files under ``path``.

    By default there are as many ``buckets`` as shuffle partitions; with fewer, Spark may shuffle the tables
    again.  A party's rows share a bucket, but a hot party's are written by several tasks, as several files.
    Existing tables are kept unless ``overwrite``.  Returns the tables' names.
    """
    buckets = buckets or int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    names = [branch_table(prefix, link) for link in CONTACT_LINKS]
    for name, link in zip(names, CONTACT_LINKS, strict=True):
        rows = resolve_link(tables, link, "left").hint("rebalance", link.party_key)
        (rows.write.mode("overwrite" if overwrite else "errorifexists").option("path", f"{path.rstrip('/')}/{name}")
         .bucketBy(buckets, link.party_key).sortBy(link.party_key).saveAsTable(name))
    return names


def read_branch(spark: SparkSession, prefix: str, link: Link, party_keys: DataFrame | None = None,
                row_ids: bool = False) -> DataFrame:
    """The saved rows of ``link``, as ``operators.links.resolve_link`` gives them."""
    rows = spark.table(branch_table(prefix, link))
    if row_ids:
        rows = rows.withColumn(ROW_ID, F.monotonically_increasing_id())
    return semi_join_keys(rows, link.party_key, party_keys)
