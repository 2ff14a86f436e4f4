"""Copies of link tables sorted by party, for looking up single parties in very large tables.

Link tables are stored in load order, so a party's rows can lie in any file and a look-up reads all of them.
In a sorted copy they lie together: Parquet's value ranges and Bloom filters tell Spark which parts to skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.operators.links import Link
from hublink.sources.tables import Tables

PARTY_DIGITS, TARGET_DIGITS = "party_digits", "target_digits"


def save_sorted_links(tables: Tables, link: Link, name: str, path: str, overwrite: bool = False) -> None:
    """Save ``link``'s rows as table ``name``, its files under ``path``, sorted by party and target.

    Two columns are added: both ids without their padding.  Rows without a party are left out, as no look-up
    finds them.  A party with very many rows is spread over several files.
    """
    rows = tables[link.link_table].where(F.col(link.party_col).isNotNull()).withColumns(
        {PARTY_DIGITS: F.rtrim(link.party_col), TARGET_DIGITS: F.rtrim(link.target_col)})
    order = [PARTY_DIGITS, TARGET_DIGITS, F.xxhash64(*tables[link.link_table].columns)]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order[:2])
     .write.mode("overwrite" if overwrite else "errorifexists").option("path", path)
     .option(f"parquet.bloom.filter.enabled#{PARTY_DIGITS}", "true").saveAsTable(name))


def look_up_links(spark: SparkSession, name: str, party: str, target: str | None = None) -> DataFrame:
    """All rows of ``party`` (or of it and ``target``) in a sorted copy; ids are given without padding."""
    rows = spark.table(name).where(F.col(PARTY_DIGITS) == party)
    if target is not None:
        rows = rows.where(F.col(TARGET_DIGITS) == target)
    return rows.drop(PARTY_DIGITS, TARGET_DIGITS)
