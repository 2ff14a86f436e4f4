"""Jobs whose result is a saved table: a bridge kept up to date, link histories, snapshots per month."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.functions.values import before
from hublink.operators.components import require_checkpoint_dir
from hublink.operators.links import CONTACT_LINKS, HOUSEHOLD
from hublink.operators.recency import validity_periods
from hublink.plans.asof import STANDARD_CUTOFF, bridge_as_of
from hublink.plans.audit import EXAMPLE_PARTY
from hublink.plans.bridges import (BRIDGE_COLUMNS, CONTACT_BRIDGE_SQL, EXAMPLE_MONTH, bridge_of_parties, contact_bridge,
                                   monthly_snapshot)
from hublink.sources.branches import save_branches
from hublink.sources.lookups import look_up_links, save_sorted_links
from hublink.sources.sinks import publish_monthly_snapshots, read_monthly_snapshots, save_table
from hublink.sources.tables import Tables, register_tables

REFRESH_SINCE = "2016-10-01 00:00:00"
# Copies of one bridge row made by a single task step when changes are applied.
COPY_BLOCK = 100_000
PART = "party_part"
PARTS_PROPERTY = "hublink.party_parts"


def contact_link_history(tables: Tables) -> DataFrame:
    """Household, phone and email links as periods: a party's links hold until its next later update.

    The links at a cutoff are the rows with ``valid_from`` before it and ``valid_to`` NULL or not before it.
    """
    def periods(link):
        rows = tables[link.link_table].select(F.col(link.party_col).alias("party_id"),
                                              F.col(link.target_col).alias("target_id"),
                                              F.col(link.time_col).alias("valid_from"))
        return validity_periods(rows, "party_id", "target_id", "valid_from").select(
            F.lit(link.link_table).alias("link_table"), "party_id", "target_id", "valid_from", "valid_to")
    return reduce(DataFrame.unionByName, map(periods, CONTACT_LINKS))


# -- a saved contact bridge, refreshed from new links -----------------------------------

def _party_part(parts: int) -> F.Column:
    return F.pmod(F.hash("People_id"), F.lit(parts)).alias(PART)


def save_contact_bridge(bridge: DataFrame, name: str, path: str, parts: int | None = None) -> None:
    """Save ``bridge`` as table ``name``, its files under ``path``, partitioned by the party's hash (``party_part``).

    A refresh reads and writes only the partitions of parties that changed.  By default there are as many
    ``parts`` as shuffle partitions; more of them make a small refresh cheaper.
    """
    spark = bridge.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (bridge.select(*BRIDGE_COLUMNS, _party_part(parts)).hint("rebalance", PART).write.mode("errorifexists")
     .option("path", path).partitionBy(PART).saveAsTable(name))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{PARTS_PROPERTY}' = '{parts}')")


def _parts_in(rows: DataFrame) -> list[int]:
    """The partitions that ``rows`` lie in: at most as many as the table has."""
    return [r[0] for r in rows.select(PART).distinct().collect()]


def _before_or_undated(tables: Tables, since: str) -> Tables:
    return tables.with_frames(**{
        link.link_table: tables[link.link_table].where(F.col(link.time_col).isNull() | before(link.time_col, since))
        for link in CONTACT_LINKS})


def _touched_parties(tables: Tables, since: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        tables[link.link_table].where(~before(link.time_col, since) & F.col(link.party_col).isNotNull())
        .select(F.col(link.party_col).alias("People_id")) for link in CONTACT_LINKS]).distinct()


def bridge_changes(tables: Tables, saved: DataFrame, since: str) -> DataFrame:
    """Bridge rows whose number differs between ``saved`` and the tables, for parties with links since ``since``.

    Only those parties' links are resolved again.  ``n_old`` and ``n_new`` count the copies of a row.
    """
    touched = _touched_parties(tables, since)
    parties = tables.party.join(touched.withColumnRenamed("People_id", "rowid_object"), "rowid_object", "left_semi")
    old = saved.join(touched, "People_id", "left_semi").select(*BRIDGE_COLUMNS, F.lit(1).alias("o"), F.lit(0).alias("n"))
    new = bridge_of_parties(tables, parties).select(*BRIDGE_COLUMNS, F.lit(0).alias("o"), F.lit(1).alias("n"))
    return (old.unionByName(new).groupBy(*BRIDGE_COLUMNS).agg(F.sum("o").alias("n_old"), F.sum("n").alias("n_new"))
            .where("n_old != n_new"))


def apply_bridge_changes(saved: DataFrame, changes: DataFrame) -> DataFrame:
    """``saved`` with every changed row in its new number of copies."""
    renamed = changes.select(*[F.col(c).alias(f"_{c}") for c in BRIDGE_COLUMNS])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BRIDGE_COLUMNS])
    # Copies are made block by block, so that no row needs a list of all its copies.
    left = F.col("n_new") - F.col("_block") * COPY_BLOCK
    copies = (changes.where("n_new > 0")
              .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_new") - 1) / COPY_BLOCK))))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(left, F.lit(COPY_BLOCK)).cast("int")))))
    return saved.select(*BRIDGE_COLUMNS).join(renamed, same, "left_anti").unionByName(copies.select(*BRIDGE_COLUMNS))


def refresh_contact_bridge(tables: Tables, name: str, path: str, since: str) -> DataFrame:
    """Bring bridge ``name`` (see ``save_contact_bridge``) up to date with links since ``since``; return what changed.

    Changes and the new versions of the partitions they touch are written to new folders under ``path``; then
    the table is pointed at these, partition by partition.  All other partitions keep their files.  A refresh
    that stops halfway is completed by the next one, which compares the rows again.  Replaced files stay.
    """
    spark, version = tables.spark, uuid.uuid4().hex
    parts = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('{PARTS_PROPERTY}')").first()["value"])
    saved = spark.table(name)
    candidates = _parts_in(_touched_parties(tables, since).select(_party_part(parts)))
    bridge_changes(tables, saved.where(F.col(PART).isin(candidates)), since).write.parquet(f"{path}/changes-{version}")
    changes = spark.read.parquet(f"{path}/changes-{version}")
    changed = _parts_in(changes.select(_party_part(parts)))
    if changed:
        folder = f"{path}/bridge-{version}"
        (apply_bridge_changes(saved.where(F.col(PART).isin(changed)), changes).select(*BRIDGE_COLUMNS, _party_part(parts))
         .hint("rebalance", PART).write.partitionBy(PART).parquet(folder))
        written = _parts_in(spark.read.schema(saved.schema).parquet(folder))
        for part in changed:
            partition = f"PARTITION ({PART} = {part})"
            if part in written:
                place = f"LOCATION '{folder}/{PART}={part}'"
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} {place}")
                spark.sql(f"ALTER TABLE {name} {partition} SET {place}")
            else:
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")
        spark.catalog.refreshTable(name)
    return changes


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------
# Each run saves its tables under new names, with their files in a new folder of the checkpoint directory.

def new_place(spark: SparkSession, job: str) -> tuple[str, str]:
    name = f"{job}_{uuid.uuid4().hex}"
    return name, f"{require_checkpoint_dir(spark.range(0)).rstrip('/')}/{name}"


def run_contact_link_history(spark: SparkSession, path: str) -> DataFrame:
    name, folder = new_place(spark, "contact_link_history")
    save_table(contact_link_history(Tables(spark, path)), name, path=folder)
    return spark.table(name)


def run_bridge_as_of_table(spark: SparkSession, path: str, cutoff: str = STANDARD_CUTOFF) -> DataFrame:
    name, folder = new_place(spark, "bridge_as_of")
    save_table(bridge_as_of(Tables(spark, path), cutoff), name, path=folder)
    return spark.table(name)


def run_contact_bridge_refresh(spark: SparkSession, path: str, since: str = REFRESH_SINCE) -> DataFrame:
    """Save the bridge as it was before ``since``, refresh it, and return the changes."""
    tables = Tables(spark, path)
    name, folder = new_place(spark, "contact_bridge")
    save_contact_bridge(contact_bridge(_before_or_undated(tables, since)), name, f"{folder}/bridge")
    return refresh_contact_bridge(tables, name, folder, since)


def run_monthly_snapshot_tables(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """Publish a table per month from database tables, publish one month again, and read all of them."""
    name, folder = new_place(spark, "snapshot")
    register_tables(spark, path, f"{name}_hub_")
    tables = Tables(spark, catalog_prefix=f"{name}_hub_")
    published = publish_monthly_snapshots(tables, name, folder, months)
    if published:
        publish_monthly_snapshots(tables, name, folder, [EXAMPLE_MONTH if EXAMPLE_MONTH in published else published[0]])
    return read_monthly_snapshots(spark, name, published)


def run_snapshot_from_saved_links(spark: SparkSession, path: str, month: str = EXAMPLE_MONTH) -> DataFrame:
    """Save all parties' resolved links once, and build a month's snapshot from them."""
    name, folder = new_place(spark, "links")
    tables = Tables(spark, path)
    save_branches(tables, name, folder)
    return monthly_snapshot(tables, month, branches=name)


def run_link_lookup_in_sorted_copy(spark: SparkSession, path: str, party: str = EXAMPLE_PARTY) -> DataFrame:
    """Save household links sorted by party, and fetch one party's rows from there."""
    name, folder = new_place(spark, "sorted_links")
    save_sorted_links(Tables(spark, path), HOUSEHOLD, name, folder)
    return look_up_links(spark, name, party).select("rowid_object", HOUSEHOLD.party_col, HOUSEHOLD.target_col, HOUSEHOLD.time_col)


# -- reference SQL (DuckDB) --------------------------------------------------------

CONTACT_LINK_HISTORY_SQL = """
WITH links AS (
  SELECT DISTINCT * FROM (
    SELECT 'household_prty_rel' AS link_table, rowid_cdh_party AS party_id, rowid_cdh_household AS target_id,
           last_update_date AS valid_from FROM household_prty_rel
    UNION ALL SELECT 'prty_phone_contact', party_id, phone_contact_id, last_update_date FROM prty_phone_contact
    UNION ALL SELECT 'prty_email', party_id, email_id, last_update_date FROM prty_email)
  WHERE valid_from IS NOT NULL
)
SELECT *, min(valid_from) OVER (PARTITION BY link_table, party_id ORDER BY valid_from
    RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS valid_to FROM links
"""


def _bridge_sql_before(since: str) -> str:
    """The contact bridge's SQL over links that are undated or older than ``since``."""
    sql = CONTACT_BRIDGE_SQL
    for link in CONTACT_LINKS:
        old = f"(SELECT * FROM {link.link_table} WHERE {link.time_col} IS NULL OR {link.time_col} < '{since}')"
        sql = sql.replace(f"JOIN {link.link_table} ", f"JOIN {old} ")
    return sql


CONTACT_BRIDGE_REFRESH_SQL = f"""
SELECT {', '.join(BRIDGE_COLUMNS)}, sum(o)::BIGINT AS n_old, sum(n)::BIGINT AS n_new
FROM (SELECT *, 1 AS o, 0 AS n FROM ({_bridge_sql_before(REFRESH_SINCE)})
      UNION ALL SELECT *, 0, 1 FROM ({CONTACT_BRIDGE_SQL}))
GROUP BY ALL HAVING sum(o) != sum(n)
"""

MONTHLY_SNAPSHOT_TABLES_SQL = f"""
SELECT substr(Customer_create_date, 1, 7) AS snapshot_month, * FROM ({CONTACT_BRIDGE_SQL}) bridge
WHERE regexp_full_match(substr(Customer_create_date, 1, 7), '[0-9]{{4}}-(0[1-9]|1[0-2])')
"""
