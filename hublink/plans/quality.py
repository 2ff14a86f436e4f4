"""Data-quality jobs: orphaned and dangling links, shared contacts, link validation.

Existence checks are anti-joins (NOT EXISTS semantics): a NULL in the other
table hides nothing.  The key side is deduplicated map-side first, so a hot
key costs one row in the shuffle.  Counts of distinct values are grouped
counts with partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.functions.values import is_padded_key, is_time_text, normalized_email, phone_key
from hublink.plans.audit import LINK_PARTY_COLUMN, LINK_TARGET
from hublink.operators.skew import join_per_key
from hublink.sources.tables import LINK_TABLES, Tables, declared_schema


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _absent_from(df: DataFrame, col: str, keys: DataFrame, keys_col: str = "rowid_object") -> DataFrame:
    """Rows of ``df`` whose non-NULL ``col`` equals no ``keys_col`` value.

    The key side is reduced to distinct values first; partial aggregation
    collapses a key repeated on many rows (a party with thousands of links)
    before the shuffle, so the anti-join reads one row per key, and a key with
    very many rows in ``df`` can be split.
    """
    other = keys.select(F.col(keys_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return join_per_key(df.where(F.col(col).isNotNull()), other, col, "left_anti").select(df.columns)


def parties_without_household(tables: Tables) -> DataFrame:
    """Party rows that no household link points to."""
    return _absent_from(tables.party, "rowid_object", tables.household_prty_rel,
                        "rowid_cdh_party").select("rowid_object", "create_date", "last_update_date")


def parties_without_contact(tables: Tables) -> DataFrame:
    """Distinct parties with neither a phone link nor an email link."""
    parties = tables.party.select(F.col("rowid_object").alias("party_id")).distinct()
    no_phone = _absent_from(parties, "party_id", tables.prty_phone_contact, "party_id")
    return _absent_from(no_phone, "party_id", tables.prty_email, "party_id")


def orphan_links(tables: Tables,
                 names: tuple[str, ...] = ("household_prty_rel", "prty_phone_contact", "prty_email",
                                           "party_addr", "person")) -> DataFrame:
    """Link and person rows whose party is NULL or missing from ``party``."""
    frames = []
    for name in names:
        col = LINK_PARTY_COLUMN[name]
        df = tables[name]
        out = [F.lit(name).alias("link_table"), "rowid_object", F.col(col).alias("party_id")]
        frames.append(df.where(F.col(col).isNull()).select(*out, F.lit("null_party").alias("reason")))
        frames.append(_absent_from(df, col, tables.party).select(
            *out, F.lit("missing_party").alias("reason")))
    return _union(frames)


def dangling_entity_links(tables: Tables) -> DataFrame:
    """Link rows whose household, phone or email target is NULL or missing."""
    frames = []
    for name in ("household_prty_rel", "prty_phone_contact", "prty_email"):
        col, entity = LINK_TARGET[name]
        df = tables[name]
        out = [F.lit(name).alias("link_table"), "rowid_object", F.col(col).alias("target_id")]
        frames.append(df.where(F.col(col).isNull()).select(*out, F.lit("null_target").alias("reason")))
        frames.append(_absent_from(df, col, tables[entity]).select(
            *out, F.lit("missing_target").alias("reason")))
    return _union(frames)


def party_contact_summary(tables: Tables) -> DataFrame:
    """Per distinct party: distinct households, phones, emails, addresses ever linked; has a person row."""
    summary = tables.party.select(F.col("rowid_object").alias("party_id")).distinct()
    counted = (("household_prty_rel", "n_households"), ("prty_phone_contact", "n_phones"),
               ("prty_email", "n_emails"), ("party_addr", "n_addresses"))
    for name, out in counted:
        party_col = LINK_PARTY_COLUMN[name]
        target_col = LINK_TARGET[name][0]
        per_party = (tables[name].where(F.col(party_col).isNotNull())
                     .groupBy(F.col(party_col).alias("_p"))
                     .agg(F.count_distinct(target_col).alias(out)))
        summary = (summary.join(per_party, F.col("party_id") == F.col("_p"), "left").drop("_p")
                   .withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long")))
    persons = (tables.person.where(F.col("party_id").isNotNull())
               .select(F.col("party_id").alias("_p")).distinct())
    summary = summary.join(persons, F.col("party_id") == F.col("_p"), "left")
    return summary.select("party_id", "n_households", "n_phones", "n_emails", "n_addresses",
                          F.col("_p").isNotNull().alias("has_person"))


def email_address_duplicates(tables: Tables) -> DataFrame:
    """Normalized addresses held by more than one email id."""
    normalized = tables.email.select(normalized_email("email_addr_nm").alias("normalized_email"),
                                     "rowid_object")
    return (normalized.where(F.col("normalized_email").isNotNull())
            .groupBy("normalized_email")
            .agg(F.count_distinct("rowid_object").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_ids") > 1))


def phone_shared_by_parties(tables: Tables) -> DataFrame:
    """Phone numbers (area code + digits) held by more than one party through phone links."""
    phones = (tables.phone_contact
              .select(F.col("rowid_object").alias("_phone"),
                      phone_key("phone_area_cd", "phone_num").alias("phone_key"))
              .where(F.col("phone_key").isNotNull()).distinct())
    links = (tables.prty_phone_contact.where(F.col("party_id").isNotNull())
             .select("party_id", "phone_contact_id").distinct())
    held = links.join(phones, F.col("phone_contact_id") == F.col("_phone"), "inner").select(
        "phone_key", "party_id").distinct()
    return (held.groupBy("phone_key").agg(F.count(F.lit(1)).alias("n_parties"))
            .where(F.col("n_parties") > 1))


def repeated_link_pairs(tables: Tables, k: int = 20) -> DataFrame:
    """The ``k`` most repeated (party, target) pairs over the household, phone and email links."""
    frames = []
    for name in ("household_prty_rel", "prty_phone_contact", "prty_email"):
        party_col, target_col = LINK_PARTY_COLUMN[name], LINK_TARGET[name][0]
        frames.append(tables[name]
                      .where(F.col(party_col).isNotNull() & F.col(target_col).isNotNull())
                      .groupBy(F.col(party_col).alias("party_id"), F.col(target_col).alias("target_id"))
                      .agg(F.count(F.lit(1)).alias("cnt"))
                      .select(F.lit(name).alias("link_table"), "party_id", "target_id", "cnt"))
    return _union(frames).orderBy(F.col("cnt").desc(), "link_table", "party_id", "target_id").limit(k)


# -- link validation ---------------------------------------------------------------

def quarantine_reason(party: Column, target: Column, time: Column) -> Column:
    """First failed rule of a raw link row, or NULL when it is clean."""
    return (F.when(party.isNull(), F.lit("null_party"))
            .when(target.isNull(), F.lit("null_target"))
            .when(~is_padded_key(party) | ~is_padded_key(target), F.lit("bad_key"))
            .when(~is_time_text(time), F.lit("bad_time")))


def classify_link_rows(tables: Tables, name: str) -> DataFrame:
    """All columns of one link table plus ``reason`` (NULL for a clean row)."""
    df = tables[name]
    reason = quarantine_reason(F.col(LINK_PARTY_COLUMN[name]), F.col(LINK_TARGET[name][0]),
                               F.col("last_update_date"))
    return df.withColumn("reason", reason)


def quarantine_bad_link_rows(tables: Tables, names: tuple[str, ...] = LINK_TABLES) -> DataFrame:
    """One status row per raw link row: ``clean``, or ``quarantined`` with the first failed rule."""
    return _union([
        classify_link_rows(tables, name).select(
            F.lit(name).alias("link_table"), "rowid_object",
            F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
            .alias("status"), "reason")
        for name in names
    ])


def write_validated_links(tables: Tables, output_path: str, names: tuple[str, ...] = LINK_TABLES) -> None:
    """Validate raw link tables and write clean and quarantined rows.

    Clean rows (all columns) go to ``<output>/validated/<table>``; quarantined rows, with
    ``link_table`` and ``reason``, go to ``<output>/quarantine`` partitioned by
    table.  Each table's folders are overwritten even if no row goes there, so a
    rerun replaces rather than appends.  The rules need no shuffle, so each
    write scans the table anew.
    """
    base = output_path.rstrip("/")
    for name in names:
        rows = classify_link_rows(tables, name)
        (rows.where(F.col("reason").isNull()).drop("reason")
         .write.mode("overwrite").parquet(f"{base}/validated/{name}"))
        (rows.where(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{base}/quarantine/link_table={name}"))


# -- declared schemas -------------------------------------------------------------------

class SchemaMismatch(ValueError):
    """Raised when an input table lacks a declared column or has another type."""


def input_schema_check(tables: Tables, names: tuple[str, ...] | None = None,
                       declared: dict[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """Compare each table's columns and types with its declared schema.

    Only table metadata is read (no data is scanned); the small result is
    built on the driver from the schemas.
    """
    if declared is None:
        names = names or tuple(sorted(LINK_TABLES + ("party", "household", "phone_contact",
                                                     "email", "person", "auto_policy_hist")))
        declared = {n: [(f.name, f.dataType.simpleString()) for f in declared_schema(n).fields]
                    for n in names}
    rows = []
    for table, columns in declared.items():
        actual = {f.name.lower(): (f.name, f.dataType.simpleString())
                  for f in tables[table].schema.fields}
        seen = set()
        for col, dtype in columns:
            found = actual.get(col.lower())
            seen.add(col.lower())
            if found is None:
                rows.append((table, col, dtype, None, "missing"))
            else:
                rows.append((table, col, dtype, found[1], "ok" if found[1] == dtype else "type_mismatch"))
        for low, (col, dtype) in actual.items():
            if low not in seen:
                rows.append((table, col, None, dtype, "extra"))
    schema = ("table_name string, column_name string, declared_type string, "
              "actual_type string, status string")
    return tables.spark.createDataFrame(rows, schema)


def require_declared_schemas(tables: Tables, names: tuple[str, ...] | None = None) -> None:
    """Raise ``SchemaMismatch`` when any declared column is missing or has another type."""
    bad = [r for r in input_schema_check(tables, names).collect()
           if r.status not in ("ok", "extra")]
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}: {r.status}" for r in bad)
        raise SchemaMismatch(f"input tables do not match their declared schemas: {detail}")


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------

def run_parties_without_household(spark: SparkSession, path: str) -> DataFrame:
    return parties_without_household(Tables(spark, path))


def run_parties_without_contact(spark: SparkSession, path: str) -> DataFrame:
    return parties_without_contact(Tables(spark, path))


def run_orphan_links(spark: SparkSession, path: str) -> DataFrame:
    return orphan_links(Tables(spark, path))


def run_dangling_entity_links(spark: SparkSession, path: str) -> DataFrame:
    return dangling_entity_links(Tables(spark, path))


def run_party_contact_summary(spark: SparkSession, path: str) -> DataFrame:
    return party_contact_summary(Tables(spark, path))


def run_email_address_duplicates(spark: SparkSession, path: str) -> DataFrame:
    return email_address_duplicates(Tables(spark, path))


def run_phone_shared_by_parties(spark: SparkSession, path: str) -> DataFrame:
    return phone_shared_by_parties(Tables(spark, path))


def run_repeated_link_pairs_top20(spark: SparkSession, path: str) -> DataFrame:
    return repeated_link_pairs(Tables(spark, path), 20)


def run_quarantine_bad_link_rows(spark: SparkSession, path: str) -> DataFrame:
    return quarantine_bad_link_rows(Tables(spark, path, use_declared_schema=True))


def run_input_schema_check(spark: SparkSession, path: str) -> DataFrame:
    return input_schema_check(Tables(spark, path))


# -- reference SQL (DuckDB) -----------------------------------------------------------

PARTIES_WITHOUT_HOUSEHOLD_SQL = """
SELECT rowid_object, create_date, last_update_date FROM party a
WHERE NOT EXISTS (SELECT 1 FROM household_prty_rel b WHERE b.rowid_cdh_party = a.rowid_object)
"""

PARTIES_WITHOUT_CONTACT_SQL = """
SELECT DISTINCT rowid_object AS party_id FROM party a
WHERE NOT EXISTS (SELECT 1 FROM prty_phone_contact d WHERE d.party_id = a.rowid_object)
  AND NOT EXISTS (SELECT 1 FROM prty_email f WHERE f.party_id = a.rowid_object)
"""

ORPHAN_LINKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS link_table, rowid_object, {c} AS party_id, "
    f"CASE WHEN {c} IS NULL THEN 'null_party' ELSE 'missing_party' END AS reason FROM {t} l "
    f"WHERE {c} IS NULL OR NOT EXISTS (SELECT 1 FROM party a WHERE a.rowid_object = l.{c})"
    for t, c in LINK_PARTY_COLUMN.items())

DANGLING_ENTITY_LINKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS link_table, rowid_object, {c} AS target_id, "
    f"CASE WHEN {c} IS NULL THEN 'null_target' ELSE 'missing_target' END AS reason FROM {t} l "
    f"WHERE {c} IS NULL OR NOT EXISTS (SELECT 1 FROM {e} x WHERE x.rowid_object = l.{c})"
    for t, (c, e) in LINK_TARGET.items() if e is not None)

PARTY_CONTACT_SUMMARY_SQL = """
SELECT p.rowid_object AS party_id,
  (SELECT count(DISTINCT rowid_cdh_household) FROM household_prty_rel b WHERE b.rowid_cdh_party = p.rowid_object) AS n_households,
  (SELECT count(DISTINCT phone_contact_id) FROM prty_phone_contact d WHERE d.party_id = p.rowid_object) AS n_phones,
  (SELECT count(DISTINCT email_id) FROM prty_email f WHERE f.party_id = p.rowid_object) AS n_emails,
  (SELECT count(DISTINCT addr_id) FROM party_addr x WHERE x.party_id = p.rowid_object) AS n_addresses,
  EXISTS (SELECT 1 FROM person s WHERE s.party_id = p.rowid_object) AS has_person
FROM (SELECT DISTINCT rowid_object FROM party) p
"""

EMAIL_ADDRESS_DUPLICATES_SQL = """
SELECT normalized_email, count(DISTINCT rowid_object) AS n_ids, count(*) AS n_rows
FROM (SELECT lower(regexp_replace(email_addr_nm, '^\\s+|\\s+$', '', 'g')) AS normalized_email, rowid_object
      FROM email) x
WHERE normalized_email IS NOT NULL AND normalized_email <> ''
GROUP BY normalized_email HAVING count(DISTINCT rowid_object) > 1
"""

PHONE_SHARED_BY_PARTIES_SQL = """
WITH keyed AS (
  SELECT rowid_object, phone_area_cd || regexp_replace(phone_num, '[^0-9]', '', 'g') AS phone_key
  FROM phone_contact
  WHERE phone_area_cd IS NOT NULL AND phone_area_cd <> ''
    AND regexp_replace(phone_num, '[^0-9]', '', 'g') <> '')
SELECT k.phone_key, count(DISTINCT d.party_id) AS n_parties
FROM prty_phone_contact d JOIN keyed k ON k.rowid_object = d.phone_contact_id
WHERE d.party_id IS NOT NULL
GROUP BY k.phone_key HAVING count(DISTINCT d.party_id) > 1
"""

_KEY_RE = "'^[0-9]{1,14} *$'"
_TIME_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def _quarantine_sql(t: str) -> str:
    p, c = LINK_PARTY_COLUMN[t], LINK_TARGET[t][0]
    bad_key = (f"NOT (regexp_matches({p}, {_KEY_RE}) AND length({p}) = 14 "
               f"AND regexp_matches({c}, {_KEY_RE}) AND length({c}) = 14)")
    bad_time = (f"last_update_date IS NULL OR NOT regexp_matches(last_update_date, {_TIME_RE}) "
                f"OR try_strptime(last_update_date, '%Y-%m-%d %H:%M:%S') IS NULL")
    reason = (f"CASE WHEN {p} IS NULL THEN 'null_party' WHEN {c} IS NULL THEN 'null_target' "
              f"WHEN {bad_key} THEN 'bad_key' WHEN {bad_time} THEN 'bad_time' END")
    return (f"SELECT '{t}' AS link_table, rowid_object, "
            f"CASE WHEN ({reason}) IS NULL THEN 'clean' ELSE 'quarantined' END AS status, "
            f"{reason} AS reason FROM {t}")


QUARANTINE_BAD_LINK_ROWS_SQL = " UNION ALL ".join(_quarantine_sql(t) for t in LINK_TABLES)

REPEATED_LINK_PAIRS_TOP20_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS link_table, {LINK_PARTY_COLUMN[t]} AS party_id, {LINK_TARGET[t][0]} AS target_id, "
    f"count(*) AS cnt FROM {t} WHERE {LINK_PARTY_COLUMN[t]} IS NOT NULL AND {LINK_TARGET[t][0]} IS NOT NULL "
    f"GROUP BY 2, 3" for t in ("household_prty_rel", "prty_phone_contact", "prty_email")
) + " ORDER BY cnt DESC, link_table, party_id, target_id LIMIT 20"
