"""Jobs over many points in time at once: links at several cutoffs, per party version and per month; policy changes.

None of them ranks the links again for each point in time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from hublink.functions.months import validate_month
from hublink.functions.values import validate_cutoff
from hublink.operators.links import CONTACT_LINKS
from hublink.operators.recency import latest_before
from hublink.plans.asof import STANDARD_CUTOFF
from hublink.plans.saved import run_contact_link_history
from hublink.sources.tables import Tables

EXAMPLE_CUTOFFS = ("2008-01-01 00:00:00", STANDARD_CUTOFF, "2016-01-01 00:00:00")
FIRST_MONTH, LAST_MONTH = "2005-02", "2016-11"


def links_at(history: DataFrame, cutoffs: list[str] | tuple[str, ...]) -> DataFrame:
    """The latest household, phone and email links at each of the ``cutoffs``, from saved periods of validity.

    ``history`` is a table of ``saved.contact_link_history``.  It is read once, without a shuffle; periods
    outside the range of the cutoffs are skipped in the scan.  Repeated cutoffs count once.
    """
    wanted = sorted({validate_cutoff(c) for c in cutoffs})
    if not wanted:
        raise ValueError("at least one cutoff is needed")
    start, end = F.col("valid_from"), F.col("valid_to")
    inside = F.filter(F.array(*map(F.lit, wanted)), lambda c: (start < c) & (end.isNull() | (end >= c)))
    return (history.where((start < wanted[-1]) & (end.isNull() | (end >= wanted[0])))
            .select(F.explode(inside).alias("cutoff"), "link_table", "party_id", "target_id", "valid_from"))


def _stacked_links(tables: Tables) -> DataFrame:
    """Distinct dated links of all kinds; ``kind`` is the place of the kind in ``CONTACT_LINKS``."""
    return reduce(DataFrame.unionByName, [
        tables[link.link_table].where(F.col(link.time_col).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(link.party_col).alias("party_id"), F.col(link.target_col).alias("target_id"),
            F.col(link.time_col).alias("link_date"))
        for kind, link in enumerate(CONTACT_LINKS)]).distinct()


def party_version_contacts(tables: Tables) -> DataFrame:
    """For each version of a party, the households, phones and emails it had just before that version's time."""
    links = _stacked_links(tables)
    versions = tables.party.where("last_update_date IS NOT NULL").select(
        F.col("rowid_object").alias("party_id"), F.col("last_update_date").alias("version_date")).distinct()
    moments = versions.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in range(len(CONTACT_LINKS))])))
    # Only links of parties with a version matter.
    events = (links.join(versions.select("party_id").distinct(), "party_id", "left_semi")
              .withColumnRenamed("link_date", "version_date"))
    latest = latest_before(moments, events, ["party_id", "kind"], "version_date", "link_date")
    found = latest.join(links, ["party_id", "kind", "link_date"], "left")
    lists = [F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("target_id")))).alias(name)
             for kind, name in enumerate(("household_ids", "phone_contact_ids", "email_ids"))]
    return found.groupBy("party_id", "version_date").agg(*lists)


def _months_between(first: str, last: str) -> list[str]:
    start, end = (int(m[:4]) * 12 + int(m[5:]) - 1 for m in map(validate_month, (first, last)))
    if start > end:
        raise ValueError(f"first month {first} is after last month {last}")
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(start, end + 1)]


def contact_reach_over_time(tables: Tables, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """How many parties have a latest household, phone and email at the start of each month, and the bridge's size.

    A party's links change the counts only in months that follow an update.  Each such month gives the
    difference from the one before, and the differences are added up over the months.
    """
    months = _months_between(first, last)
    starts = F.array(*[F.lit(f"{m}-01 00:00:00") for m in months])
    groups = _stacked_links(tables).groupBy("party_id", "kind", "link_date").agg(
        F.count("*").alias("rows"), (F.count("target_id") > 0).alias("known"))
    # The first month that starts after the update; of several updates before it the last one counts.
    groups = groups.withColumn("m", F.size(F.filter(starts, lambda s: s <= F.col("link_date")))).where(F.col("m") < len(months))
    newest = F.struct("link_date", "rows", "known")
    changes = groups.groupBy("party_id", "m").agg(
        *[F.max(F.when(F.col("kind") == kind, newest)).alias(link.name) for kind, link in enumerate(CONTACT_LINKS)])
    # One row per party and month at most, so a party's window is small.
    by_month = Window.partitionBy("party_id").orderBy("m")
    names = [link.name for link in CONTACT_LINKS]
    states = changes.select("party_id", "m", F.lead("m").over(by_month).alias("until"),
                            *[F.last(n, ignorenulls=True).over(by_month).alias(n) for n in names])
    rows = [F.coalesce(F.col(n)["rows"], F.lit(0)) for n in names]
    known = [F.col("party_id").isNotNull() & F.coalesce(F.col(n)["known"], F.lit(False)) for n in names]
    # Rows of NULL parties match nothing, so they stand side by side.
    bridge = F.when(F.col("party_id").isNull(), sum(rows[1:], rows[0])).otherwise(
        reduce(lambda a, b: a * b, [F.greatest(r, F.lit(1)) for r in rows]))
    measures = {f"n_{n}": k.cast("long") for n, k in zip(names, known, strict=True)}
    measures |= {"n_complete": reduce(lambda a, b: a & b, known).cast("long"), "bridge_rows": bridge}
    values = states.select("m", "until", *[value.alias(name) for name, value in measures.items()])
    steps = values.select(F.inline(F.array(*[
        F.struct(F.col(at).alias("m"), *[(F.col(n) * sign).alias(n) for n in measures]) for at, sign in (("m", 1), ("until", -1))])))
    every = tables.spark.range(len(months)).select(F.col("id").cast("int").alias("m"), *[F.lit(0).cast("long").alias(n) for n in measures])
    totals = steps.where("m IS NOT NULL").unionByName(every).groupBy("m").agg(*[F.sum(n).alias(n) for n in measures])
    # A row per month is left here, so one task can add them up.
    so_far = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(F.element_at(F.array(*map(F.lit, months)), F.col("m") + 1).alias("month"),
                         *[F.sum(n).over(so_far).alias(n) for n in measures])


def _plain_text(df: DataFrame, column: str) -> Column:
    """A value as text; decimals with all their places, never with an exponent."""
    kind = df.schema[column].dataType
    if isinstance(kind, DecimalType) and kind.scale:
        return F.regexp_replace(F.format_number(column, kind.scale), ",", "")
    return F.col(column).cast("string")


def policy_change_log(tables: Tables) -> DataFrame:
    """Which column of which policy changed when, from which values to which.

    A policy can have several rows of one time, so a column has a set of values at each time.  It is compared
    with the set at the policy's time before.
    """
    rows = tables.auto_policy_hist.where("updated_on IS NOT NULL")
    key = ["policy_num", "updated_on"]
    columns = [c for c in rows.columns if c not in key]
    missing = F.array(F.lit(None).cast("string"))
    sets = rows.groupBy(*key).agg(*[
        F.concat(F.when(F.count_if(F.col(c).isNull()) > 0, missing).otherwise(F.array().cast("array<string>")),
                 F.sort_array(F.collect_set(_plain_text(rows, c)))).alias(c) for c in columns])
    times = rows.select(*key)
    previous = latest_before(times, times, ["policy_num"], "updated_on", "previous_updated_on").where("previous_updated_on IS NOT NULL")
    old = sets.select(F.col("policy_num"), F.col("updated_on").alias("previous_updated_on"), *[F.col(c).alias(f"_old_{c}") for c in columns])
    pairs = previous.join(sets, key).join(old, ["policy_num", "previous_updated_on"])
    compared = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_values"), F.col(c).alias("new_values"))
                         for c in columns])
    return (pairs.select(*key, "previous_updated_on", F.inline(F.filter(compared, lambda x: x["old_values"] != x["new_values"])))
            .select(*key, "column_name", "previous_updated_on", "old_values", "new_values"))


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------

def run_links_at(spark: SparkSession, path: str, cutoffs: tuple[str, ...] = EXAMPLE_CUTOFFS) -> DataFrame:
    """Save the link history once, and look up several cutoffs in it."""
    return links_at(run_contact_link_history(spark, path), cutoffs)


def run_party_version_contacts(spark: SparkSession, path: str) -> DataFrame:
    return party_version_contacts(Tables(spark, path))


def run_contact_reach_over_time(spark: SparkSession, path: str) -> DataFrame:
    return contact_reach_over_time(Tables(spark, path))


def run_policy_change_log(spark: SparkSession, path: str) -> DataFrame:
    return policy_change_log(Tables(spark, path))


# -- reference SQL (DuckDB) --------------------------------------------------------

_LINKS = """
links AS (
  SELECT DISTINCT * FROM (
    SELECT 'household_prty_rel' AS link_table, rowid_cdh_party AS party_id, rowid_cdh_household AS target_id,
           last_update_date AS t FROM household_prty_rel
    UNION ALL SELECT 'prty_phone_contact', party_id, phone_contact_id, last_update_date FROM prty_phone_contact
    UNION ALL SELECT 'prty_email', party_id, email_id, last_update_date FROM prty_email)
  WHERE t IS NOT NULL)"""

LINKS_AT_SQL = f"""
WITH {_LINKS}, cutoffs AS (SELECT unnest({list(EXAMPLE_CUTOFFS)}) AS cutoff)
SELECT cutoff, link_table, party_id, target_id, t FROM cutoffs JOIN links ON t < cutoff
QUALIFY rank() OVER (PARTITION BY cutoff, link_table, party_id ORDER BY t DESC) = 1
"""

PARTY_VERSION_CONTACTS_SQL = f"""
WITH {_LINKS},
versions AS (SELECT DISTINCT rowid_object AS party, last_update_date AS version_date FROM party WHERE last_update_date IS NOT NULL),
latest AS (
  SELECT party, version_date, link_table, target_id
  FROM versions LEFT JOIN links ON party_id = party AND t < version_date
  QUALIFY rank() OVER (PARTITION BY party, version_date, link_table ORDER BY t DESC) = 1)
SELECT party, version_date,
       list_sort(coalesce(list(DISTINCT target_id) FILTER (link_table = 'household_prty_rel' AND target_id IS NOT NULL), [])),
       list_sort(coalesce(list(DISTINCT target_id) FILTER (link_table = 'prty_phone_contact' AND target_id IS NOT NULL), [])),
       list_sort(coalesce(list(DISTINCT target_id) FILTER (link_table = 'prty_email' AND target_id IS NOT NULL), []))
FROM latest GROUP BY ALL
"""

CONTACT_REACH_OVER_TIME_SQL = f"""
WITH {_LINKS},
months AS (SELECT strftime(m, '%Y-%m') AS month, strftime(m, '%Y-%m-01 00:00:00') AS cutoff
           FROM range(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-02', INTERVAL 1 MONTH) r(m)),
latest AS (
  SELECT month, link_table, party_id, target_id FROM months JOIN links ON t < cutoff
  QUALIFY rank() OVER (PARTITION BY month, link_table, party_id ORDER BY t DESC) = 1),
parties AS (
  SELECT month, party_id,
         count(*) FILTER (link_table = 'household_prty_rel') AS h, count(target_id) FILTER (link_table = 'household_prty_rel') AS hk,
         count(*) FILTER (link_table = 'prty_phone_contact') AS p, count(target_id) FILTER (link_table = 'prty_phone_contact') AS pk,
         count(*) FILTER (link_table = 'prty_email') AS e, count(target_id) FILTER (link_table = 'prty_email') AS ek
  FROM latest GROUP BY ALL)
SELECT month, count_if(party_id IS NOT NULL AND hk > 0), count_if(party_id IS NOT NULL AND pk > 0),
       count_if(party_id IS NOT NULL AND ek > 0), count_if(party_id IS NOT NULL AND hk > 0 AND pk > 0 AND ek > 0),
       coalesce(sum(CASE WHEN h IS NULL THEN 0 WHEN party_id IS NULL THEN h + p + e
                         ELSE greatest(h, 1) * greatest(p, 1) * greatest(e, 1) END), 0)::BIGINT
FROM months LEFT JOIN parties USING (month) GROUP BY month
"""

POLICY_CHANGE_LOG_SQL = """
WITH texts AS (
  SELECT policy_num, updated_on, COLUMNS(* EXCLUDE (policy_num, updated_on))::VARCHAR
  FROM auto_policy_hist WHERE updated_on IS NOT NULL),
vals AS (
  SELECT DISTINCT policy_num, updated_on, column_name, v FROM texts
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (policy_num, updated_on))))),
sets AS (
  SELECT policy_num, updated_on, column_name, list(v ORDER BY v NULLS FIRST) AS new_values FROM vals GROUP BY ALL),
pairs AS (
  SELECT policy_num, updated_on, column_name, lag(updated_on) OVER w AS previous_updated_on, lag(new_values) OVER w AS old_values,
         new_values
  FROM sets WINDOW w AS (PARTITION BY policy_num, column_name ORDER BY updated_on))
SELECT * FROM pairs WHERE previous_updated_on IS NOT NULL AND old_values IS DISTINCT FROM new_values
"""
