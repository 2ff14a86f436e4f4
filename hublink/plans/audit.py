"""Input audits: table sizes, join growth, key candidates, degenerate columns.

Each audit is one Spark job that returns a small table.  Join sizes are
predicted from grouped counts (see ``operators.fanout``), never by running
the multiplying joins; wide profiles are one pass with one aggregate per
column, reshaped into rows afterwards.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, NumericType, ShortType, StringType)

from hublink.functions.months import month_key, valid_month_key
from hublink.functions.values import is_blank, is_date_int, is_time_text, key_equals_digits
from hublink.operators.fanout import key_counts, party_factors
from hublink.operators.links import CONTACT_LINKS, EMAIL, HOUSEHOLD, PHONE, resolve_link
from hublink.operators.skew import join_per_key
from hublink.plans.asof import STANDARD_CUTOFF, latest_households_as_of, latest_phones_as_of
from hublink.sources.tables import HUB_TABLES, LINK_TABLES, Tables, declared_schema

# Party column of each link table.
LINK_PARTY_COLUMN = {
    "household_prty_rel": "rowid_cdh_party",
    "prty_phone_contact": "party_id",
    "prty_email": "party_id",
    "party_addr": "party_id",
    "person": "party_id",
}
# Target column and target entity of each link table that has one.
LINK_TARGET = {
    "household_prty_rel": ("rowid_cdh_household", "household"),
    "prty_phone_contact": ("phone_contact_id", "phone_contact"),
    "prty_email": ("email_id", "email"),
    "party_addr": ("addr_id", None),
}
DEFAULT_KEY_CANDIDATES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("party", ("rowid_object",)),
    ("household", ("rowid_object",)),
    ("household_prty_rel", ("rowid_object",)),
    ("prty_phone_contact", ("rowid_object",)),
    ("phone_contact", ("rowid_object",)),
    ("prty_email", ("rowid_object",)),
    ("email", ("rowid_object",)),
    ("person", ("rowid_object",)),
    ("party_addr", ("rowid_object",)),
    ("household_prty_rel", ("rowid_cdh_party", "rowid_cdh_household")),
    ("prty_phone_contact", ("party_id", "phone_contact_id")),
    ("prty_email", ("party_id", "email_id")),
    ("auto_policy_hist", ("policy_num",)),
    ("auto_policy_hist", ("policy_num", "updated_on")),
)
DEFAULT_SENTINELS: tuple[int, ...] = (99999999,)
# Date columns of the policy history: (column, 'int' for yyyyMMdd or 'text' for a time).
POLICY_DATE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("ap_actv_date", "int"),
    ("comp_ap_actv_date", "int"),
    ("comp_cov_chg_date", "int"),
    ("move_to_offline_date", "int"),
    ("updated_on", "text"),
    ("crn_credit_rps_timestamp", "text"),
)
DATE_SENTINELS: tuple[int, ...] = (0, 99999999)
FANOUT_STAGES = ("party", "household_link", "household", "phone_link", "phone",
                 "email_link", "email")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _rows_from_struct_array(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one wide aggregate row into rows: one struct per output row, then ``inline``."""
    return df.select(F.inline(F.array(*structs)))


# -- sizes --------------------------------------------------------------------------

def table_counts(tables: Tables, names: tuple[str, ...] = HUB_TABLES) -> DataFrame:
    """Rows per table, repeats included; an empty table gives 0."""
    return _union([
        tables[name].agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name.lower()).alias("table_name"), "n_rows")
        for name in names
    ])


def distinct_row_count(tables: Tables, names: tuple[str, ...] = HUB_TABLES) -> DataFrame:
    """Rows and distinct whole rows per table (NULL equal to NULL)."""
    frames = []
    for name in names:
        df = tables[name]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        frames.append(per_row.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"))
            .select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows",
                    (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated")))
    return _union(frames)


def duplicate_link_rows(tables: Tables, names: tuple[str, ...] = LINK_TABLES) -> DataFrame:
    """Link rows present more than once as exact copies, with their copy count."""
    frames = []
    for name in names:
        df = tables[name]
        frames.append(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
                      .where(F.col("n_copies") > 1)
                      .select(F.lit(name).alias("link_table"), "rowid_object",
                              "last_update_date", "n_copies"))
    return _union(frames)


def entity_version_counts(tables: Tables,
                          names: tuple[str, ...] = ("party", "household", "phone_contact", "email")
                          ) -> DataFrame:
    """How far row ids repeat in entity tables, i.e. how much a lookup by id multiplies rows."""
    frames = []
    for name in names:
        per_id = key_counts(tables[name], "rowid_object", "_id", "_n")
        has_id = F.col("_id").isNotNull()
        frames.append(per_id.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
            F.count_if(has_id).alias("n_ids"),
            F.count_if(has_id & (F.col("_n") > 1)).alias("n_ids_repeated"),
            F.max(F.when(has_id, F.col("_n"))).alias("max_rows_per_id"),
            F.sum(F.when(has_id, F.col("_n"))).alias("_rows_with_id"))
            .select(F.lit(name).alias("table_name"), "n_rows", "n_ids", "n_ids_repeated",
                    "max_rows_per_id",
                    F.when(F.col("n_ids") > 0, F.col("_rows_with_id") / F.col("n_ids"))
                    .cast("double").alias("rows_per_id")))
    return _union(frames)


def party_link_counts(tables: Tables, names: tuple[str, ...] = LINK_TABLES) -> DataFrame:
    """Link rows per party value (NULL one value) in each link table."""
    return _union([
        key_counts(tables[name], LINK_PARTY_COLUMN[name], "party_id", "n_links")
        .select(F.lit(name).alias("link_table"), "party_id", "n_links")
        for name in names
    ])


def monthly_link_activity(tables: Tables, names: tuple[str, ...] = LINK_TABLES) -> DataFrame:
    """Rows and distinct parties per link table and month of last update."""
    return _union([
        tables[name].groupBy(month_key("last_update_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_distinct(LINK_PARTY_COLUMN[name]).alias("n_parties"))
        .select(F.lit(name).alias("link_table"), "month", "n_rows", "n_parties")
        for name in names
    ])


# -- join growth ---------------------------------------------------------------------

def join_fanout(tables: Tables, how: str = "left") -> DataFrame:
    """Row count after each hop of the contact-bridge join chain, with growth over the previous hop."""
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', got {how!r}")
    factors = party_factors(tables, CONTACT_LINKS, how)
    cp = F.col("_party_rows")
    h_link, h_rows = F.col("household_links"), F.col("household_rows")
    p_link, p_rows = F.col("phone_links"), F.col("phone_rows")
    e_link, e_rows = F.col("email_links"), F.col("email_rows")
    stages = [cp, cp * h_link, cp * h_rows, cp * h_rows * p_link, cp * h_rows * p_rows,
              cp * h_rows * p_rows * e_link, cp * h_rows * p_rows * e_rows]
    totals = factors.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(f"s{i + 1}")
                           for i, s in enumerate(stages)])
    rows = []
    for i, name in enumerate(FANOUT_STAGES):
        n = F.col(f"s{i + 1}")
        growth = (F.lit(None).cast("double") if i == 0 else
                  F.when(F.col(f"s{i}") != 0, n / F.col(f"s{i}")).cast("double"))
        rows.append(F.struct(F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"),
                             n.alias("n_rows"), growth.alias("growth")))
    return _rows_from_struct_array(totals, rows)


def bridge_fanout_per_party(tables: Tables) -> DataFrame:
    """Each party's branch sizes and predicted contact-bridge rows (their product)."""
    factors = party_factors(tables, CONTACT_LINKS, "left")
    return factors.select(
        F.col("_party").alias("party_id"),
        F.col("_party_rows").alias("n_party_rows"),
        F.col("household_rows").alias("n_household_branch"),
        F.col("phone_rows").alias("n_phone_branch"),
        F.col("email_rows").alias("n_email_branch"),
        (F.col("_party_rows") * F.col("household_rows") * F.col("phone_rows")
         * F.col("email_rows")).alias("n_bridge_rows"))


def snapshot_month_sizes(tables: Tables) -> DataFrame:
    """Party rows and predicted snapshot rows per valid creation month."""
    month = valid_month_key("create_date")
    per_key = (tables.party.where(month.isNotNull())
               .groupBy(month.alias("month"), F.col("rowid_object").alias("_party"))
               .agg(F.count(F.lit(1)).alias("_party_rows")))
    factors = party_factors(tables, CONTACT_LINKS, "left", parties=per_key)
    return factors.groupBy("month").agg(
        F.sum("_party_rows").cast("long").alias("n_party_rows"),
        F.sum(F.col("_party_rows") * F.col("household_rows") * F.col("phone_rows")
              * F.col("email_rows")).cast("long").alias("n_bridge_rows"))


def contact_completeness_by_month(tables: Tables) -> DataFrame:
    """Per creation month: parties, and how many resolve a household, a phone, an email, all three."""
    def has(link, present: Column, flag: str) -> DataFrame:
        return (resolve_link(tables, link, "inner").where(present)
                .select(F.col(link.party_key).alias(f"_{flag}_party")).distinct()
                .withColumn(flag, F.lit(1)))

    month = valid_month_key("create_date")
    parties = (tables.party.where(month.isNotNull())
               .select(month.alias("month"), F.col("rowid_object").alias("_party")).distinct())
    flags = {
        "h": has(HOUSEHOLD, F.col("Household_id").isNotNull(), "h"),
        "p": has(PHONE, F.col("phone_num").isNotNull() | F.col("phone_area_cd").isNotNull(), "p"),
        "e": has(EMAIL, F.col("email_address").isNotNull(), "e"),
    }
    joined = parties
    for flag, df in flags.items():
        joined = joined.join(df, F.col("_party") == F.col(f"_{flag}_party"), "left")
    h, p, e = (F.col(f).isNotNull() for f in ("h", "p", "e"))
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_parties"), F.count_if(h).alias("with_household"),
        F.count_if(p).alias("with_phone"), F.count_if(e).alias("with_email"),
        F.count_if(h & p & e).alias("complete"))


def join_cardinality(tables: Tables, cutoff: str) -> DataFrame:
    """Inner, left, right and full join sizes of latest households and latest phones, from key counts."""
    left = key_counts(latest_households_as_of(tables, cutoff), "rowid_cdh_party", "_lk", "_ln")
    right = key_counts(latest_phones_as_of(tables, cutoff), "party_id", "_rk", "_rn")
    joined = left.join(right, F.col("_lk") == F.col("_rk"), "full")
    # A NULL key never matches, so its group appears with the other side NULL.
    matched = F.col("_lk").isNotNull() & F.col("_rk").isNotNull()
    sums = joined.agg(
        F.coalesce(F.sum(F.when(matched, F.col("_ln") * F.col("_rn"))), F.lit(0)).alias("inner"),
        F.coalesce(F.sum(F.when(F.col("_rk").isNull(), F.col("_ln"))), F.lit(0)).alias("lo"),
        F.coalesce(F.sum(F.when(F.col("_lk").isNull(), F.col("_rn"))), F.lit(0)).alias("ro"))
    inner, lo, ro = F.col("inner"), F.col("lo"), F.col("ro")
    rows = [F.struct(F.lit(t).alias("join_type"), v.cast("long").alias("n_rows"))
            for t, v in (("inner", inner), ("left", inner + lo), ("right", inner + ro),
                         ("full", inner + lo + ro))]
    return _rows_from_struct_array(sums, rows)


def link_coverage(tables: Tables) -> DataFrame:
    """How link rows resolve to parties, to their targets, and to both: joined and orphaned rows."""
    frames = []
    for name in ("household_prty_rel", "prty_phone_contact", "prty_email", "party_addr", "person"):
        party_col = LINK_PARTY_COLUMN[name]
        target_col, entity = LINK_TARGET.get(name, (None, None))
        keys = [party_col] + ([target_col] if entity else [])
        pairs = tables[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        pairs = join_per_key(pairs, key_counts(tables.party, "rowid_object", party_col, "_pn"), party_col, "left")
        p_hit = F.col("_pn").isNotNull()
        aggs = [F.sum(F.when(p_hit, F.col("_n") * F.col("_pn"))).alias("party_joined"),
                F.sum(F.when(~p_hit, F.col("_n"))).alias("party_orphan")]
        sides = ["party"]
        if entity:
            pairs = join_per_key(pairs, key_counts(tables[entity], "rowid_object", target_col, "_en"), target_col, "left")
            e_hit = F.col("_en").isNotNull()
            aggs += [F.sum(F.when(e_hit, F.col("_n") * F.col("_en"))).alias("target_joined"),
                     F.sum(F.when(~e_hit, F.col("_n"))).alias("target_orphan"),
                     F.sum(F.when(p_hit & e_hit, F.col("_n") * F.col("_pn") * F.col("_en")))
                     .alias("both_joined"),
                     F.sum(F.when(~(p_hit & e_hit), F.col("_n"))).alias("both_orphan")]
            sides += ["target", "both"]
        sums = pairs.agg(*aggs)
        rows = [F.struct(F.lit(name).alias("link_table"), F.lit(side).alias("side"),
                         F.coalesce(F.col(f"{side}_joined"), F.lit(0)).cast("long").alias("joined_rows"),
                         F.coalesce(F.col(f"{side}_orphan"), F.lit(0)).cast("long").alias("orphan_rows"))
                for side in sides]
        frames.append(_rows_from_struct_array(sums, rows))
    return _union(frames)


# -- keys and columns -----------------------------------------------------------------

def key_check(tables: Tables,
              candidates: tuple[tuple[str, tuple[str, ...]], ...] = DEFAULT_KEY_CANDIDATES
              ) -> DataFrame:
    """Rows, NULL-keyed rows and distinct key tuples per candidate key; is it really a key?"""
    frames = []
    for table, cols in candidates:
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        frames.append(tables[table].agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(any_null).alias("n_null"),
            F.count_distinct(*[F.col(c) for c in cols]).alias("n_distinct"))
            .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                    "n_rows", "n_null", "n_distinct",
                    ((F.col("n_null") == 0) & (F.col("n_distinct") == F.col("n_rows"))).alias("is_key")))
    return _union(frames)


def _is_numeric(dt) -> bool:
    return isinstance(dt, (NumericType, ByteType, ShortType, IntegerType, LongType,
                           FloatType, DoubleType, DecimalType))


def column_profile(df: DataFrame, sentinels: tuple[int, ...] = DEFAULT_SENTINELS) -> DataFrame:
    """One row per column: type, NULLs, blanks, zeros, sentinels and whether it is constant.

    A single aggregate pass computes every column's counts; ``is_constant``
    compares min and max instead of counting distinct values.
    """
    zero = F.lit(0).cast("long")
    aggs, structs = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        is_string = isinstance(field.dataType, StringType)
        numeric = _is_numeric(field.dataType)
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"),
                 (F.count_if(is_blank(c)) if is_string else zero).alias(f"b{i}"),
                 (F.count_if(c == F.lit(0)) if numeric else zero).alias(f"z{i}"),
                 (F.count_if(c.isin(*[F.lit(Decimal(s)) if isinstance(field.dataType, DecimalType)
                                      else F.lit(s) for s in sentinels]))
                  if numeric and sentinels else zero).alias(f"s{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        structs.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("n_rows"), F.col(f"n{i}").alias("n_null"),
            F.col(f"b{i}").alias("n_blank"), F.col(f"z{i}").alias("n_zero"),
            F.col(f"s{i}").alias("n_sentinel"),
            F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")).alias("is_constant")))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return _rows_from_struct_array(wide, structs)


def date_validity(df: DataFrame,
                  columns: tuple[tuple[str, str], ...] = POLICY_DATE_COLUMNS,
                  sentinels: tuple[int, ...] = DATE_SENTINELS) -> DataFrame:
    """Valid, missing, sentinel and malformed values per date column (they add up to the rows)."""
    aggs, structs = [], []
    for i, (name, kind) in enumerate(columns):
        c = F.col(name)
        if kind == "int":
            missing = c.isNull()
            sentinel = c.isin(*sentinels)
            valid = is_date_int(c)
        else:
            missing = c.isNull() | is_blank(c)
            sentinel = F.trim(c).isin(*[str(s) for s in sentinels])
            valid = is_time_text(c)
        missing = F.coalesce(missing, F.lit(False))
        sentinel = ~missing & F.coalesce(sentinel, F.lit(False))
        valid = ~missing & ~sentinel & valid
        aggs += [F.count_if(missing).alias(f"m{i}"), F.count_if(sentinel).alias(f"s{i}"),
                 F.count_if(valid).alias(f"v{i}")]
        structs.append(F.struct(
            F.lit(name).alias("column_name"), F.col("_rows").alias("n_rows"),
            F.col(f"v{i}").alias("n_valid"), F.col(f"m{i}").alias("n_missing"),
            F.col(f"s{i}").alias("n_sentinel"),
            (F.col("_rows") - F.col(f"v{i}") - F.col(f"m{i}") - F.col(f"s{i}")).alias("n_invalid")))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return _rows_from_struct_array(wide, structs)


# -- lookups and small selections -------------------------------------------------------

def link_key_lookup(tables: Tables, party: str, household: str | None = None) -> DataFrame:
    """Household link rows of one party (and optionally one household), ids given as plain digits."""
    cond = key_equals_digits("rowid_cdh_party", party)
    if household is not None:
        cond = cond & key_equals_digits("rowid_cdh_household", household)
    return tables.household_prty_rel.where(cond).select(
        "rowid_object", "rowid_cdh_party", "rowid_cdh_household", "last_update_date")


def zero_amount_policy_rows(tables: Tables) -> DataFrame:
    """Policy history rows whose plan account number is exactly zero."""
    return tables.auto_policy_hist.where(F.col("amplan_acct_num") == F.lit(Decimal(0))).select(
        "policy_num", "updated_on")


def party_month_key(tables: Tables) -> DataFrame:
    """Each party row with the first seven characters of its creation time."""
    return tables.party.select("rowid_object", "create_date",
                               month_key("create_date").alias("month_key"))


def any_link_rows(tables: Tables, n: int = 20) -> DataFrame:
    """Any ``n`` household link rows, all columns."""
    return tables.household_prty_rel.limit(n)


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------

# Party traced by the documented lookup example run: one with many household links.
EXAMPLE_PARTY = "1000000088"


def run_table_counts(spark: SparkSession, path: str) -> DataFrame:
    return table_counts(Tables(spark, path))


def run_distinct_row_count(spark: SparkSession, path: str) -> DataFrame:
    return distinct_row_count(Tables(spark, path))


def run_duplicate_link_rows(spark: SparkSession, path: str) -> DataFrame:
    return duplicate_link_rows(Tables(spark, path))


def run_entity_version_counts(spark: SparkSession, path: str) -> DataFrame:
    return entity_version_counts(Tables(spark, path))


def run_party_link_counts(spark: SparkSession, path: str) -> DataFrame:
    return party_link_counts(Tables(spark, path))


def run_monthly_link_activity(spark: SparkSession, path: str) -> DataFrame:
    return monthly_link_activity(Tables(spark, path))


def run_join_fanout(spark: SparkSession, path: str) -> DataFrame:
    return join_fanout(Tables(spark, path), "left")


def run_join_fanout_inner(spark: SparkSession, path: str) -> DataFrame:
    return join_fanout(Tables(spark, path), "inner")


def run_bridge_fanout_per_party(spark: SparkSession, path: str) -> DataFrame:
    return bridge_fanout_per_party(Tables(spark, path))


def run_snapshot_month_sizes(spark: SparkSession, path: str) -> DataFrame:
    return snapshot_month_sizes(Tables(spark, path))


def run_contact_completeness_by_month(spark: SparkSession, path: str) -> DataFrame:
    return contact_completeness_by_month(Tables(spark, path))


def run_join_cardinality(spark: SparkSession, path: str) -> DataFrame:
    return join_cardinality(Tables(spark, path), STANDARD_CUTOFF)


def run_link_coverage(spark: SparkSession, path: str) -> DataFrame:
    return link_coverage(Tables(spark, path))


def run_key_check(spark: SparkSession, path: str) -> DataFrame:
    return key_check(Tables(spark, path))


def run_column_profile(spark: SparkSession, path: str) -> DataFrame:
    return column_profile(Tables(spark, path).auto_policy_hist)


def run_date_validity(spark: SparkSession, path: str) -> DataFrame:
    return date_validity(Tables(spark, path).auto_policy_hist)


def run_link_key_lookup(spark: SparkSession, path: str) -> DataFrame:
    return link_key_lookup(Tables(spark, path), EXAMPLE_PARTY)


def run_zero_amount_policy_rows(spark: SparkSession, path: str) -> DataFrame:
    return zero_amount_policy_rows(Tables(spark, path))


def run_party_month_key(spark: SparkSession, path: str) -> DataFrame:
    return party_month_key(Tables(spark, path))


def run_any_link_rows(spark: SparkSession, path: str) -> DataFrame:
    return any_link_rows(Tables(spark, path), 20)


# -- reference SQL (DuckDB), counting the real joins ---------------------------------

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in HUB_TABLES)

DISTINCT_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated"
    for t in HUB_TABLES)

DUPLICATE_LINK_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS link_table, rowid_object, last_update_date, count(*) AS n_copies "
    f"FROM {t} GROUP BY {', '.join(declared_schema(t).fieldNames())} HAVING count(*) > 1"
    for t in LINK_TABLES)

ENTITY_VERSION_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, count(*) AS n_rows, count(DISTINCT rowid_object) AS n_ids,
       (SELECT count(*) FROM (SELECT rowid_object FROM {t} WHERE rowid_object IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS n_ids_repeated,
       (SELECT max(c) FROM (SELECT count(*) c FROM {t} WHERE rowid_object IS NOT NULL GROUP BY rowid_object))
         AS max_rows_per_id,
       CAST(count(rowid_object) AS DOUBLE) / nullif(count(DISTINCT rowid_object), 0) AS rows_per_id
FROM {t}""" for t in ("party", "household", "phone_contact", "email"))

PARTY_LINK_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS link_table, {LINK_PARTY_COLUMN[t]} AS party_id, count(*) AS n_links "
    f"FROM {t} GROUP BY 2" for t in LINK_TABLES)

MONTHLY_LINK_ACTIVITY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS link_table, substr(last_update_date, 1, 7) AS month, count(*) AS n_rows, "
    f"count(DISTINCT {LINK_PARTY_COLUMN[t]}) AS n_parties FROM {t} GROUP BY 2" for t in LINK_TABLES)

_CHAIN = [
    "FROM party a",
    "LEFT JOIN household_prty_rel b ON b.rowid_cdh_party = a.rowid_object",
    "LEFT JOIN household c ON c.rowid_object = b.rowid_cdh_household",
    "LEFT JOIN prty_phone_contact d ON d.party_id = a.rowid_object",
    "LEFT JOIN phone_contact e ON e.rowid_object = d.phone_contact_id",
    "LEFT JOIN prty_email f ON f.party_id = a.rowid_object",
    "LEFT JOIN email g ON g.rowid_object = f.email_id",
]
_STAGE_COUNTS = [f"SELECT {i + 1} AS stage_no, '{FANOUT_STAGES[i]}' AS stage, "
                 f"(SELECT count(*) {' '.join(_CHAIN[:i + 1])}) AS n_rows" for i in range(7)]
JOIN_FANOUT_SQL = f"""
WITH s AS ({" UNION ALL ".join(_STAGE_COUNTS)})
SELECT stage_no, stage, n_rows,
       CASE WHEN stage_no = 1 THEN NULL
            ELSE CAST(n_rows AS DOUBLE) / nullif(lag(n_rows) OVER (ORDER BY stage_no), 0) END AS growth
FROM s
"""

_INNER_CHAIN = [c.replace("LEFT JOIN", "JOIN") for c in _CHAIN]
_INNER_STAGE_COUNTS = [f"SELECT {i + 1} AS stage_no, '{FANOUT_STAGES[i]}' AS stage, "
                       f"(SELECT count(*) {' '.join(_INNER_CHAIN[:i + 1])}) AS n_rows" for i in range(7)]
JOIN_FANOUT_INNER_SQL = f"""
WITH s AS ({" UNION ALL ".join(_INNER_STAGE_COUNTS)})
SELECT stage_no, stage, n_rows,
       CASE WHEN stage_no = 1 THEN NULL
            ELSE CAST(n_rows AS DOUBLE) / nullif(lag(n_rows) OVER (ORDER BY stage_no), 0) END AS growth
FROM s
"""

BRIDGE_FANOUT_PER_PARTY_SQL = f"""
WITH bridge AS (SELECT a.rowid_object AS pid, b.rowid_object AS b_id {' '.join(_CHAIN)}),
     parties AS (SELECT rowid_object, count(*) AS n FROM party GROUP BY 1),
     hb AS (SELECT b.rowid_cdh_party AS pid, count(*) AS n FROM household_prty_rel b
            LEFT JOIN household c ON c.rowid_object = b.rowid_cdh_household GROUP BY 1),
     pb AS (SELECT d.party_id AS pid, count(*) AS n FROM prty_phone_contact d
            LEFT JOIN phone_contact e ON e.rowid_object = d.phone_contact_id GROUP BY 1),
     eb AS (SELECT f.party_id AS pid, count(*) AS n FROM prty_email f
            LEFT JOIN email g ON g.rowid_object = f.email_id GROUP BY 1),
     sizes AS (SELECT pid, count(*) AS n FROM bridge GROUP BY 1)
SELECT p.rowid_object AS party_id, p.n AS n_party_rows, coalesce(hb.n, 1) AS n_household_branch,
       coalesce(pb.n, 1) AS n_phone_branch, coalesce(eb.n, 1) AS n_email_branch,
       sizes.n AS n_bridge_rows
FROM parties p LEFT JOIN hb ON hb.pid = p.rowid_object LEFT JOIN pb ON pb.pid = p.rowid_object
LEFT JOIN eb ON eb.pid = p.rowid_object LEFT JOIN sizes ON sizes.pid = p.rowid_object
"""

_VALID_MONTH = "regexp_full_match(substr(create_date, 1, 7), '[0-9]{4}-(0[1-9]|1[0-2])')"
SNAPSHOT_MONTH_SIZES_SQL = f"""
WITH bridge AS (SELECT a.create_date {' '.join(_CHAIN)})
SELECT p.month, p.n_party_rows, b.n_bridge_rows
FROM (SELECT substr(create_date, 1, 7) AS month, count(*) AS n_party_rows FROM party
      WHERE {_VALID_MONTH} GROUP BY 1) p
JOIN (SELECT substr(create_date, 1, 7) AS month, count(*) AS n_bridge_rows FROM bridge
      WHERE {_VALID_MONTH} GROUP BY 1) b ON b.month = p.month
"""

CONTACT_COMPLETENESS_BY_MONTH_SQL = f"""
WITH bridge AS (SELECT a.create_date AS cd, a.rowid_object AS pid, c.rowid_object AS hh,
                       e.phone_area_cd AS area, e.phone_num AS num, g.email_addr_nm AS em
                {' '.join(_CHAIN)}),
     per AS (SELECT substr(cd, 1, 7) AS month, pid,
                    bool_or(hh IS NOT NULL) AS h, bool_or(num IS NOT NULL OR area IS NOT NULL) AS p,
                    bool_or(em IS NOT NULL) AS e
             FROM bridge WHERE {_VALID_MONTH.replace("create_date", "cd")} GROUP BY 1, 2)
SELECT month, count(*) AS n_parties, count(*) FILTER (WHERE h) AS with_household,
       count(*) FILTER (WHERE p) AS with_phone, count(*) FILTER (WHERE e) AS with_email,
       count(*) FILTER (WHERE h AND p AND e) AS complete
FROM per GROUP BY month
"""


def _join_cardinality_sql() -> str:
    from hublink.plans.asof import _H, _P
    parts = [f"SELECT '{name}' AS join_type, count(*) AS n_rows FROM ({_H}) h {kind} JOIN ({_P}) p "
             f"ON h.hp = p.pp" for name, kind in (("inner", "INNER"), ("left", "LEFT"),
                                                  ("right", "RIGHT"), ("full", "FULL"))]
    return " UNION ALL ".join(parts)


JOIN_CARDINALITY_SQL = _join_cardinality_sql()


def _coverage_sql(table: str) -> str:
    party_col = LINK_PARTY_COLUMN[table]
    target_col, entity = LINK_TARGET.get(table, (None, None))
    party_hit = f"EXISTS (SELECT 1 FROM party a WHERE a.rowid_object = l.{party_col})"
    parts = [f"""SELECT '{table}' AS link_table, 'party' AS side,
        (SELECT count(*) FROM {table} l JOIN party a ON a.rowid_object = l.{party_col}) AS joined_rows,
        (SELECT count(*) FROM {table} l WHERE NOT {party_hit}) AS orphan_rows"""]
    if entity:
        target_hit = f"EXISTS (SELECT 1 FROM {entity} x WHERE x.rowid_object = l.{target_col})"
        parts.append(f"""SELECT '{table}', 'target',
        (SELECT count(*) FROM {table} l JOIN {entity} x ON x.rowid_object = l.{target_col}),
        (SELECT count(*) FROM {table} l WHERE NOT {target_hit})""")
        parts.append(f"""SELECT '{table}', 'both',
        (SELECT count(*) FROM {table} l JOIN party a ON a.rowid_object = l.{party_col}
                                       JOIN {entity} x ON x.rowid_object = l.{target_col}),
        (SELECT count(*) FROM {table} l WHERE NOT ({party_hit} AND {target_hit}))""")
    return " UNION ALL ".join(parts)


LINK_COVERAGE_SQL = " UNION ALL ".join(
    _coverage_sql(t) for t in ("household_prty_rel", "prty_phone_contact", "prty_email",
                               "party_addr", "person"))

KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in cols)}) AS n_null, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)})) AS n_distinct, "
    f"count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in cols)}) = 0 AND "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)})) = count(*) AS is_key FROM {t}"
    for t, cols in DEFAULT_KEY_CANDIDATES)

LINK_KEY_LOOKUP_SQL = f"""
SELECT rowid_object, rowid_cdh_party, rowid_cdh_household, last_update_date
FROM household_prty_rel WHERE rtrim(rowid_cdh_party, ' ') = '{EXAMPLE_PARTY}'
"""

ZERO_AMOUNT_POLICY_ROWS_SQL = "SELECT policy_num, updated_on FROM auto_policy_hist WHERE amplan_acct_num = 0"

PARTY_MONTH_KEY_SQL = "SELECT rowid_object, create_date, substr(create_date, 1, 7) AS month_key FROM party"


def _column_profile_sql(table: str, sentinels: tuple[int, ...] = DEFAULT_SENTINELS) -> str:
    parts = []
    for field in declared_schema(table).fields:
        c = field.name
        is_string = isinstance(field.dataType, StringType)
        numeric = _is_numeric(field.dataType)
        sent = ", ".join(str(s) for s in sentinels)
        parts.append(
            f"SELECT '{c}' AS column_name, '{field.dataType.simpleString()}' AS data_type, "
            f"count(*) AS n_rows, count(*) - count({c}) AS n_null, "
            f"{f'count(*) FILTER (WHERE trim({c}) = {chr(39)}{chr(39)})' if is_string else '0'} AS n_blank, "
            f"{f'count(*) FILTER (WHERE {c} = 0)' if numeric else '0'} AS n_zero, "
            f"{f'count(*) FILTER (WHERE {c} IN ({sent}))' if numeric else '0'} AS n_sentinel, "
            f"count(DISTINCT {c}) <= 1 AS is_constant FROM {table}")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql("auto_policy_hist")


def _date_validity_sql() -> str:
    parts = []
    sent = ", ".join(str(s) for s in DATE_SENTINELS)
    sent_text = ", ".join(f"'{s}'" for s in DATE_SENTINELS)
    for c, kind in POLICY_DATE_COLUMNS:
        if kind == "int":
            missing = f"{c} IS NULL"
            sentinel = f"{c} IN ({sent})"
            valid = (f"regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{8}}') "
                     f"AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NOT NULL")
        else:
            missing = f"({c} IS NULL OR trim({c}) = '')"
            sentinel = f"trim({c}) IN ({sent_text})"
            valid = (f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                     f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL")
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE NOT {missing} AND NOT {sentinel} AND {valid}) AS n_valid, "
            f"count(*) FILTER (WHERE {missing}) AS n_missing, "
            f"count(*) FILTER (WHERE NOT {missing} AND {sentinel}) AS n_sentinel, "
            f"count(*) FILTER (WHERE NOT {missing} AND NOT {sentinel} AND NOT coalesce({valid}, false)) "
            f"AS n_invalid FROM auto_policy_hist")
    return " UNION ALL ".join(parts)


DATE_VALIDITY_SQL = _date_validity_sql()
