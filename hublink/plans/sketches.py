"""Cheap estimates for sizing skew: distinct counts, quantiles, heavy hitters.

Sketch aggregates merge map-side, so each shuffle carries one small sketch
per group and partition instead of the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.sources.tables import Tables

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.  Small
# groups stay in the sketch's exact list mode, so they cost little.
HLL_LG_CONFIG_K = 14
# Rank accuracy of percentile_approx: error at most 1/accuracy of the population.
QUANTILE_ACCURACY = 10_000
LINK_COUNT_QUANTILES: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999, 1.0)
HEAVY_HITTER_SHARE = 0.01


def approx_household_member_counts(tables: Tables) -> DataFrame:
    """Estimated distinct parties ever linked to each household (an HLL sketch per household)."""
    links = tables.household_prty_rel.where(F.col("rowid_cdh_household").isNotNull())
    return links.groupBy("rowid_cdh_household").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("rowid_cdh_party", HLL_LG_CONFIG_K)),
                   F.lit(0)).cast("double").alias("approx_parties"))


def approx_link_count_quantiles(tables: Tables,
                                quantiles: tuple[float, ...] = LINK_COUNT_QUANTILES) -> DataFrame:
    """Quantiles of household links per party; the 1.0 quantile is the exact maximum."""
    per_party = (tables.household_prty_rel.where(F.col("rowid_cdh_party").isNotNull())
                 .groupBy("rowid_cdh_party").agg(F.count(F.lit(1)).alias("_links")))
    stats = per_party.agg(
        F.percentile_approx("_links", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
        F.max("_links").alias("_max"))
    rows = [F.struct(F.lit(float(q)).alias("q"),
                     (F.col("_max") if q >= 1.0 else F.col("_q")[i]).cast("double").alias("links"))
            for i, q in enumerate(quantiles)]
    return stats.select(F.inline(F.array(*rows)))


def _sketchable(df: DataFrame, name: str) -> F.Column:
    """The column as a type the HLL sketch hashes directly (int, bigint, string, binary)."""
    c = F.col(f"`{name}`")
    kind = df.schema[name].dataType.simpleString()
    return c if kind in ("int", "bigint", "string", "binary") else c.cast("string")


def approx_distinct_column_counts(df: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Exact row count and estimated distinct non-NULL values of every column, in one pass.

    One HLL sketch per column; text is hashed byte for byte, so case and
    padding count as differences.
    """
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_config_k)),
                               F.lit(0)).alias(f"d{i}")
                    for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"),
                     F.col(f"d{i}").cast("double").alias("approx_distinct"))
            for i, c in enumerate(df.columns)]
    return wide.select(F.inline(F.array(*rows)))


def heavy_hitter_households(tables: Tables, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Households holding at least ``share`` of the household links with a household.

    Link rows are counted per household with partial aggregation, so the
    hot household is pre-aggregated on every mapper.  The total is one
    number computed first (a one-column count).  The counts are exact, which
    is within any estimation tolerance.
    """
    links = tables.household_prty_rel.where(F.col("rowid_cdh_household").isNotNull())
    total = links.select("rowid_cdh_household").count()
    per_household = links.groupBy("rowid_cdh_household").agg(F.count(F.lit(1)).alias("_n"))
    return (per_household.where(F.col("_n") >= F.lit(share * total))
            .select("rowid_cdh_household", F.col("_n").cast("double").alias("est_links"),
                    (F.col("_n") / F.lit(float(total))).cast("double").alias("share")))


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------

def run_approx_household_member_counts(spark: SparkSession, path: str) -> DataFrame:
    return approx_household_member_counts(Tables(spark, path))


def run_approx_link_count_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx_link_count_quantiles(Tables(spark, path))


def run_approx_distinct_column_counts(spark: SparkSession, path: str) -> DataFrame:
    return approx_distinct_column_counts(Tables(spark, path).household_prty_rel)


def run_heavy_hitter_households(spark: SparkSession, path: str) -> DataFrame:
    return heavy_hitter_households(Tables(spark, path))


# -- exact reference SQL (DuckDB): the estimates are tested against these within tolerance --

EXACT_HOUSEHOLD_MEMBER_COUNTS_SQL = """
SELECT rowid_cdh_household, CAST(count(DISTINCT rowid_cdh_party) AS DOUBLE) AS approx_parties
FROM household_prty_rel WHERE rowid_cdh_household IS NOT NULL GROUP BY 1
"""

EXACT_LINKS_PER_PARTY_SQL = """
SELECT count(*) AS links FROM household_prty_rel WHERE rowid_cdh_party IS NOT NULL GROUP BY rowid_cdh_party
"""

HEAVY_HITTER_HOUSEHOLDS_SQL = """
WITH c AS (SELECT rowid_cdh_household, count(*) AS n FROM household_prty_rel
           WHERE rowid_cdh_household IS NOT NULL GROUP BY 1)
SELECT rowid_cdh_household, CAST(n AS DOUBLE) AS est_links, n / (SELECT sum(n) FROM c) AS share
FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""
