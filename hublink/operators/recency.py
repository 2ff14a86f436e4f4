"""Recency operators: rank links by update time, keep the latest as of a cutoff.

None of them sorts a key's rows in one task.  Each first aggregates per key
(the newest time, or the row count per (key, time)), with partial
aggregation on every mapper, and then joins the rows back on (key, time).
A key holding a large share of the rows is therefore pre-aggregated before
any shuffle, and its rows meet the small per-key table in a plain equi-join
that adaptive execution can split.  The NULL key forms one group; it joins
on (value, is NULL, time) like any other key, so its rows are spread by time
instead of landing in the single task that owns the NULL hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hublink.functions.values import before, validate_cutoff


def _qualifying(df: DataFrame, ts: str, cutoff: str | None) -> DataFrame:
    if cutoff is None:
        return df.where(F.col(ts).isNotNull())
    return df.where(before(ts, validate_cutoff(cutoff)))


def _key_parts(col: str) -> tuple[F.Column, F.Column]:
    """A string key as (value or '', is NULL): equal pairs exactly when keys are equal or both NULL."""
    return F.coalesce(F.col(col), F.lit("")), F.col(col).isNull()


def _join_on_key_and_time(rows: DataFrame, key: str, ts: str, per_time: DataFrame) -> DataFrame:
    """Join ``rows`` to ``per_time`` (``_k``, ``_t``, payload) on key and time; NULL keys match NULL.

    The join keys are (value, is NULL, time), so the NULL group is spread by
    time like any other key.  The output carries ``_kv`` and ``_kn``, the key
    parts it is partitioned by, for a later dedup that needs no shuffle.
    """
    row_value, row_null = _key_parts(key)
    agg_value, agg_null = _key_parts("_k")
    joined = rows.join(per_time, (row_value == agg_value) & (row_null == agg_null)
                       & (F.col(ts) == F.col("_t")), "inner")
    return joined.withColumn("_kv", row_value).withColumn("_kn", row_null).drop("_k", "_t")


def recency_rank(df: DataFrame, key: str, ts: str, cutoff: str | None = None,
                 rank_col: str = "rank") -> DataFrame:
    """Rank each key's rows by ``ts``, newest first; ties share a rank and leave gaps.

    Rows with a NULL time, or (with a cutoff) a time at or after it, are
    dropped first: the cutoff applies before ranking.  The rank of a row is
    1 + the number of the key's rows with a later time, computed on the
    per-(key, time) counts, which hold one row per distinct time.  Times are
    texts that begin with year and month.
    """
    rows = _qualifying(df, ts, cutoff)
    per_time = rows.groupBy(F.col(key).alias("_k"), F.col(ts).alias("_t")).agg(
        F.count(F.lit(1)).alias("_n"))
    # First the rows of later months, then those later within the month: a key with very many times is
    # spread by month, and what is left of it in one window is a row per month.
    month = F.substring("_t", 1, 7)
    later = Window.orderBy(F.desc("_m")).rowsBetween(Window.unboundedPreceding, -1)
    months = per_time.groupBy("_k", month.alias("_m")).agg(F.sum("_n").alias("_in_month"))
    months = months.select(F.col("_k").alias("_mk"), F.col("_m").alias("_mm"), F.sum("_in_month").over(later.partitionBy("_k")).alias("_before"))
    newer = Window.partitionBy("_k", "_m").orderBy(F.desc("_t")).rowsBetween(Window.unboundedPreceding, -1)
    inside = per_time.withColumn("_m", month).withColumn("_inside", F.sum("_n").over(newer))
    same_month = F.col("_k").eqNullSafe(F.col("_mk")) & (F.col("_m") == F.col("_mm"))
    rank = F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0)) + 1
    ranks = inside.join(months, same_month).select("_k", "_t", rank.cast("int").alias(rank_col))
    return _join_on_key_and_time(rows, key, ts, ranks).select(*rows.columns, rank_col)


def latest_rows(df: DataFrame, key: str, ts: str, cutoff: str | None = None,
                rank_col: str = "rank") -> DataFrame:
    """Each key's rows at its newest time before the cutoff, ties and exact repeats kept, rank 1."""
    rows = _qualifying(df, ts, cutoff)
    return (_join_on_key_and_time(rows, key, ts, _newest(rows, key, ts))
            .withColumn(rank_col, F.lit(1)).select(*rows.columns, rank_col))


def _newest(rows: DataFrame, key: str, ts: str) -> DataFrame:
    """The newest time per key (NULL key one group), aggregated map-side first."""
    return rows.groupBy(F.col(key).alias("_k")).agg(F.max(ts).alias("_t"))


def latest_distinct(df: DataFrame, key: str, target: str, ts: str, cutoff: str | None = None,
                    keep_rank: bool = False) -> DataFrame:
    """Distinct ``(key, target, ts)`` among each key's newest rows before the cutoff.

    The ``distinct`` has a shuffle of its own: if it relied on the join's
    partitioning by (key, time), a party with very many links loaded at one
    time could not be split.
    """
    cols = [key, target, ts] + (["rank"] if keep_rank else [])
    rows = _qualifying(df.select(key, target, ts), ts, cutoff)
    joined = _join_on_key_and_time(rows, key, ts, _newest(rows, key, ts))
    return (joined.dropDuplicates([ts, key, target])
            .withColumn("rank", F.lit(1)).select(*cols))


def validity_periods(df: DataFrame, key: str, target: str, ts: str) -> DataFrame:
    """Distinct ``(key, target, ts)`` with ``valid_to``, the key's next later time of any target (or NULL).

    The next time is found among a key's distinct times, not its rows.  Rows without a time are left out.
    """
    rows = _qualifying(df.select(key, target, ts), ts, None)
    times = rows.select(F.col(key).alias("_k"), F.col(ts).alias("_t")).distinct()
    following = F.lead("_t").over(Window.partitionBy("_k").orderBy("_t"))
    joined = _join_on_key_and_time(rows, key, ts, times.withColumn("valid_to", following))
    return joined.select(key, target, ts, "valid_to").distinct()


def latest_before(moments: DataFrame, events: DataFrame, keys: list[str], time: str, found: str) -> DataFrame:
    """Each distinct ``(keys, time)`` of ``moments`` with ``found``, the newest time of ``events`` before it, or NULL.

    Both sides have the columns ``keys`` and ``time``, a text that begins with year and month.  Earlier months
    are searched by a row per month, so that a key with very many times is spread by month.
    """
    stacked = (moments.select(*keys, time, F.lit(False).alias("_event"))
               .unionByName(events.select(*keys, time, F.lit(True).alias("_event")))
               .where(F.col(time).isNotNull()).distinct().withColumn("_month", F.substring(time, 1, 7)))
    # An event at the moment itself sorts after it, so the rows above a moment are those before it.
    above = (Window.unboundedPreceding, -1)
    event_time = F.when(F.col("_event"), F.col(time))
    inside = stacked.withColumn("_inside", F.max(event_time).over(
        Window.partitionBy(*keys, "_month").orderBy(time, "_event").rowsBetween(*above)))
    months = stacked.groupBy(*[F.col(k).alias(f"_m_{k}") for k in keys], F.col("_month").alias("_m")).agg(
        F.max(event_time).alias("_newest"))
    earlier = Window.partitionBy(*[f"_m_{k}" for k in keys]).orderBy("_m").rowsBetween(*above)
    months = months.withColumn("_earlier", F.max("_newest").over(earlier))
    same = F.col("_month") == F.col("_m")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_m_{k}"))
    return (inside.where(~F.col("_event")).join(months, same)
            .select(*keys, time, F.coalesce("_inside", "_earlier").alias(found)))


def current_version(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Each non-NULL key's rows at its latest non-NULL time, deduplicated on all columns.

    A key whose times are all NULL keeps all its (distinct) rows.
    """
    cols = df.columns
    rows = df.where(F.col(key).isNotNull())
    newest = rows.groupBy(F.col(key).alias("_k")).agg(F.max(ts).alias("_t"))
    joined = rows.join(newest, (F.col(key) == F.col("_k"))
                       & ((F.col(ts) == F.col("_t")) | F.col("_t").isNull()), "inner")
    return joined.select(*cols).distinct()
