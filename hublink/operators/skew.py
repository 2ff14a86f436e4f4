"""Split hot keys across tasks by salting, for joins whose output multiplies.

A party's bridge is the product of its branches, so a party with many links
of any kind would put all of it into one task of the party-keyed joins.
Adaptive skew splitting cannot help there: it splits only joins that read
two shuffles directly, not a chain of joins, and never the preserved side of
an outer join.  So the output of each key is predicted first (grouped counts,
pre-aggregated on every mapper), and a hot key's joins are done per salt:

* each row of its largest side gets one salt, by a hash of the row;
* every row of its other sides is copied once per salt.

Each (key, salt) task then builds its share of that key's combinations, and
the union over salts is exactly the unsalted result.  Cold keys keep one
salt (0) and are not copied.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when its joined sides give more rows than this.
DEFAULT_HOT_ROWS = 1_000_000
# Hot-key tables up to this size are broadcast; their size is counted first.
MAX_BROADCAST_HOT_KEYS = 100_000
# More salts than a shuffle has partitions would spread a key no further.
MAX_SALTS = 10_000
SALT = "_salt"
# False in rows that are only copies; a joined row counts when one of its sides is no copy.
ORIGINAL = "_original"
# Optional column that tells exact repeats apart when a side is spread; dropped after salting.
ROW_ID = "_row_id"
_HOT_KEY, _SALTS, _SPREAD_SIDE = "_hot_key", "_salts", "_spread_side"


def hot_keys(sides: list[tuple[DataFrame, str]], hot_rows: int = DEFAULT_HOT_ROWS,
             anchored: bool = True) -> DataFrame | None:
    """Keys whose joined ``sides`` (``(rows, key column)`` each) give more than ``hot_rows`` rows, or None.

    A key's output is the product of its row counts, a side without rows
    counting as one.  Each hot key comes with the number of salts that keeps a
    salt near ``hot_rows`` rows, and its largest side, the one to spread.  With
    ``anchored`` only keys that the first side has are joined at all.  The
    result is broadcast when its counted size is within ``MAX_BROADCAST_HOT_KEYS``.
    """
    names = [f"_n{i}" for i in range(len(sides))]
    keys = reduce(DataFrame.unionAll, [
        rows.where(F.col(key).isNotNull()).select(
            F.col(key).alias(_HOT_KEY), *[F.lit(int(i == j)).alias(n) for j, n in enumerate(names)])
        for i, (rows, key) in enumerate(sides)])
    counts = keys.groupBy(_HOT_KEY).agg(*[F.sum(n).alias(n) for n in names])
    if anchored:
        counts = counts.where(F.col(names[0]) > 0)
    output = reduce(mul, [F.greatest(F.col(n), F.lit(1)).cast("double") for n in names])
    largest = F.greatest(*names)
    hot = counts.where(output > hot_rows).select(
        _HOT_KEY,
        F.least(F.ceil(output / hot_rows), largest, F.lit(MAX_SALTS)).cast("int").alias(_SALTS),
        (F.array_position(F.array(*names), largest) - 1).cast("int").alias(_SPREAD_SIDE))
    n_hot = hot.count()
    if n_hot == 0:
        return None
    return F.broadcast(hot) if n_hot <= MAX_BROADCAST_HOT_KEYS else hot


def join_per_key(rows: DataFrame, summary: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``summary`` (one row per ``key``), so that a hot key's rows can be split.

    A summary that was grouped by the key keeps that partitioning, and a join on the key alone would
    reuse it and hold each key in one task.  The key's hash as a second join key makes both sides
    shuffle for this join, which adaptive execution can split: a hot key's rows go to several tasks,
    each with its own copy of the one summary row.
    """
    tag = "_key_hash"
    return rows.withColumn(tag, F.xxhash64(key)).join(
        summary.withColumn(tag, F.xxhash64(key)), [key, tag], how).drop(tag)


def salt_rows(df: DataFrame, key: str, hot: DataFrame, side: int) -> DataFrame:
    """Rows of side number ``side`` with their ``SALT``; a hot key's rows are copied unless this side is spread."""
    salts = F.coalesce(F.col(_SALTS), F.lit(1))
    one_salt = F.array(F.pmod(F.xxhash64(*df.columns), salts).cast("int"))
    marked = df.join(hot, F.col(key) == F.col(_HOT_KEY), "left").withColumn(
        ORIGINAL, F.coalesce(F.col(_SPREAD_SIDE) == side, F.lit(True)))
    every_salt = F.sequence(F.lit(0), salts - 1)
    return (marked.withColumn(SALT, F.explode(F.when(F.col(ORIGINAL), one_salt).otherwise(every_salt)))
            .drop(_HOT_KEY, _SALTS, _SPREAD_SIDE, ROW_ID))


def either_original(other: str) -> Column:
    """Whether a joined row holds an original row of at least one side."""
    return F.coalesce(F.col(ORIGINAL), F.lit(False)) | F.coalesce(F.col(other), F.lit(False))


def join_branches(anchor: DataFrame, anchor_key: str, branches: list[tuple[DataFrame, str]],
                  how: str, hot: DataFrame | None = None) -> DataFrame:
    """Join each ``(branch, branch_key)`` to ``anchor`` on the key, in order, with ``how`` (inner or left).

    Without hot keys this is a plain chain of joins that all share the
    anchor key's partitioning.  With ``hot_keys`` of the anchor and the
    branches, in this order, every join is on (key, salt).  In an outer join a
    salt that got none of the spread side's rows holds copies alone; those are
    dropped.
    """
    if hot is None:
        for branch, key in branches:
            anchor = anchor.join(branch, F.col(anchor_key) == F.col(key), how).drop(key)
        return anchor
    anchor = salt_rows(anchor, anchor_key, hot, 0)
    for side, (branch, key) in enumerate(branches, 1):
        salted = salt_rows(branch, key, hot, side).withColumnsRenamed(
            {SALT: "_branch_salt", ORIGINAL: "_branch_original"})
        same = (F.col(anchor_key) == F.col(key)) & (F.col(SALT) == F.col("_branch_salt"))
        anchor = (anchor.join(salted, same, how).withColumn(ORIGINAL, either_original("_branch_original"))
                  .drop(key, "_branch_salt", "_branch_original"))
    return anchor.where(ORIGINAL).drop(SALT, ORIGINAL)
