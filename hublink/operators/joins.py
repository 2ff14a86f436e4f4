"""Join helpers with explicit size checks.

Spark already broadcasts a join side when its estimated size is below
``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution,
re-plans shuffled joins from measured sizes.  These helpers cover the one case
the planner cannot see: a selective key set (for example one month's
parties) whose size is only known after running its filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set sent to every executor: one million 14-character keys is
# a few tens of megabytes.
DEFAULT_MAX_BROADCAST_KEYS = 1_000_000
KEY_COL = "_semi_key"


def key_set(keys: DataFrame, keys_col: str, max_keys: int = DEFAULT_MAX_BROADCAST_KEYS) -> DataFrame:
    """The distinct non-NULL keys, for ``semi_join_keys``; broadcast when there are at most ``max_keys``.

    Counting the keys is one small job; its result is the proven size bound
    that makes the broadcast safe.
    """
    distinct_keys = (keys.select(F.col(keys_col).alias(KEY_COL))
                     .where(F.col(KEY_COL).isNotNull()).distinct())
    return F.broadcast(distinct_keys) if distinct_keys.count() <= max_keys else distinct_keys


def semi_join_keys(df: DataFrame, key_col: str, key_set: DataFrame | None) -> DataFrame:
    """Keep ``df`` rows whose key is in a ``key_set``; unchanged when the set is None.

    With a broadcast key set the filter runs map-side, before any shuffle of
    ``df``.  A larger set joins by shuffle, so that the joins after it still
    see only the wanted rows; the key's hash as a second join key keeps a hot
    key's rows splittable (see ``skew.join_per_key``).
    """
    if key_set is None:
        return df
    same = (F.col(key_col) == F.col(KEY_COL)) & (F.xxhash64(key_col) == F.xxhash64(KEY_COL))
    return df.join(key_set, same, "left_semi")


def _tagged_key(df: DataFrame, key: str, side: int, prefix: str) -> DataFrame:
    """Join key columns for ``full_join``: (value, tag), with NULL keys made unmatchable.

    A non-NULL key is (key, 0) on both sides.  A NULL key becomes (hash of
    its row, side), so it matches nothing on the other side and NULL rows
    spread over tasks by their hash instead of meeting in one.
    """
    k = F.col(key)
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("string")
    return (df.withColumn(f"{prefix}_v", F.when(k.isNull(), row_hash).otherwise(k))
            .withColumn(f"{prefix}_n", F.when(k.isNull(), F.lit(side)).otherwise(F.lit(0))))


def full_join(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
              left_salt: str | None = None, right_salt: str | None = None) -> DataFrame:
    """Full outer equi-join where NULL keys match nothing.

    The result equals ``left.join(right, l == r, 'full')``.  NULL keys are
    given side-tagged hashed values (``_tagged_key``), so the join is a single
    exchange per side, each input is computed once, and NULL-keyed rows are
    not shuffled into the one task that owns the NULL hash.  With salt
    columns the join is on (key, salt) (see ``operators.skew``).
    """
    lt = _tagged_key(left, left_key, 1, "_lk")
    rt = _tagged_key(right, right_key, 2, "_rk")
    cond = (F.col("_lk_v") == F.col("_rk_v")) & (F.col("_lk_n") == F.col("_rk_n"))
    if left_salt is not None and right_salt is not None:
        cond = cond & (F.col(left_salt) == F.col(right_salt))
    return lt.join(rt, cond, "full").drop("_lk_v", "_lk_n", "_rk_v", "_rk_n")
