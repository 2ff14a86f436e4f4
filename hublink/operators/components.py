"""Connected components of a large undirected graph, as DataFrame iterations.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in a logarithmic
number of rounds.  Each step is a grouped minimum plus a join on the node
key; no step collects a node's neighbourhood.  A hub node (a household
linking a tenth of all parties) is aggregated map-side, and the join gives
its edges a shuffle of their own, which adaptive execution can split.  Each
round's edge set is written as a table under the session's
``spark.checkpoint.dir`` (a shared folder) and read back, which cuts the
lineage; the round before it is then removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublink.operators.skew import join_per_key

DEFAULT_MAX_ROUNDS = 64


class CheckpointDirMissing(RuntimeError):
    """Raised when iterative jobs run without a reliable checkpoint folder."""


def require_checkpoint_dir(df: DataFrame) -> str:
    """The session's checkpoint folder; iterative jobs refuse to run without one."""
    sc = df.sparkSession.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir (a shared folder) before running iterative jobs")
    return folder


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write one round's edges to ``folder`` and read them back, cutting the lineage.

    A written table is computed once, and reading it back sizes partitions
    by bytes, so later rounds do not inherit the shuffle's partition count.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def remove_folder(df: DataFrame, folder: str) -> None:
    """Delete a folder that this run wrote."""
    sc = df.sparkSession.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges as ``(hi, lo)`` with hi > lo; self-loops dropped."""
    return (edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Connect each larger neighbour v of u to the smallest node of u's neighbourhood.
    moved = join_per_key(both.where(F.col("v") > F.col("u")), mins, "u").select(
        F.col("v").alias("src"), F.col("m").alias("dst"))
    return _oriented(moved)


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("hi").agg(F.min("lo").alias("m"))
    # Connect u and each smaller neighbour of u to the smallest of them.
    moved = join_per_key(e, mins, "hi").select(F.col("lo").alias("src"), F.col("m").alias("dst"))
    centre = mins.select(F.col("hi").alias("src"), F.col("m").alias("dst"))
    return _oriented(moved.unionByName(centre))


def _is_star_forest(e: DataFrame) -> bool:
    """True when each ``hi`` has one ``lo`` and no ``lo`` is also a ``hi``: each component is a star.

    One grouped pass over the edge ends answers both conditions.
    """
    ends = e.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        e.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo")))
    per_node = ends.groupBy("node").agg(F.sum("as_hi").alias("h"), F.max("as_lo").alias("l"))
    broken = per_node.where((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") == 1)))
    return broken.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the smallest node.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type (no NULLs).  Nodes on
    no edge are not returned; callers add them as their own components.
    Each round's edge set is written under a fresh folder of the session's
    checkpoint directory.
    """
    work = f"{require_checkpoint_dir(edges).rstrip('/')}/components-{uuid.uuid4().hex}"
    e = _materialize(_oriented(edges), f"{work}/round-0")
    for round_no in range(1, max_rounds + 1):
        e = _materialize(_small_star(_large_star(e)), f"{work}/round-{round_no}")
        remove_folder(e, f"{work}/round-{round_no - 1}")
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    leaves = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return leaves.unionByName(centres)
