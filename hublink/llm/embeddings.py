"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of length one with cosine ``c`` lie ``sqrt(2 - 2 c)`` apart, and no farther along any direction.
So they are projected on the leading principal directions, cut into grid cells of that width, and
sorted by cell (Boehm et al., "Epsilon Grid Order", SIGMOD 2001).  The sequence is cut into blocks;
two blocks meet only if their extents come within reach, and then split again and again, dropping
halves that are provably too far apart, before vectors are compared.

Equal vectors are one node with a count, so copies never meet one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.llm.common import materialize, read_table
from hublink.operators.components import connected_components
from hublink.operators.skew import join_per_key

MIN_COSINE = 0.95
DIRECTIONS = 6
# Vectors of a block, and of the intervals at which splitting ends.
BLOCK_ROWS = 8192
LEAF_ROWS = 256
# Far above the rounding error of a projection, far below any distance that matters.
SLACK = 1e-6


def unit_vector(vector: pa.ListScalar) -> np.ndarray | None:
    """``vector`` scaled to length one in double precision; None if it is null or zero, or holds null or non-finite values."""
    values = vector.values.to_numpy(zero_copy_only=False).astype(float) if vector.is_valid else np.empty(0)
    if not (np.isfinite(values).all() and values.any()):
        return None
    values = values / np.abs(values).max()
    return values / math.sqrt(values @ values)


def of_common_length(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` has the most frequent length, the longest of equally frequent ones."""
    size = F.size("embedding")
    lengths = vectors.where(size > 0).groupBy(size.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    return vectors.where(size == (lengths.length if lengths else 0))


def principal_directions(vectors: DataFrame, count: int = DIRECTIONS) -> np.ndarray:
    """The ``count`` leading principal directions (rows) of ``unit``; tasks send sums, not vectors."""
    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack(batch["unit"].to_numpy(zero_copy_only=False))
                total = np.vstack([x.T @ x, x.sum(axis=0)]).ravel()
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total, "rows": np.full(len(total), batch.num_rows)})

    sums = (vectors.select("unit").mapInArrow(moments, "place long, value double, rows long")
            .groupBy("place").agg(F.sum("value"), F.sum("rows")).orderBy("place").collect())
    if not sums:
        return np.zeros((count, 0))
    width = int(math.isqrt(len(sums)))
    total = np.array([r[1] for r in sums]).reshape(width + 1, width) / sums[0][2]
    _, directions = np.linalg.eigh(total[:-1] - np.outer(total[-1], total[-1]))
    return directions.T[::-1][:count]


def join_intervals(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, min_cosine: float,
                   same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``a`` and ``b`` whose cosine is at least ``min_cosine``; once each if they are the ``same`` rows.

    ``pa_`` and ``pb`` are projections of the rows, which are in grid order.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if i == j or k == m or same and m <= i:
            continue
        gap = np.maximum(pb[k:m].min(axis=0) - pa_[i:j].max(axis=0), pa_[i:j].min(axis=0) - pb[k:m].max(axis=0))
        if (gap > reach).any():
            continue
        if j - i <= LEAF_ROWS and m - k <= LEAF_ROWS:
            left, right = np.nonzero(a[i:j] @ b[k:m].T >= min_cosine)
            keep = left + i < right + k if same else slice(None)
            yield left[keep] + i, right[keep] + k
        else:
            middle = [(i, j)] if j - i <= LEAF_ROWS else [(i, (i + j) // 2), ((i + j) // 2, j)]
            todo += [(*x, *y) for x in middle
                     for y in ([(k, m)] if m - k <= LEAF_ROWS else [(k, (k + m) // 2), ((k + m) // 2, m)])]


def spanning_links(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Those links ``i`` to ``j`` that join parts not joined yet; ``labels`` names each node's part and is updated."""
    while True:
        apart = labels[i] != labels[j]
        i, j = i[apart], j[apart]
        if not len(i):
            return
        high, low = np.maximum(labels[i], labels[j]), np.minimum(labels[i], labels[j])
        # Each part is hooked to one with a smaller label, so no circle can form.
        part, link = np.unique(high, return_index=True)
        yield i[link], j[link]
        hooked = np.arange(len(labels))
        hooked[part] = low[link]
        while (hooked[hooked] != hooked).any():
            hooked = hooked[hooked]
        labels[:] = hooked[labels]


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """How many vectors are similar to each, and links that join all similar ones.

    ``vectors`` (``node``, ``unit``, ``copies``) has one row per distinct vector, all of one length.  Returns rows
    of ``node`` with ``others``, to be summed, and rows of ``node`` with a ``linked`` node.  Each pair of blocks
    gives no more rows than it has vectors, however many of them are similar.
    """
    directions = principal_directions(vectors)
    width = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = np.stack(batch["unit"].to_numpy(zero_copy_only=False)) @ directions.T
                yield pa.RecordBatch.from_arrays(
                    [batch["node"], batch["copies"], batch["unit"], pa.array(list(at)), pa.array(list(np.floor(at / width).astype(np.int64)))],
                    ["node", "copies", "unit", "at", "cell"])

    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    placed = vectors.select("node", "copies", "unit").mapInArrow(project, "node long, copies long, unit array<double>, at array<double>, cell array<long>")
    ordered = materialize(placed.repartitionByRange(blocks, "cell", "node").withColumn("block", F.spark_partition_id()), "grid-order")
    sides = range(len(directions))
    extent = ordered.groupBy("block").agg(F.array(*[F.min(F.col("at")[i]) for i in sides]).alias("low"),
                                          F.array(*[F.max(F.col("at")[i]) for i in sides]).alias("high"))
    # Blocks meet on the leading direction's cells, and must then be within reach in every direction.
    first, last = (F.floor(F.col(c)[0] / width) for c in ("low", "high"))
    reached = extent.withColumn("cell", F.explode(F.sequence(first - 1, last + 1)))
    other = extent.select(F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"),
                          F.explode(F.sequence(first, last)).alias("cell"))
    near = F.col("block") <= F.col("other")
    for i in sides:
        near &= (F.col("other_low")[i] - F.col("high")[i] <= width) & (F.col("low")[i] - F.col("other_high")[i] <= width)
    meetings = (reached.join(other, "cell").where(near).select("block", "other").distinct()
                .withColumn("meeting", F.struct("block", "other")))
    rows = [ordered.join(meetings.select(F.col(side).alias("block"), "meeting"), "block")
            .select("meeting", F.lit(side == "other").alias("second"), "node", "copies", "unit", "at", "cell") for side in ("block", "other")]

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: tuple[list, list] = ([], [])
        for batch in batches:
            second = batch["second"].to_numpy(zero_copy_only=False)
            data = [batch["node"].to_numpy(), batch["copies"].to_numpy(), *(np.stack(batch[c].to_numpy(zero_copy_only=False)) for c in ("unit", "at", "cell"))]
            for side in (0, 1):
                parts[side].append([d[second == bool(side)] for d in data])
        sides = [[np.concatenate(column) for column in zip(*part, strict=True)] for part in parts]
        for side in sides:
            order = np.lexsort(side[4].T[::-1])
            side[:] = [column[order] for column in side]
        same = key[0].as_py()["block"] == key[0].as_py()["other"]
        (first, copies_a, a, at_a, _), (second, copies_b, b, at_b, _) = sides[0], sides[0 if same else 1]
        # Rows of the second block follow those of the first one, unless they are the same.
        nodes, shift = (first, 0) if same else (np.concatenate([first, second]), len(first))
        others, labels = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
        for i, j in join_intervals(a, b, at_a, at_b, min_cosine, same):
            np.add.at(others, i, copies_b[j])
            np.add.at(others, j + shift, copies_a[i])
            for x, y in spanning_links(labels, i, j + shift):
                yield pa.RecordBatch.from_pydict({"node": nodes[x], "linked": nodes[y], "others": np.zeros(len(x), np.int64)})
        found = np.flatnonzero(others)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.nulls(len(found), pa.int64()), pa.array(others[found])], ["node", "linked", "others"])

    return rows[0].unionByName(rows[1]).groupBy("meeting").applyInArrow(compare, "node long, linked long, others long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors with cosine ``min_cosine`` or more, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks it.  Vectors that are null or zero, or hold null or
    non-finite values, link with nothing, and others only with vectors of their own length.  Repeated rows
    are rows of their own and link with each other, and different vectors that share an id are apart.
    """
    def scale(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = pa.array([unit_vector(v) for v in batch["embedding"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], units], ["vec_id", "unit"])

    scaled = materialize(vectors.select("vec_id", "embedding").mapInArrow(scale, "vec_id long, unit array<double>"), "unit-vectors")
    # Ids may repeat, so each distinct vector gets a number of its own, fixed by writing it.
    copies = scaled.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    copies = materialize(copies.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    lengths = copies.groupBy(F.size("unit").alias("length")).count().where("count > 1").collect()
    found = [similar_vectors(copies.where(F.size("unit") == r.length), min_cosine) for r in lengths]
    nothing = copies.select("node", F.lit(None).cast("long").alias("linked"), F.lit(0).cast("long").alias("others")).where("false")
    found = materialize(reduce(DataFrame.unionByName, found, nothing), "vector-links")
    links = found.groupBy("node").agg(F.sum("others").alias("others"))
    groups = connected_components(found.where("linked is not null").select(F.col("node").alias("src"), F.col("linked").alias("dst")))
    nodes = (copies.join(links, "node", "left").join(groups, "node", "left")
             .select("unit", "first_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_per_key(nodes.drop("first_id"), smallest, "component").drop("component")
    result = join_per_key(scaled, named, "unit", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         (F.col("vec_id") == component).alias("kept"))


def run_embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
