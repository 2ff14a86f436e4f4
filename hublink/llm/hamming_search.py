"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

Codes are cut into segments, and each segment is an index (Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing", CVPR 2012).  A query looks up its own segments, then those one
bit away, then two, and so on.  After radius ``r`` every code within ``segments * (r + 1) - 1`` bits
has been seen, so a query is finished once its k-th best distance lies within that.

Equal codes are one index entry that keeps the smallest ids only, which is all that a top-k needs.

Neighbours are exact for the codes, not for the embeddings: 64 random planes keep little of the order by
cosine, and most of an embedding's ten nearest by cosine can be missing from its ten nearest by code.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hublink.llm.common import materialize, read_table
from hublink.llm.embeddings import of_common_length, unit_vector

BITS = 64
NEIGHBOURS = 10
SEED = 42


def binary_codes(vectors: DataFrame, seed: int = SEED) -> DataFrame:
    """``(vec_id, code)``: the sides of 64 seeded random planes on which each ``embedding`` lies.

    Vectors that are null or zero, or hold null or non-finite values, have no direction and are left out, as are
    those of another length than most have.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = {i: unit for i, unit in enumerate(map(unit_vector, batch["embedding"])) if unit is not None}
            if units:
                x = np.stack(list(units.values()))
                planes = np.random.default_rng(seed).standard_normal((x.shape[1], BITS))
                codes = np.packbits(x @ planes > 0, axis=1, bitorder="little").view("<i8").ravel()
                yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(list(units))), pa.array(codes)], ["vec_id", "code"])

    return of_common_length(vectors.select("vec_id", "embedding")).mapInArrow(encode, "vec_id long, code long")


@functools.cache
def _flips(bits: int, radius: int) -> np.ndarray:
    """Every way to flip ``radius`` of ``bits`` bits."""
    return np.array([sum(1 << b for b in chosen) for chosen in itertools.combinations(range(bits), radius)], dtype=np.uint64)


def _segment_bits(codes: int) -> int:
    """Width at which an index of ``codes`` entries has about one per value, as a divisor of 64."""
    return 8 if codes < 1 << 12 else 16 if codes < 1 << 24 else 32


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("vec_id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_codes(codes: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other rows of ``codes`` (``vec_id``, ``code``) to each row that ``queries`` selects.

    Returns ``vec_id``, ``rank`` from 1, ``neighbour_id`` and ``distance`` in bits; equal distances go by
    id.  All rows are searched.  A row is no neighbour of its own id, and fewer than ``k`` other rows
    give fewer ranks.  Repeated rows count once.
    """
    rows = materialize(codes.select("vec_id", "code").distinct(), "binary-codes")
    smallest = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    # A query may meet its own id, so one more than k.
    entries = materialize(rows.withColumn("place", smallest).where(F.col("place") <= k + 1)
                          .groupBy("code").agg(F.collect_list("vec_id").alias("ids")), "code-index")
    total = entries.count()
    width = _segment_bits(total)
    segments = BITS // width
    part = F.expr(f"shiftrightunsigned(code, segment * {width}) & {(1 << width) - 1}L")
    index = (entries.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))
             .withColumn("value", part))
    # ``bound`` is a query's k-th best distance so far; farther codes can't enter its result.
    waiting = rows.where(queries).select("vec_id", F.col("code").alias("asked"), F.lit(BITS).alias("bound"))
    best = None
    for radius in range(width + 1):
        def probe(batches: Iterable[pa.RecordBatch], radius: int = radius) -> Iterator[pa.RecordBatch]:
            flips = _flips(width, radius)
            for batch in batches:
                for vec_id, asked, bound in zip(*(batch[c].to_pylist() for c in ("vec_id", "asked", "bound")), strict=True):
                    for segment in range(segments):
                        value = np.uint64((asked >> (segment * width)) & ((1 << width) - 1))
                        size = len(flips)
                        yield pa.RecordBatch.from_pydict({
                            "vec_id": np.full(size, vec_id), "asked": np.full(size, asked), "bound": np.full(size, bound, dtype=np.int32),
                            "segment": np.full(size, segment, dtype=np.int32), "value": (flips ^ value).view(np.int64)})

        distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("code")))
        seen = (waiting.mapInArrow(probe, "vec_id long, asked long, bound int, segment int, value long")
                # Spark sizes the look-ups by the few queries they come from, and would broadcast them.
                .join(index.hint("merge"), ["segment", "value"]).where(distance <= F.col("bound"))
                .select("vec_id", F.explode("ids").alias("neighbour_id"), distance.alias("distance"))
                .where("vec_id <> neighbour_id").distinct())
        if best is not None:
            seen = seen.unionByName(best.join(waiting, "vec_id", "left_semi").select("vec_id", "neighbour_id", "distance")).distinct()
        ranked = materialize(_best(seen, k), f"nearest-{radius}")
        done = ranked.where((F.col("rank") == k) & (F.col("distance") < segments * (radius + 1))).select("vec_id")
        finished = ranked.join(done, "vec_id", "left_semi") if radius < width else ranked
        results = finished if radius == 0 else results.unionByName(finished)
        bounds = ranked.where(F.col("rank") == k).select("vec_id", F.col("distance").alias("bound"))
        left = waiting.drop("bound").join(done, "vec_id", "left_anti").join(bounds, "vec_id", "left")
        waiting, best = materialize(left.withColumn("bound", F.coalesce("bound", F.lit(BITS))), f"waiting-{radius}"), ranked
        if waiting.isEmpty():
            break
    return results.select("vec_id", "rank", "neighbour_id", "distance")


def run_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows whose 64-bit codes are nearest to that of every embedding with an id divisible by 100."""
    return nearest_codes(binary_codes(read_table(spark, folder, "embeddings")), F.col("vec_id") % 100 == 0)
