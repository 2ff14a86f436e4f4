"""Compress vectors to short codes with codebooks trained over all of them.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry of its codebook.
Training alternates between assigning every part and moving every entry to the mean of its parts.

Most parts keep their entry from round to round, and bounds prove it without comparing them again (Newling
and Fleuret, "Fast k-means with accurate bounds", ICML 2016).  A part remembers its distance to its own
entry and to the nearest other one, each with the round it was measured in.  All codebooks so far are kept,
so a bound is widened by how far entries lie from where they were in that round (the norm of the sum
of their moves), which is less than the lengths of all moves added up.  Only where both bounds together
decide nothing are all entries compared.

Components are whole numbers, so sums and distances are exact and don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from hublink.llm.common import materialize, read_table, scratch_folder
from hublink.operators.components import remove_folder

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Larger components count as this, so that squared distances fit 64 bits.
MAX_COMPONENT = 1 << 27
# Components handled at once inside a task.
SLICE_VALUES = 1 << 20
# Far above the rounding error of a distance, far below any difference between two.
SLACK = 1 + 1e-9

BOUNDS = np.dtype([("entry", "u1"), ("near_round", "u1"), ("far_round", "u1"), ("near", "f8"), ("far", "f8")])
STATE_COLUMNS = ("units", "bounds", "sums")


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``units``, the components of ``embedding`` times ``scale``, rounded down, in its place.

    Rows whose vector is null or holds null or non-finite values are left out, as are those of another
    length than most vectors have (of two equally frequent lengths the longer one counts).
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.drop(*STATE_COLUMNS).where(value.isNotNull() & finite)
    lengths = usable.groupBy(F.size(value).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    limit = F.lit(float(MAX_COMPONENT))
    whole = F.transform(value, lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale))).cast("int"))
    return usable.where(F.size(value) == (lengths.length if lengths else 0)).withColumn("units", whole).drop("embedding")


def first_codebooks(units: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest ``vec_id``, as an array by part, entry and position."""
    first = units.orderBy(F.asc_nulls_last("vec_id"), "units").select("units").limit(entries).collect()
    rows = np.array([r.units for r in first], dtype=np.int64) if first else np.empty((0, 0), np.int64)
    return _cut(rows, parts).swapaxes(0, 1)


def _cut(units: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into equal consecutive parts; zeros fill the last one if need be."""
    width = -(-units.shape[1] // parts)
    return np.pad(units, ((0, 0), (0, parts * width - units.shape[1]))).reshape(len(units), parts, width)


def displacements(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How far entries now lie from where each earlier round had them: each entry, and the farthest of all others."""
    moved = np.sqrt(((history[-1] - np.stack(history)) ** 2).sum(axis=-1).astype(float))
    others = np.repeat(moved[..., None, :], moved.shape[-1], axis=-2)
    others[..., np.arange(moved.shape[-1]), np.arange(moved.shape[-1])] = 0
    return moved, others.max(axis=-1, initial=0)


def assign(units: np.ndarray, bounds: np.ndarray | None, history: list[np.ndarray]) -> tuple[np.ndarray, int]:
    """New ``bounds`` of each row's parts under the last codebooks, and how many parts were compared with all entries."""
    books, now, (moved, others) = history[-1], len(history) - 1, displacements(history)
    scanned = 0
    bounds = np.zeros(units.shape[:2], BOUNDS) if bounds is None else bounds.copy()
    for part, book in enumerate(books):
        x, b = units[:, part], bounds[:, part]
        if now:
            far = b["far"] - others[b["far_round"], part, b["entry"]]
            open_ = np.flatnonzero((b["near"] + moved[b["near_round"], part, b["entry"]]) * SLACK >= far)
            b["near"][open_] = np.sqrt(((x[open_] - book[b["entry"][open_]]) ** 2).sum(axis=-1))
            b["near_round"][open_] = now
            open_ = open_[b["near"][open_] * SLACK >= far[open_]]
        else:
            open_ = np.arange(len(x))
        squares = np.stack([((x[open_] - entry) ** 2).sum(axis=-1) for entry in book], axis=1)
        entry = squares.argmin(axis=1)
        rows = np.arange(len(open_))
        b["entry"][open_], b["near"][open_] = entry, np.sqrt(squares[rows, entry])
        distances = np.sqrt(squares.astype(float))
        distances[rows, entry] = np.inf
        b["far"][open_] = distances.min(axis=1)
        b["near_round"][open_] = b["far_round"][open_] = now
        scanned += len(open_)
    return bounds, scanned


def part_sums(units: np.ndarray, entries: np.ndarray, count: int) -> np.ndarray:
    """For each part and entry, the sum of the parts assigned to it and, last, their number."""
    sums = np.zeros((units.shape[1], count, units.shape[2] + 1), dtype=np.int64)
    for part in range(units.shape[1]):
        np.add.at(sums[part, :, :-1], entries[:, part], units[:, part])
        sums[part, :, -1] = np.bincount(entries[:, part], minlength=count)
    return sums


def _assign_all(table: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``table`` with new ``bounds``; one row of each slice carries the slice's ``sums``."""
    parts, entries = history[0].shape[:2]
    carried = [f for f in table.schema.fields if f.name not in ("bounds", "sums")]
    known = "bounds" in table.columns

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, SLICE_VALUES // history[0][:, 0].size)
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                units = _cut(part["units"].flatten().to_numpy().reshape(part.num_rows, -1).astype(np.int64), parts)
                old = np.frombuffer(b"".join(part["bounds"].to_pylist()), BOUNDS).reshape(-1, parts) if known else None
                bounds, _ = assign(units, old, history)
                sums = part_sums(units, bounds["entry"], entries).ravel()
                yield pa.RecordBatch.from_arrays(
                    [*(part[f.name] for f in carried), pa.array([row.tobytes() for row in bounds], pa.binary()),
                     pa.array([sums, *[None] * (part.num_rows - 1)], pa.list_(pa.int64()))],
                    [*(f.name for f in carried), "bounds", "sums"])

    return table.mapInArrow(work, StructType([*carried, StructField("bounds", BinaryType()), StructField("sums", ArrayType(LongType()))]))


def _moved_entries(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay.  Tasks send sums, not vectors."""
    sums = (table.where("sums is not null").select(F.posexplode("sums").alias("place", "value"))
            .groupBy("place").agg(F.sum("value")).orderBy("place").collect())
    total = np.array([value for _, value in sums], dtype=np.int64).reshape(*books.shape[:2], -1)
    return np.where(total[..., -1:] > 0, total[..., :-1] // np.maximum(total[..., -1:], 1), books)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (a byte per part) and ``error`` (squared distance to the entries), and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and any other columns; those named like the new ones are
    replaced.  See ``whole_numbers`` for rows that are left out.  Codebooks start as the parts of the smallest
    ids; with fewer vectors they have fewer entries, and an empty table gives an empty result.  Repeated rows
    count as often as they occur.  At most 256 ``entries`` and 255 ``rounds``.
    """
    folder = scratch_folder(vectors, "vector-codes")
    spark = vectors.sparkSession

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    table = save(whole_numbers(vectors.drop("code", "error")), "units")
    history = [first_codebooks(table, parts, entries)]
    found = StructType([*(f for f in table.schema.fields if f.name != "units"), StructField("code", BinaryType()), StructField("error", LongType())])
    if not history[0].size:
        return spark.createDataFrame([], found), history[0]
    for round_no in range(rounds):
        table = save(_assign_all(table, history), f"round-{round_no}")
        remove_folder(table, f"{folder}/{f'round-{round_no - 1}' if round_no else 'units'}")
        history.append(_moved_entries(table, history[-1]))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = found.names[:-2]
        for part in (b for b in batches if b.num_rows):
            units = _cut(part["units"].flatten().to_numpy().reshape(part.num_rows, -1).astype(np.int64), parts)
            entry = np.frombuffer(b"".join(part["bounds"].to_pylist()), BOUNDS).reshape(-1, parts)["entry"]
            error = ((units - history[-1][np.arange(parts), entry]) ** 2).sum(axis=(1, 2))
            yield pa.RecordBatch.from_arrays([*(part[n] for n in names), pa.array([row.tobytes() for row in entry], pa.binary()), pa.array(error)], found.names)

    return _assign_all(table, history).mapInArrow(encode, found), history[-1]


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = materialize(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    # The hash as a second key lets a frequent label's rows be split.
    same = F.col("label").eqNullSafe(F.col("_label")) & (F.xxhash64("label") == F.xxhash64("_label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, same).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                                             F.lit(digest).alias("codebooks_sha256"))
