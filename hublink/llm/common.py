"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.operators.components import require_checkpoint_dir

# Text handled at once inside a task; keeps a worker's memory flat however large the Arrow batches are.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def id_bucket(column: str, buckets: int) -> Column:
    """``crc32`` of an id printed as text, modulo ``buckets``: a split that every run repeats."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(buckets)


def spread_sample(rows: int, available: int, *columns: str) -> Column:
    """A filter that keeps about ``rows`` of ``available`` rows, the same ones in every run."""
    share = min(1.0, rows / max(available, 1))
    return F.pmod(F.xxhash64(F.lit("sample"), *columns), F.lit(1_000_003)) < F.lit(int(share * 1_000_003) + 1)


def scratch_folder(df: DataFrame, purpose: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    return f"{require_checkpoint_dir(df).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps then start from the table, so a lost executor costs only its own tasks.
    """
    folder = scratch_folder(df, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
