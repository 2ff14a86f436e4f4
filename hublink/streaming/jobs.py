"""Structured Streaming jobs over link, party and policy rows arriving as files.

Every job reads a folder of Parquet files as a stream (new files are new
rows, in arrival order), keeps its progress and state in a checkpoint folder,
and writes a table that readers can query while rows keep arriving.  No job
sets a watermark: late rows are applied, never dropped.

Restart guarantees come from Spark's checkpointed offsets and state plus
idempotent sinks: the file sink commits each micro-batch exactly once, and
``foreachBatch`` writers overwrite a location chosen by the batch id, so a
replayed batch rewrites the same data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hublink.functions.months import month_key, valid_month_key
from hublink.operators.components import require_checkpoint_dir
from hublink.operators.joins import DEFAULT_MAX_BROADCAST_KEYS
from hublink.operators.recency import current_version, latest_distinct
from hublink.operators.skew import DEFAULT_HOT_ROWS
from hublink.plans.bridges import BRIDGE_COLUMNS, bridge_of_parties
from hublink.sources.tables import DECLARED_DDL, Tables, declared_schema, table_path


def stream_table(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read hub table ``name`` as a stream.

    By default the table is ``<folder>/<name>.parquet``, one file or a folder
    of part files.  With ``file_glob`` it is the files of ``folder`` that match,
    such as ``*.parquet``.  The declared schema is used, so no inference runs
    on the stream.
    """
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob is not None:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # Written as a pattern, since Spark streams a path without one only if it is a folder.
    return reader.option("basePath", folder).parquet(table_path(folder, f"{{{name}}}"))


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# -- versioned state tables, maintained by foreachBatch ---------------------------------
#
# A state table lives in two slots, ``slot=0`` and ``slot=1``.  Batch n reads
# the slot written by batch n-1 and overwrites slot n % 2, then records n in
# the slot's own marker, ``_current/slot=...``.  Replaying batch n after a
# failure, even one while its marker was written, finds slot (n-1) % 2 and that
# slot's marker intact, so no change is lost or applied twice, and readers
# always see the last completed version.

def _current_slot(spark: SparkSession, table_path: str) -> int | None:
    try:
        rows = spark.read.parquet(f"{table_path}/_current").collect()
    except AnalysisException:
        return None
    return max(rows, key=lambda r: r.batch_id).slot if rows else None


def read_state_table(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """The last completed version of a state table (empty with ``schema`` before any batch)."""
    slot = _current_slot(spark, table_path)
    if slot is None:
        if schema is None:
            raise FileNotFoundError(f"no state table at {table_path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table_path}/slot={slot}")


def _state_batch_writer(table_path: str, schema: str,
                        merge: Callable[[DataFrame, DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Only the first batch starts from nothing; a later one fails if its predecessor's state is gone.
        if batch_id > 0:
            prior = spark.read.parquet(f"{table_path}/slot={(batch_id - 1) % 2}")
        else:
            prior = spark.createDataFrame([], schema)
        merged = merge(prior, batch)
        merged.write.mode("overwrite").parquet(f"{table_path}/slot={batch_id % 2}")
        (spark.createDataFrame([(batch_id,)], "batch_id long")
         .coalesce(1).write.mode("overwrite").parquet(f"{table_path}/_current/slot={batch_id % 2}"))
    return write


def _merge_touched(prior: DataFrame, fresh: DataFrame, key: str,
                   reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``reduce(prior ∪ fresh)``, re-reducing only the keys that ``fresh`` touches.

    ``reduce`` must work per key (rows of one key never affect another).
    The touched keys are counted; within the broadcast bound they are
    broadcast, the untouched state passes through map-side with no shuffle,
    and only the touched keys' rows are re-reduced.  Beyond the bound the
    whole union is reduced.  NULL keys compare equal, as one group.
    """
    touched = fresh.select(F.col(key).alias("_touched")).distinct()
    if touched.count() > DEFAULT_MAX_BROADCAST_KEYS:
        return reduce(prior.unionByName(fresh))
    touched = F.broadcast(touched)
    same = F.col(key).eqNullSafe(F.col("_touched"))
    rest = prior.join(touched, same, "left_anti")
    changed = prior.join(touched, same, "left_semi").unionByName(fresh)
    return rest.unionByName(reduce(changed).select(*prior.columns))


LATEST_HOUSEHOLDS_SCHEMA = "rowid_cdh_household string, rowid_cdh_party string, last_update_date string"


def streaming_latest_households(spark: SparkSession, folder: str, table_path: str,
                                checkpoint: str, cutoff: str, file_glob: str | None = None,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep each party's latest household links before ``cutoff`` current as link rows arrive.

    Each micro-batch reduces its own rows to their per-party latest rows and
    re-reduces them with the stored rows of the parties it touches; the
    latest rows of a union are the latest rows of the per-part latest rows,
    so the state always equals the batch result over all rows seen.
    """
    def reduce(rows: DataFrame) -> DataFrame:
        return latest_distinct(rows, "rowid_cdh_party", "rowid_cdh_household", "last_update_date")

    def merge(prior: DataFrame, batch: DataFrame) -> DataFrame:
        fresh = latest_distinct(batch, "rowid_cdh_party", "rowid_cdh_household",
                                "last_update_date", cutoff).select(*prior.columns)
        return _merge_touched(prior, fresh, "rowid_cdh_party", reduce).select(*prior.columns)

    rows = stream_table(spark, folder, "household_prty_rel", file_glob, max_files_per_trigger).select(
        "rowid_cdh_household", "rowid_cdh_party", "last_update_date")
    writer = (rows.writeStream.foreachBatch(_state_batch_writer(table_path, LATEST_HOUSEHOLDS_SCHEMA, merge))
              .option("checkpointLocation", checkpoint))
    return _run(_trigger(writer, available_now, None).start(), wait)


def streaming_policy_current_state(spark: SparkSession, folder: str, table_path: str,
                                   checkpoint: str, file_glob: str | None = None,
                                   max_files_per_trigger: int | None = None,
                                   available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Upsert each policy's current rows (latest non-NULL ``updated_on``) as history rows arrive.

    A later-arriving older row loses to the stored latest time and changes
    nothing; a policy whose times are all NULL keeps its distinct rows.
    """
    schema = DECLARED_DDL["auto_policy_hist"]

    def reduce(rows: DataFrame) -> DataFrame:
        return current_version(rows, "policy_num", "updated_on")

    def merge(prior: DataFrame, batch: DataFrame) -> DataFrame:
        fresh = batch.where(F.col("policy_num").isNotNull()).select(*prior.columns)
        return _merge_touched(prior, fresh, "policy_num", reduce)

    rows = stream_table(spark, folder, "auto_policy_hist", file_glob, max_files_per_trigger)
    writer = (rows.writeStream.foreachBatch(_state_batch_writer(table_path, schema, merge))
              .option("checkpointLocation", checkpoint))
    return _run(_trigger(writer, available_now, None).start(), wait)


# -- built-in stateful operators ---------------------------------------------------------

def streaming_link_dedup(spark: SparkSession, folder: str, output_path: str, checkpoint: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Emit each distinct phone link row once, at its first arrival, however late its copies come.

    ``dropDuplicates`` over all columns keeps one state entry per distinct
    row (NULL equal to NULL), distributed by the row hash; the file sink
    appends each batch exactly once.
    """
    rows = stream_table(spark, folder, "prty_phone_contact", file_glob, max_files_per_trigger)
    writer = (rows.dropDuplicates().writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    return _run(_trigger(writer, available_now, None).start(), wait)


def streaming_monthly_link_counts(spark: SparkSession, folder: str, table_path: str,
                                  checkpoint: str, file_glob: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Running household link counts per update month; late rows update their old month.

    A streaming aggregation keeps one count per month in the state store;
    each batch writes the complete (small, month-bounded) result table.
    """
    rows = stream_table(spark, folder, "household_prty_rel", file_glob, max_files_per_trigger)
    counts = rows.groupBy(month_key("last_update_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(_trigger(writer, available_now, None).start(), wait)


def streaming_contact_bridge(spark: SparkSession, folder: str, tables: Tables, output_path: str,
                             checkpoint: str, file_glob: str | None = None,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True, wait: bool = True,
                             hot_rows: int | None = DEFAULT_HOT_ROWS) -> StreamingQuery:
    """Append each arriving party row's contact-bridge rows to its creation month's snapshot.

    Every micro-batch opens the link and entity tables again, so it sees links
    that arrived since the last one, and reads only its own parties' links.
    Its rows go to ``<output_path>/batch_id=<n>``, partitioned by
    ``snapshot_month`` (NULL for a creation time that does not begin with a
    valid month).  A batch replayed after a stop replaces its own folder, so no
    row is lost or doubled.
    """
    party = stream_table(spark, folder, "party", file_glob, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("create_date", "rowid_object").persist()
        try:
            rows = bridge_of_parties(tables.reopened(batch.sparkSession), batch, hot_rows)
            (rows.withColumn("snapshot_month", valid_month_key("Customer_create_date"))
             .write.mode("overwrite").partitionBy("snapshot_month").parquet(f"{output_path}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    writer = party.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, available_now, None).start(), wait)


# -- runnable jobs: (spark, path) -> DataFrame ------------------------------------
# Each run consumes the table in ``path`` as a stream until it is exhausted,
# keeping its output and checkpoint in a fresh folder under the session's
# checkpoint directory, and returns the resulting table.

STREAM_CUTOFF = "2012-10-09 10:10:01"


def _run_folder(spark: SparkSession, name: str) -> str:
    base = require_checkpoint_dir(spark.range(0))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def run_streaming_latest_households(spark: SparkSession, path: str) -> DataFrame:
    root = _run_folder(spark, "latest_households")
    streaming_latest_households(spark, path, f"{root}/table", f"{root}/checkpoint", STREAM_CUTOFF)
    return read_state_table(spark, f"{root}/table", LATEST_HOUSEHOLDS_SCHEMA)


def run_streaming_link_dedup(spark: SparkSession, path: str) -> DataFrame:
    root = _run_folder(spark, "link_dedup")
    streaming_link_dedup(spark, path, f"{root}/table", f"{root}/checkpoint")
    return spark.read.schema(declared_schema("prty_phone_contact")).parquet(f"{root}/table")


def run_streaming_monthly_link_counts(spark: SparkSession, path: str) -> DataFrame:
    root, schema = _run_folder(spark, "monthly_link_counts"), "month string, n_rows bigint"
    # A stream that finds no file runs no batch, so the table is there, empty, from the start.
    spark.createDataFrame([], schema).write.parquet(f"{root}/table")
    streaming_monthly_link_counts(spark, path, f"{root}/table", f"{root}/checkpoint")
    return spark.read.schema(schema).parquet(f"{root}/table")


def run_streaming_contact_bridge(spark: SparkSession, path: str) -> DataFrame:
    root = _run_folder(spark, "contact_bridge")
    streaming_contact_bridge(spark, path, Tables(spark, path), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table").select(*BRIDGE_COLUMNS)


def run_streaming_policy_current_state(spark: SparkSession, path: str) -> DataFrame:
    root = _run_folder(spark, "policy_current_state")
    streaming_policy_current_state(spark, path, f"{root}/table", f"{root}/checkpoint")
    return read_state_table(spark, f"{root}/table", DECLARED_DDL["auto_policy_hist"])
