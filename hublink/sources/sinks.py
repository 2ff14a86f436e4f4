"""Sinks: monthly snapshot tables, saved bridges and the partitioned backfill.

Writes go through the DataFrame writer only.  Overwrites are scoped: a
monthly snapshot replaces its own table, and the backfill replaces only the
month partitions it writes (dynamic partition overwrite), so other months are
never touched.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.functions.months import valid_month_key, validate_month
from hublink.plans.bridges import (BRIDGE_COLUMNS, distinct_bridge, hot_parties, monthly_snapshot,
                                   snapshot_bridge)
from hublink.sources.tables import Tables


# State of a month without party rows.
NO_ROWS = "0"


def snapshot_table_name(prefix: str, month: str) -> str:
    """``<prefix>_YYYY_MM`` for a validated month."""
    validate_month(month)
    return f"{prefix}_{month[:4]}_{month[5:]}"


def save_table(df: DataFrame, name: str, overwrite: bool = False, path: str | None = None) -> None:
    """Save ``df`` as catalog table ``name``; fail if it exists unless ``overwrite``.

    With ``path`` the table's files live there (an external table).
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def publish_monthly_snapshot(tables: Tables, month: str, prefix: str,
                             path: str | None = None) -> str:
    """Write the month's contact-bridge snapshot to ``<prefix>_YYYY_MM``, replacing only that table.

    The month is validated before any table is read.  An empty month writes
    an empty table with the bridge schema.  Returns the table name.
    """
    name = snapshot_table_name(prefix, month)
    df = monthly_snapshot(tables, month)
    save_table(df, name, overwrite=True, path=f"{path.rstrip('/')}/{name}" if path else None)
    return name


def publish_monthly_snapshots(tables: Tables, prefix: str, path: str, months: list[str] | None = None) -> list[str]:
    """Write the snapshots of ``months`` (default: all) as tables ``<prefix>_YYYY_MM``; return the months.

    One pass over the inputs writes a folder per month under ``path``, and each table reads its own folder.
    Publishing a month again replaces only that folder.  Every month is validated before anything is read
    or written; a month without parties gets an empty table.
    """
    for m in months or []:
        validate_month(m)
    present = _month_states(tables)
    wanted = sorted(set(present if months is None else months))
    if not wanted:
        return []
    spark, base = tables.spark, path.rstrip("/")
    rows = snapshot_bridge(tables, None if months is None else wanted)
    # Rebalancing gives a month files of even size instead of a small one from every task.
    (rows.hint("rebalance", "snapshot_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_month").parquet(base))
    columns = ", ".join(f"{c} string" for c in BRIDGE_COLUMNS)
    for m in wanted:
        name, folder = snapshot_table_name(prefix, m), f"{base}/snapshot_month={m}"
        if m not in present:
            spark.createDataFrame([], columns).write.mode("overwrite").parquet(folder)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    return wanted


def read_monthly_snapshots(spark: SparkSession, prefix: str, months: list[str]) -> DataFrame:
    """The rows of the months' snapshot tables, each with the ``snapshot_month`` of its table."""
    if not months:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ["snapshot_month", *BRIDGE_COLUMNS]))
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{m}' AS snapshot_month, * FROM {snapshot_table_name(prefix, m)}" for m in months))


def save_distinct_bridge(tables: Tables, name: str, overwrite: bool = False,
                         path: str | None = None) -> None:
    """Materialize the deduplicated bridge of all months as one table."""
    save_table(distinct_bridge(tables), name, overwrite, path)


def _month_states(tables: Tables) -> dict[str, str]:
    """A checksum of each valid creation month's party rows: one entry per calendar month at most, however large the table.

    It holds the number of rows and the sum of their hashes, so that it doesn't depend on their order.
    """
    total = F.sum(F.xxhash64("create_date", "rowid_object").cast("decimal(20,0)"))
    state = F.concat_ws(":", F.count("*"), total)
    rows = (tables.party.withColumn("_month", valid_month_key("create_date")).where(F.col("_month").isNotNull())
            .groupBy("_month").agg(state).collect())
    return dict(sorted(map(tuple, rows)))


def snapshot_months(tables: Tables) -> list[str]:
    """Valid creation months present in ``party``, sorted."""
    return list(_month_states(tables))


def _committed_months(spark: SparkSession, marker: str) -> dict[str, str | None]:
    """The state of the party rows of each recorded month when it was last written, None if it wasn't recorded."""
    try:
        records = spark.read.schema("month string, party_state string, written_at double").parquet(marker)
        # The state is wrapped, as a NULL one would not count as the latest.
        latest = records.groupBy("month").agg(F.max_by(F.struct("party_state"), "written_at").alias("last")).collect()
    except AnalysisException:
        return {}
    return {r.month: r.last.party_state for r in latest}


def backfill_snapshots(tables: Tables, output_path: str, months_per_job: int = 12,
                       months: list[str] | None = None, rewrite: bool = False) -> list[str]:
    """Write every creation month's snapshot into one table partitioned by ``snapshot_month``.

    Months are written in jobs of ``months_per_job``.  Each job replaces
    exactly its own month partitions (dynamic partition overwrite) and then
    records its months in ``<output>/_committed_months``.  A restart skips
    recorded months, unless their party rows have changed since; a job
    interrupted before recording is simply written again, which replaces its
    partitions.  With ``rewrite`` recorded months are written again too (new
    links don't change a month's party rows), and a month that has no rows any
    more is emptied.  Returns the months written by this call.
    """
    spark = tables.spark
    base = output_path.rstrip("/")
    marker = f"{base}/_committed_months"
    for m in months or []:
        validate_month(m)
    done, states = _committed_months(spark, marker), _month_states(tables)
    wanted = months if months is not None else sorted({*states, *done})
    pending = [m for m in wanted if rewrite or done.get(m, NO_ROWS) != states.get(m, NO_ROWS)]
    written: list[str] = []
    # Hot parties are counted once over all links and reused by every chunk.
    hot = hot_parties(tables) if pending else None
    for start in range(0, len(pending), months_per_job):
        chunk = pending[start:start + months_per_job]
        rows = snapshot_bridge(tables, chunk, hot=hot)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_month").parquet(base))
        # A partition without new rows is not overwritten above.
        for m in chunk:
            if m in done and m not in states:
                rows.where("false").drop("snapshot_month").write.mode("overwrite").parquet(f"{base}/snapshot_month={m}")
        spark.createDataFrame([(m, states.get(m, NO_ROWS), time.time()) for m in chunk], "month string, party_state string, written_at double").write.mode("append").parquet(marker)
        written += chunk
    return written


def read_backfill(spark: SparkSession, output_path: str) -> DataFrame:
    """The backfilled snapshot table, bridge columns then ``snapshot_month``."""
    return spark.read.parquet(output_path).select(*BRIDGE_COLUMNS, "snapshot_month")
