"""Command-line entry for scheduled runs: ``spark-submit --py-files hublink.zip hublink/cli.py ...``.

Each job checks the input tables against their declared schemas first and
stops before any write when a declared column is missing or has another
type.  Arguments are validated before the session reads any table.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from hublink.functions.months import validate_month
from hublink.functions.values import validate_cutoff
from hublink.plans import asof, audit
from hublink.plans.quality import LINK_TABLES, require_declared_schemas, write_validated_links
from hublink.sources import sinks
from hublink.sources.tables import Tables

_BRIDGE_TABLES = ("party", "household_prty_rel", "household", "prty_phone_contact",
                  "phone_contact", "prty_email", "email")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hublink", description=__doc__)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <table>.parquet")
    source.add_argument("--catalog-prefix", help="start of the catalog tables' names, as in hub.c_ for hub.c_party")
    jobs = parser.add_subparsers(dest="job", required=True)

    snap = jobs.add_parser("monthly-snapshot", help="publish one creation month's contact bridge")
    snap.add_argument("--month", required=True, help="YYYY-MM")
    snap.add_argument("--prefix", default="contact_snapshot", help="table name prefix")
    snap.add_argument("--path", help="folder for the table files (external table)")

    back = jobs.add_parser("backfill", help="write every month into one partitioned table")
    back.add_argument("--output", required=True)
    back.add_argument("--months-per-job", type=int, default=12)
    back.add_argument("--month", action="append", dest="months", metavar="YYYY-MM", help="only this month; can be repeated")
    back.add_argument("--rewrite", action="store_true", help="write recorded months again, as after new links")

    dist = jobs.add_parser("distinct-bridge", help="save the deduplicated bridge of all months")
    dist.add_argument("--name", required=True)
    dist.add_argument("--overwrite", action="store_true")

    pit = jobs.add_parser("bridge-as-of", help="save the point-in-time bridge")
    pit.add_argument("--cutoff", default=asof.STANDARD_CUTOFF, help="yyyy-MM-dd HH:mm:ss")
    pit.add_argument("--name", required=True)
    pit.add_argument("--key", choices=("coalesce", "anchor"), default="coalesce")
    pit.add_argument("--overwrite", action="store_true")

    val = jobs.add_parser("validate-links", help="split raw link rows into clean and quarantined")
    val.add_argument("--output", required=True)

    jobs.add_parser("fanout", help="print predicted row counts of each bridge hop")
    return parser


def run(argv: list[str], spark: SparkSession | None = None) -> dict:
    """Run one job; returns a small summary of what was written."""
    args = _parser().parse_args(argv)
    if args.job == "monthly-snapshot":
        validate_month(args.month)
    if args.job == "backfill":
        for month in args.months or []:
            validate_month(month)
    if args.job == "bridge-as-of":
        validate_cutoff(args.cutoff)
    spark = spark or SparkSession.builder.appName(f"hublink-{args.job}").getOrCreate()
    tables = Tables(spark, args.tables, catalog_prefix=args.catalog_prefix)
    if args.job == "validate-links":
        require_declared_schemas(tables, LINK_TABLES)
        write_validated_links(tables, args.output)
        return {"job": args.job, "output": args.output}
    require_declared_schemas(tables, _BRIDGE_TABLES)
    if args.job == "monthly-snapshot":
        name = sinks.publish_monthly_snapshot(tables, args.month, args.prefix, args.path)
        return {"job": args.job, "table": name}
    if args.job == "backfill":
        written = sinks.backfill_snapshots(tables, args.output, args.months_per_job, args.months, args.rewrite)
        return {"job": args.job, "months_written": written}
    if args.job == "distinct-bridge":
        sinks.save_distinct_bridge(tables, args.name, args.overwrite)
        return {"job": args.job, "table": args.name}
    if args.job == "bridge-as-of":
        sinks.save_table(asof.bridge_as_of(tables, args.cutoff, args.key), args.name, args.overwrite)
        return {"job": args.job, "table": args.name}
    stages = audit.join_fanout(tables).orderBy("stage_no").collect()
    return {"job": args.job, "stages": [r.asDict() for r in stages]}


def main() -> None:
    print(json.dumps(run(sys.argv[1:])))


if __name__ == "__main__":
    main()
