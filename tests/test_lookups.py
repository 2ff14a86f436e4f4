"""Look-ups in sorted copies of link tables."""

from __future__ import annotations

import glob
import uuid

import pyarrow.parquet as pq

from hublink.operators.links import HOUSEHOLD
from hublink.plans import audit
from hublink.sources.lookups import look_up_links, save_sorted_links
from hublink.sources.tables import Tables

from oracle import rows_of_spark


def test_a_look_up_finds_the_same_rows_and_reads_few_of_them(spark, sf01, scratch_dir):
    tables, name, party = Tables(spark, sf01), f"links_{uuid.uuid4().hex}", "1000000088"
    # Small tables would otherwise end up in one or two files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        save_sorted_links(tables, HOUSEHOLD, name, f"{scratch_dir}/links")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = look_up_links(spark, name, party)
    columns = ["rowid_object", "rowid_cdh_party", "rowid_cdh_household", "last_update_date"]
    rows = rows_of_spark(found.select(*columns))
    assert rows and rows == rows_of_spark(audit.link_key_lookup(tables, party))
    household = next(r[2] for r in rows if r[2])
    pair = rows_of_spark(look_up_links(spark, name, party, household.rstrip()).select(*columns))
    assert pair and pair == rows_of_spark(audit.link_key_lookup(tables, party, household.rstrip()))
    assert look_up_links(spark, name, "0" + party).isEmpty()
    assert "EqualTo(party_digits,1000000088)" in found._jdf.queryExecution().executedPlan().toString()

    may_hold = []
    for file in glob.glob(f"{scratch_dir}/links/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        column = meta.schema.to_arrow_schema().names.index("party_digits")
        for group in range(meta.num_row_groups):
            values = meta.row_group(group).column(column).statistics
            may_hold.append(values.min <= party <= values.max)
    assert len(may_hold) > 4 and sum(may_hold) <= 2
