"""The declared-schema check and the gate that stops dependent jobs."""

from __future__ import annotations

import pytest

from hublink.plans import audit
from hublink.plans.quality import SchemaMismatch, input_schema_check, require_declared_schemas
from hublink.sources.tables import HUB_TABLES, Tables


def test_given_tables_match_their_declared_schemas(spark, sf001):
    tables = Tables(spark, sf001)
    rows = input_schema_check(tables).collect()
    assert {r.status for r in rows} == {"ok"}
    assert {r.table_name for r in rows} == set(HUB_TABLES)
    require_declared_schemas(tables)


def test_missing_mistyped_and_extra_columns(spark, sf001):
    tables = Tables(spark, sf001)
    # Made-up drift: one column dropped, one retyped, one added.
    email = (tables.email.drop("email_type_cd")
             .withColumn("create_date", tables.email.create_date.cast("timestamp"))
             .withColumn("Source_System", tables.email.rowid_object))
    drifted = tables.with_frames(email=email)
    status = {(r.table_name, r.column_name): r for r in input_schema_check(drifted).collect()}
    assert status[("email", "email_type_cd")].status == "missing"
    assert status[("email", "email_type_cd")].actual_type is None
    assert status[("email", "create_date")].status == "type_mismatch"
    assert status[("email", "create_date")].actual_type == "timestamp"
    assert status[("email", "Source_System")].status == "extra"
    assert status[("email", "Source_System")].declared_type is None
    with pytest.raises(SchemaMismatch):
        require_declared_schemas(drifted)


def test_names_compare_case_insensitively(spark, sf001):
    tables = Tables(spark, sf001)
    person = tables.person.withColumnRenamed("party_id", "PARTY_ID")
    status = {(r.table_name, r.column_name): r.status
              for r in input_schema_check(tables.with_frames(person=person)).collect()}
    assert status[("person", "party_id")] == "ok"


def test_column_profile_of_any_table(spark, sf001):
    party = Tables(spark, sf001).party
    rows = {r.column_name: r for r in audit.column_profile(party).collect()}
    assert list(rows) == party.columns
    n = party.count()
    assert all(r.n_rows == n for r in rows.values())
    assert rows["rowid_object"].n_null == 0 and rows["rowid_object"].data_type == "string"
    assert rows["deleted_ind"].data_type == "int"


def test_tables_read_folders_of_part_files(spark, sf001, scratch_dir):
    import os
    Tables(spark, sf001).email.repartition(3).write.parquet(os.path.join(scratch_dir, "email"))
    folders = Tables(spark, scratch_dir, suffix="")
    assert folders.email.count() == Tables(spark, sf001).email.count()


def test_read_table_from_folder_or_catalog(spark, sf001):
    from hublink.sources.tables import read_table
    files = read_table(spark, sf001, "person", declared=True)
    files.createOrReplaceTempView("person_view")
    assert read_table(spark, None, "person_view").count() == files.count()
