"""Input tables of the customer hub and their declared schemas.

Tables are read lazily from Parquet (``<path>/<name>.parquet``) or taken from
DataFrames the caller supplies, so every job composes one Catalyst plan and
column pruning / filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DataType, DecimalType, IntegerType, StringType, StructField,
                               StructType)

# Declared column lists of the ten hub tables, in stored order.  Keys and
# times are strings, flags are ints, money is decimal.
_FLAGS = ["cm_dirty_ind", "consolidation_ind", "deleted_ind", "dirty_ind", "hub_state_ind",
          "interaction_id"]
_AUDIT = ["deleted_by", "updated_by", "creator"]


def _cols(spec: str, *names: str) -> list[tuple[str, str]]:
    return [(n, spec) for n in names]


DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "party": (
        _cols("string", "rowid_object") + _cols("int", *_FLAGS)
        + _cols("string", "edeliv_pref_ind", "gender_cd", "prty_type_cd", "birth_dt", "tpi_num",
                "prefered_cntct_pref_cd", "form_of_bus_cd", "lender_sts_type_cd",
                "primary_lang_type_cd", "secondary_lang_type_cd", "suffix_type_cd",
                "written_lang_cd", "eff_dt", "form_of_bus_comment", "other_pri_lang_type_nm",
                "other_sec_lang_type_nm", "sqished_org_nm", "bo_class_code", "update_row_userid",
                "last_rowid_system", "create_date", "last_update_date", "deleted_date", *_AUDIT)
    ),
    "household": (
        _cols("string", "rowid_object") + _cols("int", *_FLAGS)
        + _cols("string", "eff_dt", "end_dt", "bo_class_code", "update_row_userid",
                "last_rowid_system", "create_date", "last_update_date", "deleted_date", *_AUDIT)
    ),
    "household_prty_rel": (
        _cols("string", "rowid_object") + _cols("int", *_FLAGS)
        + _cols("string", "update_row_userid", "last_rowid_system", "rowid_cdh_household",
                "rowid_cdh_party", "prty_role_cd_1", "prty_role_cd_2", "deleted_date",
                "last_update_date", "create_date", "rel_end_date", "rel_start_date", *_AUDIT,
                "hierarchy_code", "rbo_rel_type_code")
    ),
    "prty_phone_contact": (
        _cols("string", "rowid_object", "party_id", "phone_contact_id", "create_date",
              "last_update_date") + _cols("int", "deleted_ind") + _cols("string", "phone_usage_cd")
    ),
    "phone_contact": _cols("string", "rowid_object", "phone_area_cd", "phone_num", "phone_ext_num",
                           "phone_type_cd", "create_date", "last_update_date", "update_row_userid"),
    "prty_email": (
        _cols("string", "rowid_object", "party_id", "email_id", "create_date", "last_update_date")
        + _cols("int", "deleted_ind") + _cols("string", "primary_ind")
    ),
    "email": _cols("string", "rowid_object", "email_addr_nm", "email_type_cd", "create_date",
                   "last_update_date", "update_row_userid"),
    "person": (
        _cols("string", "rowid_object", "party_id", "person_type_cd", "create_date",
              "last_update_date") + _cols("int", "deleted_ind")
    ),
    "party_addr": _cols("string", "rowid_object", "party_id", "addr_id", "addr_type_cd",
                        "create_date", "last_update_date"),
    "auto_policy_hist": (
        _cols("string", "policy_num", "updated_on") + _cols("decimal(18,2)", "term_prem_amt")
        + _cols("int", "ap_actv_time", "ap_actv_date", "comp_ap_actv_date", "comp_ap_actv_time",
                "comp_cov_chg_date")
        + _cols("decimal(18,8)", "amplan_acct_num", "two_pay_amt_due")
        + _cols("int", "move_to_offline_date")
        + _cols("string", "reas_oth_canc_endrs_termin_date", "reas_oth_canc_lien_termin_date")
        + _cols("int", "boat_model_yr1") + _cols("string", "crn_credit_rps_timestamp")
    ),
}
# The same schemas as DDL text, for ``createDataFrame`` and readers.
DECLARED_DDL: dict[str, str] = {
    name: ", ".join(f"{c} {t}" for c, t in cols) for name, cols in DECLARED_COLUMNS.items()
}

HUB_TABLES: tuple[str, ...] = tuple(DECLARED_COLUMNS)
LINK_TABLES: tuple[str, ...] = ("household_prty_rel", "prty_phone_contact", "prty_email", "party_addr")


def _data_type(spec: str) -> DataType:
    if spec == "string":
        return StringType()
    if spec == "int":
        return IntegerType()
    if spec.startswith("decimal(") and spec.endswith(")"):
        precision, scale = (int(x) for x in spec[len("decimal("):-1].split(","))
        return DecimalType(precision, scale)
    raise ValueError(f"unsupported declared type {spec!r}")


def declared_schema(name: str) -> StructType:
    """The declared ``StructType`` of a hub table (every field nullable)."""
    return StructType([StructField(c, _data_type(t), True) for c, t in DECLARED_COLUMNS[name]])


def table_path(path: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table ``name`` under a folder or URI prefix (``suffix=""`` for table folders)."""
    return f"{path.rstrip('/')}/{name}{suffix}"


class Tables:
    """Lazy access to the hub tables, by name.

    Either reads ``<path>/<name><suffix>`` on first use (a Parquet file or
    a folder of part files) or the catalog table ``<catalog_prefix><name>``
    (for example with prefix ``hub.c_``), or serves the DataFrames given in
    ``frames`` (useful for hand-built inputs).  Each access returns the same DataFrame,
    so one job is one plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        use_declared_schema: bool = False,
        suffix: str = ".parquet",
        catalog_prefix: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.use_declared_schema = use_declared_schema
        self.suffix = suffix
        self.catalog_prefix = catalog_prefix
        self._given: dict[str, DataFrame] = dict(frames or {})
        self._frames: dict[str, DataFrame] = dict(self._given)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames and self.catalog_prefix is not None:
            self._frames[name] = self.spark.table(f"{self.catalog_prefix}{name}")
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name!r} was not supplied and no path is set")
            reader = self.spark.read
            if self.use_declared_schema and name in DECLARED_DDL:
                reader = reader.schema(declared_schema(name))
            self._frames[name] = reader.parquet(table_path(self.path, name, self.suffix))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of this accessor with some tables replaced."""
        copy = self.reopened(self.spark)
        copy._given.update(frames)
        copy._frames = {**self._frames, **frames}
        return copy

    def reopened(self, spark: SparkSession) -> "Tables":
        """A copy that opens its tables again, so that it sees files added since."""
        return Tables(spark, self.path, self._given, self.use_declared_schema, self.suffix, self.catalog_prefix)


def register_tables(spark: SparkSession, path: str, prefix: str, suffix: str = ".parquet") -> None:
    """Make the hub tables under ``path`` readable as catalog tables ``<prefix><name>``; the files stay there."""
    for name in HUB_TABLES:
        spark.catalog.createTable(f"{prefix}{name}", path=table_path(path, name, suffix), source="parquet")


def read_table(spark: SparkSession, path: str | None, name: str, declared: bool = False,
               suffix: str = ".parquet") -> DataFrame:
    """Scan one table: Parquet under ``path``, or the catalog table ``name`` when ``path`` is None."""
    if path is None:
        return spark.table(name)
    reader = spark.read.schema(declared_schema(name)) if declared else spark.read
    return reader.parquet(table_path(path, name, suffix))
