"""Link descriptions and branch resolution.

A ``Link`` names a link table, its party column, its target column and,
optionally, the entity table the target points at plus the entity columns to
carry.  Households, phones, emails and addresses share this one description,
so the bridges and the audits use the same code.

Resolution order matters at scale: each link table is joined to its entity
first (a shuffle on the target key), and only then to parties on the party
key.  The bridge's fan-out is produced by the last joins, which all use the
party key and so share one partitioning: the growing result is never
reshuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublink.operators.joins import semi_join_keys
from hublink.operators.skew import ROW_ID
from hublink.sources.tables import Tables


@dataclass(frozen=True)
class Link:
    """One kind of party-to-target link."""

    name: str
    link_table: str
    party_col: str
    target_col: str
    entity_table: str | None = None
    # (entity or link column, output name) pairs carried by the branch.
    attributes: tuple[tuple[str, str], ...] = ()
    time_col: str = "last_update_date"

    @property
    def party_key(self) -> str:
        """Column name the resolved branch uses for the party key."""
        return f"_{self.name}_party"


HOUSEHOLD = Link("household", "household_prty_rel", "rowid_cdh_party", "rowid_cdh_household",
                 "household", (("rowid_object", "Household_id"),))
PHONE = Link("phone", "prty_phone_contact", "party_id", "phone_contact_id", "phone_contact",
             (("phone_area_cd", "phone_area_cd"), ("phone_num", "phone_num")))
EMAIL = Link("email", "prty_email", "party_id", "email_id", "email",
             (("email_addr_nm", "email_address"),))
ADDRESS = Link("address", "party_addr", "party_id", "addr_id", None, (("addr_id", "addr_id"),))

CONTACT_LINKS: tuple[Link, ...] = (HOUSEHOLD, PHONE, EMAIL)


def link_rows(tables: Tables, link: Link) -> DataFrame:
    """Link rows with a non-NULL party key, as ``(party_key, target)``.

    NULL party keys can never match a party, so dropping them here only
    removes rows that every party-keyed join would discard anyway.
    """
    return (tables[link.link_table]
            .where(F.col(link.party_col).isNotNull())
            .select(F.col(link.party_col).alias(link.party_key),
                    F.col(link.target_col).alias("_target")))


def resolve_link(tables: Tables, link: Link, how: str = "left",
                 party_keys: DataFrame | None = None, row_ids: bool = False) -> DataFrame:
    """A party's branch rows: ``(party_key, *attributes)``, one per link row x matching entity row.

    With ``how='left'`` a link whose target matches no entity row yields one
    row of NULL attributes; with ``how='inner'`` it yields nothing.  Keys are
    compared exactly as stored, and a NULL target matches nothing.  With
    ``party_keys`` (a ``key_set``), link rows of other parties are
    dropped before the entity join.
    """
    links, extra = link_rows(tables, link), []
    if row_ids:
        # A per-row number fixed at the scan (file split and position), so
        # even exact repeats can be told apart when spreading a hot key, and
        # a task that runs again gives each row the same salt.
        links, extra = links.withColumn(ROW_ID, F.monotonically_increasing_id()), [ROW_ID]
    links = semi_join_keys(links, link.party_key, party_keys)
    if link.entity_table is None:
        return links.select(link.party_key, *extra,
                            *[F.col("_target").alias(out) for _, out in link.attributes])
    entity = tables[link.entity_table].select(
        F.col("rowid_object").alias("_entity_id"),
        *[F.col(src).alias(out) for src, out in link.attributes],
    )
    joined = links.join(entity, F.col("_target") == F.col("_entity_id"), how)
    return joined.select(link.party_key, *extra, *[out for _, out in link.attributes])
