"""Every job against its reference SQL in DuckDB, over the small tables and the odd tables.

The odd tables hold NULL keys, repeated rows and repeated keys; the reference
SQL is written as the plain join chain or with explicit NULL-safe logic, so it
checks the rearranged Spark plans independently.
"""

from __future__ import annotations

import os

import pytest

from hublink.plans import asof, audit, bridges, contacts, graphs, merging, quality, saved, sketches, timeline
from hublink.streaming import jobs as streams

from oracle import assert_same_rows, duckdb_views

CASES = [
    ("contact_bridge", bridges.run_contact_bridge, bridges.CONTACT_BRIDGE_SQL),
    ("monthly_snapshot", bridges.run_monthly_snapshot, bridges.MONTHLY_SNAPSHOT_SQL),
    ("distinct_bridge", bridges.run_distinct_bridge, bridges.DISTINCT_BRIDGE_SQL),
    ("address_bridge", bridges.run_address_bridge, bridges.ADDRESS_BRIDGE_SQL),
    ("snapshot_backfill", bridges.run_snapshot_backfill_rows, bridges.SNAPSHOT_BACKFILL_SQL),
    ("latest_households_as_of", asof.run_latest_households_as_of, asof.LATEST_HOUSEHOLDS_AS_OF_SQL),
    ("latest_phones_as_of", asof.run_latest_phones_as_of, asof.LATEST_PHONES_AS_OF_SQL),
    ("latest_emails_as_of", asof.run_latest_emails_as_of, asof.LATEST_EMAILS_AS_OF_SQL),
    ("latest_household_links", asof.run_latest_household_links, asof.LATEST_HOUSEHOLD_LINKS_SQL),
    ("household_recency_rank", asof.run_household_recency_rank, asof.HOUSEHOLD_RECENCY_RANK_SQL),
    ("household_phone_as_of", asof.run_household_phone_as_of, asof.HOUSEHOLD_PHONE_AS_OF_SQL),
    ("bridge_as_of", asof.run_bridge_as_of, asof.BRIDGE_AS_OF_SQL),
    ("bridge_as_of_anchored", asof.run_bridge_as_of_anchored, asof.BRIDGE_AS_OF_ANCHORED_SQL),
    ("complete_contacts", asof.run_complete_contacts, asof.COMPLETE_CONTACTS_SQL),
    ("tied_latest_phones", asof.run_tied_latest_phones, asof.TIED_LATEST_PHONES_SQL),
    ("bridge_as_of_changes", asof.run_bridge_as_of_changes, asof.BRIDGE_AS_OF_CHANGES_SQL),
    ("household_size_as_of", asof.run_household_size_as_of, asof.HOUSEHOLD_SIZE_AS_OF_SQL),
    ("largest_households_top20", asof.run_largest_households_top20, asof.LARGEST_HOUSEHOLDS_TOP20_SQL),
    ("household_pair_multiplicity", asof.run_household_pair_multiplicity,
     asof.HOUSEHOLD_PAIR_MULTIPLICITY_SQL),
    ("sorted_household_links", asof.run_sorted_household_links, asof.SORTED_HOUSEHOLD_LINKS_SQL),
    ("distinct_household_links", asof.run_distinct_household_links, asof.DISTINCT_HOUSEHOLD_LINKS_SQL),
    ("party_current_version", asof.run_party_current_version, asof.PARTY_CURRENT_VERSION_SQL),
    ("phone_current_version", asof.run_phone_current_version, asof.PHONE_CURRENT_VERSION_SQL),
    ("email_current_version", asof.run_email_current_version, asof.EMAIL_CURRENT_VERSION_SQL),
    ("policy_state_as_of", asof.run_policy_state_as_of, asof.POLICY_STATE_AS_OF_SQL),
    ("table_counts", audit.run_table_counts, audit.TABLE_COUNTS_SQL),
    ("distinct_row_count", audit.run_distinct_row_count, audit.DISTINCT_ROW_COUNT_SQL),
    ("duplicate_link_rows", audit.run_duplicate_link_rows, audit.DUPLICATE_LINK_ROWS_SQL),
    ("entity_version_counts", audit.run_entity_version_counts, audit.ENTITY_VERSION_COUNTS_SQL),
    ("party_link_counts", audit.run_party_link_counts, audit.PARTY_LINK_COUNTS_SQL),
    ("monthly_link_activity", audit.run_monthly_link_activity, audit.MONTHLY_LINK_ACTIVITY_SQL),
    ("join_fanout", audit.run_join_fanout, audit.JOIN_FANOUT_SQL),
    ("join_fanout_inner", audit.run_join_fanout_inner, audit.JOIN_FANOUT_INNER_SQL),
    ("bridge_fanout_per_party", audit.run_bridge_fanout_per_party, audit.BRIDGE_FANOUT_PER_PARTY_SQL),
    ("snapshot_month_sizes", audit.run_snapshot_month_sizes, audit.SNAPSHOT_MONTH_SIZES_SQL),
    ("contact_completeness_by_month", audit.run_contact_completeness_by_month,
     audit.CONTACT_COMPLETENESS_BY_MONTH_SQL),
    ("join_cardinality", audit.run_join_cardinality, audit.JOIN_CARDINALITY_SQL),
    ("link_coverage", audit.run_link_coverage, audit.LINK_COVERAGE_SQL),
    ("key_check", audit.run_key_check, audit.KEY_CHECK_SQL),
    ("column_profile", audit.run_column_profile, audit.COLUMN_PROFILE_SQL),
    ("date_validity", audit.run_date_validity, audit.DATE_VALIDITY_SQL),
    ("link_key_lookup", audit.run_link_key_lookup, audit.LINK_KEY_LOOKUP_SQL),
    ("zero_amount_policy_rows", audit.run_zero_amount_policy_rows, audit.ZERO_AMOUNT_POLICY_ROWS_SQL),
    ("party_month_key", audit.run_party_month_key, audit.PARTY_MONTH_KEY_SQL),
    ("parties_without_household", quality.run_parties_without_household,
     quality.PARTIES_WITHOUT_HOUSEHOLD_SQL),
    ("parties_without_contact", quality.run_parties_without_contact, quality.PARTIES_WITHOUT_CONTACT_SQL),
    ("orphan_links", quality.run_orphan_links, quality.ORPHAN_LINKS_SQL),
    ("dangling_entity_links", quality.run_dangling_entity_links, quality.DANGLING_ENTITY_LINKS_SQL),
    ("party_contact_summary", quality.run_party_contact_summary, quality.PARTY_CONTACT_SUMMARY_SQL),
    ("email_address_duplicates", quality.run_email_address_duplicates,
     quality.EMAIL_ADDRESS_DUPLICATES_SQL),
    ("phone_shared_by_parties", quality.run_phone_shared_by_parties, quality.PHONE_SHARED_BY_PARTIES_SQL),
    ("repeated_link_pairs_top20", quality.run_repeated_link_pairs_top20,
     quality.REPEATED_LINK_PAIRS_TOP20_SQL),
    ("quarantine_bad_link_rows", quality.run_quarantine_bad_link_rows,
     quality.QUARANTINE_BAD_LINK_ROWS_SQL),
    ("heavy_hitter_households", sketches.run_heavy_hitter_households, sketches.HEAVY_HITTER_HOUSEHOLDS_SQL),
    ("party_identity_clusters", graphs.run_party_identity_clusters, graphs.PARTY_IDENTITY_CLUSTERS_SQL),
    ("household_graph_components", graphs.run_household_graph_components,
     graphs.HOUSEHOLD_GRAPH_COMPONENTS_SQL),
    ("party_contact_card", contacts.run_party_contact_card, contacts.PARTY_CONTACT_CARD_SQL),
    ("contact_pair_multiplicity", contacts.run_contact_pair_multiplicity,
     contacts.CONTACT_PAIR_MULTIPLICITY_SQL),
    ("bridge_row_trace", contacts.run_bridge_row_trace, contacts.BRIDGE_ROW_TRACE_SQL),
    ("contact_link_history", saved.run_contact_link_history, saved.CONTACT_LINK_HISTORY_SQL),
    ("bridge_as_of_table", saved.run_bridge_as_of_table, asof.BRIDGE_AS_OF_SQL),
    ("contact_bridge_refresh", saved.run_contact_bridge_refresh, saved.CONTACT_BRIDGE_REFRESH_SQL),
    ("monthly_snapshot_tables", saved.run_monthly_snapshot_tables, saved.MONTHLY_SNAPSHOT_TABLES_SQL),
    ("link_lookup_in_sorted_copy", saved.run_link_lookup_in_sorted_copy, audit.LINK_KEY_LOOKUP_SQL),
    ("links_at", timeline.run_links_at, timeline.LINKS_AT_SQL),
    ("party_version_contacts", timeline.run_party_version_contacts, timeline.PARTY_VERSION_CONTACTS_SQL),
    ("contact_reach_over_time", timeline.run_contact_reach_over_time, timeline.CONTACT_REACH_OVER_TIME_SQL),
    ("policy_change_log", timeline.run_policy_change_log, timeline.POLICY_CHANGE_LOG_SQL),
    ("customer_merge", merging.run_customer_merge, merging.CUSTOMER_MERGE_SQL),
    ("contact_consolidation", merging.run_contact_consolidation, merging.CONTACT_CONSOLIDATION_SQL),
    ("streaming_latest_households", streams.run_streaming_latest_households,
     asof.LATEST_HOUSEHOLDS_AS_OF_SQL),
    ("streaming_link_dedup", streams.run_streaming_link_dedup, "SELECT DISTINCT * FROM prty_phone_contact"),
    ("streaming_monthly_link_counts", streams.run_streaming_monthly_link_counts,
     "SELECT substr(last_update_date, 1, 7), count(*) FROM household_prty_rel GROUP BY 1"),
    ("streaming_contact_bridge", streams.run_streaming_contact_bridge, bridges.CONTACT_BRIDGE_SQL),
    ("streaming_policy_current_state", streams.run_streaming_policy_current_state,
     asof.POLICY_CURRENT_STATE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_views(path)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, dataset, name, run, sql):
    path, con = dataset
    assert_same_rows(run(spark, path), con, sql)
