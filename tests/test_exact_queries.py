"""Tests that compare each exact query with its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablesync.queries import all_queries
from tests.brute_force import databases as plain_databases
from tests.brute_force import feeds as plain_feeds
from tests.brute_force import listings as plain_listings
from tests.brute_force import mysql as plain_mysql
from tests.brute_force import postgres as plain_postgres
from tests.brute_force import reports as plain_reports
from tests.brute_force import syncs as plain_syncs
from tests.compare import assert_same_rows

MAX_CONCURRENT_QUERIES = 4

QUERIES = all_queries()

REFERENCE_MODULES = (
    plain_databases,
    plain_feeds,
    plain_listings,
    plain_mysql,
    plain_postgres,
    plain_reports,
    plain_syncs,
)

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in REFERENCE_MODULES
    for name in QUERIES
    if hasattr(module, name)
}

SQL = {
    "cdc_merge": "merged_accounts",
    "snapshot_handoff": "accounts_by_origin",
    "write_replace": "refreshed_accounts",
    "write_upsert": "upserted_accounts",
    "cdc_history": "account_history",
    "write_mode_switch": "accounts_after_mode_switches",
    "history_validity_intervals": "account_versions",
    "replica_as_of": "accounts_as_of",
    "net_changes": "daily_net_changes",
    "history_compaction": "compacted_history",
    "key_change_lineage": "key_lineage",
    "failover_transaction_audit": "transaction_copies",
    "history_erasure": "erased_history",
    "extract_refresh": "newest_sound_extracts",
    "stream_mysql_gtid": "changes_outside_executed_set",
    "stream_cdc_merge": "soft_deleted_accounts",
    "stream_replica_totals": "plan_totals",
    "stream_change_rates": "hourly_change_rates",
    "binlog_change_scan": "events_in_saved_range",
    "table_filter": "events_of_selected_tables",
    "latest_per_key": "current_mirror_rows",
    "replica_repair": "mirror_repairs",
    "replica_reconcile": "mirror_audit",
}


@pytest.fixture(scope="module")
def results(request, spark, dataset):
    """Run the selected queries concurrently, since a single query leaves most cores idle on small inputs."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        name: pool.submit(lambda query: query(spark, dataset).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_brute_force(results, dataset, name):
    assert_same_rows(results[name].result(), REFERENCE_IMPLEMENTATIONS[name](dataset))
