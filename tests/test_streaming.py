"""Tests for streams that are interrupted mid-batch or receive out-of-order events."""

from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from tablesync.plans.replicas import Replicas, ReplicationConfig
from tablesync.queries.accounts import ACCOUNTS
from tablesync.queries.streams import PLAN_TOTALS
from tablesync.sinks.table import Table
from tablesync.sources.dialects import MySql
from tablesync.sources.feeds import GITHUB
from tablesync.sources.landed import stream_landed
from tablesync.streaming.rates import stream_change_rates
from tablesync.streaming.replica import stream_replica
from tablesync.streaming.replication import stream_mysql
from tests.builders import LANDED_AT, SERVER, MySqlSource, landed
from tests.compare import assert_same_rows

APPEND_ONLY_REPLICATION = ReplicationConfig(
    "store", write_mode="append-only", initial_snapshots=False
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the landing directory and runs a stream until it catches up."""

    def write_and_run_stream(source_name, start_stream, rows):
        landing_path = str(tmp_path / "landing")
        landed(spark, source_name, rows).coalesce(1).write.parquet(
            landing_path, mode="append"
        )
        start_stream(stream_landed(spark, landing_path, source_name)).awaitTermination()

    return write_and_run_stream


def test_out_of_order_events_are_appended_exactly_once(
    spark, tmp_path, deliver, stopped_at
):
    source = MySqlSource(spark, tmp_path)
    source.insert((1, "a"), (2, "b"), (3, "c"))
    replicas = Replicas(APPEND_ONLY_REPLICATION, str(tmp_path), source.catalog, MySql())
    run_stream = partial(
        deliver, "binlog_events", partial(stream_mysql, replicas=replicas)
    )

    run_stream(source.log[::2])
    with stopped_at("customers"):
        run_stream(source.log[:2])
    run_stream(source.log * 2)
    assert_same_rows(replicas.table("customers").read("id int"), [(1,), (2,), (3,)])


def test_gtid_stream_handles_failover_to_lower_position(
    spark, tmp_path, deliver, stopped_at
):
    source = MySqlSource(spark, tmp_path)
    new_primary = SERVER[:-1] + "b"

    def log_event(offset: int, gtid: str | None, hour: int, change: tuple) -> tuple:
        source.commit(change)
        source.log[-1] = (
            "binlog.000001",
            offset,
            gtid,
            hour * 3600,
            *source.log[-1][4:],
        )
        return source.log[-1]

    replicas = Replicas(
        ReplicationConfig("store", initial_snapshots=False),
        str(tmp_path),
        source.catalog,
        MySql(),
    )
    run_stream = partial(
        deliver,
        "binlog_events",
        partial(stream_mysql, replicas=replicas, start_gtid_set=f"{SERVER}:1"),
    )
    run_stream(
        [
            log_event(4_000, f"{SERVER}:1", 0, (None, (9, "executed"))),
            log_event(5_000, f"{SERVER}:2", 0, (None, (1, "old"))),
        ]
    )
    with stopped_at("position"):
        run_stream([log_event(200, f"{new_primary}:1", 1, ((1, "old"), (1, "new")))])
    run_stream(
        [
            log_event(300, f"{SERVER}:2", 0, (None, (1, "old"))),
            log_event(4_500, None, 0, (None, (2, "late and anonymous"))),
        ]
    )

    table = replicas.table("customers")
    assert_same_rows(
        table.read("id int, email string"), [(1, "new"), (2, "late and anonymous")]
    )
    assert (
        source.replicate(initial_snapshots=False).table("customers").version
        == table.version
    )


def test_stream_discovers_and_persists_primary_key_of_new_table(
    spark, tmp_path, deliver
):
    source = MySqlSource(spark, tmp_path)
    catalog_reads = []
    source.commit(
        (None, (1, "a")),
        (None, (2, "b")),
        ((1, "a"), (3, "moved")),
        ((2, "b"), (2, "new")),
    )

    def read_catalog():
        catalog_reads.append(source.catalog)
        return source.catalog

    def start_stream(events_df):
        stale_catalog_df = source.catalog.replace("customers", "older_table")
        replicas = Replicas(
            ReplicationConfig("store", initial_snapshots=False),
            str(tmp_path),
            stale_catalog_df,
            MySql(),
        )
        return stream_mysql(events_df, replicas, read_catalog=read_catalog)

    deliver("binlog_events", start_stream, source.log[:2])
    deliver("binlog_events", start_stream, source.log[2:])
    table = Table(spark, f"{tmp_path}/generation-1/tables/customers")
    assert_same_rows(table.read("id int, email string"), [(2, "new"), (3, "moved")])
    assert len(catalog_reads) == 1


def test_change_rates_do_not_double_count_events(spark, tmp_path, deliver, stopped_at):
    source = MySqlSource(spark, tmp_path)
    source.insert((1, "a"), (2, "b"))
    source.delete((1, "a"))
    run_stream = partial(
        deliver,
        "binlog_events",
        partial(stream_change_rates, destination=str(tmp_path)),
    )

    with stopped_at("hours"):
        run_stream(source.log[1:])
    run_stream(source.log)
    hourly_rates_df = Table(spark, f"{tmp_path}/hours").read(
        "event_count int, rows_written int, rows_deleted int"
    )
    assert_same_rows(hourly_rates_df, [(3, 2, 1)])


def test_totals_handle_late_changes_and_recover_from_interruption(
    spark, tmp_path, deliver, stopped_at
):
    def make_change(account_id, lsn, op, plan=None, balance=None):
        values = None, None, None, plan, balance and Decimal(balance), None
        return (
            account_id,
            lsn,
            0,
            op,
            None,
            *values,
            LANDED_AT - timedelta(days=1),
            LANDED_AT,
        )

    snapshot_df = landed(
        spark,
        "account_snapshot",
        [(key, None, None, None, "free", Decimal(1), None) for key in (1, 2)],
    )
    start_stream = partial(
        stream_replica,
        snapshot=snapshot_df,
        columns=ACCOUNTS,
        destination=str(tmp_path),
        totals=PLAN_TOTALS,
    )
    run_stream = partial(deliver, "account_changes", start_stream)

    run_stream([make_change(1, 30, "D")])
    with stopped_at("replica"):
        run_stream([make_change(2, 40, "U", "team", 5), make_change(3, 50, "I")])
    run_stream([make_change(1, 10, "U", "team", 7), make_change(2, 20, "U", "free", 9)])
    totals_df = Table(spark, f"{tmp_path}/totals").read(
        "plan_name string, row_count int, value_sum int"
    )
    assert_same_rows(totals_df, [("team", 1, 5), (None, 1, None)])
    replica_df = (
        Table(spark, f"{tmp_path}/replica")
        .read()
        .selectExpr("account_id", "balance", "deleted_ts IS NULL")
    )
    assert_same_rows(replica_df, [(1, 7, False), (2, 5, True), (3, None, True)])
