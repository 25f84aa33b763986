"""Tests for incremental replication: write modes, restarts, schema changes and invalid data."""

from datetime import date

import pytest

from tablesync.errors import ConfigurationError, LogOrderError, SelectionError
from tablesync.plans.mysql import replicate_mysql
from tablesync.plans.replicas import ReplicationConfig
from tablesync.sources.landed import read_landed
from tests.brute_force import mysql
from tests.builders import SERVER, MySqlSource
from tests.compare import assert_same_rows

ANN = (1, "ann@a.test")
BOB = (2, "bob@a.test")
CAT = (3, "cat@a.test")
DAN = (4, "dan@a.test")
MERGE, APPEND = "merge", "append-only"


def read_customers_replica(replicas, *columns):
    return replicas.table("customers").read().selectExpr(*columns or ("id", "email"))


@pytest.mark.parametrize(
    ("database", "table"),
    [
        (MySqlSource, "customers"),
        (MySqlSource, "position"),
    ],
)
def test_restart_after_interrupted_run_appends_no_duplicates(
    spark, tmp_path, stopped_at, database, table
):
    source = database(spark, tmp_path, {"id": "int", "born": "date"}, rows=[(1, None)])
    source.replicate(write_mode=APPEND)
    source.insert((2, "0000-00-00"))
    with stopped_at(table):
        source.replicate(write_mode=APPEND)

    source.insert((3, "1999-12-31"))
    replicas = source.replicate(write_mode=APPEND)
    assert_same_rows(
        read_customers_replica(replicas, "id", "born"),
        [(1, None), (2, None), (3, date(1999, 12, 31))],
    )
    assert_same_rows(
        replicas.quarantine().select("_row_key", "cell_text"), [("2", "0000-00-00")]
    )


def simulate_failover(source, binlog_position, event_ts) -> None:
    """Log an update to the first row from a different server, at the given binlog position and time."""
    source.update(ANN, (1, "new"))
    source.log[-1] = (
        *binlog_position,
        f"{SERVER[:-1]}b:1",
        event_ts,
        *source.log[-1][4:],
    )


@pytest.mark.parametrize(
    ("place", "event_ts", "is_loaded_before"),
    [
        (("binlog.000001", 4), 0, True),
        (("binlog.000001", 4), 9, False),
        (("binlog.999999", 20), 3600, False),
    ],
    ids=["after-a-run", "within-a-run", "within-a-file"],
)
def test_new_server_takes_precedence_after_failover_to_lower_position(
    spark, tmp_path, place, event_ts, is_loaded_before
):
    source = MySqlSource(spark, tmp_path)
    settings = {"start_gtid_set": "", "initial_snapshots": False}
    source.insert(ANN)
    if is_loaded_before:
        source.replicate(**settings)
    simulate_failover(source, place, event_ts)
    table = source.replicate(**settings).table("customers")
    assert_same_rows(table.read("id int, email string, _epoch int"), [(1, "new", 1)])
    assert source.replicate(**settings).table("customers").version == table.version


def test_two_servers_at_same_position_and_timestamp_fail_without_committing(
    spark, tmp_path
):
    source = MySqlSource(spark, tmp_path)
    settings = {"start_gtid_set": "", "initial_snapshots": False}
    source.insert(ANN)
    simulate_failover(source, source.log[0][:2], 0)
    with pytest.raises(LogOrderError):
        source.replicate(**settings)

    source.log[-1] = ("binlog.1000001", 4, *source.log[-1][2:])
    assert_same_rows(read_customers_replica(source.replicate(**settings)), [(1, "new")])


def test_late_transaction_fills_gap_in_executed_gtid_set(spark, tmp_path):
    source = MySqlSource(spark, tmp_path)
    source.insert(ANN, BOB, CAT, DAN)
    settings = {
        "start_gtid_set": f"{SERVER.upper()}:1",
        "write_mode": APPEND,
        "initial_snapshots": False,
    }
    late_event = source.log.pop(2)
    replicas = source.replicate(**settings)
    assert_same_rows(
        replicas.own_table("position").read("first_no bigint, last_no bigint"),
        [(1, 2), (4, 4)],
    )

    source.log.append(late_event)
    assert_same_rows(
        read_customers_replica(source.replicate(**settings)), [BOB, CAT, DAN]
    )
    assert_same_rows(
        replicas.own_table("position").read("first_no bigint, last_no bigint"), [(1, 4)]
    )


def test_late_transaction_split_across_two_runs_is_fully_replicated(spark, tmp_path):
    source = MySqlSource(spark, tmp_path)
    source.insert(ANN, BOB, CAT, DAN)
    settings = {"start_gtid_set": "", "write_mode": APPEND, "initial_snapshots": False}
    first_event, txn_start, txn_end, last_event = source.log
    source.log = []
    for events in (
        [first_event, last_event],
        [txn_start],
        [(*txn_end[:2], txn_start[2], *txn_end[3:])],
    ):
        source.log += events
        replicas = source.replicate(**settings)
    assert_same_rows(read_customers_replica(replicas), [ANN, BOB, CAT, DAN])


@pytest.mark.parametrize(
    "start_gtid_set", [None, ""], ids=["by-position", "by-transaction-ids"]
)
def test_binlog_split_across_runs_yields_full_history(
    spark, dataset, tmp_path, start_gtid_set
):
    input_dfs = [
        read_landed(spark, dataset, name)
        for name in ("source_catalog", "binlog_events")
    ]
    middle_event = mysql.events(dataset)[len(mysql.events(dataset)) // 2]
    config = ReplicationConfig(
        "fleet", include="trips", write_mode=APPEND, initial_snapshots=False
    )
    for end in (f"{middle_event.log_file}:{middle_event.log_pos}", None):
        replicas = replicate_mysql(
            config, str(tmp_path), *input_dfs, start_gtid_set=start_gtid_set, end=end
        )
    expected = [
        (row.key, row.op, row.lsn)
        for row in mysql.change_rows(dataset)
        if row.table == mysql.TRIPS
    ]
    assert_same_rows(
        replicas.table("trips").read("_row_key string, _op string, _lsn bigint"),
        expected,
    )


def test_invalid_settings_raise_errors(spark, tmp_path):
    source = MySqlSource(spark, tmp_path)
    source.insert(ANN)
    with pytest.raises(ConfigurationError, match="write_mode"):
        source.replicate(write_mode="upsert")
    with pytest.raises(ConfigurationError, match="position"):
        source.replicate(start="somewhere")
    with pytest.raises(SelectionError, match="phone"):
        source.replicate(
            hints={"customers": {"phone": "text"}}, initial_snapshots=False
        )
