"""Tests for MySQL replication across failovers, where each server has its own binlog numbering."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest

from tablesync.errors import LogOrderError
from tablesync.plans.failover import (
    TransactionLoader,
    replicate_failovers,
    transaction_copies,
)
from tablesync.plans.replicas import Replicas, ReplicationConfig
from tablesync.session import create_metadata_df
from tablesync.sources import epochs, gtid
from tablesync.sources.dialects import MySql
from tablesync.sources.landed import stream_landed
from tablesync.sources.terms import event_epoch, register_new_terms
from tablesync.streaming.replication import stream_failovers
from tests.builders import LANDED_AT, SERVER, MySqlSource, landed
from tests.compare import assert_same_rows

# Listed in failover order, which differs from the sort order of their UUIDs.
FIRST, SECOND, THIRD = (SERVER[:-1] + letter for letter in "cab")


class MultiServerCapture(MySqlSource):
    """Fake binlog capture that tags each landed event with its source server."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.events = []

    def send(self, server, offset, transaction_id, *changes, is_whole=True):
        self.log = []
        self.commit(*changes)
        commit_events = [("xid", None, None, None, None)] * is_whole
        for log_pos, payload in enumerate(
            [*(event[4:-1] for event in self.log), *commit_events], offset
        ):
            landed_at = LANDED_AT + timedelta(seconds=len(self.events))
            self.events.append(
                (
                    server,
                    "binlog.000001",
                    log_pos,
                    transaction_id,
                    0,
                    *payload,
                    landed_at,
                )
            )

    def run(self, max_events=None, **kwargs):
        events_df = landed(self.spark, "failover_events", self.events[:max_events] * 2)
        inputs = self.destination, self.catalog, events_df, self.snapshot
        return replicate_failovers(
            ReplicationConfig("store"), *inputs, start_gtid_set=f"{FIRST}:1", **kwargs
        )


def build_three_server_capture(spark, base_dir, key) -> MultiServerCapture:
    capture = MultiServerCapture(spark, base_dir, rows=[(1, "snapshot")], key=key)
    capture.send(FIRST, 4_000, f"{FIRST}:1", (None, (9, "before the snapshot")))
    capture.send(FIRST, 5_000, f"{FIRST}:2", (None, (2, "first")), (None, (3, "first")))
    capture.send(FIRST, 5_500, "unreadable", (None, (5, "once")))
    capture.send(FIRST, 6_000, f"{FIRST}:3", (None, (4, "resent")), is_whole=False)
    capture.send(
        SECOND, 100, f" {FIRST.upper()}:2", (None, (2, "first")), (None, (3, "first"))
    )
    capture.send(SECOND, 150, "unreadable", (None, (5, "once")))
    capture.send(
        SECOND, 200, f"{FIRST}:3", (None, (4, "resent")), ((2, "first"), (2, "second"))
    )
    capture.send(
        THIRD, 200, f"{THIRD}:1", ((3, "first"), None), ((2, "second"), (2, "third"))
    )
    capture.send(THIRD, 300, f"{THIRD}:2", (None, (6, "cut off")), is_whole=False)
    return capture


@pytest.mark.parametrize(
    "cuts", [[], [8, 15]], ids=["one-run", "cut-inside-transactions"]
)
def test_transactions_apply_exactly_once_and_later_server_takes_precedence(
    spark, tmp_path, cuts
):
    capture = build_three_server_capture(spark, tmp_path, "id")
    replicas = [capture.run(max_events) for max_events in [*cuts, None]][-1]
    table = replicas.table("customers")
    loader = TransactionLoader(replicas)
    expected = [
        (1, "snapshot", None),
        (2, "third", THIRD),
        (4, "resent", SECOND),
        (5, "once", FIRST),
    ]
    assert_same_rows(table.read("id int, email string, _server_uuid string"), expected)
    assert loader.servers == [FIRST, SECOND, THIRD]
    assert_same_rows(
        gtid.format_gtid_set(loader.executed()), [(0, f"{THIRD}:1,{FIRST}:1-3")]
    )
    versions = table.version, replicas.own_table("executed_transactions").version
    assert (
        capture.run().table("customers").version,
        replicas.own_table("executed_transactions").version,
    ) == versions


def test_stream_resumes_interrupted_run_without_duplicates(
    spark, tmp_path, monkeypatch
):
    capture = build_three_server_capture(spark, tmp_path, key=None)
    landing_dir = f"{tmp_path}/landing"
    capture.run(5)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tablesync.sinks.table.Table.replace", lambda *_: 1 / 0)
        capture.run(16)
    replicas = Replicas(
        ReplicationConfig("store"), str(tmp_path), capture.catalog, MySql()
    )
    for batch in (capture.events[:17], capture.events[17:]):
        landed(spark, "failover_events", batch).write.parquet(
            landing_dir, mode="append"
        )
        stream_failovers(
            stream_landed(spark, landing_dir, "failover_events"), replicas
        ).awaitTermination()
    history_df = replicas.table("customers").read()
    emails = [
        "snapshot",
        "first",
        "first",
        "once",
        "resent",
        "second",
        "first",
        "third",
    ]
    assert_same_rows(history_df.select("email"), zip(emails))
    assert history_df.select("_row_id").distinct().count() == len(emails)


def build_failback_capture(spark, base_dir, key) -> MultiServerCapture:
    """Build a failback to the first server, which resends its incomplete transaction at the same position."""
    capture = MultiServerCapture(spark, base_dir, rows=[(1, "snapshot")], key=key)
    capture.send(FIRST, 5_000, f"{FIRST}:2", (None, (2, "first")))
    capture.send(FIRST, 6_000, f"{FIRST}:3", (None, (3, "resent")), is_whole=False)
    capture.send(
        SECOND,
        9_000,
        f"{SECOND}:1",
        ((2, "first"), (2, "second")),
        (None, (4, "second")),
    )
    capture.send(FIRST, 6_000, f"{FIRST}:3", (None, (3, "resent")))
    capture.send(
        FIRST,
        6_500,
        f"{SECOND}:1",
        ((2, "first"), (2, "second")),
        (None, (4, "second")),
    )
    capture.send(
        FIRST, 7_000, f"{FIRST}:4", ((2, "second"), (2, "back")), ((4, "second"), None)
    )
    return capture


@pytest.mark.parametrize(
    "first_run", [None, 7], ids=["one-run", "cut-after-the-return"]
)
def test_server_regains_precedence_after_failback(spark, tmp_path, first_run):
    capture = build_failback_capture(spark, tmp_path, "id")
    capture.run(first_run, failbacks=True)
    replicas = capture.run()
    actual_df = replicas.table("customers").read(
        "id int, email string, _server_uuid string, _epoch int"
    )
    assert_same_rows(
        actual_df,
        [(1, "snapshot", None, None), (2, "back", FIRST, 2), (3, "resent", FIRST, 2)],
    )
    assert TransactionLoader(replicas).servers == [FIRST, SECOND, FIRST]


def test_stream_distinguishes_transaction_copies_across_terms(spark, tmp_path):
    capture = build_failback_capture(spark, tmp_path, key=None)
    landing_dir = f"{tmp_path}/landing"
    replicas = Replicas(
        ReplicationConfig("store", initial_snapshots=False),
        str(tmp_path),
        capture.catalog,
        MySql(),
    )
    for batch in (capture.events[:7], capture.events[7:]):
        landed(spark, "failover_events", batch).write.parquet(
            landing_dir, mode="append"
        )
        stream_failovers(
            stream_landed(spark, landing_dir, "failover_events"),
            replicas,
            failbacks=True,
        ).awaitTermination()
    expected = [
        ("I", 2, None),
        ("U", 2, 1),
        ("I", 4, 1),
        ("I", 3, 2),
        ("U", 2, 2),
        ("D", 4, 2),
    ]
    assert_same_rows(
        replicas.table("customers").read("_op string, id int, _epoch int"), expected
    )


def test_audit_distinguishes_terms_of_same_server(spark, tmp_path):
    events_df = landed(
        spark, "failover_events", build_failback_capture(spark, tmp_path, "id").events
    )
    audit_df = transaction_copies(
        events_df, gtid.parse_gtid_set(spark, f"{FIRST}:1-2"), failbacks=True
    )
    expected = [
        (0, "executed"),
        (0, "cut_off"),
        (1, "applied"),
        (2, "applied"),
        (2, "resent"),
        (2, "applied"),
    ]
    assert_same_rows(audit_df.select("epoch", "fate"), expected)


@pytest.mark.parametrize("failbacks", [True, False])
def test_incrementally_registered_terms_match_sequential_scan(spark, failbacks):
    servers = Random(3).choices("abc", k=14)
    events_df = create_metadata_df(
        spark, enumerate(servers), "second long, server_uuid string"
    )
    exprs = [
        "timestamp_seconds(second) AS landed_at",
        "'xid' AS event_kind",
        "server_uuid || ':' || second AS gtid",
    ]
    events_df = events_df.selectExpr("*", *exprs)
    terms = []
    for end in (0, 5, 14, 14):
        terms = register_new_terms(
            terms, events_df.filter(f"second < {end}"), failbacks
        )
    failback_epochs = [
        epoch for epoch, (_, group) in enumerate(groupby(servers)) for _ in group
    ]
    first_seen_epochs = [
        list(dict.fromkeys(servers)).index(server) for server in servers
    ]
    expected = enumerate(failback_epochs if failbacks else first_seen_epochs)
    assert_same_rows(
        events_df.select("second", event_epoch(terms, "server_uuid")), expected
    )


def test_rejects_change_without_transaction_id(spark, tmp_path):
    capture = MultiServerCapture(spark, tmp_path)
    capture.send(FIRST, 4, None, (None, (1, "ann")))
    with pytest.raises(LogOrderError, match="without a transaction id"):
        capture.run()


@pytest.mark.parametrize(
    ("runs", "expected"),
    [
        ([[("a", 10, 0), ("b", 20, 5)]], [0, 0]),
        (
            [[("a", 10, 0), ("b", 20, 1), ("a", 30, 2)], [("b", 40, 3), ("a", 15, 0)]],
            [0, 0],
        ),
        ([[("a", 50, 0), ("b", 20, 5), ("c", 20, 9)]], [0, 1, 2]),
        ([[("a", 50, 0)], [("b", 20, 5)], [("a", 40, 0), ("b", 30, 6)]], [0, 1]),
        ([[("a", 50, 0)], [("b", 20, 5)], [("a", 60, 9)]], None),
    ],
    ids=[
        "rising",
        "interleaved",
        "twice-again",
        "late-transaction",
        "back-to-the-first",
    ],
)
def test_infers_epochs_from_ids_and_timestamps(spark, runs, expected):
    def register_servers(servers, events):
        schema = "server_uuid string, lsn long, event_ts long"
        return epochs.register_new_servers(
            servers, create_metadata_df(spark, events, schema)
        )

    servers = {}
    for events in runs[:-1]:
        servers = register_servers(servers, events)
    if expected is None:
        with pytest.raises(LogOrderError):
            register_servers(servers, runs[-1])
    else:
        assert [
            server.epoch for server in register_servers(servers, runs[-1]).values()
        ] == expected
