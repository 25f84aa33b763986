"""Replicates a MySQL schema across failovers, from CDC events tagged with their source server.

Binlog positions are specific to each server, and a new primary resends events that the reader may have missed.
Transactions are therefore identified by GTID alone and applied exactly once, from the first server with a complete
copy. Server terms are checkpointed, and changes are ordered by term, then position; see `tablesync.sources.terms`.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.errors import ConfigurationError
from tablesync.functions.sql import literal
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import deduplicate
from tablesync.plans.mysql import load_batch, stage_events
from tablesync.plans.replicas import Replicas, ReplicationConfig
from tablesync.session import run_concurrently
from tablesync.sinks.workspace import stage, stage_measured, temporary_workspace
from tablesync.sources import binlog, gtid
from tablesync.sources.dialects import MySql
from tablesync.sources.snapshot import Snapshot, get_current_position
from tablesync.sources.terms import Term, event_epoch, register_new_terms

logger = logging.getLogger(__name__)

COMMIT = "xid"

_TRANSACTION_KEYS = ["server_uuid", "txn_no"]
# An unparsable GTID is tracked as the only transaction of a placeholder server, named with this prefix plus the GTID.
_UNREADABLE = "?"


def replicate_failovers(
    config: ReplicationConfig,
    destination: str,
    catalog: DataFrame,
    events: DataFrame,
    snapshot: Snapshot | None = None,
    *,
    start_gtid_set: str | None = None,
    capture_zone: str = "UTC",
    failbacks: bool = False,
) -> Replicas:
    """Runs one batch: loads any missing snapshots, then applies complete transactions that are not yet executed.

    A run is safe to retry after an interruption at any point, and is a no-op if there is no new data. Incomplete
    transactions are deferred to a later run. The tables also get `_server_uuid` and `_epoch` (the term number).

    Args:
        config: The schema, its tables and how to write them.
        destination: The directory for the tables and the job's checkpoint.
        catalog: The source's columns and keys; see `tablesync.sources.landed`.
        events: The landed CDC events. A commit must not land before the other events of its transaction.
        snapshot: The landed export or live database; read only if a table has not been loaded yet.
        start_gtid_set: The executed GTID set before the snapshot. If omitted, it is queried from a live database.
        capture_zone: The time zone in which TIMESTAMP cells were written as text.
        failbacks: Declares, for this run and all later ones, that events land in read order. After a failback, the
            server then takes precedence over the intervening ones. Otherwise its events are treated as late-arriving.
    """
    replicas = Replicas(config, destination, catalog, MySql(capture_zone))
    loader = TransactionLoader(replicas, snapshot, start_gtid_set, failbacks)
    replicas.load_snapshots(snapshot)
    with temporary_workspace(replicas.spark):
        loader.load(events)
    replicas.publish()
    return replicas


class TransactionLoader:
    """Loads complete transactions into replicas, and checkpoints the executed GTID set and the server order.

    The first loader for a destination records the initial GTID set.
    """

    def __init__(
        self,
        replicas: Replicas,
        snapshot: Snapshot | None = None,
        start_gtid_set: str | None = None,
        failbacks: bool = False,
    ):
        self.replicas = replicas
        self._progress = replicas.own_table("executed_transactions")
        if replicas.own_table("position").state:
            raise ConfigurationError(
                f"{replicas.folder} was loaded from a log that names no servers; reset it first"
            )
        if not self._progress.exists:
            if start_gtid_set is None and replicas.awaits_first_snapshot():
                _, start_gtid_set = get_current_position(snapshot)
            self._progress.replace(
                gtid.parse_gtid_set(replicas.spark, start_gtid_set), {"terms": []}
            )
        if failbacks and not self._progress.state.get("failbacks"):
            self._progress.save_state({"failbacks": True})

    @property
    def terms(self) -> list[Term]:
        """The terms that record when each of the `servers` became the source."""
        return [Term(*term) for term in self._progress.state["terms"]]

    @property
    def servers(self) -> list[str]:
        """The servers read so far, in failover order."""
        return [term.server for term in self.terms]

    def executed(self) -> DataFrame:
        """Returns the executed GTID ranges, from which a reader can resume on any server; see `gtid.format_gtid_set`."""
        return self._progress.read(gtid.RANGES_SCHEMA).filter(
            ~F.col("server_uuid").startswith(_UNREADABLE)
        )

    def load(self, events: DataFrame) -> None:
        """Applies the new, complete transactions in `events`, writing the data before checkpointing the GTID set."""
        terms = register_new_terms(
            self.terms, events, self._progress.state.get("failbacks", False)
        )
        pending = self._unexecuted(events, terms)
        copies = pending.groupBy(*_TRANSACTION_KEYS, "epoch").agg(
            _has_commit(), F.min("landed_at").alias("landed_at")
        )
        first_copies = (
            copies.filter("is_whole")
            .groupBy(_TRANSACTION_KEYS)
            .agg(F.min(F.struct("epoch", "landed_at")).alias("copy"))
        )
        metric_exprs = {
            "count": F.count("*"),
            "since": F.min(F.unix_micros("landed_at")),
        }
        transactions, metrics = stage_measured(
            first_copies.select(*_TRANSACTION_KEYS, "copy.*"), "copies", **metric_exprs
        )
        if not metrics["count"]:
            if terms != self.terms:
                self._progress.save_state({"terms": terms})
            return

        # Unlike the join, this predicate is pushed down to Parquet, skipping files processed by earlier runs.
        recent_events = pending.filter(
            F.col("landed_at") >= F.timestamp_micros(F.lit(metrics["since"]))
        )
        row_events = recent_events.filter(
            binlog.is_row_event() & self.replicas.is_selected()
        )
        to_apply = skew_join(
            row_events, transactions, [*_TRANSACTION_KEYS, "epoch"], "left_semi"
        )
        tasks = [
            partial(stage_events, self.replicas, to_apply),
            partial(gtid.extend_set, self._progress.read(), transactions),
        ]
        batch, executed_gtids = run_concurrently(self.replicas.spark, tasks)
        server_uuid_expr = f"array({', '.join(literal(term.server) for term in terms)})[epoch] AS _server_uuid"
        load_batch(
            self.replicas,
            batch,
            f"transactions-{self._progress.version}",
            server_uuid_expr,
        )
        self._progress.replace(executed_gtids, {"terms": terms})
        logger.info(
            "Applied %d transactions to %s",
            metrics["count"],
            self.replicas.config.schema,
        )

    def unfinished(self, events: DataFrame) -> DataFrame:
        """Returns the deduplicated events of unexecuted transactions, which must be passed to `load` again."""
        pending = deduplicate(
            self._unexecuted(events, self.terms), ["lsn", "read_from", "epoch"]
        )
        return pending.withColumn("server_uuid", F.col("read_from")).select(
            events.columns
        )

    def _unexecuted(self, events: DataFrame, terms: list[Term]) -> DataFrame:
        return gtid.filter_unexecuted(
            _with_transaction_metadata(events, terms), self._progress.read()
        )


def transaction_copies(
    events: DataFrame, executed_gtids: DataFrame, failbacks: bool = False
) -> DataFrame:
    """Reports how replication starting from `executed_gtids` would treat each copy of a transaction in `events`.

    Returns the server's `epoch` and `server_uuid`, `gtid`, `first_lsn`, `event_count` and `fate`: already `executed`,
    `cut_off` (incomplete), `applied`, or `resent` by a later server. GTIDs with no complete copy are not replicated.
    """
    enriched_events = _with_transaction_metadata(
        events, register_new_terms([], events, failbacks)
    )
    copies = enriched_events.groupBy(*_TRANSACTION_KEYS, "epoch", "read_from").agg(
        F.min("lsn").alias("first_lsn"),
        F.count_distinct("lsn").alias("event_count"),
        _has_commit(),
    )
    copies = stage(copies, "copies")
    unexecuted = gtid.filter_unexecuted(copies, executed_gtids).groupBy(
        _TRANSACTION_KEYS
    )
    source_epochs = unexecuted.agg(
        F.expr("min(if(is_whole, epoch, NULL)) AS source"), F.lit(True).alias("is_new")
    )
    return copies.join(source_epochs, _TRANSACTION_KEYS, "left").selectExpr(
        "epoch",
        "read_from AS server_uuid",
        f"if(server_uuid LIKE '{_UNREADABLE}%', substr(server_uuid, 2), server_uuid || ':' || txn_no) AS gtid",
        "first_lsn",
        "event_count",
        """CASE WHEN is_new IS NULL THEN 'executed' WHEN NOT is_whole THEN 'cut_off'
            WHEN epoch = source THEN 'applied' ELSE 'resent' END AS fate""",
    )


def _has_commit() -> Column:
    return F.some(F.col("event_kind") == COMMIT).alias("is_whole")


def _with_transaction_metadata(events: DataFrame, terms: list[Term]) -> DataFrame:
    """Adds the epoch, LSN and parsed GTID. Renames the event's `server_uuid` to `read_from` and adds the GTID's."""
    parsed = gtid.with_gtid(
        binlog.with_lsn_in_range(events).withColumnRenamed("server_uuid", "read_from")
    )
    fallbacks = {
        "server_uuid": F.coalesce("server_uuid", F.concat(F.lit(_UNREADABLE), "gtid")),
        "txn_no": F.coalesce("txn_no", F.lit(1)),
    }
    return parsed.filter("gtid IS NOT NULL").withColumns(
        {**fallbacks, "epoch": event_epoch(terms, "read_from")}
    )
