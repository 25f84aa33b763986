"""Resumable replication of a MySQL schema from a snapshot and its landed binlog."""

import logging
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.errors import ConfigurationError
from tablesync.functions.expressions import MIN_LONG
from tablesync.functions.positions import in_range, parse_binlog_position
from tablesync.operators.changes import to_change_rows
from tablesync.operators.joins import skew_join
from tablesync.operators.routing import (
    ChangeBatch,
    EpochPosition,
    route,
    split_by_table,
)
from tablesync.plans.replicas import Replicas, ReplicationConfig
from tablesync.session import run_concurrently
from tablesync.sinks.table import Table
from tablesync.sinks.workspace import temporary_workspace
from tablesync.sources import binlog, epochs, gtid
from tablesync.sources.dialects import MySql
from tablesync.sources.snapshot import Snapshot, get_current_position

logger = logging.getLogger(__name__)


def replicate_mysql(
    config: ReplicationConfig,
    destination: str,
    catalog: DataFrame,
    events: DataFrame,
    snapshot: Snapshot | None = None,
    *,
    start: str | None = None,
    start_gtid_set: str | None = None,
    end: str | None = None,
    capture_zone: str = "UTC",
) -> Replicas:
    """Run one replication pass: load any missing snapshots, then apply new row events.

    The first run records the pre-snapshot binlog position; later runs resume from the saved checkpoint.
    A run can be interrupted at any point and retried, and is a no-op if there is no new data.

    Args:
        config: The source schema, table selection and write options.
        destination: The folder for the target tables and the job's checkpoint.
        catalog: The source's columns and keys; see `tablesync.sources.landed`.
        events: The landed binlog events.
        snapshot: The landed export or the live database; only read for tables that are not yet loaded.
        start: The pre-snapshot binlog position, such as `binlog.000003:157`. If this and `start_gtid_set`
            are omitted, both are queried from the live database.
        start_gtid_set: The pre-snapshot executed GTID set. If given, the job resumes by GTID instead of by
            file and offset, since GTIDs stay valid across a failover. A new server's changes take precedence
            even if its binlog restarts at a lower position; see `tablesync.sources.epochs`.
        end: The last binlog position to load in this run.
        capture_zone: The time zone in which TIMESTAMP values were formatted as text.
    """
    replicas = Replicas(config, destination, catalog, MySql(capture_zone))
    progress = save_start_position(replicas, snapshot, start, start_gtid_set)
    with temporary_workspace(replicas.spark):
        log = binlog.with_lsn_in_range(events, until=parse_binlog_position(end))
        tasks = [
            partial(extract_events, replicas, log, progress),
            partial(replicas.load_snapshots, snapshot),
        ]
        extracted, _ = run_concurrently(replicas.spark, tasks)
        if extracted:
            load_batch(replicas, extracted.batch, f"log-{extracted.point.lsn}")
            extracted.point.save(progress, extracted.executed)
            logger.info("Loaded %s up to %s", config.schema, extracted.point.position)
    replicas.publish()
    return replicas


def save_start_position(
    replicas: Replicas,
    snapshot: Snapshot | None,
    start: str | None,
    start_gtid_set: str | None = None,
) -> Table:
    """Saves where the log stood before the snapshot, unless an earlier run did, and returns the position table."""
    progress = replicas.own_table("position")
    if not progress.state:
        if replicas.own_table("executed_transactions").exists:
            raise ConfigurationError(
                f"{replicas.folder} was loaded from a log that names its servers; reset it first"
            )
        if (
            start is None
            and start_gtid_set is None
            and replicas.awaits_first_snapshot()
        ):
            start, start_gtid_set = get_current_position(snapshot)
        checkpoint = ResumePoint(start, by_gtid=start_gtid_set is not None, start=start)
        checkpoint.save(progress, gtid.parse_gtid_set(replicas.spark, start_gtid_set))
    return progress


@dataclass(frozen=True)
class ResumePoint:
    """A checkpoint recording how far the binlog has been loaded.

    Attributes:
        position: The position of the last loaded event, as `file:offset`.
        by_gtid: Whether the job resumes from its executed GTID set, stored as rows in the checkpoint table.
        last_gtid: The GTID of the previous run's final transaction, which may have only partially landed.
        servers: The epoch and event range of each server; see `epochs.Server`.
        epoch: The epoch that `position` belongs to.
        last_landed: The `gtid`, `log_file` and `log_pos` of the most recently landed event. Its transaction may also
            be incomplete, and precedes `position` if it arrived late.
        start: The pre-snapshot binlog position, if provided.
    """

    position: str | None = None
    by_gtid: bool = False
    last_gtid: str | None = None
    servers: dict[str, list[int]] = field(default_factory=dict)
    epoch: int = 0
    last_landed: dict | None = None
    start: str | None = None

    def __post_init__(self):
        parse_binlog_position(self.position)

    @property
    def lsn(self) -> int | None:
        """The binlog position as a log sequence number."""
        return parse_binlog_position(self.position)

    def save(self, progress: Table, executed_gtids: DataFrame | None) -> None:
        """Save the checkpoint and its executed GTID set in a single write."""
        if self.by_gtid:
            progress.replace(executed_gtids, asdict(self))
        else:
            progress.save_state(asdict(self))


@dataclass(frozen=True)
class Extract:
    """One run's new events, staged by table, with the resulting checkpoint and executed GTID set."""

    batch: ChangeBatch
    point: ResumePoint
    executed: DataFrame | None


def extract_events(
    replicas: Replicas, log: DataFrame, progress: Table, just_landed: bool = False
) -> Extract | None:
    """Stage the events after the checkpoint, or return None if there are none. `log` must have an `lsn` column.

    Set `just_landed` if all events are newly landed; in GTID mode this also includes late-arriving anonymous events.
    """
    checkpoint = ResumePoint(**progress.state)
    is_after_checkpoint = in_range(F.col("lsn"), checkpoint.lsn, None)
    log_order = F.col("lsn")
    pending_df = log.filter(is_after_checkpoint)
    if checkpoint.by_gtid:
        gtid_events_df = gtid.with_gtid(log)
        unexecuted_df = gtid.filter_unexecuted(gtid_events_df, progress.read())
        servers = epochs.register_new_servers(
            {
                uuid: epochs.Server(*values)
                for uuid, values in checkpoint.servers.items()
            },
            unexecuted_df,
        )
        epoch = epochs.event_epoch(servers)
        is_after_checkpoint = (F.col("epoch") > checkpoint.epoch) | (
            (F.col("epoch") == checkpoint.epoch) & is_after_checkpoint
        )
        log_order = F.struct("epoch", "lsn")
        checkpoint = replace(
            checkpoint,
            servers=servers,
            epoch=max((server.epoch for server in servers.values()), default=0),
        )
        # Transactions missing from the executed GTID set are new regardless of position. Anonymous events and
        # the remainder of the previous run's final transaction can only be selected by position.
        is_after_start = (F.col("epoch") > 0) | in_range(
            F.col("lsn"), parse_binlog_position(checkpoint.start), None
        )
        is_new = F.isnotnull("txn_no") | (
            is_after_start if just_landed else is_after_checkpoint
        )
        is_txn_remainder = (
            is_after_checkpoint & (F.col("gtid") == checkpoint.last_gtid)
        ) | _is_later_in_transaction(checkpoint.last_landed)
        new_df = unexecuted_df.withColumn("epoch", epoch).filter(is_new)
        pending_df = new_df.unionByName(
            gtid_events_df.withColumn("epoch", epoch).filter(is_txn_remainder)
        )

    arrival_order = F.when(F.isnotnull("gtid"), F.struct("landed_at", log_order))
    bounds = pending_df.agg(
        F.min("log_file").alias("first_file"),
        F.max("log_file").alias("last_file"),
        F.max_by(
            F.concat_ws(":", "log_file", "log_pos"),
            F.when(is_after_checkpoint, log_order),
        ).alias("position"),
        F.max_by(
            "gtid", F.when(is_after_checkpoint & F.isnotnull("gtid"), log_order)
        ).alias("last_gtid"),
        F.max_by(F.struct("gtid", "log_file", "log_pos"), arrival_order).alias(
            "last_landed"
        ),
    ).first()
    if bounds.first_file is None:
        return None
    # Unlike a filter on the computed position, this predicate is pushed down to Parquet to skip older log files.
    in_file_range = F.col("log_file").between(bounds.first_file, bounds.last_file)

    def extend_gtid_set() -> DataFrame | None:
        return (
            gtid.extend_set(progress.read(), new_df.filter(in_file_range))
            if checkpoint.by_gtid
            else None
        )

    stage_batch = partial(
        stage_events,
        replicas,
        pending_df.filter(in_file_range & replicas.is_selected()),
    )
    batch, executed_gtids = run_concurrently(
        replicas.spark, [stage_batch, extend_gtid_set]
    )
    bounds_dict = bounds.asDict(recursive=True)
    checkpoint_updates = {
        name: bounds_dict[name]
        for name in ("position", "last_gtid", "last_landed")
        if bounds_dict[name] is not None
    }
    return Extract(batch, replace(checkpoint, **checkpoint_updates), executed_gtids)


def _is_later_in_transaction(event: dict | None) -> Column:
    """Match later events in the same transaction. Transactions never span files, so a copy elsewhere is a replay."""
    if event is None:
        return F.lit(False)
    is_same_txn_and_file = (F.col("gtid") == event["gtid"]) & (
        F.col("log_file") == event["log_file"]
    )
    return is_same_txn_and_file & (F.col("log_pos") > event["log_pos"])


def stage_events(replicas: Replicas, events: DataFrame) -> ChangeBatch:
    """Convert binlog events with LSNs to change rows and stage them by table."""
    changes_df = to_change_rows(binlog.explode_row_changes(events), replicas.catalog)
    changes_df = changes_df.drop(
        "old_cells", "column_names", "changed_at", "event_kind"
    )
    stage_rows = partial(route, changes_df, "changes", len(replicas.sources))
    routed_df, layouts = run_concurrently(
        replicas.spark, [stage_rows, partial(binlog.layouts, events)]
    )
    return split_by_table(routed_df, layouts)


def load_batch(
    replicas: Replicas, batch: ChangeBatch, load_id: str, *extra_exprs: str
) -> None:
    """Load each staged event exactly once, even if late or redelivered, adding the SQL `extra_exprs` as columns."""
    replicas.load_changes(
        batch, load_id, _StoredPositionGuard(batch), ["gtid AS _gtid", *extra_exprs]
    )


@dataclass(frozen=True)
class _StoredPositionGuard:
    """A replay guard that deduplicates against the log positions in the target table, avoiding unbounded state."""

    batch: ChangeBatch

    def unloaded(self, df: DataFrame, table: Table) -> DataFrame:
        if self._last_place(table) < self.batch.first:
            return df
        join_keys = ["lsn", "epoch"] if "epoch" in df.columns else ["lsn"]
        loaded_positions_df = (
            table.read("_lsn bigint, _epoch int")
            .toDF("lsn", "epoch")
            .fillna(0, ["epoch"])
        )
        overlap_df = loaded_positions_df.filter(
            F.col("lsn").between(self.batch.first_lsn, self.batch.last_lsn)
        )
        return skew_join(
            df, overlap_df.select(join_keys).distinct(), join_keys, "left_anti"
        )

    def state_after(self, table: Table) -> dict:
        return {"last_place": max(self._last_place(table), self.batch.last)}

    @staticmethod
    def _last_place(table: Table) -> EpochPosition:
        return EpochPosition(*table.state.get("last_place", (0, MIN_LONG)))
