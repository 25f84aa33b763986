"""Streaming replication from PostgreSQL frames and MySQL binlog events."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.plans.failover import TransactionLoader
from tablesync.plans.mysql import (
    ResumePoint,
    extract_events,
    load_batch,
    save_start_position,
    stage_events,
)
from tablesync.plans.postgres import FRAME, LogLoader
from tablesync.plans.replicas import Replicas
from tablesync.session import collect_metadata
from tablesync.sources import binlog
from tablesync.sources.catalog import Catalog
from tablesync.sources.snapshot import Snapshot
from tablesync.streaming.batches import start_batches

logger = logging.getLogger(__name__)

# Returns the source database's current catalog on each call.
CatalogReader = Callable[[], DataFrame]


def stream_postgres(
    frames: DataFrame,
    replicas: Replicas,
    snapshot: Snapshot | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load any missing snapshots, then apply frames that arrive in `seq` order with arbitrary batch boundaries.

    Frames after a batch's last Commit are buffered in a table and prepended to the next batch, so an open
    transaction is deferred until it completes.
    """
    LogLoader(replicas).start_before(snapshot)
    replicas.load_snapshots(snapshot)
    replicas.publish()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        loader = LogLoader(replicas)
        buffer_table = replicas.own_table("waiting_frames")
        buffered_df = buffer_table.read(FRAME)
        incoming_df = batch_df.select(buffered_df.columns)
        pending_df = buffered_df.unionByName(incoming_df)
        if extracted := loader.extract(pending_df):
            loader.load(extracted)
            buffer_table.replace(
                pending_df.filter(F.col("seq") > loader.position.settled_seq)
            )
        else:
            buffer_table.append(incoming_df)
        replicas.publish()

    return start_batches(frames, f"{replicas.folder}/checkpoint", process_batch, every)


def stream_mysql(
    events: DataFrame,
    replicas: Replicas,
    snapshot: Snapshot | None = None,
    every: str | None = None,
    start: str | None = None,
    read_catalog: CatalogReader | None = None,
    start_gtid_set: str | None = None,
) -> StreamingQuery:
    """Load any missing snapshots, then apply each row event after binlog position `start` exactly once.

    Events may be duplicated or arrive out of order. Each batch is deduplicated against the stored files that
    overlap its position range, which avoids unbounded streaming state.

    If `start_gtid_set` is passed here or was passed to an earlier `replicate_mysql` run, progress is tracked by GTID.
    The stream shares that job's executed GTID set, so either can resume from the other. This mode supports failover:
    redelivered transactions are skipped, and the new server's changes take precedence. Complete transactions may still
    arrive in any order, but one that spans batches must arrive in order and not be interleaved with another.

    Tables created while the stream is running start empty. On a table's first change, its key is looked up with
    `read_catalog` and fixed permanently. Tables that have no key or are not found are stored as change history.
    """
    resume_point = ResumePoint(
        **save_start_position(replicas, snapshot, start, start_gtid_set).state
    )
    replicas.load_snapshots(snapshot)
    replicas.publish()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _register_new_tables(replicas, batch_df, read_catalog)
        load_id = f"batch-{batch_id}"
        position_table = replicas.own_table("position")
        if not resume_point.by_gtid:
            load_batch(replicas, stage_events(replicas, batch_df), load_id)
        elif extracted := extract_events(
            replicas, batch_df, position_table, just_landed=True
        ):
            load_batch(replicas, extracted.batch, load_id)
            extracted.point.save(position_table, extracted.executed)
        replicas.publish()

    # The executed GTID set must also include transactions on excluded tables.
    selected_df = binlog.with_lsn_in_range(events)
    if not resume_point.by_gtid:
        selected_df = binlog.with_lsn_in_range(
            events.filter(replicas.config.selection.predicate()), after=resume_point.lsn
        )
    return start_batches(
        selected_df, f"{replicas.folder}/checkpoint", process_batch, every
    )


def stream_failovers(
    events: DataFrame,
    replicas: Replicas,
    snapshot: Snapshot | None = None,
    every: str | None = None,
    start_gtid_set: str | None = None,
    read_catalog: CatalogReader | None = None,
    failbacks: bool = False,
) -> StreamingQuery:
    """Run the streaming equivalent of `replicate_failovers`, resuming from the same executed GTID set.

    A transaction's events are buffered in a table until one copy of it is complete. New tables are registered as in
    `stream_mysql`.
    """
    TransactionLoader(replicas, snapshot, start_gtid_set, failbacks)
    replicas.load_snapshots(snapshot)
    replicas.publish()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        loader = TransactionLoader(replicas)
        buffer_table = replicas.own_table("waiting_events")
        pending_df = buffer_table.read(batch_df.schema).unionByName(batch_df)
        _register_new_tables(replicas, batch_df, read_catalog)
        loader.load(pending_df)
        buffer_table.replace(loader.unfinished(pending_df))
        replicas.publish()

    return start_batches(events, f"{replicas.folder}/checkpoint", process_batch, every)


def _register_new_tables(
    replicas: Replicas, events: DataFrame, read_catalog: CatalogReader | None
) -> None:
    """Save the key columns of newly discovered tables before any of their rows are written."""
    if read_catalog is None:
        return
    row_events_df = events.filter(
        replicas.is_selected() & binlog.is_row_event() & (binlog.row_count() > 0)
    )
    changed_tables = {
        name
        for (name,) in collect_metadata(
            row_events_df.select("table_name").distinct(), "tables"
        )
    }
    if new_tables := sorted(
        changed_tables.difference(replicas.sources, replicas.unlisted())
    ):
        catalog_tables = Catalog(read_catalog(), replicas.dialect.db_kind).find(
            replicas.config.schema, new_tables
        )
        keys_by_table = {name: [] for name in new_tables} | {
            table.name: table.key for table in catalog_tables
        }
        logger.info(
            "Taking up tables of %s with the keys %s",
            replicas.config.schema,
            keys_by_table,
        )
        replicas.adopt(keys_by_table, catalog_tables)
