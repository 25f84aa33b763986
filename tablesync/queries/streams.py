"""Streaming jobs that replay their landed tables in several batches, restarting between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.plans.feed_tables import FeedTables
from tablesync.plans.loads import WriteMode
from tablesync.plans.replicas import Replicas, ReplicationConfig
from tablesync.queries.accounts import ACCOUNTS
from tablesync.queries.common import strip_system_prefix
from tablesync.queries.mysql import FAILOVER_COLUMNS, MYSQL
from tablesync.queries.postgres import POSTGRES
from tablesync.sinks.table import Table
from tablesync.sinks.workspace import new_temp_path
from tablesync.sources.feeds import GITHUB
from tablesync.sources.landed import read_landed, read_saved_positions
from tablesync.streaming import rates
from tablesync.streaming.backfill import backfill
from tablesync.streaming.pages import stream_pages
from tablesync.streaming.replica import Totals, stream_replica
from tablesync.streaming.replication import (
    stream_failovers,
    stream_mysql,
    stream_postgres,
)

PLAN_TOTALS = Totals(group="plan_name", measure="balance", sum_type="decimal(38,2)")

# SQL expressions that sort each table's rows in arrival order.
_ARRIVAL_ORDER = {
    "pg_frames": "seq",
    "binlog_events": "unix_micros(landed_at)",
    "failover_events": "unix_micros(landed_at)",
    "account_changes": "unix_micros(landed_at)",
    "github_pages": "unix_micros(fetched_at)",
}


def _run_backfill(
    spark: SparkSession,
    folder: str,
    name: str,
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    backfill(
        read_landed(spark, folder, name), name, F.expr(_ARRIVAL_ORDER[name]), start
    )


def _stream_accounts(
    spark: SparkSession, folder: str, totals: Totals | None = None
) -> str:
    snapshot = read_landed(spark, folder, "account_snapshot")
    destination = new_temp_path(spark, "accounts")

    def start_query(changes: DataFrame) -> StreamingQuery:
        return stream_replica(changes, snapshot, ACCOUNTS, destination, totals)

    _run_backfill(spark, folder, "account_changes", start_query)
    return destination


def stream_pg_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Replicates the shop schema from a stream of pgoutput frames and returns the keyed tables' main columns."""
    catalog = read_landed(spark, folder, "source_catalog")
    snapshot = read_landed(spark, folder, "snapshot_rows")
    replicas = Replicas(
        ReplicationConfig("shop"), new_temp_path(spark, "shop"), catalog, POSTGRES
    )
    _run_backfill(
        spark,
        folder,
        "pg_frames",
        lambda frames: stream_postgres(frames, replicas, snapshot),
    )
    replica_rows = replicas.read_all(
        "_row_key string, _lsn bigint, email string, notes string, amount decimal(12,2), quantity bigint",
        catalog_only=True,
    )
    return strip_system_prefix(replica_rows).filter("row_key IS NOT NULL")


def stream_mysql_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the fleet schema's binlog events into append-only history tables and returns their main columns."""
    config = ReplicationConfig(
        "fleet",
        write_mode=WriteMode.APPEND_ONLY,
        initial_snapshots=False,
        fill_tombstones=False,
    )
    catalog = read_landed(spark, folder, "source_catalog")
    replicas = Replicas(config, new_temp_path(spark, "fleet"), catalog, MYSQL)
    start = read_saved_positions(spark, folder).get("mysql_init_position")
    _run_backfill(
        spark,
        folder,
        "binlog_events",
        lambda events: stream_mysql(events, replicas, start=start),
    )
    history_rows = replicas.read_all(
        "_lsn bigint, _seq int, _op string, _row_key string, _deleted_ts timestamp, email string, "
        "fare decimal(10,2), updated_at timestamp"
    )
    return strip_system_prefix(history_rows).selectExpr(
        "lsn", "seq AS row_index", "op", "* EXCEPT (lsn, seq, op)"
    )


def stream_mysql_gtid(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the fleet schema, resuming from the saved executed GTID set, and counts the rows written per event."""
    config = ReplicationConfig(
        "fleet", write_mode=WriteMode.APPEND_ONLY, initial_snapshots=False
    )
    replicas = Replicas(
        config,
        new_temp_path(spark, "fleet"),
        read_landed(spark, folder, "source_catalog"),
        MYSQL,
    )
    gtid_set = read_saved_positions(spark, folder).get("mysql_last_gtid_set", "")
    _run_backfill(
        spark,
        folder,
        "binlog_events",
        lambda events: stream_mysql(events, replicas, start_gtid_set=gtid_set),
    )
    history_rows = strip_system_prefix(
        replicas.read_all("_lsn bigint, _seq bigint, _op string, _gtid string")
    )
    counts = F.expr("count(DISTINCT seq) AS row_changes"), F.expr(
        "count_if(op != 'D') AS new_images"
    )
    return history_rows.groupBy("table_name", "lsn", "gtid").agg(*counts)


def stream_mysql_failover(spark: SparkSession, folder: str) -> DataFrame:
    """Replicates the fleet schema from a stream that spans failovers and splits transactions across batches."""
    catalog, snapshot = (
        read_landed(spark, folder, name) for name in ("source_catalog", "snapshot_rows")
    )
    replicas = Replicas(
        ReplicationConfig("fleet"), new_temp_path(spark, "fleet"), catalog, MYSQL
    )
    gtid_set = read_saved_positions(spark, folder).get("mysql_init_gtid_set")

    def start_query(events: DataFrame) -> StreamingQuery:
        return stream_failovers(events, replicas, snapshot, start_gtid_set=gtid_set)

    _run_backfill(spark, folder, "failover_events", start_query)
    return strip_system_prefix(
        replicas.read_all(FAILOVER_COLUMNS, catalog_only=True)
    ).filter("row_key IS NOT NULL")


def stream_cdc_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merges late, out-of-order and duplicate CDC events into the accounts replica, using soft deletes."""
    replica = Table(spark, f"{_stream_accounts(spark, folder)}/replica")
    return replica.read().select(
        *ACCOUNTS.keys, *ACCOUNTS.values, *ACCOUNTS.order, "deleted_ts"
    )


def stream_replica_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintains the account count and total balance per plan from the change stream."""
    totals = Table(spark, f"{_stream_accounts(spark, folder, PLAN_TOTALS)}/totals")
    return totals.read().selectExpr(
        "plan_name",
        "row_count AS account_count",
        "value_count AS balance_count",
        "value_sum AS balance_sum",
    )


def stream_change_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monitors the hourly change volume and ingestion lag of every MySQL table."""
    destination = new_temp_path(spark, "change-rates")
    _run_backfill(
        spark,
        folder,
        "binlog_events",
        lambda events: rates.stream_change_rates(events, destination),
    )
    return Table(spark, f"{destination}/hours").read(
        "schema_name string, table_name string, hour_start timestamp, event_count bigint, "
        "rows_written bigint, rows_updated bigint, rows_deleted bigint, max_delay_us bigint"
    )


def stream_page_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts GitHub records from a stream of API pages and returns each record with its source response ID."""
    tables = FeedTables(spark, new_temp_path(spark, "github"), GITHUB)
    _run_backfill(
        spark, folder, "github_pages", lambda pages: stream_pages(pages, tables)
    )
    records = tables.read_all(
        "_record_key string, _sync_no int, _response_id bigint, _repo string, status string, state string, "
        "_cursor_time timestamp"
    )
    return (
        strip_system_prefix(records)
        .withColumn("state", F.coalesce("status", "state"))
        .drop("status")
    )
