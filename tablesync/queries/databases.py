"""Jobs that span both source databases or reconcile the legacy mirror."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.positions import format_pg_lsn
from tablesync.operators import reconcile
from tablesync.operators.drift import list_schema_versions
from tablesync.operators.evolve import union_all
from tablesync.operators.merge import get_latest_rows_with_count
from tablesync.plans.loads import WriteMode
from tablesync.plans.replicas import ReplicationConfig
from tablesync.plans.routes import build_route_report, write_routes
from tablesync.plans.snapshots import load_report, snapshot_schema
from tablesync.queries.common import save
from tablesync.queries.mysql import FLEET, MYSQL
from tablesync.queries.postgres import POSTGRES, SHOP
from tablesync.session import run_concurrently
from tablesync.sinks.workspace import new_temp_path, stage
from tablesync.sources import binlog, pg_relations
from tablesync.sources.catalog import TABLE_ID, Catalog
from tablesync.sources.dialects import Dialect
from tablesync.sources.landed import read_landed
from tablesync.sources.postgres import FrameLog, get_last_commit

_NULL_CELL = r"\N"


def _catalog(spark: SparkSession, folder: str, dialect: Dialect) -> Catalog:
    return Catalog(read_landed(spark, folder, "source_catalog"), dialect.db_kind)


def _read_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    events = read_landed(spark, folder, "binlog_events")
    return read_landed(spark, folder, "pg_frames"), binlog.with_lsn_in_range(events)


def _with_db_kind(dialect: Dialect, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(dialect.db_kind).alias("db_kind"), "*")


def _build_comparison(
    spark: SparkSession, folder: str
) -> reconcile.SourceMirrorComparison:
    source = read_landed(spark, folder, "snapshot_rows")
    mirror = read_landed(spark, folder, "mirror_rows")
    return reconcile.SourceMirrorComparison(
        source, mirror, _catalog(spark, folder, POSTGRES), SHOP.schema
    )


def schema_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the shop and fleet schemas into typed tables and return a per-column load report."""
    catalog = read_landed(spark, folder, "source_catalog")
    snapshot = read_landed(spark, folder, "snapshot_rows")

    def load_schema(config: ReplicationConfig, dialect: Dialect) -> DataFrame:
        append_config = replace(config, write_mode=WriteMode.APPEND_ONLY)
        destination = new_temp_path(spark, config.schema)
        return load_report(
            snapshot_schema(append_config, destination, catalog, snapshot, dialect)
        )

    return union_all(
        run_concurrently(
            spark,
            [partial(load_schema, SHOP, POSTGRES), partial(load_schema, FLEET, MYSQL)],
        )
    )


def route_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Route both change logs into one table per source table and return the change counts for each."""
    frames, events = _read_logs(spark, folder)
    destination = new_temp_path(spark, "routes")

    def route_pg_frames() -> DataFrame:
        log = FrameLog(frames)
        catalog = _catalog(spark, folder, POSTGRES)
        tables = write_routes(
            log.committed_changes(), log.layouts, catalog, destination
        )
        return build_route_report(tables, catalog)

    def route_binlog_events() -> DataFrame:
        catalog = _catalog(spark, folder, MYSQL)
        tables = write_routes(
            binlog.explode_row_changes(events),
            binlog.layouts(events),
            catalog,
            destination,
        )
        return build_route_report(tables, catalog)

    return union_all(run_concurrently(spark, [route_pg_frames, route_binlog_events]))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the numbered schema versions of every table in both logs, with the changes in each version."""
    frames, events = _read_logs(spark, folder)
    relations = pg_relations.read_relations(frames)
    layout_occurrences = [
        _with_db_kind(POSTGRES, pg_relations.sightings(relations)),
        _with_db_kind(MYSQL, binlog.get_layout_occurrences(events)),
    ]
    layouts = [pg_relations.column_types(relations), binlog.get_column_types(events)]
    return list_schema_versions(
        union_all(layout_occurrences), union_all(layouts), ["db_kind", *TABLE_ID]
    )


def log_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log's high-water mark (resume position) as a numeric LSN and in the database's native format."""
    frames, events = _read_logs(spark, folder)
    last_commit = get_last_commit(frames).withColumn(
        "native_position", format_pg_lsn(F.col("lsn"))
    )
    native_position = F.max_by(F.concat_ws(":", "log_file", "log_pos"), "lsn").alias(
        "native_position"
    )
    last_event = events.agg(F.max("lsn").alias("lsn"), native_position)
    return union_all(
        [_with_db_kind(POSTGRES, last_commit), _with_db_kind(MYSQL, last_event)]
    ).filter("lsn IS NOT NULL")


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row for each key in the append-only mirror."""
    mirror = read_landed(spark, folder, "mirror_rows").withColumn(
        "schema_name", F.lit(SHOP.schema)
    )
    keyed_rows = (
        _catalog(spark, folder, POSTGRES).keyed(mirror).filter("row_key IS NOT NULL")
    )
    row_text = F.array_join("cells", "|", _NULL_CELL).alias("row_text")
    rows = keyed_rows.select("table_name", "row_key", "row_id", "load_no", row_text)
    latest_rows = get_latest_rows_with_count(
        rows, ["row_key", "table_name"], ["load_no", "row_id"], "versions"
    )
    return latest_rows.select(*rows.columns, "versions")


def replica_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the mirror against the shop schema export and return a per-table summary."""
    return _build_comparison(spark, folder).summary()


def replica_repair(
    spark: SparkSession, folder: str, side_tables: str | None = None
) -> DataFrame:
    """Write a repaired copy of the mirror and return the repairs applied."""
    compared_keys = stage(
        _build_comparison(spark, folder).compared_keys(), "compared-keys"
    )
    save(reconcile.apply_repairs(compared_keys), "repaired-mirror", side_tables)
    return reconcile.compute_repairs(compared_keys)
