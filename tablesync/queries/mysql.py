"""Queries that read, cast, audit and replicate the MySQL source."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cells import get_cell, format_non_null_cells
from tablesync.functions.geometry import decode_geometry, summarize_geojson
from tablesync.functions.json_values import (
    allow_duplicate_json_keys,
    get_json_text_field,
)
from tablesync.functions.positions import parse_binlog_position
from tablesync.operators import audit
from tablesync.operators.changes import to_change_rows, with_image, with_keys
from tablesync.operators.evolve import conform_to_schema
from tablesync.operators.typed import TableTypes, find_uncastable_cells
from tablesync.plans.failover import replicate_failovers, transaction_copies
from tablesync.plans.loads import WriteMode
from tablesync.plans.mysql import replicate_mysql
from tablesync.plans.replicas import Replicas, ReplicationConfig
from tablesync.queries.common import (
    SCRATCH_TABLES,
    cast_key_to_id,
    strip_system_prefix,
    save,
)
from tablesync.sinks.workspace import new_temp_path, stage
from tablesync.sources import binlog, gtid
from tablesync.sources.catalog import TABLE_ID, Catalog, TableSelection, is_table
from tablesync.sources.dialects import MySql
from tablesync.sources.landed import read_landed, read_saved_positions
from tablesync.sources.snapshot import read_exported_rows

MYSQL = MySql(capture_zone="Europe/Berlin")
FLEET = ReplicationConfig("fleet", exclude=SCRATCH_TABLES)
TRIP_TABLES = TableSelection(
    "fleet", include=["trips*", "?mp_*", "[a-d]*"], exclude=["trips_[!0-9]*", "tmp_*"]
)
FAILOVER_COLUMNS = (
    "_row_key string, _server_uuid string, _lsn bigint, _gtid string, email string, grade string, "
    "fare decimal(10,2), updated_at timestamp"
)


def _catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog(read_landed(spark, folder, "source_catalog"), MYSQL.db_kind)


def _read_events(
    spark: SparkSession, folder: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    events = read_landed(spark, folder, "binlog_events")
    return binlog.with_lsn_in_range(
        events, parse_binlog_position(start), parse_binlog_position(end)
    )


def _read_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    return to_change_rows(
        binlog.explode_row_changes(_read_events(spark, folder)), _catalog(spark, folder)
    )


def _place() -> list[Column]:
    return [F.col("lsn"), F.col("seq").alias("row_index")]


def _get_resume_gtid_set(positions: dict[str, str]) -> str:
    return positions.get(
        "mysql_last_gtid_set", positions.get("mysql_init_gtid_set", "")
    )


def _replicate(
    spark: SparkSession, folder: str, config: ReplicationConfig, **bounds: str | None
) -> Replicas:
    return replicate_mysql(
        config,
        new_temp_path(spark, "fleet"),
        read_landed(spark, folder, "source_catalog"),
        read_landed(spark, folder, "binlog_events"),
        (
            read_landed(spark, folder, "snapshot_rows")
            if config.initial_snapshots
            else None
        ),
        capture_zone=MYSQL.capture_zone,
        **bounds,
    )


def mysql_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Replicates the fleet schema and returns the main columns of every keyed table's current rows."""
    start = read_saved_positions(spark, folder).get("mysql_init_position")
    replica_rows = _replicate(spark, folder, FLEET, start=start).read_all(
        "_row_key string, _lsn bigint, email string, grade string, fare decimal(10,2), paid boolean, "
        "voucher string, updated_at timestamp",
        catalog_only=True,
    )
    return strip_system_prefix(replica_rows).filter("row_key IS NOT NULL")


def mysql_replicate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replicates the fleet schema in append-only mode and returns the main columns of every history row."""
    start = read_saved_positions(spark, folder).get("mysql_init_position")
    config = replace(FLEET, write_mode=WriteMode.APPEND_ONLY)
    history_rows = _replicate(spark, folder, config, start=start).read_all(
        "_row_key string, _op string, _lsn bigint, _seq int, _deleted_ts timestamp, email string, "
        "fare decimal(10,2), updated_at timestamp",
        catalog_only=True,
    )
    row_index = F.when(F.col("op") != "S", F.col("seq"))
    return (
        strip_system_prefix(history_rows)
        .withColumn("seq", row_index)
        .withColumnRenamed("seq", "row_index")
    )


def mysql_replicate_gtid(spark: SparkSession, folder: str) -> DataFrame:
    """Resumes fleet replication from the saved executed GTID set to the saved end position, without snapshots."""
    positions = read_saved_positions(spark, folder)
    config = ReplicationConfig("fleet", initial_snapshots=False)
    end = positions.get("mysql_end_position")
    replica_rows = _replicate(
        spark, folder, config, start_gtid_set=_get_resume_gtid_set(positions), end=end
    ).read_all(
        "_row_key string, _lsn bigint, _gtid string, email string, fare decimal(10,2), updated_at timestamp",
        catalog_only=True,
    )
    return strip_system_prefix(replica_rows).filter("row_key IS NOT NULL")


def mysql_failover_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Replicates the fleet schema from a multi-server capture and reports which server last changed each row."""
    inputs = (
        read_landed(spark, folder, name)
        for name in ("source_catalog", "failover_events", "snapshot_rows")
    )
    replicas = replicate_failovers(
        ReplicationConfig("fleet"),
        new_temp_path(spark, "fleet"),
        *inputs,
        start_gtid_set=read_saved_positions(spark, folder).get("mysql_init_gtid_set"),
        capture_zone=MYSQL.capture_zone,
    )
    return strip_system_prefix(
        replicas.read_all(FAILOVER_COLUMNS, catalog_only=True)
    ).filter("row_key IS NOT NULL")


def failover_transaction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classifies each transaction on each server as applied, redelivered, incomplete or older than the snapshot."""
    executed_gtids = gtid.parse_gtid_set(
        spark, read_saved_positions(spark, folder).get("mysql_init_gtid_set")
    )
    return transaction_copies(
        read_landed(spark, folder, "failover_events"), executed_gtids
    )


def mysql_spatial_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Replicates the zones table and summarizes each geometry, stored as GeoJSON with its SRID."""
    start = read_saved_positions(spark, folder).get("mysql_init_position")
    zones = _replicate(
        spark, folder, ReplicationConfig("fleet", include="zones"), start=start
    ).table("zones")
    zone_rows = zones.read(
        "_row_key string, _lsn bigint, _srid__shape int, shape string"
    )
    # Values that are not valid geometries are stored unchanged, with a null SRID.
    shapes = zone_rows.toDF("row_key", "lsn", "srid", "shape").withColumn(
        "geojson", F.expr("nvl2(srid, shape, NULL)")
    )
    return shapes.withColumns(summarize_geojson(F.col("geojson"))).select(
        "row_key",
        "lsn",
        "srid",
        "geometry_type",
        "geojson",
        "point_count",
        "min_x",
        "min_y",
        "max_x",
        "max_y",
    )


def binlog_change_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the row events between the saved start and end positions, across binlog file rotations."""
    positions = read_saved_positions(spark, folder)
    start = positions.get("mysql_last_position", positions.get("mysql_init_position"))
    events = binlog.deduplicate_row_events(
        binlog.prune_files(
            _read_events(spark, folder, start, positions.get("mysql_end_position"))
        ),
        "log_file",
        "log_pos",
        "event_kind",
        *TABLE_ID,
        F.timestamp_seconds("event_ts").alias("event_time"),
        binlog.row_count().alias("row_count"),
    )
    return events.select(
        "log_file", "log_pos", "lsn", "event_kind", *TABLE_ID, "event_time", "row_count"
    )


def binlog_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the row changes of all tables with their row keys and non-null column values."""
    rows = _read_change_rows(spark, folder)
    return rows.select(
        *_place(),
        "op",
        *TABLE_ID,
        "row_key",
        "deleted_ts",
        format_non_null_cells().alias("sent_cells"),
    )


def table_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filters row events to the fleet tables selected by the include and exclude globs."""
    selected = _read_events(spark, folder).filter(TRIP_TABLES.predicate())
    return binlog.deduplicate_row_events(
        selected, "log_file", "log_pos", "table_name", "event_kind"
    ).drop("lsn")


def gtid_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Returns the row events whose transaction is not in the saved executed GTID set."""
    executed_gtids = gtid.parse_gtid_set(
        spark, _get_resume_gtid_set(read_saved_positions(spark, folder))
    )
    events = gtid.with_gtid(
        _read_events(spark, folder).select("lsn", "gtid", "event_kind", "table_name")
    )
    pending = gtid.filter_unexecuted(events, executed_gtids)
    return binlog.deduplicate_row_events(
        pending, "server_uuid", "txn_no", "event_kind", "table_name"
    )


def gtid_executed_ranges(
    spark: SparkSession, folder: str, side_tables: str | None = None
) -> DataFrame:
    """Writes the executed GTID set to save after the run and returns its ranges with the gaps between them."""
    saved_gtids = gtid.parse_gtid_set(
        spark, read_saved_positions(spark, folder).get("mysql_last_gtid_set")
    )
    new_events = gtid.filter_unexecuted(
        gtid.with_gtid(_read_events(spark, folder).select("lsn", "gtid")), saved_gtids
    )
    ranges = save(gtid.extend_set(saved_gtids, new_events), "executed-ranges")
    save(gtid.format_gtid_set(ranges), "executed-set", side_tables)
    return ranges


def mysql_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the columns and types of every table schema version in the binlog."""
    return binlog.build_column_catalog(_read_events(spark, folder))


def mysql_typed_table(
    spark: SparkSession, folder: str, side_tables: str | None = None
) -> DataFrame:
    """Casts trip changes using each event's column descriptors and writes uncastable values to an error table."""
    events = _read_events(spark, folder).filter(is_table("fleet", "trips"))
    types = TableTypes.of_log(binlog.layouts(events), MYSQL)
    images = with_image(binlog.explode_row_changes(events)).select(
        *_place(), "event_kind", "layout_id", "cells"
    )
    images = stage(images, "trips")
    cast_errors = find_uncastable_cells(images, [types]).select(
        "lsn", "row_index", "column_name", "cell_text"
    )
    save(cast_errors, "unfit-cells", side_tables)
    typed = conform_to_schema(
        types.convert(images, "lsn", "row_index", "event_kind"),
        "lsn bigint, row_index int, event_kind string, id bigint, driver_id bigint, fare decimal(10,2), "
        "toll decimal(36,2), voucher string, distance double, paid boolean, trip_date date, waited string, "
        "started_at timestamp, updated_at timestamp, extras string, receipt binary",
    )
    allow_duplicate_json_keys(spark)
    via = get_json_text_field("extras", "via")
    return typed.withColumn("extras", via).withColumnRenamed("extras", "extras_via")


def geometry_to_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Converts the geometry in each change to the zones table to GeoJSON, with its SRID and bounding box."""
    images = with_image(
        binlog.explode_row_changes(
            _read_events(spark, folder).filter(is_table("fleet", "zones"))
        )
    )
    return images.withColumn("shape", decode_geometry(get_cell("shape"))).select(
        *_place(), "shape.*"
    )


def binlog_image_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Finds the changes whose before image shows that an earlier event is missing."""
    return audit.find_image_gaps(_read_change_rows(spark, folder)).withColumnRenamed(
        "seq", "row_index"
    )


def snapshot_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reports binlog changes already reflected in the snapshot, and the keys where the two are inconsistent."""
    catalog = _catalog(spark, folder)
    snapshot = read_landed(spark, folder, "snapshot_rows").filter(
        F.col("db_kind") == MYSQL.db_kind
    )
    events = _read_events(
        spark, folder, read_saved_positions(spark, folder).get("mysql_init_position")
    )
    return audit.measure_snapshot_overlap(
        catalog.keyed(snapshot),
        to_change_rows(binlog.explode_row_changes(events), catalog),
    )


def column_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the old and new value of every column changed by an update."""
    updates = binlog.explode_row_changes(
        _read_events(spark, folder).filter("event_kind = 'update'")
    )
    keyed_updates = with_keys(updates, _catalog(spark, folder)).withColumnRenamed(
        "new_key", "row_key"
    )
    column_changes = audit.explode_column_changes(keyed_updates)
    return column_changes.select(
        *_place(),
        "column_name",
        *TABLE_ID,
        "row_key",
        "changed_at",
        "old_text",
        "new_text",
    )


def replica_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Finds orphaned trips whose `driver_id` has no matching driver at the end of the binlog."""
    catalog = _catalog(spark, folder)
    snapshot = read_landed(spark, folder, "snapshot_rows")
    events = _read_events(
        spark, folder, read_saved_positions(spark, folder).get("mysql_init_position")
    )

    def build_history(table: str, *columns: str) -> DataFrame:
        snapshot_rows = catalog.keyed(
            read_exported_rows(snapshot, MYSQL.db_kind, "fleet", table)
        )
        changes = to_change_rows(
            binlog.explode_row_changes(events.filter(is_table("fleet", table))), catalog
        )
        return audit.build_row_history(snapshot_rows, changes, columns)

    orphans = audit.find_orphans(
        build_history("trips", "driver_id"), build_history("drivers"), "driver_id"
    )
    return orphans.select(
        cast_key_to_id("row_key", "trip_id"),
        cast_key_to_id("driver_id"),
        "reason",
        "removed_lsn",
    )
