"""Queries that decode, cast and replicate the PostgreSQL source."""

from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cells import get_cell, format_non_null_cells, unchanged_columns
from tablesync.functions.json_values import (
    allow_duplicate_json_keys,
    get_json_text_field,
)
from tablesync.functions.positions import parse_pg_position
from tablesync.functions.sql import literal
from tablesync.operators import audit, unchanged
from tablesync.operators.changes import to_change_rows, with_image
from tablesync.operators.evolve import conform_to_schema, union_all
from tablesync.operators.typed import SYSTEM_COLUMNS, TableTypes, find_uncastable_cells
from tablesync.plans.extracts import refresh_from_extracts
from tablesync.plans.histories import read_current_rows, fold_history
from tablesync.plans.loads import WriteMode
from tablesync.plans.postgres import replicate_postgres
from tablesync.plans.replicas import Replicas, ReplicationConfig
from tablesync.queries.common import (
    SCRATCH_TABLES,
    cast_key_to_id,
    new_table,
    strip_system_prefix,
    save,
)
from tablesync.session import run_concurrently
from tablesync.sinks.workspace import new_temp_path, stage
from tablesync.sources import pg_relations, pgoutput
from tablesync.sources.catalog import TABLE_ID, Catalog, is_table
from tablesync.sources.dialects import Postgres
from tablesync.sources.landed import read_landed, read_saved_positions
from tablesync.sources.postgres import FrameLog, flag_resent, with_skip_reason
from tablesync.sources.snapshot import read_exported_rows, read_snapshot

POSTGRES = Postgres()
SHOP = ReplicationConfig("shop", exclude=SCRATCH_TABLES)
INVOICES = ("shop", "invoices")
BUYERS = ("shop", "buyers")
INVOICE_HINTS = {
    "amount": "decimal(8,1)",
    "quantity": "double",
    "due": "text",
    "tags": "array<bigint>",
}

_MAIN_COLUMNS = (
    "_row_key string, _lsn bigint, email string, notes string, tier string, amount decimal(12,2), "
    "quantity bigint, coupon string, updated_at timestamp"
)
_FROM_SNAPSHOT = ["'snapshot' AS origin", "row_id AS origin_id"]
_FROM_LOG = ["'log' AS origin", "seq AS origin_id"]


def _catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog(read_landed(spark, folder, "source_catalog"), POSTGRES.db_kind)


def _read_log(
    spark: SparkSession, folder: str, tables: Column | None = None
) -> FrameLog:
    return FrameLog(read_landed(spark, folder, "pg_frames"), tables)


def _read_saved_lsn_range(spark: SparkSession, folder: str) -> tuple[str, str | None]:
    positions = read_saved_positions(spark, folder)
    return positions.get("pg_last_commit", "0/0"), positions.get("pg_end")


def _new_images(log: FrameLog) -> DataFrame:
    changes = log.committed_changes().filter("op != 'D'")
    return changes.select("seq", "lsn", "layout_id", F.col("new_cells").alias("cells"))


def _replicate(
    spark: SparkSession,
    folder: str,
    config: ReplicationConfig,
    destination: str | None = None,
    **bounds: str | None,
) -> Replicas:
    catalog = read_landed(spark, folder, "source_catalog")
    frames = read_landed(spark, folder, "pg_frames")
    snapshot = (
        read_landed(spark, folder, "snapshot_rows")
        if config.initial_snapshots
        else None
    )
    return replicate_postgres(
        config,
        destination or new_temp_path(spark, "shop"),
        catalog,
        frames,
        snapshot,
        **bounds,
    )


def pg_replicate(spark: SparkSession, folder: str) -> DataFrame:
    """Replicates the shop schema and returns the main columns of every keyed table's current rows."""
    replica_rows = _replicate(spark, folder, SHOP).read_all(
        _MAIN_COLUMNS, catalog_only=True
    )
    return strip_system_prefix(replica_rows).filter("row_key IS NOT NULL")


def pg_replicate_mode_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Replicates the shop schema in three runs (append, merge, append) and returns its keyed tables' current rows.

    The runs stop at the saved commit LSN, the saved end LSN and the end of the log, respectively.
    """
    destination = new_temp_path(spark, "shop")
    modes = [WriteMode.APPEND_ONLY, WriteMode.MERGE, WriteMode.APPEND_ONLY]
    for mode, end in zip(modes, [*_read_saved_lsn_range(spark, folder), None]):
        replicas = _replicate(
            spark, folder, replace(SHOP, write_mode=mode), destination, end=end
        )
    tables = (
        conform_to_schema(
            read_current_rows(replicas.table(name)), _MAIN_COLUMNS
        ).select(F.lit(name).alias("table_name"), "*")
        for name in replicas.sources
    )
    return strip_system_prefix(union_all(tables)).filter("row_key IS NOT NULL")


def pg_history_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Appends shop history up to the saved commit LSN, compacts it into replicas and merges the remaining changes."""
    destination, (saved_lsn, _) = new_temp_path(spark, "shop"), _read_saved_lsn_range(
        spark, folder
    )
    append_config = replace(SHOP, write_mode=WriteMode.APPEND_ONLY)
    histories = _replicate(spark, folder, append_config, destination, end=saved_lsn)
    run_concurrently(
        spark,
        [partial(fold_history, histories.table(name)) for name in histories.sources],
    )
    replica_rows = _replicate(spark, folder, SHOP, destination).read_all(
        _MAIN_COLUMNS, catalog_only=True
    )
    return strip_system_prefix(replica_rows).filter("row_key IS NOT NULL")


def pg_replicate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replicates the shop schema in append-only mode and returns the main columns of every history row."""
    history_rows = _replicate(
        spark, folder, replace(SHOP, write_mode=WriteMode.APPEND_ONLY)
    ).read_all(
        "_row_key string, _op string, _lsn bigint, _deleted_ts timestamp, email string, "
        "amount decimal(12,2), quantity bigint, updated_at timestamp",
        catalog_only=True,
    )
    return strip_system_prefix(history_rows)


def pg_replicate_log_only(spark: SparkSession, folder: str) -> DataFrame:
    """Resumes replication of buyers and stock over the saved LSN range, without snapshots."""
    start, end = _read_saved_lsn_range(spark, folder)
    config = ReplicationConfig(
        "shop", include=["buyers", "sto?k"], initial_snapshots=False
    )
    replica_rows = _replicate(spark, folder, config, start=start, end=end).read_all(
        "_row_key string, _lsn bigint, email string, notes string, quantity bigint, updated_at timestamp",
        catalog_only=True,
    )
    return strip_system_prefix(replica_rows).filter("row_key IS NOT NULL")


def publish_dataset(
    spark: SparkSession, folder: str, dataset: str | None = None
) -> DataFrame:
    """Replicates the shop schema into a dataset in three runs and computes statistics on its SQL views after each.

    The runs load the snapshot, the log up to the saved commit LSN, and the rest of the log.
    A unique dataset name is generated by default.
    """
    config = ReplicationConfig(
        "shop", fill_tombstones=False, dataset=dataset or f"shop_{uuid4().hex}"
    )
    inputs = [
        read_landed(spark, folder, name)
        for name in ("source_catalog", "pg_frames", "snapshot_rows")
    ]
    destination, (saved_lsn, _), run_stats = (
        new_temp_path(spark, "shop"),
        _read_saved_lsn_range(spark, folder),
        [],
    )
    for run_no, end in enumerate(["0/0", saved_lsn, None], 1):
        replicas = replicate_postgres(config, destination, *inputs, end=end)
        table_stats = (
            _compute_table_stats(spark, name, replicas.sql_name(name))
            for name in replicas.sources
        )
        run_stats.append(
            stage(
                union_all(table_stats).select(F.lit(run_no).alias("run_no"), "*"),
                "figures",
            )
        )
    return union_all(run_stats)


def _compute_table_stats(spark: SparkSession, table: str, view: str) -> DataFrame:
    view_columns = spark.table(view).columns
    email, amount, quantity = (
        name if name in view_columns else "NULL"
        for name in ("email", "amount", "quantity")
    )
    column_names = ",".join(sorted(set(view_columns).difference(SYSTEM_COLUMNS)))
    return spark.sql(f"""
        SELECT {literal(table)} AS table_name, count(*) AS row_count, {literal(column_names)} AS column_names,
            max(_lsn) AS max_lsn, count(DISTINCT {email}) AS email_count,
            cast(sum({amount}) AS decimal(38, 2)) AS amount_sum, bigint(sum({quantity})) AS quantity_sum
        FROM {view}""")


def extract_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrites each shop table with its latest complete extract and returns the main columns."""
    catalog, files, rows = (
        read_landed(spark, folder, n)
        for n in ("source_catalog", "extract_files", "extract_rows")
    )
    replicas = Replicas(
        ReplicationConfig("shop"), new_temp_path(spark, "shop"), catalog, POSTGRES
    )
    refresh_from_extracts(replicas, files, rows)
    schema = "_row_id bigint, _extract_no int, _load_no int, email string, amount decimal(12,2), quantity bigint"
    return strip_system_prefix(replicas.read_all(schema))


def pgoutput_decode(
    spark: SparkSession, folder: str, side_tables: str | None = None
) -> DataFrame:
    """Decodes pgoutput frames. Malformed and skipped frames are written to separate partitions and counted."""
    is_decoded = F.isnull("defect")
    decoded = pgoutput.decode_frames(read_landed(spark, folder, "pg_frames")).select(
        "seq",
        "tag",
        "xid",
        "message_lsn",
        "commit_ts",
        "relation_id",
        F.concat("schema_name", F.lit("."), "table_name").alias("relation_name"),
        "old_kind",
        pgoutput.format_image("old_cells", "old_unchanged").alias("old_cells"),
        pgoutput.format_image("new_cells", "new_unchanged").alias("new_cells"),
        F.when(~is_decoded, F.col("payload")).alias("payload"),
        F.coalesce("defect", F.lit("decoded")).alias("outcome"),
    )
    frames = stage(decoded, "frames", partition_by="outcome")
    save(
        frames.filter("outcome != 'decoded'").groupBy("outcome", "tag").count(),
        "passed-over-frames",
        side_tables,
    )
    return frames.filter("outcome = 'decoded'").drop("payload", "outcome")


def pg_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the columns and types of every table schema version in the log."""
    return pg_relations.build_column_catalog(
        pg_relations.read_relations(read_landed(spark, folder, "pg_frames"))
    )


def txn_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Adds the transaction ID, commit timestamp and LSN to each change, for complete transactions only."""
    return _read_log(spark, folder).stamped_changes()


def relation_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of joins each change frame to the latest preceding Relation message for its table."""
    column_names = F.array_join("column_names", ",").alias("column_names")
    changes = _read_log(spark, folder).described_changes()
    return changes.select("seq", "relation_id", "relation_seq", *TABLE_ID, column_names)


def pg_change_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the changes committed within the saved LSN range."""
    start_lsn, end_lsn = map(parse_pg_position, _read_saved_lsn_range(spark, folder))
    changes = FrameLog(
        read_landed(spark, folder, "pg_frames"), after=start_lsn, until=end_lsn
    ).committed_frames()
    return changes.select("seq", "lsn", "commit_lsn", "tag", *TABLE_ID)


def pg_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the committed changes of all tables with their row keys and non-null column values."""
    return to_change_rows(
        _read_log(spark, folder).committed_changes(), _catalog(spark, folder)
    ).select(
        "seq",
        "op",
        "lsn",
        *TABLE_ID,
        "row_key",
        "deleted_ts",
        format_non_null_cells().alias("sent_cells"),
        F.concat_ws(",", unchanged_columns()).alias("unchanged_columns"),
    )


def pg_typed_table(
    spark: SparkSession, folder: str, side_tables: str | None = None
) -> DataFrame:
    """Casts invoice inserts and updates using their Relation messages; uncastable values go to an error table."""
    log = _read_log(spark, folder, is_table(*INVOICES))
    images = stage(_new_images(log), "invoices")
    types = TableTypes.of_log(log.layouts, POSTGRES)
    save(
        find_uncastable_cells(images, [types]).select(
            "seq", "lsn", "column_name", "cell_text"
        ),
        "unfit-cells",
        side_tables,
    )
    typed = conform_to_schema(
        types.convert(images, "seq", f"{types.unfit_count_sql} AS unfit_count"),
        "seq bigint, id bigint, buyer_id bigint, amount decimal(12,2), quantity bigint, rate double, "
        "weight string, settled boolean, due date, cutoff string, issued_at timestamp_ntz, details string, "
        "seal binary, tags string, updated_at timestamp, coupon string, channel string, unfit_count int",
    )
    allow_duplicate_json_keys(spark)
    via = get_json_text_field("details", "via")
    return typed.withColumn("details", via).withColumnRenamed("details", "details_via")


def tombstone_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Casts invoice changes, filling tombstones with placeholders to satisfy NOT NULL constraints."""
    log = _read_log(spark, folder, is_table(*INVOICES))
    types = TableTypes.of_log(log.layouts, POSTGRES)
    return conform_to_schema(
        types.convert(
            with_image(log.committed_changes()), "seq", "op", fill_tombstones=True
        ),
        "seq bigint, op string, id bigint, buyer_id bigint, amount decimal(12,2), rate double, "
        "coupon string, settled boolean, due date, cutoff string, details string, seal binary, "
        "updated_at timestamp",
    )


def pg_unchanged_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fills in unchanged TOAST values omitted from updates, using earlier changes or the snapshot."""
    catalog = _catalog(spark, folder)
    changes = to_change_rows(_read_log(spark, folder).committed_changes(), catalog)
    cells = unchanged.explode_unchanged_columns(
        stage(changes.drop("old_cells"), "changes")
    )
    snapshot = read_landed(spark, folder, "snapshot_rows").filter(
        F.col("db_kind") == POSTGRES.db_kind
    )
    filled = unchanged.fill_from_snapshot(
        unchanged.trace_unchanged(cells), catalog.keyed(snapshot)
    )
    return filled.select(
        "seq", "column_name", *TABLE_ID, "row_key", "cell_text", "origin"
    )


def pg_frame_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every frame skipped by replication to a quarantine table, with the skip reason."""
    log = _read_log(spark, folder)
    transactions = flag_resent(stage(log.transactions(), "transactions"))
    rejected = with_skip_reason(log.locate(log.frames, transactions)).filter(
        "reason IS NOT NULL"
    )
    quarantine = save(
        rejected.select("seq", "lsn", "reason", "payload"), "quarantined-frames"
    )
    payload_summary = {
        "first_byte": pgoutput.first_byte(),
        "payload_bytes": F.length("payload"),
    }
    return quarantine.withColumns(payload_summary).drop("payload")


def pg_truncate_audit(
    spark: SparkSession, folder: str, side_tables: str | None = None
) -> DataFrame:
    """Counts the stale rows left in replicas after a source TRUNCATE and writes their keys to a side table."""
    catalog = _catalog(spark, folder)
    log = _read_log(spark, folder)
    snapshot = read_landed(spark, folder, "snapshot_rows").filter(
        F.col("db_kind") == POSTGRES.db_kind
    )
    tables = stage(
        catalog.keyed_tables().join(
            audit.get_latest_truncates(log.truncates()), TABLE_ID, "left"
        ),
        "tables",
    )
    keys = audit.get_live_keys(
        catalog.keyed(snapshot),
        to_change_rows(log.committed_changes(), catalog),
        tables,
    )
    keys = stage(keys, "surviving-keys")
    save(keys.filter("is_stale").drop("is_stale"), "stale-rows", side_tables)
    counts = keys.groupBy(TABLE_ID).agg(
        F.count("*").alias("replica_rows"), F.count_if("is_stale").alias("stale_rows")
    )
    report = tables.join(counts, TABLE_ID, "left").fillna(
        0, ["truncates", "replica_rows", "stale_rows"]
    )
    return report.selectExpr(
        *TABLE_ID, "truncates", "last.lsn AS last_lsn", "replica_rows", "stale_rows"
    )


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the invoices snapshot using the schema from the catalog."""
    invoices = _catalog(spark, folder).describe(*INVOICES)
    return read_snapshot(
        read_landed(spark, folder, "snapshot_rows"), invoices, POSTGRES, "row_id"
    )


def column_hints(spark: SparkSession, folder: str) -> DataFrame:
    """Reads invoices from the snapshot and the log with the same type overrides."""
    snapshot = read_landed(spark, folder, "snapshot_rows")
    log = _read_log(spark, folder, is_table(*INVOICES))
    invoices = _catalog(spark, folder).describe(*INVOICES)
    log_types = TableTypes.of_log(log.layouts, POSTGRES, INVOICE_HINTS)
    source_dfs = [
        read_snapshot(
            snapshot, invoices, POSTGRES, *_FROM_SNAPSHOT, hints=INVOICE_HINTS
        ),
        log_types.convert(_new_images(log), *_FROM_LOG),
    ]
    schema = (
        "origin string, origin_id bigint, id bigint, amount decimal(8,1), quantity double, due string, "
        "tags array<bigint>, settled boolean"
    )
    return union_all(conform_to_schema(df, schema) for df in source_dfs).selectExpr(
        "* EXCEPT (tags, settled)",
        "array_size(tags) AS tag_count",
        "aggregate(tags, 0L, (total, tag) -> try_add(total, coalesce(tag, 0))) AS tag_sum",
        "settled",
    )


def schema_evolve(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the invoices snapshot and one batch per schema version to a table, with schema evolution."""
    snapshot = read_landed(spark, folder, "snapshot_rows")
    log = _read_log(spark, folder, is_table(*INVOICES))
    invoices = _catalog(spark, folder).describe(*INVOICES)
    table = new_table(spark, "invoices")
    table.append(read_snapshot(snapshot, invoices, POSTGRES, *_FROM_SNAPSHOT))
    images = stage(_new_images(log), "invoices", partition_by="layout_id")
    for layout_id, columns in log.layouts.items():
        types = TableTypes.of_log(
            {layout_id: columns}, POSTGRES, known=invoices.layout(POSTGRES)
        )
        table.append(
            types.convert(images.filter(F.col("layout_id") == layout_id), *_FROM_LOG)
        )
    return table.read(
        "origin string, origin_id bigint, id bigint, amount decimal(12,2), quantity bigint, coupon string, "
        "channel string"
    )


def history_temporal_join(spark: SparkSession, folder: str) -> DataFrame:
    """Joins each inserted invoice to its buyer's state as of the invoice's commit."""
    catalog = _catalog(spark, folder)
    is_buyer = is_table(*BUYERS)
    is_invoice = is_table(*INVOICES)
    changes = _read_log(spark, folder, is_buyer | is_invoice).committed_changes()
    changes = to_change_rows(changes.filter(is_buyer | (F.col("op") == "I")), catalog)
    changes = stage(changes.drop("old_cells"), "changes", partition_by="table_name")
    snapshot = read_exported_rows(
        read_landed(spark, folder, "snapshot_rows"), POSTGRES.db_kind, *BUYERS
    )
    buyers = audit.build_row_history(
        catalog.keyed(snapshot), changes.filter(is_buyer), ["email", "tier"]
    )
    invoices = changes.filter(is_invoice).select(
        "seq",
        "commit_lsn",
        get_cell("id").alias("invoice_id"),
        get_cell("buyer_id").alias("buyer_id"),
    )
    return audit.join_at_commit(invoices, buyers, "buyer_id").select(
        "seq",
        cast_key_to_id("invoice_id"),
        cast_key_to_id("buyer_id"),
        "commit_lsn",
        F.isnotnull("parent").alias("buyer_found"),
        *(
            F.col("parent")[name].alias(f"buyer_{name}")
            for name in ("email", "tier", "lsn")
        ),
    )
