"""Reads tables from a snapshot exported as text row images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.typed import TableTypes
from tablesync.sources.catalog import Catalog, SourceTable, is_table
from tablesync.sources.dialects import Dialect, Hints
from tablesync.sources.jdbc import Database

# The source of a replicated table's initial load: a landed export or the live database.
Snapshot = DataFrame | Database


def read_exported_rows(
    snapshot: DataFrame, db_kind: str, schema: str, *tables: str
) -> DataFrame:
    """Return the text row images of the given tables."""
    return snapshot.filter((F.col("db_kind") == db_kind) & is_table(schema, *tables))


def export_tables(
    snapshot: Snapshot, db_kind: str, tables: Sequence[SourceTable]
) -> DataFrame:
    """Return the text row images of tables in one schema. A live database is queried only for these tables."""
    if isinstance(snapshot, Database):
        return snapshot.export(tables)
    return read_exported_rows(
        snapshot, db_kind, tables[0].schema, *(table.name for table in tables)
    )


def get_current_position(snapshot: Snapshot | None) -> tuple[str | None, str | None]:
    """Return a live database's current log position and executed GTID set. Both are None for a landed export."""
    return snapshot.log_position() if isinstance(snapshot, Database) else (None, None)


def get_snapshot_types(
    table: SourceTable, dialect: Dialect, hints: Hints | None = None
) -> TableTypes:
    """Return the table's column types from the catalog, overridden by any `hints`."""
    return TableTypes({table.name: dialect.with_hints(table.layout(dialect), hints)})


def read_snapshot(
    snapshot: DataFrame,
    table: SourceTable,
    dialect: Dialect,
    *extra_columns: str,
    hints: Hints | None = None
) -> DataFrame:
    """Return every exported row of a table as typed columns, preceded by `extra_columns`."""
    exported_rows = read_exported_rows(
        snapshot, dialect.db_kind, table.schema, table.name
    )
    return get_snapshot_types(table, dialect, hints).convert(
        exported_rows, *extra_columns
    )


def to_change_rows(exported_rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert one schema's exported rows to change rows with `op` S.

    They sort before every log change, and among themselves by `row_id`. Their `layout_id` is the table name.
    """
    return catalog.keyed(exported_rows).selectExpr(
        "schema_name",
        "table_name",
        "table_name AS layout_id",
        "'S' AS op",
        "bigint(NULL) AS lsn",
        "row_id AS seq",
        "row_key",
        "cells",
        "timestamp(NULL) AS deleted_ts",
    )
