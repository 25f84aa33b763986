"""Derive the current row per key from a replicated table written in append-only mode in some or all runs.

Taking the latest row per key is not enough: it may be a delete, or omit large unchanged values set by an earlier row,
possibly under a different key. Rows with a null key cannot be deduplicated, so they are all preserved.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.errors import SelectionError
from tablesync.operators.evolve import conform_to_schema
from tablesync.operators.inherited import (
    get_latest_filled_rows,
    find_pending_key_changes,
    resolve_key_changes,
)
from tablesync.operators.merge import (
    REMOVED,
    MergeRule,
    resolve_merge_conflicts,
    drop_tombstones,
)
from tablesync.operators.typed import resolve_column_names
from tablesync.sinks.table import Table
from tablesync.sinks.workspace import stage_measured, temporary_workspace

_HAS_KEY = "_row_key IS NOT NULL"


def log_order_merge_rule(columns: Collection[str]) -> MergeRule:
    """Return a merge rule that orders changes by server epoch, if present in `columns`, then by log position."""
    return MergeRule(
        ["_row_key"],
        ["_epoch", "_lsn", "_seq"] if "_epoch" in columns else ["_lsn", "_seq"],
    )


def read_current_rows(table: Table) -> DataFrame:
    """Return the rows the table would contain if every run had used merge mode, without modifying it."""
    _require_replicated(table)
    history_df = table.read_with_tombstones()
    current_df = drop_tombstones(
        _resolve_latest_rows(table, history_df.filter(_HAS_KEY))
    )
    return current_df.union(
        conform_to_schema(history_df.filter(f"NOT ({_HAS_KEY})"), current_df.schema)
    )


def fold_history(table: Table) -> None:
    """Compact the table to the result of `read_current_rows`. Later runs can still merge into or append to it.

    This is a single idempotent write that does not change the table's log position. The history remains readable
    as the previous table version for as long as its unreferenced folders are retained.
    """
    _require_replicated(table)
    with temporary_workspace(table.spark):
        latest_df = _resolve_latest_rows(
            table, table.read_with_tombstones().filter(_HAS_KEY)
        )
        latest_df, metrics = stage_measured(latest_df, "last-rows", count=F.count("*"))
        if metrics["count"]:
            table.merge(
                latest_df, log_order_merge_rule(latest_df.columns), reduced=True
            )


def resolve_pending_key_changes(table: Table) -> None:
    """Propagate values from old to new keys for appended key changes, before a merge can overwrite the old rows.

    Every merge does this, so only rows appended since the last merge can contain pending key changes.
    """
    if (lineage_df := _read_key_change_history(table)) is not None:
        table.replace_appended(
            resolve_key_changes(
                table.read_appended(), lineage_df, _unchanged_column_names(table)
            )
        )


def _resolve_latest_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the latest row per key, with omitted values forward-filled and deletes flagged in `_removed`."""
    if unchanged_names := _unchanged_column_names(table):
        if (lineage_df := _read_key_change_history(table)) is not None:
            df = resolve_key_changes(df, lineage_df, unchanged_names)
        latest_df = get_latest_filled_rows(df, unchanged_names).drop(
            "_unchanged", "_moved_from"
        )
    else:
        latest_df = resolve_merge_conflicts([df], log_order_merge_rule(df.columns))
    return latest_df.withColumn(REMOVED, F.col("_op") == "D")


def _read_key_change_history(table: Table) -> DataFrame | None:
    """Read the rows for the old and new keys of any pending key changes, scanning only their buckets."""
    if "_moved_from" not in table.schema.names or not any(
        part.loads for part in table.parts
    ):
        return None
    keys_df = find_pending_key_changes(table.read_appended()).selectExpr(
        "explode(array(_moved_from, _row_key)) AS _row_key"
    )
    keys_df, metrics = stage_measured(keys_df, "heirs", count=F.count("*"))
    return table.rows_of(keys_df) if metrics["count"] else None


def _unchanged_column_names(table: Table) -> dict[str, str]:
    return resolve_column_names(table.state.get("unchanged", []), table.schema.names)


def _require_replicated(table: Table) -> None:
    if not {"_row_key", "_op"} <= set(table.schema.names):
        raise SelectionError(f"No replication has written a table at {table.path}")
