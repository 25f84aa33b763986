"""Table load strategies: append, full refresh, upsert, and merging or appending decoded CDC changes."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.history import ChangeColumns, deleted_ts
from tablesync.operators.merge import REMOVED, MergeRule, get_latest_rows, deduplicate
from tablesync.session import collect_metadata
from tablesync.sinks.table import Table


class WriteMode(StrEnum):
    """Whether a table stores the current row per key or the full change history."""

    MERGE = "merge"
    APPEND_ONLY = "append-only"


def append_loads(table: Table, df: DataFrame, load_id: Column) -> list[str]:
    """Append rows, adding a `_load_id` and a unique `_row_id` to each.

    `load_id` identifies each row's load, so a backlog of loads is written in one pass. Loads already in
    the table are skipped, which makes retries idempotent. Returns the IDs of the loads written.
    """

    def collect_load_ids(loads_df: DataFrame) -> set[str]:
        return {
            value
            for (value,) in collect_metadata(
                loads_df.select("_load_id").dropna().distinct(), "loads"
            )
        }

    incoming_df = df.withColumn("_load_id", load_id.cast("string"))
    load_id_col = F.col("_load_id")
    incoming_ids = collect_load_ids(incoming_df)
    new_ids = sorted(
        incoming_ids
        - collect_load_ids(
            table.read("_load_id string").filter(load_id_col.isin(incoming_ids))
        )
    )
    if new_ids:
        row_id = F.concat_ws("-", load_id_col, F.monotonically_increasing_id())
        table.append(
            incoming_df.filter(load_id_col.isin(new_ids)).withColumn("_row_id", row_id)
        )
    return new_ids


def full_refresh(table: Table, df: DataFrame, load_no: int) -> bool:
    """Overwrite the table with a full extract, unless it has this load or a later one. Return True if written."""
    if "load_no" in table.state and load_no <= table.state["load_no"]:
        return False
    table.replace(df, {"load_no": load_no})
    return True


def upsert(
    table: Table, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> None:
    """Replace matching rows in full and insert new ones, without deleting any.

    Without `order_by`, the incoming row takes precedence. To apply several loads at once, start `order_by`
    with a column that orders the loads, such as the load date.
    """
    table.merge(df, MergeRule(list(keys), list(order_by)))


def merge_changes(table: Table, changes_df: DataFrame, columns: ChangeColumns) -> None:
    """Merge changes into a replica, keeping the highest log position per key regardless of load order."""
    is_deleted = (F.col("op") == "D").alias(REMOVED)
    source_df = changes_df.select(
        *columns.keys, *columns.values, *columns.order, is_deleted
    )
    table.merge(source_df, MergeRule(columns.keys, columns.order))


def filter_new_rows(df: DataFrame, table: Table, dedup_keys: list[str]) -> DataFrame:
    """Deduplicate on `dedup_keys` and drop rows already in the table. The first key must be a log position.

    Only files that overlap the incoming position range are read, which avoids a full table scan.
    """
    deduplicated_df = deduplicate(df, dedup_keys)
    if not table.exists:
        return deduplicated_df
    position = F.col(dedup_keys[0])
    min_position, max_position = df.agg(F.min(position), F.max(position)).first()
    existing_keys_df = (
        table.read()
        .filter(position.between(min_position, max_position))
        .select(dedup_keys)
    )
    return deduplicated_df.join(existing_keys_df, dedup_keys, "left_anti").select(
        df.columns
    )


def append_history(
    table: Table, history_df: DataFrame, columns: ChangeColumns, load_id: str
) -> None:
    """Append each snapshot row or change exactly once, even if loads overlap. Deletes become tombstones."""
    if load_id == table.state.get("last_load"):
        return
    system_columns = [
        F.lit(load_id).alias("_load_id"),
        F.concat_ws("-", *columns.identity).alias("_row_id"),
    ]
    new_df = filter_new_rows(history_df.select(columns.names), table, columns.identity)
    table.append(
        new_df.select("*", deleted_ts(), *system_columns), {"last_load": load_id}
    )


def load_changes(
    table: Table, changes_df: DataFrame, columns: ChangeColumns, write_mode: WriteMode
) -> None:
    """Write one run's changes using `write_mode`, which may differ between runs.

    `append-only` appends every change. `merge` keeps only the latest change for each affected key, or
    removes the key if that change is a delete; other keys retain their history.
    """
    write_mode = WriteMode(write_mode)
    if changes_df.isEmpty():
        return
    output_columns = [*columns.keys, *columns.order, deleted_ts(), *columns.values]
    if write_mode == WriteMode.APPEND_ONLY:
        table.append(deduplicate(changes_df, columns.identity).select(output_columns))
    else:
        source_df = changes_df.select(
            *output_columns, (F.col("op") == "D").alias(REMOVED)
        )
        table.merge(
            get_latest_rows(source_df, columns.keys, columns.order),
            MergeRule(columns.keys),
            reduced=True,
        )
