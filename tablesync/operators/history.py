"""Historical views of a table, built from its snapshot and decoded change events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.expressions import typed_null
from tablesync.functions.times import timestamp_literal, micros_of, to_utc_date
from tablesync.operators.chains import find_roots
from tablesync.operators.merge import get_latest_rows, deduplicate
from tablesync.operators.ordered import (
    Following,
    RunningTotal,
    join_as_of,
    sliced_window,
)


@dataclass(frozen=True)
class ChangeColumns:
    """Column names of decoded change events, in addition to `op` (I, U or D) and `commit_ts`.

    Attributes:
        keys: The table's primary key columns.
        order: Integer columns that identify and order the changes, starting with the log position. Changes
            may be delivered more than once and out of order.
        values: The table's non-key columns.
    """

    keys: list[str]
    order: list[str]
    values: list[str]

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a change or snapshot row."""
        return [*self.order, *self.keys]

    @property
    def names(self) -> list[str]:
        """All columns of a history entry."""
        return [*self.keys, *self.order, "op", "commit_ts", *self.values]


def deleted_ts() -> Column:
    """Return the commit timestamp for deletes and null for all other entries."""
    return F.when(F.col("op") == "D", F.col("commit_ts")).alias("deleted_ts")


def snapshot_to_entries(
    snapshot: DataFrame, changes: DataFrame, columns: ChangeColumns
) -> DataFrame:
    """Convert snapshot rows to the change schema, with `op` S and a null position that sorts before all changes."""
    null_cols = {
        name: typed_null(changes.schema[name].dataType)
        for name in [*columns.order, "commit_ts"]
    }
    return snapshot.withColumns({"op": F.lit("S"), **null_cols}).select(columns.names)


def build_history_entries(
    snapshot: DataFrame, changes: DataFrame, columns: ChangeColumns
) -> DataFrame:
    """Union a snapshot with its changes. They may overlap, since the latest entry per key takes precedence."""
    return snapshot_to_entries(snapshot, changes, columns).unionByName(
        changes.select(columns.names)
    )


def get_current_rows(history: DataFrame, columns: ChangeColumns) -> DataFrame:
    """Return the current table state from the output of `build_history_entries`."""
    return get_latest_rows(history, columns.keys, columns.order).filter("op != 'D'")


def build_validity_intervals(
    snapshot: DataFrame, changes: DataFrame, columns: ChangeColumns
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version, valid until the key's next entry."""
    position = F.col(columns.order[0])
    starts_version = F.col("op") != "D"
    window_functions = {
        "successor": Following(F.struct(position.alias("position"), "commit_ts")),
        "version_no": RunningTotal(starts_version.cast("int")),
    }
    history = build_history_entries(
        snapshot, deduplicate(changes, columns.identity), columns
    )
    versions = sliced_window(
        history, columns.keys, columns.order, window_functions, sample_from=changes
    )
    return versions.filter(starts_version).select(
        *columns.keys,
        "version_no",
        *columns.values,
        position.alias("from_lsn"),
        F.col("successor.position").alias("to_lsn"),
        F.col("commit_ts").alias("valid_from"),
        F.col("successor.commit_ts").alias("valid_to"),
        F.isnull("successor").alias("is_current"),
    )


def states_as_of(
    history: DataFrame, columns: ChangeColumns, timestamps: Sequence[str]
) -> DataFrame:
    """Return the table state as of each of a small number of timestamps, using a single shuffle."""
    entry = F.struct(*(name for name in columns.names if name not in columns.keys))

    def is_visible_at(timestamp: str) -> Column:
        return (F.col("op") == "S") | (
            F.col("commit_ts") <= timestamp_literal(timestamp)
        )

    def get_state_at(timestamp: str) -> Column:
        latest_entry = F.max_by(
            entry, F.when(is_visible_at(timestamp), F.struct(*columns.order))
        )
        return F.struct(
            timestamp_literal(timestamp).alias("as_of"), latest_entry.alias("entry")
        )

    return (
        history.filter(is_visible_at(max(timestamps, key=micros_of)))
        .groupBy(*columns.keys)
        .agg(F.array(*map(get_state_at, timestamps)).alias("states"))
        .select(*columns.keys, F.inline_outer("states"))
        .filter("entry.op != 'D'")
        .select("as_of", *columns.keys, "entry.*")
    )


def daily_net_changes(
    snapshot: DataFrame, changes: DataFrame, columns: ChangeColumns
) -> DataFrame:
    """Collapse changes per key and UTC day into a net insert, update or delete, omitting no-ops."""
    commit_day = to_utc_date("commit_ts").alias("commit_day")
    day_keys = [*columns.keys, "commit_day"]
    state = F.when(F.col("op") != "D", F.struct(*columns.values)).alias("state")
    history = build_history_entries(snapshot, changes, columns).select(
        *columns.identity, commit_day, state
    )
    counts = (
        changes.select(*columns.identity, commit_day)
        .distinct()
        .groupBy(day_keys)
        .count()
    )
    daily_df = get_latest_rows(history, day_keys, columns.order).join(
        counts.withColumnRenamed("count", "change_count"), day_keys, "left"
    )
    # A regular window is safe here because even hot keys have only one row per day.
    previous_state = F.lag("state").over(
        Window.partitionBy(*columns.keys).orderBy("commit_day")
    )
    net_op = (
        F.when(F.isnull("before"), "I")
        .when(F.isnull("state"), "D")
        .otherwise("U")
        .alias("net_op")
    )
    return (
        daily_df.withColumn("before", previous_state)
        .filter("commit_day IS NOT NULL AND NOT state <=> before")
        .select(
            *columns.keys,
            "commit_day",
            net_op,
            "change_count",
            columns.order[0],
            "state.*",
        )
    )


def compact_history(
    history: DataFrame, columns: ChangeColumns, cutoff: str
) -> DataFrame:
    """Compact entries before `cutoff` into one base row per non-deleted key, and deduplicate later entries."""
    is_base = (F.col("op") == "S") | (F.col("commit_ts") < timestamp_literal(cutoff))
    flagged_df = history.select(
        *columns.names,
        is_base.alias("is_base"),
        F.when(~is_base, F.struct(*columns.order)).alias("_change"),
    )
    compacted_df = get_latest_rows(
        flagged_df, [*columns.keys, "_change"], columns.order
    )
    return compacted_df.filter("NOT (is_base AND op = 'D')").drop("_change")


def key_lineage(
    changes: DataFrame, key_col: str, old_key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Trace each key change to the row's original key (`origin_id`), counting the key changes in `move_count`.

    A key change is linked to the latest preceding insert of its old key if that insert was also a key change.
    """
    inserts = (
        changes.filter("op = 'I'").select(*order_by, key_col, old_key_col).distinct()
    )
    insert_event = F.struct(*order_by, key_col, old_key_col)
    previous_insert = F.col("arrival")
    keyed_inserts = inserts.select(
        *order_by, F.col(key_col).alias("held"), insert_event.alias("arrival")
    )
    key_changes = inserts.select(
        *order_by, F.col(old_key_col).alias("held"), insert_event.alias("node")
    )
    edges = join_as_of(
        key_changes.filter("held IS NOT NULL"),
        keyed_inserts,
        ["held"],
        order_by,
        "arrival",
    ).select(
        "node",
        F.when(previous_insert[old_key_col].isNotNull(), previous_insert).alias(
            "parent"
        ),
        F.col("held").alias("root"),
    )
    return find_roots(edges).selectExpr(
        "node.*", "root AS origin_id", "depth + 1 AS move_count"
    )
