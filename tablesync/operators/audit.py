"""Checks and lookups over change rows: lost events, changed columns, foreign keys, snapshots and truncates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.cells import get_cell, column_index
from tablesync.operators.changes import CHANGE_ORDER
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import get_latest_rows
from tablesync.operators.ordered import (
    Previous,
    RunningTotal,
    join_as_of,
    sliced_window,
)
from tablesync.sources.catalog import TABLE_ID


def find_image_gaps(changes: DataFrame) -> DataFrame:
    """Find change rows that are inconsistent with their key's previous change, a sign of lost events.

    `problem` is `write_on_live`, `change_on_deleted`, or `image_differs` if the before image differs from the
    previous after image in a shared column.
    """
    key_cols = [*TABLE_ID, "row_key"]
    op = F.col("op")
    previous = F.col("previous")
    keyed = changes.filter("row_key IS NOT NULL").select(
        *key_cols,
        *CHANGE_ORDER,
        op,
        "column_names",
        "old_cells",
        F.when(op != "D", F.col("cells")).alias("cells")
    )
    state = F.struct("lsn", "op", "column_names", "cells")
    with_previous = sliced_window(
        keyed, ["row_key", *TABLE_ID], CHANGE_ORDER, {"previous": Previous(state)}
    )

    def cell_differs(name: Column) -> Column:
        index = column_index(name, previous["column_names"])
        return (index >= 0) & ~F.get("old_cells", column_index(name)).eqNullSafe(
            F.get(previous["cells"], index)
        )

    is_identical = F.expr(
        "old_cells = previous.cells AND column_names = previous.column_names"
    )
    problem = (
        F.when(previous.isNull(), None)
        .when(op == "I", F.when(previous["op"] != "D", "write_on_live"))
        .when(previous["op"] == "D", "change_on_deleted")
        .when(is_identical, None)
        .when(F.exists("column_names", cell_differs), "image_differs")
    )
    gaps = with_previous.withColumn("problem", problem).filter("problem IS NOT NULL")
    return gaps.select(
        *key_cols, *CHANGE_ORDER, previous["lsn"].alias("previous_lsn"), "problem"
    )


def explode_column_changes(changes: DataFrame) -> DataFrame:
    """Explode updates into one row per changed cell, adding `column_name`, `old_text` and `new_text`.

    Expects row changes with full before images.
    """

    def diff_cell(name: Column, index: Column) -> Column:
        old_text = F.get("old_cells", index)
        new_text = F.get("new_cells", index)
        cell = F.struct(
            name.alias("column_name"),
            old_text.alias("old_text"),
            new_text.alias("new_text"),
        )
        return F.when(~old_text.eqNullSafe(new_text), cell)

    changed_cells = F.array_compact(F.transform("column_names", diff_cell))
    return changes.filter("op = 'U'").select("*", F.inline(changed_cells))


def build_row_history(
    snapshot: DataFrame, changes: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Union one table's keyed snapshot rows (`op` S) and change rows, extracting `columns` as text columns."""
    cells = [get_cell(name).alias(name) for name in columns]
    order_cols = [
        name for name in ("commit_lsn", *CHANGE_ORDER) if name in changes.columns
    ]
    change_rows = changes.select("row_key", *order_cols, "op", "moved", *cells)
    snapshot_rows = snapshot.select(
        "row_key", F.col("row_id").alias("seq"), F.lit("S").alias("op"), *cells
    )
    return union_all([change_rows, snapshot_rows]).filter("row_key IS NOT NULL")


def find_orphans(
    children: DataFrame, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Find live child rows whose parent is missing, with the reason. Both inputs come from `build_row_history`."""
    live_children = (
        get_latest_rows(children, ["row_key"], CHANGE_ORDER)
        .filter("op != 'D'")
        .select("row_key", foreign_key)
    )
    latest_parents = get_latest_rows(parents, ["row_key"], CHANGE_ORDER).select(
        F.col("row_key").alias(foreign_key),
        "op",
        "moved",
        F.col("lsn").alias("removed_lsn"),
    )
    reason = (
        F.when(F.isnull("op"), "unknown")
        .when(F.col("moved"), "key_changed")
        .otherwise("deleted")
    )
    return (
        skew_join(live_children.dropna(), latest_parents, [foreign_key], "left")
        .filter("op IS NULL OR op = 'D'")
        .select("row_key", foreign_key, reason.alias("reason"), "removed_lsn")
    )


def join_at_commit(facts: DataFrame, parents: DataFrame, foreign_key: str) -> DataFrame:
    """Add `parent`: the row version from `build_row_history` as of the fact's transaction commit.

    It is null if the parent didn't exist at that point. `facts` must have `commit_lsn` and `seq`.
    """
    versions = parents.withColumns(
        {
            "parent": F.struct(*parents.columns),
            foreign_key: F.col("row_key"),
            "_at_commit": F.lit(0),
        }
    )
    order_cols = ["commit_lsn", "_at_commit", "seq"]
    joined = join_as_of(
        facts.withColumn("_at_commit", F.lit(1)),
        versions,
        [foreign_key],
        order_cols,
        "parent",
    )
    return joined.select(
        *facts.columns,
        F.when(F.col("parent.op") != "D", F.col("parent")).alias("parent")
    )


def measure_snapshot_overlap(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """For each changed key, count the changes already reflected in a keyed snapshot.

    A key has state 0 before its first change and a further state after each change. `shown_changes` is the first
    state that matches the snapshot: the row is absent from both, or all shared columns are equal. The `verdict` is
    `before` for state 0, `overlap` for a later state, and `mismatch` if none matches, which means events were lost.
    """
    key_cols = [*TABLE_ID, "row_key"]
    snapshot_image = F.col("stored")
    op = F.col("op")
    snapshot_rows = get_latest_rows(
        snapshot.filter("row_key IS NOT NULL"), key_cols, ["row_id"]
    )
    snapshot_rows = snapshot_rows.select(
        *key_cols, F.struct("column_names", "cells").alias("stored")
    )

    def matches_snapshot(cells_col: str, is_absent: Column) -> Column:
        def cell_matches(name: Column) -> Column:
            index = column_index(name, snapshot_image["column_names"])
            return (index < 0) | F.get(cells_col, column_index(name)).eqNullSafe(
                F.get(snapshot_image["cells"], index)
            )

        return F.when(is_absent, snapshot_image.isNull()).otherwise(
            snapshot_image.isNotNull() & F.forall("column_names", cell_matches)
        )

    compared = skew_join(
        changes.filter("row_key IS NOT NULL"), snapshot_rows, key_cols, "left"
    ).select(
        *key_cols,
        *CHANGE_ORDER,
        matches_snapshot("old_cells", op == "I").alias("fits_before"),
        matches_snapshot("cells", op == "D").alias("fits")
    )
    numbered = sliced_window(
        compared,
        ["row_key", *TABLE_ID],
        CHANGE_ORDER,
        {"change_no": RunningTotal(F.lit(1))},
    )
    matching_state = F.expr(
        "CASE WHEN change_no = 1 AND fits_before THEN 0 WHEN fits THEN change_no END"
    )
    key_stats = numbered.groupBy(key_cols).agg(
        F.count("*").alias("change_count"),
        F.min(matching_state).alias("shown_changes"),
        F.min_by("lsn", matching_state).alias("lsn"),
    )
    return key_stats.selectExpr(
        "* EXCEPT (lsn)",
        "if(shown_changes > 0, lsn, NULL) AS shown_lsn",
        "CASE WHEN shown_changes = 0 THEN 'before' WHEN shown_changes > 0 THEN 'overlap' ELSE 'mismatch' END verdict",
    )


def get_latest_truncates(truncates: DataFrame) -> DataFrame:
    """Return the number of `truncates` per table and the log position of the `last` one."""
    deduplicated = truncates.select(*TABLE_ID, *CHANGE_ORDER).distinct()
    return deduplicated.groupBy(TABLE_ID).agg(
        F.count("*").alias("truncates"), F.max(F.struct(*CHANGE_ORDER)).alias("last")
    )


def get_live_keys(
    snapshot: DataFrame, changes: DataFrame, latest_truncates: DataFrame
) -> DataFrame:
    """Return the keys that remain after applying change rows to a keyed snapshot, ignoring truncates.

    A key `is_stale` if it was last written before its table's entry in `get_latest_truncates`, meaning it no longer
    exists in the source.
    """
    key_cols = [*TABLE_ID, "row_key"]
    history = union_all(
        [
            changes.select(*key_cols, *CHANGE_ORDER, "op"),
            snapshot.selectExpr(*key_cols, "'S' AS op"),
        ]
    )
    live_rows = get_latest_rows(
        history.filter("row_key IS NOT NULL"), key_cols, CHANGE_ORDER
    ).filter("op != 'D'")
    is_stale = "last IS NOT NULL AND (op = 'S' OR struct(lsn, seq) < last) AS is_stale"
    return skew_join(live_rows, latest_truncates, TABLE_ID, "left").selectExpr(
        *key_cols, is_stale
    )
