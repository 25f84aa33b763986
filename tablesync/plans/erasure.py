"""Erases the personal data (PII) of deleted rows from a history table, across every key they have had.

An entry *ends* at the next delete of its key. If that delete is part of a key change, it ends where the entry under
the new key does. This tracks a row across key changes without affecting a later row that reuses one of its keys.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.errors import SelectionError
from tablesync.functions.expressions import MAX_LONG
from tablesync.functions.sql import quote
from tablesync.functions.times import timestamp_literal
from tablesync.operators.chains import find_roots
from tablesync.operators.history import ChangeColumns
from tablesync.operators.joins import skew_join
from tablesync.operators.ordered import join_as_of
from tablesync.sinks.table import Table
from tablesync.sinks.workspace import stage, temporary_workspace

logger = logging.getLogger(__name__)

ERASED = "erased"


def erase_deleted(
    history: Table,
    columns: ChangeColumns,
    pii_columns: Sequence[str],
    cutoff: str,
    old_key_columns: Sequence[str],
) -> list[str]:
    """Sets `pii_columns` to null in all entries that ended before `cutoff`, and flags them as `erased`.

    The history must have no duplicate entries, and the insert that follows a key change's delete must hold the old key
    in `old_key_columns`. It is replaced atomically, so an interrupted run leaves it readable. Erasure is idempotent.

    The replaced files still contain the values. Files written through this `Table` instance are purged. Directories
    from earlier runs are returned instead, and the caller must delete them to complete the erasure.
    """
    if invalid_columns := set(pii_columns) - set(columns.values):
        raise SelectionError(
            f"Only value columns can be erased, not {sorted(invalid_columns)}"
        )
    rows = history.read().withColumn("_entry", F.struct(*columns.identity))
    with temporary_workspace(history.spark):
        erasable = stage(
            find_erasable_entries(rows, columns, cutoff, old_key_columns).select(
                "entry", F.lit(True)
            ),
            "ended",
        )
        flagged = rows.join(erasable.toDF("_entry", "_ended"), "_entry", "left")
        is_erased = F.coalesce(
            "_ended", ERASED if ERASED in rows.columns else "_ended", F.lit(False)
        )
        redacted_columns = {
            name: F.when(~is_erased, F.col(quote(name))) for name in pii_columns
        }
        history.replace(
            flagged.withColumns({**redacted_columns, ERASED: is_erased}).drop(
                "_entry", "_ended"
            )
        )
    if stale_dirs := history.purge():
        logger.warning(
            "%d unused folders of %s may still hold erased values",
            len(stale_dirs),
            history.path,
        )
    return stale_dirs


def find_erasable_entries(
    history: DataFrame,
    columns: ChangeColumns,
    cutoff: str,
    old_key_columns: Sequence[str],
) -> DataFrame:
    """Returns the ID of each `entry` whose row was permanently deleted before `cutoff`. Reads no value columns."""
    keys, (*position, row_seq) = columns.keys, columns.order
    # Reverse the sort order so that the as-of join finds the next delete. Snapshot entries then sort after all changes.
    reverse_order = {
        f"_back_{name}": F.coalesce(F.bitwise_not(name), F.lit(MAX_LONG))
        for name in columns.order
    }
    old_key = (
        F.col(old_column).alias(key)
        for old_column, key in zip(old_key_columns, keys, strict=True)
    )
    entries = history.select(
        *keys,
        *(value.alias(name) for name, value in reverse_order.items()),
        F.struct(*columns.identity).alias("entry"),
        (F.col("op") == "D").alias("is_delete"),
        (F.col("commit_ts") < timestamp_literal(cutoff)).alias("is_early"),
        F.when(
            F.col("op") == "I",
            F.struct(*position, (F.col(row_seq) - 1).alias(row_seq), *old_key),
        ).alias("leaves"),
    )
    deletes = entries.filter("is_delete").withColumns(
        {"end": F.col("entry"), "turn": F.lit(0)}
    )
    with_next_delete = join_as_of(
        entries.withColumn("turn", F.lit(1)),
        deletes,
        keys,
        [*reverse_order, "turn"],
        "end",
    )
    with_next_delete = stage(
        with_next_delete.select("entry", "is_delete", "is_early", "leaves", "end"),
        "ends",
    )

    inserts = with_next_delete.filter("leaves IS NOT NULL").selectExpr(
        "leaves AS node", "end AS parent", "true AS is_move"
    )
    edges = (
        with_next_delete.filter("is_delete")
        .selectExpr("entry AS node", "is_early")
        .join(inserts, "node", "left")
    )
    roots = find_roots(
        edges.selectExpr("node", "parent", "is_early AND is_move IS NULL AS root")
    )
    return skew_join(
        with_next_delete,
        roots.filter("root").selectExpr("node AS end"),
        ["end"],
        "left_semi",
    ).select("entry")
