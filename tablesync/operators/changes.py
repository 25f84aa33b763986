"""Conversion of row changes from either CDC log into keyed change rows.

A *row change* is an event as reported by the log:

    schema_name, table_name         the source table
    layout_id, column_names         its schema at the time of the change
    op                              I, U or D
    lsn, seq                        the ordering key
    changed_at                      the commit or event time
    old_cells, new_cells            the before and after images, if the log provides them
    old_unchanged, new_unchanged    the positions of the cells omitted from each image

A *change row* applies to a single key and has a single image: `row_key`, `cells`, `unchanged` and `deleted_ts`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.cells import row_key
from tablesync.operators.joins import skew_join
from tablesync.sources.catalog import TABLE_ID, Catalog

CHANGE_ORDER = ["lsn", "seq"]


def _old_or_new(use_old: Column, suffix: str) -> Column:
    return F.when(use_old, F.col(f"old_{suffix}")).otherwise(F.col(f"new_{suffix}"))


def with_image(changes: DataFrame) -> DataFrame:
    """Add each change's row image: the before image for deletes, otherwise the after image."""
    is_delete = F.col("op") == "D"
    return changes.withColumns(
        {
            "cells": _old_or_new(is_delete, "cells"),
            "unchanged": _old_or_new(is_delete, "unchanged"),
            "deleted_ts": F.when(is_delete, F.col("changed_at")),
        }
    )


def with_keys(changes: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `old_key` and `new_key`, derived from the before and after images using the catalog's primary keys."""
    return (
        skew_join(
            changes, catalog.table_columns().drop("column_names"), TABLE_ID, "left"
        )
        .withColumns({"old_key": row_key("old_cells"), "new_key": row_key("new_cells")})
        .drop("key_columns")
    )


def to_change_rows(changes: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert row changes to change rows.

    A primary key update would leave a stale row under the old key, so it is split into a delete of the old key
    and an insert of the new one, both with `moved` set. `previous_key` is the row's key before the change.
    """
    exploded = (
        with_keys(changes, catalog)
        .withColumn(
            "moved",
            F.expr("op = 'U' AND old_cells IS NOT NULL AND NOT old_key <=> new_key"),
        )
        .withColumn("op", F.expr("explode(if(moved, array('D', 'I'), array(op)))"))
    )
    is_delete = F.col("op") == "D"
    key_exprs = {
        "row_key": _old_or_new(is_delete, "key"),
        "previous_key": _old_or_new(is_delete | F.col("moved"), "key"),
    }
    keyed = with_image(exploded).withColumns(key_exprs)
    return keyed.drop(
        "old_key", "new_key", "new_cells", "old_unchanged", "new_unchanged"
    )
