"""Schema drift detection: finding the log positions where a table's layout changes.

Logs repeat the same table metadata many times, so the input is normalized into two DataFrames. *Observations*
are many narrow rows recording a table's `layout_id` at each `position`. *Layouts* define each `layout_id` once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.expressions import ColumnOrName
from tablesync.operators.joins import skew_join
from tablesync.operators.ordered import Previous, sliced_window


def layout_id(*layout_cols: ColumnOrName) -> Column:
    """Hash a table layout into a compact ID that rows can store instead of the full definition."""
    return F.md5(F.to_json(F.struct(*layout_cols))).alias("layout_id")


def detect_layout_changes(
    observations: DataFrame, layouts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return observations whose layout differs from the key's previous one, joined to their layout definitions.

    The result has one row per table alteration, which is small enough for a regular window.
    """
    distinct_df = observations.select(*keys, "position", "layout_id").distinct()
    lagged_df = sliced_window(
        distinct_df, keys, ["position"], {"previous": Previous("layout_id")}
    )
    changed_df = lagged_df.filter("NOT layout_id <=> previous").drop("previous")
    return skew_join(changed_df, layouts.drop(*keys), ["layout_id"])


def with_versions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based `version` per key to the output of `detect_layout_changes`."""
    return changes.withColumn(
        "version", F.row_number().over(Window.partitionBy(*keys).orderBy("position"))
    )


def list_schema_versions(
    observations: DataFrame, layouts: DataFrame, table_keys: Sequence[str]
) -> DataFrame:
    """List each table's schema versions with the columns that were added, dropped or changed type.

    `layouts` must have a `columns` array of `name` and `type`. Reordering columns does not create a version.
    """
    changes = (
        detect_layout_changes(
            observations,
            layouts.withColumn("columns", F.sort_array("columns")),
            table_keys,
        )
        .withColumn(
            "before",
            F.lag("columns").over(Window.partitionBy(*table_keys).orderBy("position")),
        )
        .filter("NOT columns <=> before")
    )
    current_names = F.col("columns.name")
    previous_names = F.coalesce("before.name", F.array())
    schema_diff = {
        "added": F.array_except(current_names, previous_names),
        "dropped": F.array_except(previous_names, current_names),
        "retyped": F.array_intersect(
            F.array_except("columns", "before")["name"], previous_names
        ),
    }
    return with_versions(changes, table_keys).select(
        *table_keys,
        "version",
        F.col("position").alias("first_at"),
        F.size("columns").alias("column_count"),
        *(
            F.concat_ws(",", F.sort_array(names)).alias(change_type)
            for change_type, names in schema_diff.items()
        ),
    )
