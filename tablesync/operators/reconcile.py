"""Reconciles a mirror against its source and computes the repairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.sources.catalog import Catalog

# Maps each discrepancy count in the table summary to its predicate over the compared keys.
_DISCREPANCY_CONDITIONS = {
    "missing_keys": "op = 'I'",
    "extra_keys": "op = 'D'",
    "differing_keys": "op = 'U'",
    "repeated_keys": "row_key IS NOT NULL AND mirror_count > 1",
}


class SourceMirrorComparison:
    """Compares an export of one schema's base tables (`source`) with another tool's copy (`mirror`).

    Each side is deduplicated to the latest row per key, ordered by `row_id` in the source and by `load_no`
    and `row_id` in the mirror.
    """

    def __init__(
        self, source: DataFrame, mirror: DataFrame, catalog: Catalog, schema: str
    ):
        self._catalog = catalog.base_tables_of(schema)
        self._tables = self._catalog.table_columns().drop("schema_name")
        source_rows = source.filter(
            (F.col("db_kind") == catalog.db_kind) & (F.col("schema_name") == schema)
        )
        mirror_rows = mirror.withColumns(
            {"schema_name": F.lit(schema), "is_mirror": F.lit(True)}
        )
        self._rows = union_all(
            [source_rows.withColumn("is_mirror", F.lit(False)), mirror_rows]
        )

    def compared_keys(self) -> DataFrame:
        """Returns one row per table and key with both sides' rows and the repair operation `op` (null if none).

        Uses a single aggregation over both sides instead of a join. Rows with a null key are only counted.
        """
        is_mirror = F.col("is_mirror")

        def latest_row(side_filter: Column) -> Column:
            sort_key = F.when(
                side_filter & F.isnotnull("row_key"), F.struct("load_no", "row_id")
            )
            return F.max_by(F.struct("row_id", "cells"), sort_key)

        def cell_differs(_: Column, index: Column) -> Column:
            return ~F.get("source.cells", index).eqNullSafe(
                F.get("mirror.cells", index)
            )

        paired = (
            self._catalog.keyed(self._rows)
            .groupBy("row_key", "table_name")
            .agg(
                latest_row(~is_mirror).alias("source"),
                latest_row(is_mirror).alias("mirror"),
                F.count_if(~is_mirror).alias("source_count"),
                F.count_if(is_mirror).alias("mirror_count"),
            )
        )
        changed_columns = F.when(
            F.col("source.cells") != F.col("mirror.cells"),
            F.filter("column_names", cell_differs),
        )
        repair_op = (
            F.when(F.isnull("row_key"), None)
            .when(F.isnull("mirror"), "I")
            .when(F.isnull("source"), "D")
            .when(F.size("changed") > 0, "U")
        )
        with_column_names = skew_join(paired, self._tables, ["table_name"])
        return with_column_names.select(
            *paired.columns, changed_columns.alias("changed")
        ).withColumn("op", repair_op)

    def summary(self) -> DataFrame:
        """Returns each table's status (`ok`, `missing` or `differs`), row counts and discrepancy counts."""
        source_count = F.col("source_count")
        mirror_count = F.col("mirror_count")
        counts = (
            self.compared_keys()
            .groupBy("table_name")
            .agg(
                F.sum(source_count).alias("source_count"),
                F.sum(mirror_count).alias("mirror_count"),
                *(
                    F.count_if(F.expr(condition)).alias(name)
                    for name, condition in _DISCREPANCY_CONDITIONS.items()
                ),
            )
        )
        status = (
            F.when((source_count > 0) & (mirror_count == 0), "missing")
            .when(
                (source_count == mirror_count)
                & (F.greatest(*_DISCREPANCY_CONDITIONS) == 0),
                "ok",
            )
            .otherwise("differs")
        )
        discrepancies = (
            F.when(F.size("key_columns") > 0, F.col(name)).alias(name)
            for name in _DISCREPANCY_CONDITIONS
        )
        all_tables = self._tables.join(counts, "table_name", "left").fillna(0)
        return all_tables.select(
            "table_name",
            status.alias("status"),
            source_count,
            mirror_count,
            *discrepancies,
        )


def compute_repairs(compared_keys: DataFrame) -> DataFrame:
    """Returns the inserts, updates and deletes needed to sync the mirror with the source."""
    return compared_keys.filter("op IS NOT NULL").select(
        "table_name",
        "row_key",
        "op",
        F.array_join("changed", ",").alias("changed_columns"),
        F.col("source.row_id").alias("source_row_id"),
        F.col("mirror.row_id").alias("mirror_row_id"),
    )


def apply_repairs(compared_keys: DataFrame) -> DataFrame:
    """Returns the repaired mirror, with one row per key."""
    cells = F.when(F.isnull("op"), F.col("mirror.cells")).otherwise(
        F.col("source.cells")
    )
    keys_in_source = compared_keys.filter("source IS NOT NULL")
    return keys_in_source.select(
        "table_name", "row_key", cells.alias("cells"), F.col("op").alias("repair")
    )
