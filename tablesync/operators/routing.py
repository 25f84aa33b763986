"""Partitions rows by table in a single pass, so that each table's job reads only its own files."""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablesync.functions.expressions import collection_literal
from tablesync.session import collect_metadata
from tablesync.sinks.workspace import stage
from tablesync.sources.catalog import TABLE_ID
from tablesync.sources.dialects import LogLayouts

ROUTE = "route"

# Each task writes one file per table. Above this many tables, a shuffle is cheaper than writing many small files.
_MAX_FILES_PER_TASK = 32


def build_route_name(
    schema_expr: str = "schema_name", table_expr: str = "table_name"
) -> Column:
    """Builds a filesystem-safe directory name from SQL expressions for the schema and table names."""
    return F.expr(
        f"'t' || md5(coalesce(hex({schema_expr}), '-') || '.' || coalesce(hex({table_expr}), '-'))"
    )


def route(rows: DataFrame, purpose: str, table_count: int) -> DataFrame:
    """Stages rows partitioned by table, reusing the `route` column if present. `table_count` may be an estimate."""
    routed = (
        rows if ROUTE in rows.columns else rows.withColumn(ROUTE, build_route_name())
    )
    if table_count > _MAX_FILES_PER_TASK:
        # Unlike a plain repartition, rebalancing still spreads a large table across many tasks.
        routed = routed.hint("rebalance", ROUTE)
    return stage(routed, purpose, partition_by=ROUTE)


@dataclass(frozen=True)
class TableChanges:
    """One table's routed change rows.

    Attributes:
        layouts: The table layouts referenced by the rows, oldest first.
        unchanged: The columns omitted from at least one row image.
        has_unchanged_moves: Whether any row image with omitted columns belongs to a key change.
    """

    schema: str | None
    name: str | None
    rows: DataFrame
    layouts: LogLayouts
    unchanged: list[str]
    has_unchanged_moves: bool

    def column_names(self) -> Column:
        """Looks up the column names for each row's layout, which avoids staging them with every row."""
        names = {
            layout_id: [column.column_name for column in columns]
            for layout_id, columns in self.layouts.items()
        }
        return F.try_element_at(
            collection_literal(names, "map<string, array<string>>"), "layout_id"
        )


class EpochPosition(NamedTuple):
    """An LSN qualified by its epoch. The epoch is 0 unless the log has restarted."""

    epoch: int
    lsn: int


@dataclass(frozen=True)
class ChangeBatch:
    """Routed change rows, combined and per table, with their LSN range and first and last epoch positions."""

    rows: DataFrame
    tables: list[TableChanges]
    first_lsn: int | None
    last_lsn: int | None
    first: EpochPosition | None
    last: EpochPosition | None


def split_by_table(routed: DataFrame, layouts: LogLayouts) -> ChangeBatch:
    """Splits routed change rows by table, using the layouts from their log."""
    epoch = F.col("epoch") if "epoch" in routed.columns else F.lit(0).alias("epoch")
    summary = collect_metadata(
        routed.withColumn("slot", F.explode_outer("unchanged"))
        .groupBy(ROUTE, *TABLE_ID, "layout_id", "slot", "moved", epoch)
        .agg(F.min("lsn").alias("first_lsn"), F.max("lsn").alias("last_lsn")),
        "columns of table layouts",
    )
    by_route = defaultdict(list)
    for entry in summary:
        by_route[entry[ROUTE]].append(entry)
    tables = [
        _build_table_changes(routed.filter(F.col(ROUTE) == name), entries, layouts)
        for name, entries in by_route.items()
    ]
    first_lsn = min((entry.first_lsn for entry in summary), default=None)
    last_lsn = max((entry.last_lsn for entry in summary), default=None)
    first_position = min(
        (EpochPosition(entry.epoch, entry.first_lsn) for entry in summary), default=None
    )
    last_position = max(
        (EpochPosition(entry.epoch, entry.last_lsn) for entry in summary), default=None
    )
    return ChangeBatch(
        routed, tables, first_lsn, last_lsn, first_position, last_position
    )


def _build_table_changes(
    rows: DataFrame, summary: list[Row], layouts: LogLayouts
) -> TableChanges:
    used_layout_ids = {entry.layout_id for entry in summary}
    unchanged_entries = [
        entry for entry in summary if entry.slot in range(len(layouts[entry.layout_id]))
    ]
    return TableChanges(
        schema=summary[0].schema_name,
        name=summary[0].table_name,
        rows=rows,
        layouts={
            layout_id: columns
            for layout_id, columns in layouts.items()
            if layout_id in used_layout_ids
        },
        unchanged=sorted(
            {
                layouts[entry.layout_id][entry.slot].column_name
                for entry in unchanged_entries
            }
        ),
        has_unchanged_moves=any(entry.moved for entry in unchanged_entries),
    )
