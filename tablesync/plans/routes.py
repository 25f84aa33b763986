"""Route a multi-table change log into one raw table per source table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.column_types import TEXT
from tablesync.operators.changes import with_image, with_keys
from tablesync.operators.evolve import union_all
from tablesync.operators.routing import TableChanges, route, split_by_table
from tablesync.operators.typed import TableTypes
from tablesync.session import create_metadata_df, create_empty_df, run_concurrently
from tablesync.sinks.table import Table, to_folder_name
from tablesync.sinks.workspace import temporary_workspace
from tablesync.sources.catalog import TABLE_ID, Catalog
from tablesync.sources.dialects import LogLayouts

_CHANGE_EXPRS = [
    "op AS _op",
    "lsn AS _lsn",
    "seq AS _seq",
    "old_key AS _old_key",
    "new_key AS _new_key",
]
_COUNTED_OPS = {"inserts": "I", "updates": "U", "deletes": "D"}


@dataclass(frozen=True)
class RoutedTable:
    """A source table and the output table that stores its changes."""

    schema: str
    name: str
    columns: list[str]
    table: Table


def write_routes(
    changes: DataFrame, layouts: LogLayouts, catalog: Catalog, destination: str
) -> list[RoutedTable]:
    """Write row changes to `<destination>/<db kind>/<schema>/<table>` using each table's column names.

    Values are kept as strings, so no data is lost or rejected. A key change remains a single update with
    different `_old_key` and `_new_key` values.
    """
    spark = changes.sparkSession
    keyed_changes = with_image(
        with_keys(changes.dropna(subset=TABLE_ID), catalog)
    ).withColumn("moved", F.lit(False))

    def write_table(table_changes: TableChanges) -> RoutedTable:
        text_layouts = {
            layout_id: [(column.column_name, TEXT) for column in columns]
            for layout_id, columns in table_changes.layouts.items()
        }
        types = TableTypes(text_layouts)
        path = f"{destination}/{catalog.db_kind}/{to_folder_name(table_changes.schema)}/{to_folder_name(table_changes.name)}"
        table = Table(spark, path)
        table.replace(types.convert(table_changes.rows, *_CHANGE_EXPRS))
        return RoutedTable(table_changes.schema, table_changes.name, types.names, table)

    with temporary_workspace(spark):
        routed = route(
            keyed_changes.drop("column_names", "old_cells", "new_cells"),
            "changes",
            len(layouts),
        )
        return run_concurrently(
            spark,
            [
                partial(write_table, table_changes)
                for table_changes in split_by_table(routed, layouts).tables
            ],
        )


def build_route_report(tables: list[RoutedTable], catalog: Catalog) -> DataFrame:
    """Report the insert, update and delete counts and the key columns of each routed table."""
    spark = catalog.columns.sparkSession
    table_metadata = create_metadata_df(
        spark,
        [
            (table_no, routed.schema, routed.name, len(routed.columns))
            for table_no, routed in enumerate(tables)
        ],
        "table_no int, schema_name string, table_name string, column_count int",
    )
    op_dfs = (
        routed.table.read().select(F.lit(table_no).alias("table_no"), "_op")
        for table_no, routed in enumerate(tables)
    )
    return (
        union_all([create_empty_df(spark, "table_no int, _op string"), *op_dfs])
        .groupBy("table_no")
        .agg(
            *(
                F.count_if(F.col("_op") == op).alias(name)
                for name, op in _COUNTED_OPS.items()
            )
        )
        .join(table_metadata, "table_no")
        .join(catalog.table_columns(), TABLE_ID, "left")
        .select(
            F.lit(catalog.db_kind).alias("db_kind"),
            *TABLE_ID,
            *_COUNTED_OPS,
            "column_count",
            F.nullif(F.array_join("key_columns", ","), F.lit("")).alias("key_columns"),
        )
    )
