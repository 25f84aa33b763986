"""Source catalog metadata: tables, columns and primary keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablesync.errors import SelectionError
from tablesync.functions.cells import row_key
from tablesync.functions.globs import Globs, matches_any
from tablesync.functions.sql import build_in_predicate, literal
from tablesync.operators.joins import skew_join
from tablesync.session import collect_metadata, create_metadata_df
from tablesync.sources.dialects import Dialect, Layout

TABLE_ID = ["schema_name", "table_name"]
IS_BASE_TABLE = "table_type = 'BASE TABLE'"


def is_table(schema: str, *tables: str) -> Column:
    """Return a predicate matching the given tables in a schema by exact name."""
    return F.expr(
        f"schema_name = {literal(schema)} AND {build_in_predicate('table_name', tables)}"
    )


@dataclass(frozen=True)
class TableSelection:
    """The tables in a schema that match an `include` glob (all tables by default) and no `exclude` glob."""

    schema: str
    include: Globs = None
    exclude: Globs = None

    def predicate(self) -> Column:
        """Return a predicate on `schema_name` and `table_name` that applies to catalog, snapshot and log rows."""
        table_name = F.col("table_name")
        is_allowed = (F.col("schema_name") == self.schema) & ~matches_any(
            table_name, self.exclude
        )
        return (
            is_allowed & matches_any(table_name, self.include)
            if self.include
            else is_allowed
        )


@dataclass(frozen=True)
class SourceTable:
    """A source table with its catalog rows in column order."""

    schema: str
    name: str
    columns: tuple[Row, ...]

    def __post_init__(self):
        if not any(column.column_name for column in self.columns):
            raise SelectionError(
                f"Table {self.schema}.{self.name} does not exist or has no columns"
            )

    @property
    def key(self) -> list[str]:
        """The primary key columns in key order; empty if the table has no primary key."""
        sorted_columns = sorted(self.columns, key=lambda column: column.key_no)
        return [column.column_name for column in sorted_columns if column.key_no]

    def layout(self, dialect: Dialect) -> Layout:
        """Return the column names and types."""
        return [
            (
                column.column_name,
                dialect.catalog_type(
                    column.data_type, column.num_precision, column.num_scale
                ),
            )
            for column in self.columns
        ]


class Catalog:
    """A source catalog filtered to one `db_kind`, with one row per column of each table or view."""

    def __init__(self, columns: DataFrame, db_kind: str):
        self.db_kind = db_kind
        self.columns = columns.filter(F.col("db_kind") == db_kind)

    def base_tables_of(self, schema: str) -> "Catalog":
        """Return the catalog filtered to the given schema, excluding views."""
        return Catalog(
            self.columns.filter(F.col("schema_name") == schema).filter(IS_BASE_TABLE),
            self.db_kind,
        )

    def with_keys(
        self, schema: str, key_overrides: Mapping[str, Sequence[str]]
    ) -> "Catalog":
        """Return the catalog with key columns overridden by table name. They need not already be in the catalog."""
        key_rows = [
            (self.db_kind, schema, table, column_name, key_no)
            for table, key_columns in key_overrides.items()
            for key_no, column_name in enumerate(key_columns, 1)
        ]
        if not key_rows:
            return self
        schema_ddl = "db_kind string, schema_name string, table_name string, column_name string, key_no int"
        override_columns = create_metadata_df(
            self.columns.sparkSession, key_rows, schema_ddl
        )
        existing_columns = self.columns.withColumn(
            "key_no",
            F.when(is_table(schema, *key_overrides), 0).otherwise(F.col("key_no")),
        )
        return Catalog(
            existing_columns.unionByName(override_columns, allowMissingColumns=True),
            self.db_kind,
        )

    def keyed_tables(self) -> DataFrame:
        """Return the schema and name of each base table that has a primary key."""
        return (
            self.columns.filter(IS_BASE_TABLE)
            .filter("key_no > 0")
            .select(TABLE_ID)
            .distinct()
        )

    def describe(self, schema: str, table: str) -> SourceTable:
        """Look up a table, raising `SelectionError` if the catalog has no columns for it."""
        columns = collect_metadata(
            self.columns.filter(is_table(schema, table)), "catalog columns"
        )
        return SourceTable(
            schema, table, tuple(sorted(columns, key=lambda column: column.column_no))
        )

    def discover(self, selection: TableSelection) -> list[SourceTable]:
        """List the selected base tables, raising `SelectionError` if the schema is missing or no table matches."""
        selected = self.columns.filter(IS_BASE_TABLE).filter(selection.predicate())
        columns = collect_metadata(selected, "catalog columns")
        if (
            not columns
            and self.columns.filter(F.col("schema_name") == selection.schema).isEmpty()
        ):
            raise SelectionError(
                f"The {self.db_kind} schema {selection.schema} does not exist"
            )
        if not columns:
            raise SelectionError(f"No {self.db_kind} base table matches {selection}")
        return _tables(selection.schema, columns)

    def find(self, schema: str, table_names: Sequence[str]) -> list[SourceTable]:
        """Look up base tables by name, skipping views and unknown tables."""
        selected = self.columns.filter(IS_BASE_TABLE).filter(
            is_table(schema, *table_names)
        )
        return _tables(schema, collect_metadata(selected, "catalog columns"))

    def table_columns(self) -> DataFrame:
        """Return one row per table with its ordered `column_names` and `key_columns`."""

        def collect_sorted_names(ordinal_col: str) -> Column:
            collect_sql = f"collect_list(struct({ordinal_col}, column_name)) FILTER (WHERE {ordinal_col} > 0)"
            return F.expr(f"sort_array({collect_sql}).column_name")

        return self.columns.groupBy(*TABLE_ID).agg(
            collect_sorted_names("column_no").alias("column_names"),
            collect_sorted_names("key_no").alias("key_columns"),
        )

    def keyed(self, row_images: DataFrame) -> DataFrame:
        """Add `column_names` and `row_key` to exported rows, dropping rows from unknown tables."""
        joined = skew_join(row_images, self.table_columns(), TABLE_ID)
        return joined.withColumn("row_key", row_key("cells")).drop("key_columns")


def _tables(schema: str, columns: list[Row]) -> list[SourceTable]:
    sorted_columns = sorted(
        columns, key=lambda column: (column.table_name, column.column_no)
    )
    return [
        SourceTable(schema, name, tuple(group))
        for name, group in groupby(sorted_columns, lambda column: column.table_name)
    ]
