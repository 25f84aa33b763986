"""Publishes destination tables to the Spark catalog so that they can be queried by name in SQL.

Each table is exposed as a view over one external table per file layout. The view selects the current partitions,
widens them to the table's schema and filters out tombstones. No data is copied, and replacing the view is the only
step visible to readers. Views are persistent if the catalog is backed by a metastore, and otherwise last only for
the session.
"""

import re
from functools import partial
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablesync.functions.names import resolve_name_collisions
from tablesync.functions.sql import literal, quote
from tablesync.operators.evolve import widening_sql
from tablesync.operators.merge import REMOVED
from tablesync.session import collect_metadata, run_concurrently
from tablesync.sinks.files import Folder
from tablesync.sinks.parts import (
    Part,
    add_partitions,
    group_by_layout,
    create_external_table,
)
from tablesync.sinks.table import Table, TableOptions


class Dataset:
    """A database `name` containing views. Their backing external tables are in a separate `<name>__files` database."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self._views = quote(name)
        self._files = quote(f"{name}__files")
        for database in (self._views, self._files):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def table(
        self, name: str, path: str, options: TableOptions = TableOptions()
    ) -> Table:
        """Opens a table that is published immediately and republished after each load."""
        return _PublishedTable(self, name, path, options)

    def publish_folder(
        self, path: str, forget_replaced: bool = False
    ) -> dict[str, str]:
        """Publishes every table in a folder and returns the folder-to-name mapping from `get_table_names`."""
        names = get_table_names(self.spark, path)
        tables = {
            name: Table(self.spark, f"{path}/{folder}")
            for folder, name in names.items()
        }
        run_concurrently(
            self.spark,
            [partial(self.publish, *item, forget_replaced) for item in tables.items()],
        )
        return names

    def publish(self, name: str, table: Table, forget_replaced: bool = False) -> None:
        """Points the view `name` at the table's current data and schema, or drops it if the table was never written.

        Queries that have already resolved the view keep reading their snapshot. `forget_replaced` drops superseded
        partitions and external tables from the catalog, so use it only when no such query is running. The same
        restriction applies to deleting the table's unused folders.
        """
        view = f"{self._views}.{quote(name)}"
        prefix = f"{name.lower()}_{_digest(name.lower())}_"
        groups = {
            prefix + _digest(f"{table.path} {parts[0].layout}"): parts
            for parts in group_by_layout(table.parts)
        }
        ext_tables = [
            _ExternalTable(table, f"{self._files}.{quote(key)}", parts)
            for key, parts in groups.items()
        ]
        published = self._shown(view, table)
        if not table.exists:
            self.spark.sql(f"DROP VIEW IF EXISTS {view}")
        elif (published.schema, published.parts) != (table.schema, table.parts):
            for ext_table in ext_tables:
                ext_table.add_beyond(published.parts)
            query = _build_view_sql(table.schema, ext_tables)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT {literal(_describe_version(table))} AS {query}"
            )

        if forget_replaced:
            for ext_table in ext_tables:
                ext_table.forget_replaced()
            tables_df = self.spark.sql(
                f"SHOW TABLES IN {self._files} LIKE {literal(prefix + '*')}"
            )
            for stale_name in {
                row.tableName for row in collect_metadata(tables_df, "external tables")
            } - groups.keys():
                self.spark.sql(f"DROP TABLE {self._files}.{quote(stale_name)}")

    def _shown(self, view: str, table: Table) -> Table:
        """Returns the table at the version recorded in the view's comment, or at version 0 if there is no match."""
        comment = (
            self.spark.catalog.tableExists(view)
            and self.spark.catalog.getTable(view).description
        )
        version_match = re.match(r"Version (\d+) ", comment or "")
        published = table.at(
            min(int(version_match[1]), table.version) if version_match else 0
        )
        return published if _describe_version(published) == comment else table.at(0)


def get_table_names(spark: SparkSession, path: str) -> dict[str, str]:
    """Maps each subfolder to its published table name.

    Dashes are replaced with underscores, and case-insensitive name collisions are resolved with a suffix.
    """
    candidate_names = {
        folder: folder.replace("-", "_") for folder in Folder(spark, path).names_in(".")
    }
    return resolve_name_collisions(candidate_names, reserved=[], stored=[])


class _ExternalTable:
    """An external table over the given parts' subfolders, partitioned by write ID and load or bucket number."""

    def __init__(self, table: Table, name: str, parts: list[Part]):
        self._spark = table.spark
        self._root = table.path
        self._name = name
        self._parts, self._layout = parts, parts[0].layout
        self._number = self._layout.partition
        self._write = f"write_{_digest(repr(self._layout))}"

    def add_beyond(self, published_parts: list[Part]) -> None:
        partition_schema = f"{self._write} string, {self._number} int"
        create_external_table(
            self._spark, self._name, self._root, self._layout, partition_schema
        )
        registered = self._folders(published_parts)
        missing = {
            spec: folder
            for spec, folder in self._folders(self._parts).items()
            if spec not in registered
        }
        add_partitions(self._spark, self._name, self._root, missing)

    def rows_sql(self, schema: StructType) -> str:
        def build_partition_filter(part: Part) -> str:
            condition = (
                f"IN ({', '.join(map(str, part.buckets))})"
                if part.buckets
                else f"< {part.loads}"
            )
            return f"{self._write} = {literal(_get_write_id(part))} AND {self._number} {condition}"

        columns = ", ".join(widening_sql(self._layout.schema, schema))
        return f"SELECT {columns} FROM {self._name} WHERE {' OR '.join(map(build_partition_filter, self._parts))}"

    def forget_replaced(self) -> None:
        partitions = collect_metadata(
            self._spark.sql(f"SHOW PARTITIONS {self._name}"), "partitions"
        )
        registered = {
            self._values(*(pair.partition("=")[2] for pair in path.split("/")))
            for (path,) in partitions
        }
        if stale_partitions := [
            f"PARTITION ({spec})"
            for spec in registered - self._folders(self._parts).keys()
        ]:
            self._spark.sql(
                f"ALTER TABLE {self._name} DROP {', '.join(stale_partitions)}"
            )

    def _folders(self, parts: list[Part]) -> dict[str, str]:
        return {
            self._values(_get_write_id(part), num): part.subfolder(num)
            for part in parts
            for num in part.numbers
        }

    def _values(self, write_id: str, number: int | str) -> str:
        return f"{self._write} = {literal(write_id)}, {self._number} = {number}"


class _PublishedTable(Table):
    def __init__(self, dataset: Dataset, name: str, path: str, options: TableOptions):
        super().__init__(dataset.spark, path, options)
        self._show = partial(dataset.publish, name, self)
        self._show()

    def _commit(self, schema: StructType, parts: list[Part], state: dict) -> None:
        super()._commit(schema, parts, state)
        self._show()


def _build_view_sql(schema: StructType, ext_tables: list[_ExternalTable]) -> str:
    empty_query = f"SELECT {', '.join(widening_sql(StructType(), schema))} WHERE false"
    query = (
        " UNION ALL ".join(ext_table.rows_sql(schema) for ext_table in ext_tables)
        or empty_query
    )
    if REMOVED not in schema.names:
        return query
    visible_columns = ", ".join(quote(name) for name in schema.names if name != REMOVED)
    return f"SELECT {visible_columns} FROM ({query}) WHERE {REMOVED} IS NOT TRUE"


def _describe_version(table: Table) -> str:
    return f"Version {table.version} of {table.path} ({_digest(str([part.folder for part in table.parts]))})"


def _get_write_id(part: Part) -> str:
    return part.folder.rpartition("/")[2]


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:12]
