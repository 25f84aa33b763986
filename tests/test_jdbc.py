"""Tests for the schema discovery and export SQL, using DuckDB in place of a JDBC connection."""

from types import SimpleNamespace

import duckdb
import pytest

from tablesync.errors import ConfigurationError
from tablesync.sources.jdbc import MYSQL_SQL, POSTGRES_SQL, Database, ExportedSnapshot

SOURCE_SETUP_SQL = """
    SET GLOBAL disabled_optimizers = 'filter_pushdown';
    CREATE TYPE tid AS STRUCT(block bigint, item bigint);
    CREATE TYPE regclass AS text;
    CREATE MACRO pg_partition_tree(name) AS TABLE SELECT name AS relid WHERE false;
    -- The table has grown by two blocks since it was measured.
    CREATE MACRO pg_relation_size(name) AS if(name = '"store"."visits"', 38 * 8192, 0);
    CREATE MACRO pg_current_wal_lsn() AS '0/40';
    CREATE SCHEMA store;
    CREATE TABLE store.customers (id bigint PRIMARY KEY, email text);
    CREATE TABLE store.orders (id bigint PRIMARY KEY, paid boolean, "due by" date);
    INSERT INTO store.orders SELECT n * n * n, n % 2 = 0, if(n = 0, 'infinity', '2024-01-01') FROM range(400) r(n);
    CREATE TABLE store.stock (sku bigint, depot text, PRIMARY KEY (depot, sku));
    INSERT INTO store.stock SELECT n, if(n < 30, 'east', 'nor''west') FROM range(400) r(n);
    CREATE TABLE store.visits AS SELECT nullif(n // 2, 0) AS page, (n // 10, n % 10 + 1)::tid AS ctid
        FROM range(400) r(n);
    CREATE TABLE store.clicks (page bigint, ctid tid);
    CREATE TABLE store.refunds (id bigint PRIMARY KEY);
    CREATE VIEW store.paid_orders AS FROM store.orders WHERE paid;
    CREATE VIEW pg_columns AS
        SELECT * REPLACE (MAP {'BIGINT': 'int8', 'BOOLEAN': 'bool', 'VARCHAR': 'text', 'DATE': 'date'}[data_type]
            AS udt_name)
        FROM information_schema.columns WHERE column_name != 'ctid';
"""


class FakeJdbcReader(Database):
    """DuckDB-backed reader that runs each partition's query sequentially and records its row count."""

    def __init__(self, spark, connection, exported=None):
        super().__init__(
            spark, "unused", POSTGRES_SQL, connections=4, exported=exported
        )
        self.connection = connection
        self.part_sizes = []
        self.blocks = []

    def read(self, source, predicates=None, **_):
        source, cursor = (
            source.replace("information_schema.columns", "pg_columns"),
            self.connection.cursor(),
        )
        source = source.replace("current_setting('block_size')", "'8192'")
        queries = [
            f"SELECT * FROM {source} WHERE {predicate}"
            for predicate in predicates or ["true"]
        ]
        if predicates:
            block_queries = (
                f"SELECT DISTINCT part0.block FROM ({query})"
                for query in queries
                if "ctid" in source
            )
            self.blocks += [
                block
                for query in block_queries
                for (block,) in cursor.execute(query).fetchall()
            ]
            self.part_sizes += [
                len(cursor.execute(query).fetchall()) for query in queries
            ]
        arrow_table = cursor.sql(" UNION ALL ".join(queries)).to_arrow_table()
        return self.spark.createDataFrame(
            arrow_table if len(arrow_table) else arrow_table.schema.empty_table()
        )


@pytest.fixture(scope="module")
def database(spark):
    with duckdb.connect() as connection:
        connection.execute(SOURCE_SETUP_SQL)
        yield FakeJdbcReader(spark, connection)


@pytest.mark.parametrize(
    ("count", "firsts"), [(0, [0]), (2, [0, 1]), (1_001, [0, 250, 500, 750])]
)
def test_block_ranges_are_contiguous_and_bounded_for_range_scans(count, firsts):
    fake_df = SimpleNamespace(first=lambda: [count])
    session = SimpleNamespace(read=SimpleNamespace(jdbc=lambda *_, **__: fake_df))
    *bounded_ranges, last_range = Database(
        session, "unused", POSTGRES_SQL, connections=4
    )._block_ranges('"it\'s"')
    predicate_template = (
        "part0 >= CAST('({},0)' AS tid) AND part0 < CAST('({},0)' AS tid)"
    )
    assert bounded_ranges == list(map(predicate_template.format, firsts, firsts[1:]))
    assert last_range == f"part0 >= CAST('({firsts[-1]},0)' AS tid)"


def test_connections_import_exported_snapshot_before_user_init_statement():
    session = SimpleNamespace(
        read=SimpleNamespace(
            jdbc=lambda url, source, properties, predicates: properties
        )
    )
    exported = ExportedSnapshot("00000003-0000001B-1", "16/B374")
    user_options = {"sessionInitStatement": "SELECT 1"}
    options = Database(
        session, "unused", POSTGRES_SQL, user_options, exported=exported
    ).read("visits", predicates=["a", "b"])
    assert options["sessionInitStatement"].split("; ") == [
        "BEGIN",
        "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY",
        "SET TRANSACTION SNAPSHOT '00000003-0000001B-1'",
        "SELECT 1",
    ]
    with pytest.raises(ConfigurationError, match="cannot share"):
        Database(session, "unused", MYSQL_SQL, exported=exported)


@pytest.mark.parametrize(
    "text", ["00000003-0000001B-1", "@0/1", "3-1B'; SELECT '1@0/1", "3-1B-1@later"]
)
def test_exported_snapshot_requires_valid_name_and_lsn(text):
    with pytest.raises(ConfigurationError):
        ExportedSnapshot.parse(text)


def test_mysql_reads_use_cursor_fetch():
    session = SimpleNamespace(
        read=SimpleNamespace(jdbc=lambda url, source, properties: properties)
    )
    assert Database(session, "unused", MYSQL_SQL).read("orders") == {
        "fetchsize": "10000",
        "useCursorFetch": "true",
    }


def test_quotes_identifiers_and_converts_unsupported_types_to_text_at_source():
    assert POSTGRES_SQL.cell('a"b', "int8") == '"a""b"'
    assert POSTGRES_SQL.cell("tags", "_int4") == 'CAST("tags" AS text)'
    assert MYSQL_SQL.cell("a`b", "geometry") == "HEX(`a``b`)"
    assert MYSQL_SQL.cell("waited", "time") == "CAST(`waited` AS CHAR)"
