"""Discover the tables of a live database and export them in parallel over JDBC.

The results match the landed catalog and snapshot schemas, so replication jobs can consume them directly.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.errors import ConfigurationError
from tablesync.functions.positions import parse_pg_position
from tablesync.operators.evolve import conform_to_schema, union_all
from tablesync.sinks.workspace import stage
from tablesync.sources.catalog import SourceTable
from tablesync.sources.landed import SCHEMAS

_SESSION_INIT_OPTION = "sessionInitStatement"
_SAMPLES_PER_CONNECTION = 256
_SAMPLE_SQL = """
    SELECT ROW_NUMBER() OVER (ORDER BY {columns}) AS place, {cells}
    FROM (SELECT {columns} FROM {source} ORDER BY %s LIMIT {size}) drawn"""


@dataclass(frozen=True)
class BlockPartitioning:
    """SQL templates for partitioning a table read by physical block.

    Attributes:
        count: A query for the table's block count, with `{name}` given as a string literal.
        address: The expression for a row's physical location.
        start: The literal for the first address in `{block}`.
    """

    count: str
    address: str
    start: str


@dataclass(frozen=True)
class ExportedSnapshot:
    """The `name` and log `position` of a PostgreSQL snapshot that another session holds open.

    Creating a replication slot returns both, as `snapshot_name` and `consistent_point`.
    """

    name: str
    position: str

    def __post_init__(self):
        if (
            not re.fullmatch(r"[0-9A-Fa-f]+(-[0-9A-Fa-f]+)+", self.name)
            or not self.position
        ):
            raise ConfigurationError(
                "An exported snapshot needs a name and a position: 00000003-0000001B-1@16/B374"
            )
        parse_pg_position(self.position)

    @classmethod
    def parse(cls, text: str) -> "ExportedSnapshot":
        """Parse a `name@position` string."""
        name, _, position = text.partition("@")
        return cls(name, position)


@dataclass(frozen=True)
class SqlFlavor:
    """Dialect-specific SQL for discovering and exporting tables.

    Columns of `integer_types` and `text_types` are read without a cast. JDBC would reject or alter some
    values of all other types (`infinity`, `NaN`, zero dates, times over 24 hours), so the database casts
    them to the text format of its log, using `text_casts` with `text_cast` as the fallback.

    Tables keyed by integers and `ordered_types`, whose comparisons with string literals match their sort order,
    are range-partitioned on boundaries from the `sample` query. Other tables are partitioned by physical `blocks`
    if the database exposes them, or else by the hash expression `spread`, which costs a full scan per connection.
    Where supported, `join_snapshot` imports the exported snapshot `{name}` into a connection.
    """

    db_kind: str
    quote: str
    type_column: str
    integer_types: tuple[str, ...]
    text_types: tuple[str, ...]
    text_cast: str
    text_casts: Mapping[str, str]
    ordered_types: tuple[str, ...]
    sample: str
    log_position: str
    blocks: BlockPartitioning | None = None
    spread: str | None = None
    join_snapshot: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def name(self, name: str) -> str:
        """Quote an identifier."""
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote

    def cell(self, column: str, data_type: str) -> str:
        """Return the SELECT expression for a column, cast to text if needed."""
        if data_type in self.integer_types + self.text_types:
            return self.name(column)
        return self.text_casts.get(data_type, self.text_cast).format(self.name(column))


POSTGRES_SQL = SqlFlavor(
    db_kind="postgres",
    quote='"',
    type_column="udt_name",
    integer_types=("int2", "int4", "int8"),
    text_types=("text", "varchar", "bpchar"),
    text_cast="CAST({} AS text)",
    text_casts={"bool": "CASE WHEN {0} THEN 't' WHEN NOT {0} THEN 'f' END"},
    ordered_types=(
        "text",
        "varchar",
        "bpchar",
        "uuid",
        "numeric",
        "date",
        "timestamp",
        "timestamptz",
    ),
    sample=_SAMPLE_SQL % "RANDOM()",
    # PostgreSQL 14+ scans only the blocks in a ctid range. Block numbers start at 0 in each table partition.
    blocks=BlockPartitioning(
        count="""
            SELECT MAX(pg_relation_size(relid)) / CAST(current_setting('block_size') AS bigint) AS blocks
            FROM (SELECT relid FROM pg_partition_tree({name}) UNION ALL SELECT CAST({name} AS regclass)) parts""",
        address="ctid",
        start="CAST('({block},0)' AS tid)",
    ),
    log_position="SELECT CAST(pg_current_wal_lsn() AS text) AS place, '' AS executed",
    join_snapshot="BEGIN; SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY; SET TRANSACTION SNAPSHOT {name}",
)

MYSQL_SQL = SqlFlavor(
    db_kind="mysql",
    quote="`",
    type_column="data_type",
    integer_types=("smallint", "mediumint", "int", "bigint"),
    text_types=("char", "varchar", "tinytext", "text", "mediumtext", "longtext"),
    text_cast="CAST({} AS CHAR)",
    text_casts={
        "bit": "BIN({})",
        **dict.fromkeys(
            ["binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob"],
            "HEX({})",
        ),
        **dict.fromkeys(
            ["geometry", "point", "linestring", "polygon", "geomcollection"], "HEX({})"
        ),
        **dict.fromkeys(["multipoint", "multilinestring", "multipolygon"], "HEX({})"),
    },
    ordered_types=("char", "varchar", "tinyint", "decimal", "date", "datetime"),
    sample=_SAMPLE_SQL % "RAND()",
    spread="MOD(CRC32(CONCAT_WS('|', {columns})), {count})",
    log_position="""
        SELECT CONCAT(`local`->>'$.binary_log_file', ':', `local`->>'$.binary_log_position') AS place,
            `local`->>'$.gtid_executed' AS executed
        FROM performance_schema.log_status""",
    # Without a cursor, the connector ignores the fetch size and buffers an entire partition in memory.
    options={"useCursorFetch": "true"},
)


class Database:
    """A live source database. `options` are Spark's JDBC options, such as `user` and `password`.

    An export opens at most `connections` connections at once. They don't share a transaction, so replication saves
    the `log_position` first and replays the log from there to reconcile concurrent changes. This does not work for
    keyless tables, where updated rows can move between blocks and be missed or read twice. With an `exported`
    snapshot, all connections (including task retries) see the same state, and the log resumes exactly at that point.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        flavor: SqlFlavor,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
        exported: ExportedSnapshot | None = None,
    ):
        self.spark = spark
        self.url = url
        self.flavor = flavor
        self.connections = connections
        self._options = {"fetchsize": "10000", **flavor.options, **(options or {})}
        self._exported = exported
        if exported:
            if not flavor.join_snapshot:
                raise ConfigurationError(
                    f"Connections to {flavor.db_kind} cannot share a snapshot"
                )
            # The snapshot must be imported before the transaction's first query.
            statements = [
                flavor.join_snapshot.format(name=_sql_literal(exported.name)),
                self._options.get(_SESSION_INIT_OPTION),
            ]
            self._options[_SESSION_INIT_OPTION] = "; ".join(filter(None, statements))

    def read(self, source: str, **partitioning) -> DataFrame:
        """Read a table or an aliased subquery, passing `partitioning` to `DataFrameReader.jdbc`."""
        return self.spark.read.jdbc(
            self.url, source, properties=self._options, **partitioning
        )

    def catalog(self, schema: str) -> DataFrame:
        """Read the columns and primary keys of a schema's tables and views from `information_schema`."""

        def read_view(name: str, *columns: str) -> DataFrame:
            df = self.read(f"information_schema.{name}").filter(
                F.col("table_schema") == schema
            )
            return df.selectExpr("table_name AS table_name", *columns)

        constraints = read_view(
            "table_constraints", "constraint_name", "constraint_type"
        )
        primary_keys = constraints.filter("constraint_type = 'PRIMARY KEY'")
        key_columns = read_view(
            "key_column_usage",
            "constraint_name",
            "column_name",
            "ordinal_position AS key_no",
        )
        primary_key_columns = key_columns.join(
            primary_keys, ["table_name", "constraint_name"], "left_semi"
        )
        is_decimal = f"lower({self.flavor.type_column}) IN ('numeric', 'decimal')"
        columns = read_view(
            "columns",
            "column_name AS column_name",
            "ordinal_position AS column_no",
            f"lower({self.flavor.type_column}) AS data_type",
            f"if({is_decimal}, numeric_precision, NULL) AS num_precision",
            f"if({is_decimal}, numeric_scale, NULL) AS num_scale",
        )
        catalog_df = (
            read_view("tables", "table_type AS table_type")
            .join(columns, "table_name", "left")
            .join(primary_key_columns, ["table_name", "column_name"], "left")
            .withColumns(
                {"db_kind": F.lit(self.flavor.db_kind), "schema_name": F.lit(schema)}
            )
        )
        return stage(
            conform_to_schema(catalog_df, SCHEMAS["source_catalog"]).fillna(
                0, ["key_no"]
            ),
            "catalog",
        )

    def log_position(self) -> tuple[str, str | None]:
        """Return the log position (the exported snapshot's, or else the current one) and any executed GTID set."""
        if self._exported:
            return self._exported.position, None
        position, executed = self.read(f"({self.flavor.log_position}) log_end").first()
        return position, executed or None

    def export(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Stage the tables as text row images, exporting one table at a time across all connections."""
        return union_all([stage(self._images(table), "export") for table in tables])

    def _images(self, table: SourceTable) -> DataFrame:
        source = f"{self.flavor.name(table.schema)}.{self.flavor.name(table.name)}"
        partition_exprs, predicates = self._parts(table, source)
        select_exprs = [
            self.flavor.cell(column.column_name, column.data_type)
            for column in table.columns
        ]
        query = f"(SELECT {_alias_by_index(partition_exprs, 'part')}, {_alias_by_index(select_exprs, 'c')} FROM {source}) exported"
        row_images = self.read(query, predicates=predicates).select(
            F.monotonically_increasing_id().alias("row_id"),
            F.array(
                *(
                    F.col(f"c{index}").cast("string")
                    for index in range(len(select_exprs))
                )
            ).alias("cells"),
        )
        metadata = {
            "db_kind": self.flavor.db_kind,
            "schema_name": table.schema,
            "table_name": table.name,
        }
        return row_images.select(
            "row_id",
            *(F.lit(value).alias(name) for name, value in metadata.items()),
            "cells",
        )

    def _parts(self, table: SourceTable, source: str) -> tuple[list[str], list[str]]:
        """Return partition expressions (`part0`, ...) and one predicate per connection, together covering every row.

        Key range predicates use the primary key index. The database samples and sorts the keys, so partition
        boundaries respect its collation and account for gaps in the IDs.
        """
        flavor = self.flavor
        types = {column.column_name: column.data_type for column in table.columns}
        key_prefix = list(
            takewhile(
                lambda name: types[name] in flavor.integer_types + flavor.ordered_types,
                table.key,
            )
        )
        columns = ", ".join(map(flavor.name, key_prefix or table.key or types))
        if not key_prefix and flavor.blocks:
            return [flavor.blocks.address], self._block_ranges(source)
        if not key_prefix:
            hash_expr = flavor.spread.format(columns=columns, count=self.connections)
            return [hash_expr], [
                f"part0 = {index}" for index in range(self.connections)
            ]

        select_list = _alias_by_index(
            [flavor.cell(name, types[name]) for name in key_prefix], "c"
        )
        sample_size = _SAMPLES_PER_CONNECTION * self.connections
        sample_query = flavor.sample.format(
            cells=select_list, columns=columns, source=source, size=sample_size
        )
        samples = [
            tuple(row[1:])
            for row in sorted(self.read(f"({sample_query}) sampled").collect())
        ]
        # Backslash escaping in string literals differs between databases.
        samples = [
            key
            for key in samples
            if all(value is not None and "\\" not in str(value) for value in key)
        ]
        step = len(samples) // self.connections + 1
        bound_predicates = [
            "1 = 0",
            *map(_key_less_than, dict.fromkeys(samples[step::step])),
            "1 = 1",
        ]
        first, *rest = (
            f"NOT ({start}) AND ({end})" for start, end in pairwise(bound_predicates)
        )
        return list(map(flavor.name, key_prefix)), [f"{first} OR part0 IS NULL", *rest]

    def _block_ranges(self, source: str) -> list[str]:
        """Build predicates for contiguous block ranges of similar size. The last is unbounded as the table may grow."""
        blocks = self.flavor.blocks
        block_count = int(
            self.read(
                f"({blocks.count.format(name=_sql_literal(source))}) measured"
            ).first()[0]
        )
        start_blocks = sorted(
            {
                block_count * index // self.connections
                for index in range(self.connections)
            }
        )
        bounds = [blocks.start.format(block=block) for block in start_blocks]
        return [
            *(f"part0 >= {start} AND part0 < {end}" for start, end in pairwise(bounds)),
            f"part0 >= {bounds[-1]}",
        ]


def _sql_literal(value: int | str) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def _alias_by_index(expressions: Sequence[str], prefix: str) -> str:
    return ", ".join(
        f"{expression} AS {prefix}{index}"
        for index, expression in enumerate(expressions)
    )


def _key_less_than(point: Sequence[int | str], number: int = 0) -> str:
    """Build a predicate for keys that are lexicographically less than `point`."""
    value, *rest = point
    bound = _sql_literal(value)
    tiebreaker = (
        f" OR part{number} = {bound} AND ({_key_less_than(rest, number + 1)})"
        if rest
        else ""
    )
    return f"part{number} < {bound}{tiebreaker}"
