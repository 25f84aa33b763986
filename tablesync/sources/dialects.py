"""Type mappings for PostgreSQL and MySQL, and parsing of each database's text output format."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Row

from tablesync.errors import ConfigurationError
from tablesync.functions.column_types import (
    BIGINT,
    DOUBLE,
    GEOJSON,
    JSON,
    TEXT,
    VARIANT,
    ColumnType,
    array_type,
    decimal_type,
)
from tablesync.functions.sql import literal

# A table's columns as ordered (name, type) pairs.
Layout = Sequence[tuple[str, ColumnType]]
# Column definitions from the change log, keyed by `layout_id`, oldest first.
LogLayouts = Mapping[str, Sequence[Row]]
# User-supplied type overrides for a table, keyed by column name.
Hints = Mapping[str, str]

# The logical type for each supported numeric type hint.
_NUMBER_HINTS = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "bigint": "bigint",
    "float": "double",
    "double": "double",
    "decimal": "decimal",
}


class Dialect(ABC):
    """Maps one database's type names to column types."""

    db_kind: str

    @abstractmethod
    def catalog_type(
        self, data_type: str, precision: int | None, scale: int | None
    ) -> ColumnType:
        """Resolve a column's type from its catalog definition."""

    @abstractmethod
    def log_type(self, column: Row) -> ColumnType:
        """Resolve a column's type from its change log definition."""

    @abstractmethod
    def named_types(self) -> Mapping[str, ColumnType]:
        """Return the types with a database-specific text format, keyed by hint name."""

    def log_layout(self, columns: Sequence[Row], known_layout: Layout = ()) -> Layout:
        """Build a layout from change log column definitions, using `known_layout` to resolve ambiguous types."""
        known_types = dict(known_layout)
        layout = []
        for column in columns:
            name = column.column_name
            column_type = self.log_type(column)
            use_known_type = (
                name in known_types and known_types[name].spark == column_type.may_be
            )
            layout.append((name, known_types[name] if use_known_type else column_type))
        return layout

    def with_hints(self, layout: Layout, hints: Hints | None) -> Layout:
        """Override column types with hints. A hint is a Spark SQL type, or `text`, `json` or `geojson`."""
        hints = hints or {}
        return [
            (
                name,
                (
                    self._hinted(hints[name], column_type)
                    if name in hints
                    else column_type
                ),
            )
            for name, column_type in layout
        ]

    def _hinted(self, hint: str, source_type: ColumnType = TEXT) -> ColumnType:
        hint = hint.lower().replace(" ", "")
        types_by_hint = {
            "text": TEXT,
            "string": TEXT,
            "json": JSON,
            "variant": VARIANT,
            **self.named_types(),
        }
        if hint == source_type.spark:
            return source_type
        if hint in types_by_hint:
            return types_by_hint[hint]
        if numeric_match := re.fullmatch(
            rf"({'|'.join(_NUMBER_HINTS)})(\(\d+,\d+\))?", hint
        ):
            return ColumnType(_NUMBER_HINTS[numeric_match[1]], hint)
        if array_match := re.fullmatch(r"array<([^<>]+)>", hint):
            return array_type(self._hinted(array_match[1]))
        raise ConfigurationError(f"Unknown type hint: {hint}")


# Map BC dates to NULL, because Spark would parse `0044-03-15 BC` and ignore the era.
_PG_DATE = "if(endswith(<cell>, 'BC'), NULL, try_cast(<cell> AS date))"
_PG_TIMESTAMP = "try_cast(if(substring(<cell>, 11) RLIKE '[Z+-]', <cell>, concat(<cell>, 'Z')) AS timestamp)"
_PG_BYTES = r"if(startswith(<cell>, '\\x') AND length(<cell>) % 2 = 0, unhex(substring(<cell>, 3)), NULL)"

# PostgreSQL built-in types by catalog name; all others fall back to text.
PG_TYPES = {
    "bool": ColumnType(
        "bool", "boolean", "CASE <cell> WHEN 't' THEN true WHEN 'f' THEN false END"
    ),
    "bytea": ColumnType("binary", "binary", _PG_BYTES),
    "int8": BIGINT,
    "int2": ColumnType("bigint", "smallint"),
    "int4": ColumnType("bigint", "int"),
    "json": JSON,
    "float4": ColumnType("double", "float"),
    "float8": DOUBLE,
    "varchar": TEXT,
    "date": ColumnType("date", "date", _PG_DATE),
    "time": ColumnType("time", "string", "<cell>"),
    "timestamp": ColumnType("timestamp", "timestamp_ntz"),
    "timestamptz": ColumnType("timestamp", "timestamp", _PG_TIMESTAMP),
    "numeric": decimal_type(38, 9),
    "jsonb": JSON,
}

# Type OIDs recognized in the change log; all others fall back to text.
PG_TYPE_NAMES = {
    16: "bool",
    17: "bytea",
    20: "int8",
    21: "int2",
    23: "int4",
    114: "json",
    701: "float8",
    1043: "varchar",
    1082: "date",
    1083: "time",
    1114: "timestamp",
    1184: "timestamptz",
    1700: "numeric",
    3802: "jsonb",
}
_PG_FLOAT4_OID = 700

# A type modifier is -1 if unspecified. For varchar and numeric it is offset by a 4-byte header.
PG_NO_MODIFIER = -1
PG_MODIFIER_OFFSET = 4


class Postgres(Dialect):
    """Dialect for PostgreSQL's text output format."""

    db_kind = "postgres"

    def catalog_type(self, data_type, precision, scale):
        if data_type == "numeric" and precision is not None:
            return decimal_type(precision, scale or 0)
        return PG_TYPES.get(data_type, TEXT)

    def log_type(self, column):
        if column.type_oid == _PG_FLOAT4_OID:
            return replace(TEXT, may_be="float")
        precision = scale = None
        if column.typmod != PG_NO_MODIFIER:
            precision, scale = divmod(column.typmod - PG_MODIFIER_OFFSET, 1 << 16)
        return self.catalog_type(PG_TYPE_NAMES.get(column.type_oid), precision, scale)

    def named_types(self):
        column_types = (
            PG_TYPES[name]
            for name in ("bool", "bytea", "date", "timestamp", "timestamptz")
        )
        return {column_type.spark: column_type for column_type in column_types}


# MySQL binlog field types by logical type; all others fall back to text.
MYSQL_FIELD_TYPES = {
    "bigint": ("TINY", "SHORT", "INT24", "LONG", "LONGLONG", "YEAR"),
    "double": ("FLOAT", "DOUBLE"),
    "decimal": ("DECIMAL", "NEWDECIMAL"),
    "timestamp": ("DATETIME", "DATETIME2", "TIMESTAMP", "TIMESTAMP2"),
    "date": ("DATE",),
    "time": ("TIME", "TIME2"),
    "binary": ("TINY_BLOB", "MEDIUM_BLOB", "LONG_BLOB", "BLOB"),
    "bool": ("BIT",),
    "json": ("JSON",),
    "geometry": ("GEOMETRY",),
}

# Catalog type names that are not simply a lowercase field type.
_MYSQL_CATALOG_TYPES = {
    "bigint": ("tinyint", "smallint", "mediumint", "int", "integer", "bigint"),
    "decimal": ("numeric",),
    "binary": ("binary", "varbinary", "tinyblob", "mediumblob", "longblob"),
    "bool": ("bool", "boolean"),
    "geometry": (
        "point",
        "linestring",
        "polygon",
        "multipoint",
        "multilinestring",
        "multipolygon",
        "geomcollection",
    ),
}
_MYSQL_LOGICAL_TYPES = {
    name.upper(): logical_type
    for type_mapping in (MYSQL_FIELD_TYPES, _MYSQL_CATALOG_TYPES)
    for logical_type, names in type_mapping.items()
    for name in names
}

# Default precision and scale for decimals that do not declare them.
MYSQL_DEFAULT_DECIMAL = (36, 2)

# Zero-pad the hour in values such as `7:05:00` and `-7:05:00` to two digits.
_MYSQL_TIME = """CASE instr(<cell>, ':')
    WHEN 2 THEN concat('0', <cell>)
    WHEN 3 THEN replace(<cell>, '-', '-0')
    ELSE <cell> END"""


def _timestamp_type_in_zone(zone: str) -> ColumnType:
    parse_sql = f"try_cast(concat(<cell>, ' ', {literal(zone)}) AS timestamp)"
    return ColumnType("timestamp", "timestamp", parse_sql)


# The binlog reports TEXT columns as blobs and VARBINARY columns as strings, so both types are ambiguous.
_MYSQL_TYPES = {
    "bigint": BIGINT,
    "double": DOUBLE,
    "decimal": decimal_type(*MYSQL_DEFAULT_DECIMAL),
    "timestamp": _timestamp_type_in_zone("UTC"),
    "date": ColumnType("date", "date"),
    "time": ColumnType("time", "string", _MYSQL_TIME),
    "binary": ColumnType(
        "binary", "binary", "if(length(<cell>) % 2 = 0, unhex(<cell>), NULL)", "string"
    ),
    "bool": ColumnType(
        "bool", "boolean", "if(<cell> RLIKE '^[01]+$', contains(<cell>, '1'), NULL)"
    ),
    "json": JSON,
    "geometry": GEOJSON,
    "text": replace(TEXT, may_be="binary"),
}


class MySql(Dialect):
    """Dialect for MySQL's text output format. TIMESTAMP values are local to `capture_zone`; DATETIME values are UTC."""

    db_kind = "mysql"

    def __init__(self, capture_zone: str = "UTC"):
        self.capture_zone = capture_zone

    def catalog_type(self, data_type, precision, scale):
        type_name = data_type.upper()
        logical_type = _MYSQL_LOGICAL_TYPES.get(type_name, "text")
        if logical_type == "decimal" and precision is not None and scale is not None:
            return decimal_type(precision, scale)
        if logical_type == "timestamp" and type_name.startswith("TIMESTAMP"):
            return _timestamp_type_in_zone(self.capture_zone)
        return _MYSQL_TYPES[logical_type]

    def log_type(self, column):
        return self.catalog_type(
            column.field_type or "", column.num_precision, column.num_scale
        )

    def named_types(self):
        column_types = (
            _MYSQL_TYPES[name] for name in ("bool", "binary", "date", "timestamp")
        )
        timestamp_ntz = ColumnType("timestamp", "timestamp_ntz")
        return {column_type.spark: column_type for column_type in column_types} | {
            "timestamp_ntz": timestamp_ntz,
            "geojson": GEOJSON,
        }
