"""Column types: SQL for parsing text values into Spark types, and placeholder values for tombstones."""

from dataclasses import dataclass

from tablesync.functions.sql import literal

MAX_DECIMAL_DIGITS = 38

# Placeholders for null values in delete rows, keyed by logical type.
PLACEHOLDERS = {
    "bigint": "0",
    "double": "0",
    "decimal": "0",
    "bool": "true",
    "text": "",
    "binary": " ",
    "date": "2000-01-01",
    "time": "00:00:00",
    "timestamp": "2000-01-01 00:00:00Z",
    "json": "[0]",
}


@dataclass(frozen=True)
class ColumnType:
    """The type of a source column.

    Attributes:
        logical: The database-independent logical type, which determines the placeholder.
        spark: The target Spark SQL type.
        parse: SQL template that parses `<cell>` as `<type>`, returning null if the conversion fails.
        may_be: An alternative Spark type that is indistinguishable in the log and that the catalog may select.
    """

    logical: str
    spark: str
    parse: str = "try_cast(<cell> AS <type>)"
    may_be: str | None = None

    def value_sql(self, cell: str) -> str:
        """Return the SQL expression that parses a text value as this type."""
        return self.parse.replace("<type>", self.spark).replace("<cell>", cell)

    @property
    def placeholder_sql(self) -> str:
        """SQL for the placeholder that fills nulls in delete rows; null if the type has no placeholder."""
        return f"try_cast({literal(PLACEHOLDERS.get(self.logical))} AS {self.spark})"

    @property
    def can_be_unfit(self) -> bool:
        """Whether converting text to this type can fail."""
        return self.spark != "string"


TEXT = ColumnType("text", "string", "<cell>")
JSON = ColumnType("json", "string", "<cell>")
GEOJSON = ColumnType("geojson", "string", "<cell>")
VARIANT = ColumnType("variant", "variant", "try_parse_json(<cell>)")
BIGINT = ColumnType("bigint", "bigint")
DOUBLE = ColumnType("double", "double")


def decimal_type(precision: int, scale: int) -> ColumnType:
    """Return a decimal type, falling back to text if Spark does not support the precision and scale."""
    is_supported = 0 <= scale <= precision and 0 < precision <= MAX_DECIMAL_DIGITS
    return (
        ColumnType("decimal", f"decimal({precision},{scale})") if is_supported else TEXT
    )


def array_type(element_type: ColumnType) -> ColumnType:
    """Return the type for 1-D arrays such as `{3,NULL,"a b"}`. Any invalid element makes the whole array null."""
    item_pattern = r'"(?:[^"\\]|\\.)*+"|[^,{}"]++'
    array_pattern = literal(
        rf"(?s)\A\{{(?:(?:{item_pattern})(?:,(?:{item_pattern}))*+)?\}}\z"
    )
    unquote_pattern = literal(r'(?s)\\(.)|"')
    items_sql = f"regexp_extract_all(<cell>, {literal('(?s)' + item_pattern)}, 0)"
    element_sql = element_type.value_sql(
        f"regexp_replace(_item, {unquote_pattern}, '$1')"
    )
    is_valid_sql = f"<cell> RLIKE {array_pattern} AND forall({items_sql}, _item -> _item = 'NULL' OR {element_sql} IS NOT NULL)"
    array_sql = (
        f"transform({items_sql}, _item -> if(_item = 'NULL', NULL, {element_sql}))"
    )
    return ColumnType(
        "array",
        f"array<{element_type.spark}>",
        f"CASE WHEN {is_valid_sql} THEN {array_sql} END",
    )
