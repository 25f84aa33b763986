"""Helpers for reading JSON with an unknown schema using Spark's variant type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.expressions import ColumnOrName, collection_literal
from tablesync.functions.times import parse_iso_timestamp

CONTAINER_KINDS = ["object", "list"]

# A Unicode noncharacter reserved for internal use. It marks the content we insert into JSON text.
_SENTINEL = "\ufdd0"

# JSON types keyed by variant type prefix. All other variant types are numbers.
_KINDS = {
    "VOI": "null",
    "STR": "string",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "list",
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER_PATTERN = r"(?!-0)-?[0-9]{1,18}+(?![0-9.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Skips strings, punctuation and short integers, then captures a number whose formatting would be lost in parsing.
_NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++|{_SHORT_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
_INEXACT_FIELD_PATTERN = r'"\s*+:\s*+(?:-0|-?[0-9]++[.eE]|-?[0-9]{19})'


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session-wide setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def member(value: ColumnOrName, path: str = "", data_type: str = "string") -> Column:
    """Extract the field at a path such as `items[0].field`, or null if it is missing or cannot be cast."""
    separator = "." if path and not path.startswith("[") else ""
    return F.try_variant_get(value, f"${separator}{path}", data_type)


def get_timestamp_field(value: ColumnOrName, path: str) -> Column:
    """Extract a nested field as a timestamp, or null if it is not ISO 8601 with an offset."""
    return parse_iso_timestamp(member(value, path))


def get_json_text_field(json_text: ColumnOrName, path: str) -> Column:
    """Extract a nested field from a JSON string column."""
    return member(F.try_parse_json(json_text), path)


def object_to_map(value: ColumnOrName) -> Column:
    """Convert a JSON object to a map. Return null for other types."""
    return member(value, data_type="map<string, variant>")


def elements(value: ColumnOrName) -> Column:
    """Convert a JSON array to an array of variants. Return null for other types."""
    return member(value, data_type="array<variant>")


def is_object(value: ColumnOrName) -> Column:
    """Check whether a value is a JSON object without inspecting its fields."""
    return F.isnotnull(member(value, data_type="struct<>"))


def json_kind(value: ColumnOrName) -> Column:
    """Return a value's JSON type: null, string, boolean, object, list or number."""
    prefix = F.substring(F.schema_of_variant(value), 1, 3)
    return F.coalesce(
        F.try_element_at(collection_literal(_KINDS, "map<string, string>"), prefix),
        F.lit("number"),
    )


def parse_with_sentinel(text: ColumnOrName) -> Column:
    """Parse JSON text wrapped in an array, with a sentinel as the second element.

    Spark's parser stops after the first value, so the sentinel is needed to detect trailing content.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))


def is_valid_document(wrapped: ColumnOrName) -> Column:
    """Check whether a `parse_with_sentinel` result came from exactly one valid JSON value."""
    return member(wrapped, "[1]").eqNullSafe(_SENTINEL)


def may_lose_number_format(text: Column) -> Column:
    """Cheaply check whether any field in the JSON text may need `preserve_number_literals`."""
    return text.rlike(_INEXACT_FIELD_PATTERN)


def preserve_number_literals(text: ColumnOrName) -> Column:
    """Rewrite numbers such as `1.50` and `1e3` as sentinel-prefixed strings so that parsing preserves them."""
    return F.regexp_replace(text, _NEXT_INEXACT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')


def extract_number_literal(text: Column) -> Column:
    """Return the original literal saved by `preserve_number_literals`, or null for any other string."""
    return F.when(text.startswith(_SENTINEL), F.substr(text, F.lit(2)))


def restore_numbers(value: ColumnOrName) -> Column:
    """Undo `preserve_number_literals` in a parsed value."""
    return F.parse_json(
        F.regexp_replace(F.to_json(value), f'"{_SENTINEL}([^"]*)"', "$1")
    )


def is_same_value(left: Column, right: Column) -> Column:
    """Check whether two variants serialized with `to_json` are equal, ignoring number formatting.

    Parsing has already sorted the keys and normalized the escapes. The comparison is null-safe.
    """

    def normalize_number(token: Column) -> Column:
        number = token.try_cast("decimal(38,18)")
        is_exact = number.cast("double") == token.try_cast("double")
        return F.when(
            token.rlike(r"E|\.0$") & is_exact, F.to_json(number.cast("variant"))
        ).otherwise(token)

    def tokenize(text: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(
                text, F.lit(f"{_STRING_PATTERN}|{_NUMBER_PATTERN}|."), 0
            ),
            normalize_number,
        )

    return left.eqNullSafe(right) | tokenize(left).eqNullSafe(tokenize(right))
