"""Expressions for row images: arrays of string cells aligned by position with the row's `column_names`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.expressions import ColumnOrName

KEY_SEPARATOR = "|"


def column_index(
    name: Column | str, column_names: ColumnOrName = "column_names"
) -> Column:
    """Return the zero-based index of a source column, or -1 if the row's table has no such column."""
    return F.array_position(column_names, name).cast("int") - 1


def get_cell(name: Column | str) -> Column:
    """Return a source column's value from `cells`, or null if the row image has no such column."""
    return F.get("cells", column_index(name))


def is_unchanged(name: Column | str) -> Column:
    """Check whether the log omitted a source column's value from the row image because it was unchanged."""
    return F.array_contains("unchanged", column_index(name))


def unchanged_columns(column_names: ColumnOrName = "column_names") -> Column:
    """Return the names of the row image's unchanged columns, in column order."""
    return F.array_compact(
        F.transform("unchanged", lambda index: F.get(column_names, index))
    )


def row_key(cells_expr: str) -> Column:
    """Concatenate the values of the row's `key_columns`. Return null if the table has no key or a key value is null."""

    def cell_sql(name_expr: str) -> str:
        return f"get({cells_expr}, int(array_position(column_names, {name_expr})) - 1)"

    key_parts = f"transform(key_columns, _name -> {cell_sql('_name')})"
    # Spark evaluates lambdas without codegen, so the common single-column key gets a lambda-free fast path.
    return F.expr(f"""CASE
        WHEN size(key_columns) = 1 THEN {cell_sql("get(key_columns, 0)")}
        WHEN size(key_columns) > 1 AND forall({key_parts}, _part -> _part IS NOT NULL)
        THEN concat_ws('{KEY_SEPARATOR}', {key_parts}) END""")


def format_non_null_cells() -> Column:
    """Format the non-null `cells` as `name=value` pairs separated by `|`."""
    pairs = F.zip_with(
        "column_names", "cells", lambda name, value: F.concat(name, F.lit("="), value)
    )
    return F.concat_ws("|", pairs)
