"""Quoting and escaping of identifiers and string literals in Spark SQL.

A SQL string takes one JVM call, whereas the equivalent `Column` tree takes dozens, so expressions that are
built for every table or column are written as SQL.
"""

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Build a SQL string literal. `${` is escaped to prevent Spark's variable substitution."""
    if text is None:
        return "NULL"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def build_in_predicate(expr: str, values: Iterable[str]) -> str:
    """Build a SQL `IN` predicate over string values, or `false` if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"{expr} IN ({in_list})" if in_list else "false"
