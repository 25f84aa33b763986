"""Filling a load's unchanged columns from the typed rows already stored in a table.

A change event may omit unchanged values. In a history table, `_unchanged` lists the omitted columns and
`_moved_from` holds the old key of a key change. In a replica, `_given_at` maps each such column to the log position
at which its current value was set. The latest explicit value thus applies however the log is split into runs.

A merge replaces all rows of the affected keys, but other keys may still depend on those rows. Appended key
changes are therefore resolved first.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.sql import literal, quote
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.operators.unchanged import trace_unchanged
from tablesync.sinks.workspace import stage

# Maps source name to stored name for each column marked unchanged in at least one row.
ColumnMapping = Mapping[str, str]

_POSITION = "struct(_lsn AS lsn, _seq AS seq)"


def fill_unchanged_columns(
    load: DataFrame, stored: DataFrame, column_map: ColumnMapping
) -> DataFrame:
    """Reduce a load and its keys' stored rows to the latest row per key, filled with the latest explicit values.

    If the load has an `_earlier_keys` map, the columns it lists are filled from the stored rows of those keys.
    """
    if "_earlier_keys" in load.columns:
        load = _fill_from_previous_keys(
            load, get_latest_filled_rows(stored, column_map), column_map
        )
    return get_latest_filled_rows(union_all([stored, load]), column_map)


def get_latest_filled_rows(df: DataFrame, column_map: ColumnMapping) -> DataFrame:
    """Return the latest row per key with `_given_at`, forward-filling the mapped columns within each key."""

    def build_position_sql(name: str) -> str:
        position = f"if(_seq IS NULL, NULL, {_POSITION})"
        if "_unchanged" in df.columns:
            position = (
                f"if(array_contains(_unchanged, {literal(name)}), NULL, {position})"
            )
        if "_given_at" in df.columns:
            position = f"if(map_contains_key(_given_at, {literal(name)}), _given_at[{literal(name)}], {position})"
        return position

    excluded_cols = {"_row_key", "_given_at", *column_map.values()}
    other_cols_sql = ", ".join(
        quote(name) for name in df.columns if name not in excluded_cols
    )
    positions_sql = ", ".join(
        f"{literal(name)}, max({build_position_sql(name)})" for name in column_map
    )
    value_aggs = (
        F.expr(
            f"max_by(if(_op = 'D', NULL, {quote(stored_name)}), {build_position_sql(name)})"
        ).alias(stored_name)
        for name, stored_name in column_map.items()
    )
    latest_df = df.groupBy("_row_key").agg(
        F.expr(f"max_by(struct({other_cols_sql}), {_POSITION}) AS _stored"),
        F.expr(f"map({positions_sql}) AS _given_at"),
        *value_aggs,
    )
    return latest_df.selectExpr("*", "_stored.*").selectExpr(
        *map(quote, dict.fromkeys([*df.columns, "_given_at"]))
    )


def find_pending_key_changes(df: DataFrame) -> DataFrame:
    """Return appended key changes whose omitted values are still stored under the old key, `_moved_from`."""
    return df.filter("_moved_from IS NOT NULL")


def resolve_key_changes(
    appended_df: DataFrame, history: DataFrame, column_map: ColumnMapping
) -> DataFrame:
    """Fill in the omitted values of each pending key change so that it no longer depends on its old key.

    `history` must contain all stored rows for the old and new keys. See `find_pending_key_changes`.
    """
    join_keys = ["_row_key", "_lsn", "_seq"]
    is_key_change = "_moved_from IS NOT NULL"
    value_aggs = (
        f"any_value(if(_holder = {literal(name)}, {quote(column_map[name])}, NULL), true)"
        for name in column_map
    )
    inherited_df = (
        _trace_inherited_values(history, column_map)
        .groupBy(join_keys)
        .agg(F.expr(f"struct({', '.join(value_aggs)}) AS _stored"))
    )

    def fill_column(index: int, name: str) -> Column:
        is_omitted = f"{is_key_change} AND array_contains(_unchanged, {literal(name)})"
        return F.expr(
            f"if({is_omitted}, _stored.col{index}, {quote(column_map[name])})"
        )

    filled_cols = {
        column_map[name]: fill_column(index, name)
        for index, name in enumerate(column_map, 1)
    }
    cleared_cols = {
        name: F.expr(f"if({is_key_change}, NULL, {name})")
        for name in ("_unchanged", "_moved_from")
    }
    joined_df = appended_df.join(stage(inherited_df, "inherited"), join_keys, "left")
    return joined_df.withColumns(filled_cols | cleared_cols).select(
        *map(quote, appended_df.columns)
    )


def _trace_inherited_values(history: DataFrame, column_map: ColumnMapping) -> DataFrame:
    """For each key change and omitted column (named in `_holder`), find the row that last set the value."""
    cells = history.selectExpr(
        "'' AS schema_name",
        "'' AS table_name",
        "_row_key AS row_key",
        "_moved_from AS previous_key",
        "_moved_from IS NOT NULL AS moved",
        "_op AS op",
        "_lsn AS lsn",
        "_seq AS seq",
        # Use the row ID as a placeholder so that only the required values are looked up afterward.
        "array(_row_id) AS cells",
        "_unchanged",
        f"explode(array({', '.join(map(literal, column_map))})) AS column_name",
    ).selectExpr(
        "* EXCEPT (_unchanged)",
        "array(column_name) AS column_names",
        "if(array_contains(_unchanged, column_name), array(0), array()) AS unchanged",
    )
    traced_df = trace_unchanged(stage(cells, "history"), only_moves=True).selectExpr(
        "row_key AS _row_key",
        "lsn AS _lsn",
        "seq AS _seq",
        "column_name AS _holder",
        "cell_text AS _row_id",
    )
    lookup_df = history.selectExpr("_row_id", *map(quote, column_map.values()))
    return skew_join(traced_df, lookup_df, ["_row_id"], "left").drop("_row_id")


def _fill_from_previous_keys(
    load: DataFrame, latest_stored_df: DataFrame, column_map: ColumnMapping
) -> DataFrame:
    def fill_column(name: str) -> Column:
        has_own_value = F.col("_earlier_keys")[name].isNull()
        return F.when(has_own_value, F.col(quote(column_map[name]))).otherwise(
            F.col("_stored")[column_map[name]]
        )

    lookup_df = latest_stored_df.select(
        "_row_key", F.struct(*map(quote, column_map.values()))
    ).toDF("_holder", "_stored")
    keyed_df = load.withColumn(
        "_holder", F.coalesce(F.array_max(F.map_values("_earlier_keys")), "_row_key")
    )
    joined_df = skew_join(keyed_df, lookup_df, ["_holder"], "left")
    return joined_df.withColumns(
        {column_map[name]: fill_column(name) for name in column_map}
    ).drop("_earlier_keys", "_holder", "_stored")
