"""Recovers the unchanged TOAST values that PostgreSQL omits from update events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.cells import (
    get_cell,
    is_unchanged,
    column_index,
    unchanged_columns,
)
from tablesync.functions.expressions import typed_null
from tablesync.operators.chains import find_roots
from tablesync.operators.changes import CHANGE_ORDER
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import get_latest_rows
from tablesync.operators.ordered import join_as_of
from tablesync.operators.routing import TableChanges
from tablesync.sinks.workspace import stage, stage_measured
from tablesync.sources.catalog import TABLE_ID

# Identifies one column of one row key, whose value is carried forward across changes.
_HOLDER_KEYS = ["holder", *TABLE_ID, "column_name"]
# Identifies one unchanged cell.
_CELL_KEYS = [*CHANGE_ORDER, "column_name", *TABLE_ID, "row_key"]


def explode_unchanged_columns(changes: DataFrame) -> DataFrame:
    """Returns each change row once per `column_name` that is marked unchanged in any change to its table."""
    partial_images = changes.filter("size(unchanged) > 0")
    columns = partial_images.select(
        *TABLE_ID, F.explode(unchanged_columns()).alias("column_name")
    ).distinct()
    # Staging gives the column list a known size, so the join can avoid shuffling the changes.
    return skew_join(changes, stage(columns, "columns"), TABLE_ID)


def trace_unchanged(cells: DataFrame, only_moves: bool = False) -> DataFrame:
    """Traces each unchanged cell to where its value was last set, through any number of updates and key changes.

    Expects staged change rows, repeated for every `column_name` of interest. With `only_moves`, traces only
    the cells of key changes. Returns the columns that identify each cell and its `origin`:

        log       the value is `cell_text`
        earlier   the value is the one that the row `earlier_key` had before these changes
        unknown   the preceding change deleted the row or lacked the column
    """
    name = F.col("column_name")
    is_key_change = F.col("moved")
    is_upsert = F.col("op") != "D"
    is_omitted = is_upsert & is_unchanged(name)
    cell_id = F.struct("seq", "column_name")
    keyed = cells.filter("row_key IS NOT NULL")
    unresolved = keyed.filter(
        is_omitted & is_key_change if only_moves else is_omitted
    ).select(*_CELL_KEYS, is_key_change, F.col("previous_key").alias("holder"))
    # The lookup skips unchanged cells, except in key changes, where they link to the value under the old key.
    candidate_value = F.struct(
        F.when(is_upsert & (column_index(name) >= 0), "log")
        .otherwise("unknown")
        .alias("origin"),
        F.when(is_upsert, get_cell(name)).alias("cell_text"),
        F.when(is_omitted, cell_id).alias("link"),
    )
    candidates = keyed.filter(is_key_change | ~is_omitted).withColumns(
        {"holder": F.col("row_key"), "answer": candidate_value}
    )
    if only_moves:
        unresolved = stage(unresolved, "moves")
        candidates = skew_join(
            candidates, unresolved.select("holder").distinct(), ["holder"], "left_semi"
        )

    source = F.struct(
        F.coalesce("answer.origin", F.lit("earlier")).alias("origin"),
        "answer.cell_text",
        F.when(F.isnull("answer"), F.col("holder")).alias("earlier_key"),
    )
    joined = join_as_of(unresolved, candidates, _HOLDER_KEYS, CHANGE_ORDER, "answer")
    traced = joined.select(
        *_CELL_KEYS, is_key_change, "answer.link", source.alias("source")
    )
    traced, metrics = stage_measured(traced, "unchanged", links=F.count("link"))
    if metrics["links"]:
        key_changes = (
            traced.filter(is_key_change)
            .select(cell_id, "link", "source")
            .toDF("node", "parent", "root")
        )
        sources = find_roots(key_changes).selectExpr("node AS link", "root AS source")
        linked = skew_join(traced.drop("source"), sources, ["link"])
        traced = traced.filter("link IS NULL").unionByName(linked)
    return traced.select(*_CELL_KEYS, "source.*")


def fill_from_snapshot(traced: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Backfills `trace_unchanged`'s `earlier` cells from keyed snapshot rows, with origin `snapshot` or `unknown`."""
    row_join_keys = ["earlier_key", *TABLE_ID]
    cell_join_keys = [*row_join_keys, "column_name"]
    unresolved = traced.filter("origin = 'earlier'").drop("origin", "cell_text")
    snapshot_rows = snapshot.withColumnRenamed("row_key", "earlier_key")
    values = skew_join(
        snapshot_rows, unresolved.select(cell_join_keys).distinct(), row_join_keys
    ).select(
        *cell_join_keys, "row_id", get_cell(F.col("column_name")).alias("cell_text")
    )
    filled = skew_join(
        unresolved,
        get_latest_rows(values, cell_join_keys, ["row_id"]),
        cell_join_keys,
        "left",
    )
    filled = filled.withColumn(
        "origin", F.when(F.isnull("row_id"), "unknown").otherwise("snapshot")
    )
    return (
        traced.filter("origin != 'earlier'")
        .unionByName(filled.drop("row_id"))
        .drop("earlier_key")
    )


def fill_latest_images(changes: TableChanges) -> DataFrame:
    """Returns the latest change row per key for one table, with its unchanged cells forward-filled.

    A merge needs only each column's latest provided value, which is an aggregate; only the rare key changes need
    tracing. `given_at` maps each such column to the position where it was last provided, or null. If a key change
    carries over a value that predates these changes, `earlier_keys` maps the column to the old key.
    """

    def last_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*CHANGE_ORDER)))

    def fill_cell(cell: Column, name: Column) -> Column:
        return F.coalesce(cell, F.col("given")[name]["cell_text"])

    latest_values = (
        last_non_null(F.get("given", index)) for index in range(len(changes.unchanged))
    )
    values_by_name = F.map_from_arrays(
        F.lit(changes.unchanged), F.array(*latest_values)
    )
    return (
        _extract_images_and_values(changes)
        .groupBy("row_key")
        .agg(
            last_non_null(F.col("image")).alias("image"), values_by_name.alias("given")
        )
        .select("image.*", "given")
        .withColumn("column_names", changes.column_names())
        .withColumn("cells", F.zip_with("cells", "column_names", fill_cell))
        .withColumn(
            "earlier_keys",
            F.transform_values("given", lambda _, value: value["earlier_key"]),
        )
        .withColumn(
            "given_at", F.transform_values("given", lambda _, value: value["position"])
        )
    )


def _value_at_position(cell_text: Column, earlier_key: Column) -> Column:
    """Builds a struct of the row's log position and either the cell's text or the key of the stored row holding it."""
    position = F.struct(*CHANGE_ORDER).alias("position")
    return F.struct(
        cell_text.alias("cell_text"), earlier_key.alias("earlier_key"), position
    )


def _extract_images_and_values(changes: TableChanges) -> DataFrame:
    """Returns each change row as `image`, with its value for each `unchanged` column in `given` (null if omitted).

    A key change produces extra rows, with a null image, for the values carried over from its old key.
    """
    rows = changes.rows.filter("row_key IS NOT NULL").withColumn(
        "column_names", changes.column_names()
    )
    id_columns = ["row_key", *CHANGE_ORDER]
    is_delete = F.col("op") == "D"

    def logged_value(name: str) -> Column:
        value = _value_at_position(
            F.when(~is_delete, get_cell(name)), earlier_key=typed_null("string")
        )
        return F.when(is_delete | ~is_unchanged(name), value)

    def traced_value(name: str) -> Column:
        return F.when(
            F.col("column_name") == name,
            _value_at_position(F.col("cell_text"), F.col("earlier_key")),
        )

    image = F.struct(*changes.rows.columns).alias("image")
    images = rows.select(
        *id_columns,
        image,
        F.array(*map(logged_value, changes.unchanged)).alias("given")
    )
    if not changes.has_unchanged_moves:
        return images
    traced = trace_unchanged(
        rows.withColumn("column_name", F.explode(F.lit(changes.unchanged))),
        only_moves=True,
    )
    return union_all(
        [
            images,
            traced.select(
                *id_columns,
                F.array(*map(traced_value, changes.unchanged)).alias("given")
            ),
        ]
    )
