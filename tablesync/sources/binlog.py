"""Decoding of landed MySQL binlog events into row changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.expressions import ColumnOrName, case_when, collection_literal
from tablesync.functions.positions import binlog_position, in_range
from tablesync.operators import drift
from tablesync.operators.merge import deduplicate
from tablesync.session import collect_metadata
from tablesync.sources.catalog import TABLE_ID
from tablesync.sources.dialects import (
    MYSQL_DEFAULT_DECIMAL,
    MYSQL_FIELD_TYPES,
    LogLayouts,
)

# The CDC operation code for each kind of row event.
OPERATIONS = {"write": "I", "update": "U", "delete": "D"}

_FRACTION_DIGITS = 6


def is_row_event() -> Column:
    """Return a predicate matching events that change rows, as opposed to transaction starts or log rotations."""
    return F.col("event_kind").isin(list(OPERATIONS))


def row_count() -> Column:
    """Return the number of rows an event changes, counting before images to avoid reading the after images."""
    return F.zeroifnull(F.array_size("row_images.before_cells"))


def _layout_id() -> Column:
    return drift.layout_id(*TABLE_ID, "column_defs")


def _position_columns(events: DataFrame) -> list[str]:
    """Return the columns that identify and order events. Events from multiple servers also have an `epoch`."""
    return ["epoch", "lsn"] if "epoch" in events.columns else ["lsn"]


def with_lsn_in_range(
    events: DataFrame, after: int | None = None, until: int | None = None
) -> DataFrame:
    """Add the numeric binlog position as `lsn` and filter events of all kinds to the range (`after`, `until`]."""
    lsn = binlog_position(F.col("log_file"), F.col("log_pos"))
    return events.withColumn("lsn", lsn).filter(in_range(F.col("lsn"), after, until))


def prune_files(events: DataFrame) -> DataFrame:
    """Return the same filtered events, with a predicate that lets Parquet skip log files containing none of them.

    The position is a derived column, so filters on it cannot be pushed down. This scans the narrow columns once
    and adds a range filter on `log_file`, which can be pushed down.
    """
    min_file, max_file = events.agg(F.min("log_file"), F.max("log_file")).first()
    return events.filter(F.col("log_file").between(min_file, max_file))


def deduplicate_row_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate write, update and delete events by log position, returning the position columns and `columns`.

    The projection is applied first so that no other columns are shuffled.
    """
    return deduplicate(
        events.filter(is_row_event()).select(*_position_columns(events), *columns),
        _position_columns(events),
    )


def explode_row_changes(events: DataFrame) -> DataFrame:
    """Explode events with an `lsn` into one record per changed row; see `tablesync.operators.changes`.

    Rows from the same event share its position, so `seq`, their index within the event, is the tiebreaker.
    """
    row_events = deduplicate_row_events(
        events,
        *TABLE_ID,
        _layout_id(),
        F.coalesce("column_defs.column_name", F.array()).alias("column_names"),
        case_when("event_kind", OPERATIONS).alias("op"),
        "gtid",
        "event_kind",
        F.timestamp_seconds("event_ts").alias("changed_at"),
        "row_images",
    )
    empty_indices = F.array().cast("array<int>")
    image_cols = {
        "old_cells": F.col("image.before_cells"),
        "old_unchanged": empty_indices,
        "new_cells": F.col("image.after_cells"),
        "new_unchanged": empty_indices,
    }
    exploded = row_events.select("*", F.posexplode("row_images").alias("seq", "image"))
    return exploded.withColumns(image_cols).drop("row_images", "image")


def _get_distinct_layouts(events: DataFrame) -> DataFrame:
    *epoch_cols, _ = _position_columns(events)
    first_occurrences = events.groupBy(*epoch_cols, *TABLE_ID, "column_defs").agg(
        F.min("lsn").alias("lsn")
    )
    return first_occurrences.select(
        _layout_id(), F.array(*epoch_cols, "lsn").alias("first_place"), "column_defs"
    )


def layouts(events: DataFrame) -> LogLayouts:
    """Collect the distinct table layouts from events with an `lsn`, oldest first."""
    layout_rows = collect_metadata(
        _get_distinct_layouts(events.filter(is_row_event())), "table layouts"
    )
    return {
        row.layout_id: row.column_defs or []
        for row in sorted(layout_rows, key=lambda row: row.first_place)
    }


def _filter_events_with_layout(events: DataFrame) -> DataFrame:
    return events.dropna(subset=TABLE_ID).filter(
        is_row_event() & (F.size("column_defs") > 0)
    )


def get_layout_occurrences(events: DataFrame) -> DataFrame:
    """Return the `lsn` positions at which each layout occurs; see `tablesync.operators.drift`."""
    return _filter_events_with_layout(events).select(
        *TABLE_ID, F.col("lsn").alias("position"), _layout_id()
    )


def get_column_types(events: DataFrame) -> DataFrame:
    """Return each layout's column names and types, as expected by `tablesync.operators.drift.list_schema_versions`."""

    def to_name_and_type(column_def: Column) -> Column:
        type_string = column_def.dropFields("column_name").cast("string")
        return F.struct(
            column_def["column_name"].alias("name"), type_string.alias("type")
        )

    columns = F.transform("column_defs", to_name_and_type).alias("columns")
    return _get_distinct_layouts(_filter_events_with_layout(events)).select(
        "layout_id", columns
    )


def build_column_catalog(events: DataFrame) -> DataFrame:
    """Build one row per table, version and column, with its logical type and precision, from events with an `lsn`."""
    layout_changes = drift.detect_layout_changes(
        get_layout_occurrences(events),
        _get_distinct_layouts(_filter_events_with_layout(events)),
        TABLE_ID,
    )
    type_mapping = {
        field_type: logical
        for logical, field_types in MYSQL_FIELD_TYPES.items()
        for field_type in field_types
    }
    logical_type = F.try_element_at(
        collection_literal(type_mapping, "map<string, string>"), "entry.field_type"
    )
    has_precision_and_scale = F.isnotnull("entry.num_precision") & F.isnotnull(
        "entry.num_scale"
    )
    default_precision, default_scale = MYSQL_DEFAULT_DECIMAL
    precision = F.when(has_precision_and_scale, F.col("entry.num_precision")).otherwise(
        default_precision
    )
    scale = F.when(has_precision_and_scale, F.col("entry.num_scale")).otherwise(
        default_scale
    )
    precision_by_type = {
        "decimal": precision,
        "timestamp": _FRACTION_DIGITS,
        "time": _FRACTION_DIGITS,
    }
    return (
        drift.with_versions(layout_changes, TABLE_ID)
        .select("*", F.posexplode("column_defs").alias("slot", "entry"))
        .withColumn("logical_type", F.coalesce(logical_type, F.lit("text")))
        .select(
            *TABLE_ID,
            "version",
            (F.col("slot") + 1).alias("column_no"),
            "entry.column_name",
            F.col("position").alias("first_lsn"),
            "logical_type",
            case_when("logical_type", precision_by_type).alias("num_precision"),
            case_when("logical_type", {"decimal": scale}).alias("num_scale"),
        )
    )
