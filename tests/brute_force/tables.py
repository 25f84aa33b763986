"""Helpers for loading landed tables into memory, deriving row keys and parsing typed values."""

import json
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fnmatch import fnmatchcase
from functools import cache
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

UNCHANGED = object()
BERLIN = ZoneInfo("Europe/Berlin")
YEAR_2000 = datetime(2000, 1, 1, tzinfo=UTC)


@cache
def load(folder, name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def read_log_state(folder):
    return {row.state_key: row.state_value for row in load(folder, "log_state")}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@cache
def catalog(folder, db_kind):
    """Return the columns of each base table, sorted by ordinal position."""
    columns = [
        c
        for c in load(folder, "source_catalog")
        if c.db_kind == db_kind and c.table_type == "BASE TABLE"
    ]
    return dict(
        group_by(
            sorted(columns, key=lambda c: c.column_no),
            lambda c: (c.schema_name, c.table_name),
        )
    )


def key_columns(folder, db_kind, table):
    columns = sorted(
        catalog(folder, db_kind).get(table, []), key=lambda column: column.key_no
    )
    return [column.column_name for column in columns if column.key_no]


def row_key(folder, db_kind, table, image):
    cells = [(image or {}).get(name) for name in key_columns(folder, db_kind, table)]
    return (
        "|".join(cells)
        if cells and all(isinstance(cell, str) for cell in cells)
        else None
    )


def image_to_dict(names, cells):
    """Convert a row image to a dict, filling missing cells with None and ignoring extra ones."""
    return None if cells is None else dict(zip(names, [*cells, *[None] * len(names)]))


def select_tables(folder, db_kind, schema, exclude=("tmp_*", "*_bak")):
    tables = [table for table in catalog(folder, db_kind) if table[0] == schema]
    return [
        table
        for table in tables
        if not any(fnmatchcase(table[1], pattern) for pattern in exclude)
    ]


def snapshot(folder, db_kind, tables=None):
    """Yield snapshot rows in change row format, ordered by `row_id`."""
    for row in sorted(load(folder, "snapshot_rows"), key=lambda row: row.row_id):
        table = row.schema_name, row.table_name
        if row.db_kind == db_kind and table in (tables or catalog(folder, db_kind)):
            image = image_to_dict(
                [column.column_name for column in catalog(folder, db_kind)[table]],
                row.cells,
            )
            key = row_key(folder, db_kind, table, image)
            yield SimpleNamespace(
                table=table,
                key=key,
                held_by=key,
                image=image,
                op="S",
                lsn=None,
                seq=row.row_id,
                deleted_ts=None,
            )


def split_key_changes(folder, db_kind, changes):
    for change in changes:
        old_key, new_key = (
            row_key(folder, db_kind, change.table, image)
            for image in (change.old, change.new)
        )
        key_changed = change.op == "U" and change.old is not None and old_key != new_key
        for op in "DI" if key_changed else change.op:
            image, key = (change.old, old_key) if op == "D" else (change.new, new_key)
            overrides = {
                "op": op,
                "image": image or dict.fromkeys(change.names),
                "key": key,
                "moved": key_changed,
            }
            metadata = {
                "deleted_ts": change.time if op == "D" else None,
                "held_by": old_key if key_changed else key,
            }
            yield SimpleNamespace(**{**vars(change), **overrides, **metadata})


def replay(rows):
    """Apply snapshot and change rows in the given order and return the rows in the final state."""
    state, last_deleted = {}, None
    for row in rows:
        if row.op == "D":
            last_deleted = state.pop((row.table, row.key), None)
        elif row.key is not None:
            previous = (
                last_deleted
                if row.held_by != row.key
                else state.get((row.table, row.key))
            )
            previous_image = previous.image if previous else {}
            image = {
                name: previous_image.get(name) if cell is UNCHANGED else cell
                for name, cell in row.image.items()
            }
            state[row.table, row.key] = SimpleNamespace(**{**vars(row), "image": image})
    return state.values()


def decimal_parser(precision, scale):
    def parse(text):
        value = Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        return (
            value
            if value.is_finite() and abs(value) < 10 ** (precision - scale)
            else None
        )

    return parse


def timestamp_parser(zone):
    return (
        lambda text: datetime.fromisoformat(text).replace(tzinfo=zone).astimezone(UTC)
    )


def via(text):
    document = json.loads(text)
    return document.get("via") if isinstance(document, dict) else None


def parse_cell(image, name, parse=str):
    cell = image.get(name)
    try:
        return parse(cell) if isinstance(cell, str) else None
    except (ValueError, KeyError, InvalidOperation):
        return None


def parse_cell_or_placeholder(row, name, parse, placeholder):
    is_null = name in row.image and row.image[name] is None
    return (
        placeholder if row.op == "D" and is_null else parse_cell(row.image, name, parse)
    )


def pg_bool(text):
    return {"t": True, "f": False}[text]


def pg_bytes(text):
    return bytes.fromhex(text[2:])


PARSERS = {
    **dict.fromkeys(
        ["int2", "int4", "int8", "tinyint", "smallint", "int", "bigint", "year"], int
    ),
    **dict.fromkeys(["float4", "float8", "float", "double"], float),
    **dict.fromkeys(["timestamp", "timestamptz", "datetime"], datetime.fromisoformat),
    "date": date.fromisoformat,
    "bool": pg_bool,
    "bit": lambda text: int(text, 2) > 0,
    "bytea": pg_bytes,
    "blob": bytes.fromhex,
}
