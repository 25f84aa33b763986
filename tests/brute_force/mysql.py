"""Reference implementations of the MySQL jobs, processing one event at a time."""

import json
import re
import struct
from datetime import UTC, date, datetime
from functools import cache
from types import SimpleNamespace

from tests.brute_force import tables
from tests.brute_force.tables import (
    YEAR_2000,
    decimal_parser,
    parse_cell,
    parse_cell_or_placeholder,
)

TRIPS, TRIP_PARENTS = ("fleet", "trips"), ("fleet", "drivers")
OPERATIONS = {"write": "I", "update": "U", "delete": "D"}

# Maps each output column to its parser and tombstone placeholder.
COLUMNS = {
    **dict.fromkeys(["id", "driver_id", "surge"], (int, 0)),
    **dict.fromkeys(["email", "grade", "voucher"], (str, "")),
    "fare": (decimal_parser(10, 2), 0),
    "toll": (decimal_parser(36, 2), 0),
    "distance": (float, 0.0),
    "paid": (tables.PARSERS["bit"], True),
    "trip_date": (date.fromisoformat, None),
    "waited": (
        lambda text: re.sub(r"\d+", lambda hours: hours[0].zfill(2), text, count=1),
        None,
    ),
    "started_at": (tables.timestamp_parser(UTC), YEAR_2000),
    "updated_at": (tables.timestamp_parser(tables.BERLIN), YEAR_2000),
    "extras": (tables.via, None),
    "receipt": (bytes.fromhex, None),
}


def values(image, names):
    return [parse_cell(image, name, COLUMNS[name][0]) for name in names.split()]


def position(log_file, offset):
    return int(log_file.split(".")[-1]) * 2**32 + int(offset)


def read_saved_position(folder, name, default):
    text = tables.read_log_state(folder).get(name)
    return position(*text.split(":")) if text else default


@cache
def events(folder):
    rows_by_lsn = {
        position(row.log_file, row.log_pos): row
        for row in tables.load(folder, "binlog_events")
    }
    return [
        SimpleNamespace(**vars(row), lsn=lsn)
        for lsn, row in sorted(rows_by_lsn.items())
    ]


def changes(folder, read_events=events):
    for event in (
        event for event in read_events(folder) if event.event_kind in OPERATIONS
    ):
        names = [column["column_name"] for column in event.column_defs or []]
        metadata = {
            "table": (event.schema_name, event.table_name),
            "time": datetime.fromtimestamp(event.event_ts, UTC),
        }
        op = OPERATIONS[event.event_kind]
        for index, images in enumerate(event.row_images or []):
            old, new = (
                tables.image_to_dict(names, images[side])
                for side in ("before_cells", "after_cells")
            )
            row_fields = {
                "old": old,
                "new": new,
                "image": (old if op == "D" else new) or {},
                "seq": index,
            }
            yield SimpleNamespace(
                op=op, lsn=event.lsn, names=names, event=event, **metadata, **row_fields
            )


def change_rows(folder):
    return list(tables.split_key_changes(folder, "mysql", changes(folder)))


def changes_after_start(folder):
    start_lsn = read_saved_position(folder, "mysql_init_position", 0)
    return [row for row in change_rows(folder) if row.lsn > start_lsn]


def history(folder):
    selected = tables.select_tables(folder, "mysql", "fleet")
    return [
        *tables.snapshot(folder, "mysql", selected),
        *(row for row in changes_after_start(folder) if row.table in selected),
    ]


def parse_gtid(gtid):
    match = re.fullmatch(
        r"([0-9a-f-]{36}):(\d+)", re.sub(r"\s", "", gtid or "").lower()
    )
    return match and (match[1], int(match[2]))


def members(text):
    """Expand a GTID set into its (server UUID, transaction number) pairs."""
    entries = [entry.split(":") for entry in re.sub(r"\s", "", text).lower().split(",")]
    ranges = [
        (uuid, interval.split("-"))
        for uuid, *intervals in entries
        for interval in intervals
    ]
    return {
        (uuid, number)
        for uuid, bounds in ranges
        for number in range(int(bounds[0]), int(bounds[-1]) + 1)
    }


def read_resume_gtid_set(folder):
    log_state = tables.read_log_state(folder)
    return members(
        log_state.get("mysql_last_gtid_set", log_state.get("mysql_init_gtid_set", ""))
    )


def mysql_replicate(folder):
    for row in tables.replay(history(folder)):
        yield row.table[1], row.key, row.lsn, *values(
            row.image, "email grade fare paid voucher updated_at"
        )


def mysql_replicate_history(folder):
    for row in history(folder):
        cells = [
            parse_cell_or_placeholder(row, name, *COLUMNS[name])
            for name in ("email", "fare", "updated_at")
        ]
        yield row.table[1], row.key, row.op, row.lsn, (
            None if row.op == "S" else row.seq
        ), row.deleted_ts, *cells


def mysql_replicate_gtid(folder):
    executed = read_resume_gtid_set(folder)
    end_lsn = read_saved_position(folder, "mysql_end_position", 2**63)
    pending = [
        row
        for row in change_rows(folder)
        if parse_gtid(row.event.gtid) not in executed and row.lsn <= end_lsn
    ]
    for row in tables.replay(row for row in pending if row.table[0] == "fleet"):
        yield row.table[1], row.key, row.lsn, row.event.gtid, *values(
            row.image, "email fare updated_at"
        )


def applied_through_failovers(folder):
    """Return the events from the first complete copy of each new transaction, ordered by server and position."""
    rows = tables.load(folder, "failover_events")
    first_seen = {
        row.server_uuid: row.landed_at
        for row in sorted(rows, key=lambda row: row.landed_at, reverse=True)
    }
    by_sort_key = {
        (first_seen[e.server_uuid], e.server_uuid, position(e.log_file, e.log_pos)): e
        for e in rows
    }
    ordered = [
        SimpleNamespace(**vars(row), lsn=sort_key[-1])
        for sort_key, row in sorted(by_sort_key.items())
    ]
    server_by_gtid = dict.fromkeys(
        members(tables.read_log_state(folder).get("mysql_init_gtid_set", ""))
    )
    for event in (event for event in ordered if event.event_kind == "xid"):
        server_by_gtid.setdefault(
            parse_gtid(event.gtid) or event.gtid, event.server_uuid
        )
    return [
        event
        for event in ordered
        if server_by_gtid.get(parse_gtid(event.gtid) or event.gtid) == event.server_uuid
    ]


def mysql_failover_replicate(folder):
    selected = tables.select_tables(folder, "mysql", "fleet", exclude=())
    applied = tables.split_key_changes(
        folder, "mysql", changes(folder, applied_through_failovers)
    )
    for row in tables.replay(
        [
            *tables.snapshot(folder, "mysql", selected),
            *(r for r in applied if r.table in selected),
        ]
    ):
        origin = (
            (None, None, None)
            if row.op == "S"
            else (row.event.server_uuid, row.lsn, row.event.gtid)
        )
        yield row.table[1], row.key, *origin, *values(
            row.image, "email grade fare updated_at"
        )


stream_mysql_failover = mysql_failover_replicate


def stream_mysql_replicate(folder):
    for row in (row for row in changes_after_start(folder) if row.table[0] == "fleet"):
        cells = values(row.image, "email fare updated_at")
        yield row.lsn, row.seq, row.op, row.table[1], row.key, row.deleted_ts, *cells


def binlog_change_rows(folder):
    for row in change_rows(folder):
        image_text = "|".join(
            f"{name}={cell}" for name, cell in row.image.items() if cell is not None
        )
        yield row.lsn, row.seq, row.op, *row.table, row.key, row.deleted_ts, image_text


def gtid_resume(folder):
    executed = read_resume_gtid_set(folder)
    for event in events(folder):
        if event.event_kind in OPERATIONS and parse_gtid(event.gtid) not in executed:
            yield event.lsn, *(
                parse_gtid(event.gtid) or (None, None)
            ), event.event_kind, event.table_name


def gtid_executed_ranges(folder):
    received_gtids = {parse_gtid(event.gtid) for event in events(folder)} - {None}
    executed = received_gtids | members(
        tables.read_log_state(folder).get("mysql_last_gtid_set", "")
    )
    previous_ends = {}
    for uuid, first in sorted(executed):
        if (uuid, first - 1) not in executed:
            last = first
            while (uuid, last + 1) in executed:
                last += 1
            yield uuid, first, last, first - previous_ends.get(uuid, 0) - 1
            previous_ends[uuid] = last


def described(folder):
    table_events = (
        event for event in events(folder) if event.schema_name and event.table_name
    )
    return [
        event
        for event in table_events
        if event.event_kind in OPERATIONS and event.column_defs
    ]


def mysql_column_catalog(folder):
    type_patterns = {
        "bigint": "TINY|SHORT|INT24|LONG|LONGLONG|YEAR",
        "double": "FLOAT|DOUBLE",
        "decimal": "(NEW)?DECIMAL",
        "timestamp": "(DATETIME|TIMESTAMP)2?",
        "date": "DATE",
        "time": "TIME2?",
        "binary": "((TINY|MEDIUM|LONG)_)?BLOB",
        "bool": "BIT",
        "json": "JSON",
        "geometry": "GEOMETRY",
        "text": ".*",
    }
    latest_schemas = {}
    for event in described(folder):
        table = event.schema_name, event.table_name
        version, previous_defs = latest_schemas.get(table, (0, None))
        if event.column_defs == previous_defs:
            continue
        latest_schemas[table] = version + 1, event.column_defs
        for column_no, column in enumerate(event.column_defs, 1):
            name, field_type, *declared = column.values()
            logical_type = next(
                dtype
                for dtype, pattern in type_patterns.items()
                if re.fullmatch(pattern, field_type)
            )
            sizes = {
                "decimal": (36, 2) if None in declared else declared,
                "timestamp": (6, None),
                "time": (6, None),
            }
            yield *table, version + 1, column_no, name, event.lsn, logical_type, *sizes.get(
                logical_type, (None, None)
            )


def mysql_typed_table(folder):
    names = "id driver_id fare toll voucher distance paid trip_date waited started_at updated_at extras receipt"
    for change in (change for change in changes(folder) if change.table == TRIPS):
        yield change.lsn, change.seq, change.event.event_kind, *values(
            change.image, names
        )


def read_wkb(data, offset):
    """Parse the WKB geometry at `offset` and return its GeoJSON object, its points and the next offset."""
    byte_order = "><"[data[offset]]
    offset += 1

    def unpack(fmt):
        nonlocal offset
        unpacked = struct.unpack_from(byte_order + fmt, data, offset)
        offset += struct.calcsize(byte_order + fmt)
        return list(unpacked)

    def read_points():
        return [unpack("dd") for _ in range(*unpack("I"))]

    names = "Point LineString Polygon MultiPoint MultiLineString MultiPolygon GeometryCollection".split()
    name = dict(enumerate(names, 1))[unpack("I")[0]]
    if name == "Point":
        content = unpack("dd")
        points = [content]
    elif name == "LineString":
        content = points = read_points()
    elif name == "Polygon":
        content = [read_points() for _ in range(*unpack("I"))]
        points = sum(content, [])
    else:
        content, points = [], []
        for _ in range(*unpack("I")):
            part, part_points, offset = read_wkb(data, offset)
            content.append(
                part if name == "GeometryCollection" else part["coordinates"]
            )
            points += part_points
    return (
        {
            "type": name,
            "geometries" if name == "GeometryCollection" else "coordinates": content,
        },
        points,
        offset,
    )


def describe_geometry(image):
    try:
        data = bytes.fromhex(image.get("shape") or "")
        geometry, points, _ = read_wkb(data, 4)
    except (ValueError, LookupError, struct.error):
        return [None] * 8
    bounds = [
        agg((point[axis] for point in points), default=None)
        for agg in (min, max)
        for axis in (0, 1)
    ]
    geojson = json.dumps(geometry, separators=(",", ":"))
    return (
        int.from_bytes(data[:4], "little"),
        geometry["type"],
        geojson,
        len(points),
        *bounds,
    )


def geometry_to_geojson(folder):
    for change in (
        change for change in changes(folder) if change.table == ("fleet", "zones")
    ):
        yield change.lsn, change.seq, *describe_geometry(change.image)


def mysql_spatial_replica(folder):
    for row in tables.replay(
        row for row in history(folder) if row.table == ("fleet", "zones")
    ):
        yield row.key, row.lsn, *describe_geometry(row.image)


def snapshot_overlap_audit(folder):
    def matches(image, state):
        if image is None or state is None:
            return image is state
        return all(image[name] == state[name] for name in image.keys() & state.keys())

    snapshot = {
        (row.table, row.key): row.image for row in tables.snapshot(folder, "mysql")
    }
    keyed_rows = (row for row in changes_after_start(folder) if row.key is not None)
    for (table, key), rows in tables.group_by(
        keyed_rows, lambda row: (row.table, row.key)
    ).items():
        initial_state = (
            None if rows[0].op == "I" else rows[0].old or dict.fromkeys(rows[0].names)
        )
        states = [
            initial_state,
            *(None if row.op == "D" else row.image for row in rows),
        ]
        match_index = next(
            (
                i
                for i, state in enumerate(states)
                if matches(snapshot.get((table, key)), state)
            ),
            None,
        )
        status = {None: "mismatch", 0: "before"}.get(match_index, "overlap")
        yield *table, key, len(rows), match_index, (
            rows[match_index - 1].lsn if match_index else None
        ), status


def binlog_image_gaps(folder):
    latest_rows = {}
    for row in (row for row in change_rows(folder) if row.key is not None):
        previous, latest_rows[row.table, row.key] = (
            latest_rows.get((row.table, row.key)),
            row,
        )
        if previous is None:
            continue
        if row.op == "I":
            problem = previous.op != "D" and "write_on_live"
        elif previous.op == "D":
            problem = "change_on_deleted"
        else:
            shared = set(row.names) & set(previous.names)
            problem = (
                any(
                    (row.old or {}).get(name) != previous.image[name] for name in shared
                )
                and "image_differs"
            )
        if problem:
            yield *row.table, row.key, row.lsn, row.seq, previous.lsn, problem


def column_change_audit(folder):
    for change in (change for change in changes(folder) if change.op == "U"):
        key = tables.row_key(folder, "mysql", change.table, change.new)
        for name in change.names:
            old = (change.old or {}).get(name)
            new = (change.new or {}).get(name)
            if old != new:
                yield change.lsn, change.seq, name, *change.table, key, change.time, old, new


def replica_orphans(folder):
    rows = history(folder)
    live_rows = list(tables.replay(rows))
    parent_keys = {row.key for row in live_rows if row.table == TRIP_PARENTS}
    parent_deletes = {
        row.key: row for row in rows if row.table == TRIP_PARENTS and row.op == "D"
    }
    for trip in (row for row in live_rows if row.table == TRIPS):
        foreign_key = trip.image.get("driver_id")
        if foreign_key is not None and foreign_key not in parent_keys:
            parent_delete = parent_deletes.get(foreign_key)
            reason = (
                "unknown"
                if not parent_delete
                else "key_changed" if parent_delete.moved else "deleted"
            )
            yield int(trip.key), int(
                foreign_key
            ), reason, parent_delete and parent_delete.lsn
