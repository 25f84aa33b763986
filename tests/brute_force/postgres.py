"""Brute-force reference implementations of the PostgreSQL jobs, processing one frame at a time."""

import struct
from datetime import date, datetime, timedelta
from functools import cache
from io import BytesIO
from types import SimpleNamespace

from tests.brute_force import tables
from tests.brute_force.tables import (
    UNCHANGED,
    YEAR_2000,
    decimal_parser,
    parse_cell,
    parse_cell_or_placeholder,
)

INVOICES = ("shop", "invoices")
BUYERS = ("shop", "buyers")

# Parser and tombstone placeholder for each column that the jobs return.
COLUMNS = {
    **dict.fromkeys(["id", "buyer_id", "quantity"], (int, 0)),
    **dict.fromkeys(
        ["email", "notes", "tier", "coupon", "channel", "tags", "weight"], (str, "")
    ),
    "amount": (decimal_parser(12, 2), 0),
    "rate": (float, 0.0),
    "settled": (tables.pg_bool, True),
    "due": (date.fromisoformat, YEAR_2000.date()),
    "cutoff": (str, "00:00:00"),
    "details": (str, "[0]"),
    "seal": (tables.pg_bytes, b" "),
    "issued_at": (datetime.fromisoformat, None),
    "updated_at": (datetime.fromisoformat, YEAR_2000),
}


def values(image, names):
    return [parse_cell(image, name, COLUMNS[name][0]) for name in names.split()]


def filled_values(row, names):
    return [
        parse_cell_or_placeholder(row, name, *COLUMNS[name]) for name in names.split()
    ]


class Reader(BytesIO):
    def take(self, layout):
        return struct.unpack(">" + layout, self.read(struct.calcsize(">" + layout)))

    def marker(self, allowed):
        (marker_byte,) = self.take("c")
        if marker_byte not in allowed:
            raise ValueError("wrong marker")
        return marker_byte.decode()

    def name(self):
        return b"".join(iter(lambda: self.take("c")[0], b"\0")).decode()

    def count(self, layout):
        (length,) = self.take(layout)
        if length < 0:
            raise ValueError("negative length")
        return length

    def cell(self):
        kind = self.marker(b"nut")
        return (
            self.take(f"{self.count('i')}s")[0].decode()
            if kind == "t"
            else {"n": None, "u": UNCHANGED}[kind]
        )

    def image(self):
        return [self.cell() for _ in range(self.count("h"))]


def decode(payload):
    """Decode a pgoutput message, or return None if it is malformed or of a skipped type."""
    reader = Reader(payload)
    message = SimpleNamespace(
        **dict.fromkeys("xid position time id table kind old new".split())
    )
    try:
        message.tag = reader.marker(b"BCRIUD")
        if message.tag == "B":
            message.position, micros, message.xid = reader.take("qqi")
            message.time = YEAR_2000 + timedelta(microseconds=micros)
        elif message.tag == "C":
            _, message.position, _, micros = reader.take("bqqq")
            message.time = YEAR_2000 + timedelta(microseconds=micros)
        elif message.tag == "R":
            message.id, message.table = reader.take("i")[0], (
                reader.name() or "public",
                reader.name(),
            )
            message.identity = reader.take("b")
            message.columns = [
                (*reader.take("b"), reader.name(), *reader.take("ii"))
                for _ in range(reader.count("h"))
            ]
        else:
            (message.id,) = reader.take("i")
            marker = reader.marker({"I": b"N", "U": b"KON", "D": b"KO"}[message.tag])
            if marker != "N":
                message.kind, message.old = marker, reader.image()
                marker = message.tag == "U" and reader.marker(b"N")
            message.new = reader.image() if marker else None
    except (ValueError, struct.error):
        return None
    return message


@cache
def frames(folder):
    """Return deduplicated frames with their `message`, `relation`, transaction and transaction status (`fate`)."""
    result = []
    relations = {}
    seen_commit_lsns = set()
    open_txn = None
    for _, row in sorted(
        {row.seq: row for row in tables.load(folder, "pg_frames")}.items()
    ):
        frame = SimpleNamespace(
            **vars(row), message=decode(row.payload), relation=None, fate="uncommitted"
        )
        result.append(frame)
        tag = frame.tag = frame.message and frame.message.tag
        if tag == "R":
            relations[frame.message.id] = frame
        elif tag == "B":
            open_txn = [frame]
        elif tag:
            frame.relation = relations.get(frame.message.id)
            if open_txn:
                open_txn.append(frame)
        if tag == "C" and open_txn:
            for txn_frame in open_txn:
                txn_frame.fate = (
                    "resent" if frame.lsn in seen_commit_lsns else "counted"
                )
                txn_frame.begin, txn_frame.commit_lsn = open_txn[0].message, frame.lsn
            seen_commit_lsns.add(frame.lsn)
            open_txn = None
    return result


def change_frames(folder):
    return [frame for frame in frames(folder) if frame.tag in ("I", "U", "D")]


def committed_changes(folder, include=None):
    for frame in change_frames(folder):
        if (
            frame.fate == "counted"
            and frame.relation
            and (not include or frame.relation.message.table in include)
        ):
            relation = frame.relation.message
            names = [column[1] for column in relation.columns]
            old = tables.image_to_dict(names, frame.message.old)
            new = tables.image_to_dict(names, frame.message.new)
            metadata = {
                "seq": frame.seq,
                "lsn": frame.lsn,
                "commit_lsn": frame.commit_lsn,
                "time": frame.begin.time,
            }
            images = {"old": old, "new": new, "image": old if frame.tag == "D" else new}
            yield SimpleNamespace(
                table=relation.table, names=names, op=frame.tag, **images, **metadata
            )


def change_rows(folder, include=None, changes=None):
    ordered = sorted(
        committed_changes(folder, include) if changes is None else changes,
        key=lambda c: (c.lsn, c.seq),
    )
    return list(tables.split_key_changes(folder, "postgres", ordered))


def history(folder, include):
    return [
        *tables.snapshot(folder, "postgres", include),
        *change_rows(folder, include),
    ]


def filter_to_saved_range(folder, changes):
    def read_saved_lsn(state_key, default):
        high, _, low = tables.read_log_state(folder).get(state_key, "").partition("/")
        return int(high, 16) * 2**32 + int(low, 16) if low else default

    start_lsn = read_saved_lsn("pg_last_commit", 0)
    end_lsn = read_saved_lsn("pg_end", 2**63)
    return [change for change in changes if start_lsn < change.commit_lsn <= end_lsn]


def pg_replicate(folder):
    for row in tables.replay(
        history(folder, tables.select_tables(folder, "postgres", "shop"))
    ):
        yield row.table[1], row.key, row.lsn, *values(
            row.image, "email notes tier amount quantity coupon updated_at"
        )


def stream_pg_replicate(folder):
    for row in tables.replay(
        history(folder, tables.select_tables(folder, "postgres", "shop", exclude=()))
    ):
        yield row.table[1], row.key, row.lsn, *values(
            row.image, "email notes amount quantity"
        )


def pg_replicate_history(folder):
    for row in history(folder, tables.select_tables(folder, "postgres", "shop")):
        cells = filled_values(row, "email amount quantity updated_at")
        yield row.table[1], row.key, row.op, row.lsn, row.deleted_ts, *cells


def pg_replicate_log_only(folder):
    changes = filter_to_saved_range(
        folder, committed_changes(folder, [BUYERS, ("shop", "stock")])
    )
    for row in tables.replay(change_rows(folder, changes=changes)):
        yield row.table[1], row.key, row.lsn, *values(
            row.image, "email notes quantity updated_at"
        )


def publish_dataset(folder):
    high, _, low = (
        tables.read_log_state(folder).get("pg_last_commit", "0/0").partition("/")
    )
    for run_no, end_lsn in enumerate(
        [0, int(high, 16) * 2**32 + int(low, 16), 2**63], 1
    ):
        for table in tables.select_tables(folder, "postgres", "shop", exclude=()):
            loaded = [
                row
                for row in history(folder, [table])
                if row.op == "S" or row.commit_lsn <= end_lsn
            ]
            names = {
                column.column_name
                for column in tables.catalog(folder, "postgres")[table]
            }
            names = ",".join(sorted(names.union(*(row.image for row in loaded))))
            rows = (
                tables.replay(loaded)
                if tables.key_columns(folder, "postgres", table)
                else loaded
            )
            cells = [
                (row.lsn, *values(row.image, "email amount quantity")) for row in rows
            ]
            lsns, emails, *numeric_columns = (
                [row[n] for row in cells if row[n] is not None] for n in range(4)
            )
            sums = (sum(column) if column else None for column in numeric_columns)
            yield run_no, table[1], len(rows), names, max(lsns, default=None), len(
                set(emails)
            ), *sums


def pgoutput_decode(folder):
    def format_image(image):
        cells = (
            "n" if cell is None else "u" if cell is UNCHANGED else "t" + cell
            for cell in image or ()
        )
        return None if image is None else "|".join(cells)

    for frame in frames(folder):
        if m := frame.message:
            name = m.table and ".".join(m.table)
            yield frame.seq, m.tag, m.xid, m.position, m.time, m.id, name, m.kind, format_image(
                m.old
            ), format_image(
                m.new
            )


def pg_column_catalog(folder):
    oid_types = {
        20: "bigint",
        21: "bigint",
        23: "bigint",
        701: "double",
        1700: "decimal",
        16: "bool",
        17: "binary",
    }
    oid_types |= {
        1082: "date",
        1083: "time",
        1114: "timestamp",
        1184: "timestamp",
        114: "json",
        3802: "json",
    }
    latest_versions = {}
    for relation in (frame.message for frame in frames(folder) if frame.tag == "R"):
        version, previous = latest_versions.get(relation.id, (0, None))
        if relation == previous:
            continue
        latest_versions[relation.id] = version + 1, relation
        for column_no, (flag, name, oid, typmod) in enumerate(relation.columns, 1):
            precisions, scale = {21: 16, 23: 32, 20: 64}, None
            if typmod != -1:
                precisions |= {
                    1083: typmod,
                    1184: typmod,
                    1043: typmod - 4,
                    1700: (typmod - 4) >> 16 & 0xFFFF,
                }
                scale = (typmod - 4) & 0xFFFF if oid == 1700 else None
            type_info = (
                oid_types.get(oid, "text"),
                precisions.get(oid),
                scale,
                {1184: True, 1114: False}.get(oid),
            )
            yield relation.id, version + 1, column_no, *relation.table, name, flag == 1, *type_info


def txn_stamp(folder):
    committed_frames = [
        frame for frame in change_frames(folder) if frame.fate == "counted"
    ]
    for commit_lsn, txn_frames in tables.group_by(
        committed_frames, lambda frame: frame.commit_lsn
    ).items():
        for change_no, frame in enumerate(txn_frames, 1):
            yield frame.seq, frame.lsn, frame.begin.xid, frame.begin.time, commit_lsn, change_no, len(
                txn_frames
            )


def relation_asof(folder):
    for frame in change_frames(folder):
        metadata = [None] * 4
        if relation := frame.relation:
            metadata = (
                relation.seq,
                *relation.message.table,
                ",".join(c[1] for c in relation.message.columns),
            )
        yield frame.seq, frame.message.id, *metadata


def pg_change_scan(folder):
    for change in filter_to_saved_range(folder, committed_changes(folder)):
        yield change.seq, change.lsn, change.commit_lsn, change.op, *change.table


def pg_change_rows(folder):
    for row in change_rows(folder):
        sent_values = "|".join(
            f"{name}={cell}"
            for name, cell in row.image.items()
            if isinstance(cell, str)
        )
        unchanged_columns = ",".join(
            name for name, cell in row.image.items() if cell is UNCHANGED
        )
        yield row.seq, row.op, row.lsn, *row.table, row.key, row.deleted_ts, sent_values, unchanged_columns


def invoice_images(folder):
    return [
        change for change in committed_changes(folder, [INVOICES]) if change.op != "D"
    ]


def pg_typed_table(folder):
    for change in invoice_images(folder):
        image = change.image
        cast_failures = sum(
            isinstance(cell, str) and values(image, name) == [None]
            for name, cell in image.items()
        )
        leading_values = values(
            image,
            "id buyer_id amount quantity rate weight settled due cutoff issued_at",
        )
        trailing_values = values(image, "seal tags updated_at coupon channel")
        yield change.seq, *leading_values, parse_cell(
            image, "details", tables.via
        ), *trailing_values, cast_failures


def tombstone_fill(folder):
    for change in committed_changes(folder, [INVOICES]):
        names = (
            "id buyer_id amount rate coupon settled due cutoff details seal updated_at"
        )
        yield change.seq, change.op, *filled_values(change, names)


def pg_unchanged_fill(folder):
    state, last_deleted = {}, {}
    for row in history(folder, None):
        if row.op == "D":
            last_deleted = state.pop((row.table, row.key), {})
        elif row.key is not None:
            previous = (
                last_deleted
                if row.held_by != row.key
                else state.get((row.table, row.key), {})
            )
            current = state[row.table, row.key] = {}
            for name, cell in row.image.items():
                current[name] = cell, "snapshot" if row.op == "S" else "log"
                if cell is UNCHANGED:
                    current[name] = previous.get(name, (None, "unknown"))
                    yield row.seq, name, *row.table, row.key, *current[name]


def pg_frame_quarantine(folder):
    for frame in frames(folder):
        reasons = {
            "empty": not frame.payload,
            "unknown_tag": frame.payload[:1] not in b"BCRIUDTYOSM",
            "skipped": frame.payload[:1] in b"TYOSM",
            "malformed": not frame.message,
            frame.fate: frame.fate != "counted",
            "no_relation": frame.tag in ("I", "U", "D") and not frame.relation,
        }
        reason = next((name for name, applies in reasons.items() if applies), None)
        if reason and frame.tag != "R":
            yield frame.seq, frame.lsn, reason, (
                frame.payload[0] if frame.payload else None
            ), len(frame.payload)


def snapshot_scan(folder):
    for row in tables.snapshot(folder, "postgres", [INVOICES]):
        weight = parse_cell(
            row.image,
            "weight",
            lambda text: struct.unpack("f", struct.pack("f", float(text)))[0],
        )
        trailing_values = values(
            row.image, "settled due cutoff issued_at details seal tags updated_at"
        )
        yield row.seq, *values(
            row.image, "id buyer_id amount quantity coupon rate"
        ), weight, *trailing_values


def invoices_by_origin(folder):
    yield from (
        ("snapshot", row.seq, row.image)
        for row in tables.snapshot(folder, "postgres", [INVOICES])
    )
    yield from (("log", change.seq, change.image) for change in invoice_images(folder))


def column_hints(folder):
    def parse_int_array(text):
        return [
            None if item == "NULL" else int(item)
            for item in text[1:-1].split(",")
            if item
        ]

    for origin, seq, image in invoices_by_origin(folder):
        tags = parse_cell(image, "tags", parse_int_array)
        tag_stats = (
            (None, None) if tags is None else (len(tags), sum(filter(None, tags)))
        )
        hinted = (
            parse_cell(image, "amount", decimal_parser(8, 1)),
            parse_cell(image, "quantity", float),
            parse_cell(image, "due"),
        )
        yield origin, seq, *values(image, "id"), *hinted, *tag_stats, *values(
            image, "settled"
        )


def schema_evolve(folder):
    for origin, seq, image in invoices_by_origin(folder):
        yield origin, seq, *values(image, "id amount quantity coupon channel")


def history_temporal_join(folder):
    snapshot_by_key = {
        row.key: row for row in tables.snapshot(folder, "postgres", [BUYERS])
    }
    changes_by_key = tables.group_by(change_rows(folder, [BUYERS]), lambda row: row.key)
    for invoice in (
        change for change in committed_changes(folder, [INVOICES]) if change.op == "I"
    ):
        join_key = parse_cell(invoice.image, "buyer_id")
        prior_changes = [
            row
            for row in changes_by_key[join_key]
            if row.commit_lsn <= invoice.commit_lsn
        ]
        buyer = max(
            prior_changes,
            key=lambda row: (row.commit_lsn, row.seq),
            default=snapshot_by_key.get(join_key),
        )
        is_matched = bool(join_key and buyer and buyer.op != "D")
        buyer_values = (
            [*values(buyer.image, "email tier"), buyer.lsn]
            if is_matched
            else [None] * 3
        )
        yield invoice.seq, *values(
            invoice.image, "id buyer_id"
        ), invoice.commit_lsn, is_matched, *buyer_values


def truncates(folder):
    """Return the (lsn, seq) of committed Truncate frames by table, ignoring resent transactions."""
    positions_by_table = {}
    tables_by_id = {}
    in_committed_txn = False
    for frame in frames(folder):
        if frame.tag == "R":
            tables_by_id[frame.message.id] = frame.message.table
        elif frame.tag in ("B", "C"):
            in_committed_txn = frame.tag == "B" and frame.fate == "counted"
        elif in_committed_txn and frame.payload[:1] == b"T":
            reader = Reader(frame.payload[1:])
            try:
                relation_ids = reader.take(f"x{reader.count('i')}i")
            except (ValueError, struct.error):
                continue
            for relation_id in tables_by_id.keys() & relation_ids:
                positions_by_table.setdefault(tables_by_id[relation_id], set()).add(
                    (frame.lsn, frame.seq)
                )
    return positions_by_table


def pg_truncate_audit(folder):
    pk_tables = [
        table
        for table in tables.catalog(folder, "postgres")
        if tables.key_columns(folder, "postgres", table)
    ]
    live_rows = tables.group_by(
        tables.replay(history(folder, pk_tables)), lambda row: row.table
    )
    truncations = truncates(folder)
    for table in pk_tables:
        positions = truncations.get(table, ())
        latest = max(positions, default=None)
        stale_rows = [
            row
            for row in live_rows[table]
            if latest and (row.op == "S" or (row.lsn, row.seq) < latest)
        ]
        yield *table, len(positions), latest and latest[0], len(live_rows[table]), len(
            stale_rows
        )


pg_replicate_mode_switch = pg_history_fold = pg_replicate
