"""Builders for small test sources. All names, addresses and responses are synthetic."""

import json
import struct
from datetime import UTC, datetime

from tablesync.plans.mysql import replicate_mysql
from tablesync.plans.replicas import ReplicationConfig
from tablesync.session import create_metadata_df
from tablesync.sources.landed import SCHEMAS
from tests.brute_force.tables import UNCHANGED

LANDED_AT = datetime(2024, 1, 1, tzinfo=UTC)
SERVER = "00000000-0000-0000-0000-00000000000a"

# Maps each type to its PostgreSQL (catalog name, OID) and MySQL (catalog name, field type).
TYPES = {
    "int": {"postgres": ("int4", 23), "mysql": ("int", "LONG")},
    "bigint": {"postgres": ("int8", 20), "mysql": ("bigint", "LONGLONG")},
    "text": {"postgres": ("text", 25), "mysql": ("varchar", "VARCHAR")},
    "date": {"postgres": ("date", 1082), "mysql": ("date", "DATE")},
}


def landed(spark, table_name, rows):
    return create_metadata_df(spark, rows, SCHEMAS[table_name])


def encode_pg_image(cells) -> bytes:
    def encode_cell(cell) -> bytes:
        if cell is None or cell is UNCHANGED:
            return b"n" if cell is None else b"u"
        encoded = str(cell).encode()
        return b"t" + struct.pack(">i", len(encoded)) + encoded

    return struct.pack(">h", len(cells)) + b"".join(map(encode_cell, cells))


def encode_pg_change(old, new, relation_id=1) -> bytes:
    tag = b"I" if old is None else b"D" if new is None else b"U"
    images = (
        marker + encode_pg_image(cells)
        for marker, cells in ((b"O", old), (b"N", new))
        if cells is not None
    )
    return tag + struct.pack(">i", relation_id) + b"".join(images)


def _stringify_cells(cells):
    return cells and [None if cell is None else str(cell) for cell in cells]


class Source:
    """A fake source database with a single table, `store.customers`, plus its snapshot and change log."""

    db_kind: str

    def __init__(self, spark, destination, columns=None, rows=(), key="id"):
        self.spark = spark
        self.destination = str(destination)
        self.log = []
        self.columns = columns or {"id": "int", "email": "text"}
        table = self.db_kind, "store", "customers"
        catalog_rows = [
            (
                *table,
                "BASE TABLE",
                name,
                column_no,
                TYPES[dtype][self.db_kind][0],
                None,
                None,
                int(name == key),
            )
            for column_no, (name, dtype) in enumerate(self.columns.items(), 1)
        ]
        self.catalog = landed(spark, "source_catalog", catalog_rows)
        self.snapshot = landed(
            spark,
            "snapshot_rows",
            [(n, *table, _stringify_cells(row)) for n, row in enumerate(rows)],
        )
        self.alter(self.columns)

    def alter(self, columns):
        self.columns = columns

    def insert(self, *rows):
        self.commit(*((None, row) for row in rows))

    def update(self, old, new):
        self.commit((old, new))

    def delete(self, row):
        self.commit((row, None))


class MySqlSource(Source):
    """A fake MySQL source with one transaction per change. The binlog rotates every two changes, past file 999999."""

    db_kind = "mysql"

    def commit(self, *changes):
        column_metadata = [
            (name, TYPES[dtype]["mysql"][1], None, None)
            for name, dtype in self.columns.items()
        ]
        for old, new in changes:
            txn_no = len(self.log) + 1
            position = (
                f"binlog.{999_999 + txn_no // 2}",
                100 + txn_no % 2,
                f"{SERVER}:{txn_no}",
                0,
            )
            event_type = (
                "write" if old is None else "delete" if new is None else "update"
            )
            self.log.append(
                (
                    *position,
                    event_type,
                    "store",
                    "customers",
                    column_metadata,
                    [(_stringify_cells(old), _stringify_cells(new))],
                    LANDED_AT,
                )
            )

    @property
    def position(self):
        return "{}:{}".format(*self.log[-1])

    def replicate(self, start=None, end=None, start_gtid_set=None, **settings):
        config = ReplicationConfig("store", **settings)
        events_df = landed(self.spark, "binlog_events", self.log)
        bounds = {"start": start, "end": end, "start_gtid_set": start_gtid_set}
        return replicate_mysql(
            config, self.destination, self.catalog, events_df, self.snapshot, **bounds
        )


class GitHubPages:
    """Builder for landed GitHub responses, each representing a single-page fetch."""

    def __init__(self, spark):
        self.spark, self.rows = spark, []

    def add(self, sync_no, feed, body, repo="org/app", run_id=None, status=200):
        next_id = len(self.rows) + 1
        self.rows.append(
            (
                next_id,
                next_id,
                sync_no,
                feed,
                repo,
                run_id,
                "1",
                1,
                status,
                LANDED_AT,
                json.dumps(body),
            )
        )

    def read(self):
        return landed(self.spark, "github_pages", self.rows)

    def read_as_jira(self):
        """Return the responses in the Jira schema, using `run_id` as the requested `issue_id`."""
        return self.read().drop("repo").withColumnRenamed("run_id", "issue_id")
