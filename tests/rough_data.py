"""Build a dirty copy of the landing tables. All cell, frame and JSON corruption is synthetic and only for testing."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Nullable columns for each table that may contain duplicate rows.
_ACCOUNT_VALUE_COLUMNS = [
    "first_name",
    "last_name",
    "email",
    "plan_name",
    "balance",
    "notes",
]
_NULLABLE_COLUMNS = {
    "account_changes": [*_ACCOUNT_VALUE_COLUMNS, "moved_from"],
    "pg_frames": [],
    "binlog_events": ["gtid", "schema_name", "table_name", "column_defs", "row_images"],
    "failover_events": ["schema_name", "table_name", "column_defs", "row_images"],
    "extract_rows": [],
    "github_pages": ["run_id"],
    "jira_pages": ["issue_id"],
    "jira_lookup_pages": [],
}
_TABLES_WITHOUT_DUPLICATES = "account_snapshot source_catalog snapshot_rows mirror_rows log_state feed_cursors extract_files".split()
TABLES = [*_NULLABLE_COLUMNS, *_TABLES_WITHOUT_DUPLICATES]

_EDGE_CASE_JSON_FIELDS = (
    '"ratio":1.50,"big":1E+3,"odd name?":{"a.b":"x","`":true},"Status":"Mixed","empty":{},'
    '"mixed":["a",1,null,{"name":"n","value":"v"},[2]],"deep":{"a":{"b":{"c":{"d":{"e":{"f":[1]}}}}}},'
)


class _DataCorruptor:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def cells(self, cells):
        if cells is None:
            return None
        cells = [None if self.chance(0.02) else cell for cell in cells]
        return (
            cells[:-2] if self.chance(0.03) else cells + ["extra"] * self.chance(0.03)
        )

    def value(self, value):
        if isinstance(value, dict):
            retained_fields = {
                key: child for key, child in value.items() if not self.chance(0.015)
            }
            return {
                key: None if self.chance(0.015) else self.value(child)
                for key, child in retained_fields.items()
            }
        return (
            [self.value(item) for item in value] if isinstance(value, list) else value
        )

    def body(self, row: dict, may_fail: bool) -> str:
        try:
            document = json.loads(row["body"])
        except ValueError:
            return row["body"]
        for records in [document] if isinstance(document, list) else document.values():
            if isinstance(records, list) and records:
                records[:] = [
                    {"<odd>": 0, **record} if self.chance(0.05) else record
                    for record in self.value(records)
                ]
                records += [7, None] * self.chance(0.05)
        text = json.dumps(document, separators=(",", ":")).replace(
            '"<odd>":0,', _EDGE_CASE_JSON_FIELDS
        )
        return text + " trailing" * (may_fail and self.chance(0.01))

    def row(self, table: str, row: dict) -> dict:
        row = {
            name: (
                None
                if name in _NULLABLE_COLUMNS.get(table, ()) and self.chance(0.03)
                else v
            )
            for name, v in row.items()
        }
        if "cells" in row:
            row["cells"] = self.cells(row["cells"])
        if row.get("row_images"):
            row["row_images"] = [
                {side: self.cells(cells) for side, cells in pair.items()}
                for pair in row["row_images"]
            ]
        if row.get("gtid") and self.chance(0.1):
            row["gtid"] = self.random.choice(
                [row["gtid"].upper(), f" {row['gtid']}\n", "unreadable"]
            )
        if "payload" in row and self.chance(0.04):
            truncated_payload = row["payload"][
                : self.random.randrange(len(row["payload"]) + 1)
            ]
            row["payload"] = self.random.choice(
                [truncated_payload, row["payload"] + b"\xff"]
            )
        if "body" in row:
            row["body"] = self.body(row, may_fail=table == "github_pages")
        if "cursor_value" in row and self.chance(0.1):
            row["cursor_value"] = "never"
        return row

    def rows(self, table: str, rows: list[dict]) -> list[dict]:
        distinct_rows = list({repr(row): row for row in rows}.values())
        drop_rates = {
            "log_state": 0.4,
            "pg_frames": 0.01,
            "binlog_events": 0.02,
            "github_pages": 0.02,
            "jira_pages": 0.005,
        }
        drop_rates["failover_events"] = 0.02
        rows = [
            self.row(table, row)
            for row in distinct_rows
            if not self.chance(drop_rates.get(table, 0))
        ]
        if table in _NULLABLE_COLUMNS:
            rows += [row for row in rows if self.chance(0.1)]
        if table == "snapshot_rows":
            max_row_id = max(row["row_id"] for row in rows)
            duplicate_rows = [self.row(table, row) for row in rows if self.chance(0.05)]
            rows += [
                {**row, "row_id": max_row_id + offset}
                for offset, row in enumerate(duplicate_rows, 1)
            ]
        self.random.shuffle(rows)
        return rows


def write_dirty_copy(source: Path, target: Path, seed: int = 1) -> None:
    """Write shuffled copies of the tables with nulls, duplicate and missing rows, truncated row images and frames, and edge-case JSON."""
    corruptor = _DataCorruptor(seed)
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        dirty_table = pa.Table.from_pylist(
            corruptor.rows(name, table.to_pylist()), table.schema
        )
        pq.write_table(dirty_table, target / f"{name}.parquet")


def write_empty_copy(source: Path, target: Path) -> None:
    """Copy the source catalog in full and only the schema of every other table."""
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            table if name == "source_catalog" else table.slice(0, 0),
            target / f"{name}.parquet",
        )
