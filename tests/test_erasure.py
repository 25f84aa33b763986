"""Tests for erasing PII from a history table. All email addresses are fictitious."""

from datetime import UTC, datetime

import pyarrow.parquet as pq

from tablesync.operators.history import ChangeColumns
from tablesync.plans.erasure import erase_deleted
from tablesync.session import create_metadata_df
from tablesync.sinks.table import Table
from tests.compare import assert_same_rows

EARLY = datetime(2024, 1, 1, tzinfo=UTC)
LATE = datetime(2024, 3, 1, tzinfo=UTC)
HISTORY_ROWS = [
    (1, None, None, "S", None, None, "gone@a.test"),
    (1, 10, 0, "D", None, EARLY, None),
    (2, 10, 1, "I", 1, EARLY, "gone@a.test"),
    (1, 20, 0, "I", None, EARLY, "next owner@a.test"),
    (2, 30, 0, "U", None, EARLY, "gone@b.test"),
    (2, 40, 0, "D", None, EARLY, None),
    (3, None, None, "S", None, None, "moved@a.test"),
    (3, 50, 0, "D", None, EARLY, None),
    (2, 50, 1, "I", 3, EARLY, "moved@a.test"),
    (1, 60, 0, "D", None, LATE, None),
]
RETAINED_EMAILS = ["next owner@a.test", "moved@a.test", "moved@a.test"]


def write_history_table(spark, table_dir) -> Table:
    table = Table(spark, str(table_dir))
    schema = "id int, lsn long, seq int, op string, old_id int, commit_ts timestamp, email string"
    table.append(create_metadata_df(spark, HISTORY_ROWS, schema))
    return table


def erase_deleted_emails(table: Table) -> list[str]:
    return erase_deleted(
        table,
        ChangeColumns(["id"], ["lsn", "seq"], ["email"]),
        ["email"],
        "2024-02-01",
        ["old_id"],
    )


def read_emails_from_files(data_dir) -> set:
    return {
        email
        for path in data_dir.rglob("part-*.parquet")
        for email in pq.read_table(path)["email"].to_pylist()
    }


def test_retry_after_interruption_erases_values_from_all_files(
    spark, tmp_path, stopped_at
):
    table = write_history_table(spark, tmp_path)
    with stopped_at(tmp_path.name):
        erase_deleted_emails(table)
    assert_same_rows(Table(spark, str(tmp_path)).read(), HISTORY_ROWS)
    assert erase_deleted_emails(table) == []
    assert_same_rows(table.read().select("email").dropna(), zip(RETAINED_EMAILS))
    assert table.read().filter("erased").count() == 5
    assert read_emails_from_files(tmp_path) == {None, *RETAINED_EMAILS}


def test_returns_folders_from_earlier_runs_without_deleting_them(spark, tmp_path):
    (part,) = write_history_table(spark, tmp_path).parts
    assert erase_deleted_emails(Table(spark, str(tmp_path))) == [
        f"{tmp_path}/{part.subfolder(0)}"
    ]
    assert "gone@a.test" in read_emails_from_files(tmp_path / part.folder)
