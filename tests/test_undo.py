"""Tests for loading Jira syncs while their responses are still arriving."""

import shutil

import pytest

from tablesync.errors import SelectionError
from tablesync.plans.sync import read_saved_cursors, sync_jira
from tests.builders import GitHubPages
from tests.compare import to_tuples


def make_issues_response(issue_id: int, day: int, **fields) -> dict:
    return {
        "issues": [
            {
                "id": issue_id,
                "fields": {"updated": f"2024-10-{day:02d}T00:00:00Z", **fields},
            }
        ]
    }


def make_users(account_ids: str) -> list[dict]:
    return [{"accountId": account_id} for account_id in account_ids]


def snapshot_tables(tables) -> tuple:
    records = sorted(to_tuples(tables.read_all("_record_key string, _sync_no int")))
    labels = to_tuples(tables.read("issues", "_value string", ("fields", "labels")))
    cursor_days = [cursor.day for _, cursor in to_tuples(read_saved_cursors(tables))]
    errors = to_tuples(tables.own_table("errors").read("sync_no int, problem string"))
    return (
        records,
        labels,
        cursor_days,
        errors,
        sorted(tables.table("issues").schema.names),
    )


@pytest.fixture
def pages(spark):
    pages = GitHubPages(spark)
    pages.add(1, "users", make_users("abc"))
    pages.add(1, "issues", make_issues_response(1, 1))
    return pages


def test_incremental_loads_match_single_batch_load(pages, tmp_path):
    later_responses = [
        (2, "users", make_users("a"), 200),
        (2, "issues", make_issues_response(1, 9, labels=["new"], extra=1), 200),
        (2, "statuses", {}, 503),
        (3, "issues", make_issues_response(2, 5), 200),
    ]
    sync_jira(pages.read_as_jira(), f"{tmp_path}/steps")
    for sync_no, feed, body, status in later_responses:
        pages.add(sync_no, feed, body, status=status)
        incremental_tables = sync_jira(pages.read_as_jira(), f"{tmp_path}/steps")
    actual = snapshot_tables(incremental_tables)
    assert actual == snapshot_tables(
        sync_jira(pages.read_as_jira(), f"{tmp_path}/once")
    )
    expected_records = [
        ("issues", "1", 1),
        ("issues", "2", 3),
        *(("users", account_id, 1) for account_id in "abc"),
    ]
    assert actual[:4] == (expected_records, [], [5], [(2, "http_error")])


def test_interrupted_load_is_rolled_back_when_sync_later_fails(
    pages, tmp_path, stopped_at
):
    pages.add(2, "issues", make_issues_response(2, 9))
    with stopped_at("cursors"):
        sync_jira(pages.read_as_jira(), str(tmp_path))
    pages.add(2, "statuses", {}, status=503)
    assert to_tuples(
        sync_jira(pages.read_as_jira(), str(tmp_path)).read("issues", "id int")
    ) == [(1,)]


def test_rollback_requires_earlier_responses_to_rebuild_deleted_folders(
    pages, tmp_path
):
    sync_jira(pages.read_as_jira(), str(tmp_path))
    pages.add(2, "users", make_users("a"))
    tables = sync_jira(pages.read_as_jira(), str(tmp_path))
    for folder in tables.table("users").unused_folders():
        shutil.rmtree(folder)
    pages.add(2, "statuses", {}, status=503)
    with pytest.raises(SelectionError, match="Sync 2 must be taken back"):
        sync_jira(pages.read_as_jira().filter("sync_no = 2"), str(tmp_path))
    assert (
        sync_jira(pages.read_as_jira(), str(tmp_path)).table("users").read().count()
        == 3
    )
