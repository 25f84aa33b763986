"""Tests for incremental API syncs: cursors, failures, schema evolution and child tables."""

from datetime import UTC, datetime

import pytest

from tablesync.plans.sync import read_saved_cursors, sync_github, sync_jira
from tablesync.sources.feeds import GITHUB
from tablesync.sources.responses import field, records
from tests.builders import GitHubPages
from tests.compare import assert_same_rows

PULL_REQUESTS = "pull_requests"


def make_pull_request(pr_id, day, **fields):
    return {"id": pr_id, "updated_at": f"2024-10-{day:02d}T00:00:00Z", **fields}


def make_october_datetime(day):
    return datetime(2024, 10, day, tzinfo=UTC)


@pytest.fixture
def pages(spark):
    return GitHubPages(spark)


def test_lookback_loads_late_records_and_failed_repo_does_not_advance_cursor(
    pages, tmp_path
):
    pages.add(1, PULL_REQUESTS, [make_pull_request(1, 10), make_pull_request(2, 1)])
    pages.add(1, PULL_REQUESTS, [make_pull_request(3, 10)], repo="org/lib")
    sync_github(pages.read(), str(tmp_path), start_date="2024-10-02")

    pages.add(
        2,
        PULL_REQUESTS,
        [
            make_pull_request(4, 12),
            make_pull_request(5, 9),
            make_pull_request(6, 8),
            make_pull_request(None, 12),
        ],
    )
    pages.add(2, PULL_REQUESTS, [make_pull_request(7, 20)], repo="org/lib")
    pages.add(2, PULL_REQUESTS, {"message": "down"}, repo="org/lib", status=503)
    tables = sync_github(pages.read(), str(tmp_path), start_date="2024-10-02")
    assert_same_rows(
        tables.read(PULL_REQUESTS, "id int"), [(1,), (3,), (4,), (5,), (7,)]
    )
    assert_same_rows(
        read_saved_cursors(tables),
        [
            (PULL_REQUESTS, "org/app", make_october_datetime(12)),
            (PULL_REQUESTS, "org/lib", make_october_datetime(10)),
        ],
    )
    errors_df = tables.own_table("errors").read("repo string, problem string")
    assert_same_rows(errors_df, [("org/app", "no_key"), ("org/lib", "http_error")])


def test_parent_upsert_replaces_child_rows_and_evolves_schema(pages, tmp_path):
    labels = [{"name": "bug"}, {"name": "bug"}, {"name": "ui"}]
    pages.add(
        1,
        PULL_REQUESTS,
        [
            make_pull_request(pr_id, 10, labels=labels, size=1, assignees=["a"])
            for pr_id in (1, 2, 3)
        ],
    )
    sync_github(pages.read(), str(tmp_path))

    pages.add(
        2,
        PULL_REQUESTS,
        [
            make_pull_request(1, 11, labels=[{"name": "done"}], size="xl"),
            make_pull_request(2, 11, a={"b": {"c": {"d": 1}}}),
        ],
    )
    tables = sync_github(pages.read(), str(tmp_path))
    parents_df = tables.read(PULL_REQUESTS, "id int, size string, a__b__c string")
    assert_same_rows(
        parents_df, [(1, "xl", None), (2, None, '{"d":1}'), (3, "1", None)]
    )
    children_df = tables.read(
        PULL_REQUESTS, "_root_key int, _index int, name string", ("labels",)
    )
    assert_same_rows(
        children_df, [(1, 0, "done"), (3, 0, "bug"), (3, 1, "bug"), (3, 2, "ui")]
    )
    assert_same_rows(
        tables.read(PULL_REQUESTS, "_root_key int, _value string", ("assignees",)),
        [(3, "a")],
    )


@pytest.mark.parametrize("table", ["pull_requests__labels", "cursors"])
def test_rerun_of_interrupted_sync_is_idempotent(pages, tmp_path, stopped_at, table):
    pages.add(
        1,
        PULL_REQUESTS,
        [make_pull_request(1, 10, labels=["a", "b"]), make_pull_request(None, 10)],
    )
    with stopped_at(table):
        sync_github(pages.read(), str(tmp_path))

    pages.add(2, PULL_REQUESTS, [make_pull_request(2, 10), make_pull_request(3, 1)])
    tables = sync_github(pages.read(), str(tmp_path))
    assert_same_rows(tables.read(PULL_REQUESTS, "id int"), [(1,), (2,)])
    assert_same_rows(
        tables.read(PULL_REQUESTS, "_value string", ("labels",)), [("a",), ("b",)]
    )
    assert tables.own_table("errors").read().count() == 1
    version = tables.table(PULL_REQUESTS).version
    assert (
        sync_github(pages.read(), str(tmp_path)).table(PULL_REQUESTS).version == version
    )


def test_fields_differing_only_in_case_do_not_collide(pages, tmp_path):
    pages.add(1, "repositories", [{"id": 1, "Name": "upper", "_sync_no": "own"}])
    sync_github(pages.read(), str(tmp_path))
    pages.add(2, "repositories", [{"id": 2, "name": "lower"}])
    result_df = sync_github(pages.read(), str(tmp_path)).table("repositories").read()
    rows_by_id = {row.id: row for row in result_df.collect()}
    assert (rows_by_id[1].Name, rows_by_id[2].Name, rows_by_id[1]["_sync_no"]) == (
        "upper",
        None,
        1,
    )
    assert "own" in tuple(rows_by_id[1]) and "lower" in tuple(rows_by_id[2])


def snapshot_feed_tables(tables, feeds):
    """Return the schema and rows of each feed's table and child tables, sorted for comparison."""
    snapshots = {}
    for feed, path in (
        (feed, path) for feed in feeds for path in [(), *tables.lists(feed)]
    ):
        df = tables.table(feed, path).read()
        snapshots[feed, path] = sorted(df.dtypes), sorted(
            map(repr, df.select(sorted(df.columns)).collect())
        )
    return snapshots


@pytest.mark.parametrize("api", ["github", "jira"])
def test_backfill_incremental_and_per_feed_syncs_produce_same_tables(
    pages, tmp_path, api
):
    for sync_no, team in enumerate([7, 2.25, "core"], 1):
        fields = {
            "team": team,
            "labels": [team],
            "mixed": [{"a": 1}, 5, [2]][sync_no - 1],
        }
        timestamp = f"2024-10-0{sync_no}T00:00:00Z"
        if api == "github":
            workflow_run = {"id": sync_no, "created_at": timestamp, "fields": fields}
            pages.add(sync_no, "workflow_runs", {"workflow_runs": [workflow_run]})
            pages.add(
                sync_no,
                "workflow_jobs",
                {"jobs": [{"id": sync_no}]},
                run_id=str(sync_no),
            )
        else:
            pages.add(
                sync_no,
                "issues",
                {
                    "issues": [
                        {"id": sync_no, "fields": {"updated": timestamp, **fields}}
                    ]
                },
            )
            pages.add(
                sync_no,
                "issue_changelogs",
                {"values": [{"id": sync_no}]},
                run_id=str(sync_no),
            )
    sync, pages_df = (
        (sync_github, pages.read())
        if api == "github"
        else (sync_jira, pages.read_as_jira())
    )
    parent_feed, child_feed = feeds = [row[3] for row in pages.rows[:2]]

    backfill = sync(pages_df, f"{tmp_path}/backlog")
    incremental = [
        sync(pages_df.filter(f"sync_no <= {max_sync_no}"), f"{tmp_path}/syncs")
        for max_sync_no in (1, 2, 3)
    ][-1]
    per_feed = [
        sync(pages_df, f"{tmp_path}/feeds", feeds=[feed])
        for feed in (child_feed, parent_feed)
    ][-1]
    assert_same_rows(
        incremental.read(parent_feed, "fields__team string"),
        [("7",), ("2.25",), ("core",)],
    )
    assert (
        snapshot_feed_tables(backfill, feeds)
        == snapshot_feed_tables(incremental, feeds)
        == snapshot_feed_tables(per_feed, feeds)
    )


def test_partially_landed_sync_resumes_from_previous_cursor(pages, tmp_path):
    pages.add(1, PULL_REQUESTS, [make_pull_request(1, 20), make_pull_request(None, 20)])
    sync_github(pages.read(), str(tmp_path))
    pages.add(1, PULL_REQUESTS, [make_pull_request(2, 3)])
    tables = sync_github(pages.read(), str(tmp_path))
    assert_same_rows(tables.read(PULL_REQUESTS, "id int"), [(1,), (2,)])
    assert_same_rows(
        read_saved_cursors(tables),
        [(PULL_REQUESTS, "org/app", make_october_datetime(20))],
    )
    assert tables.own_table("errors").read().count() == 1


def test_only_known_fields_are_timestamps_and_lookback_applies_to_cursor_at_start_date(
    pages, tmp_path
):
    properties = {"hosted_at": "eu-west", "audited_at": "2024-10-01"}
    pages.add(
        1,
        PULL_REQUESTS,
        [{"id": 1, "updated_at": "1970-01-01T00:00:00Z", "custom": properties}],
    )
    pages.add(2, PULL_REQUESTS, [{"id": 2, "updated_at": "1969-12-31T22:00:00Z"}])
    result_df = sync_github(pages.read(), str(tmp_path)).table(PULL_REQUESTS).read()
    assert ("updated_at", "timestamp") in result_df.dtypes
    expected = [(1, *properties.values()), (2, None, None)]
    assert_same_rows(
        result_df.select("id", "custom__hosted_at", "custom__audited_at"), expected
    )


def test_duplicate_json_keys_are_accepted_with_default_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    page_df = session.sql(
        """SELECT 'repositories' AS feed, 200 AS http_status, '[{"a":1,"a":2},{"a":3}]' AS body"""
    )
    assert_same_rows(
        records(page_df, GITHUB).select(field("a", data_type="int")), [(2,), (3,)]
    )
