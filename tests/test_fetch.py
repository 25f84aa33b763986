"""Tests for fetching from the APIs, using fake transports instead of the network."""

import json
import sys
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark import TaskContext, cloudpickle

from tablesync.plans.fetch import RESULT_CAP, pull_github, pull_jira
from tablesync.session import create_metadata_df
from tablesync.sources.feeds import ALL_FEEDS, JIRA
from tablesync.sources.http import Client, HttpTransport, fetch
from tablesync.sources.responses import field, records
from tests.compare import assert_same_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN_COUNT = 1_200


def format_minute_timestamp(offset_minutes: int) -> str:
    return f"{datetime(2024, 10, 1, tzinfo=UTC) + timedelta(minutes=offset_minutes):%Y-%m-%dT%H:%M:%SZ}"


def github(url, params):
    """Simulate GitHub with one repository whose workflow runs exceed the result cap and one that returns 404."""
    page = slice(int(params["page"]) * 100 - 100, int(params["page"]) * 100)
    if "/gone/" in url:
        return 404, "{}"
    if url.endswith("/runs"):
        start, end = params["created"].split("..")
        runs = [
            {"id": i, "created_at": format_minute_timestamp(-20_000 * i)}
            for i in range(RUN_COUNT)
        ]
        matching_runs = [run for run in runs if start <= run["created_at"] <= end]
        return 200, json.dumps(
            {
                "total_count": len(matching_runs),
                "workflow_runs": matching_runs[:RESULT_CAP][page],
            }
        )
    if url.endswith("/jobs"):
        return 200, json.dumps({"jobs": [{"id": int(url.split("/")[-2])}][page]})
    listings = {
        "repos": [
            {"id": 1, "full_name": "org/app"},
            {"id": 2, "full_name": "org/gone"},
        ],
        "commits": [
            {
                "sha": params.get("since"),
                "commit": {"committer": {"date": format_minute_timestamp(0)}},
            }
        ],
        "pulls": [
            {"id": i, "updated_at": format_minute_timestamp(-60 * i)}
            for i in range(450)
        ],
    }
    return 200, json.dumps(listings[url.split("/")[-1]][page])


def jira(url, params):
    """Simulate Jira with two pages per endpoint, each using that endpoint's pagination style."""
    offset = int(params.get("startAt", 0))
    if url.endswith("/jql"):
        fields = {"updated": "2024-10-01T12:34:56.000+0000", "summary": params["jql"]}
        pagination = {} if "nextPageToken" in params else {"nextPageToken": "2"}
        return 200, json.dumps(
            {
                "issues": [{"id": params.get("nextPageToken", "1"), "fields": fields}],
                **pagination,
            }
        )
    if "/statuses/" in url:
        pagination = {} if "?" in url else {"nextPage": f"{url}?second"}
        return 200, json.dumps({"values": [{"id": url}], **pagination})
    if "/users/" in url:
        return 200, json.dumps([{"accountId": offset}] if offset < 100 else [])
    return 200, json.dumps(
        {"total": 2 * int(params["maxResults"]), "values": [{"id": f"{url}{offset}"}]}
    )


def test_github_initial_and_incremental_sync(spark, tmp_path):
    tables = pull_github(spark, "org", Client(github), str(tmp_path))
    expected_counts = {"repositories": 2, "commits": 1, "pull_requests": 450}
    expected_counts |= dict.fromkeys(["workflow_runs", "workflow_jobs"], RUN_COUNT)
    assert_same_rows(
        tables.read_all("id int").groupBy("feed").count(), expected_counts.items()
    )
    assert_same_rows(
        tables.own_table("errors").read("repo string, http_status int"),
        [("org/gone", 404)] * 3,
    )

    pull_github(spark, "org", Client(github), str(tmp_path))
    assert_same_rows(
        tables.read("commits", "sha string"),
        [("1970-01-01T00:00:00Z",), ("2024-09-30T00:00:00Z",)],
    )
    second_sync_df = (
        tables.own_table("responses").read().filter("sync_no = 2 AND repo = 'org/app'")
    )
    assert_same_rows(second_sync_df.groupBy("feed").count().select("count"), [(2,)] * 4)


def test_records_truncation_error_when_runs_in_one_second_exceed_result_cap(
    spark, tmp_path
):
    timestamp = f"{datetime.now(UTC) - timedelta(seconds=1):%Y-%m-%dT%H:%M:%SZ}"

    def transport(url, params):
        page = slice(int(params["page"]) * 100 - 100, int(params["page"]) * 100)
        if url.endswith("/runs"):
            count = RUN_COUNT * params["created"].startswith(timestamp)
            runs = [
                {"id": i, "created_at": timestamp}
                for i in range(min(count, RESULT_CAP))
            ]
            return 200, json.dumps({"total_count": count, "workflow_runs": runs[page]})
        items = (
            [{"id": 1, "full_name": "org/app"}][page] if url.endswith("/repos") else []
        )
        return 200, json.dumps({"jobs": []} if url.endswith("/jobs") else items)

    tables = pull_github(
        spark, "org", Client(transport), str(tmp_path), start_date=timestamp
    )
    assert tables.table("workflow_runs").read().count() == RESULT_CAP
    window = f'{{"created":"{timestamp}..{timestamp}","total_count":{RUN_COUNT}}}'
    assert_same_rows(
        tables.own_table("errors").read("problem string, record string"),
        [("truncated", window)],
    )


def test_jira_resumes_after_interruption_then_syncs_incrementally(
    spark, tmp_path, stopped_at
):
    def run_sync():
        return pull_jira(spark, "site", Client(jira), str(tmp_path), zone="Asia/Tokyo")

    with stopped_at("cursors"):
        run_sync()
    tables = run_sync()
    assert_same_rows(
        tables.read_all("_sync_no int"),
        [(feed.name, 1) for feed in [*JIRA.feeds, JIRA.feeds[1]]] * 2,
    )
    assert_same_rows(
        run_sync().read("issues", "fields__summary string"),
        [("updated >= '2024-10-01 21:34'",)] * 2,
    )


def test_records_every_attempt_and_rejects_cross_host_links(spark):
    fake_responses = {
        "flaky": [(503, ""), (200, '{"values": ['), (200, '{"values": []}')],
        "limited": [(429, "")] * 3,
        "missing": [(404, "")],
        "leaving": [(200, '{"values": [], "nextPage": "https://elsewhere.test/"}')],
    }

    def transport(url, params):
        if not fake_responses.get(name := url.split("/")[-1]):
            raise ConnectionError
        return fake_responses[name].pop(0)

    requests_df = create_metadata_df(
        spark,
        [
            (1, "statuses", name, f"https://api.test/{name}", {})
            for name in [*fake_responses, "silent"]
        ],
        "sync_no int, feed string, name string, url string, params map<string, string>",
    )
    responses_df = fetch(
        requests_df,
        JIRA,
        Client(transport, max_retries=2, initial_delay=0),
        carry=["name"],
    )
    statuses = {}
    for response in responses_df.orderBy("response_id").collect():
        statuses.setdefault(response.name, []).append(response.http_status)
    expected_failures = {
        "limited": [429] * 3,
        "missing": [404],
        "silent": [0] * 3,
        "leaving": [200, 0],
    }
    assert statuses == {"flaky": [503, 200, 200], **expected_failures}


@pytest.mark.parametrize(
    ("feed", "page_size"), [("issue_fields", 50), ("workflow_jobs", 20)]
)
def test_distributes_pages_across_tasks_when_total_is_known(
    spark, monkeypatch, feed, page_size
):
    record_count = 500 * page_size - 7

    def transport(url, params):
        start = (
            int(params["startAt"])
            if "startAt" in params
            else (int(params["page"]) - 1) * page_size
        )
        partition_id = TaskContext.get().partitionId()
        items = [
            {"id": i, "task": partition_id}
            for i in range(start, min(start + page_size, record_count))
        ]
        # The reported total grows by two pages after the first page is fetched.
        total = record_count - 2 * page_size * (start == 0)
        return 200, json.dumps(
            {"total": total, "total_count": total, params["list"]: items}
        )

    monkeypatch.setattr("tablesync.sources.http._PAGES_PER_PLAN", 450)
    request = 1, feed, "https://api.test/", {"list": ALL_FEEDS[feed].list_member}, 5
    schema = (
        "sync_no int, feed string, url string, params map<string, string>, last int"
    )
    pages_df = fetch(
        create_metadata_df(spark, [request], schema),
        ALL_FEEDS,
        Client(transport),
        carry=["last"],
    )
    records_df = records(pages_df, ALL_FEEDS).select(
        "fetch_id", "last", field("id", data_type="int"), field("task")
    )
    assert_same_rows(
        records_df.select("id", "last"), [(i, 5) for i in range(record_count)]
    )
    task_fractions = [
        row["count"] / record_count
        for row in records_df.groupBy("fetch_id", "task").count().collect()
    ]
    assert len(task_fractions) == Client.max_concurrency and max(task_fractions) < 0.3
    assert pages_df.select("response_id").distinct().count() == 500 + (
        feed == "workflow_jobs"
    )


def test_exponential_backoff_is_capped_at_max_delay():
    assert Client(github).delays == [0, 1, 2, 4]
    assert Client(github, max_retries=4, initial_delay=10, backoff_factor=3).delays == [
        0,
        10,
        30,
        60,
        60,
    ]


def test_transport_refreshes_headers_for_each_request():
    # Dummy tokens, not real credentials.
    tokens = iter(["first", "second"])
    transport = HttpTransport(lambda: {"Authorization": next(tokens)})

    def echo_auth_header(url, params, headers, timeout):
        return SimpleNamespace(
            status_code=200, content=headers["Authorization"].encode()
        )

    transport.session = SimpleNamespace(get=echo_auth_header)
    assert [transport("https://api.test", {}) for _ in range(2)] == [
        (200, "first"),
        (200, "second"),
    ]
