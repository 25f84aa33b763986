"""Incremental ingestion from the live GitHub and Jira APIs.

Requests for each feed are built as a DataFrame from its parent feed and the saved cursors. Responses use
the same schema as landed pages, so `tablesync.plans.sync` can load them directly.
"""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions import json_values as js
from tablesync.functions.expressions import integer_divide
from tablesync.functions.times import (
    EPOCH,
    MINUTE,
    format_iso_timestamp,
    format_local_timestamp,
)
from tablesync.operators.cursors import CursorRule
from tablesync.operators.evolve import union_all
from tablesync.plans.feed_tables import FeedTables
from tablesync.plans.sync import (
    get_last_sync_no,
    read_saved_cursors,
    sync_github,
    sync_jira,
)
from tablesync.session import create_metadata_df
from tablesync.sinks.table import TableOptions
from tablesync.sinks.workspace import temporary_workspace
from tablesync.sources import responses
from tablesync.sources.feeds import GITHUB, JIRA
from tablesync.sources.http import Client, fetch

GITHUB_URL = "https://api.github.com"
JIRA_URL = "https://{subdomain}.atlassian.net"

# GitHub returns at most this many workflow runs per query, regardless of pagination.
RESULT_CAP = 1000

# Path template (with %s for path parameters) and static query parameters for each feed.
ENDPOINTS = {
    "repositories": (
        "/orgs/%s/repos",
        {"per_page": 100, "sort": "updated", "direction": "desc"},
    ),
    "commits": ("/repos/%s/commits", {"per_page": 100}),
    "workflow_runs": ("/repos/%s/actions/runs", {"per_page": 100}),
    "workflow_jobs": (
        "/repos/%s/actions/runs/%s/jobs",
        {"per_page": 100, "filter": "all"},
    ),
    "pull_requests": (
        "/repos/%s/pulls",
        {"per_page": 100, "state": "all", "sort": "updated", "direction": "desc"},
    ),
    "issues": (
        "/rest/api/3/search/jql",
        {"fields": "*all", "expand": "renderedFields"},
    ),
    "issue_changelogs": ("/rest/api/3/issue/%s/changelog", {"maxResults": 100}),
    "issue_fields": ("/rest/api/3/field/search", {"maxResults": 50}),
    "statuses": ("/rest/api/3/statuses/search", {}),
    "users": ("/rest/api/3/users/search", {"maxResults": 50}),
}

_MINUTE_TEXT_LENGTH = len("yyyy-MM-dd HH:mm")


def pull_github(
    spark: SparkSession,
    org: str,
    client: Client,
    destination: str,
    *,
    start_date: str = EPOCH,
    lookback_days: int = 1,
    base_url: str = GITHUB_URL,
    table_options: TableOptions = TableOptions(),
    dataset: str | None = None,
) -> FeedTables:
    """Run one incremental sync of a GitHub organisation: fetch, land and load the API responses."""
    cursor_options = {"start_date": start_date, "lookback_days": lookback_days}
    fetch_pages = partial(
        fetch_github, org, client, base_url=base_url, **cursor_options
    )
    pages = _land_next_sync(FeedTables(spark, destination, GITHUB), fetch_pages)
    return sync_github(
        pages,
        destination,
        table_options=table_options,
        dataset=dataset,
        **cursor_options,
    )


def pull_jira(
    spark: SparkSession,
    subdomain: str,
    client: Client,
    destination: str,
    *,
    start_date: str = EPOCH,
    zone: str = "UTC",
    table_options: TableOptions = TableOptions(),
    dataset: str | None = None,
) -> FeedTables:
    """Run one incremental sync of a Jira site: fetch, land and load the API responses."""
    fetch_pages = partial(
        fetch_jira, subdomain, client, start_date=start_date, zone=zone
    )
    pages = _land_next_sync(FeedTables(spark, destination, JIRA), fetch_pages)
    return sync_jira(
        pages,
        destination,
        start_date=start_date,
        table_options=table_options,
        dataset=dataset,
    )


def _land_next_sync(
    tables: FeedTables, fetch_pages: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Append all pages of the next sync to the `responses` table, unless an interrupted run already landed them."""
    responses_table = tables.own_table("responses")
    sync_no = (get_last_sync_no(tables) or 0) + 1
    if responses_table.state.get("last_sync") != sync_no:
        with temporary_workspace(tables.spark):
            responses_table.append(
                fetch_pages(read_saved_cursors(tables), sync_no), {"last_sync": sync_no}
            )
    return responses_table.read()


def build_feed_requests(
    parents: DataFrame, base_url: str, feed: str, *path_columns: str, **params: Column
) -> DataFrame:
    """Build one request per parent row, using its columns for the URL path and the additional query `params`."""
    path_template, static_params = ENDPOINTS[feed]
    query_params = {
        name: F.lit(str(value)) for name, value in static_params.items()
    } | params
    map_args = (
        arg for name, value in query_params.items() for arg in (F.lit(name), value)
    )
    return parents.withColumns(
        {
            "feed": F.lit(feed),
            "url": F.concat(
                F.lit(base_url), F.format_string(path_template, *path_columns)
            ),
            "params": F.create_map(*map_args).cast("map<string, string>"),
        }
    )


def fetch_github(
    org: str,
    client: Client,
    cursors: DataFrame,
    sync_no: int,
    *,
    start_date: str = EPOCH,
    lookback_days: int = 1,
    base_url: str = GITHUB_URL,
) -> DataFrame:
    """Fetch an organisation's repositories and each repository's activity since its saved cursors."""
    org_df = create_metadata_df(
        cursors.sparkSession, [(sync_no, org)], "sync_no int, repo string"
    )
    repo_pages = fetch(
        build_feed_requests(org_df, base_url, "repositories", "repo"), GITHUB, client
    )
    repos_df = responses.records(repo_pages, GITHUB).select(
        "sync_no", responses.field("full_name", "repo")
    )
    rule = CursorRule(start_date, lookback_days)
    return union_all(
        [
            repo_pages,
            fetch_activity(
                repos_df.dropna().distinct(), client, cursors, rule, base_url
            ),
        ]
    )


def fetch_activity(
    repos_df: DataFrame,
    client: Client,
    cursors: DataFrame,
    rule: CursorRule,
    base_url: str = GITHUB_URL,
) -> DataFrame:
    """Fetch commits, pull requests, workflow runs and jobs for each (`sync_no`, `repo`) pair."""
    return fetch_since(activity_bounds(repos_df, cursors, rule), client, base_url)


def activity_bounds(
    repos_df: DataFrame, cursors: DataFrame, rule: CursorRule
) -> DataFrame:
    """Return one row per `sync_no`, `repo` and incremental `feed`, with its lower time bound in `since`."""
    feeds = F.explode(F.lit([feed.name for feed in GITHUB.feeds if feed.cursor]))
    repo_feeds_df = repos_df.select("sync_no", "repo", feeds.alias("feed"))
    joined_df = repo_feeds_df.join(
        cursors.select("repo", "feed", "cursor"), ["repo", "feed"], "left"
    )
    return joined_df.select(*repo_feeds_df.columns, rule.lower_bound().alias("since"))


def fetch_since(
    bounds_df: DataFrame, client: Client, base_url: str = GITHUB_URL
) -> DataFrame:
    """Fetch each feed from its lower bound (see `activity_bounds`), plus the jobs of the returned workflow runs."""

    def get_feed_bounds(feed: str) -> DataFrame:
        return bounds_df.filter(F.col("feed") == feed).drop("feed")

    commit_requests = build_feed_requests(
        get_feed_bounds("commits"),
        base_url,
        "commits",
        "repo",
        since=format_iso_timestamp("since"),
    )
    # The API cannot filter pull requests by time, so paginate until the results are older than the lower bound.
    pr_requests = build_feed_requests(
        get_feed_bounds("pull_requests"), base_url, "pull_requests", "repo"
    )
    commit_and_pr_pages = fetch(
        union_all(
            [commit_requests, pr_requests.withColumnRenamed("since", "not_before")]
        ),
        GITHUB,
        client,
    )

    run_pages = _fetch_workflow_runs(get_feed_bounds("workflow_runs"), client, base_url)
    run_ids_df = responses.extract_keyed_records(run_pages, GITHUB).selectExpr(
        "sync_no", "repo", "record_key AS run_id"
    )
    job_pages = fetch(
        build_feed_requests(
            run_ids_df.distinct(), base_url, "workflow_jobs", "repo", "run_id"
        ),
        GITHUB,
        client,
    )
    return union_all([commit_and_pr_pages, run_pages, job_pages])


def _fetch_workflow_runs(
    bounds_df: DataFrame, client: Client, base_url: str
) -> DataFrame:
    """Fetch workflow runs by time window, bounded by `first` and `last` in Unix seconds.

    Windows that reach the result cap are split and requested separately, which spreads a busy repository
    across multiple tasks. A one-second window cannot be split, so if it exceeds the cap, its first page is
    flagged in the `truncated` column and the sync records an error row.
    """
    first, last = F.col("first"), F.col("last")
    now = F.lit(int(time.time())).cast("bigint")
    created_range = F.concat_ws(
        "..",
        format_iso_timestamp(F.timestamp_seconds(first)),
        format_iso_timestamp(F.timestamp_seconds(last)),
    )
    windows_df = bounds_df.withColumns(
        {"first": F.unix_seconds("since"), "last": now}
    ).filter(first <= last)
    page_batches = []
    while not page_batches or not windows_df.isEmpty():
        capped_df = windows_df.withColumn(
            "result_cap", F.when(first < last, RESULT_CAP)
        )
        requests = build_feed_requests(
            capped_df, base_url, "workflow_runs", "repo", created=created_range
        )
        page_batches.append(fetch(requests, GITHUB, client, carry=["first", "last"]))
        windows_df = _split_full_windows(page_batches[-1])
    is_truncated = (
        (first == last) & (F.col("page_ref") == "1") & (_total_count() > RESULT_CAP)
    )
    truncation_details = F.to_json(
        F.struct(created_range.alias("created"), _total_count().alias("total_count"))
    )
    return (
        union_all(page_batches)
        .withColumn("truncated", F.when(is_truncated, truncation_details))
        .drop("first", "last")
    )


def _total_count() -> Column:
    return js.get_json_text_field("body", "total_count").try_cast("bigint")


def _split_full_windows(pages: DataFrame) -> DataFrame:
    """Split each window whose first page reports at least `RESULT_CAP` runs, targeting half the cap per split."""
    first = F.col("first")
    last = F.col("last")
    width = F.col("width")
    total_count = _total_count()
    num_splits = integer_divide(2 * total_count, RESULT_CAP) + 1
    return (
        pages.filter(
            responses.is_http_success() & (F.col("page_ref") == "1") & (first < last)
        )
        .filter(total_count >= RESULT_CAP)
        .withColumn(
            "width", F.greatest(integer_divide(last - first + 1, num_splits), F.lit(1))
        )
        .select(
            "sync_no",
            "repo",
            last,
            width,
            F.explode(F.sequence(first, last, width)).alias("first"),
        )
        .withColumn("last", F.least(first + width - 1, last))
    )


def fetch_jira(
    subdomain: str,
    client: Client,
    cursors: DataFrame,
    sync_no: int,
    *,
    start_date: str = EPOCH,
    zone: str = "UTC",
) -> DataFrame:
    """Fetch the issues updated since the cursor, their changelogs and the three lookup feeds.

    Jira interprets the lower bound as local time in the requesting account's time zone, given by `zone`.
    """
    base_url = JIRA_URL.format(subdomain=subdomain)
    rule = CursorRule(start_date, resolution=MINUTE)
    cursor_df = cursors.filter("feed = 'issues'").agg(F.max("cursor").alias("cursor"))
    sync_df = cursor_df.withColumn("sync_no", F.lit(sync_no))
    lower_bound = F.substring(
        format_local_timestamp(rule.lower_bound(), zone), 1, _MINUTE_TEXT_LENGTH
    )
    search_request = build_feed_requests(
        sync_df, base_url, "issues", jql=F.format_string("updated >= '%s'", lower_bound)
    )
    lookup_requests = [
        build_feed_requests(sync_df, base_url, feed.name)
        for feed in JIRA.feeds
        if feed.replaced
    ]
    pages = fetch(union_all([search_request, *lookup_requests]), JIRA, client)

    issues_df = responses.extract_keyed_records(pages, JIRA.only("issues"))
    issue_ids_df = issues_df.selectExpr("sync_no", "record_key AS issue_id").distinct()
    changelog_pages = fetch(
        build_feed_requests(issue_ids_df, base_url, "issue_changelogs", "issue_id"),
        JIRA,
        client,
    )
    return pages.unionByName(changelog_pages)
