"""Jobs that sync GitHub and Jira into tables. Each job returns the main columns of the data it wrote."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.expressions import case_when
from tablesync.functions.json_values import get_json_text_field
from tablesync.operators.evolve import union_all
from tablesync.plans.feed_tables import FeedTables
from tablesync.plans.sync import sync_github, sync_jira
from tablesync.queries.common import strip_system_prefix
from tablesync.session import run_concurrently
from tablesync.sinks.workspace import new_temp_path
from tablesync.sources import responses
from tablesync.sources.feeds import JIRA
from tablesync.sources.landed import read_jira_pages, read_landed


def _sync_github_table(
    spark: SparkSession, folder: str, feed: str, columns: str
) -> DataFrame:
    pages = read_landed(spark, folder, "github_pages")
    return strip_system_prefix(
        sync_github(pages, new_temp_path(spark, "github"), feeds=[feed]).read(
            feed, columns
        )
    )


def _sync_jira_table(
    spark: SparkSession, folder: str, feed: str, columns: str
) -> DataFrame:
    pages = read_landed(spark, folder, "jira_pages")
    return strip_system_prefix(
        sync_jira(pages, new_temp_path(spark, "jira"), feeds=[feed]).read(feed, columns)
    )


def api_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Simulates scheduled loads of both APIs: a backfill, then the latest sync incrementally from the saved cursors.

    Returns the stored record count per table and sync.
    """

    def load_in_two_runs(
        sync_fn: Callable[[DataFrame, str], FeedTables], pages: DataFrame
    ) -> DataFrame:
        destination = new_temp_path(spark, "api")
        (latest_sync_no,) = pages.agg(F.max("sync_no")).first()
        sync_fn(pages.filter(F.col("sync_no") < latest_sync_no), destination)
        return sync_fn(pages, destination).read_all("_sync_no int")

    jobs = [
        partial(
            load_in_two_runs, sync_github, read_landed(spark, folder, "github_pages")
        ),
        partial(load_in_two_runs, sync_jira, read_jira_pages(spark, folder)),
    ]
    records = strip_system_prefix(union_all(run_concurrently(spark, jobs)))
    return records.groupBy("feed", "sync_no").agg(F.count("*").alias("record_count"))


def github_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Syncs all five GitHub feeds and returns every stored record with its sync number, repository and state."""
    tables = sync_github(
        read_landed(spark, folder, "github_pages"), new_temp_path(spark, "github")
    )
    records = tables.read_all(
        "_record_key string, _sync_no int, _repo string, status string, state string"
    )
    return (
        strip_system_prefix(records)
        .withColumn("state", F.coalesce("status", "state"))
        .drop("status")
    )


def github_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the organisation's repositories from the full snapshot in each sync."""
    columns = (
        "id bigint, full_name string, owner__login string, private boolean, archived boolean, "
        "language string, stargazers_count bigint, updated_at timestamp, custom_properties__team string, "
        "_sync_no int"
    )
    return _sync_github_table(spark, folder, "repositories", columns)


def github_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Loads commits incrementally by committer date, deduplicating commits shared across forks."""
    columns = (
        "sha string, _repo string, _sync_no int, commit__committer__date timestamp, "
        "commit__author__email string, commit__message string, author__login string, _length__parents int"
    )
    commits = _sync_github_table(spark, folder, "commits", columns)
    return commits.withColumnRenamed("length__parents", "parent_count").fillna(
        {"parent_count": 0}
    )


def github_workflow_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Loads workflow runs incrementally by creation time. Updates after the lookback window are not captured."""
    columns = (
        "id bigint, _sync_no int, repository__full_name string, name string, head_sha string, status string, "
        "conclusion string, run_attempt bigint, created_at timestamp, updated_at timestamp"
    )
    return _sync_github_table(spark, folder, "workflow_runs", columns)


def github_workflow_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the jobs from all attempts of each synced workflow run."""
    columns = (
        "id bigint, _sync_no int, run_id bigint, run_attempt bigint, name string, status string, "
        "conclusion string, started_at timestamp, completed_at timestamp, _length__steps int"
    )
    jobs = _sync_github_table(spark, folder, "workflow_jobs", columns)
    return jobs.withColumnRenamed("length__steps", "step_count").fillna(
        {"step_count": 0}
    )


def github_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Loads pull requests in any state incrementally by update time."""
    columns = (
        "id bigint, _repo string, _sync_no int, number bigint, state string, title string, "
        "user__login string, head__repo__full_name string, created_at timestamp, updated_at timestamp, "
        "merged_at timestamp"
    )
    return _sync_github_table(spark, folder, "pull_requests", columns)


def jira_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Syncs issues, changelogs and the three lookup tables, and returns every stored record with a label."""
    return _read_labelled_records(
        sync_jira(read_jira_pages(spark, folder), new_temp_path(spark, "jira"))
    )


def jira_sync_late_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Syncs Jira up to the point of failure in its last failed sync, then with all pages, rolling that sync back.

    The stored records match those of `jira_sync`.
    """
    pages = read_jira_pages(spark, folder)
    destination = new_temp_path(spark, "jira")
    attempts = responses.validate_responses(pages, JIRA).groupBy(
        "sync_no", *responses.PAGE_KEY
    )
    outcomes = attempts.agg(
        F.every(F.isnotnull("problem")).alias("given_up"),
        F.min("fetched_at").alias("began"),
    )
    failures = (
        outcomes.filter("given_up")
        .groupBy("sync_no")
        .agg(F.min(F.unix_micros("began")).alias("began"))
    )
    (cutoff_micros,) = failures.agg(F.max("began")).first()
    sync_jira(pages.filter(F.unix_micros("fetched_at") < cutoff_micros), destination)
    return _read_labelled_records(sync_jira(pages, destination))


def _read_labelled_records(tables: FeedTables) -> DataFrame:
    records = tables.read_all(
        "_record_key string, _sync_no int, _issue_id string, fields__summary string, displayName string, "
        "name string"
    )
    label_columns = {
        "issues": "fields__summary",
        "issue_changelogs": "issue_id",
        "users": "displayName",
    }
    label = case_when(
        "feed",
        {feed: F.col(name) for feed, name in label_columns.items()},
        F.col("name"),
    )
    return strip_system_prefix(records).select(
        "feed", "record_key", "sync_no", label.alias("label")
    )


def jira_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Loads issues with all their fields incrementally, using a single cursor."""
    columns = (
        "id string, _sync_no int, key string, fields__summary string, fields__created timestamp, "
        "fields__updated timestamp, fields__resolutiondate timestamp, renderedFields__description string, "
        "fields__status string, fields__assignee string"
    )
    return (
        _sync_jira_table(spark, folder, "issues", columns)
        .withColumnsRenamed(
            {"key": "issue_key", "renderedFields__description": "description"}
        )
        .withColumn("status_name", get_json_text_field("fields__status", "name"))
        .withColumn("assignee_id", get_json_text_field("fields__assignee", "accountId"))
        .drop("fields__status", "fields__assignee")
    )


def jira_issue_changelogs(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the full changelog of each synced issue."""
    columns = "id string, _issue_id string, _sync_no int, created timestamp, author string, items string"
    derived_columns = {
        "author_id": get_json_text_field("author", "accountId"),
        "item_count": F.zeroifnull(F.json_array_length("items")),
        "first_field": get_json_text_field("items", "[0].field"),
    }
    changelogs = _sync_jira_table(spark, folder, "issue_changelogs", columns)
    return changelogs.withColumns(derived_columns).drop("author", "items")


def jira_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrites the field, status and user tables with the snapshots from the last complete sync."""
    detail_by_feed = {
        "issue_fields": get_json_text_field("schema", "type"),
        "statuses": F.col("statusCategory"),
        "users": F.col("emailAddress"),
    }
    pages = read_landed(spark, folder, "jira_lookup_pages")
    records = sync_jira(
        pages, new_temp_path(spark, "jira"), feeds=list(detail_by_feed)
    ).read_all(
        "_record_key string, _sync_no int, name string, displayName string, schema string, "
        "statusCategory string, emailAddress string"
    )
    name = case_when("feed", {"users": F.col("displayName")}, F.col("name"))
    return strip_system_prefix(records).select(
        "feed",
        "record_key",
        "sync_no",
        name.alias("name"),
        case_when("feed", detail_by_feed).alias("detail"),
    )
