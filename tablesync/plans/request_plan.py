"""Plan GitHub sync requests in advance so they can be reviewed and then fetched by a separate job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.errors import ConfigurationError
from tablesync.functions.times import EPOCH, SECOND, floor_time, format_iso_timestamp
from tablesync.operators.cursors import CursorRule
from tablesync.operators.evolve import union_all
from tablesync.operators.listings import get_complete_listings
from tablesync.plans.fetch import (
    GITHUB_URL,
    activity_bounds,
    build_feed_requests,
    fetch_since,
)
from tablesync.sinks.table import Table
from tablesync.sinks.workspace import stage, stage_measured, temporary_workspace
from tablesync.sources import responses
from tablesync.sources.feeds import GITHUB
from tablesync.sources.http import Client, Transport


def plan_github_requests(
    pages: DataFrame,
    cursors: DataFrame,
    destination: str,
    *,
    start_date: str = EPOCH,
    lookback_days: int = 1,
    max_retries: int = Client.max_retries,
    initial_delay: float = Client.initial_delay,
    backoff_factor: float = Client.backoff_factor,
    max_delay: float = Client.max_delay,
) -> Table:
    """Write the next sync's first request for each repository and feed, along with the retry settings.

    Repositories come from the latest complete listing in the landed `pages`. If there is none, the plan is empty.
    Each row has `sync_no`, `repo`, `feed`, `since` (the cursor minus the lookback, or the start date), `path`
    and a `params` map. See `Client` for the retry settings.
    """
    retry_config = {
        "max_retries": max_retries,
        "initial_delay": initial_delay,
        "backoff_factor": backoff_factor,
        "max_delay": max_delay,
    }
    if negative_settings := [name for name, value in retry_config.items() if value < 0]:
        raise ConfigurationError(f"{', '.join(negative_settings)} must not be negative")
    cursor_rule = CursorRule(start_date, lookback_days, start_is_placeholder=True)
    since = format_iso_timestamp(floor_time("since", SECOND))
    params_by_feed = {
        "commits": {"since": since},
        "workflow_runs": {"created": F.concat(F.lit(">="), since)},
        "pull_requests": {},
    }
    plan = Table(pages.sparkSession, destination)
    with temporary_workspace(plan.spark):
        bounds = stage(
            activity_bounds(_get_current_repositories(pages), cursors, cursor_rule),
            "bounds",
        )
        requests = union_all(
            build_feed_requests(
                bounds.filter(F.col("feed") == feed),
                "",
                feed,
                "repo",
                page=F.lit("1"),
                **params,
            )
            for feed, params in params_by_feed.items()
        )
        plan.replace(
            requests.withColumnRenamed("url", "path"), {"retries": retry_config}
        )
    return plan


def fetch_planned(
    plan: Table,
    transport: Transport,
    max_concurrency: int = Client.max_concurrency,
    base_url: str = GITHUB_URL,
) -> DataFrame:
    """Fetch every page of the planned listings using the plan's retry settings, and return the responses."""
    bounds = plan.read().drop("path", "params")
    return fetch_since(
        bounds, Client(transport, max_concurrency, **plan.state["retries"]), base_url
    )


def _get_current_repositories(pages: DataFrame) -> DataFrame:
    """Return each `repo` in the latest complete listing, with the next `sync_no` after the last listing attempt."""
    records = responses.validate_and_extract_records(pages, GITHUB.only("repositories"))
    repos = records.withColumn("repo", responses.field("full_name")).drop("record")
    repos, metrics = stage_measured(
        repos, "repositories", next_sync=F.zeroifnull(F.max("sync_no")) + 1
    )
    (last_complete_sync,) = get_complete_listings(repos).agg(F.max("sync_no")).first()
    current_repos = repos.filter(F.col("sync_no") == last_complete_sync)
    return (
        current_repos.select(F.lit(metrics["next_sync"]).alias("sync_no"), "repo")
        .dropna()
        .distinct()
    )
