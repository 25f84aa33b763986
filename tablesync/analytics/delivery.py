"""Reports over the latest versions of GitHub pull requests, workflow jobs and commits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.times import seconds_between, to_utc_date
from tablesync.operators.ancestry import propagate_min_label
from tablesync.operators.chains import find_roots
from tablesync.operators.joins import skew_join
from tablesync.operators.ordered import RunningTotal, Total, sliced_window
from tablesync.sinks.workspace import stage
from tablesync.sources.feeds import GITHUB
from tablesync.sources.responses import field, get_latest_records, time_field


def compute_lead_times(pages: DataFrame) -> DataFrame:
    """Compute merge counts and exact percentiles of pull request open-to-merge time, per repository and week.

    Percentiles use a running count over a sliced window, so no single task holds a busy repository's entire week.
    """
    group_keys = ["repo", "week_start"]
    fields = [
        "repo",
        time_field("created_at"),
        time_field("merged_at"),
        field("user.id", "author_id"),
    ]
    merged_prs = (
        get_latest_records(pages, GITHUB.only("pull_requests"), *fields)
        .filter("merged_at >= created_at")
        .select(
            "repo",
            F.trunc(to_utc_date("merged_at"), "week").alias("week_start"),
            seconds_between("created_at", "merged_at").alias("seconds"),
            "author_id",
            F.xxhash64("record_key").alias("tie_break"),
        )
    )
    window_counts = {"place": RunningTotal(F.lit(1)), "size": Total(F.lit(1))}

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("place") * 100 >= F.col("size") * percent, F.col("seconds"))
        )

    return (
        sliced_window(merged_prs, group_keys, ["seconds", "tie_break"], window_counts)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("merged_count"),
            F.count_distinct("author_id").alias("author_count"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )


def compute_job_health(pages: DataFrame) -> DataFrame:
    """Aggregate failures, flaky runs, queue time and run time per workflow job.

    A run is flaky for a job if that job failed in one attempt and succeeded in a later one.
    """
    jobs = get_latest_records(
        pages,
        GITHUB.only("workflow_jobs"),
        field("name", "job_name"),
        field("run_attempt", data_type="bigint"),
        *map(field, ["run_id", "status", "conclusion"]),
        *map(time_field, ["created_at", "started_at", "completed_at"]),
    )
    run_fields = [
        field("repository.full_name", "repo_name"),
        field("name", "workflow_name"),
    ]
    runs = get_latest_records(
        pages, GITHUB.only("workflow_runs"), *run_fields
    ).withColumnRenamed("record_key", "run_id")

    def attempt_with(conclusion: str) -> Column:
        return F.when(F.col("conclusion") == conclusion, F.col("run_attempt"))

    def total_seconds(start_col: str, end_col: str) -> Column:
        return F.sum(F.greatest(seconds_between(start_col, end_col), F.lit(0)))

    metrics = {
        "job_count": F.count("*"),
        "failure_count": F.count_if(F.col("conclusion") == "failure"),
        "flaky_runs": F.when(
            F.min(attempt_with("failure")) < F.max(attempt_with("success")), 1
        ).otherwise(0),
        "queue_seconds": total_seconds("created_at", "started_at"),
        "run_seconds": total_seconds("started_at", "completed_at"),
    }
    run_metrics = (
        jobs.filter("status = 'completed'")
        .groupBy("run_id", "job_name")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        skew_join(run_metrics, runs, ["run_id"])
        .groupBy("repo_name", "workflow_name", "job_name")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def compute_first_parent_depths(pages: DataFrame) -> DataFrame:
    """Compute each commit's first-parent depth and the base commit at which its landed history ends."""
    commits = get_latest_records(
        pages, GITHUB.only("commits"), field("parents[0].sha", "parent")
    )
    roots = find_roots(
        commits.selectExpr("record_key AS node", "parent", "record_key AS root")
    )
    return roots.selectExpr(
        "node AS sha", "root AS base_sha", "depth", "missing AS missing_sha"
    )


def find_first_deployments(pages: DataFrame, workflow: str = "deploy") -> DataFrame:
    """Find the first deployment of each commit, if any, and the commit-to-deployment lead time in seconds.

    A deployment is a successful run of `workflow`. It includes its head commit and all of that commit's landed
    ancestors, in any repository. Deployments are ordered by completion time, with ties broken by lowest run id.
    """
    parents = field("parents", data_type="array<struct<sha: string>>")["sha"].alias(
        "parents"
    )
    commits = get_latest_records(
        pages, GITHUB.only("commits"), "repo", "cursor_time", parents
    )
    commits = commits.selectExpr("record_key AS node", "repo", "cursor_time", "parents")
    fields = [
        *map(field, ["name", "conclusion", "head_sha"]),
        time_field("updated_at", "deployed_at"),
    ]
    deployment = F.struct(
        "deployed_at", F.col("record_key").try_cast("bigint").alias("run_id")
    )
    deployed_heads = (
        get_latest_records(pages, GITHUB.only("workflow_runs"), *fields)
        .filter((F.col("name") == workflow) & (F.col("conclusion") == "success"))
        .dropna(subset=["head_sha", "deployed_at"])
        .groupBy(F.col("head_sha").alias("node"))
        .agg(F.min(deployment).alias("label"))
    )
    labeled_commits = commits.join(stage(deployed_heads, "deployments"), "node", "left")
    return propagate_min_label(labeled_commits, ["repo", "cursor_time"]).select(
        F.col("node").alias("sha"),
        "repo",
        F.col("cursor_time").alias("committed_at"),
        "label.run_id",
        "label.deployed_at",
        seconds_between("cursor_time", "label.deployed_at").alias("lead_seconds"),
    )
