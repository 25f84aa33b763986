"""Reports, estimates and forecasts over the landed tables."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.analytics import delivery, issues, models, sketches
from tablesync.functions.times import micros_between, to_utc_date
from tablesync.queries.accounts import ACCOUNTS
from tablesync.sources.landed import read_landed

LEARN_FROM = "2024-10-01"
LEARN_UNTIL = "2024-10-22"
LAG_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def _read_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    changes = read_landed(spark, folder, "account_changes")
    return changes.select(to_utc_date("landed_at").alias("load_day"), "account_id")


def jira_custom_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivots the issues' custom fields and looks up their names."""
    lookups = read_landed(spark, folder, "jira_lookup_pages")
    return issues.extract_custom_fields(
        read_landed(spark, folder, "jira_pages"), lookups
    )


def issue_status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Computes the time each issue spent in each status."""
    return issues.compute_status_intervals(read_landed(spark, folder, "jira_pages"))


def issue_code_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links issues to the commits and pull requests that mention them."""
    github_pages = read_landed(spark, folder, "github_pages")
    return issues.link_issues_to_code(
        read_landed(spark, folder, "jira_pages"), github_pages
    )


def issue_hierarchy_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolves every issue's root ancestor."""
    return issues.find_hierarchy_roots(read_landed(spark, folder, "jira_pages"))


def pull_request_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Reports weekly merge counts and open-to-merge lead times per repository."""
    return delivery.compute_lead_times(read_landed(spark, folder, "github_pages"))


def workflow_job_health(spark: SparkSession, folder: str) -> DataFrame:
    """Reports failures, flaky reruns and durations for each workflow job."""
    return delivery.compute_job_health(read_landed(spark, folder, "github_pages"))


def commit_first_parent_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Computes each commit's first-parent depth and reports gaps in the ingested history."""
    return delivery.compute_first_parent_depths(
        read_landed(spark, folder, "github_pages")
    )


def commit_first_deployment(spark: SparkSession, folder: str) -> DataFrame:
    """Finds the first deployment containing each commit, and the lead time to that deployment."""
    return delivery.find_first_deployments(read_landed(spark, folder, "github_pages"))


def approx_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates the number of distinct accounts changed, per daily load and cumulatively."""
    estimates = sketches.estimate_distinct_keys(
        _read_daily_loads(spark, folder), "load_day", "account_id"
    )
    return estimates.withColumnsRenamed(
        {"row_count": "delivered_rows", "load_keys": "day_keys"}
    )


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates daily percentiles of ingestion lag, from commit to landing."""
    lags = read_landed(spark, folder, "account_changes").select(
        to_utc_date("commit_ts").alias("commit_day"),
        micros_between("commit_ts", "landed_at").alias("lag"),
    )
    estimates = sketches.estimate_quantiles(lags, "commit_day", "lag", LAG_QUANTILES)
    return estimates.withColumnsRenamed(
        {"row_count": "delivered_rows", "maximum": "max_lag_us"}
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Finds the accounts that make up at least 1% of the rows in a daily load."""
    estimates = sketches.find_hot_keys(
        _read_daily_loads(spark, folder), "load_day", "account_id"
    )
    return estimates.withColumnRenamed("row_count", "day_rows")


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles every snapshot column to help choose type hints and identify candidate keys."""
    catalog = read_landed(spark, folder, "source_catalog")
    return sketches.profile_columns(
        read_landed(spark, folder, "snapshot_rows"), catalog
    )


def change_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts one week of hourly account change volume from the preceding three weeks."""
    changes = read_landed(spark, folder, "account_changes")
    return models.forecast_change_volume(
        changes, ACCOUNTS.order, LEARN_FROM, LEARN_UNTIL
    )


def job_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts workflow job durations with a model trained on earlier jobs."""
    return models.predict_job_durations(
        read_landed(spark, folder, "github_pages"), LEARN_UNTIL
    )
