"""Tests for listing snapshot diffs, request plans, and label propagation through a commit graph."""

import json
import sys

from pyspark import cloudpickle

from tablesync.cli import main
from tablesync.operators import chains
from tablesync.operators.listings import diff_listings
from tablesync.plans.request_plan import fetch_planned
from tablesync.session import create_metadata_df
from tablesync.sinks.table import Table
from tablesync.sinks.workspace import stage_measured
from tablesync.sources.feeds import GITHUB
from tablesync.sources.responses import field
from tests.builders import GitHubPages, landed
from tests.compare import assert_same_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_diff_listings_compares_json_values_and_skips_failed_syncs(spark):
    pages = GitHubPages(spark)
    app_repo = {
        "id": 1,
        "full_name": "org/app",
        "size": 10**16,
        "owner": {"a": 1, "b": 2},
        "topics": ["x", "y"],
    }
    equivalent_repo = {
        **app_repo,
        "size": 1e16,
        "owner": {"b": 2.0, "a": 1},
        "language": None,
    }
    other_repo = {"id": 2, "full_name": "org/other"}
    pages.add(1, "repositories", [app_repo, other_repo, {"full_name": "org/keyless"}])
    pages.add(2, "repositories", [equivalent_repo])
    pages.add(3, "repositories", [other_repo])
    pages.add(3, "repositories", [], status=500)
    pages.add(
        4,
        "repositories",
        [{**app_repo, "full_name": "org/App", "topics": ["y", "x"]}, other_repo],
    )
    pages.add(5, "repositories", [])
    expected = [
        ("1", 1, "I", None, None, "org/app"),
        ("2", 1, "I", None, None, "org/other"),
        ("2", 2, "D", None, "org/other", None),
        ("1", 4, "U", "full_name,topics", "org/app", "org/App"),
        ("2", 4, "I", None, None, "org/other"),
        ("1", 5, "D", None, "org/App", None),
        ("2", 5, "D", None, "org/other", None),
    ]
    changes_df = diff_listings(
        pages.read(), GITHUB.only("repositories"), field("full_name")
    )
    assert_same_rows(changes_df.drop("feed"), expected)


def unavailable(url, params):
    """Simulate an API that always returns HTTP 503 and echoes the request parameters."""
    return 503, json.dumps(params)


def test_request_plan_passes_date_bounds_and_retries_to_fetch_job(spark, tmp_path):
    pages = GitHubPages(spark)
    pages.add(1, "repositories", [{"id": 1, "full_name": "org/app"}])
    pages.add(2, "repositories", [], status=500)
    pages.read().write.parquet(f"{tmp_path}/github_pages.parquet")
    cursors_df = landed(
        spark, "feed_cursors", [("org/app", "commits", "2024-10-09T09:00:00+09:00")]
    )
    cursors_df.write.parquet(f"{tmp_path}/feed_cursors.parquet")
    cli_args = "--start-date 2024-01-01 --lookback-days 2 --max-retries 1 --initial-delay 0".split()
    assert (
        main(
            [
                "github-plan",
                "--landed",
                str(tmp_path),
                "--destination",
                f"{tmp_path}/plan",
                *cli_args,
            ]
        )
        == 0
    )

    plan = Table(spark, f"{tmp_path}/plan")
    params_by_feed = dict(plan.read().select("feed", "params").collect())
    assert params_by_feed["commits"]["since"] == "2024-10-07T00:00:00Z"
    assert params_by_feed["workflow_runs"]["created"] == ">=2024-01-01T00:00:00Z"
    responses_df = fetch_planned(plan, unavailable)
    expected_attempts = [
        (3, feed, attempt) for feed in params_by_feed for attempt in (1, 2)
    ]
    assert_same_rows(
        responses_df.select("sync_no", "feed", "attempt"), expected_attempts
    )
    assert (
        json.loads(responses_df.filter("feed = 'commits'").first().body)
        == params_by_feed["commits"]
    )


def test_labels_propagate_across_merges_and_cycles_in_few_iterations(
    spark, monkeypatch
):
    stage_calls = []

    def spy_stage_measured(df, purpose, **metrics):
        stage_calls.append(purpose)
        return stage_measured(df, purpose, **metrics)

    monkeypatch.setattr(chains, "stage_measured", spy_stage_measured)
    trunk_edges = [(node, node - 1, True) for node in range(1, 60)]
    cycle_edges = [(node, 100 + (node + 1) % 10, True) for node in range(100, 110)]
    edges_df = create_metadata_df(
        spark,
        [*trunk_edges, *cycle_edges, (40, 100, False)],
        "node int, parent int, is_main boolean",
    )
    labels_df = create_metadata_df(
        spark, [(55, 2), (45, 3), (20, 1)], "node int, label int"
    )
    expected = [
        (node, 1 if node <= 20 else 2) for node in [*range(56), *range(100, 110)]
    ]
    assert_same_rows(chains.spread_least(labels_df, edges_df), expected)
    assert len(stage_calls) < 15
