"""Test that labels propagate to all ancestors under any block partitioning, at a cost independent of graph depth."""

import random

import pytest

from tablesync.analytics.delivery import find_first_deployments
from tablesync.operators import ancestry
from tablesync.operators.ancestry import propagate_min_label
from tablesync.operators.chains import spread_least
from tablesync.session import create_metadata_df
from tests.builders import GitHubPages
from tests.compare import assert_same_rows, count_read_and_shuffled_rows

NODE_SCHEMA = "node int, parents array<int>, label int, time int"


def build_overlapping_merge_graph(num_nodes: int) -> dict[int, list[int]]:
    """Build a parent map whose even nodes form the trunk, each merging a branch forked several nodes earlier."""
    return {
        node: [node - 9] if node % 2 else [node - 2, node - 1]
        for node in range(num_nodes)
    }


def compute_expected_min_labels(parents: dict, labels: dict) -> list[tuple]:
    min_labels = {}
    for start in sorted(labels, key=labels.get):
        stack = [start]
        while stack:
            if (node := stack.pop()) in parents and node not in min_labels:
                min_labels[node] = labels[start]
                stack += parents[node] or []
    return [(node, min_labels.get(node)) for node in parents]


def test_shuffle_volume_is_bounded_for_deep_history(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # The commits and their deployment are synthetic test data.
    history = build_overlapping_merge_graph(3_001)
    pages = GitHubPages(session)
    deployed_commits = []
    commits = [
        {
            "sha": f"c{node}",
            "commit": {
                "committer": {"date": f"2024-10-01T00:{node // 60:02}:{node % 60:02}Z"}
            },
            "parents": [{"sha": f"c{parent}"} for parent in parents],
        }
        for node, parents in history.items()
    ]
    run = {"id": 7, "name": "deploy", "conclusion": "success", "head_sha": "c3000"}
    pages.add(1, "commits", commits)
    pages.add(
        1,
        "workflow_runs",
        {"workflow_runs": [run | {"updated_at": "2024-10-01T01:00:00Z"}]},
    )

    def collect_deployments():
        deployed_commits.extend(
            find_first_deployments(pages.read())
            .select("sha", "run_id", "lead_seconds")
            .collect()
        )

    _, shuffled_row_count = count_read_and_shuffled_rows(session, collect_deployments)
    assert_same_rows(
        deployed_commits, [(f"c{node}", 7, 3_600 - node) for node in history]
    )
    assert shuffled_row_count < 12 * len(history)


@pytest.mark.parametrize(
    ("block_rows", "is_sorted"), [(1, True), (16, True), (64, False), (1_000, False)]
)
def test_labels_match_reference_traversal_for_any_partitioning(
    spark, block_rows, is_sorted
):
    rng = random.Random(block_rows)
    offsets = [-1, -1, -1, -2, -3, -7, -30, 0, 2]
    parents = {
        node: [node + offset for offset in rng.choices(offsets, k=rng.randint(1, 3))]
        for node in range(200)
    }
    parents |= {node: [300 + (node + 1) % 20] for node in range(300, 320)}
    parents |= {
        50: None,
        51: [],
        52: [None, 49],
        53: [999, 52, 52],
        120: [119, 305],
        400: [400],
    }
    labels = {
        node: node // 10 + rng.randint(0, 5)
        for node in [120, 310, *rng.sample(range(190), 12)]
    }
    times = {
        node: node if is_sorted else rng.choice([None, *range(20)]) for node in parents
    }
    nodes_df = create_metadata_df(
        spark,
        [(node, parents[node], labels.get(node), times[node]) for node in parents],
        NODE_SCHEMA,
    )
    min_labels_df = propagate_min_label(nodes_df, ["time"], block_rows)
    assert_same_rows(
        min_labels_df.select("node", "label"),
        compute_expected_min_labels(parents, labels),
    )


def test_iterative_propagation_is_limited_to_block_boundaries(spark, monkeypatch):
    boundary_links = []

    def spy_spread_least(labels, links):
        boundary_links.extend(links.collect())
        return spread_least(labels, links)

    monkeypatch.setattr(ancestry, "spread_least", spy_spread_least)
    history = build_overlapping_merge_graph(4_001)
    labels = {4_000: 2, 700: 1}
    nodes_df = create_metadata_df(
        spark,
        [(node, history[node], labels.get(node), node) for node in history],
        NODE_SCHEMA,
    )
    assert_same_rows(
        propagate_min_label(nodes_df, ["time"], 512).select("node", "label"),
        compute_expected_min_labels(history, labels),
    )
    assert 0 < len(boundary_links) < len(history) / 20
    main_link_nodes = [link.node for link in boundary_links if link.is_main]
    assert main_link_nodes and len(main_link_nodes) == len(set(main_link_nodes))


def test_empty_graph_returns_no_rows(spark):
    assert_same_rows(
        propagate_min_label(create_metadata_df(spark, [], NODE_SCHEMA), ["time"]), []
    )
