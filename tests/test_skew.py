"""Tests that operators built for skewed keys and long chains match their naive equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablesync.operators import chains
from tablesync.operators.chains import (
    find_roots,
    spread_least,
    traverse_from_start_nodes,
)
from tablesync.operators.joins import skew_join
from tablesync.operators.ordered import (
    Following,
    Previous,
    RunningTotal,
    Total,
    join_as_of,
    sliced_window,
)
from tablesync.operators.routing import route
from tablesync.operators.slices import SLICE, Slices
from tablesync.session import create_metadata_df
from tablesync.sources import gtid
from tests.builders import SERVER, landed
from tests.compare import assert_same_rows, get_query_plan


def get_largest_group_fraction(df, group_col) -> float:
    sizes = [row["count"] for row in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("count", [8, 64])
def test_slices_are_balanced_for_skewed_values(spark, count):
    df = spark.range(-2_000, 8_000).selectExpr("id * id * id AS position")
    slices = Slices.sample(df, ["position"], count)
    sliced_df = slices.place(df, "position")
    assert get_largest_group_fraction(sliced_df, SLICE) < 2 / count
    slice_ids = [row[SLICE] for row in sliced_df.orderBy("position").collect()]
    assert slice_ids == sorted(slice_ids) and not slices.has_crowded_point


def test_sliced_window_matches_native_window(spark):
    df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 200) END AS key",
        "nullif(id, 0) AS position",
        "if(id % 701 = 0, id, NULL) AS rare",
    )
    functions = {
        "a": Previous("rare"),
        "b": Following("position"),
        "c": RunningTotal(F.lit(1)),
        "d": Total(F.lit(1)),
    }
    window = Window.partitionBy("key").orderBy("position")
    sliced_df = sliced_window(df, ["key"], ["position"], functions)
    assert SLICE in get_query_plan(sliced_df)
    assert_same_rows(
        sliced_df,
        df.withColumns(
            {name: function.over(window) for name, function in functions.items()}
        ),
    )


def test_as_of_join_matches_latest_strictly_earlier_version(spark):
    rng = random.Random(2)
    facts = [(rng.choice([1, 1, 1, 2, None]), ts) for ts in range(300)]
    versions = [
        (rng.choice([1, 1, 3, None]), ts, ts) for ts in rng.sample(range(300), 60)
    ]

    def get_latest_version(key, ts):
        return max(
            (
                valid_from
                for version_key, valid_from, _ in versions
                if key and version_key == key and valid_from < ts
            ),
            default=None,
        )

    left_df = create_metadata_df(spark, facts, "key int, at int")
    right_df = create_metadata_df(spark, versions, "key int, at int, v int")
    assert_same_rows(
        join_as_of(left_df, right_df, ["key"], ["at"], "v"),
        [(*fact, get_latest_version(*fact)) for fact in facts],
    )


def test_find_roots_handles_long_chains_missing_parents_and_cycles(spark):
    parents = {node: node - 1 or None for node in range(1, 301)} | {
        400: 999,
        401: 400,
        500: 501,
        501: 500,
        502: 500,
    }
    nodes_df = create_metadata_df(
        spark, [*parents.items(), (600, 600)], "node int, parent int"
    )
    expected_acyclic = [(node, 1, node - 1, None) for node in range(1, 301)] + [
        (400, 400, 0, 999),
        (401, 400, 1, 999),
    ]
    expected_cyclic = [(node, None, None, None) for node in (500, 501, 502, 600)]
    assert_same_rows(
        find_roots(nodes_df.withColumn("root", F.col("node"))),
        expected_acyclic + expected_cyclic,
    )


def test_traversal_stops_before_revisiting_a_node(spark):
    edges = [(node, node + 1 if node < 69 else 30, node == 0) for node in range(70)] + [
        (100, 101, False)
    ]
    visited_df = traverse_from_start_nodes(
        create_metadata_df(spark, edges, "node int, next int, is_start boolean")
    )
    assert_same_rows(visited_df, [(node, node) for node in range(70)])


def test_label_propagates_across_1000_alternating_edges_in_few_iterations(
    spark, monkeypatch
):
    stage_calls = []
    original_stage_measured = chains.stage_measured

    def spy_stage_measured(*args, **metrics):
        stage_calls.append(args)
        return original_stage_measured(*args, **metrics)

    monkeypatch.setattr(chains, "stage_measured", spy_stage_measured)
    chain_edges_df = spark.range(1_000).selectExpr(
        "id AS node", "id + 1 AS parent", "id % 2 = 0 AS is_main"
    )
    branch_edges_df = chain_edges_df.filter("NOT is_main").selectExpr(
        "node", "-node AS parent", "true AS is_main"
    )
    labels_df = spread_least(
        spark.range(1).selectExpr("id AS node", "7 AS label"),
        chain_edges_df.union(branch_edges_df),
    )
    assert_same_rows(
        labels_df, [(node, 7) for node in [*range(1_001), *range(-999, 0, 2)]]
    )
    assert len(stage_calls) < 15


def test_aqe_splits_skewed_partition_in_lookup_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(20_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    lookup_df = session.range(1_000).groupBy(F.col("id").alias("key")).count()
    joined_df = skew_join(skewed_df, lookup_df, ["key"], "left")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df)


def test_routing_many_tables_writes_one_file_per_table(spark):
    df = spark.range(4_000, numPartitions=8).selectExpr(
        "'s' AS schema_name", "string(id % 40) AS table_name"
    )
    routed_df = route(df, "many-tables", table_count=40)
    assert (routed_df.count(), len(routed_df.inputFiles())) == (4_000, 40)


@pytest.mark.parametrize("max_inline", [0, 100], ids=["joined", "inlined"])
def test_filter_unexecuted_handles_joined_and_inlined_gtid_sets(spark, max_inline):
    executed_df = gtid.parse_gtid_set(
        spark, f" {SERVER.upper()}:2-4:3-6:9,\n{SERVER}:11"
    )
    gtids = [f"{SERVER}:{txn_no}" for txn_no in range(13)] + [
        None,
        "unreadable",
        f"{SERVER[:-1]}b:2",
    ]
    events_df = gtid.with_gtid(
        create_metadata_df(spark, enumerate(gtids), "lsn bigint, gtid string")
    )
    pending_df = gtid.filter_unexecuted(
        events_df.union(events_df), executed_df, max_inline
    )
    assert sorted(row.lsn for row in pending_df.collect()) == sorted(
        [0, 1, 7, 8, 10, 12, 13, 14, 15] * 2
    )
