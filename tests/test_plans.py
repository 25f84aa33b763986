"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from tablesync.operators.merge import MergeRule, get_latest_rows, deduplicate
from tablesync.queries import all_queries
from tablesync.sinks.table import Table, TableOptions
from tests.compare import get_query_plan, count_read_and_shuffled_rows


@pytest.fixture
def query_plan(spark, data_root):
    return lambda name: get_query_plan(
        all_queries()[name](spark, str(data_root / "sf0.001"))
    )


def get_operator_names(plan: str) -> list[str]:
    """Return the plan's operator names, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_hot_key_is_reduced_before_single_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    for deduplicated_df in (
        get_latest_rows(df, ["key"], ["id"]).filter("id > 5"),
        deduplicate(df, ["key"]),
    ):
        operators = get_operator_names(get_query_plan(deduplicated_df))
        assert operators.count("Exchange") == 1
        assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_merge_rewrites_only_affected_buckets_and_read_needs_no_shuffle(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), TableOptions(buckets=32))
    table.merge(spark.range(1_000), MergeRule(["id"]))
    initial_files = set(table.read().inputFiles())
    table.merge(spark.range(10), MergeRule(["id"]))
    assert (
        len(initial_files) == 32
        and len(initial_files & set(table.read().inputFiles())) >= 22
    )
    assert "Exchange" not in get_query_plan(table.read())
    assert table.read().count() == 1_000


@pytest.mark.parametrize(("buckets", "keys"), [(4, 100), (8, 50_000), (1, 100)])
def test_merge_shuffles_only_incoming_rows_and_reads_existing_rows_once(
    spark, tmp_path, buckets, keys
):
    session = spark.newSession()
    existing_count = 1_000_000 if buckets == 4 else 200_000
    rule = MergeRule(["id"], ["lsn"])
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = Table(session, str(tmp_path), TableOptions(buckets=buckets))
    table.merge(session.range(existing_count).selectExpr("id", "0 AS lsn"), rule)
    batch_df = session.range(0, keys, 1, 2).selectExpr(
        "id * 3 AS id", "1L AS lsn", "'new' AS note"
    )
    rows_read, rows_shuffled = count_read_and_shuffled_rows(
        session, lambda: table.merge(batch_df, rule)
    )
    # In addition to the batch's rows, each of its two tasks shuffles one count per bucket.
    assert (
        rows_shuffled == keys + 2 * buckets
        and existing_count <= rows_read <= existing_count + 2 * keys
    )
    assert table.read().selectExpr("count(*)", "count(note)").first() == (
        existing_count,
        keys,
    )
    assert (
        count_read_and_shuffled_rows(
            session, lambda: table.rows_of(batch_df.select("id"))
        )[1]
        <= 2 * keys
    )
    assert not session.catalog.listTables()


def test_initial_load_is_shuffled_once_when_bucket_count_doubles(spark, tmp_path):
    table = Table(spark, str(tmp_path), TableOptions(bucket_rows=5_000))
    batch_df = spark.range(0, 40_000, 1, 2).selectExpr("id % 30000 AS id", "id AS lsn")
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, lambda: table.merge(batch_df, MergeRule(["id"], ["lsn"]))
    )
    assert rows_shuffled == 40_000 + 2 * (4 + 8) and len(table.read().inputFiles()) == 8
    assert table.read().selectExpr("count(*)", "min(lsn)").first() == (30_000, 10_000)


def test_batch_with_hot_key_is_deduplicated_before_bucket_shuffle(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    batch_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "if(id % 40 = 0, id, -1) AS id", "id AS lsn"
    )
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, lambda: table.merge(batch_df, MergeRule(["id"], ["lsn"]))
    )
    assert rows_shuffled < 2_100
    assert table.read().selectExpr("count(*)", "max(lsn)").first() == (1_001, 39_999)


def test_log_high_water_mark_needs_no_python_udf_or_staging(query_plan):
    plan = query_plan("log_high_water")
    assert (
        "Python" not in plan
        and get_operator_names(plan).count("Scan") == 2
        and "pg_frames" in plan
    )


def test_each_frame_is_decoded_once(query_plan):
    assert (
        get_operator_names(query_plan("pg_change_rows")).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "binlog_change_rows",
        "gtid_resume",
        "replica_reconcile",
        "net_changes",
        "workflow_job_health",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(query_plan, name):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", query_plan(name)
    )
