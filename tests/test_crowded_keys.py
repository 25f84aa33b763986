"""Tests for merging into a history table skewed by a hot key."""

from random import Random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tablesync.operators.merge import MergeRule
from tablesync.session import create_metadata_df
from tablesync.sinks.dataset import Dataset
from tablesync.sinks.table import Table, TableOptions
from tests.compare import assert_same_rows, count_read_and_shuffled_rows

MERGE_RULE = MergeRule(["id"], ["lsn"])
CHANGE_SCHEMA = "id long, lsn long"


def test_hot_key_is_split_across_tasks_and_skipped_when_merging_other_keys(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), TableOptions(buckets=8, bucket_rows=5_000))
    table.append(
        spark.range(0, 30_000, 1, 4).selectExpr(
            "if(id % 3 = 0, 0, id) AS id", "id AS lsn"
        )
    )
    table.merge(create_metadata_df(spark, [(1, 40_000)], CHANGE_SCHEMA), MERGE_RULE)
    rows_per_file_df = table.read().groupBy(F.input_file_name()).count()
    assert rows_per_file_df.agg(F.sum("count"), F.max("count") <= 5_000).first() == (
        30_000,
        True,
    )

    other_keys_df = spark.range(1, 300, 3).selectExpr("id", "50000L AS lsn")
    rows_read, rows_shuffled = count_read_and_shuffled_rows(
        spark, lambda: table.merge(other_keys_df, MERGE_RULE)
    )
    assert rows_read <= 20_200 and rows_shuffled <= 200

    table.merge(create_metadata_df(spark, [(0, 7)], CHANGE_SCHEMA), MERGE_RULE)
    assert_same_rows(table.read().filter("id = 0"), [(0, 29_997)])
    assert table.read().count() == 20_001


def test_hash_collision_preserves_hot_key_history(spark, tmp_path):
    ids_by_hash = (
        spark.range(300_000).selectExpr("xxhash64(id) AS id").groupBy(F.hash("id"))
    )
    hot_key, colliding_key = (
        ids_by_hash.agg(F.collect_list("id").alias("ids"))
        .filter("size(ids) = 2")
        .first()
        .ids
    )
    history = [(hot_key, lsn) for lsn in range(12)]
    table = Table(spark, str(tmp_path), TableOptions(bucket_rows=10))
    table.append(
        create_metadata_df(
            spark, [*history, (colliding_key, 20), (colliding_key, 21)], CHANGE_SCHEMA
        )
    )
    for change in [(5, 30), (colliding_key, 3), (colliding_key, 31)]:
        table.merge(create_metadata_df(spark, [change], CHANGE_SCHEMA), MERGE_RULE)
    assert_same_rows(table.read(), [*history, (5, 30), (colliding_key, 31)])
    assert [
        part.row_count for part in table.parts if not part.layout.bucketing.count
    ] == [12]


@pytest.mark.parametrize(("file_format", "order"), [("parquet", ["lsn"]), ("json", [])])
def test_random_appends_and_merges_match_replay_in_table_and_catalog(
    spark, tmp_path, file_format, order
):
    rng, name, expected = Random(5), f"dataset_{uuid4().hex}", []
    lsns = iter(rng.sample(range(1_000), 1_000))
    options = TableOptions(file_format, buckets=2, bucket_rows=12)
    steps = [
        ([0, 1], [5], "int"),
        ([], [1, 6], "int"),
        ([0, 2], [7], "int"),
        ([], [8], "long"),
        ([], [0], "long"),
    ]
    for hot_keys, upsert_keys, key_type in steps:
        table, schema = (
            Dataset(spark, name).table("items", str(tmp_path), options),
            f"id {key_type}, lsn long",
        )
        if hot_keys:
            expected += (
                appended := [
                    (key, next(lsns))
                    for key in hot_keys * 13 + rng.choices(range(9), k=6)
                ]
            )
            table.append(create_metadata_df(spark, appended, schema))
        batch = [(key, next(lsns)) for key in upsert_keys]
        table.merge(create_metadata_df(spark, batch, schema), MergeRule(["id"], order))
        latest_rows = [
            max(row for row in [*expected, new] if row[0] == new[0]) if order else new
            for new in batch
        ]
        expected = [row for row in expected if row[0] not in upsert_keys] + latest_rows
        assert_same_rows(spark.table(f"{name}.items"), expected)
        assert any(not part.layout.bucketing.count for part in table.parts)
    assert_same_rows(table.read(), expected)
