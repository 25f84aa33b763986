from collections import Counter
from random import Random
from zlib import crc32

from pyspark.sql import functions as F

from tablesync.llm.queries import document_shards
from tablesync.llm.sharding import assign_shards, jump_hash, get_shard_id, write_shards
from tablesync.session import create_metadata_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_jump_hash_matches_published_algorithm(spark):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(Random(seed).getrandbits(64) - 2**63 for seed in range(500)),
    ]
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    keys_df = create_metadata_df(spark, [(key,) for key in keys], "key long")
    shards_df = keys_df.select(
        "key", *(jump_hash(F.col("key"), count) for count in shard_counts)
    )
    assert_same_rows(
        shards_df,
        [
            (key, *(brute_force.jump_hash(key, count) for count in shard_counts))
            for key in keys
        ],
    )


def test_adding_shard_moves_proportional_share_of_rows_to_new_shard_only(
    spark, folder, corpus
):
    rows = document_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "key")
        for doc_id, text in corpus
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(40))
    destination_shards = [
        row.grown_shard for row in rows if row.grown_shard != row.shard
    ]
    assert (
        set(destination_shards) == {40}
        and 0.5 < len(destination_shards) / (len(rows) / 41) < 1.5
    )


def test_handles_hot_null_key_duplicate_rows_and_clashing_columns(spark):
    rows = [
        *((None, str(i)) for i in range(50)),
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS,
        (1, "long " * 200_000),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows)).withColumn(
        "shard", F.lit("old")
    )
    sharded_df, repartitioned_df = (
        assign_shards(df, 3, ties=["text"])
        for df in (documents_df, documents_df.repartition(7))
    )
    assert sorted(sharded_df.columns) == sorted([*documents_df.columns, "slot"])
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert_contiguous_slots(sharded_df.collect())
    assert_same_rows(sharded_df, repartitioned_df)
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_distributes_duplicate_rows_of_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents_df = create_documents_df(
        session,
        [
            *[(7, "hot")] * 900,
            *[(None, "")] * 60,
            *((doc_id, "") for doc_id in range(10, 50)),
        ],
    )
    sharded_df, repartitioned_df = (
        assign_shards(df, 2, task_rows=20)
        for df in (documents_df, documents_df.repartition(7))
    )
    assert_same_rows(sharded_df, repartitioned_df)
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert len(rows) == 1000 and max(Counter(row.task for row in rows).values()) < 450


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    path = str(tmp_path / "shards")
    write_shards(documents_df, path, 3)
    assert_same_rows(
        spark.read.parquet(path),
        assign_shards(documents_df, 3).select("doc_id", "text", "shard"),
    )
    write_shards(documents_df.withColumn("shard", F.lit("old")), f"{path}-again", 3)
    assert_same_rows(spark.read.parquet(f"{path}-again"), spark.read.parquet(path))
    write_shards(create_documents_df(spark, []), str(tmp_path / "none"), 3)
    assert not list(tmp_path.glob("none/shard=*"))


def test_shard_assignment_is_independent_of_integer_key_width(spark):
    smallint_df, bigint_df = (
        spark.range(-500, 500).selectExpr(f"{dtype}(id) AS doc_id")
        for dtype in ("smallint", "bigint")
    )
    assert_same_rows(assign_shards(smallint_df, 40), assign_shards(bigint_df, 40))
    non_integer_shards_df = create_documents_df(spark, EDGE_CASE_ROWS).select(
        get_shard_id("text", 2), get_shard_id(F.struct("doc_id", "text"), 2)
    )
    assert {shard for row in non_integer_shards_df.collect() for shard in row} == {0, 1}
