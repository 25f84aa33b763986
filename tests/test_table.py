"""Tests for the destination table and the load strategies that write to it."""

import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablesync.errors import ConcurrentWriteError, SchemaConflictError, SelectionError
from tablesync.operators.evolve import wider_type
from tablesync.operators.history import ChangeColumns
from tablesync.operators.merge import MergeRule
from tablesync.plans.loads import append_history, append_loads, full_refresh
from tablesync.queries.accounts import write_append, write_upsert
from tablesync.session import create_metadata_df
from tablesync.sinks.files import Folder
from tablesync.sinks.table import Table, TableOptions, to_folder_name
from tablesync.sinks.workspace import get_shared_folder, stage, temporary_workspace
from tests.brute_force.tables import group_by
from tests.compare import assert_same_rows, run_duckdb, to_tuples


@pytest.mark.parametrize(
    "order", [["lsn"], []], ids=["highest-wins", "later-load-wins"]
)
@pytest.mark.parametrize(
    "bucket_counts",
    [[1] * 6, [16] * 6, [8, 8, 7, 7, 2, 2]],
    ids=["one", "many", "changing"],
)
def test_merge_result_is_independent_of_bucket_count(
    spark, tmp_path, bucket_counts, order
):
    rng, latest_by_key = random.Random(1), {}
    lsns = iter(rng.sample(range(1000), 1000))
    for buckets in bucket_counts:
        batch = [
            (key, next(lsns), rng.random() < 0.3) for key in rng.sample(range(20), 8)
        ]
        latest_by_key |= {
            row[0]: row
            for row in batch
            if not order or row > latest_by_key.get(row[0], ())
        }
        batch_df = create_metadata_df(
            spark, batch * 2, "id int, lsn int, _removed boolean"
        )
        Table(spark, str(tmp_path), TableOptions(buckets=buckets)).merge(
            batch_df, MergeRule(["id"], order)
        )
    expected = [
        (key, lsn) for key, lsn, is_deleted in latest_by_key.values() if not is_deleted
    ]
    assert_same_rows(Table(spark, str(tmp_path)).read(), expected)


def test_bucket_count_doubles_as_table_grows(spark, tmp_path):
    table = Table(spark, str(tmp_path), TableOptions(buckets=2, bucket_rows=100))
    bucket_counts = []
    for start, end in [(0, 150), (140, 180), (0, 500), (499, 501)]:
        table.merge(spark.range(start, end), MergeRule(["id"]))
        bucket_counts.append(table.parts[-1].layout.bucketing.count)
    assert bucket_counts == [2, 2, 8, 8]
    assert_same_rows(table.read(), zip(range(501)))


def test_manifest_size_stays_constant_across_many_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for i in range(200):
        table.append(spark.range(i, i + (i % 4 > 0), numPartitions=1))
    first_size, last_size = (
        len((tmp_path / f"_versions/{version:08d}.json").read_text())
        for version in (2, 200)
    )
    assert last_size == first_size + len("150") * 2 - len("1") * 2
    assert len(list(tmp_path.glob("data/*/*"))) == 150
    assert_same_rows(table.read(), [(i,) for i in range(200) if i % 4])


def test_uncommitted_append_is_not_visible(spark, tmp_path, stopped_at):
    Table(spark, str(tmp_path)).append(spark.range(1))
    with stopped_at(tmp_path.name):
        Table(spark, str(tmp_path)).append(spark.range(10, 20))
    table = Table(spark, str(tmp_path))
    assert_same_rows(table.read(), [(0,)])
    for batch_df in (spark.range(0), spark.range(1, 2), spark.range(2, 3)):
        table.append(batch_df)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert (len(table.parts), len(table.unused_folders())) == (2, 1)


def test_restores_earlier_version_without_copying_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2), {"load": 1})
    files = table.read().inputFiles()
    table.merge(
        spark.range(1, 4).selectExpr("id", "'new' AS note"),
        MergeRule(["id"]),
        {"load": 2, "more": True},
    )
    table.restore(1)
    assert (table.read().columns, table.state, set(table.read().inputFiles())) == (
        ["id"],
        {"load": 1},
        set(files),
    )
    assert table.purge() == []
    with pytest.raises(SelectionError, match="lost"):
        table.restore(2)


def test_merge_matches_rows_after_key_type_widening(spark, tmp_path):
    table = Table(spark, str(tmp_path), TableOptions(buckets=64))
    table.merge(
        spark.range(3).selectExpr("int(id) AS id", "'old' AS bucket"), MergeRule(["id"])
    )
    table.merge(spark.range(2).selectExpr("id", "'new' AS bucket"), MergeRule(["id"]))
    table.merge(spark.range(0), MergeRule(["id"]))
    assert_same_rows(table.read(), [(0, "new"), (1, "new"), (2, "old")])


def test_merge_preserves_history_of_unmatched_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    schema = "id int, lsn int"
    table.append(
        create_metadata_df(spark, [(1, 1), (1, 2), (2, 3), (2, 4), (None, 5)], schema)
    )
    table.merge(create_metadata_df(spark, [(2, 6)], schema), MergeRule(["id"], ["lsn"]))
    table.append(create_metadata_df(spark, [(2, 7)], schema))
    assert_same_rows(table.read(), [(1, 1), (1, 2), (None, 5), (2, 6), (2, 7)])


def test_interrupted_overwrite_preserves_previous_data_and_state(
    spark, tmp_path, stopped_at
):
    Table(spark, str(tmp_path)).replace(spark.range(2), {"position": 1})
    with stopped_at(tmp_path.name):
        Table(spark, str(tmp_path)).replace(spark.range(5), {"position": 2})
    table = Table(spark, str(tmp_path))
    assert (table.read().count(), table.state) == (2, {"position": 1})
    table.replace(spark.range(1))
    assert len(table.unused_folders()) == 2


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(2))


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path)).read("id int").isEmpty()
    with pytest.raises(SelectionError):
        Table(spark, str(tmp_path)).read()


def test_overlapping_history_loads_are_deduplicated(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    columns = ChangeColumns(["id"], ["lsn"], [])
    for load_no, lsn_range in enumerate([(1, 5), (3, 8), (0, 8), (2, 4)]):
        batch_df = spark.range(*lsn_range).selectExpr(
            "id % 2 AS id", "id AS lsn", "'U' AS op", "now() AS commit_ts"
        )
        append_history(table, batch_df.union(batch_df), columns, f"load-{load_no}")
    expected = [
        (0, "load-2"),
        *((lsn, "load-0" if lsn < 5 else "load-1") for lsn in range(1, 8)),
    ]
    assert_same_rows(table.read().select("lsn", "_load_id"), expected)


def test_upsert_backfill_matches_daily_loads(spark, dataset):
    select_list = "account_id, first_name, last_name, email, plan_name, balance, notes"
    snapshot = run_duckdb(
        f"SELECT {select_list}, NULL AS lsn, NULL AS day FROM account_snapshot", dataset
    )
    accounts_by_id = {row[0]: row for row in to_tuples(snapshot)}
    changes_sql = f"""
        SELECT {select_list}, lsn, make_timestamp(epoch_us(landed_at))::DATE FROM account_changes
        WHERE op != 'D' ORDER BY lsn, row_seq"""
    for _, batch in sorted(
        group_by(
            to_tuples(run_duckdb(changes_sql, dataset)), lambda row: row[-1]
        ).items()
    ):
        accounts_by_id |= {row[0]: row for row in batch}
    assert_same_rows(write_upsert(spark, dataset), accounts_by_id.values())


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_edge_case_values_round_trip_in_both_file_formats(spark, tmp_path, file_format):
    timestamp = datetime(2024, 10, 27, 0, 30, 0, 123456)
    rows = [
        ("", Decimal("-0.01"), timestamp.replace(tzinfo=UTC), timestamp, b"\0"),
        (" a\nß\U0001f600", *[None] * 4),
    ]
    table = Table(spark, str(tmp_path), TableOptions(file_format))
    table.append(
        create_metadata_df(
            spark,
            rows,
            "a string, b decimal(12,2), c timestamp, d timestamp_ntz, e binary",
        )
    )
    assert_same_rows(table.read(), rows)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_daily_loads_append_every_record_with_unique_row_id(
    spark, dataset, file_format
):
    result_df = write_append(spark, dataset, file_format)
    expected_sql = """
        SELECT strftime(make_timestamp(epoch_us(landed_at)), '%Y-%m-%d'),
            account_id, lsn, row_seq, op, email, balance, notes, commit_ts
        FROM account_changes"""
    assert_same_rows(result_df.drop("row_id"), run_duckdb(expected_sql, dataset))
    assert result_df.select("row_id").dropna().distinct().count() == result_df.count()


def test_retried_load_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    load_id = F.expr("id div 2")
    assert append_loads(table, spark.range(4), load_id) == ["0", "1"]
    assert append_loads(table, spark.range(2, 6), load_id) == ["2"]
    assert table.read().count() == 6


def test_stale_full_refresh_retry_is_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert [
        full_refresh(table, spark.range(load_no), load_no) for load_no in (1, 2, 1)
    ] == [True, True, False]
    assert table.read().count() == 2


@pytest.mark.parametrize(
    ("left", "right", "wider"),
    [
        ("smallint", "bigint", "bigint"),
        ("int", "double", "double"),
        ("decimal(10,2)", "decimal(6,4)", "decimal(12,4)"),
        ("int", "decimal(4,2)", "decimal(12,2)"),
        ("bigint", "double", None),
        ("decimal(38,0)", "decimal(38,2)", None),
        ("date", "string", None),
    ],
)
def test_only_lossless_type_widening_is_allowed(spark, left, right, wider):
    actual_type = wider_type(DataType.fromDDL(left), DataType.fromDDL(right))
    assert (actual_type and actual_type.simpleString()) == wider


def test_type_conflict_raises_or_falls_back_to_string(spark, tmp_path):
    boolean_df = spark.range(1).selectExpr("true AS id")
    Table(spark, str(tmp_path)).append(spark.range(1))
    with pytest.raises(SchemaConflictError):
        Table(spark, str(tmp_path)).append(boolean_df)
    Table(spark, str(tmp_path), TableOptions(conflicts_to_text=True)).append(boolean_df)
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("0",), ("true",)])


def test_folder_names_are_unique_and_prevent_path_traversal():
    names = [to_folder_name(name) for name in ("..", "a/b", "a-2f-b", "", "ü")]
    assert len(set(names)) == len(names)
    assert not any("/" in name or "." in name for name in names)


def test_temporary_workspace_cleans_up_only_its_own_staged_data(spark):
    retained_df = stage(spark.range(3), "kept")
    entries_before = Folder(spark, get_shared_folder(spark)).names_in(".")
    with temporary_workspace(spark):
        stage(spark.range(3), "temporary")
    assert Folder(spark, get_shared_folder(spark)).names_in(".") == entries_before
    assert retained_df.count() == 3
