"""Tests for publishing tables to the Spark catalog and querying them with SQL."""

from decimal import Decimal
from uuid import uuid4

import pytest

from tablesync.operators.merge import MergeRule
from tablesync.plans.sync import sync_github
from tablesync.session import create_metadata_df
from tablesync.sinks.dataset import Dataset
from tablesync.sinks.table import Table, TableOptions
from tests.builders import GitHubPages, MySqlSource
from tests.compare import assert_same_rows, get_query_plan


@pytest.fixture
def name() -> str:
    return f"dataset_{uuid4().hex}"


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_published_table_reflects_append_merge_and_replace(
    spark, tmp_path, name, file_format
):
    options = TableOptions(file_format, conflicts_to_text=True)
    table = Dataset(spark, name).table("Items", f"{tmp_path}/with space", options)
    initial_df = create_metadata_df(
        spark,
        [(1, Decimal("1.50")), (2, None), (3, Decimal(3))],
        "id int, price decimal(4,2)",
    )
    changes_df = create_metadata_df(
        spark,
        [(2, None, None, True), (4, "free", 7, False)],
        "a long, b string, c int, d boolean",
    )

    def read_published():
        return spark.sql(f"SELECT * FROM {name}.items")

    table.append(initial_df.limit(0))
    assert read_published().columns == ["id", "price"] and read_published().isEmpty()
    table.append(initial_df)
    assert_same_rows(read_published(), initial_df)
    table.merge(
        changes_df.toDF("id", "price", "odd `name`.x", "_removed"), MergeRule(["id"])
    )
    table.append(initial_df.filter("id = 1").withColumnRenamed("id", "load"))
    merged_rows = [(1, "1.5", None, None), (3, "3", None, None), (4, "free", 7, None)]
    assert_same_rows(read_published(), [*merged_rows, (None, "1.5", None, 1)])
    before_replace_df = read_published()
    table.replace(initial_df)
    assert before_replace_df.count() == 4
    Dataset(spark, name).publish(
        "Items", Table(spark, table.path), forget_replaced=True
    )
    assert_same_rows(read_published(), initial_df)
    (external_table,) = spark.catalog.listTables(f"{name}__files")
    assert (
        spark.sql(f"SHOW PARTITIONS {name}__files.{external_table.name}").count() == 1
    )
    assert table.at(4).read().count() == 4


def test_new_session_publishes_from_folder_with_predicate_pushdown(
    spark, tmp_path, name
):
    for folder in ("orders", "Orders", "line-20-items"):
        df = spark.range(9).selectExpr("id", "id AS lsn", "id > 5 AS _removed")
        Table(spark, f"{tmp_path}/{folder}").merge(df, MergeRule(["id"], ["lsn"]))
    new_session = spark.newSession()
    table_names = Dataset(new_session, name).publish_folder(str(tmp_path))
    assert (
        table_names["orders"] == "orders"
        and table_names["line-20-items"] == "line_20_items"
    )
    assert [
        new_session.table(f"{name}.{table_name}").count()
        for table_name in table_names.values()
    ] == [6] * 3
    plan = get_query_plan(new_session.sql(f"SELECT id FROM {name}.orders WHERE id = 3"))
    assert "EqualTo(id,3)" in plan and "lsn" not in plan and "Exchange" not in plan


def test_interrupted_run_keeps_previously_published_rows(
    spark, tmp_path, name, stopped_at
):
    source = MySqlSource(spark, tmp_path, rows=[(1, "ann"), (2, "bob")])
    source.replicate(dataset=name)
    source.alter({"id": "int", "email": "text", "visits": "int"})
    source.commit(((1, "ann", 0), None), (None, (3, "cy", 5)))
    with stopped_at("position"):
        source.replicate(dataset=name)
    assert_same_rows(
        spark.sql(f"SELECT id, email FROM {name}.customers"), [(1, "ann"), (2, "bob")]
    )
    source.replicate(dataset=name)
    assert_same_rows(
        spark.sql(f"SELECT id, visits FROM {name}.customers"), [(2, None), (3, 5)]
    )


def test_sync_publishes_child_tables(spark, tmp_path, name):
    pages = GitHubPages(spark)
    pages.add(1, "repositories", [{"id": 1, "topics": ["a", "b"]}, {"id": 2}])
    sync_github(pages.read(), str(tmp_path), dataset=name)
    query = f"SELECT id, _value FROM {name}.repositories JOIN {name}.repositories__topics ON _record_key = _root_key"
    assert_same_rows(spark.sql(query), [(1, "a"), (1, "b")])
