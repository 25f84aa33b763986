"""Helpers for comparing results as multisets of rows and inspecting query plans."""

from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def to_tuples(rows) -> list[tuple]:
    """Convert rows to tuples. DataFrames are collected through Arrow to keep timestamps timezone-aware."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    actual = Counter(to_tuples(actual))
    expected = Counter(to_tuples(expected))
    extra = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_read_and_shuffled_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run `action` and return its input and shuffle write record counts from the session's status store."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def run_duckdb(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()
