"""SparkSession setup, and helpers for submitting jobs and moving metadata to and from the driver."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.errors import MetadataTooLargeError

MAX_METADATA_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 12

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark re-renders the query plan after every shuffle, and the verbose format slows down chains of small jobs.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each table has its own query plans, which would be recompiled in every micro-batch at the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tablesync",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Returns a SparkSession configured for this package. `settings` adds or overrides Spark properties."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Returns the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Runs independent jobs concurrently so that small tables don't wait for large ones.

    Waits for all jobs to finish, then returns their results in input order or raises the first error.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def collect_metadata(
    df: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collects metadata rows, such as column lists, to the driver. Raises if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise MetadataTooLargeError(f"More than {limit} {description}")
    return rows


def create_metadata_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Converts a small list to a DataFrame that has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Returns an empty DataFrame that the optimizer recognises as an empty relation."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(struct).alias("row"))
        .select("row.*")
        .limit(0)
    )
