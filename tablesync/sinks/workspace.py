"""Staging of intermediate results in the cluster's shared checkpoint folder, where they survive executor loss.

Results are stored as Parquet rather than as cached or checkpointed RDDs, so downstream steps benefit from column
and partition pruning, and Spark has size statistics for join planning.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablesync.errors import ConfigurationError
from tablesync.sinks.files import Folder

_WRITE_OPTIONS = {
    # Staged data is only read by the job that wrote it, so it needs no _SUCCESS marker.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Staged JSON values are read back in full, so variant shredding would only add overhead.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.inferShreddingSchema": "false",
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which may only be unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesync-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tablesync/{sc.applicationId}"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the active `temporary_workspace`, falling back to the shared folder."""
    return (
        f"{_temporary_folder.get() or get_shared_folder(spark)}/{purpose}-{uuid4().hex}"
    )


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged within the block on exit, so long-running streams do not accumulate files."""
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def stage(rows: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Materialize rows in the shared folder and read them back, so downstream steps avoid recomputing them."""
    spark = rows.sparkSession
    staging_path = new_temp_path(spark, purpose)
    rows.write.options(**_WRITE_OPTIONS).parquet(staging_path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(staging_path)


def stage_measured(
    rows: DataFrame, purpose: str, partition_by: str | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage rows and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    observed_rows = rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    return stage(observed_rows, purpose, partition_by), observation.get
