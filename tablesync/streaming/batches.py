"""Helpers for processing streaming micro-batches with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablesync.sinks.table import Table
from tablesync.sinks.workspace import temporary_workspace


def start_batches(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that calls `process_batch` on each micro-batch.

    `every` is the trigger interval (e.g. `"1 minute"`). If omitted, the query processes the available data and stops.
    Spark may replay the last batch after a restart, so `process_batch` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_workspace(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to a table that records `batch_id` with its writes."""
    return "batch_id" in table.state and table.state["batch_id"] >= batch_id
