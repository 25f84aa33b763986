"""Hourly change volume and ingestion delay per table, computed from a stream of MySQL events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.expressions import case_when
from tablesync.functions.times import HOUR, floor_time, micros_between
from tablesync.operators.merge import MergeRule
from tablesync.plans.loads import filter_new_rows
from tablesync.sinks.table import Table
from tablesync.sources import binlog
from tablesync.sources.catalog import TABLE_ID
from tablesync.streaming.batches import is_batch_committed, start_batches

_ROW_COUNTS = {
    "rows_written": "write",
    "rows_updated": "update",
    "rows_deleted": "delete",
}


def stream_change_rates(
    events: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly metrics in `<destination>/hours`, including late events and ignoring duplicates.

    Processed events are tracked in a ledger table rather than in streaming state, which without a watermark
    would have to retain every log position ever seen.
    """
    spark = events.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = Table(spark, f"{destination}/ledger")
        hourly = Table(spark, f"{destination}/hours")
        state = {"batch_id": batch_id}
        if not is_batch_committed(ledger, batch_id):
            unseen_df = filter_new_rows(batch_df, ledger, ["lsn"])
            ledger.append(
                unseen_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), state
            )
        if not is_batch_committed(hourly, batch_id):
            new_df = (
                ledger.read()
                .filter(F.col("batch_id") == batch_id)
                .drop("lsn", "batch_id")
            )
            stored_df = hourly.read(new_df.schema).join(
                new_df.select("_hour").distinct(), "_hour", "left_semi"
            )
            hourly.merge(
                _aggregate_hourly(new_df.unionByName(stored_df)),
                MergeRule(["_hour"]),
                state,
                reduced=True,
            )

    return start_batches(
        _event_measures(events), f"{destination}/checkpoint", process_batch, every
    )


def _event_measures(events: DataFrame) -> DataFrame:
    """Compute each row event's contribution to the hourly metrics. `_hour` is a struct so joins are null-safe."""
    event_time = F.timestamp_seconds("event_ts")
    num_rows = binlog.row_count().cast("bigint")
    row_counts = (
        case_when("event_kind", {kind: num_rows}, 0).alias(name)
        for name, kind in _ROW_COUNTS.items()
    )
    return (
        binlog.with_lsn_in_range(events)
        .filter(binlog.is_row_event())
        .select(
            "lsn",
            F.struct(*TABLE_ID, floor_time(event_time, HOUR).alias("hour_start")).alias(
                "_hour"
            ),
            F.lit(1).cast("bigint").alias("event_count"),
            *row_counts,
            micros_between(event_time, "landed_at").alias("max_delay_us"),
        )
    )


def _aggregate_hourly(measures_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ["event_count", *_ROW_COUNTS])
    totals_df = measures_df.groupBy("_hour").agg(
        *sum_exprs, F.max("max_delay_us").alias("max_delay_us")
    )
    return totals_df.select("_hour.*", "*")
