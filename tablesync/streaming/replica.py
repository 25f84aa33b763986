"""Maintain a soft-delete replica and its aggregates from decoded changes that may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.operators.evolve import conform_to_schema, union_all
from tablesync.operators.history import ChangeColumns, deleted_ts, snapshot_to_entries
from tablesync.operators.merge import REMOVED, MergeRule
from tablesync.sinks.table import Table
from tablesync.sinks.workspace import stage, temporary_workspace
from tablesync.streaming.batches import is_batch_committed, start_batches

# Log position of the entry that supplied a row's values; null if only deletes have been seen for the key.
_VALUES_AT = "_values_at"
_SNAPSHOT_BATCH = -1


@dataclass(frozen=True)
class Totals:
    """Aggregates per `group`: `row_count`, plus `value_count` and `value_sum` (cast to `sum_type`) of `measure`."""

    group: str
    measure: str
    sum_type: str


def stream_replica(
    changes: DataFrame,
    snapshot: DataFrame,
    columns: ChangeColumns,
    destination: str,
    totals: Totals | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `<destination>/replica` and, optionally, aggregates of its non-deleted rows in `<destination>/totals`.

    Deleted rows retain their last values and get a `deleted_ts`. There is no watermark: each row stores
    its log position, so changes are ordered correctly even if they arrive days late.
    """
    spark = snapshot.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        replica = Table(spark, f"{destination}/replica")
        totals_table = Table(spark, f"{destination}/totals")
        transitions_df = _get_row_transitions(batch_df, replica, columns)
        # Update the totals first: merging the batch into the replica overwrites the before images.
        if totals and not is_batch_committed(totals_table, batch_id):
            transitions_df = stage(transitions_df, "transitions")
            totals_df = stage(
                _update_totals(totals_table, transitions_df, totals), "totals"
            )
            totals_table.merge(
                totals_df, MergeRule(["_group"]), {"batch_id": batch_id}, reduced=True
            )
        upserts_df = transitions_df.select(*columns.keys, "after.*")
        replica.merge(
            upserts_df,
            MergeRule(columns.keys),
            reduced=True,
            keys=batch_df.select(columns.keys),
        )

    if not Table(spark, f"{destination}/replica").exists:
        with temporary_workspace(spark):
            process_batch(
                snapshot_to_entries(snapshot, changes, columns), _SNAPSHOT_BATCH
            )
    return start_batches(changes, f"{destination}/checkpoint", process_batch, every)


def _get_row_transitions(
    batch_df: DataFrame, replica: Table, columns: ChangeColumns
) -> DataFrame:
    """Return the `before` and `after` row images for each key in the batch."""
    values_at = F.when(F.col("op") != "D", F.struct(*columns.order)).alias(_VALUES_AT)
    incoming_df = batch_df.select(
        *columns.keys, *columns.values, values_at, *columns.order, deleted_ts()
    )
    stored_df = conform_to_schema(
        replica.rows_of(incoming_df.select(columns.keys)), incoming_df.schema
    )
    value_columns = [*columns.values, _VALUES_AT]
    change_columns = [*columns.order, "deleted_ts"]
    return (
        union_all([incoming_df, stored_df.withColumn("is_stored", F.lit(True))])
        .groupBy(columns.keys)
        .agg(
            F.max_by(F.struct(*value_columns, *change_columns), "is_stored").alias(
                "before"
            ),
            F.max_by(F.struct(*value_columns), _VALUES_AT).alias("last_values"),
            F.max(F.struct(*change_columns)).alias("last_change"),
        )
        .select(
            *columns.keys,
            "before",
            F.struct("last_values.*", "last_change.*").alias("after"),
        )
    )


def _update_totals(
    totals_table: Table, transitions_df: DataFrame, totals: Totals
) -> DataFrame:
    """Compute new totals by subtracting each changed row from its old group and adding it to its new group."""
    sign = F.col("sign")
    measure = F.col("row")[totals.measure]
    deltas_df = (
        transitions_df.selectExpr("stack(2, -1L, before, 1L, after) AS (sign, row)")
        .filter("row IS NOT NULL AND row.deleted_ts IS NULL")
        .select(
            # Wrap the group key in a struct so joins are null-safe.
            F.struct(F.col("row")[totals.group].alias(totals.group)).alias("_group"),
            sign.alias("row_count"),
            F.when(measure.isNull(), 0).otherwise(sign).alias("value_count"),
            (sign * measure).cast(totals.sum_type).alias("value_sum"),
        )
    )
    stored_df = conform_to_schema(
        totals_table.rows_of(deltas_df.select("_group")), deltas_df.schema
    )
    value_sum = F.when(F.sum("value_count") > 0, F.sum("value_sum")).cast(
        totals.sum_type
    )
    return (
        deltas_df.unionByName(stored_df)
        .groupBy("_group")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("value_count").alias("value_count"),
            value_sum.alias("value_sum"),
        )
        .select("_group.*", "*", (F.col("row_count") == 0).alias(REMOVED))
    )
