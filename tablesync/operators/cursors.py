"""Incremental loading with timestamp cursors: computing lower bounds and advancing cursors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.errors import ConfigurationError
from tablesync.functions.times import (
    DAY,
    EPOCH,
    floor_time,
    timestamp_literal,
    micros_of,
    shift_time,
)
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.sources.responses import RECORD_ORDER


@dataclass(frozen=True)
class CursorRule:
    """Settings that determine where an incremental load starts.

    Attributes:
        start_date: Lower bound to use when there is no cursor.
        lookback_days: Days to subtract from the cursor to capture late-arriving records.
        resolution: Granularity, in microseconds, to which the API truncates a cursor.
        start_is_placeholder: Whether to treat a cursor equal to the start date as unset.
    """

    start_date: str = EPOCH
    lookback_days: int = 0
    resolution: int = 1
    start_is_placeholder: bool = False

    def __post_init__(self):
        micros_of(self.start_date)
        if self.lookback_days < 0:
            raise ConfigurationError("lookback_days must not be negative")

    def lower_bound(self) -> Column:
        """Return the earliest cursor time to load, based on the row's `cursor`."""
        cursor = F.col("cursor")
        start = timestamp_literal(self.start_date)
        lookback_start = shift_time(
            floor_time(cursor, self.resolution), -self.lookback_days * DAY
        )
        has_cursor = (
            cursor != start if self.start_is_placeholder else cursor.isNotNull()
        )
        return F.when(has_cursor, lookback_start).otherwise(start)

    def is_due(self) -> Column:
        """Return whether a record's `cursor_time` is at or after the lower bound for its `cursor`."""
        return F.col("cursor_time") >= self.lower_bound()


def summarize_fetch_outcomes(
    validated_records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate by `keys` whether any fetch `failed` and the `newest` cursor time among keyed records."""
    pages = validated_records.groupBy(*keys, "fetch_id", "page_ref").agg(
        F.every(F.isnotnull("problem")).alias("given_up"),
        F.max(F.when(F.isnotnull("record_key"), F.col("cursor_time"))).alias("newest"),
    )
    return pages.groupBy(*keys).agg(
        F.some("given_up").alias("failed"), F.max("newest").alias("newest")
    )


def build_cursor_timeline(
    outcomes: DataFrame, saved_df: DataFrame, keys: list[str], rule: CursorRule
) -> DataFrame:
    """Compute each key's `cursor` before and `next_cursor` after every sync, starting from the saved cursor.

    A sync can only advance a cursor to its latest record time, and records after the cursor are always loaded.
    The cursor is therefore a running maximum over successful syncs, so a backlog needs no iteration.
    The window has one row per sync; saved cursors appear as rows with a null `sync_no`.
    """
    max_cursor_time = F.col("newest")
    candidate_cursor = F.when(
        ~F.col("failed") & (max_cursor_time >= timestamp_literal(rule.start_date)),
        max_cursor_time,
    )
    preceding_syncs = (
        Window.partitionBy(*keys)
        .orderBy("sync_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all(
            [
                outcomes.withColumn("reached", candidate_cursor),
                saved_df.withColumnRenamed("cursor", "reached"),
            ]
        )
        .withColumn("cursor", F.max("reached").over(preceding_syncs))
        .select(
            *keys,
            "sync_no",
            "failed",
            "cursor",
            F.greatest("cursor", "reached").alias("next_cursor"),
        )
    )


def advance_cursors(
    outcomes: DataFrame, saved_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the cursors after one sync, each with an `outcome` status. Cursors never move backward."""
    failed, cursor = F.col("failed"), F.col("cursor")
    new_cursor = F.when(failed, cursor).otherwise(F.greatest(cursor, "newest"))
    outcome = (
        F.when(failed.isNull(), "not_fetched")
        .when(failed, "failed")
        .when(new_cursor.eqNullSafe(cursor), "unchanged")
        .otherwise("advanced")
    )
    return outcomes.join(saved_df, keys, "full").select(
        *keys,
        cursor.alias("old_cursor"),
        new_cursor.alias("new_cursor"),
        outcome.alias("outcome"),
    )


def filter_by_cursor(
    records: DataFrame, cursors: DataFrame, keys: list[str], rule: CursorRule
) -> DataFrame:
    """Keep records at or after the `lower_bound` derived from their cursor."""
    bounded_df = skew_join(records, cursors, keys, "left").withColumn(
        "lower_bound", rule.lower_bound()
    )
    return bounded_df.filter("cursor_time >= lower_bound")


def evaluate_lookbacks(
    records: DataFrame, rules: Sequence[CursorRule], version_col: str
) -> DataFrame:
    """Count the missed keys, stale keys and reloads that each lookback would cause.

    Expects keyed records with the `cursor` in effect before their sync. A key is stale if its latest loaded
    record and its latest landed record differ in `version_col`. All rules share the same shuffles.
    """
    record_version = F.struct(*RECORD_ORDER, version_col)
    load_count = F.col("loads")
    rules_by_alias = {f"taken_{index}": rule for index, rule in enumerate(rules)}
    per_sync_df = records.groupBy("record_key", "feed", "sync_no").agg(
        F.max(record_version).alias("landed"),
        *(
            F.max(F.when(rule.is_due(), record_version)).alias(name)
            for name, rule in rules_by_alias.items()
        ),
    )
    rule_metrics = [
        F.struct(
            F.lit(rule.lookback_days).alias("lookback_days"),
            F.count(name).alias("loads"),
            F.max(name)[version_col]
            .eqNullSafe(F.max("landed")[version_col])
            .alias("is_current"),
        )
        for name, rule in rules_by_alias.items()
    ]
    return (
        per_sync_df.groupBy("record_key", "feed")
        .agg(F.array(*rule_metrics).alias("effects"))
        .select("feed", F.inline_outer("effects"))
        .groupBy("lookback_days", "feed")
        .agg(
            F.count("*").alias("landed_keys"),
            F.count_if(load_count == 0).alias("missed_keys"),
            F.count_if((load_count > 0) & ~F.col("is_current")).alias("stale_keys"),
            F.sum(F.greatest(load_count - 1, F.lit(0))).alias("reloads"),
        )
    )
