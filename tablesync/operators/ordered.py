"""Window functions and as-of joins that preserve parallelism when keys are heavily skewed.

A regular window sends all rows of a key to one task. Here, hot keys are split into slices, the window is
evaluated within each slice, and a summary with one row per slice carries values across slice boundaries.
"""

import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablesync.functions.expressions import ColumnOrName
from tablesync.operators.evolve import union_all
from tablesync.operators.slices import SLICE, Slices
from tablesync.session import shuffle_partitions
from tablesync.sinks.workspace import stage_measured

# Slices are hash-partitioned, so each partition needs several for an even distribution.
_SLICES_PER_PARTITION = 8


class WindowFunction(ABC):
    """A window function over `value` that can be computed by combining per-slice results."""

    def __init__(self, value: ColumnOrName):
        self.value = value

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate the function within a single window partition."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate for a slice whose rows are ordered by `sort_key`."""

    def carried(self, summary_col: str, window: WindowSpec) -> Column:
        """Return the value carried into a slice from the key's other slices."""
        return type(self)(summary_col).over(window)

    def combined(self, slice_result: Column, carryover: Column) -> Column:
        """Return the final result for a row. `carryover` is null for keys that were not split."""
        return F.coalesce(slice_result, carryover)


class Previous(WindowFunction):
    """The last non-null value before the current row."""

    def over(self, window):
        return F.last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, sort_key):
        return F.max_by(self.value, F.when(F.isnotnull(self.value), sort_key))


class Following(WindowFunction):
    """The value in the next row (`lead`). Input values must not be null."""

    def over(self, window):
        return F.lead(self.value).over(window)

    def summary(self, sort_key):
        return F.min_by(self.value, sort_key)


class RunningTotal(WindowFunction):
    """The cumulative sum up to and including the current row."""

    def over(self, window):
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, sort_key):
        return F.sum(self.value)

    def carried(self, summary_col, window):
        return F.sum(summary_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combined(self, slice_result, carryover):
        return slice_result + F.zeroifnull(carryover)


class Total(WindowFunction):
    """The sum over all rows of the key."""

    def over(self, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(self.value).over(unbounded_window)

    def summary(self, sort_key):
        return F.sum(self.value)

    def combined(self, slice_result, carryover):
        return F.coalesce(carryover, slice_result)


def sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Mapping[str, WindowFunction],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add window `columns`, partitioned by `keys` and sorted by the integer `order_by` columns, nulls first.

    The input is shuffled once but read up to three times, so it is staged first. If it is cheap to recompute,
    skip staging by passing it, or any DataFrame with the same key and ordering columns, as `sample_from`.
    """
    key_hash, row_count = F.xxhash64(*keys), None
    if sample_from is None:
        df, metrics = stage_measured(df, "window", row_count=F.count("*"))
        sample_from, row_count = df, metrics["row_count"]
    num_slices = shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION
    slices = Slices.sample(
        sample_from, [key_hash, *order_by], num_slices, row_count, only_hot=True
    )
    if not slices.cuts:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: function.over(key_window) for name, function in columns.items()}
        )

    is_hot_key = key_hash.isin(sorted({boundary[0] for boundary in slices.cuts}))
    sliced_df = df.withColumn(
        SLICE, F.when(is_hot_key, slices.number(key_hash, *order_by))
    )
    carryover_df = _compute_slice_carryover(
        sliced_df.filter(is_hot_key), keys, order_by, columns
    )
    join_conditions = (
        F.col(name).eqNullSafe(F.col("_carried")[name]) for name in [*keys, SLICE]
    )
    # Safe to broadcast: only hot keys have summaries, a few rows per slice boundary regardless of input size.
    joined_df = sliced_df.join(
        F.broadcast(carryover_df), reduce(operator.and_, join_conditions), "left"
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    result_cols = {
        name: function.combined(function.over(slice_window), F.col("_carried")[name])
        for name, function in columns.items()
    }
    return joined_df.withColumns(result_cols).drop(SLICE, "_carried")


def _compute_slice_carryover(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Mapping[str, WindowFunction],
) -> DataFrame:
    """Return one struct per key and slice with each function's carryover from the key's other slices."""
    sort_key = F.struct(*order_by)
    summaries = sliced_df.groupBy(*keys, SLICE).agg(
        *(function.summary(sort_key).alias(name) for name, function in columns.items())
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    carryover_cols = (
        function.carried(name, key_window).alias(name)
        for name, function in columns.items()
    )
    return summaries.select(F.struct(*keys, SLICE, *carryover_cols).alias("_carried"))


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add `value_col` to each fact from its key's latest strictly earlier version, or null if there is none.

    Both inputs are unioned and processed in one sliced window, which avoids generating fact-version pairs.
    """
    keyed_versions = versions.dropna(subset=list(keys)).select(
        *keys, *order_by, F.col(value_col).alias("_version")
    )
    combined_df = union_all(
        [
            facts.withColumn("_is_version", F.lit(0)),
            keyed_versions.withColumn("_is_version", F.lit(1)),
        ]
    )
    windowed_df = sliced_window(
        combined_df, keys, [*order_by, "_is_version"], {value_col: Previous("_version")}
    )
    return windowed_df.filter("_is_version = 0").drop("_is_version", "_version")
