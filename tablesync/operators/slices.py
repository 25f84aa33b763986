"""Range-partitions rows into slices of roughly equal size, so that ordered processing can run in parallel.

The boundaries come from a small sample. They affect only load balancing, never the result.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.expressions import (
    MIN_LONG,
    ColumnOrName,
    collection_literal,
    count_at_most,
)
from tablesync.operators.merge import get_latest_rows

SLICE = "_slice"

# Spark property for the minimum rows per slice, below which slicing costs more than it saves.
MIN_ROWS_SETTING = "spark.tablesync.minSliceRows"

_DEFAULT_MIN_ROWS = 10_000
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 32
_MIN_SAMPLES = 1_024


def _coordinates(order_by: Sequence[ColumnOrName]) -> list[Column]:
    return [F.coalesce(column, F.lit(MIN_LONG)) for column in order_by]


def _sample_sort_keys(
    rows: DataFrame, order_by: Sequence[ColumnOrName], size: int
) -> tuple[list[list[int]], list[int]]:
    """Returns a sorted uniform sample of at most `size` sort keys, and the row count of each hash bucket.

    Each bucket contributes the sort key with the lowest hash, so the sample size is bounded in advance.
    """
    sort_columns = _coordinates(order_by)
    key_hash = F.xxhash64(*sort_columns)
    buckets = rows.groupBy(F.pmod(key_hash, size)).agg(
        F.array(*(F.min_by(column, key_hash) for column in sort_columns)).alias(
            "point"
        ),
        F.count("*").alias("row_count"),
    )
    samples = buckets.collect()
    return sorted(bucket.point for bucket in samples), [
        bucket.row_count for bucket in samples
    ]


@dataclass(frozen=True)
class Slices:
    """Range boundaries over a sort key of one or more integers, nulls first.

    Attributes:
        cuts: The inclusive lower bound of every slice except the first.
        has_crowded_point: Whether a hot sort key holds at least half a slice of rows. Such a key cannot be split.
    """

    cuts: list[list[int]]
    has_crowded_point: bool = False

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        slice_count: int,
        row_count: int | None = None,
        only_hot: bool = False,
    ) -> "Slices":
        """Samples boundaries for up to `slice_count` balanced slices. Passing even a rough `row_count` saves a job.

        With `only_hot`, keeps a boundary only if its leading sort value alone fills at least one slice.
        """
        min_rows = int(
            rows.sparkSession.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS))
        )
        slice_count = min(
            slice_count,
            _MAX_SLICES,
            (rows.count() if row_count is None else row_count) // min_rows,
        )
        if slice_count < 2:
            return cls([])
        sort_keys, bucket_sizes = _sample_sort_keys(
            rows, order_by, max(slice_count * _SAMPLES_PER_SLICE, _MIN_SAMPLES)
        )
        step = max(2, math.ceil(len(sort_keys) / slice_count))
        leading_value_counts = Counter(key[0] for key in sort_keys)
        boundaries = [
            key
            for key in sort_keys[step::step]
            if not only_hot or leading_value_counts[key[0]] >= step
        ]
        return cls(
            boundaries,
            has_crowded_point=2 * slice_count * max(bucket_sizes, default=0)
            > sum(bucket_sizes),
        )

    @property
    def count(self) -> int:
        """The number of slices."""
        return len(self.cuts) + 1

    def number(self, *order_by: ColumnOrName) -> Column:
        """Returns each row's zero-based slice index."""
        if not self.cuts:
            return F.lit(0)
        boundaries = collection_literal(self.cuts, "array<array<bigint>>")
        return count_at_most(
            boundaries, len(self.cuts), F.array(*_coordinates(order_by))
        )

    def place(
        self, rows: DataFrame, order_column: str, slice_column: str = SLICE
    ) -> DataFrame:
        """Adds the slice index for a single-column sort key, using a binary search unrolled for Spark codegen."""
        sliced = rows.withColumns(
            {
                slice_column: F.lit(0),
                "_cuts": collection_literal(
                    [bound for (bound,) in self.cuts], "array<bigint>"
                ),
            }
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            reaches_boundary = (
                f"try_element_at(_cuts, {slice_column} + {1 << bit}) <= {order_column}"
            )
            sliced = sliced.withColumn(
                slice_column,
                F.expr(f"{slice_column} + if({reaches_boundary}, {1 << bit}, 0)"),
            )
        return sliced.drop("_cuts")

    def partition(self, sliced: DataFrame) -> DataFrame:
        """Repartitions rows into one partition per slice."""
        return sliced.repartitionById(self.count, SLICE)

    def spread(self, rows: DataFrame, key: str, order_column: str) -> DataFrame:
        """Replicates each row to every slice in which it can be the latest for its key.

        A window over a single slice then has all the rows it needs from earlier slices. Best suited to
        low-cardinality keys, as it adds up to one row per key and slice.
        """
        sliced = self.place(rows, order_column)
        if not self.cuts:
            return sliced
        end_slice = F.lead(SLICE, 1, self.count - 1).over(
            Window.partitionBy(key).orderBy(SLICE)
        )
        replicated = (
            get_latest_rows(sliced, [key, SLICE], [order_column])
            .withColumn("_reach", end_slice)
            .filter(F.col("_reach") > F.col(SLICE))
            .withColumn(SLICE, F.explode(F.sequence(F.col(SLICE) + 1, "_reach")))
        )
        return sliced.unionByName(replicated.drop("_reach"))
