"""Row numbering within arbitrarily large groups, without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.names import unique_column_name
from tablesync.sinks.workspace import stage


def with_group_rank(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group (nulls first) and the group's row count as `width`.

    Rows are sorted into balanced range partitions, which may split a group at any point. Each partition is then
    offset by the group's row count in earlier partitions. The input is read twice, so stage it first if it is
    expensive to compute. `group_col` must not contain nulls; wrap a nullable column in a struct.
    """
    source_partition_col, range_id_col, row_id_col, offset_col = (
        unique_column_name(df, name)
        for name in ("origin", "range_no", "serial", "shift")
    )
    # The input partition ID spreads ties across ranges and, unlike a random salt, is stable across task retries.
    sort_cols = [group_col, *order_cols, source_partition_col]
    partitioned = df.withColumn(
        source_partition_col, F.spark_partition_id()
    ).repartitionByRange(*sort_cols)
    id_exprs = {
        range_id_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    sorted_df = stage(
        partitioned.sortWithinPartitions(*sort_cols)
        .withColumns(id_exprs)
        .drop(source_partition_col),
        "sorted",
    )

    row_count = F.count("*")
    group_window = Window.partitionBy(group_col)
    range_offsets = sorted_df.groupBy(group_col, range_id_col).agg(
        (
            F.sum(row_count).over(group_window.orderBy(range_id_col))
            - row_count
            - F.min(row_id_col)
        ).alias(offset_col),
        F.sum(row_count).over(group_window).alias("width"),
    )
    joined = sorted_df.join(
        stage(range_offsets, "stretches"), [group_col, range_id_col], "left"
    )
    return joined.withColumn("position", F.col(row_id_col) + F.col(offset_col)).drop(
        range_id_col, row_id_col, offset_col
    )
