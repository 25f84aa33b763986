"""Plans time windows for an API that limits the number of results per query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The root window covers Unix timestamps below 2^31; a window at level n spans 2^n seconds.
_TOP_LEVEL = 31


def split_windows(
    rows: DataFrame, key: str, unix_time_column: str, row_limits: Sequence[int]
) -> DataFrame:
    """Bisects each key's time range until every window is below the row limit or is one second long.

    A window is final if its parent reaches the limit and it is either below the limit or can't be split. One
    aggregation counts both halves of every possible parent, which avoids a separate pass per level.
    Returns `cap`, the key, `window_start`, `window_end`, `row_count` and `still_full`.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL)))
    parent_windows = (
        rows.filter(F.col(unix_time_column).between(0, (1 << _TOP_LEVEL) - 1))
        .select(key, F.col(unix_time_column).alias("moment"), levels.alias("level"))
        .groupBy(key, "level", F.expr("shiftright(moment, level + 1)").alias("parent"))
        .agg(
            F.count("*").alias("parent_count"),
            F.sum(F.getbit("moment", "level")).alias("upper_count"),
        )
    )
    child_counts = F.posexplode(
        F.array(F.col("parent_count") - F.col("upper_count"), "upper_count")
    )
    return (
        parent_windows.withColumn("cap", F.explode(F.lit(list(row_limits))))
        .filter(
            (F.col("parent_count") >= F.col("cap")) | (F.col("level") == _TOP_LEVEL)
        )
        .select("*", child_counts.alias("half", "row_count"))
        .filter("row_count > 0 AND (row_count < cap OR level = 0)")
        .selectExpr(
            "cap",
            key,
            "shiftleft(parent * 2 + half, level) AS window_start",
            "shiftleft(parent * 2 + half + 1, level) AS window_end",
            "row_count",
            "row_count >= cap AS still_full",
        )
    )
