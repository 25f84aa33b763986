"""Replays an archived table through a streaming job in its original arrival order."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.positions import in_range
from tablesync.sinks.workspace import new_temp_path
from tablesync.sources.landed import stream_landed

_QUANTILE_ACCURACY = 100


def backfill(
    archive: DataFrame,
    table_name: str,
    arrival_order: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay the archive in batches of roughly equal size, split on the integer column `arrival_order`.

    `table_name` is the landed table whose schema the rows have. After each batch is written, the query starts
    from its checkpoint, catches up and stops.
    """
    spark = archive.sparkSession
    landing_path = new_temp_path(spark, f"landing-{table_name}")
    quantiles = [batch_no / num_batches for batch_no in range(1, num_batches + 1)]
    (upper_bounds,) = archive.agg(
        F.percentile_approx(arrival_order, quantiles, _QUANTILE_ACCURACY)
    ).first()
    for after, until in pairwise([None, *(upper_bounds or [])[:-1], None]):
        archive.filter(in_range(arrival_order, after, until)).write.parquet(
            landing_path, mode="append"
        )
        start_query(stream_landed(spark, landing_path, table_name)).awaitTermination()
