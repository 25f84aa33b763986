"""MySQL global transaction IDs (`uuid:number`) and executed GTID sets (`uuid:1-5:8,uuid:1-3`).

Every transaction that never landed leaves a gap in the set, so a set can grow with the log. Sets are therefore
stored as DataFrames of non-overlapping, non-adjacent ranges with the schema `RANGES_SCHEMA`.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablesync.errors import ConfigurationError
from tablesync.functions.expressions import (
    collection_literal,
    count_at_most,
    integer_divide,
)
from tablesync.operators.joins import skew_join
from tablesync.operators.ordered import Following, Previous, join_as_of, sliced_window
from tablesync.session import create_metadata_df

RANGES_SCHEMA = "server_uuid string, first_no bigint, last_no bigint"

# Sets with at most this many ranges are inlined in the query plan as a literal to avoid a shuffle.
MAX_INLINE_RANGES = 50_000

_GTID_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}:[0-9]{1,18}\z"
)
_TXNS_PER_CHUNK = 1 << 22


def parse_gtid_set(spark: SparkSession, text: str | None) -> DataFrame:
    """Parse a GTID set string, ignoring whitespace and case and merging overlapping or adjacent ranges."""
    parsed_ranges = []
    for entry in "".join((text or "").lower().split()).split(","):
        server, *intervals = entry.split(":")
        for first, _, last in (
            interval.partition("-") for interval in intervals if interval
        ):
            if not (first.isdecimal() and (last or first).isdecimal()):
                raise ConfigurationError(
                    f"{entry!r} is not part of an executed set such as uuid:1-5:8"
                )
            parsed_ranges.append((server, int(first), int(last or first)))
    merged_ranges = []
    for server, first, last in sorted(
        interval for interval in parsed_ranges if interval[1] <= interval[2]
    ):
        if (
            merged_ranges
            and merged_ranges[-1][0] == server
            and first <= merged_ranges[-1][2] + 1
        ):
            _, first, previous_last = merged_ranges.pop()
            last = max(last, previous_last)
        merged_ranges.append((server, first, last))
    return create_metadata_df(spark, merged_ranges, RANGES_SCHEMA)


def with_gtid(events: DataFrame) -> DataFrame:
    """Add `server_uuid` (lowercase) and `txn_no` columns. Both are null if `gtid` is null or malformed."""
    matches = F.regexp_extract_all(
        F.lower(F.regexp_replace("gtid", r"\s", "")), F.lit(_GTID_PATTERN), 0
    )
    gtid_columns = {
        "server_uuid": F.substring_index("_readable", ":", 1),
        "txn_no": F.substring_index("_readable", ":", -1).cast("bigint"),
    }
    return (
        events.withColumn("_readable", F.explode_outer(matches))
        .withColumns(gtid_columns)
        .drop("_readable")
    )


def filter_unexecuted(
    events: DataFrame, executed: DataFrame, max_inline: int = MAX_INLINE_RANGES
) -> DataFrame:
    """Filter positioned events from `with_gtid` to those whose GTID is unknown or not in `executed`."""
    ranges = executed.select("server_uuid", "first_no", "last_no").take(max_inline + 1)
    if len(ranges) <= max_inline:
        return events.filter(~_is_in_ranges(ranges))
    join_keys = ["server_uuid", "txn_no"]
    gtids = (
        events.select(join_keys)
        .dropna()
        .distinct()
        .withColumn("turn", F.lit(1).cast("bigint"))
    )
    range_starts = executed.selectExpr(
        "server_uuid", "first_no AS txn_no", "0L AS turn", "last_no"
    )
    joined = join_as_of(
        gtids, range_starts, ["server_uuid"], ["txn_no", "turn"], "last_no"
    )
    executed_gtids = joined.filter("txn_no <= last_no").select(join_keys)
    return skew_join(events, executed_gtids, join_keys, "left_anti").select(
        events.columns
    )


def _is_in_ranges(ranges: list[Row]) -> Column:
    """Test set membership: `txn_no` is in the set if it exceeds an odd number of its server's range boundaries."""
    boundaries = defaultdict(list)
    for server, first, last in sorted(ranges):
        boundaries[server] += [first - 1, last]
    server_boundaries = F.try_element_at(
        collection_literal(boundaries, "map<string, array<bigint>>"), "server_uuid"
    )
    return (
        count_at_most(server_boundaries, 2 * len(ranges), F.col("txn_no") - 1) % 2 == 1
    )


def extend_set(executed: DataFrame, new_events: DataFrame) -> DataFrame:
    """Merge the GTIDs of events from `filter_unexecuted` into the executed set.

    Each new transaction and existing range emits +1 at its start and -1 at its end. These cancel out where ranges
    are adjacent, so a plain aggregation finds contiguous ranges without sorting a server's transaction numbers.
    `missing_before` is the size of the gap before each range.
    """
    new_gtids = (
        new_events.filter("txn_no IS NOT NULL")
        .select("server_uuid", "txn_no")
        .distinct()
    )
    new_ranges = new_gtids.selectExpr(
        "server_uuid", "txn_no AS first_no", "txn_no AS last_no"
    )
    boundaries = (
        new_ranges.unionByName(executed.select(new_ranges.columns))
        .selectExpr(
            "server_uuid", "stack(2, first_no - 1, 1, last_no, -1) AS (edge, step)"
        )
        .groupBy("server_uuid", "edge")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    window_columns = {"last_before": Previous("edge"), "last_no": Following("edge")}
    return (
        sliced_window(boundaries, ["server_uuid"], ["edge"], window_columns)
        .filter("step > 0")
        .selectExpr(
            "server_uuid",
            "edge + 1 AS first_no",
            "last_no",
            "greatest(edge - coalesce(last_before, 0), 0) AS missing_before",
        )
    )


def format_gtid_set(ranges: DataFrame) -> DataFrame:
    """Serialize a GTID set to `gtid_set` strings.

    Returns one row per `part` of about four million transaction numbers. Join them with commas for the full set.
    """
    interval = F.concat_ws("-", "first_no", F.nullif("last_no", "first_no")).alias(
        "span"
    )
    sorted_intervals = F.sort_array(F.collect_list(F.struct("first_no", interval)))[
        "span"
    ]
    return (
        ranges.groupBy(
            integer_divide("first_no", _TXNS_PER_CHUNK).alias("part"), "server_uuid"
        )
        .agg(F.concat_ws(":", "server_uuid", sorted_intervals).alias("entry"))
        .groupBy("part")
        .agg(F.concat_ws(",", F.sort_array(F.collect_list("entry"))).alias("gtid_set"))
    )
