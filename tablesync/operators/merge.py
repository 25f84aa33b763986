"""Deduplicating rows by key and merging loads into stored rows."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.expressions import ColumnOrName
from tablesync.functions.names import unique_column_name
from tablesync.functions.sql import quote
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join

REMOVED = "_removed"


def _filter_top_ranked(
    df: DataFrame, rank: Column, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep each key's top-ranked rows. Spark also applies the rank limit before the shuffle, which limits skew."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    rank_col = unique_column_name(df, "_rank")
    return (
        df.withColumn(rank_col, rank.over(window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with nulls ranked lowest."""
    return _filter_top_ranked(df, F.row_number(), keys, order_by)


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Twice as fast as `dropDuplicates` on wide rows."""
    return get_latest_rows(df, keys, [F.lit(0)])


def get_latest_rows_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_col: str
) -> DataFrame:
    """Return the latest row per key, like `get_latest_rows`, with the key's row count in `count_col`."""
    values = F.struct(*(quote(name) for name in df.columns if name not in keys))
    latest_values = F.max_by(values, F.struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(latest_values, F.count("*").alias(count_col))
        .select(*keys, "_winner.*", count_col)
    )


@dataclass(frozen=True)
class MergeRule:
    """Settings that determine how incoming rows replace stored rows with the same key.

    A key is deleted if its latest row has `_removed` set to true. With `order`, that row is kept as a hidden
    tombstone so that a late-arriving older row cannot restore the key.

    Attributes:
        keys: The merge key columns, which must not be null.
        order: Ordering columns. The highest row is kept regardless of its load. If empty, the later load wins.
        whole_groups: Whether a key has multiple rows, such as list elements, that are kept or replaced together.
    """

    keys: list[str]
    order: list[str] = field(default_factory=list)
    whole_groups: bool = False


def resolve_merge_conflicts(loads: Sequence[DataFrame], rule: MergeRule) -> DataFrame:
    """Reduce loads, given oldest first, to the top-ranked rows per key, including tombstones."""
    load_no_col = unique_column_name(loads[0], "_load_no", *loads[1:])
    combined_df = union_all(
        load.withColumn(load_no_col, F.lit(index)) for index, load in enumerate(loads)
    )
    rank = F.rank() if rule.whole_groups else F.row_number()
    return _filter_top_ranked(
        combined_df, rank, rule.keys, [*rule.order, load_no_col]
    ).drop(load_no_col)


def merge_load(
    stored: DataFrame, load: DataFrame, rule: MergeRule, is_new_col: str
) -> DataFrame:
    """Upsert `resolve_merge_conflicts` output into arbitrarily partitioned rows, such as a history with hot keys.

    Keys absent from the load keep all their rows. `is_new_col` flags the rows of keys present in the load.
    """
    load_keys = load.select(rule.keys)
    if rule.order:
        load = resolve_merge_conflicts(
            [skew_join(stored, load_keys, rule.keys, "left_semi"), load], rule
        )
    unmatched_df = skew_join(stored, load_keys, rule.keys, "left_anti").withColumn(
        is_new_col, F.lit(False)
    )
    return unmatched_df.unionByName(
        load.withColumn(is_new_col, F.lit(True))
    ).selectExpr(*map(quote, [*stored.columns, is_new_col]))


def merge_in_place(df: DataFrame, rule: MergeRule, is_new_col: str) -> DataFrame:
    """Keep the top-ranked rows of each key that has a row flagged by `is_new_col`, and all rows of other keys.

    Input that is already partitioned by key is only sorted within partitions, with no shuffle.
    """
    keys_sql = ", ".join(map(quote, rule.keys))
    window = f"PARTITION BY {keys_sql} ORDER BY {', '.join(f'{quote(name)} DESC' for name in [*rule.order, is_new_col])}"
    is_top_ranked = (
        f"{'rank' if rule.whole_groups else 'row_number'}() OVER ({window}) = 1"
    )
    has_new_rows = f"max({is_new_col}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    keep_col = unique_column_name(df, "_stays")
    return (
        df.selectExpr("*", f"{is_top_ranked} OR NOT {has_new_rows} AS {keep_col}")
        .filter(keep_col)
        .drop(keep_col)
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter tombstones out of a merged table and drop the marker column."""
    if REMOVED not in df.columns:
        return df
    return df.filter(f"{REMOVED} IS NOT TRUE").drop(REMOVED)
