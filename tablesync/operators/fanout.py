"""Joining parent records to their fetched child records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.cursors import summarize_fetch_outcomes
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import get_latest_rows
from tablesync.sinks.workspace import stage
from tablesync.sources.feeds import Api
from tablesync.sources.responses import (
    RECORD_ORDER,
    PAGE_KEY,
    validate_and_extract_records,
)

_PARENT_KEYS = ["parent_key", "sync_no"]


def join_children(
    pages: DataFrame, api: Api, child_feed: str, *parent_cols: Column
) -> DataFrame:
    """Return one row per sync, `parent_key` and `child_key`, with `parent_cols` from the parent record.

    Parents without children are kept with a null `child_key`. `outcome` is `ok`, `failed` or `not_fetched`,
    so failures are reported as rows for the caller to handle and do not block other parents.
    """
    child = api[child_feed]
    is_child = F.col("feed") == child.name
    record_key = F.col("record_key")
    records = validate_and_extract_records(
        pages, api.only(child.parent, child.name)
    ).select(
        *RECORD_ORDER,
        *PAGE_KEY,
        "problem",
        "record_key",
        "cursor_time",
        F.when(is_child, F.col(child.parent_column))
        .otherwise(record_key)
        .alias("parent_key"),
        F.when(~is_child, F.struct(*parent_cols)).alias("carried"),
    )
    records = stage(records, "fanout").filter("parent_key IS NOT NULL")
    parent_records = records.filter(~is_child)
    child_records = records.filter(is_child)

    outcome = (
        F.when(F.isnull("failed"), "not_fetched")
        .when(F.col("failed"), "failed")
        .otherwise("ok")
    )
    parents = get_latest_rows(
        parent_records.select("parent_key", *RECORD_ORDER, "carried"),
        _PARENT_KEYS,
        RECORD_ORDER,
    )
    parents = parents.join(
        summarize_fetch_outcomes(child_records, _PARENT_KEYS), _PARENT_KEYS, "left"
    )
    children = (
        child_records.select(*_PARENT_KEYS, record_key.alias("child_key"))
        .dropna()
        .distinct()
    )
    # Avoid an outer join, which would prevent Spark from splitting one parent's children across tasks.
    unmatched_parents = parents.join(
        children.select(_PARENT_KEYS).distinct(), _PARENT_KEYS, "left_anti"
    )
    joined_df = union_all(
        [skew_join(children, parents, _PARENT_KEYS), unmatched_parents]
    )
    return joined_df.select(
        *_PARENT_KEYS, "child_key", "carried.*", outcome.alias("outcome")
    )
