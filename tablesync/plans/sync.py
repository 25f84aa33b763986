"""Incrementally sync landed GitHub and Jira responses into tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.expressions import case_when, collection_literal, typed_null
from tablesync.functions.sql import literal
from tablesync.functions.times import EPOCH, MINUTE
from tablesync.operators.cursors import (
    CursorRule,
    build_cursor_timeline,
    summarize_fetch_outcomes,
)
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import REMOVED, MergeRule
from tablesync.plans.feed_tables import FeedTables
from tablesync.plans.undo import RestorePoints
from tablesync.session import run_concurrently
from tablesync.sinks.table import Table, TableOptions
from tablesync.sinks.workspace import stage, stage_measured, temporary_workspace
from tablesync.sources import responses
from tablesync.sources.feeds import GITHUB, JIRA, Api, Feed

logger = logging.getLogger(__name__)

_FEED_SYNC_KEYS = ["feed", "sync_no"]


def sync_github(
    pages: DataFrame,
    destination: str,
    *,
    start_date: str = EPOCH,
    lookback_days: int = 1,
    feeds: Sequence[str] | None = None,
    table_options: TableOptions = TableOptions(),
    dataset: str | None = None,
) -> FeedTables:
    """Load repositories, commits, workflow runs, workflow jobs and pull requests.

    Cursors are tracked per repository, so a failure in one repository does not block the others.

    Args:
        pages: Landed API responses; see `tablesync.sources.landed`.
        destination: Output directory for the tables, cursors and errors.
        start_date: Earliest date to load for a repository that has no cursor yet.
        lookback_days: Number of days before each cursor to reload, to capture late-arriving records.
        feeds: Names of the feeds to write. Defaults to all feeds.
        table_options: Write options for the feed tables.
        dataset: Spark catalog database to publish the tables to after the run.
    """
    output_api = GITHUB.only(*feeds) if feeds else GITHUB
    required_feeds = [
        name for feed in output_api.feeds for name in (feed.parent, feed.name) if name
    ]
    tables = FeedTables(
        pages.sparkSession, destination, output_api, table_options, dataset=dataset
    )
    sync(
        pages,
        GITHUB.only(*required_feeds),
        tables,
        CursorRule(start_date, lookback_days),
    )
    return tables


def sync_jira(
    pages: DataFrame,
    destination: str,
    *,
    start_date: str = EPOCH,
    feeds: Sequence[str] | None = None,
    table_options: TableOptions = TableOptions(),
    dataset: str | None = None,
) -> FeedTables:
    """Load issues, their changelogs and three lookup tables. See `sync_github` for the arguments.

    Jira uses a single cursor, which the API reads at minute precision. A sync with any failed fetch has no effect,
    even if an earlier run loaded the responses that landed before the failure; see `tablesync.plans.undo`.
    """
    output_api = JIRA.only(*feeds) if feeds else JIRA
    tables = FeedTables(
        pages.sparkSession, destination, output_api, table_options, dataset=dataset
    )
    missing_columns = {
        name: typed_null("string") for name in JIRA.context if name not in pages.columns
    }
    sync(
        pages.withColumns(missing_columns),
        JIRA,
        tables,
        CursorRule(start_date, resolution=MINUTE),
    )
    return tables


def read_saved_cursors(tables: FeedTables) -> DataFrame:
    """Return the `cursor` for each feed and scope after the latest sync."""
    return (
        _read_cursor_history(tables)
        .groupBy("feed", *tables.api.scope)
        .agg(F.max("cursor").alias("cursor"))
    )


def get_last_sync_no(tables: FeedTables) -> int | None:
    """Return the number of the last loaded sync, or None if none has been loaded."""
    return tables.own_table("loaded_syncs").state.get("last_sync")


def sync(
    pages: DataFrame, api: Api, tables: FeedTables, cursor_rule: CursorRule
) -> None:
    """Load all responses landed since the last run, with the same result as loading each sync in order.

    `api` defines the feeds to read and `tables` the feeds to write. The `loaded_syncs` table tracks the loaded
    response count per output feed and sync. A run resumes at the first sync whose count has grown, using the
    cursors from before that sync, which backfills newly added feeds and completes partially landed syncs.
    `loaded_syncs` is committed last and every write is idempotent, so an interrupted run is safe to retry.
    """
    _load_new_responses(pages, api, tables, cursor_rule)
    tables.publish()


def _load_new_responses(
    pages: DataFrame, api: Api, tables: FeedTables, cursor_rule: CursorRule
) -> None:
    progress = tables.own_table("loaded_syncs")
    sync_no = F.col("sync_no")
    restore_points = RestorePoints(tables, progress) if api.all_or_nothing else None
    if restore_points:
        restore_points.return_to_last()
    landed_counts = _count_responses(pages, api, tables.api)
    loaded_counts = progress.read(landed_counts.schema)
    first_sync = None
    is_pending = F.lit(True)
    if progress.exists:
        counts = landed_counts.join(
            loaded_counts.withColumnRenamed("responses", "loaded"),
            _FEED_SYNC_KEYS,
            "left",
        )
        (first_sync,) = (
            counts.filter("responses > zeroifnull(loaded)").agg(F.min(sync_no)).first()
        )
        if first_sync is None:
            return
        is_pending = sync_no >= first_sync

    with temporary_workspace(tables.spark):
        rows = responses.validate_and_extract_records(
            pages.filter(is_pending), api
        ).drop("attempt", "fetched_at")
        rows = rows.withColumn("record", F.when(tables.api.has(), F.col("record")))
        rows, metrics = stage_measured(
            rows, "responses", partition_by="feed", last_sync=F.max(sync_no)
        )
        if (last_sync := metrics["last_sync"]) is None:
            return

        cursor_history = _read_cursor_history(tables)
        timeline, full_refresh_syncs = _stage_timeline(
            rows,
            cursor_history.filter(~is_pending).drop("sync_no"),
            api,
            tables,
            cursor_rule,
        )
        is_reloading = progress.exists and first_sync <= progress.state["last_sync"]
        if (
            restore_points
            and is_reloading
            and (invalidated_sync := restore_points.first_spoiled(timeline)) is not None
        ):
            restore_points.return_to_before(invalidated_sync, landed_counts)
            _load_new_responses(pages, api, tables, cursor_rule)
            return

        def load_records() -> None:
            records = _select_records_to_load(
                rows,
                _filter_incremental_records(rows, timeline, api, cursor_rule),
                tables.api,
                full_refresh_syncs,
            )
            tables.write(tables.stage_latest(records), full_refresh_syncs)

        totals = (
            landed_counts.filter(is_pending)
            .union(loaded_counts)
            .groupBy(_FEED_SYNC_KEYS)
            .agg(F.max("responses").alias("responses"))
        )
        write_errors = partial(
            _write_errors, rows, timeline, api, tables.own_table("errors")
        )
        outcome_tasks = (
            [partial(restore_points.note_outcomes, timeline, first_sync)]
            if restore_points
            else []
        )
        totals, *_ = run_concurrently(
            tables.spark,
            [
                partial(stage, totals, "totals"),
                load_records,
                write_errors,
                *outcome_tasks,
            ],
        )

        advanced_cursors = timeline.filter(
            "sync_no IS NOT NULL AND NOT next_cursor <=> cursor"
        )
        new_cursors = advanced_cursors.withColumn(
            "cursor", F.col("next_cursor")
        ).select(cursor_history.columns)
        tables.own_table("cursors").replace(
            cursor_history.filter(
                ~(api.has() & is_pending & (sync_no <= last_sync))
            ).union(new_cursors)
        )
        progress_state = {
            "last_sync": max(last_sync, progress.state.get("last_sync", last_sync))
        }
        progress.replace(
            totals,
            progress_state | (restore_points.versions() if restore_points else {}),
        )
        logger.info("Loaded %s up to sync %d", tables.destination, last_sync)


def _read_cursor_history(tables: FeedTables) -> DataFrame:
    """Read the cursor history, which has one row for each time a sync advanced a cursor."""
    key_schema = ", ".join(f"{name} string" for name in ["feed", *tables.api.scope])
    return tables.own_table("cursors").read(
        f"{key_schema}, sync_no int, cursor timestamp"
    )


def _count_responses(pages: DataFrame, api: Api, output_api: Api) -> DataFrame:
    """Count the landed responses that affect each output feed, per sync, without reading response bodies."""

    def get_affected_feeds(input_feed: Feed) -> Column:
        names = [
            feed.name
            for feed in output_api.feeds
            if api.all_or_nothing or input_feed.name in (feed.name, feed.parent)
        ]
        return collection_literal(names, "array<string>")

    feed_responses = pages.filter(api.has()).select(
        F.explode(api.per_feed(get_affected_feeds)).alias("feed"),
        "sync_no",
        "response_id",
    )
    return feed_responses.groupBy(_FEED_SYNC_KEYS).agg(
        F.count_distinct("response_id").alias("responses")
    )


def _stage_timeline(
    rows: DataFrame,
    saved_cursors: DataFrame,
    api: Api,
    tables: FeedTables,
    cursor_rule: CursorRule,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the cursors before and after each sync, and the last complete sync of each full-refresh feed."""
    cursor_keys = ["feed", *api.scope]
    outcomes = summarize_fetch_outcomes(rows, [*cursor_keys, "sync_no"])
    if api.all_or_nothing:
        outcomes = outcomes.withColumn(
            "failed", F.max("failed").over(Window.partitionBy("sync_no"))
        )
    last_complete_sync_exprs = {
        feed.name: F.expr(
            f"max(if(feed = {literal(feed.name)} AND NOT failed, sync_no, NULL))"
        )
        for feed in tables.api.feeds
    }
    timeline = build_cursor_timeline(outcomes, saved_cursors, cursor_keys, cursor_rule)
    timeline, metrics = stage_measured(timeline, "cursors", **last_complete_sync_exprs)
    return timeline, {
        name: sync_no
        for name, sync_no in metrics.items()
        if api[name].replaced and sync_no is not None
    }


def _filter_incremental_records(
    rows: DataFrame, timeline: DataFrame, api: Api, cursor_rule: CursorRule
) -> DataFrame:
    """Return records with a non-null key that are within the cursor bound or whose feed has no cursor."""
    valid_timeline = timeline.filter("NOT failed") if api.all_or_nothing else timeline
    joined = skew_join(
        rows.filter("record_key IS NOT NULL"),
        valid_timeline,
        ["feed", *api.scope, "sync_no"],
    )
    return joined.filter(
        api.has(lambda feed: not feed.cursor) | cursor_rule.is_due()
    ).select(rows.columns)


def _select_records_to_load(
    rows: DataFrame,
    incremental_records: DataFrame,
    api: Api,
    full_refresh_syncs: dict[str, int],
) -> DataFrame:
    """Select the incremental records, their child records and the last complete sync of each full-refresh feed."""
    keyed_records = rows.filter("record_key IS NOT NULL")
    feed_name = F.col("feed")
    record_dfs = [
        incremental_records.filter(
            api.has(lambda feed: not feed.parent and not feed.replaced)
        )
    ]
    for child in (feed for feed in api.feeds if feed.parent):
        join_keys = ["sync_no", child.parent_column]
        parent_keys = (
            incremental_records.filter(feed_name == child.parent)
            .select("sync_no", "record_key")
            .toDF(*join_keys)
            .distinct()
        )
        # Staging lets Spark know the size of the parent keys, which often avoids shuffling the wide child rows.
        record_dfs.append(
            skew_join(
                keyed_records.filter(feed_name == child.name),
                stage(parent_keys, "parents"),
                join_keys,
                "left_semi",
            )
        )
    if full_refresh_syncs:
        is_last_complete_sync = feed_name.isin(*full_refresh_syncs) & (
            F.col("sync_no") == case_when(feed_name, full_refresh_syncs)
        )
        record_dfs.append(rows.filter(is_last_complete_sync & F.isnotnull("record")))
    return union_all(record_dfs)


def _write_errors(
    rows: DataFrame, timeline: DataFrame, api: Api, errors: Table
) -> None:
    """Write failed pages, records with no key and listings truncated by the API to the errors table.

    Existing errors for the same syncs are replaced, since a page may have landed after the previous run.
    """
    source_columns = ["sync_no", *responses.PAGE_KEY, *api.context, "response_id"]
    response_rows = responses.collapse_to_responses(rows)
    failed_pages = responses.get_failed_pages(response_rows, api.context).selectExpr(
        *source_columns, "last_reason AS problem", "last_status AS http_status"
    )
    data_errors = (
        rows.filter(api.has(lambda feed: not feed.replaced))
        .filter("record_key IS NULL AND list_index IS NOT NULL AND record IS NOT NULL")
        .selectExpr(
            *source_columns,
            "'no_key' AS problem",
            "list_index",
            "to_json(record) AS record",
        )
    )
    if "truncated" in rows.columns:
        truncated = response_rows.filter("truncated IS NOT NULL")
        data_errors = union_all(
            [
                data_errors,
                truncated.selectExpr(
                    *source_columns, "'truncated' AS problem", "truncated AS record"
                ),
            ]
        )
    tombstones = (
        timeline.select(*_FEED_SYNC_KEYS, F.lit(True).alias(REMOVED))
        .dropna()
        .distinct()
    )
    staged_errors = stage(
        union_all([failed_pages, data_errors.distinct(), tombstones]), "errors"
    )
    errors.merge(
        staged_errors, MergeRule(_FEED_SYNC_KEYS, whole_groups=True), reduced=True
    )
