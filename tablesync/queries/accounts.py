"""Jobs that load the accounts table from its snapshot and decoded changes, and query its history."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.expressions import typed_null
from tablesync.functions.times import timestamp_literal, to_utc_date
from tablesync.operators import history
from tablesync.operators.merge import deduplicate
from tablesync.plans import loads
from tablesync.plans.erasure import ERASED, erase_deleted
from tablesync.plans.loads import WriteMode
from tablesync.queries.common import new_table, strip_system_prefix
from tablesync.sinks.table import TableOptions
from tablesync.sources.landed import read_landed

ACCOUNTS = history.ChangeColumns(
    keys=["account_id"],
    order=["lsn", "row_seq"],
    values=["first_name", "last_name", "email", "plan_name", "balance", "notes"],
)
PERSONAL_VALUES = ["first_name", "last_name", "email", "notes"]

LOAD_CUTOFFS = ["2024-10-10", "2024-10-20"]
MERGE_PERIOD = ["2024-10-08", "2024-10-22"]
REPORTING_DATES = ["2024-10-08", "2024-10-15", "2024-10-22"]
RETENTION_HORIZON = "2024-10-22"


def _read_snapshot_and_changes(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, folder, "account_snapshot"), read_landed(
        spark, folder, "account_changes"
    )


def _split_by_cutoffs(
    rows: DataFrame, time: str, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split rows into the time ranges before, between and after the cutoff timestamps."""
    before_cutoffs = [
        F.lit(False),
        *(F.col(time) < timestamp_literal(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        rows.filter(~before_start & before_end)
        for before_start, before_end in pairwise(before_cutoffs)
    ]


def write_append(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Append all delivered changes in daily batches, then retry the last batch, which is a no-op."""
    changes = read_landed(spark, folder, "account_changes")
    load_day = to_utc_date("landed_at").cast("string")
    table = new_table(spark, "deliveries", TableOptions(file_format))
    load_ids = loads.append_loads(table, changes, load_day)
    loads.append_loads(table, changes.filter(load_day.isin(load_ids[-1:])), load_day)
    stored_changes = table.read(
        "_row_id string, _load_id string, account_id bigint, lsn bigint, row_seq int, op string, "
        "email string, balance decimal(12,2), notes string, commit_ts timestamp"
    )
    return strip_system_prefix(stored_changes)


def write_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the snapshot, then another from an extract of the current accounts."""
    snapshot, changes = _read_snapshot_and_changes(spark, folder)
    current = history.get_current_rows(
        history.build_history_entries(snapshot, changes, ACCOUNTS), ACCOUNTS
    )
    table = new_table(spark, "accounts")
    loads.full_refresh(table, snapshot, load_no=1)
    loads.full_refresh(table, current.select(snapshot.columns), load_no=2)
    return table.read()


def write_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily batches into the snapshot, ignoring deletes. Later days take precedence.

    Ranking by day first is equivalent to one merge per day, but avoids rewriting the table each time.
    """
    snapshot, changes = _read_snapshot_and_changes(spark, folder)
    order_by = ["load_day", *ACCOUNTS.order]
    snapshot_entries = history.snapshot_to_entries(
        snapshot, changes, ACCOUNTS
    ).withColumn("load_day", typed_null("date"))
    daily_changes = changes.filter("op != 'D'").withColumn(
        "load_day", to_utc_date("landed_at")
    )
    table = new_table(spark, "accounts")
    for batch in (snapshot_entries, daily_changes):
        loads.upsert(
            table,
            batch.select(*ACCOUNTS.keys, *ACCOUNTS.values, *order_by),
            ACCOUNTS.keys,
            order_by,
        )
    return table.read().select(*ACCOUNTS.keys, *ACCOUNTS.values, "lsn", "load_day")


def cdc_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge three CDC batches into a replica, handling late-arriving and duplicate changes."""
    snapshot, changes = _read_snapshot_and_changes(spark, folder)
    table = new_table(spark, "accounts")
    loads.merge_changes(
        table, history.snapshot_to_entries(snapshot, changes, ACCOUNTS), ACCOUNTS
    )
    for batch in _split_by_cutoffs(changes, "landed_at", LOAD_CUTOFFS):
        loads.merge_changes(table, batch, ACCOUNTS)
    return table.read()


def cdc_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append three CDC batches to a deduplicated history table, then replay the last batch."""
    snapshot, changes = _read_snapshot_and_changes(spark, folder)
    table = new_table(spark, "account-history")
    loads.append_history(
        table,
        history.snapshot_to_entries(snapshot, changes, ACCOUNTS),
        ACCOUNTS,
        "snapshot",
    )
    numbered_batches = list(
        enumerate(_split_by_cutoffs(changes, "landed_at", LOAD_CUTOFFS), 1)
    )
    for batch_no, batch in [*numbered_batches, numbered_batches[-1]]:
        loads.append_history(table, batch, ACCOUNTS, f"changes-{batch_no}")
    return table.read().select(
        *ACCOUNTS.keys, *ACCOUNTS.order, "op", "deleted_ts", *ACCOUNTS.values
    )


def write_mode_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Load one table in three runs: append-only, merge, and append-only again."""
    snapshot, changes = _read_snapshot_and_changes(spark, folder)
    table = new_table(spark, "accounts")
    snapshot_entries = history.snapshot_to_entries(snapshot, changes, ACCOUNTS)
    table.append(
        snapshot_entries.select(
            *ACCOUNTS.keys, *ACCOUNTS.order, history.deleted_ts(), *ACCOUNTS.values
        )
    )
    modes = [WriteMode.APPEND_ONLY, WriteMode.MERGE, WriteMode.APPEND_ONLY]
    for batch, write_mode in zip(
        _split_by_cutoffs(changes, "commit_ts", MERGE_PERIOD), modes, strict=True
    ):
        loads.load_changes(table, batch, ACCOUNTS, write_mode)
    return table.read()


def snapshot_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current accounts directly from the snapshot and change log, labeling each row with its origin."""
    current = history.get_current_rows(
        history.build_history_entries(
            *_read_snapshot_and_changes(spark, folder), ACCOUNTS
        ),
        ACCOUNTS,
    )
    origin = F.when(F.col("op") == "S", "snapshot").otherwise("log").alias("origin")
    return current.select(*ACCOUNTS.keys, *ACCOUNTS.values, "lsn", origin)


def history_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each account with its validity interval (SCD Type 2)."""
    return history.build_validity_intervals(
        *_read_snapshot_and_changes(spark, folder), ACCOUNTS
    )


def replica_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the accounts as of each reporting date."""
    states = history.states_as_of(
        history.build_history_entries(
            *_read_snapshot_and_changes(spark, folder), ACCOUNTS
        ),
        ACCOUNTS,
        REPORTING_DATES,
    )
    return states.select("as_of", *ACCOUNTS.keys, *ACCOUNTS.values, "lsn")


def net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one net change per account and day for downstream consumers."""
    return history.daily_net_changes(
        *_read_snapshot_and_changes(spark, folder), ACCOUNTS
    )


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the stored history before the retention horizon into a single base row per account."""
    table = new_table(spark, "account-history")
    table.append(
        history.build_history_entries(
            *_read_snapshot_and_changes(spark, folder), ACCOUNTS
        )
    )
    table.replace(history.compact_history(table.read(), ACCOUNTS, RETENTION_HORIZON))
    entry_columns = [*ACCOUNTS.keys, *ACCOUNTS.order, "op", "commit_ts", "is_base"]
    return table.read().select(*entry_columns, *ACCOUNTS.values)


def history_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase PII from the stored history of accounts deleted before the retention horizon."""
    snapshot, changes = _read_snapshot_and_changes(spark, folder)
    table = new_table(spark, "account-history")
    table.append(history.snapshot_to_entries(snapshot, changes, ACCOUNTS))
    table.append(
        deduplicate(changes.select(*ACCOUNTS.names, "moved_from"), ACCOUNTS.identity)
    )
    erase_deleted(table, ACCOUNTS, PERSONAL_VALUES, RETENTION_HORIZON, ["moved_from"])
    return table.read().select(
        *ACCOUNTS.keys, *ACCOUNTS.order, "op", ERASED, *ACCOUNTS.values
    )


def key_change_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each account ID change back to the account's original ID."""
    changes = read_landed(spark, folder, "account_changes")
    return history.key_lineage(changes, "account_id", "moved_from", ACCOUNTS.order)
