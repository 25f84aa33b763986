"""Schemas and readers for landed snapshots, logs and API responses."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions.times import parse_iso_timestamp
from tablesync.session import collect_metadata

_ACCOUNT_FIELDS = "first_name string, last_name string, email string, plan_name string, balance decimal(12,2), notes string"
_FETCH_FIELDS = "response_id bigint, fetch_id bigint, sync_no int, feed string"
_RESPONSE_FIELDS = (
    "page_ref string, attempt int, http_status int, fetched_at timestamp, body string"
)
_EVENT_FIELDS = (
    "log_file string, log_pos bigint, gtid string, event_ts bigint, event_kind string, "
    "schema_name string, table_name string, "
    "column_defs array<struct<column_name:string, field_type:string, num_precision:int, num_scale:int>>, "
    "row_images array<struct<before_cells:array<string>, after_cells:array<string>>>, landed_at timestamp"
)

SCHEMAS = {
    "account_snapshot": f"account_id bigint, {_ACCOUNT_FIELDS}",
    "account_changes": (
        f"account_id bigint, lsn bigint, row_seq int, op string, moved_from bigint, {_ACCOUNT_FIELDS}, "
        "commit_ts timestamp, landed_at timestamp"
    ),
    "source_catalog": (
        "db_kind string, schema_name string, table_name string, table_type string, column_name string, "
        "column_no int, data_type string, num_precision int, num_scale int, key_no int"
    ),
    "snapshot_rows": (
        "row_id bigint, db_kind string, schema_name string, table_name string, cells array<string>"
    ),
    "mirror_rows": "row_id bigint, load_no int, table_name string, cells array<string>",
    "pg_frames": "seq bigint, lsn bigint, payload binary, landed_at timestamp",
    "binlog_events": _EVENT_FIELDS,
    "failover_events": f"server_uuid string, {_EVENT_FIELDS}",
    "extract_files": "file_id bigint, table_name string, load_no int, extract_no int, row_count bigint",
    "extract_rows": "row_id bigint, file_id bigint, cells array<string>",
    "log_state": "state_key string, state_value string",
    "github_pages": f"{_FETCH_FIELDS}, repo string, run_id string, {_RESPONSE_FIELDS}",
    "feed_cursors": "repo string, feed string, cursor_value string",
    "jira_pages": f"{_FETCH_FIELDS}, issue_id string, {_RESPONSE_FIELDS}",
    "jira_lookup_pages": f"{_FETCH_FIELDS}, {_RESPONSE_FIELDS}",
}


def landed_path(folder: str, name: str) -> str:
    """Return the path of a landed table, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(landed_path(folder, name))


def read_jira_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses of all five Jira feeds, which land in two tables."""
    issues = read_landed(spark, folder, "jira_pages")
    lookups = read_landed(spark, folder, "jira_lookup_pages")
    return issues.unionByName(lookups, allowMissingColumns=True)


def stream_landed(
    spark: SparkSession, path: str, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `path`, oldest first, using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def read_saved_positions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Read the log positions saved in `log_state` by previous runs, keyed by `state_key`."""
    return dict(
        collect_metadata(read_landed(spark, folder, "log_state"), "saved positions")
    )


def read_saved_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `cursor` saved by previous runs for each `repo` and `feed`. Malformed values become null."""
    cursors = read_landed(spark, folder, "feed_cursors")
    return cursors.select(
        "repo", "feed", parse_iso_timestamp("cursor_value").alias("cursor")
    )
