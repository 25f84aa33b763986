"""Command-line interface with one subcommand per job, for use with a scheduler or `spark-submit`.

Secrets are read from the TABLESYNC_SECRET environment variable so that they never appear in a process list.
"""

import argparse
import inspect
import logging
import os
import re
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablesync.errors import ConfigurationError, TableSyncError
from tablesync.functions.times import EPOCH
from tablesync.plans.extracts import refresh_from_extracts
from tablesync.plans.failover import replicate_failovers
from tablesync.plans.fetch import pull_github, pull_jira
from tablesync.plans.histories import read_current_rows, fold_history
from tablesync.plans.loads import WriteMode
from tablesync.plans.mysql import replicate_mysql
from tablesync.plans.postgres import replicate_postgres
from tablesync.plans.replicas import Replicas, ReplicationConfig
from tablesync.plans.request_plan import plan_github_requests
from tablesync.plans.sync import sync_github, sync_jira
from tablesync.queries import all_queries
from tablesync.session import build_session
from tablesync.sinks.dataset import Dataset
from tablesync.sinks.parts import FILE_FORMATS
from tablesync.sinks.table import Table, TableOptions
from tablesync.sinks.workspace import temporary_workspace
from tablesync.sources.dialects import MySql, Postgres
from tablesync.sources.http import Client, HttpTransport
from tablesync.sources.jdbc import (
    MYSQL_SQL,
    POSTGRES_SQL,
    Database,
    ExportedSnapshot,
    SqlFlavor,
)
from tablesync.sources.landed import (
    read_saved_cursors,
    landed_path,
    read_jira_pages,
    read_landed,
    stream_landed,
)
from tablesync.sources.snapshot import Snapshot
from tablesync.streaming.replication import (
    CatalogReader,
    stream_failovers,
    stream_mysql,
    stream_postgres,
)

SECRET_ENV_VAR = "TABLESYNC_SECRET"
_BUCKETS_HELP = "how many buckets a merged table has at least; a load rewrites only those of its keys"
_BUCKET_ROWS_HELP = (
    "the average number of rows per bucket at which their number doubles"
)
_EXPORTED_SNAPSHOT_HELP = "read all tables in the snapshot that a new replication slot holds open, and go on from there"
_FAILBACKS_HELP = "let a server that is read again win again; events must land in the order in which they were read"
_DATASET_HELP = "a database of Spark's catalog in which to publish the tables"

logger = logging.getLogger("tablesync")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"tablesync-{args.command}"),
            args,
        )
    except TableSyncError as error:
        logger.error("%s", error)
        return 1
    return 0


def _run_postgres(spark: SparkSession, args: Namespace) -> None:
    """Replicate a PostgreSQL schema from its snapshot and logical replication log."""
    config = _build_replication_config(args)
    read_catalog, snapshot = _load_catalog_and_snapshot(
        spark, args, config, POSTGRES_SQL
    )
    catalog = read_catalog()
    if args.every:
        _reject_streaming_bounds(start=args.start, end=args.end)
        replicas = Replicas(config, args.destination, catalog, Postgres())
        stream_postgres(
            _read_landed_stream(spark, args, "pg_frames"),
            replicas,
            snapshot,
            args.every,
        ).awaitTermination()
    else:
        frames = read_landed(spark, args.landed, "pg_frames")
        replicate_postgres(
            config,
            args.destination,
            catalog,
            frames,
            snapshot,
            start=args.start,
            end=args.end,
        )


def _run_mysql(spark: SparkSession, args: Namespace) -> None:
    """Replicate a MySQL schema from its snapshot and binary log."""
    config = _build_replication_config(args)
    read_catalog, snapshot = _load_catalog_and_snapshot(spark, args, config, MYSQL_SQL)
    catalog = read_catalog()
    if args.every:
        _reject_streaming_bounds(end=args.end)
        replicas = Replicas(config, args.destination, catalog, MySql(args.capture_zone))
        events = _read_landed_stream(spark, args, "binlog_events")
        stream = stream_mysql(
            events,
            replicas,
            snapshot,
            args.every,
            args.start,
            read_catalog,
            args.start_gtid_set,
        )
        stream.awaitTermination()
    else:
        events = read_landed(spark, args.landed, "binlog_events")
        bounds = {
            "start": args.start,
            "start_gtid_set": args.start_gtid_set,
            "end": args.end,
        }
        replicate_mysql(
            config,
            args.destination,
            catalog,
            events,
            snapshot,
            capture_zone=args.capture_zone,
            **bounds,
        )


def _run_mysql_failover(spark: SparkSession, args: Namespace) -> None:
    """Replicate a MySQL schema across failovers, using events tagged with their source server."""
    config = _build_replication_config(args)
    read_catalog, snapshot = _load_catalog_and_snapshot(spark, args, config, MYSQL_SQL)
    settings = {"start_gtid_set": args.start_gtid_set, "failbacks": args.failbacks}
    if args.every:
        replicas = Replicas(
            config, args.destination, read_catalog(), MySql(args.capture_zone)
        )
        events = _read_landed_stream(spark, args, "failover_events")
        stream = stream_failovers(
            events,
            replicas,
            snapshot,
            args.every,
            read_catalog=read_catalog,
            **settings,
        )
        stream.awaitTermination()
    else:
        events = read_landed(spark, args.landed, "failover_events")
        settings["capture_zone"] = args.capture_zone
        replicate_failovers(
            config, args.destination, read_catalog(), events, snapshot, **settings
        )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Fully refresh the tables of a PostgreSQL schema from their latest complete extracts."""
    table_names = "source_catalog", "extract_files", "extract_rows"
    catalog, files, rows = (
        read_landed(spark, args.landed, name) for name in table_names
    )
    replicas = Replicas(
        ReplicationConfig(args.schema, dataset=args.dataset),
        args.destination,
        catalog,
        Postgres(),
    )
    logger.info(
        "Replaced %s",
        ", ".join(refresh_from_extracts(replicas, files, rows)) or "nothing",
    )


def _run_github(spark: SparkSession, args: Namespace) -> None:
    """Sync repositories, commits, workflow runs, their jobs and pull requests."""
    settings = _get_sync_settings(args) | {"lookback_days": args.lookback_days}
    if args.org:
        pull_github(
            spark,
            args.org,
            _client(args, HttpTransport.bearer(_get_secret())),
            args.destination,
            **settings,
        )
    else:
        sync_github(
            read_landed(spark, args.landed, "github_pages"),
            args.destination,
            **settings,
        )


def _run_github_plan(spark: SparkSession, args: Namespace) -> None:
    """Write the initial requests for the next GitHub sync, along with their retry settings."""
    pages = read_landed(spark, args.landed, "github_pages")
    cursors = read_saved_cursors(spark, args.landed)
    sync_window = {"start_date": args.start_date, "lookback_days": args.lookback_days}
    plan_github_requests(
        pages, cursors, args.destination, **sync_window, **_get_retry_settings(args)
    )


def _run_jira(spark: SparkSession, args: Namespace) -> None:
    """Sync issues, their changelogs and the field, status and user lookups."""
    if args.subdomain:
        if not args.email:
            raise ConfigurationError("--subdomain needs --email")
        client = _client(args, HttpTransport.basic(args.email, _get_secret()))
        pull_jira(
            spark,
            args.subdomain,
            client,
            args.destination,
            zone=args.zone,
            **_get_sync_settings(args),
        )
    else:
        sync_jira(
            read_jira_pages(spark, args.landed),
            args.destination,
            **_get_sync_settings(args),
        )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a folder of landed tables."""
    query = all_queries()[args.name]
    if args.side_tables:
        if "side_tables" not in inspect.signature(query).parameters:
            raise ConfigurationError(f"{args.name} writes no side tables")
        query = partial(query, side_tables=args.side_tables)
    with temporary_workspace(spark):
        _write_or_show(query(spark, args.landed), args.output)


def _run_read(spark: SparkSession, args: Namespace) -> None:
    """Show a destination table, or export its rows as plain Parquet."""
    table = Table(spark, args.table)
    with temporary_workspace(spark):
        _write_or_show(
            read_current_rows(table) if args.current else table.read(), args.output
        )


def _run_fold(spark: SparkSession, args: Namespace) -> None:
    """Compact a replicated table's change history into a replica, without a new snapshot."""
    fold_history(Table(spark, args.table, _build_table_options(args)))


def _build_table_options(args: Namespace) -> TableOptions:
    return TableOptions(
        args.file_format, buckets=args.buckets, bucket_rows=args.bucket_rows
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register a folder's tables in the Spark catalog without reloading them."""
    for name in (
        Dataset(spark, args.dataset)
        .publish_folder(args.tables, args.forget_replaced)
        .values()
    ):
        print(f"{args.dataset}.{name}")


def _run_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that a table no longer needs."""
    print(*Table(spark, args.table).unused_folders(), sep="\n")


def _build_replication_config(args: Namespace) -> ReplicationConfig:
    hints = defaultdict(dict)
    for table, column, data_type in args.hint:
        hints[table][column] = data_type
    return ReplicationConfig(
        args.schema,
        include=args.include,
        exclude=args.exclude,
        hints=dict(hints),
        write_mode=WriteMode(args.write_mode),
        initial_snapshots=args.snapshots,
        reset=args.reset,
        table_options=_build_table_options(args),
        dataset=args.dataset,
    )


def _load_catalog_and_snapshot(
    spark: SparkSession, args: Namespace, config: ReplicationConfig, flavor: SqlFlavor
) -> tuple[CatalogReader, Snapshot | None]:
    exported = (
        ExportedSnapshot.parse(args.exported_snapshot)
        if getattr(args, "exported_snapshot", None)
        else None
    )
    if args.jdbc_url:
        database = Database(
            spark,
            args.jdbc_url,
            flavor,
            {"password": _get_secret()},
            args.connections,
            exported,
        )
        return partial(database.catalog, config.schema), database
    if exported:
        raise ConfigurationError("--exported-snapshot needs --jdbc-url")
    snapshot = (
        read_landed(spark, args.landed, "snapshot_rows")
        if config.initial_snapshots
        else None
    )
    return partial(read_landed, spark, args.landed, "source_catalog"), snapshot


def _read_landed_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return stream_landed(
        spark,
        landed_path(args.landed, table_name),
        table_name,
        args.max_files_per_batch,
    )


def _reject_streaming_bounds(**bounds: str | None) -> None:
    for name, value in bounds.items():
        if value is not None:
            raise ConfigurationError(
                f"--{name.replace('_', '-')} cannot be combined with --every"
            )


def _get_sync_settings(args: Namespace) -> dict:
    options = TableOptions(buckets=args.buckets, bucket_rows=args.bucket_rows)
    return {
        "start_date": args.start_date,
        "table_options": options,
        "dataset": args.dataset,
    }


def _get_retry_settings(args: Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in ("max_retries", "initial_delay", "backoff_factor", "max_delay")
    }


def _client(args: Namespace, transport: HttpTransport) -> Client:
    return Client(transport, args.max_concurrency, **_get_retry_settings(args))


def _get_secret() -> str:
    if SECRET_ENV_VAR not in os.environ:
        raise ConfigurationError(
            f"Put the password or token into the environment variable {SECRET_ENV_VAR}"
        )
    return os.environ[SECRET_ENV_VAR]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _parse_hint(text: str) -> tuple[str, ...]:
    match = re.fullmatch(r"(.+)\.([^.=]+)=(.+)", text)
    if not match:
        raise argparse.ArgumentTypeError("write a hint as table.column=type")
    return match.groups()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tablesync",
        description="Change data capture and incremental ingestion on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable[[SparkSession, Namespace], None], **kwargs
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, **kwargs
        )
        subparser.set_defaults(run=run)
        return subparser

    postgres = add_command("postgres", _run_postgres)
    _add_replication_options(postgres, "16/B374D848")
    postgres.add_argument(
        "--exported-snapshot", metavar="NAME@POSITION", help=_EXPORTED_SNAPSHOT_HELP
    )

    for name, run, position in (
        ("mysql", _run_mysql, "binlog.000003:157"),
        ("mysql-failover", _run_mysql_failover, None),
    ):
        mysql = add_command(name, run)
        _add_replication_options(mysql, position)
        mysql.add_argument(
            "--start-gtid-set",
            help="resume by transaction ids, starting from this executed set",
        )
        mysql.add_argument(
            "--capture-zone",
            default="UTC",
            help="the time zone in which TIMESTAMP cells are written",
        )
        if run is _run_mysql_failover:
            mysql.add_argument("--failbacks", action="store_true", help=_FAILBACKS_HELP)

    refresh = add_command("refresh", _run_refresh)
    refresh.add_argument(
        "--landed",
        required=True,
        help="the folder with the catalog and the landed extracts",
    )
    refresh.add_argument(
        "--destination", required=True, help="the folder for the tables"
    )
    refresh.add_argument("--schema", required=True, help="the source schema")
    refresh.add_argument("--dataset", help=_DATASET_HELP)

    github = add_command("github", _run_github)
    _add_sync_options(github, "--org", "the organisation to fetch from the live API")
    github.add_argument(
        "--lookback-days",
        type=int,
        default=1,
        help="how far before each cursor to start",
    )

    plan = add_command("github-plan", _run_github_plan)
    plan.add_argument(
        "--landed",
        required=True,
        help="the folder with the landed responses and cursors",
    )
    plan.add_argument(
        "--destination", required=True, help="the folder for the table of requests"
    )
    plan.add_argument(
        "--start-date",
        default=EPOCH,
        help="the earliest records to ask for where there is no cursor",
    )
    plan.add_argument(
        "--lookback-days",
        type=int,
        default=1,
        help="how far before each cursor to start",
    )
    _add_retry_options(plan)

    jira = add_command("jira", _run_jira)
    _add_sync_options(jira, "--subdomain", "the site to fetch from the live API")
    jira.add_argument("--email", help="the account that signs in to the live API")
    jira.add_argument("--zone", default="UTC", help="that account's time zone")

    summaries = (
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in all_queries().items()
    )
    help_kwargs = {
        "epilog": "\n".join(["jobs:", *summaries]),
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    query = add_command("query", _run_query, **help_kwargs)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the jobs below"
    )
    query.add_argument("--landed", required=True, help="the folder of landed tables")
    query.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    query.add_argument(
        "--side-tables",
        help="a folder for the error and repair tables that some jobs write",
    )

    read = add_command("read", _run_read)
    read.add_argument("table", help="the table's folder")
    read.add_argument(
        "--output",
        help="a new folder for the rows; without it the first ones are shown",
    )
    read.add_argument(
        "--current",
        action="store_true",
        help="of a replicated history, only each key's current row",
    )

    fold = add_command("fold", _run_fold)
    fold.add_argument("table", help="the table's folder")
    fold.add_argument("--file-format", choices=FILE_FORMATS, default="parquet")
    _add_bucket_options(fold)

    publish = add_command("publish", _publish)
    publish.add_argument(
        "tables",
        help="a folder of written tables, such as <destination>/generation-1/tables",
    )
    publish.add_argument("--dataset", required=True, help=_DATASET_HELP)
    publish.add_argument(
        "--forget-replaced",
        action="store_true",
        help="take replaced rows out of the catalog",
    )

    add_command("unused", _run_unused).add_argument("table", help="the table's folder")
    return parser


def _add_replication_options(
    parser: ArgumentParser, example_position: str | None
) -> None:
    add = parser.add_argument
    add(
        "--landed",
        required=True,
        help="the folder with the landed log, catalog and snapshot",
    )
    add(
        "--destination",
        required=True,
        help="the folder for the tables and the job's position",
    )
    add("--schema", required=True, help="the source schema")
    add(
        "--include",
        action="append",
        metavar="GLOB",
        help="tables to take; all by default",
    )
    add("--exclude", action="append", metavar="GLOB", help="tables to leave out")
    add(
        "--hint",
        action="append",
        type=_parse_hint,
        default=[],
        metavar="TABLE.COLUMN=TYPE",
        help="a type to use instead",
    )
    add(
        "--write-mode",
        choices=[mode.value for mode in WriteMode],
        default=WriteMode.MERGE,
    )
    add("--file-format", choices=FILE_FORMATS, default="parquet")
    _add_table_options(parser)
    add(
        "--no-snapshots",
        dest="snapshots",
        action="store_false",
        help="start every table empty",
    )
    add(
        "--reset",
        action="store_true",
        help="start again from empty tables; the old ones stay in place",
    )
    if example_position:
        add(
            "--start",
            help=f"the log position after which to start, such as {example_position}",
        )
        add("--end", help="the last log position to load in this run")
    add(
        "--jdbc-url",
        help="read the catalog and snapshot from this running database instead",
    )
    add(
        "--connections",
        type=int,
        default=16,
        help="how many connections are open at most",
    )
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running as a stream, with a batch every '1 minute' or so",
    )
    add(
        "--max-files-per-batch",
        type=int,
        help="how many landed files one batch of the stream takes at most",
    )


def _add_sync_options(parser: ArgumentParser, live_option: str, live_help: str) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landed", help="the folder with the landed responses")
    source_group.add_argument(live_option, help=live_help)
    add = parser.add_argument
    add(
        "--destination",
        required=True,
        help="the folder for the tables, the cursors and the errors",
    )
    add(
        "--start-date",
        default=EPOCH,
        help="the earliest records to load where there is no cursor yet",
    )
    _add_table_options(parser)
    add(
        "--max-concurrency",
        type=int,
        default=Client.max_concurrency,
        help="how many requests run at once",
    )
    _add_retry_options(parser)


def _add_table_options(parser: ArgumentParser) -> None:
    _add_bucket_options(parser)
    parser.add_argument("--dataset", help=_DATASET_HELP)


def _add_bucket_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--buckets", type=int, default=TableOptions.buckets, help=_BUCKETS_HELP
    )
    parser.add_argument(
        "--bucket-rows",
        type=int,
        default=TableOptions.bucket_rows,
        help=_BUCKET_ROWS_HELP,
    )


def _add_retry_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--max-retries",
        type=int,
        default=Client.max_retries,
        help="how often a failed request is repeated",
    )
    add(
        "--initial-delay",
        type=float,
        default=Client.initial_delay,
        help="the seconds before the first retry",
    )
    add(
        "--backoff-factor",
        type=float,
        default=Client.backoff_factor,
        help="how much longer each further retry waits",
    )
    add(
        "--max-delay",
        type=float,
        default=Client.max_delay,
        help="the longest wait for a retry, in seconds",
    )
