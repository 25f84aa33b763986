"""Replication targets: one typed table per source table, for either source database."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.errors import ConfigurationError, SelectionError
from tablesync.functions.cells import unchanged_columns
from tablesync.functions.globs import Globs
from tablesync.functions.sql import literal, quote
from tablesync.operators.evolve import conform_to_schema, union_all, widen_to_schema
from tablesync.operators.inherited import fill_unchanged_columns
from tablesync.operators.merge import REMOVED
from tablesync.operators.routing import (
    ROUTE,
    ChangeBatch,
    TableChanges,
    route,
    build_route_name,
)
from tablesync.operators.typed import (
    TableTypes,
    resolve_column_names,
    find_uncastable_cells,
)
from tablesync.operators.unchanged import fill_latest_images
from tablesync.plans.histories import log_order_merge_rule, resolve_pending_key_changes
from tablesync.plans.loads import WriteMode
from tablesync.session import run_concurrently
from tablesync.sinks.dataset import Dataset
from tablesync.sinks.table import Table, TableOptions, to_folder_name
from tablesync.sinks.workspace import temporary_workspace
from tablesync.sources.catalog import Catalog, TableSelection, SourceTable
from tablesync.sources.dialects import Dialect, Hints
from tablesync.sources.snapshot import (
    Snapshot,
    to_change_rows,
    export_tables,
    get_snapshot_types,
)

logger = logging.getLogger(__name__)

_ROW_IDENTITY = [
    "row_key AS _row_key",
    "op AS _op",
    "lsn AS _lsn",
    "bigint(seq) AS _seq",
]
_IS_REMOVED = f"op = 'D' AS {REMOVED}"
_QUARANTINE_SCHEMA = (
    "table_name string, _row_key string, _op string, _lsn bigint, _seq bigint, reason string, "
    "column_name string, cell_text string, _epoch int"
)


@dataclass(frozen=True)
class ReplicationConfig:
    """Table selection and write options for a replication job.

    Attributes:
        schema: The source schema.
        include: Glob patterns for tables to include; defaults to all tables.
        exclude: Glob patterns for tables to exclude.
        hints: Overrides for source column types, by table and column name.
        write_mode: May change between runs. Tables without a primary key are always append-only.
        initial_snapshots: Whether to initialise each table from its snapshot instead of starting empty.
        reset: Whether to restart with empty tables, leaving the previous ones in place.
        fill_tombstones: Whether to replace nulls in appended delete rows with placeholder values.
        dataset: The Spark catalog database in which the tables are published after each run.
    """

    schema: str
    include: Globs = None
    exclude: Globs = None
    hints: Mapping[str, Hints] = field(default_factory=dict)
    write_mode: WriteMode = WriteMode.MERGE
    initial_snapshots: bool = True
    reset: bool = False
    fill_tombstones: bool = True
    table_options: TableOptions = TableOptions()
    dataset: str | None = None

    def __post_init__(self):
        if self.write_mode not in list(WriteMode):
            raise ConfigurationError(
                f"write_mode must be {' or '.join(WriteMode)}, not {self.write_mode}"
            )

    @property
    def selection(self) -> TableSelection:
        """The source schema with its include and exclude patterns."""
        return TableSelection(self.schema, self.include, self.exclude)


class ReplayGuard(Protocol):
    """Prevents changes from being applied to a table twice.

    Tables are committed independently, so an interrupted run can leave some ahead of the job's checkpoint.
    """

    def unloaded(self, df: DataFrame, table: Table) -> DataFrame:
        """Return the change rows not yet loaded into the table."""

    def state_after(self, table: Table) -> dict:
        """Return the state to commit with this load, which `unloaded` relies on in the next run."""


class Replicas:
    """The target tables that one replication job maintains under `destination`.

    In addition to its source columns, each table has `_row_key`, `_op` (S for snapshot rows), `_lsn`, `_seq`,
    `_deleted_ts`, `_load_id` and `_row_id`. Values and rows that can't be loaded go to `quarantine`.
    A table with a key registered by `adopt` also has `_moved`, which flags inserts caused by a key change. After a
    MySQL failover, tables also have `_epoch`, which is null for the first server and precedes `_lsn` in the sort key.
    """

    def __init__(
        self,
        config: ReplicationConfig,
        destination: str,
        catalog: DataFrame,
        dialect: Dialect,
    ):
        self.spark = catalog.sparkSession
        self.config = config
        self.dialect = dialect
        self.catalog = Catalog(catalog, dialect.db_kind)
        self.sources = {
            table.name: table for table in self.catalog.discover(config.selection)
        }
        root = Table(self.spark, destination)
        if config.reset:
            root.save_state({"generation": root.state.get("generation", 1) + 1})
        self.folder = f"{destination}/generation-{root.state.get('generation', 1)}"
        self._published: dict[str, str] = {}
        self._adopted_keys: dict[str, list[str]] = {}
        registry_state = self.own_table("tables_outside_catalog").state
        self._adopted_columns: dict[str, list[dict]] = registry_state.get("columns", {})
        self._use_keys(registry_state.get("keys", {}))

    def is_selected(self) -> Column:
        """Return a predicate matching log rows of the selected tables, including tables missing from the catalog."""
        return self.config.selection.predicate() & F.isnotnull("table_name")

    def table(self, name: str | None) -> Table:
        """Return the target table for a source table."""
        return Table(
            self.spark,
            f"{self.folder}/tables/{to_folder_name(name)}",
            self.config.table_options,
        )

    def own_table(self, name: str) -> Table:
        """Return one of the job's internal tables, such as its checkpoint or quarantine table."""
        return Table(self.spark, f"{self.folder}/{name}")

    def quarantine(self) -> DataFrame:
        """Return uncastable values that were loaded as null (`unfit`) and unmerged null-key rows (`null_key`)."""
        return self.own_table("quarantined_cells").read(_QUARANTINE_SCHEMA)

    def read_all(self, columns: str, catalog_only: bool = False) -> DataFrame:
        """Union all tables, selecting `table_name` and the columns in a DDL string; missing columns are null."""
        schema = StructType.fromDDL(columns)
        unlisted_names = [] if catalog_only else self.unlisted()
        return union_all(
            self.table(name)
            .read(schema)
            .selectExpr(f"string({literal(name)}) AS table_name", "*")
            for name in dict.fromkeys([*self.sources, *unlisted_names])
        )

    def unlisted(self) -> list[str | None]:
        """Return the names of tables first discovered in the log. Those without a registered key are append-only."""
        return self.own_table("tables_outside_catalog").state.get("names", [])

    def adopt(
        self, keys: Mapping[str, list[str]], source_tables: Sequence[SourceTable] = ()
    ) -> None:
        """Register the key columns of new tables missing from the catalog, for this run and all later ones.

        `source_tables` holds any definitions from a newer catalog, which supply types the log does not specify.
        """
        self._adopted_columns |= {
            table.name: [column.asDict() for column in table.columns]
            for table in source_tables
        }
        registry = self.own_table("tables_outside_catalog")
        known_names = registry.state.get("names", [])
        known_keys = registry.state.get("keys", {})
        registry.save_state(
            {
                "names": [*known_names, *keys],
                "keys": {**known_keys, **keys},
                "columns": self._adopted_columns,
            }
        )
        self._use_keys(keys)

    def publish(self) -> None:
        """Publish the current version of each table to the configured dataset, if any."""
        if self.config.dataset:
            self._published = Dataset(self.spark, self.config.dataset).publish_folder(
                f"{self.folder}/tables"
            )

    def sql_name(self, name: str | None) -> str:
        """Return the quoted, qualified SQL identifier under which a source table was published."""
        return f"{quote(self.config.dataset)}.{quote(self._published[to_folder_name(name)])}"

    def awaits_first_snapshot(self) -> bool:
        """Return whether initial snapshots are enabled and none has been loaded yet."""
        loaded_flags = (
            self.table(name).state.get("snapshot_loaded") for name in self.sources
        )
        return self.config.initial_snapshots and not any(loaded_flags)

    def load_snapshots(self, snapshot: Snapshot | None) -> list[str]:
        """Load any pending initial snapshots and return the names of the tables loaded."""
        if not self.config.initial_snapshots:
            return []
        quarantine = self.own_table("quarantined_cells")
        validated_names = quarantine.state.get("snapshots", [])
        names_to_validate = [
            name for name in self.sources if name not in validated_names
        ]
        names_to_load = [
            name
            for name in self.sources
            if not self.table(name).state.get("snapshot_loaded")
        ]
        types_by_table = {
            name: get_snapshot_types(
                self.sources[name], self.dialect, self.config.hints.get(name)
            )
            for name in [*names_to_load, *names_to_validate]
        }
        if not types_by_table:
            return []
        if snapshot is None:
            raise SelectionError(f"No snapshot was given for {list(types_by_table)}")
        logger.info(
            "Loading the snapshots of %s: %s",
            self.config.schema,
            ", ".join(types_by_table),
        )

        def load_table(name: str) -> None:
            df = routed_df.filter(
                F.col(ROUTE)
                == build_route_name(literal(self.config.schema), literal(name))
            )
            self._write(
                self.table(name),
                name,
                types_by_table[name],
                df,
                _system_column_exprs("snapshot"),
                {"snapshot_loaded": True},
            )

        def quarantine_rejects() -> None:
            rejects_df = self._rejects(
                routed_df, {name: types_by_table[name] for name in names_to_validate}
            )
            quarantine.append(
                rejects_df, {"snapshots": validated_names + names_to_validate}
            )

        export_df = export_tables(
            snapshot,
            self.dialect.db_kind,
            [self.sources[name] for name in types_by_table],
        )
        with temporary_workspace(self.spark):
            routed_df = route(
                to_change_rows(export_df, self.catalog), "snapshot", len(types_by_table)
            )
            tasks = [partial(load_table, name) for name in names_to_load]
            run_concurrently(
                self.spark, [quarantine_rejects, *tasks] if names_to_validate else tasks
            )
        return names_to_load

    def load_changes(
        self,
        batch: ChangeBatch,
        load_id: str,
        guard: ReplayGuard,
        extra_exprs: Sequence[str] = (),
    ) -> None:
        """Write each table's change rows, adding the SQL `extra_exprs` to the standard columns."""
        if not batch.tables:
            return
        logger.info(
            "Loading %s into %d tables of %s",
            load_id,
            len(batch.tables),
            self.config.schema,
        )
        types_by_table = {
            changes.name: self._log_types(changes) for changes in batch.tables
        }
        self._remember_unlisted(list(types_by_table))

        def load_table(changes: TableChanges) -> None:
            name = changes.name
            table = self.table(changes.name)
            changes = replace(changes, rows=guard.unloaded(changes.rows, table))
            system_exprs = [
                *_system_column_exprs(load_id, has_epoch=batch.last.epoch > 0),
                *extra_exprs,
            ]
            state = guard.state_after(table)
            if name in self._adopted_keys:
                system_exprs.append("moved AS _moved")
            state["unchanged"] = sorted(
                {*changes.unchanged, *table.state.get("unchanged", [])}
            )
            if state["unchanged"] and self._merges(name):
                df = _build_complete_rows(
                    changes,
                    types_by_table[name],
                    system_exprs,
                    table,
                    state["unchanged"],
                )
                table.merge(
                    df,
                    log_order_merge_rule(df.columns),
                    state,
                    reduced=True,
                    keys=_row_keys(changes),
                )
                return
            df = changes.rows
            if changes.unchanged:
                df = df.withColumn(
                    "_unchanged",
                    F.nullif(unchanged_columns(changes.column_names()), F.array()),
                )
                system_exprs.append("_unchanged")
            if changes.has_unchanged_moves:
                system_exprs.append(
                    "if(moved AND op = 'I' AND _unchanged IS NOT NULL, previous_key, NULL) AS _moved_from"
                )
            self._write(
                table,
                name,
                types_by_table[name],
                df,
                system_exprs,
                state,
                self.config.fill_tombstones,
            )

        def quarantine_rejects() -> None:
            quarantine = self.own_table("quarantined_cells")
            rejects_df = self._rejects(
                guard.unloaded(batch.rows, quarantine), types_by_table
            )
            quarantine.append(rejects_df, guard.state_after(quarantine))

        run_concurrently(
            self.spark,
            [
                *(partial(load_table, changes) for changes in batch.tables),
                quarantine_rejects,
            ],
        )

    def _use_keys(self, keys: Mapping[str, list[str]]) -> None:
        """Apply registered keys. They override later catalog entries, whose key order could alter stored row keys."""
        key_overrides = {name: key for name, key in keys.items() if key}
        self._adopted_keys |= key_overrides
        self.catalog = self.catalog.with_keys(self.config.schema, key_overrides)

    def _merges(self, name: str | None) -> bool:
        has_key = (
            name in self._adopted_keys
            or name in self.sources
            and bool(self.sources[name].key)
        )
        return has_key and self.config.write_mode == WriteMode.MERGE

    def _log_types(self, changes: TableChanges) -> TableTypes:
        source = self.sources.get(changes.name)
        if columns := self._adopted_columns.get(changes.name):
            source = SourceTable(
                self.config.schema,
                changes.name,
                tuple(Row(**column) for column in columns),
            )
        catalog_layout = source.layout(self.dialect) if source else ()
        return TableTypes.of_log(
            changes.layouts,
            self.dialect,
            self.config.hints.get(changes.name),
            catalog_layout,
        )

    def _remember_unlisted(self, names: list[str | None]) -> None:
        """Register tables created after the catalog was read, so that `read_all` includes them."""
        registry = self.own_table("tables_outside_catalog")
        known_names = registry.state.get("names", [])
        if new_names := [
            name
            for name in names
            if name not in self.sources and name not in known_names
        ]:
            registry.save_state({"names": known_names + new_names})

    def _write(
        self,
        table: Table,
        name: str | None,
        types: TableTypes,
        df: DataFrame,
        system_exprs: list[str],
        state: dict,
        fill_tombstones: bool = False,
    ) -> None:
        convert = partial(types.convert, stored=table.schema.names)
        if self._merges(name):
            typed_df = convert(
                df.filter("row_key IS NOT NULL"), *system_exprs, _IS_REMOVED
            )
            table.merge(
                typed_df,
                log_order_merge_rule([*typed_df.columns, *table.schema.names]),
                state,
            )
            return
        if self.config.write_mode == WriteMode.MERGE and not table.exists:
            logger.warning(
                "%s.%s has no primary key and is kept as a history",
                self.config.schema,
                name,
            )
        table.append(convert(df, *system_exprs, fill_tombstones=fill_tombstones), state)

    def _rejects(
        self, df: DataFrame, types_by_table: Mapping[str | None, TableTypes]
    ) -> DataFrame:
        uncastable_df = find_uncastable_cells(df, types_by_table.values()).withColumn(
            "reason", F.lit("unfit")
        )
        is_merge_table = F.col("table_name").isin(
            [name for name in types_by_table if self._merges(name)]
        )
        null_key_df = df.filter(is_merge_table & F.isnull("row_key")).withColumns(
            {"reason": F.lit("null_key"), "cell_text": F.to_json("cells")}
        )
        epoch_expr = "nullif(epoch, 0)" if "epoch" in df.columns else "int(NULL)"
        rejects_df = union_all([uncastable_df, null_key_df]).selectExpr(
            "*", *_ROW_IDENTITY, f"{epoch_expr} AS _epoch"
        )
        return conform_to_schema(rejects_df, _QUARANTINE_SCHEMA)


def _system_column_exprs(load_id: str, has_epoch: bool = False) -> list[str]:
    exprs = [
        *_ROW_IDENTITY,
        "deleted_ts AS _deleted_ts",
        f"{literal(load_id)} AS _load_id",
    ]
    if has_epoch:
        return [
            *exprs,
            "concat_ws('-', op, nullif(epoch, 0), lsn, seq) AS _row_id",
            "nullif(epoch, 0) AS _epoch",
        ]
    return [*exprs, "concat_ws('-', op, lsn, seq) AS _row_id"]


def _row_keys(changes: TableChanges) -> DataFrame:
    return changes.rows.filter("row_key IS NOT NULL").selectExpr("row_key AS _row_key")


def _build_complete_rows(
    changes: TableChanges,
    types: TableTypes,
    system_exprs: list[str],
    table: Table,
    unchanged_names: list[str],
) -> DataFrame:
    """Return the latest row per affected key, forward-filling unchanged columns from the batch or the target table."""

    def get_latest_images() -> DataFrame:
        return (
            fill_latest_images(changes)
            if changes.unchanged
            else changes.rows.filter("row_key IS NOT NULL")
        )

    def read_existing_rows() -> DataFrame:
        resolve_pending_key_changes(table)
        return table.rows_of(_row_keys(changes))

    (incoming_df, existing_df), select_exprs = run_concurrently(
        table.spark, [get_latest_images, read_existing_rows]
    ), [*system_exprs, _IS_REMOVED]
    if changes.unchanged:
        select_exprs.append("given_at AS _given_at")
    if not table.exists:
        return types.convert(incoming_df, *select_exprs)
    if changes.has_unchanged_moves:
        select_exprs.append("earlier_keys AS _earlier_keys")
    typed_df = types.convert(incoming_df, *select_exprs, stored=table.schema.names)
    schema = table.schema_with(typed_df)
    resolved_names = resolve_column_names(unchanged_names, schema.names)
    filled_df = fill_unchanged_columns(
        widen_to_schema(typed_df, schema),
        widen_to_schema(existing_df, schema).drop("_earlier_keys"),
        resolved_names,
    )
    return filled_df.drop("_unchanged", "_moved_from")
