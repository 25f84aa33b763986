"""Converts landed PostgreSQL frames into transactions and committed changes.

A frame's meaning depends on earlier frames: the Begin of its transaction and the latest Relation of its
table. The log is range-partitioned into slices by `seq`, and the few transactions and Relations that overlap
a slice are replicated to it. Changes are then matched to both in one shuffle, regardless of transaction size
or table skew.

After a reconnect the server redelivers transactions. They are deduplicated by commit LSN: the first delivery
is kept and the others are considered *resent*.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tablesync.functions.expressions import MIN_LONG
from tablesync.functions.positions import in_range
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import get_latest_rows, deduplicate
from tablesync.operators.ordered import RunningTotal, Total, sliced_window
from tablesync.operators.slices import SLICE, Slices
from tablesync.session import collect_metadata, run_concurrently, shuffle_partitions
from tablesync.sinks.workspace import stage_measured
from tablesync.sources import pgoutput
from tablesync.sources.catalog import TABLE_ID
from tablesync.sources.dialects import LogLayouts
from tablesync.sources.pg_relations import get_distinct_layouts
from tablesync.sources.pgoutput import CHANGE_TAGS, has_tag

_BLOCK_BITS = 22
# A Relation's column flags identify the primary key only under the default replica identity.
_DEFAULT_IDENTITY = ord("d")

# The fields that a change inherits from its table's active Relation.
_RELATION_STRUCT_SQL = """struct(
    seq AS relation_seq, layout_id, relation.schema_name, relation.table_name,
    relation.columns.column_name AS column_names)"""


class FrameLog:
    """A landed PostgreSQL log: `seq` (arrival order), `lsn` and `payload`. It may contain duplicate rows.

    The constructor samples `seq` and stages the Begin, Commit and Relation frames, so that only the changes
    have to be read from the log again. `tables` is a predicate on `schema_name` and `table_name`; changes to
    other tables are dropped before any shuffle. With `after` or `until`, the log is limited to transactions
    whose commit LSN is in (`after`, `until`]. Outside their `seq` range, only earlier Relation frames are kept.
    """

    def __init__(
        self,
        frames: DataFrame,
        tables: Column | None = None,
        after: int | None = None,
        until: int | None = None,
    ):
        spark = frames.sparkSession
        self.frames = relation_source = pgoutput.tag_frames(frames)
        self.is_selected = F.lit(True) if tables is None else tables
        self._is_due = in_range(F.col("commit_lsn"), after, until)
        if after is not None or until is not None:
            first_seq, last_seq = _find_seq_bounds(
                pgoutput.decode_markers(self.frames), after, until
            )
            relation_source = relation_source.filter(F.col("seq") <= last_seq)
            self.frames = relation_source.filter(F.col("seq") >= first_seq)
        control_frames = union_all(
            [
                pgoutput.decode_markers(self.frames),
                pgoutput.decode_relations(relation_source),
            ]
        )
        sample_slices = partial(
            Slices.sample, self.frames, ["seq"], shuffle_partitions(spark)
        )
        stage_control = partial(
            stage_measured, control_frames, "control-frames", begins=F.count("xid")
        )
        self._slices, (control_frames, metrics) = run_concurrently(
            spark, [sample_slices, stage_control]
        )
        self._begin_count = metrics["begins"]
        control_frames = self._without_flood(control_frames)
        self._markers = control_frames.filter(has_tag("BC")).select(
            "seq", "lsn", "tag", "xid", "commit_ts"
        )
        self._relations = control_frames.filter(has_tag("R"))
        if tables is not None:
            self.frames = self.frames.filter(~self._is_ignored_change())

    @property
    def layouts(self) -> LogLayouts:
        """The distinct column layouts of the selected tables, keyed by layout id."""
        return {
            row.layout_id: row.columns
            for row in self._descriptions
            if row.columns is not None
        }

    @property
    def table_names(self) -> set[str]:
        """The names of the selected tables that have a Relation frame in the log."""
        return {row.table_name for row in self._descriptions if row.columns is not None}

    def primary_key(self, layout_id: str) -> list[str]:
        """Return the primary key columns of one of the `layouts`, in column order; empty if it identifies none."""
        (relation,) = (row for row in self._descriptions if row.layout_id == layout_id)
        key_columns = [
            column.column_name for column in relation.columns if column.flags == 1
        ]
        return key_columns if relation.identity == _DEFAULT_IDENTITY else []

    def transactions(self) -> DataFrame:
        """Return the complete transactions (a Begin whose next marker is a Commit), including resent ones."""
        # No transaction spans a Begin, so slices that start at one can be processed independently.
        slices = Slices.sample(
            self._markers.filter(has_tag("B")),
            ["seq"],
            self._slices.count,
            self._begin_count,
        )
        slice_window = Window.partitionBy(SLICE).orderBy("seq")
        return (
            slices.partition(slices.place(self._markers, "seq"))
            .withColumn(
                "begin",
                F.lag(F.struct("seq", "tag", "xid", "commit_ts")).over(slice_window),
            )
            .filter("tag = 'C' AND begin.tag = 'B'")
            .selectExpr(
                "begin.seq AS begin_seq",
                "seq AS commit_seq",
                "lsn AS commit_lsn",
                "begin.xid",
                "begin.commit_ts",
            )
            .filter(self._is_due)
        )

    def locate(
        self, frames: DataFrame, transactions: DataFrame | None, tables: bool = True
    ) -> DataFrame:
        """Deduplicate a subset of this log's frames by `seq` and add their transaction and table context.

        Each frame gets the columns of its enclosing transaction from `transactions` and, if `tables` is true,
        the `relation_seq`, table and layout of its active Relation. The columns are null where there is no match.
        """
        slices = self._slices
        dfs = [slices.place(self._without_flood(frames), "seq")]
        windows = {}
        if transactions is not None:
            context_rows = slices.place(
                transactions.selectExpr("begin_seq AS seq", "struct(*) AS txn"), "seq"
            )
            context_rows = slices.place(context_rows, "txn.commit_seq", "last_slice")
            dfs.append(
                context_rows.withColumn(
                    SLICE, F.explode(F.sequence(SLICE, "last_slice"))
                ).drop("last_slice")
            )
            windows["txn"] = _log_order_window(SLICE)
        if tables:
            context_rows = self._relations.selectExpr(
                "seq", "relation_id", f"{_RELATION_STRUCT_SQL} AS described"
            )
            dfs.append(slices.spread(context_rows, "relation_id", "seq"))
            windows["described"] = _log_order_window("relation_id", SLICE)

        context_columns = {
            name: _last_mark(name, window) for name, window in windows.items()
        }
        previous_seq = F.lag(F.expr("if(tag IS NULL, NULL, seq)")).over(
            next(iter(windows.values()))
        )
        enriched = (
            slices.partition(union_all(dfs))
            .withColumns({**context_columns, "frame_before": previous_seq})
            .filter("tag IS NOT NULL AND NOT seq <=> frame_before")
        )
        if transactions is not None:
            enriched = enriched.withColumn(
                "txn", F.expr("if(seq <= txn.commit_seq, txn, NULL)")
            )
        return enriched.select(
            *frames.columns, *(f"{name}.*" for name in context_columns)
        )

    def committed_changes(self) -> DataFrame:
        """Return the row changes of the deduplicated, committed transactions."""
        enriched = self.locate(
            self.frames.filter(has_tag(CHANGE_TAGS)),
            deduplicate_transactions(self.transactions()),
        )
        return to_row_changes(
            pgoutput.with_images(self._applicable(enriched)).filter("well_formed")
        )

    def committed_frames(self) -> DataFrame:
        """Return the frames of `committed_changes` with their context but no decoded cells, which is much cheaper."""
        return self._applicable(
            self.locate(
                pgoutput.filter_well_formed_changes(self.frames),
                deduplicate_transactions(self.transactions()),
            )
        )

    def stamped_changes(self) -> DataFrame:
        """Return the change frames of the deduplicated transactions, numbered within each transaction."""
        changes = pgoutput.filter_well_formed_changes(self.frames)
        enriched = self.locate(
            changes, deduplicate_transactions(self.transactions()), tables=False
        )
        change_metadata = enriched.select(
            "seq", "lsn", "xid", "commit_ts", "commit_lsn"
        )
        counts = {"change_no": RunningTotal(F.lit(1)), "txn_changes": Total(F.lit(1))}
        return sliced_window(
            change_metadata.filter("commit_lsn IS NOT NULL"),
            ["commit_lsn"],
            ["seq"],
            counts,
        )

    def described_changes(self) -> DataFrame:
        """Return all well-formed change frames, committed or not, each with its active Relation."""
        return self.locate(
            pgoutput.filter_well_formed_changes(self.frames), transactions=None
        )

    def truncates(self) -> DataFrame:
        """Return the Truncate frames of the deduplicated transactions, one row per known relation they list."""
        enriched = self.locate(
            self.frames.filter(has_tag("T")),
            deduplicate_transactions(self.transactions()),
            tables=False,
        )
        exploded = self.locate(
            pgoutput.explode_truncated_relations(
                enriched.filter("commit_lsn IS NOT NULL")
            ),
            transactions=None,
        )
        return (
            exploded.filter("relation_seq IS NOT NULL")
            .filter(self.is_selected)
            .select(*TABLE_ID, "lsn", "seq")
        )

    @cached_property
    def _descriptions(self) -> list[Row]:
        """One row per distinct Relation, oldest first; `columns` is null for tables that aren't selected."""
        columns = F.when(self.is_selected, F.col("columns")).alias("columns")
        metadata_columns = [
            "first_seq",
            "relation_id",
            "layout_id",
            "table_name",
            "identity",
        ]
        layouts = get_distinct_layouts(self._relations).select(
            *metadata_columns, columns
        )
        return sorted(
            collect_metadata(layouts, "table layouts"), key=lambda row: row.first_seq
        )

    def _is_ignored_change(self) -> Column:
        selected_ids = {
            row.relation_id for row in self._descriptions if row.columns is not None
        }
        ignored_ids = sorted(
            {row.relation_id for row in self._descriptions} - selected_ids
        )
        return has_tag(CHANGE_TAGS) & F.col("relation_id").isin(ignored_ids).eqNullSafe(
            True
        )

    def _without_flood(self, frames: DataFrame) -> DataFrame:
        """Deduplicate frames only if duplicates would skew a slice.

        Otherwise the windows handle duplicates without an extra shuffle.
        """
        return (
            deduplicate(frames, ["seq", "relation_id"])
            if self._slices.has_crowded_point
            else frames
        )

    def _applicable(self, enriched: DataFrame) -> DataFrame:
        return enriched.filter(
            "commit_lsn IS NOT NULL AND relation_seq IS NOT NULL"
        ).filter(self.is_selected)


def _find_seq_bounds(
    markers: DataFrame, after: int | None, until: int | None
) -> tuple[int | None, int | None]:
    """Return inclusive `seq` bounds that cover the transactions committed in (`after`, `until`].

    The filter on `lsn` is pushed down to the scan. It includes the Commit at `after`, which nearly always gives
    a lower bound for the first Begin; earlier markers are read only when it doesn't.
    """
    seq, lsn = F.col("seq"), F.col("lsn")
    commit_seq = F.when(has_tag("C") & in_range(lsn, after, until), seq)
    range_markers = markers.filter(
        in_range(lsn, None if after is None else after - 1, until)
    )
    first_seq, first_commit_seq, last_seq = range_markers.agg(
        F.min(seq), F.min(commit_seq), F.max(commit_seq)
    ).first()
    if first_seq is not None and first_seq == first_commit_seq:
        (first_seq,) = (
            markers.filter(seq < first_seq)
            .agg(F.coalesce(F.max(seq), F.lit(first_seq)))
            .first()
        )
    return first_seq, last_seq


def get_last_commit(frames: DataFrame) -> DataFrame:
    """Return the highest commit LSN of a log's complete transactions as `lsn`, scanning its markers once.

    This is a tree aggregation over progressively larger blocks of `seq`. Each block is summarized by its leading
    Commit, whether it ends in a Begin, and its highest commit LSN so far. No group exceeds a few million rows.
    """
    summaries = pgoutput.decode_markers(pgoutput.tag_frames(frames)).selectExpr(
        f"seq ^ {MIN_LONG}L AS seq",
        "if(tag = 'C', lsn, NULL) AS opening",
        "tag = 'B' AS is_open",
        "bigint(NULL) AS lsn",
    )
    summaries = summaries.distinct()
    block_window = Window.partitionBy("block").orderBy("seq")
    for _ in range(0, 64, _BLOCK_BITS):
        completed_lsn = F.when(F.lag("is_open").over(block_window), F.col("opening"))
        summaries = (
            summaries.withColumn("block", F.shiftrightunsigned("seq", _BLOCK_BITS))
            .withColumn("lsn", F.greatest("lsn", completed_lsn))
            .groupBy("block")
            .agg(F.min_by("opening", "seq"), F.max_by("is_open", "seq"), F.max("lsn"))
            .toDF(*summaries.columns)
        )
    return summaries.select("lsn")


def _log_order_window(*partition_columns: str) -> WindowSpec:
    """Build a window in log order. Context rows have a null tag, so they sort before frames with the same `seq`."""
    return Window.partitionBy(*partition_columns).orderBy("seq", "tag")


def _last_mark(column_name: str, window: WindowSpec) -> Column:
    """Forward-fill a context column with its last non-null value at or before each frame."""
    return F.last(column_name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the first delivery of each commit LSN."""
    return get_latest_rows(transactions, ["commit_lsn"], [-F.col("begin_seq")])


def flag_resent(transactions: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Add `resent`, which is true if an earlier transaction or a row of `applied` has the same `commit_lsn`."""
    deliveries = transactions.select("commit_lsn", "begin_seq")
    if applied is not None:
        deliveries = union_all([deliveries, applied.select("commit_lsn")])
    first_seq = F.when(F.every(F.isnotnull("begin_seq")), F.min("begin_seq")).alias(
        "first_seq"
    )
    joined = skew_join(
        transactions, deliveries.groupBy("commit_lsn").agg(first_seq), ["commit_lsn"]
    )
    return joined.withColumn("resent", F.expr("NOT begin_seq <=> first_seq")).drop(
        "first_seq"
    )


def with_skip_reason(enriched: DataFrame) -> DataFrame:
    """Decode frames from `FrameLog.locate` and add `reason`: why replication skips a frame, or null.

    The frames' transactions must come from `flag_resent`. The Begin and Commit frames of each transaction's
    first delivery are no longer needed and are dropped.
    """
    is_marker = pgoutput.is_marker()
    is_relation = F.col("relation_seq") == F.col("seq")
    context_reason = (
        F.when(is_relation, None)
        .when(F.isnull("commit_lsn"), "uncommitted")
        .when(F.col("resent"), "resent")
        .when(F.isnull("relation_seq"), "no_relation")
    )
    reason = F.coalesce(
        pgoutput.defect_reason(F.col("well_formed") | is_marker | is_relation),
        context_reason,
    )
    remaining_frames = enriched.filter(~(is_marker & F.col("resent").eqNullSafe(False)))
    return pgoutput.with_images(remaining_frames).withColumn("reason", reason)


def to_row_changes(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Project frames with context and row images to the `tablesync.operators.changes` schema, plus `commit_lsn`."""
    return decoded.selectExpr(
        *TABLE_ID,
        "layout_id",
        "column_names",
        "tag AS op",
        "lsn",
        "seq",
        "commit_lsn",
        "commit_ts AS changed_at",
        "old_cells",
        "old_unchanged",
        "new_cells",
        "new_unchanged",
        *extra_columns,
    )
