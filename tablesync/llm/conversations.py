"""Detect structural errors in chat conversations and repair them with minimum-cost edits.

A turn is a row with `conv_id`, an integer `turn`, `role` and `text`. Conversations are split into parts with a bounded
number of turns, and nearly all fit in a single part. The parts of a longer conversation are repaired in separate tasks,
after a backward scan computes each part's remaining costs and a forward scan computes its initial state. The search
itself transfers only one symbol per turn out of the JVM; see `tablesync.llm.turn_edits`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.functions.expressions import integer_divide
from tablesync.llm import turn_edits as edits
from tablesync.llm.arrays import lengths_to_bounds, lists
from tablesync.llm.corpus import materialised
from tablesync.llm.ranks import with_group_rank
from tablesync.llm.turn_edits import BlockTables, EditCosts
from tablesync.operators.joins import skew_join
from tablesync.sinks.workspace import stage, stage_measured

FAULT_TYPES = ["blank", "duplicate", "truncated"]
COUNT_COLUMNS = ["gaps", *FAULT_TYPES, "illegal", "cost"]

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = [".", "!", "?"]
# Allowed pairs of consecutive roles, by initial.
_VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]

_TURN_ORDER = ["turn", "role", "text"]
_PART_KEY = ["conversation", "part"]
_TRACE_SCHEMA = (
    "struct<move: array<int>, state: array<int>, cost: long, last_state: int>"
)


@dataclass(frozen=True)
class RepairOptions:
    """The edit `costs` and the maximum number of turns per conversation part."""

    costs: EditCosts = EditCosts()
    part_turns: int = 512

    def __post_init__(self):
        if self.part_turns < 2:
            raise ValueError("part_turns must be at least 2")


@materialised
def repair_conversations(
    turns: DataFrame, options: RepairOptions = RepairOptions()
) -> DataFrame:
    """Return the repaired `messages` of each `conv_id`, with one row per `part` (`part_count` in total).

    Each row also has an `audit` string with one letter per edit (Keep, Rerole, Delete, Insert), its `cost`, and counts
    of `gaps` in the turn numbers, `illegal` role transitions, and faulty turns. A turn counts under the first fault
    that applies: `blank`, `duplicate` (same role and text as an earlier turn) or `truncated` (no sentence-ending
    punctuation). Blank and duplicate turns are always deleted, and inserted turns have empty text. Cost ties are
    broken by choosing the alphabetically first audit.

    Turns are ordered by number (nulls first), then role and text. Roles are identified by their first letter. A null
    role or text is treated as empty, turns with a null id form one conversation, and repeated rows count as duplicates.
    Texts and conversations may have any length. Other columns are ignored, and empty input produces empty output.
    """
    tables = BlockTables(options.costs)
    turns_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    oversized_ids = (
        turns_df.groupBy("conversation")
        .count()
        .where(F.col("count") > options.part_turns)
        .drop("count")
    )
    oversized_ids, metrics = stage_measured(
        oversized_ids, "long-conversations", count=F.count("*")
    )
    parts = _build_single_parts(
        skew_join(turns_df, oversized_ids, ["conversation"], "left_anti")
    )
    if metrics["count"]:
        oversized_turns = skew_join(
            turns_df, oversized_ids, ["conversation"], "left_semi"
        )
        parts = parts.unionByName(
            _split_into_linked_parts(oversized_turns, tables, options.part_turns)
        )
    return _repair_parts(parts, tables, options.costs)


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into rows of `conv_id`, `turn`, `role` and `text`.

    Turns are numbered consecutively from 0; for long conversations, numbering is distributed across tasks. A
    conversation whose turns were all deleted produces no rows.
    """
    messages = parts.select(
        "conv_id",
        "part",
        "part_count",
        F.posexplode("messages").alias("place", "message"),
    )
    single_part = messages.where("part_count = 1").selectExpr(
        "conv_id", "bigint(place) AS turn", "message.*"
    )
    multi_part = messages.where("part_count > 1").withColumn(
        "conversation", F.struct("conv_id")
    )
    return single_part.union(
        with_group_rank(multi_part, "conversation", ["part", "place"]).select(
            "conv_id", "position", "message.*"
        )
    )


def summarize_conversations(parts: DataFrame) -> DataFrame:
    """Aggregate the parts of each `conv_id` into its total counts, full `audit` and `repaired_sha256`.

    The digest covers the messages formatted as `role:text` lines. Partial digests cannot be merged, so the parts of a
    long conversation are streamed through a single task, which keeps only their audit strings in memory.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message["role"], message["text"])
    )
    transcripts = parts.withColumn(
        "transcript", F.array_join(lines, "\n").cast("binary")
    )
    single_part = transcripts.where("part_count = 1").withColumn(
        "repaired_sha256", F.sha2("transcript", 256)
    )
    multi_part = transcripts.where("part_count > 1").withColumn(
        "conversation", F.struct("conv_id")
    )
    counts = multi_part.groupBy("conversation", "conv_id").agg(
        *(F.try_sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    columns = ["conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"]
    return single_part.select(columns).union(
        counts.join(_compute_incremental_digests(multi_part), "conversation").select(
            columns
        )
    )


def _build_single_parts(turns_df: DataFrame) -> DataFrame:
    """Build one part per conversation with a single shuffle."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    part_columns = {
        "part": F.expr("0L"),
        "part_count": F.expr("1L"),
        "is_repeat": F.row_number().over(duplicate_window) > 1,
    }
    boundary_columns = {
        "previous": F.lit(None).cast("struct<turn: long, role: string>"),
        "last_vector": F.lit(edits.AT_END),
        "first_state": F.lit(edits.START),
    }
    return _aggregate_parts(
        turns_df.repartition("conversation").withColumns(part_columns)
    ).withColumns(boundary_columns)


def _split_into_linked_parts(
    turns_df: DataFrame, tables: BlockTables, part_size: int
) -> DataFrame:
    """Build parts of up to `part_size` turns, each with its preceding turn, trailing cost vector and initial state."""
    ranked_turns = with_group_rank(turns_df, "conversation", _TURN_ORDER)
    ranked_turns = ranked_turns.withColumn("digest", F.unhex(F.sha2("text", 256)))
    dedup_key = ["conversation", "role", "digest"]
    part_columns = {
        "part": integer_divide("position", part_size),
        "part_count": integer_divide(F.col("width") + part_size - 1, part_size),
        "is_repeat": F.col("position") > F.col("first"),
    }
    first_positions = ranked_turns.groupBy(dedup_key).agg(
        F.min("position").alias("first")
    )
    parts = stage(
        _aggregate_parts(
            skew_join(ranked_turns, first_positions, dedup_key).withColumns(
                part_columns
            )
        ),
        "parts",
    )

    @F.arrow_udf("array<int>")
    def compute_vector_map(symbols: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            tables.vector_maps(*_flatten_with_lengths(symbols))
        )

    @F.arrow_udf("array<int>")
    def compute_state_map(symbols: pa.Array, last_vectors: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            tables.state_maps(*_flatten_with_lengths(symbols), last_vectors.to_numpy())
        )

    backward_steps = parts.select(
        "conversation",
        (-F.col("part")).alias("step"),
        compute_vector_map("symbols").alias("map"),
    )
    vectors = _scan(backward_steps, edits.AT_END, part_size).selectExpr(
        "conversation", "-step AS part", "value AS last_vector"
    )
    forward_steps = parts.join(vectors, _PART_KEY).select(
        "conversation",
        F.col("part").alias("step"),
        compute_state_map("symbols", "last_vector").alias("map"),
    )
    states = _scan(forward_steps, edits.START, part_size).selectExpr(
        "conversation", "step AS part", "value AS first_state"
    )
    previous_turns = parts.selectExpr(
        "conversation",
        "part + 1 AS part",
        "struct(element_at(turns.turn, -1) AS turn, element_at(turns.role, -1) AS role) AS previous",
    )
    return parts.join(
        vectors.join(states, _PART_KEY).join(previous_turns, _PART_KEY, "left"),
        _PART_KEY,
    )


def _aggregate_parts(turns_df: DataFrame) -> DataFrame:
    """Collect each part's sorted `turns`, label their faults and encode them as `symbols`."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(_SENTENCE_ENDS), "truncated")
    )
    turn = F.struct(*_TURN_ORDER, "is_repeat", fault.alias("fault"))

    def encode_turn(turn: Column) -> Column:
        role_position = F.array_position(
            F.lit(list(edits.ROLE_INITIALS)), _role_initial(turn)
        ).cast("int")
        role = F.when(role_position > 0, role_position - 1).otherwise(edits.OTHER_ROLE)
        usable_symbol = F.when(turn["fault"].isNull(), role).when(
            turn["fault"] == "truncated", role + edits.TRUNCATED
        )
        return usable_symbol.otherwise(edits.UNUSABLE)

    parts = turns_df.groupBy(*_PART_KEY, "part_count").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return parts.withColumn("symbols", F.transform("turns", encode_turn))


def _scan(steps: DataFrame, initial_value: int, fan_in: int) -> DataFrame:
    """Run an exclusive prefix scan per conversation, returning the `value` before each `step` applies `map[value]`.

    The maps of `fan_in` adjacent steps are composed recursively, so no group holds more than `fan_in` maps.
    """
    groups = steps.groupBy(
        "conversation", integer_divide("step", fan_in).alias("group")
    )
    groups = groups.agg(
        F.sort_array(F.collect_list(F.struct("step", "map"))).alias("members")
    )
    groups, metrics = stage_measured(
        groups, "maps", has_many=F.some(F.col("group") != 0)
    )
    seeded_groups = groups.withColumn("value", F.lit(initial_value))
    if metrics["has_many"]:
        identity_expr = "sequence(0, size(members[0].map) - 1)"
        composed_expr = f"aggregate(members.map, {identity_expr}, (reached, map) -> transform(reached, value -> map[value]))"
        parent_scan = _scan(
            groups.selectExpr(
                "conversation", "group AS step", f"{composed_expr} AS map"
            ),
            initial_value,
            fan_in,
        )
        seeded_groups = groups.join(
            parent_scan.withColumnRenamed("step", "group"), ["conversation", "group"]
        )
    values_expr = "aggregate(members.map, array(value), (seen, map) -> array_append(seen, map[element_at(seen, -1)]))"
    step_values = seeded_groups.selectExpr(
        "conversation",
        f"inline(arrays_zip(members.step, {values_expr})) AS (step, value)",
    )
    return step_values.where("step IS NOT NULL")


def _repair_parts(parts: DataFrame, tables: BlockTables, costs: EditCosts) -> DataFrame:
    @F.arrow_udf(_TRACE_SCHEMA)
    def trace_edits(
        symbols: pa.Array, last_vectors: pa.Array, first_states: pa.Array
    ) -> pa.Array:
        symbols, lengths = _flatten_with_lengths(symbols)
        trace = tables.trace(
            symbols, lengths, last_vectors.to_numpy(), first_states.to_numpy()
        )
        per_turn_arrays = (
            lists(lengths_to_bounds(lengths), values.astype(np.int32))
            for values in (trace.move, trace.state)
        )
        field_names = ["move", "state", "cost", "last_state"]
        return pa.StructArray.from_arrays(
            [*per_turn_arrays, trace.cost, trace.last_state], field_names
        )

    def build_message(state: Column, text: Column) -> Column:
        return F.struct(
            F.lit(edits.EXPECTED_ROLE)[state].alias("role"), text.alias("text")
        )

    def build_message_pair(state: Column, text: Column) -> Column:
        return F.array(
            build_message(state, F.lit("")),
            build_message(F.lit(edits.NEXT_STATE)[state], text),
        )

    def apply_edit(turn: Column, index: Column) -> Column:
        move = F.lit(edits.MOVES)[F.col("trace.move")[index]]
        state = F.col("trace.state")[index]
        original_message = F.struct(
            turn["role"].alias("role"), turn["text"].alias("text")
        )
        return (
            F.when(move == "K", F.array(original_message))
            .when(move == "R", F.array(build_message(state, turn["text"])))
            .when(
                move == "IK", F.array(build_message(state, F.lit("")), original_message)
            )
            .when(move == "IR", build_message_pair(state, turn["text"]))
            .otherwise(F.array())
        )

    last_state = F.col("trace.last_state")
    is_last_part = F.col("part") + 1 == F.col("part_count")
    closing_inserts = F.when(
        is_last_part, F.lit(edits.CLOSING_INSERTS)[last_state]
    ).otherwise(0)
    edit_codes = F.array_join(
        F.transform("trace.move", lambda move: F.lit(edits.MOVES)[move]), ""
    )
    messages = F.flatten(F.transform("turns", apply_edit)), F.slice(
        build_message_pair(last_state, F.lit("")), 1, closing_inserts
    )
    return parts.withColumn(
        "trace", trace_edits("symbols", "last_vector", "first_state")
    ).select(
        "conversation.conv_id",
        "part",
        "part_count",
        *(
            count.try_cast("long").alias(name)
            for name, count in _count_faults().items()
        ),
        (F.col("trace.cost") + closing_inserts * costs.insert).alias("cost"),
        F.concat(edit_codes, F.repeat(F.lit("I"), closing_inserts)).alias("audit"),
        F.concat(*messages).alias("messages"),
    )


def _count_faults() -> dict[str, Column]:
    """Build expressions that count the faults in a part's `turns`, including the transition from the `previous` turn."""

    def count_turns_with(fault: str) -> Column:
        return F.size(F.filter("turns.fault", lambda turn_fault: turn_fault == fault))

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        previous_role = F.when(index == 0, _role_initial(F.col("previous"))).otherwise(
            _role_initial(F.get("turns", index - 1))
        )
        return ~F.concat(previous_role, _role_initial(turn)).isin(
            _VALID_ROLE_TRANSITIONS
        )

    turn_numbers = F.array_distinct(
        F.array_compact(F.array_prepend("turns.turn", F.col("previous.turn")))
    )
    expected_count = (
        F.array_max(turn_numbers).cast("decimal(20)") - F.array_min(turn_numbers) + 1
    )
    return {
        "gaps": F.zeroifnull(expected_count - F.size(turn_numbers)),
        **{fault: count_turns_with(fault) for fault in FAULT_TYPES},
        "illegal": F.size(F.filter("turns", is_illegal_transition)),
    }


def _compute_incremental_digests(parts: DataFrame) -> DataFrame:
    schema = StructType(
        [
            parts.schema["conversation"],
            *StructType.fromDDL("audit string, repaired_sha256 string"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, conversation_parts in groupby(
            rows, itemgetter("conversation")
        ):
            audits, digest, separator = [], sha256(), b""
            for part in conversation_parts:
                audits.append(part["audit"])
                if part["transcript"]:
                    digest.update(separator + part["transcript"])
                    separator = b"\n"
            summary = {
                "conversation": conversation,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([summary], arrow_schema)

    sorted_parts = (
        parts.select(*_PART_KEY, "audit", "transcript")
        .repartition("conversation")
        .sortWithinPartitions(_PART_KEY)
    )
    return sorted_parts.mapInArrow(hash_parts, schema)


def _role_initial(turn: Column) -> Column:
    return F.left(turn["role"], F.lit(1))


def _flatten_with_lengths(symbols: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return symbols.flatten().to_numpy(), symbols.value_lengths().to_numpy()


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
