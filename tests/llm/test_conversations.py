"""Tests for conversation repair. All chat turns are synthetic test data."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import turn_edits
from tablesync.llm.conversations import (
    RepairOptions,
    summarize_conversations,
    repair_conversations,
    explode_repaired_turns,
)
from tablesync.llm.turn_edits import BlockTables, EditCosts
from tablesync.session import create_metadata_df
from tests.compare import assert_same_rows
from tests.llm import plain_repair

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
SENTENCE_ENDINGS = [".", "!", "?", ". \n\v", ".", ".", "", ".\xa0", "…"]


def create_turns_df(spark, rows):
    return create_metadata_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def generate_random_turns(conv_id, count: int) -> list[tuple]:
    rng = Random(f"{conv_id}")

    def generate_turn_text() -> str | None:
        typical_text = f"line {rng.randrange(2 * count)}{rng.choice(SENTENCE_ENDINGS)}"
        return rng.choice([*[typical_text] * 12, "Yes.", "Yes.", "", " \t\f\r", None])

    turn_numbers = [None, *range(-2, 2 * count)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), generate_turn_text())
        for _ in range(count)
    ]


def test_block_lookups_match_reference_on_all_short_conversations():
    roles = ["system", "user", "assistant", "tool"]
    sequences = [
        sequence for length in range(5) for sequence in product(range(9), repeat=length)
    ]
    sequences += [
        tuple(Random(seed).choices(range(9), k=5 + seed % 30)) for seed in range(500)
    ]
    lengths = np.array(list(map(len, sequences)))
    zeros = np.zeros(len(sequences), int)
    trace = BlockTables(EditCosts()).trace(
        np.concatenate(sequences).astype(int), lengths, zeros, zeros
    )
    moves = iter(trace.move)
    for sequence, cost, state in zip(sequences, trace.cost, trace.last_state):
        turns = [
            (0, roles[symbol % 4], [f"{i}.", f"{i}", ""][symbol // 4])
            for i, symbol in enumerate(sequence)
        ]
        closing_inserts = turn_edits.CLOSING_INSERTS[state]
        audit = (
            "".join(turn_edits.MOVES[next(moves)] for _ in sequence)
            + "I" * closing_inserts
        )
        assert (cost + 3 * closing_inserts, audit) == plain_repair.find_min_cost_edits(
            turns, EditCosts()
        )[:2]


def test_repair_returns_expected_messages_and_metrics(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And now"),
    ]
    (row,) = repair_conversations(
        create_turns_df(spark, [(1, 2 * n, *turn) for n, turn in enumerate(turns)])
    ).collect()
    assert (
        row.audit,
        row.cost,
        row.gaps,
        row.duplicate,
        row.truncated,
        row.illegal,
    ) == ("KKDRD", 11, 4, 1, 1, 3)
    assert list(map(tuple, row.messages)) == [*turns[:2], ("assistant", "Hello.")]


@pytest.mark.parametrize(
    "options",
    [
        RepairOptions(),
        RepairOptions(part_turns=5),
        RepairOptions(EditCosts(5, 2, 1, 4), part_turns=16),
    ],
    ids=["whole", "in-parts", "other-costs"],
)
def test_random_conversations_and_edge_cases_match_reference(spark, options):
    rows = [
        row
        for conv_id in range(150)
        for row in generate_random_turns(conv_id, 1 + conv_id % 14)
    ]
    rows += [
        *generate_random_turns(None, 400),
        *rows[:30],
        *[(500, 1, "user", "Again.")] * 40,
        *[(501, None, None, None)] * 20,
    ]
    rows += [(502, 0, "user", "long " * 300_000), (502, 2**62, "assistant", "Well.")]
    turns_df = create_turns_df(spark, rows).withColumns(
        dict.fromkeys(["part", "audit", "conversation", "a.b"], F.lit("mine"))
    )
    parts_df = repair_conversations(turns_df, options)
    assert_same_rows(
        summarize_conversations(parts_df),
        plain_repair.build_reports(rows, options.costs),
    )
    assert parts_df.filter("conv_id IS NULL").count() == -(-400 // options.part_turns)


def test_repaired_turns_alternate_without_gaps_and_match_reference_digest(spark):
    rows = [
        row
        for conv_id in range(30)
        for row in generate_random_turns(conv_id, 1 + conv_id)
    ]
    rows += [*generate_random_turns(None, 100), (501, None, None, None)]
    turns = explode_repaired_turns(
        repair_conversations(create_turns_df(spark, rows), RepairOptions(part_turns=16))
    ).collect()
    for conv_id, *_, digest in plain_repair.build_reports(rows, EditCosts()):
        conv_turns = sorted(turn[1:] for turn in turns if turn.conv_id == conv_id)
        assert [turn_number for turn_number, _, _ in conv_turns] == list(
            range(len(conv_turns))
        )
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in conv_turns))
        assert (
            sha256(
                "\n".join(f"{role}:{text}" for _, role, text in conv_turns).encode()
            ).hexdigest()
            == digest
        )


def test_empty_input_returns_no_rows(spark):
    parts_df = repair_conversations(create_turns_df(spark, []))
    assert (
        summarize_conversations(parts_df).collect()
        == explode_repaired_turns(parts_df).collect()
        == []
    )
