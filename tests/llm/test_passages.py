from hashlib import sha256

import pytest

from tablesync.llm.passages import PassageOptions, remove_recurring_passages
from tablesync.llm.queries import recurring_passages
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    generate_repetitive_rows,
    with_clashing_columns,
)


def test_recurring_passages_report_matches_brute_force(spark, folder, corpus):
    expected = [
        (doc_id, size, removed_count, sha256(cleaned_text.encode()).hexdigest())
        for doc_id, cleaned_text, size, removed_count in brute_force.remove_passages(
            corpus
        )
    ]
    assert_same_rows(recurring_passages(spark, folder), expected)


@pytest.mark.parametrize(
    "options",
    [
        PassageOptions(20, shard_bytes=20_000, task_phrases=12),
        PassageOptions(7),
        PassageOptions(1),
    ],
)
def test_matches_brute_force_with_many_shards_skewed_seeds_and_edge_cases(
    spark, options
):
    long_text = f"{generate_text(7, 60_000)} {generate_text(7, 100)}"
    edge_case_id_rows = [
        (None, generate_text(9, 90)),
        (500, generate_text(9, 80)),
        (500, generate_text(9, 80)),
    ]
    rows = [
        *generate_repetitive_rows(options.window),
        (501, long_text),
        *edge_case_id_rows,
    ]
    cleaned_df = remove_recurring_passages(
        with_clashing_columns(create_documents_df(spark, rows)), options
    )
    assert_same_rows(
        cleaned_df.drop("spans"), brute_force.remove_passages(rows, options.window)
    )


def test_keeps_one_copy_of_passage_when_documents_share_id(spark):
    rows = [
        (1, f"first {generate_text(1, 30)} end"),
        (1, f"second {generate_text(1, 30)} close"),
    ]
    spans = [
        row.spans
        for row in remove_recurring_passages(create_documents_df(spark, rows)).collect()
    ]
    assert sorted(spans) == [[], [(1, 31)]]


def test_handles_empty_input_and_null_text(spark):
    assert remove_recurring_passages(create_documents_df(spark, [])).collect() == []
    assert remove_recurring_passages(
        create_documents_df(spark, [(1, None)])
    ).collect() == [(1, "", 0, 0, [])]
