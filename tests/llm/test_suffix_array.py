from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablesync.llm.queries import repeated_bytes
from tablesync.llm.suffix_array import (
    SubstringDedupOptions,
    remove_duplicate_spans,
    deduplicate_substrings,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    CLASHING_NAMES,
    create_documents_df,
    generate_text,
    generate_repetitive_rows,
    with_clashing_columns,
)


def test_repeated_bytes_report_matches_brute_force(spark, folder, corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned_bytes),
            span_count,
            sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, size, span_count, cleaned_bytes in brute_force.remove_repeated_substrings(
            corpus
        )
    ]
    assert_same_rows(repeated_bytes(spark, folder), expected)


@pytest.mark.parametrize(
    "options",
    [
        SubstringDedupOptions(200, task_suffixes=8),
        SubstringDedupOptions(17),
        SubstringDedupOptions(330),
    ],
)
def test_matches_brute_force_with_skewed_ranks_and_edge_cases(spark, options):
    long_text = f"{generate_text(7, 60_000)} {generate_text(7, 100)}"
    edge_case_id_rows = [
        (None, generate_text(8, 90)),
        (None, generate_text(8, 60)),
        (500, generate_text(9, 80)),
        (500, generate_text(9, 80)),
        (500, "short"),
    ]
    rows = [
        *generate_repetitive_rows(options.length),
        (501, long_text),
        *edge_case_id_rows,
    ]
    cleaned_df = remove_duplicate_spans(
        with_clashing_columns(create_documents_df(spark, rows)), options
    )
    assert_same_rows(
        cleaned_df.withColumn("spans", F.size("spans")),
        brute_force.remove_repeated_substrings(rows, options.length),
    )


def test_preserves_valid_utf8_and_drops_emptied_documents(spark):
    shared_passage = generate_text(1, 60)
    # In UTF-8, the characters before the passage share their last byte, and those after it share their first byte.
    rows = [
        (1, f"one é{shared_passage}ä two"),
        (2, f"three ũ{shared_passage}ö four"),
        (3, shared_passage + "\n"),
        (4, None),
        (5, ""),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    cleaned_df = deduplicate_substrings(documents_df)
    assert cleaned_df.columns == documents_df.columns
    expected = [(1, "one  two"), (2, "three  four"), (4, None), (5, "")]
    assert_same_rows(
        cleaned_df, [(*row, *["mine"] * len(CLASHING_NAMES)) for row in expected]
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).collect() == []
