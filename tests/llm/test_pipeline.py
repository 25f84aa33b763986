from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesync.session import create_metadata_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)

ITEM = generate_text(1, 18)
PASSAGE = generate_text(2, 60)
LONG_TEXT = generate_text(3, 60_000)
ROWS = [
    (1, generate_text(4, 300)),
    (1, generate_text(4, 300)),
    (2, apply_random_edits(generate_text(4, 300), 1, 2)),
    (3, f"{generate_text(5, 90)} ({PASSAGE}"),
    (4, f"{PASSAGE}) {generate_text(6, 90)}"),
    (5, f"{generate_text(7, 50)} {ITEM}"),
    (6, "again and " * 40),
    (None, LONG_TEXT),
    *EDGE_CASE_ROWS,
]
EXPECTED_ROWS = [
    (1, generate_text(4, 300)),
    (3, f"{generate_text(5, 90)} ("),
    (4, f") {generate_text(6, 90)}"),
    (None, LONG_TEXT),
]
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(output_dir, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_side_tables(spark, tmp_path_factory) -> str:
    labels_df = create_metadata_df(
        spark, [(1, 1), (1, 1), (2, None), (None, 0)], "doc_id long, quality int"
    )
    benchmark_df = create_metadata_df(
        spark,
        [(None, ITEM), (None, ITEM), (1, None), (2, "")],
        "item_id long, text string",
    )
    return write_tables(
        tmp_path_factory.mktemp("side-tables"), labels=labels_df, benchmark=benchmark_df
    )


@pytest.mark.parametrize(
    "rows, survivors", [(ROWS, EXPECTED_ROWS), ([], [])], ids=["odd", "empty"]
)
def test_pipeline_applies_every_stage(spark, tmp_path, rows, survivors):
    tables = {
        "documents": with_clashing_columns(create_documents_df(spark, rows)).withColumn(
            "lang", F.lit(None).cast("string")
        ),
        "labels": create_metadata_df(
            spark, [(doc_id, 1) for doc_id, _ in rows], "doc_id long, quality int"
        ),
        "benchmark": create_metadata_df(
            spark, [(1, ITEM)] * len(rows), "item_id long, text string"
        ),
    }
    tokens_df = corpus_pipeline.run(spark, write_tables(tmp_path, **tables))
    expected = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in survivors
    ]
    assert_same_rows(
        tokens_df.filter("n_tokens > 0").select("doc_id", "decoded_sha256"), expected
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 1, 1, 2]),
        ("minhash_near_dedup", [None, 1, 2, *dict(EDGE_CASE_ROWS)]),
        ("suffix_array_dedup", [None, 2, *dict(EDGE_CASE_ROWS)]),
        ("benchmark_decontamination", [None, 1, 1, *dict(EDGE_CASE_ROWS)]),
        ("bpe_encoding", [None, 1, 1, 2, *dict(EDGE_CASE_ROWS)]),
    ],
)
def test_each_stage_handles_unfiltered_edge_case_rows(
    spark, odd_side_tables, name, kept
):
    rows = [
        (None, LONG_TEXT),
        *ROWS[:2],
        (2, f"{generate_text(7, 50)} {ITEM}"),
        *EDGE_CASE_ROWS,
    ]
    documents_df = with_clashing_columns(
        create_metadata_df(
            spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, odd_side_tables)
    assert_same_rows([(row.doc_id,) for row in result_df.collect()], zip(kept))
    assert name == "bpe_encoding" or result_df.dtypes == documents_df.dtypes


def test_recomputes_n_chars_after_substring_deduplication(spark, odd_side_tables):
    texts = [(1, f"😀é({PASSAGE}"), (2, f"{PASSAGE})"), (3, "whole")]
    rows = [
        *((doc_id, text, "en", "web", len(text)) for doc_id, text in texts),
        (4, None, "en", "web", 9),
    ]
    deduplicated_df = corpus_pipeline.deduplicate_strings(
        spark, create_metadata_df(spark, rows, DOCUMENT_SCHEMA), odd_side_tables
    )
    assert_same_rows(
        deduplicated_df.select("text", "n_chars"),
        [("😀é(", 3), (")", 1), ("whole", 5), (None, None)],
    )
