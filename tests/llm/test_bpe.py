import base64
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.llm import bpe
from tablesync.llm.bpe import Tokenizer
from tablesync.llm.pre_tokens import SPLIT_PATTERN, split_texts
from tablesync.llm.queries import VOCABULARY_FILE, token_digests
from tablesync.session import create_metadata_df
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [*"''  \n\t\x1c\x85\xa0\u2003sStmdlreé漢7½.😀", "'re", "'ve", "'ll"]


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_report_matches_tiktoken_without_shuffle(spark, folder, corpus, encoding):
    expected = []
    for doc_id, text in corpus:
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(payload.encode()).hexdigest()
            for payload in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    report_df = token_digests(spark, folder)
    assert "Exchange" not in get_query_plan(
        report_df
    ) and "EvalPython" not in get_query_plan(report_df)
    assert_same_rows(report_df, expected)


def test_unicode_and_edge_cases_match_tiktoken_and_round_trip(spark, encoding):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s  {char}" for char in characters[start::16])
        for start in range(16)
    ]
    texts += [
        "I'll  SHE'S 12,5 <unk> <|endoftext|> ▁Āǿ\r\n\n\t x ",
        "a" * 20_001,
        " " * 3001,
        generate_text(1, 100_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *EDGE_CASE_ROWS, (None, "no id")]
    tokenizer = Tokenizer.from_rank_file(VOCABULARY_FILE)
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    decoded_table = (
        tokenizer.encode(documents_df)
        .withColumn("decoded", tokenizer.decode("token_ids"))
        .toArrow()
    )
    assert tokenizer.round_trip(documents_df).toArrow().equals(decoded_table)
    results = decoded_table.to_pylist()
    assert [result["doc_id"] for result in results] == [doc_id for doc_id, _ in rows]
    mismatched_ids = [
        doc_id
        for result, (doc_id, text) in zip(results, rows)
        if result["token_ids"] != encoding.encode_ordinary(text or "")
        or result["decoded"] != (text or "").encode()
    ]
    assert mismatched_ids == []


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_character_class_split_matches_regex_split(texts):
    batch = pa.array(["skipped", *texts])[1:]
    assert (
        split_texts(batch).tolist()
        == split_texts(batch, f"(?:{SPLIT_PATTERN})").tolist()
    )


def test_encoding_is_independent_of_pre_token_cache_size(spark, encoding, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_REMEMBERED", 50)
    monkeypatch.setattr(bpe, "_BATCH_BYTES", 1)
    rows = list(
        enumerate([*(generate_text(seed % 4, 30) for seed in range(12)), " the", ""])
    )
    encoded_df = Tokenizer.from_rank_file(VOCABULARY_FILE).encode(
        create_documents_df(spark, rows)
    )
    assert encoded_df.collect() == [
        (doc_id, encoding.encode_ordinary(text)) for doc_id, text in rows
    ]


def test_pre_token_in_vocabulary_skips_merges(spark):
    tokens = [*BYTES, b"abc", b"aa"]
    encoded_df = Tokenizer(tokens).encode(
        create_documents_df(spark, [(1, "abc\nabcd\naaa")])
    )
    expected = build_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens)}
    ).encode_ordinary("abc\nabcd\naaa")
    assert encoded_df.first().token_ids == expected


def test_null_ids_decode_to_null_and_empty_input_returns_no_rows(spark):
    tokenizer = Tokenizer(BYTES)
    ids_df = create_metadata_df(
        spark, [(None,), ([104, 105],), ([104, None],), ([],)], "ids array<int>"
    )
    assert_same_rows(
        ids_df.select(tokenizer.decode("ids")), [(None,), (b"hi",), (None,), (b"",)]
    )
    assert (
        tokenizer.encode(create_documents_df(spark, []))
        .select(tokenizer.decode("token_ids"))
        .collect()
        == []
    )
    assert tokenizer.round_trip(create_documents_df(spark, [])).collect() == []


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError):
        Tokenizer(BYTES[1:])
