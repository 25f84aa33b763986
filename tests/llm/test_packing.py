import os
from collections import Counter
from itertools import accumulate, combinations_with_replacement, product
from random import Random
from zlib import crc32

import numpy as np
import pytest
import tokenizers

from tablesync.llm.packing import assemble_sequences, pack_tokens
from tablesync.llm.packing_plan import (
    PackingOptions,
    combinations,
    non_negative_least_squares,
    plan_slots,
    solve_patterns,
)
from tablesync.llm.queries import WORD_VOCABULARY_FILE, packed_pieces
from tablesync.llm.word_tokens import WordTokenizer
from tablesync.session import create_metadata_df
from tests.brute_force.tables import group_by
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def plain_tokens():
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
    )
    return lambda text: serialize_tokens(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    )


def serialize_tokens(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def create_tokens_df(spark, rows):
    return create_metadata_df(spark, rows, "doc_id long, tokens binary")


def sequence_lengths(pieces, window: int) -> list[int]:
    """Return sequence lengths, asserting that each fits the window and that IDs and offsets are contiguous."""
    sequences = group_by(
        sorted(pieces, key=lambda piece: piece.offset), lambda piece: piece.sequence_id
    )
    assert sorted(sequences) == list(range(len(sequences)))
    lengths = []
    for sequence_pieces in sequences.values():
        *offsets, length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and length <= window
        lengths.append(length)
    return lengths


def test_per_word_tokenization_matches_full_text_tokenization(spark, plain_tokens):
    rng = Random(1)
    fragments = [
        *"aZéÀß×÷ÿΣİ'.,!?=1 \t\n\v\x1c\x85\xa0̸́ ª字😀",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    texts += [
        " ".join(
            f"{chr(code_point)}. a{chr(code_point)}," for code_point in range(0x3000)
        ),
        "ab" * 50_000,
        generate_text(1, 50_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *EDGE_CASE_ROWS, (None, "no id")]
    tokens_df = WordTokenizer.from_file(WORD_VOCABULARY_FILE).encode(
        with_clashing_columns(create_documents_df(spark, rows)), 2
    )
    assert_same_rows(tokens_df, [(doc_id, plain_tokens(text)) for doc_id, text in rows])


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer.from_file("byte_bpe_50k.json")


def test_packs_every_token_exactly_once(spark, folder, corpus, plain_tokens):
    pieces = packed_pieces(spark, folder).collect()
    pieces_by_doc = group_by(sorted(pieces), lambda piece: piece.doc_id)
    assert len(pieces_by_doc) == len(corpus)
    for doc_id, text in corpus:
        tokens, doc_pieces = plain_tokens(text), pieces_by_doc[doc_id]
        assert [*(piece.start for piece in doc_pieces), len(tokens) // 4] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        for piece in doc_pieces:
            assert piece.ids_crc32 == crc32(
                tokens[4 * piece.start :][: 4 * piece.length]
            )
            assert piece.doc_tokens == len(tokens) // 4
    lengths = sequence_lengths(pieces, 4096)
    assert sum(lengths) > 0.99 * 4096 * len(lengths)


def test_combinations_enumerates_all_exact_window_fills():
    sizes = [1, 2, 3, 5, 6, 9, 12, 13]
    for depth in (1, 2, 3, 4):
        candidates = (
            combo
            for count in range(depth + 1)
            for combo in combinations_with_replacement(sizes[::-1], count)
        )
        assert sorted(combinations(sizes, 12, depth)) == sorted(
            combo for combo in candidates if sum(combo) == 12
        )


@pytest.mark.parametrize("seed", range(20))
def test_nnls_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(0, 3, (8, 5)).astype(float)
    target = rng.integers(0, 50, 5).astype(float)
    residuals = [np.linalg.norm(target)]
    for support in filter(any, product([False, True], repeat=len(vectors))):
        weights = np.linalg.lstsq(vectors[list(support)].T, target)[0]
        residuals += [np.linalg.norm(target - weights @ vectors[list(support)])] * bool(
            weights.min() >= 0
        )
    solution = non_negative_least_squares(vectors, target)
    assert solution.min() >= 0 and np.linalg.norm(
        target - solution @ vectors
    ) == pytest.approx(min(residuals), abs=1e-6)


def test_solver_finds_exact_packing_where_greedy_fails():
    remaining = Counter({51: 6, 27: 6, 26: 6, 22: 6, 24: 6}) + Counter({27: 6, 23: 6})
    patterns = solve_patterns(remaining, PackingOptions(window=100, depth=4))
    assert not +remaining and sum(pattern.repeats for pattern in patterns) == 12


def test_plan_size_is_bounded_for_large_corpus():
    lengths = np.minimum(
        np.random.default_rng(1).lognormal(6, 1, 20_000).astype(int) + 1, 4096
    )
    histogram = {
        length: count * 10**7 for length, count in Counter(lengths.tolist()).items()
    }
    slots = plan_slots(histogram, PackingOptions())
    assigned_counts = Counter()
    for slot in slots:
        assigned_counts[slot.length] += slot.count
    end_offset = max(
        slot.base + slot.count // slot.copies * slot.stride for slot in slots
    )
    assert (
        assigned_counts == histogram
        and len(slots) < 20_000
        and end_offset < 1.005 * lengths.sum() * 10**7
    )


@pytest.mark.parametrize(("max_padding", "sequences"), [(1, 200), (0.02, 104)])
def test_splits_equal_length_documents_only_when_padding_exceeds_limit(
    spark, max_padding, sequences
):
    rows = [
        (doc_id, serialize_tokens(range(doc_id, doc_id + 33))) for doc_id in range(200)
    ]
    pieces = pack_tokens(
        create_tokens_df(spark, rows),
        PackingOptions(window=64, max_padding=max_padding),
    ).collect()
    assert len(sequence_lengths(pieces, 64)) == sequences
    pieces_by_doc = group_by(sorted(pieces), lambda piece: piece.doc_id)
    assert {
        doc_id: b"".join(piece.tokens for piece in doc_pieces)
        for doc_id, doc_pieces in pieces_by_doc.items()
    } == dict(rows)


def test_packs_edge_case_rows_regardless_of_partitioning(spark):
    rng = Random(2)
    options = PackingOptions(window=50, cells=16)
    rows = [
        (i % 40, serialize_tokens(rng.choices(range(2**32), k=rng.randrange(120))))
        for i in range(90)
    ]
    rows += [(None, serialize_tokens([7, 7]))] * 60 + [
        (1, None),
        (2, serialize_tokens(range(200_000))),
    ]
    documents_df = with_clashing_columns(create_tokens_df(spark, rows))
    pieces_df = pack_tokens(documents_df, options)
    assert_same_rows(pieces_df, pack_tokens(documents_df.repartition(5), options))
    sequence_lengths(pieces_df.collect(), 50)

    def explode_tokens(doc_id, start, tokens):
        return [
            (doc_id, *entry)
            for entry in enumerate(np.frombuffer(tokens or b"", "<u4").tolist(), start)
        ]

    actual = [
        entry
        for piece in pieces_df.collect()
        for entry in explode_tokens(piece.doc_id, piece.start, piece.tokens)
    ]
    assert_same_rows(
        actual,
        [
            entry
            for doc_id, tokens in rows
            for entry in explode_tokens(doc_id, 0, tokens)
        ],
    )
    empty_df = WordTokenizer.from_file(WORD_VOCABULARY_FILE).encode(
        create_documents_df(spark, []), 2
    )
    assert assemble_sequences(pack_tokens(empty_df)).collect() == []


def test_pads_sequences_unless_length_is_power_of_two(spark):
    options = PackingOptions(window=12, max_padding=1)
    rows = [(size, serialize_tokens([size] * size)) for size in (8, 9, 7, 5)]
    sequences_df = assemble_sequences(
        pack_tokens(create_tokens_df(spark, rows), options), options, pad_id=258
    )
    expected = [
        (8, [8] * 8, [0]),
        (9, [9] * 9 + [258] * 3, [0]),
        (12, [7] * 7 + [5] * 5, [0, 7]),
    ]
    actual = sequences_df.select("length", "tokens", "pieces.offset").collect()
    assert sorted(map(tuple, actual)) == [
        (length, serialize_tokens(token_ids), offsets)
        for length, token_ids, offsets in expected
    ]
