from itertools import permutations
from random import Random

import numpy as np
import pytest

from tablesync.llm.arrays import lengths_to_bounds
from tablesync.llm.components import connected_components
from tablesync.llm.minhash import (
    MinHashOptions,
    drop_near_duplicates,
    find_near_duplicates,
)
from tablesync.llm.prefixes import PrefixIndex, find_prefix_candidates
from tablesync.llm.queries import near_duplicate_groups
from tablesync.session import create_metadata_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
    words,
)


def test_report_matches_all_pairs_comparison(spark, folder, corpus):
    assert_same_rows(
        near_duplicate_groups(spark, folder), brute_force.near_duplicates(corpus, 2)
    )


@pytest.mark.parametrize(
    "options", [MinHashOptions(2, block_bytes=15_000), MinHashOptions(5)]
)
def test_transitive_duplicates_split_bucket_outliers_and_edge_cases_match_reference(
    spark, options
):
    original = generate_text(1, 120)
    long_text = generate_text(2, 60_000)
    chain_words = words(3, 200)
    texts = [apply_random_edits(original, seed, 1 + seed % 14) for seed in range(60)]
    texts += [apply_random_edits(text, 0, 1) for text in texts[9:14]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 9)]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 50),
        "Two Words",
        "two\twords ",
        "É",
        "é",
        "ONE",
        "",
        None,
    ]
    rows = [*zip(Random(1).sample(range(-50, 800), len(texts)), texts), *EDGE_CASE_ROWS]
    actual_df = find_near_duplicates(
        with_clashing_columns(create_documents_df(spark, rows + rows[:3])), options
    )
    assert_same_rows(
        actual_df, brute_force.near_duplicates(rows + rows[:3], options.shingle_words)
    )


def build_prefix_index(sets: list) -> PrefixIndex:
    return PrefixIndex(
        np.concatenate(list(map(sorted, sets))),
        lengths_to_bounds(list(map(len, sets))),
        80,
    )


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_templated_pages(spark):
    rng = Random(1)
    sets = [set(rng.sample(range(15), rng.randint(4, 12))) for _ in range(120)]
    sets += [
        {*range(100, 300), *range(40 * page, 40 * page + 40)} for page in range(10, 60)
    ]
    pairs = permutations(enumerate(sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= 80 * len(left | right)
    ]
    index = build_prefix_index(sets)
    assert edges and all(
        b in index.partners(a, 10**9) for a, b in edges if len(sets[b]) <= len(sets[a])
    )

    rows = [
        (text_no, text_no, len(shingles), shingle)
        for text_no, shingles in enumerate(sets)
        for shingle in shingles
    ]
    shingles_df = create_metadata_df(
        spark, rows, "text_no long, component long, size long, shingle long"
    )
    candidates = {
        text_no for (text_no,) in find_prefix_candidates(shingles_df, 80).collect()
    }
    assert {a for a, _ in edges} <= candidates <= set(range(120))


def test_prefix_index_avoids_comparing_templated_pages_at_scale():
    index = build_prefix_index(
        [
            [*range(200), *range(200 + 40 * page, 240 + 40 * page)]
            for page in range(16_000)
        ]
    )
    assert all(index.partners(page, 240).tolist() == [page] for page in range(16_000))


def test_finds_near_duplicates_among_templated_pages_in_split_buckets(spark):
    pages = [
        f"{generate_text(1, 100)} {' '.join(f'own{page}x{i}' for i in range(20))}"
        for page in range(400)
    ]
    rows = list(
        enumerate(
            pages
            + [
                apply_random_edits(page, seed, 5 + seed % 12)
                for seed, page in enumerate(pages[:60])
            ]
        )
    )
    actual_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHashOptions(2, block_bytes=300_000)
    )
    assert_same_rows(actual_df, brute_force.near_duplicates(rows, 2))


def test_similarity_threshold_is_inclusive_and_null_ids_sort_last(spark):
    rows = [
        (2, "a b c d e f"),
        (1, "a b c d e"),
        (3, "a b c d x"),
        (None, "a b c d e f"),
        (None, "all alone"),
    ]
    actual_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHashOptions(2)
    )
    expected = [
        (2, 5, 1, False),
        (1, 4, 1, True),
        (3, 4, 3, True),
        (None, 5, 1, False),
        (None, 1, None, True),
    ]
    assert_same_rows(actual_df, expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    duplicates = [
        (5, text),
        (5, text),
        (5, apply_random_edits(text, 1, 1)),
        (7, text),
        (None, text),
    ]
    rows = [
        *duplicates,
        (None, other_text),
        (None, apply_random_edits(other_text, 1, 1)),
        (7, generate_text(3, 50)),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "mine") for doc_id in (5, None, 7, 8, 9, 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = Random(1).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (401, 402),
        (402, 403),
        (403, 401),
    ]
    actual_df = connected_components(
        create_metadata_df(
            spark, [*edges, *edges[:5], (500, 500), (None, 1)], "a long, b long"
        )
    )
    assert_same_rows(
        actual_df,
        brute_force.components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
