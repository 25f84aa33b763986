import textwrap
from importlib.resources import files
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from tablesync.llm.licenses import align, get_common_templates, scan_licenses
from tablesync.llm.queries import document_licenses
from tablesync.llm.tokens import token_hashes
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)

LICENSE_NOTICES = {
    "released under the mit license": "MIT",
    "licensed under the apache license, version 2.0": "Apache-2.0",
    "licensed under the gnu general public license, version 3": "GPL-3.0",
    "licensed under cc by-nc 4.0": "CC-BY-NC-4.0",
    "all rights reserved": "All-Rights-Reserved",
}


def collect_licenses(spark, rows) -> list:
    return [
        row.licenses
        for row in scan_licenses(
            with_clashing_columns(create_documents_df(spark, rows))
        ).collect()
    ]


def test_report_matches_substring_search_for_notices(spark, folder, corpus):
    actual = {
        row.doc_id: set(row.all_licenses.split(",")) - {""}
        for row in document_licenses(spark, folder).collect()
    }
    expected = {
        doc_id: {
            LICENSE_NOTICES[notice]
            for notice in LICENSE_NOTICES
            if notice in text.lower()
        }
        for doc_id, text in corpus
    }
    assert any(expected.values()) and actual == expected


def test_each_template_matches_only_its_own_license(spark):
    templates = get_common_templates()
    actual = collect_licenses(
        spark,
        [
            (None, f"{generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}")
            for template in templates
        ],
    )
    assert [[match[:3] for match in matches] for matches in actual] == [
        [(t.license, t.family, 1)] for t in templates
    ]


def test_scan_handles_edited_repeated_shuffled_and_edge_case_texts(spark):
    mit = get_common_templates()[0].text
    comment = textwrap.indent(textwrap.fill(apply_random_edits(mit, 1, 8), 40), " * ")
    long_text = f"😀 {generate_text(1, 100_000)} ALL RIGHTS\nRESERVED"
    texts = [
        comment,
        mit * 3,
        long_text,
        " ".join(sorted(mit.split())),
        mit[:330],
        "All rights",
        "reserved",
    ]
    edited_matches, repeated_matches, long_text_matches, *unmatched = collect_licenses(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS, *EDGE_CASE_ROWS]
    )
    assert [match.license for match in edited_matches] == [
        "MIT"
    ] and 0.85 < edited_matches[0].coverage < 1
    assert [(match.start, match.coverage) for match in repeated_matches] == [
        (i * len(mit), 1) for i in range(3)
    ]
    assert [long_text[match.start : match.end] for match in long_text_matches] == [
        "ALL RIGHTS\nRESERVED"
    ]
    assert unmatched == [[]] * (4 + 2 * len(EDGE_CASE_ROWS))
    assert collect_licenses(spark, []) == []


def test_identifies_full_license_files(spark, tmp_path):
    paths = list((files("tablesync.llm") / "license_texts").iterdir())
    texts = [
        f"All rights reserved. {path.read_text(encoding='utf-8')}" for path in paths
    ]
    create_documents_df(
        spark, [*enumerate(texts), (None, " ".join(texts))]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = document_licenses(spark, str(tmp_path))
    names = [path.name.removesuffix(".txt") for path in paths]
    assert_same_rows(report_df.select("doc_id", "license").dropna(), enumerate(names))
    assert set(
        report_df.filter("doc_id IS NULL").first().all_licenses.split(",")
    ) >= set(names)


def test_coverage_with_long_insertion_matches_full_text_alignment(spark):
    templates = [
        template
        for template in get_common_templates()
        if len(template.text.split()) > 70
    ]
    texts, expected = [], []
    for template in templates:
        words = (
            template.text
            if template.required
            else apply_random_edits(" ".join(template.text.split()), 1, 30)
        ).split()
        middle = len(words) // 2
        template_hashes = token_hashes(template.text).tolist()
        texts.append(
            " ".join(
                [
                    generate_text(1, 40),
                    *words[:middle],
                    generate_text(2, 20_000),
                    *words[middle:],
                    generate_text(3, 40),
                ]
            )
        )
        expected.append(
            [
                (
                    template.license,
                    len(align(token_hashes(texts[-1]).tolist(), template_hashes))
                    / len(template_hashes),
                )
            ]
        )
    actual = collect_licenses(spark, enumerate(texts))
    assert [
        [(match.license, match.coverage) for match in matches] for matches in actual
    ] == expected


def test_finds_all_occurrences_of_heavily_repeated_license(spark):
    (matches,) = collect_licenses(spark, [(1, get_common_templates()[0].text * 2_000)])
    assert [match.coverage for match in matches] == [1] * 2_000


@given(st.permutations(range(7)))
def test_unique_token_alignment_matches_longest_increasing_subsequence(tokens):
    increasing = (
        subseq
        for size in range(8)
        for subseq in combinations(tokens, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(align(tokens, range(7))) == max(map(len, increasing))


@given(st.text("abcde"), st.text("abcde"))
def test_alignment_pairs_equal_tokens_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in zip(pairs, pairs[1:])
    )
    assert len(align(text, text)) == len(text)


def test_repeated_tokens_become_anchors_within_a_gap():
    assert align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]
