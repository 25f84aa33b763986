import re
from itertools import product
from random import Random

from tablesync.llm import decontamination
from tablesync.llm.decontamination import (
    TemplateOptions,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    find_short_items,
)
from tablesync.llm.queries import benchmark_leaks
from tablesync.session import create_metadata_df
from tests.compare import assert_same_rows, to_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

# Synthetic question written for these tests.
QUESTION_TEMPLATE = "{} buys {} {} of flour and gives {} {} to {}, so how many {} does {} keep after {} has left the Straße?"
QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 12, "kg", "3.5", "kg", "Jon", "kg", "Mara", "Jon"
)


def create_benchmark_df(spark, rows):
    return create_metadata_df(spark, rows, "item_id long, text string")


def test_report_flags_exactly_the_documents_containing_benchmark_items(
    spark, folder, corpus
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize(text) for (text,) in read_table_rows(folder, "benchmark", "text")
    ]
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in corpus
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        benchmark_leaks(spark, folder).select("doc_id", "contaminated"), expected
    )


def test_flags_only_consistent_slot_substitutions(spark):
    expected_by_text = {
        QUESTION: (True, 0),
        f"{generate_text(1, 100_000)} “{QUESTION.upper()}” {generate_text(2, 9)}": (
            True,
            0,
        ),
        QUESTION.lower().replace(" ", "\n"): (True, 0),
        QUESTION_TEMPLATE.format(
            "Ole", "1,250", "pounds", "seven", "pounds", "Ida", "pounds", "Ole", "Ida"
        ): (True, 5),
        QUESTION_TEMPLATE.format(
            "Ole", 40, "pounds", 7, "miles", "Ida", "hours", "Bo", "Uma"
        ): (False, None),
        "Ann Bo 1 2 3 kg 4 kg Cy Di 5 6 7 kg Ed " * 5: (False, None),
        "Yes. " + QUESTION[:45]: (False, None),
    }
    rows = [
        *enumerate(expected_by_text),
        *EDGE_CASE_ROWS,
        (None, QUESTION),
        (None, QUESTION),
        (0, "clean twin"),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION),
        (2, None),
        (3, ""),
        (4, "Yes."),
    ]
    input_dfs = (create_documents_df(spark, rows), create_benchmark_df(spark, items))
    flags_df = flag_contaminated(*map(with_clashing_columns, input_dfs))
    expected = [
        (doc_id, *expected_by_text.get(text, (False, None))) for doc_id, text in rows
    ]
    assert_same_rows(
        flags_df.select("doc_id", "contaminated", "changed_slots"), expected
    )
    assert_same_rows(
        flags_df.filter("contaminated").select("item_id", "n_items").distinct(),
        [(1, 2)],
    )


def test_matches_multiword_slots_in_documents_and_benchmark_items(spark):
    multiword = QUESTION_TEMPLATE.format(
        "Mary Ann",
        "twenty-five",
        "oz",
        "3 1/2",
        "oz",
        "Jean-Luc",
        "oz",
        "Mary Ann",
        "Jean-Luc",
    )
    inconsistent = QUESTION_TEMPLATE.format(
        "Mary Ann",
        "two hundred",
        "oz",
        7,
        "miles",
        "Jo Li",
        "hours",
        "Mary Lou",
        "Jo Ng",
    )
    documents_df = create_documents_df(
        spark,
        enumerate([f"Exercise: {QUESTION}", f"Exercise\n{multiword}", inconsistent]),
    )
    leaks_df = find_leaks(
        documents_df, create_benchmark_df(spark, enumerate([QUESTION, multiword]))
    )
    expected = [(0, 0, 1.0, 0), (0, 1, 1.0, 5), (1, 0, 1.0, 5), (1, 1, 1.0, 0)]
    assert_same_rows(leaks_df.drop("row_key"), expected)


def test_verbatim_span_matches_regardless_of_later_slot_values(spark):
    # The first 15 of the 25 tokens match the question exactly.
    text = QUESTION_TEMPLATE.format(
        "Mara", 12, "kg", "3.5", "kg", "Jon", "hours", "Bo", "Uma"
    )
    leaks_df = find_leaks(
        create_documents_df(spark, [(1, text)]),
        create_benchmark_df(spark, [(1, QUESTION)]),
    )
    assert_same_rows(leaks_df.select("coverage", "changed_slots"), [(15 / 25, 0)])


def test_boilerplate_counts_toward_coverage_but_generates_no_candidate_pairs(
    spark, monkeypatch
):
    boilerplate = generate_text(1, 11)
    prompt = generate_text(2, 17)
    candidate_pairs = set()
    items = [
        (
            key,
            f"{boilerplate if key < 30 else prompt} own{'x' * key} {generate_text(10 + key, 4)}",
        )
        for key in range(50)
    ]
    rows = [
        (key, f"{[boilerplate, prompt][key % 2]} {generate_text(100 + key, 20)}")
        for key in range(40)
    ]
    rows += [
        (40, items[3][1]),
        (41, prompt),
        (42, items[33][1]),
        (43, f"{prompt} own{'x' * 34} and other words"),
    ]
    original_matched_tokens = decontamination._matched_tokens

    def spy_matched_tokens(hits_df, options):
        candidate_pairs.update(to_tuples(hits_df.select("doc_id", "item_id")))
        return original_matched_tokens(hits_df, options)

    monkeypatch.setattr(decontamination, "_matched_tokens", spy_matched_tokens)
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [*items, (None, items[3][1])]),
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "coverage"),
        [(40, 3, 1.0), (40, None, 1.0), (42, 33, 1.0)],
    )
    assert candidate_pairs == {(40, 3), (40, None), (42, 33), (43, 34)}


def test_short_items_require_full_match_and_too_short_items_are_reported(spark):
    question = "Who wrote the novel Crime and Punishment?"
    benchmark_df = create_benchmark_df(
        spark, [(1, question), (2, "Yes."), (3, None), (4, QUESTION)]
    )
    rows = [
        (1, f"{generate_text(1, 30)} {question.lower()} {generate_text(2, 30)}"),
        (2, "Yes. Who wrote the novel?"),
        (3, question),
    ]
    assert_same_rows(
        find_leaks(create_documents_df(spark, rows), benchmark_df).select(
            "doc_id", "coverage"
        ),
        [(1, 1), (3, 1)],
    )
    assert_same_rows(find_short_items(benchmark_df), [(2, "Yes."), (3, "")])


def test_random_slot_values_match_reference(spark):
    # Synthetic question. Every 8-token window contains a number, and documents never use the benchmark's numbers.
    template = "{} now has {} {} and then lends {} {} to her friend {} for {} coins while {} hides {} more"
    rng = Random(1)
    choices = {"N": ["Mara", "Ole", "Ida"], "U": ["kg", "oz"]}

    def generate_slot_values(count: int, numbers: list[int]) -> list[list]:
        return [
            [rng.choice(choices.get(slot_type, numbers)) for slot_type in "N#U#UN#N#"]
            for _ in range(count)
        ]

    def is_one_to_one(item: list, document: list) -> bool:
        pairs = {pair for pair in zip(item, document) if isinstance(pair[0], str)}
        return len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))

    items = generate_slot_values(20, [5, 6])
    documents = generate_slot_values(40, [7, 9])
    texts, questions = (
        enumerate([template.format(*values) for values in rows])
        for rows in (documents, items)
    )
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, questions),
        TemplateOptions(min_consistency=1),
    )
    expected = [
        pair
        for pair in product(range(40), range(20))
        if is_one_to_one(items[pair[1]], documents[pair[0]])
    ]
    assert 20 < len(expected) < 400
    assert_same_rows(leaks_df.select("doc_id", "item_id"), expected)


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "clean twin"), (None, "no id"), (None, "no id"), *EDGE_CASE_ROWS]
    documents_df = with_clashing_columns(
        create_documents_df(spark, [(1, QUESTION), (None, QUESTION), *clean_rows])
    )
    clean_df = drop_contaminated(
        documents_df, create_benchmark_df(spark, [(1, QUESTION)])
    )
    assert clean_df.columns == documents_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert (
        not flag_contaminated(
            create_documents_df(spark, [(1, QUESTION)]), create_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
    assert (
        flag_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
