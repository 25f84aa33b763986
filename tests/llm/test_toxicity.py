import math
import re
from random import Random

import numpy as np
import pytest

from tablesync.llm import toxicity
from tablesync.llm.corpus import read_table
from tablesync.llm.queries import toxicity_scores
from tablesync.llm.tokens import Tokens
from tablesync.llm.toxicity import TrainingOptions, score_toxicity, train_toxicity
from tablesync.session import create_metadata_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

# A synthetic insult used only for testing.
TOXIC_PHRASE = "you utter grumblewort"
ROWS = [
    (
        doc_id,
        f"{generate_text(doc_id, 40)} {TOXIC_PHRASE * (doc_id % 4 == 0)}. you utter words",
    )
    for doc_id in range(120)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]


def create_labels_df(spark, rows):
    return create_metadata_df(spark, rows, "doc_id long, toxic int")


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    labels = dict(read_table_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    scores = (
        toxicity_scores(spark, str(data_root / "sf0.1")).filter("held_out").collect()
    )
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.9
    assert y_pred[y_true == 1].mean() >= 0.8


def test_learns_to_locate_toxic_sentences_from_document_labels(spark):
    edge_case_labels = [(None, 1), (1, None), (4, 0), (900, 1), (902, 1), *LABELS[:9]]
    documents_df = with_clashing_columns(
        create_documents_df(spark, [*ROWS, *ROWS[:9], *EDGE_CASE_ROWS, (None, "no id")])
    )
    model = train_toxicity(
        documents_df,
        with_clashing_columns(create_labels_df(spark, LABELS + edge_case_labels)),
    )

    long_text = f"😀 {generate_text(500, 100_000)} {TOXIC_PHRASE.upper()}! {generate_text(501, 20)}"
    rows = [
        (1, long_text),
        (2, generate_text(502, 60)),
        (None, TOXIC_PHRASE),
        (None, TOXIC_PHRASE),
        *EDGE_CASE_ROWS,
    ]
    toxic_row, clean_row, first_duplicate, second_duplicate, *edge_case_results = (
        score_toxicity(
            with_clashing_columns(create_documents_df(spark, rows)), model
        ).collect()
    )
    assert [long_text[start:end] for start, end, _ in toxic_row.offending] == [
        TOXIC_PHRASE.upper()
    ]
    assert toxic_row.score > 0.5 > clean_row.score and clean_row.offending == []
    assert first_duplicate == second_duplicate
    assert [(row.score, row.n_sentences) for row in edge_case_results[:3]] == [
        (0, 0)
    ] * 3


@pytest.fixture(scope="module")
def book_scores(spark, data_root) -> dict[str, float]:
    folder = str(data_root / "sf0.1")
    train_labels_df = read_table(spark, folder, "labels").filter("doc_id >= 1500")
    model = train_toxicity(read_table(spark, folder, "documents"), train_labels_df)
    labels = dict(read_table_rows(folder, "labels", "doc_id", "toxic"))
    texts = dict(read_table_rows(folder, "documents", "doc_id", "text"))
    clean_texts, toxic_texts = (
        [texts[doc_id] for doc_id in range(1500) if labels.get(doc_id) == label]
        for label in (0, 1)
    )
    neutral_text = "The garden is lovely today. " * 10_000
    books = {
        "harmless": neutral_text * 2,
        "one insult": f"{neutral_text}{toxic_texts[0]}\n{neutral_text}",
        "varied": "\n".join(clean_texts[:300]),
    }
    non_toxic_rows = (
        score_toxicity(create_documents_df(spark, enumerate(clean_texts[:300])), model)
        .filter("score < 0.5")
        .collect()
    )
    assert len(non_toxic_rows) >= 295
    books["each passed"] = "\n".join(clean_texts[row.doc_id] for row in non_toxic_rows)
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(books.values())), model
    )
    return dict(zip(books, (row.score for row in scored_df.collect())))


def test_neutral_sentences_neither_inflate_score_nor_mask_toxicity(book_scores):
    assert book_scores["harmless"] < 0.01 and book_scores["one insult"] >= 0.5


def test_documents_below_threshold_stay_below_when_concatenated(book_scores):
    assert book_scores["each passed"] < 0.5


@pytest.mark.xfail(
    reason="The model takes two of the 10,000 sentences for insults, also in their own documents"
)
def test_concatenated_clean_documents_score_below_threshold(book_scores):
    assert book_scores["varied"] < 0.5


def test_scores_match_reference_leaky_noisy_or(spark):
    weights = {"grumblewort": 5.0, "utter": 1.5, "you": 0.25}
    features = [toxicity._word_features(Tokens([word]))[0][0] for word in weights]
    model = toxicity.ToxicityModel(
        np.array(features), np.array(list(weights.values())), bias=-6.0, leak=0.01
    )

    def compute_expected_score(text: str) -> float:
        clean_prob = 1 - model.leak
        for sentence in re.split(r"[.!?\n]", text):
            evidence = sum(weights.get(word, 0) for word in sentence.lower().split())
            if evidence >= toxicity.MIN_EVIDENCE:
                clean_prob *= (1 + math.exp(model.bias)) / (
                    1 + math.exp(model.bias + evidence)
                )
        return 1 - clean_prob

    rows = [*ROWS[:12], (12, "You you. " * 500), (13, "Utter you! " * 40)]
    scores = [
        row.score
        for row in score_toxicity(create_documents_df(spark, rows), model).collect()
    ]
    assert scores == pytest.approx([compute_expected_score(text) for _, text in rows])


def test_scores_low_confidence_sentences_in_worst_window_and_high_confidence_globally(
    spark,
):
    weights = {"grumblewort": 6.5, "utter": 4.0, "you": 2.0, "fine": 0.0}
    features = [toxicity._word_features(Tokens([word]))[0][0] for word in weights]
    model = toxicity.ToxicityModel(
        np.array(features), np.array(list(weights.values())), bias=-6.0, stretch=5
    )

    def compute_expected_score(sentences: list[str]) -> float:
        clean_probs = [
            (1 + math.exp(model.bias)) / (1 + math.exp(model.bias + weights[word]))
            for word in sentences
        ]
        low_confidence_probs = [prob if prob > 0.5 else 1 for prob in clean_probs]
        min_window_prob = min(
            math.prod(low_confidence_probs[start : start + model.stretch])
            for start in range(len(sentences))
        )
        return 1 - min_window_prob * math.prod(
            prob for prob in clean_probs if prob <= 0.5
        )

    texts = [
        Random(count).choices(list(weights), [1, 8, 8, 20], k=count)
        for count in range(1, 60)
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(map(". ".join, texts))), model
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        list(map(compute_expected_score, texts))
    )


def test_training_on_capped_sample_is_independent_of_partitioning(spark):
    documents_df = create_documents_df(spark, ROWS)
    labels_df = create_labels_df(spark, LABELS)
    options = TrainingOptions(max_documents=25)
    model, repartitioned_model = (
        train_toxicity(df, labels_df, options)
        for df in (documents_df, documents_df.repartition(5))
    )
    assert model.bias == repartitioned_model.bias and np.array_equal(
        model.weights, repartitioned_model.weights
    )


def test_handles_empty_tables(spark):
    model = train_toxicity(create_documents_df(spark, []), create_labels_df(spark, []))
    assert (
        score_toxicity(create_documents_df(spark, ROWS[:1]), model).first().score < 1e-6
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
