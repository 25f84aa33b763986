from fractions import Fraction
from math import comb
from random import Random

import pytest
from pyspark.sql import functions as F

from tablesync.llm.quality import (
    QualityOptions,
    binomial_cdf,
    calibrate,
    drop_low_quality,
    evaluate_quality,
)
from tablesync.llm.queries import quality_verdicts
from tablesync.session import create_metadata_df
from tests.compare import assert_same_rows, get_query_plan
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    generate_repetitive_rows,
    read_table_rows,
    with_clashing_columns,
)


def create_labels_df(spark, rows):
    return create_metadata_df(spark, rows, "doc_id long, quality int")


def make_text_with_symbols(symbol_count: int) -> str:
    """Return 100 words followed by `symbol_count` symbols; ten symbols reach the standard threshold."""
    return generate_text(symbol_count, 100) + "#" * symbol_count


def test_quality_report_has_exact_counts_and_keeps_good_documents(
    spark, folder, corpus
):
    report_df = quality_verdicts(spark, folder)
    assert "hashpartitioning" not in get_query_plan(
        report_df
    ) and "Python" not in get_query_plan(report_df)
    rows = report_df.collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in corpus],
    )
    labels = dict(read_table_rows(folder, "labels", "doc_id", "quality"))
    outcomes = [
        (labels.get(row.doc_id), row.kept)
        for row in rows
        if row.leniency and not row.base_failed
    ]
    assert outcomes.count((1, False)) <= 0.03 * outcomes.count((1, True))
    assert outcomes.count((0, False)) > 5 * outcomes.count((0, True))


def test_applies_only_base_rules_to_edge_case_rows_without_labels(spark):
    multiline_text = "a b\n \n \na b\na b\r\n\n<&>\na b\n" + generate_text(1, 20)
    rows = [
        *generate_repetitive_rows(1),
        (None, multiline_text),
        (None, multiline_text),
        (7, f"{generate_text(2, 100_000)} {generate_text(2, 9)}"),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows)).withColumn(
        "lang", F.lit(None).cast("string")
    )
    evaluated_df = evaluate_quality(documents_df, create_labels_df(spark, [])).filter(
        "kept != base_failed"
    )
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(evaluated_df.drop("severity", "leniency", "kept"), expected)

    filtered_df = drop_low_quality(documents_df, create_labels_df(spark, []))
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )
    assert (
        evaluate_quality(
            documents_df.limit(0), create_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_each_stratum_gets_strictest_threshold_supported_by_labels(spark):
    # With no rejections, calibration needs 99 labelled documents for a single stratum, but 144 each for four strata.
    strata = {
        "plain": [0] * 144,
        None: [0] * 130 + [14] * 20,
        "scarce": [0] * 143,
        "wild": [0] * 130 + [99] * 20,
    }
    labelled_rows = [
        (make_text_with_symbols(count), lang)
        for lang, counts in strata.items()
        for count in counts
    ]
    boundary_rows = [
        (-count, make_text_with_symbols(count), lang)
        for lang in strata
        for count in (10, 11, 16)
    ]
    rows = [
        *((doc_id, *row) for doc_id, row in enumerate(labelled_rows)),
        *boundary_rows,
    ]
    documents_df = create_metadata_df(
        spark, rows + rows[300:310], "doc_id long, text string, lang string"
    )
    positive_labels = [(doc_id, 1) for doc_id in range(len(labelled_rows))]
    labels_df = create_labels_df(
        spark,
        [
            *positive_labels,
            *positive_labels,
            (None, 1),
            (0, None),
            (-10, None),
            (-16, 1),
            (-16, 0),
        ],
    )

    assert_same_rows(
        calibrate(documents_df, labels_df).select("stratum", "leniency"),
        [("plain", 1.0), (None, 1.5)],
    )
    rejected_df = documents_df.exceptAll(drop_low_quality(documents_df, labels_df))
    assert_same_rows(
        rejected_df.select("doc_id", "lang"),
        [(-11, "plain"), (-16, "plain"), (-16, None)],
    )


@pytest.mark.parametrize(
    "has_strata", [True, False], ids=["by-language", "no-language-column"]
)
def test_calibration_matches_brute_force_and_generalizes_to_unlabelled_documents(
    spark, has_strata
):
    rng = Random(2)
    options = QualityOptions()
    mean_symbols = {"calm": 2, "noisy": 6}
    langs = rng.choices(list(mean_symbols), k=3_000)
    texts = [
        make_text_with_symbols(int(rng.expovariate(1 / mean_symbols[lang])))
        for lang in langs
    ]
    low_quality_texts = [
        make_text_with_symbols(99),
        generate_text(1, 50).upper(),
        f"{generate_text(2, 30)}\n" + "a\n" * 9,
        "short",
        None,
    ]
    rows = list(zip(range(3_005), texts + low_quality_texts, langs + ["calm"] * 5))
    documents_df = create_metadata_df(
        spark, rows, "doc_id long, text string, lang string"
    )
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(1_000)])
    evaluated_df = evaluate_quality(
        documents_df if has_strata else documents_df.drop("lang"), labels_df
    )

    severities = [brute_force.severity(row[1]) for row in rows]
    strata = [has_strata and row[2] for row in rows]
    calibration_args = (
        options.leniencies,
        options.max_false_rejection,
        options.error_rate / len(set(strata)),
    )
    labelled_severities = {
        stratum: [
            severity
            for severity, row_stratum in zip(severities[:1_000], strata)
            if row_stratum == stratum
        ]
        for stratum in set(strata)
    }
    thresholds = {
        stratum: brute_force.calibrate_leniency(values, *calibration_args)
        for stratum, values in labelled_severities.items()
    }
    base_failures = [brute_force.quality_counts(text)[-1] for _, text, _ in rows]
    expected_kept = [
        severity <= thresholds[stratum] and not base_failed
        for severity, stratum, base_failed in zip(severities, strata, base_failures)
    ]
    assert_same_rows(
        evaluated_df.select("doc_id", "leniency", "kept"),
        zip(range(3_005), map(thresholds.get, strata), expected_kept),
    )
    assert (
        0
        < expected_kept[1_000:3_000].count(False)
        <= options.max_false_rejection * 2_000
    )


def test_binomial_cdf_is_accurate_even_when_terms_underflow(spark):
    cases = [
        (0, 1),
        (0, 144),
        (3, 200),
        (200, 200),
        (512, 17_000),
        (513, 17_000),
        (850, 30_000),
    ]
    cdf_col = binomial_cdf(F.col("events"), F.col("trials"), 0.03)
    actual = [
        value
        for (value,) in create_metadata_df(spark, cases, "events long, trials long")
        .select(cdf_col)
        .collect()
    ]
    expected = [
        Fraction(sum(comb(n, i) * 3**i * 97 ** (n - i) for i in range(k + 1)), 100**n)
        for k, n in cases
    ]
    assert actual == pytest.approx(list(map(float, expected)), rel=1e-8)
