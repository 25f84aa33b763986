"""Quality filters whose cutoffs carry a statistical guarantee, using only built-in Spark expressions.

In addition to two fixed base rules, a document is rejected if any of four signals exceeds its cutoff. Each stratum's
cutoffs are the baseline cutoffs multiplied by a *leniency* factor, calibrated on labelled good documents with Learn
then Test (Angelopoulos et al., 2021): each factor gets an exact binomial test of the null hypothesis that it rejects
too many good documents. Factors are tested from lenient to strict until one fails (fixed-sequence testing), which needs
no multiple-testing correction within a stratum. The error rate is divided among the strata (Bonferroni correction).
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.expressions import evaluate_once
from tablesync.functions.sql import quote
from tablesync.llm.corpus import (
    id_hash,
    materialised,
    split_by_hash_filter,
    text_or_empty,
)
from tablesync.sinks.workspace import stage_measured

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_TERMS_PER_BLOCK = 512


@dataclass(frozen=True)
class QualityOptions:
    """Calibration settings and the baseline cutoffs, which apply at a leniency of 1.

    Attributes:
        stratum: Column to stratify by; each value, including null, gets its own cutoffs. A table without this
            column is treated as a single stratum.
        max_false_rejection: Maximum fraction of a stratum's good documents that the cutoffs may reject.
        error_rate: Maximum probability that any stratum exceeds `max_false_rejection`.
        leniencies: Candidate multipliers for the baseline cutoffs.
        symbols_per_word, duplicate_line_share: As in the Gopher rules (Rae et al., 2021).
        capital_share: Cutoff for the fraction of word characters that are uppercase letters.
        stutter_share: Cutoff for the fraction of words that repeat the previous word.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.03
    error_rate: float = 0.05
    leniencies: tuple[float, ...] = (1.0, 1.25, 1.5, 2.0, 3.0, 5.0, 8.0)
    symbols_per_word: float = 0.1
    duplicate_line_share: float = 0.3
    capital_share: float = 0.3
    stutter_share: float = 0.25

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0 < self.error_rate < 0.5):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and error_rate between 0 and 0.5"
            )


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Compute quality metrics for each document and evaluate them against the cutoffs from `calibrate`.

    Returns one row per input row:
        doc_id, n_words: Document id and word count. Words are split on ASCII whitespace.
        word_chars, n_symbols: Number of code points in words, and how many of them are in `#*$%&|<>`.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by an 8-word window that occurs more than once in the text.
        base_failed: True if there are fewer than 20 words, or more than 30% of them are in such windows.
        severity: The highest ratio of a signal to its baseline cutoff.
        leniency: The stratum's factor. Null if its labels certify none, in which case only the base rules apply.
        kept: True unless `base_failed` is set or the severity is strictly greater than the leniency.

    A null text is treated as empty and fails the base rules. Texts may have any length. Rows are evaluated
    independently, so ids may be null or duplicated. Other columns are ignored, and either table may be empty.
    """
    return _apply_cutoffs(
        documents, labels, options, F.col("doc_id")
    ).withColumnRenamed("carried", "doc_id")


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns regardless of their names."""
    return (
        _apply_cutoffs(documents, labels, options, F.struct(documents["*"]))
        .filter("kept")
        .select("carried.*")
    )


@materialised
def calibrate(
    documents: DataFrame, labels: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Return the strictest certified `leniency` for each `stratum` that has one, with its test statistics.

    The holdout set is every document whose non-null `quality` labels are all 1. It is only used to select the
    leniency, and duplicate rows count once.
    """
    good_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
    )
    labelled, _ = split_by_hash_filter(
        documents, id_hash(), good_labels.select(id_hash())
    )
    metrics = _compute_metrics(
        labelled,
        options,
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")),
        repeats=False,
    )
    scores = metrics.select("carried.*", "stratum", "severity").distinct()
    # Use an inner join: a semi-join would be pushed down below the metric computation and shuffle the texts.
    trials = scores.join(good_labels, "doc_id").withColumn(
        "leniency", F.explode(F.lit(list(map(float, options.leniencies))))
    )
    outcomes, counts = stage_measured(
        trials.groupBy("stratum", "leniency").agg(
            F.count("*").alias("n_good"),
            F.count_if(F.col("severity") > F.col("leniency")).alias("n_rejected"),
        ),
        "trials",
        strata=F.count_if(F.col("leniency") == options.leniencies[0]),
    )
    p_value = binomial_cdf(
        F.col("n_rejected"), F.col("n_good"), options.max_false_rejection
    )
    running_max_p_value = F.max("p_value").over(
        Window.partitionBy("stratum").orderBy(F.desc("leniency"))
    )
    test_results = outcomes.withColumn("p_value", p_value).withColumn(
        "worst", running_max_p_value
    )
    certified = test_results.filter(
        F.col("worst") <= options.error_rate / max(counts["strata"], 1)
    )
    strictest = F.min(F.struct("leniency", "n_good", "n_rejected", "p_value"))
    return (
        certified.groupBy("stratum")
        .agg(strictest.alias("chosen"))
        .select("stratum", "chosen.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability of at most `successes` in `trials`.

    Terms are summed in log space, one block at a time so that no array needs an entry for every term.
    """
    log_p_zero = trials * math.log1p(-probability)

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + F.log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_total = F.greatest(acc["total"], log_term) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_term))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_block(acc: Column, start: Column) -> Column:
        return F.aggregate(
            F.sequence(start, F.least(start + (_TERMS_PER_BLOCK - 1), successes)),
            acc,
            add_term,
        )

    block_starts = F.sequence(
        F.lit(1), F.greatest(successes, F.lit(1)), F.lit(_TERMS_PER_BLOCK)
    )
    summed = F.aggregate(
        block_starts,
        F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
        add_block,
    )
    return F.exp(F.when(successes > 0, summed["total"]).otherwise(log_p_zero))


def _apply_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    options: QualityOptions,
    passthrough: Column,
) -> DataFrame:
    """Apply the base rules and calibrated cutoffs to each document.

    The cutoffs are materialised, so Spark only broadcasts them if their actual size is small enough.
    """
    cutoffs = calibrate(documents, labels, options).select(
        F.col("stratum").alias("calibrated"), "leniency"
    )
    metrics = _compute_metrics(documents, options, passthrough, repeats=True)
    joined = metrics.join(
        cutoffs, F.col("stratum").eqNullSafe(F.col("calibrated")), "left"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    within_cutoffs = F.isnull("leniency") | (F.col("severity") <= F.col("leniency"))
    flags = {"base_failed": base_failed, "kept": ~base_failed & within_cutoffs}
    return joined.withColumns(flags).drop("stratum", "calibrated")


def _compute_metrics(
    documents: DataFrame, options: QualityOptions, passthrough: Column, repeats: bool
) -> DataFrame:
    """Count words, symbols and repeats. A Spark generator emits the counts so later steps don't recompute them."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def compute_counts(parsed: Column) -> Column:
        words = parsed["words"]
        n_words = F.size(parsed["words"])
        counts = {
            "n_words": n_words,
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(parsed["lines"])
            - F.size(F.array_distinct(parsed["lines"])),
            "n_repeat_words": _count_repeated_words(words) if repeats else F.lit(None),
            "n_lines": F.size(parsed["lines"]),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stutters": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def ratio_to_cutoff(numerator: str, denominator: str, cutoff: float) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1)) / cutoff

    parsed = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
    )
    has_strata = options.stratum.lower() in map(str.lower, documents.columns)
    stratum = F.expr(quote(options.stratum) if has_strata else "string(NULL)")
    projected = documents.select(passthrough, stratum, "text").toDF(
        "carried", "stratum", "text"
    )
    with_counts = projected.select(
        "carried", "stratum", F.inline(F.transform(F.array(parsed), compute_counts))
    )
    severity = F.greatest(
        ratio_to_cutoff("n_symbols", "n_words", options.symbols_per_word),
        ratio_to_cutoff("n_dup_lines", "n_lines", options.duplicate_line_share),
        ratio_to_cutoff("n_capitals", "word_chars", options.capital_share),
        ratio_to_cutoff("n_stutters", "n_words", options.stutter_share),
    )
    return with_counts.withColumn("severity", severity).drop(
        "n_lines", "n_capitals", "n_stutters"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting a text's n-grams makes duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(ngram.alias("window"), start.alias("start"))

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.filter(sorted_ngrams, is_duplicate)

    def merge_interval(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        n_added = end - F.greatest(start, acc["reach"])
        return F.struct((acc["count"] + n_added).alias("count"), end.alias("reach"))

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram
    )
    starts = F.sort_array(evaluate_once(F.sort_array(ngrams), find_duplicates)["start"])
    n_covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("count"), F.lit(0).alias("reach")),
        merge_interval,
    )["count"]
    return F.when(
        (F.size(words) > REPEAT_WINDOW) & _may_repeat(words), n_covered
    ).otherwise(0)


def _may_repeat(words: Column) -> Column:
    """Check whether any two n-grams have the same hash, so most texts can skip building and sorting n-gram strings."""

    def combine_hashes(offset: int, hashes: Column) -> Column:
        shifted = F.slice(hashes, offset + 1, F.size(hashes))
        return F.zip_with(
            hashes,
            shifted,
            lambda left, right: F.shiftleft(left, 3 * offset).bitwiseXOR(right),
        )

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        offset = min(width, REPEAT_WINDOW - width)
        hashes, width = (
            evaluate_once(hashes, partial(combine_hashes, offset)),
            width + offset,
        )
    ngram_count = F.size(words) - REPEAT_WINDOW + 1
    return F.size(F.array_distinct(F.slice(hashes, 1, ngram_count))) < ngram_count
