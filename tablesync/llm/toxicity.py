"""Toxicity classification with multiple-instance learning.

A document is toxic if any of its sentences is, but labels are only available per document. A logistic model scores
each sentence from its hashed words and word stems, and the document score is the noisy-OR of the sentence scores.
The model is trained on the likelihood of the document labels. Its scores also identify the offending sentences.

The fitted bias gives every sentence a small baseline probability, which accounts for labels that no word explains.
This is not evidence of toxicity, yet it would accumulate to a probability near 1 in a very long document. Scoring
therefore uses a leaky noisy-OR: the baseline applies once per document, and each sentence contributes only the
increase due to its words. Small model errors would still accumulate, so low-confidence sentences are only combined
within a sliding window.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import (
    lengths_to_bounds,
    lists,
    find_text_indices,
    find_runs,
    splitmix64,
)
from tablesync.llm.corpus import select_id_and_text, map_texts
from tablesync.llm.tokens import Tokens
from tablesync.session import create_metadata_df
from tablesync.sinks.workspace import stage

_SCORE_SCHEMA = "doc_id long, score double, n_sentences long, offending array<struct<start long, end long, score double>>"

_SENTENCE_ENDS = [ord(char) for char in ".!?\n。！？"]
_STEM_LENGTHS = (5, 7)
# Each word has three features (the word and two stems), which are packed into one long.
_FEATURE_BITS = 21
# Clip logits to keep probabilities away from 0 and 1.
_MAX_LOGIT = 30.0
_MIN_WEIGHT = 1e-3
# Evidence that doesn't at least double a sentence's odds is treated as fitting noise.
MIN_EVIDENCE = 0.7
# Sums of integer multiples of this unit are exact, so a text's score is independent of the rest of its batch.
_SURPRISAL_UNIT = 2.0**-40


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters for training the toxicity model.

    Attributes:
        max_documents, max_bytes: Per-label limits on the training sample, which is selected by hash and
            weighted to represent all labelled documents.
        steps, learning_rate: Gradient descent (Adam) settings.
        sparsity: L1 penalty. A feature needs more evidence than this, measured in documents, for a nonzero weight.
        dropout: Fraction of the vocabulary masked at each step. Without it, the noisy-OR saturates on one
            toxic word per document and never learns the others.
    """

    max_documents: int = 5_000
    max_bytes: int = 12 << 20
    steps: int = 120
    learning_rate: float = 0.3
    sparsity: float = 0.3
    dropout: float = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model with at most 2^21 weighted features.

    A sentence's logit is the `bias` plus the `weights` of its words' `features`. `leak` is the probability that a
    document is toxic without evidence in any sentence. Sentences scoring below 0.5 are low-confidence, and the
    noisy-OR only includes those in the text's highest-scoring window of `stretch` sentences.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float = 0.0
    stretch: int = 200


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    options: TrainingOptions = TrainingOptions(),
) -> ToxicityModel:
    """Train the sentence model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Features come from the text only. Null IDs, null labels and texts without words are ignored. Conflicting labels
    resolve to toxic, and duplicate rows count once. With no toxic examples, as with empty tables, the model
    classifies nothing as toxic. Training is deterministic regardless of input partitioning.
    """
    sample = _sample_training_data(select_id_and_text(documents), labels, options)
    bags = map_texts(
        sample,
        _build_feature_bags,
        "lot long, toxic int, weight double, words array<long>, lengths array<int>",
    )
    bags = bags.filter(F.size("words") > 0).toArrow().sort_by("lot")
    is_toxic = bags["toxic"].to_numpy() == 1
    if not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -_MAX_LOGIT)
    return _fit(bags, options)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Score every sentence of every document without a shuffle.

    Returns one row per input row: `doc_id`, `score` (the probability that any sentence is toxic), `n_sentences` and
    `offending` (the code point ranges and scores of sentences at or above the threshold). Null texts and texts without
    words score 0. Texts are never truncated. Sentences without evidence contribute nothing regardless of their number,
    low-confidence ones only accumulate within a window of `model.stretch` sentences, and surrounding text never lowers
    a passage's score. IDs are passed through and may be null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    return map_texts(
        select_id_and_text(documents),
        partial(_score_texts, model, sentence_threshold),
        _SCORE_SCHEMA,
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, options: TrainingOptions
) -> DataFrame:
    """Select the training sample from IDs and sizes alone, so that only the sampled texts are shuffled."""
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    hashed = documents.withColumn("lot", F.xxhash64("doc_id", "text"))
    sizes = hashed.select(
        "doc_id", "lot", F.octet_length("text").alias("size")
    ).distinct()
    eligible = stage(sizes.join(valid_labels, "doc_id"), "labelled").filter(
        F.col("size").between(1, options.max_bytes)
    )
    sample_rows = []
    for label in (0, 1):
        stratum = eligible.filter(F.col("toxic") == label)
        candidates = stratum.orderBy("lot").limit(options.max_documents).toArrow()
        sample_hashes = candidates["lot"].to_numpy()[
            np.cumsum(candidates["size"].to_numpy()) <= options.max_bytes
        ]
        weight = stratum.count() / max(len(sample_hashes), 1)
        sample_rows += [
            (sample_hash, label, weight) for sample_hash in sample_hashes.tolist()
        ]
    sample = create_metadata_df(
        documents.sparkSession, sample_rows, "lot long, toxic int, weight double"
    )
    return hashed.join(F.broadcast(sample), "lot").distinct()


def _sentence_bounds(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last token of each sentence."""
    return find_runs(
        np.searchsorted(
            np.flatnonzero(np.isin(tokens.points, _SENTENCE_ENDS)), tokens.starts
        )
    )


def _word_features(tokens: Tokens) -> list[np.ndarray]:
    hash_arrays = [
        tokens.hashes,
        *(tokens.stems(length) + np.uint64(length) for length in _STEM_LENGTHS),
    ]
    return [
        (splitmix64(hashes) >> (64 - _FEATURE_BITS)).view(np.int64)
        for hashes in hash_arrays
    ]


def _build_feature_bags(texts: pa.RecordBatch) -> dict:
    tokens = Tokens(texts["text"].tolist())
    first_tokens, last_tokens = _sentence_bounds(tokens)
    packed_features = sum(
        feature << (index * _FEATURE_BITS)
        for index, feature in enumerate(_word_features(tokens))
    )
    return {
        **{name: texts[name] for name in ("lot", "toxic", "weight")},
        "words": lists(tokens.bounds, packed_features),
        "lengths": lists(
            np.searchsorted(first_tokens, tokens.bounds), last_tokens - first_tokens + 1
        ),
    }


def _noisy_or(
    logits: np.ndarray, doc_indices: np.ndarray, doc_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's toxicity probability and each document's probability of at least one toxic sentence."""
    surprisal = np.logaddexp(0, np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT))
    return -np.expm1(-surprisal), 0.0 - np.expm1(
        -np.bincount(doc_indices, surprisal, doc_count)
    )


def _fit(bags: pa.Table, options: TrainingOptions) -> ToxicityModel:
    """Minimize document-level cross-entropy. Weights are non-negative so benign words cannot offset toxic ones."""
    is_toxic, sample_weights = bags["toxic"].to_numpy() == 1, bags["weight"].to_numpy()
    sample_weights = sample_weights / sample_weights.min()
    words = bags["words"].combine_chunks().flatten().dictionary_encode()
    lengths = bags["lengths"].combine_chunks()
    word_ids = words.indices.to_numpy().astype(np.intp)
    sentence_lengths = lengths.flatten().to_numpy()
    sentence_starts = lengths_to_bounds(sentence_lengths)[:-1]
    doc_indices = np.repeat(np.arange(len(bags)), lengths.value_lengths())
    bit_offsets = np.arange(1 + len(_STEM_LENGTHS))[:, None] * _FEATURE_BITS
    unpacked_features = (
        words.dictionary.to_numpy() >> bit_offsets & (1 << _FEATURE_BITS) - 1
    )
    features, word_feature_indices = np.unique(unpacked_features, return_inverse=True)
    rng = np.random.default_rng(0)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        keep_mask = rng.random(len(words.dictionary)) >= options.dropout
        logits = parameters[-1] + np.add.reduceat(
            (keep_mask * parameters[word_feature_indices].sum(axis=0))[word_ids],
            sentence_starts,
        )
        sentence_scores, doc_scores = _noisy_or(logits, doc_indices, len(bags))
        sentence_grad = (
            sentence_scores
            * (sample_weights * np.where(is_toxic, 1 - 1 / doc_scores, 1))[doc_indices]
        )
        word_grad = keep_mask * np.bincount(
            word_ids, np.repeat(sentence_grad, sentence_lengths)
        )
        feature_grad = sum(
            np.bincount(indices, word_grad, len(features))
            for indices in word_feature_indices
        )
        return np.append(feature_grad + options.sparsity, sentence_grad.sum())

    parameters, ema_parameters, first_moment, second_moment = np.zeros(
        (4, len(features) + 1)
    )
    parameters[-1] = np.log(
        sample_weights[is_toxic].sum() / sample_weights[doc_indices].sum()
    )
    for step in range(1, options.steps + 1):
        grad = compute_gradient(parameters)
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        parameters -= (
            options.learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
        ema_parameters = 0.9 * ema_parameters + 0.1 * parameters
    active_indices = np.flatnonzero(ema_parameters[:-1] > _MIN_WEIGHT)
    _, baseline_scores = _noisy_or(
        np.full(len(doc_indices), ema_parameters[-1]), doc_indices, len(bags)
    )
    return ToxicityModel(
        features[active_indices],
        ema_parameters[active_indices],
        float(ema_parameters[-1]),
        float(np.median(baseline_scores)),
    )


def _document_surprisal(
    surprisal: np.ndarray,
    doc_indices: np.ndarray,
    sentence_counts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Sum each document's surprisal over its likely toxic sentences and the low-confidence ones in its top window."""
    is_low_confidence = surprisal < np.log(2)
    prefix_sums = lengths_to_bounds(
        np.rint(surprisal * is_low_confidence / _SURPRISAL_UNIT).astype(np.int64)
    )
    window_ends = np.minimum(
        np.arange(len(surprisal)) + window_size,
        lengths_to_bounds(sentence_counts)[doc_indices + 1],
    )
    max_window_sums = np.zeros(len(sentence_counts), np.int64)
    np.maximum.at(
        max_window_sums, doc_indices, prefix_sums[window_ends] - prefix_sums[:-1]
    )
    return (
        np.bincount(doc_indices, surprisal * ~is_low_confidence, len(sentence_counts))
        + max_window_sums * _SURPRISAL_UNIT
    )


def _score_texts(model: ToxicityModel, threshold: float, texts: pa.RecordBatch) -> dict:
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    weights[model.features] = model.weights
    tokens = Tokens(texts["text"].tolist())
    first_tokens, last_tokens = _sentence_bounds(tokens)
    doc_indices = find_text_indices(tokens.bounds, first_tokens)
    word_weights = sum(weights[feature] for feature in _word_features(tokens))
    # Deduplicate words within each sentence so that repeats count only once.
    nonzero_indices = np.flatnonzero(word_weights)
    sentence_indices = find_text_indices(first_tokens, nonzero_indices)
    _, unique_indices = np.unique(
        tokens.hashes[nonzero_indices] + splitmix64(sentence_indices), return_index=True
    )
    evidence = np.bincount(
        sentence_indices[unique_indices],
        word_weights[nonzero_indices[unique_indices]],
        len(first_tokens),
    )
    surprisal = np.logaddexp(
        0, model.bias + evidence * (evidence >= MIN_EVIDENCE)
    ) - np.logaddexp(0, model.bias)
    sentence_scores = -np.expm1(-surprisal)
    sentence_counts = np.bincount(doc_indices, minlength=len(texts))
    non_toxic_probs = np.exp(
        -_document_surprisal(surprisal, doc_indices, sentence_counts, model.stretch)
    )
    doc_scores = 1 - (1 - model.leak * (sentence_counts > 0)) * non_toxic_probs

    offending_indices = np.flatnonzero(sentence_scores >= threshold)
    text_offsets = tokens.text_starts[doc_indices[offending_indices]]
    fields = [
        tokens.starts[first_tokens[offending_indices]] - text_offsets,
        tokens.ends[last_tokens[offending_indices]] - text_offsets,
        sentence_scores[offending_indices],
    ]
    offending = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
    return {
        "doc_id": texts["doc_id"],
        "score": doc_scores,
        "n_sentences": sentence_counts,
        "offending": lists(
            np.searchsorted(first_tokens[offending_indices], tokens.bounds), offending
        ),
    }
