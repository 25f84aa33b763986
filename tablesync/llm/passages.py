"""Deduplicate passages with sharded Aho-Corasick automata, keeping the first occurrence of each.

A single automaton for the whole corpus would not fit on one machine, and streaming every document through every
shard of it would be quadratic in the corpus size. Instead, documents are hash-partitioned into small shards, and
each shard's automaton holds only the recurring passages that can occur in that shard.

1. Each window of words selects a *seed*: its minimizer, the n-gram with the lowest hash. A window can only recur if
   its seed does, and adjacent windows share a seed, so only about one row is shuffled per eight words.
2. The phrases around recurring seeds are grouped by seed. Comparing their words confirms the recurring passages and
   identifies the first occurrence of each.
3. Each shard compiles its passages into an automaton and streams its full documents through it.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.expressions import MAX_LONG
from tablesync.llm.arrays import (
    RollingHash,
    Words,
    lengths_to_bounds,
    lists,
    find_minimizers,
    find_text_indices,
    expand_ranges,
    find_runs,
    assign_window_ids,
    window_starts,
)
from tablesync.llm.corpus import (
    BatchFunction,
    ddl_to_arrow_schema,
    select_id_and_text,
    map_groups,
    map_texts,
    materialised,
    split_batches_by_size,
    split_batch,
)
from tablesync.operators.joins import skew_join
from tablesync.sinks.workspace import stage, stage_measured

# A position in the corpus: the document id, a text hash to break ties between equal ids, and a word offset.
_POSITION_COLUMNS = ["doc_order", "tie", "start"]
_SEED_SCHEMA = "shard long, seed long, copies long"
_PASSAGE_SCHEMA = "shard long, phrase string, doc_order long, tie long, start long"
_PHRASE_SCHEMA = f"{_PASSAGE_SCHEMA}, seed long, crowded boolean, copies long"
_CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start long, end long>>"

# The automata read one character per word. A node's edges are searched linearly, so the alphabet is kept small.
_CHAR_BITS = 5


@dataclass(frozen=True)
class PassageOptions:
    """Options for passage deduplication. Only `window` affects the result.

    Attributes:
        window: Minimum number of consecutive words for a duplicate passage to be removed.
        shard_bytes: Average number of bytes of text processed by one automaton.
        task_phrases: Number of phrases a task compares at a time. A seed that occurs more often is treated as
            a hot key, and its windows are distributed across all tasks instead.
    """

    window: int = 20
    shard_bytes: int = 2 << 20
    task_phrases: int = 50_000

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("window must be at least 1")

    @property
    def seed_words(self) -> int:
        """Seed length in words: long enough to rarely recur by chance, short enough for many windows to share one."""
        return max(self.window // 3, 1)


def remove_recurring_passages(
    documents: DataFrame, options: PassageOptions = PassageOptions()
) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Earlier means in a document with a
    smaller id, or at a lower offset in the same one. Windows are matched against the input, not the cleaned text.

    Returns one row per input row: `doc_id`, `text` (the remaining words, joined by single spaces), `n_words`,
    `n_removed` and `spans` (the removed word ranges, end-exclusive). A null text has no words. Null ids sort last.
    Different texts with the same id are ordered by text hash; rows with the same id and text are treated as one
    document and get the same result. Other columns are ignored, and empty input produces empty output. A task's
    memory use is proportional to its longest text.
    """
    corpus_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sharded = (
        select_id_and_text(documents)
        .withColumns(
            {
                "doc_order": F.coalesce("doc_id", F.lit(MAX_LONG)),
                "tie": F.xxhash64("text", "doc_id"),
            }
        )
        .withColumn("shard", F.pmod("tie", corpus_bytes // options.shard_bytes + 1))
    )
    return _stream_shards(
        sharded,
        _recurring_passages(sharded, options),
        _compile_automaton,
        _CLEANED_SCHEMA,
    )


def _stream_shards(
    sharded: DataFrame,
    lookups: DataFrame,
    make_batch_fn: Callable[[pa.RecordBatch], BatchFunction],
    columns: str,
) -> DataFrame:
    """Build a batch function from each shard's lookup rows and stream the shard's documents through it."""
    schema = ddl_to_arrow_schema(columns)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_batch(batch, batch["turn"].to_numpy())
        )
        for _, shard_chunks in groupby(
            chunks, key=lambda chunk: chunk["shard"][0].as_py()
        ):
            shard_lookups, batch_fn = [], None
            for chunk in shard_chunks:
                if not chunk["text"][0].is_valid:
                    shard_lookups.append(chunk)
                    continue
                batch_fn = batch_fn or make_batch_fn(
                    pa.concat_batches([*shard_lookups, chunk[:0]])
                )
                yield from (
                    pa.record_batch(batch_fn(texts), schema=schema)
                    for texts in split_batches_by_size([chunk])
                )

    combined = sharded.unionByName(lookups, allowMissingColumns=True).repartition(
        "shard"
    )
    lookups_first = 2 * F.col("shard") + F.isnotnull("text").cast("int")
    return (
        combined.withColumn("turn", lookups_first)
        .sortWithinPartitions("turn")
        .mapInArrow(process_partition, columns)
    )


def _compute_window_seeds(
    options: PassageOptions, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, seed start offset and seed hash of every window."""
    hashes = RollingHash(words.hashes()).sliding(options.seed_words)
    windows = window_starts(words.bounds, options.window)
    seed_starts = find_minimizers(hashes, options.window - options.seed_words + 1)[
        windows
    ]
    return windows, seed_starts, hashes[seed_starts].view(np.int64)


def _count_seeds(options: PassageOptions, texts: pa.RecordBatch) -> dict:
    words = Words.of(texts["text"])
    windows, seed_starts, seeds = _compute_window_seeds(options, words)
    run_starts, _ = find_runs(seed_starts)
    occurrences = pa.table(
        {
            "shard": texts["shard"].take(
                find_text_indices(words.bounds, windows[run_starts])
            ),
            "seed": seeds[run_starts],
        }
    )
    counts = occurrences.group_by(["shard", "seed"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return {
        name: column.combine_chunks()
        for name, column in zip(["shard", "seed", "copies"], counts.columns)
    }


@materialised
def _recurring_seeds(sharded: DataFrame, options: PassageOptions) -> DataFrame:
    """Return each shard's seeds that occur more than once in the corpus, flagging those too frequent for one task."""
    seeds = stage(
        map_texts(
            sharded.select("shard", "text"),
            partial(_count_seeds, options),
            _SEED_SCHEMA,
        ),
        "seeds",
    )
    totals = (
        seeds.groupBy("seed").agg(F.sum("copies").alias("total")).filter("total > 1")
    )
    recurring = stage(
        totals.select("seed", (F.col("total") > options.task_phrases).alias("crowded")),
        "totals",
    )
    return seeds.drop("copies").join(recurring, "seed")


def _make_phrase_extractor(
    options: PassageOptions, recurring: pa.RecordBatch
) -> BatchFunction:
    """Return a function that extracts the distinct phrases around a shard's recurring seeds and their first positions.

    A phrase spans all consecutive windows that share a seed, or a single window if the seed is hot (`crowded`).
    """
    recurring_seeds = recurring["seed"].to_numpy()
    hot_seeds = recurring["seed"].filter(recurring["crowded"]).to_numpy()

    def extract_phrases(texts: pa.RecordBatch) -> dict:
        texts = texts.sort_by([("doc_order", "ascending"), ("tie", "ascending")])
        words = Words.of(texts["text"])
        windows, seed_starts, seeds = _compute_window_seeds(options, words)
        is_hot = np.isin(seeds, hot_seeds)
        run_starts, run_ends = find_runs(seed_starts, windows * is_hot)
        is_recurring = np.isin(seeds[run_starts], recurring_seeds)
        run_starts = run_starts[is_recurring]
        ends = windows[run_ends[is_recurring]] + options.window

        # A phrase is shorter than two windows, so its first window, last window and length uniquely identify it.
        window_ids = assign_window_ids(
            words.codes,
            np.append(windows[run_starts], ends - options.window),
            options.window,
        )
        first_window, last_window = window_ids.astype(np.int64).reshape(
            2, len(run_starts)
        )
        phrase_keys = (
            (first_window * len(window_ids) + last_window) * 2 * options.window
            + ends
            - windows[run_starts]
        )
        _, first_indices, copies = np.unique(
            phrase_keys, return_index=True, return_counts=True
        )
        run_starts = run_starts[first_indices]
        ends = ends[first_indices]
        starts = windows[run_starts]
        text_indices = find_text_indices(words.bounds, starts)
        return {
            **{
                name: texts[name].take(text_indices)
                for name in ("shard", "doc_order", "tie")
            },
            "phrase": words.joined(
                expand_ranges(starts, ends - starts), lengths_to_bounds(ends - starts)
            ),
            "start": starts - words.bounds[text_indices],
            "seed": seeds[run_starts],
            "crowded": is_hot[run_starts],
            "copies": copies,
        }

    return extract_phrases


@materialised
def _recurring_passages(sharded: DataFrame, options: PassageOptions) -> DataFrame:
    """Return the passages each shard must search for, with the position of their first occurrence in the corpus."""
    extracted = _stream_shards(
        sharded,
        _recurring_seeds(sharded, options),
        partial(_make_phrase_extractor, options),
        _PHRASE_SCHEMA,
    )
    phrases, metrics = stage_measured(extracted, "phrases", count=F.count("*"))

    bucket = F.pmod(
        F.xxhash64("seed"), metrics["count"] * 4 // options.task_phrases + 1
    )
    buckets = (
        phrases.filter("NOT crowded")
        .withColumn("bucket", bucket)
        .drop("seed", "crowded")
        .groupBy("bucket")
    )
    confirmed = map_groups(
        buckets, partial(_confirm_passages, options.window), _PASSAGE_SCHEMA
    )

    hot_windows = phrases.filter("crowded")
    totals = hot_windows.groupBy("phrase").agg(
        F.sum("copies").alias("total"),
        F.min(F.struct(*_POSITION_COLUMNS)).alias("place"),
    )
    first_positions = totals.filter("total > 1").select("phrase", "place.*")
    return confirmed.unionByName(
        skew_join(hot_windows.select("shard", "phrase"), first_positions, ["phrase"])
    )


def _confirm_passages(window: int, phrases: pa.RecordBatch) -> dict:
    """Find the maximal spans within phrases whose windows all recur and have consecutive first occurrences."""
    phrases = phrases.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    words = Words.of(phrases["phrase"])
    windows = window_starts(words.bounds, window)
    phrase_indices = find_text_indices(words.bounds, windows)
    window_ids = assign_window_ids(words.codes, windows, window)
    is_recurring = (
        np.bincount(window_ids, phrases["copies"].to_numpy()[phrase_indices])[
            window_ids
        ]
        > 1
    )
    first_offsets = windows[np.unique(window_ids, return_index=True)[1]][window_ids]

    run_starts, run_ends = find_runs(
        phrase_indices,
        is_recurring,
        windows - first_offsets,
        find_text_indices(words.bounds, first_offsets),
    )
    run_starts, run_ends = (
        run_starts[is_recurring[run_starts]],
        run_ends[is_recurring[run_starts]],
    )
    lengths = run_ends - run_starts + window
    source_indices = find_text_indices(words.bounds, first_offsets[run_starts])
    return {
        "shard": phrases["shard"].take(phrase_indices[run_starts]),
        "phrase": words.joined(
            expand_ranges(windows[run_starts], lengths), lengths_to_bounds(lengths)
        ),
        "doc_order": phrases["doc_order"].take(source_indices),
        "tie": phrases["tie"].take(source_indices),
        "start": phrases["start"].to_numpy()[source_indices]
        + first_offsets[run_starts]
        - words.bounds[source_indices],
    }


def _encode_words_as_chars(words: Words) -> list[str]:
    """Encode each text as a string with one hash-derived character per word."""
    char_codes = (words.hashes() >> (64 - _CHAR_BITS)).astype(np.uint8) + ord("A")
    encoded = char_codes.tobytes().decode("ascii")
    bounds = words.bounds.tolist()
    return [encoded[start:end] for start, end in zip(bounds, bounds[1:])]


def _compile_automaton(passages: pa.RecordBatch) -> BatchFunction:
    """Return a function that matches a shard's passages and removes all but their first occurrence in the corpus."""
    positions = zip(*(passages[name].to_numpy().tolist() for name in _POSITION_COLUMNS))
    first_positions = dict(
        zip(passages["phrase"].to_numpy(zero_copy_only=False), positions)
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for encoded in _encode_words_as_chars(Words.of(passages["phrase"])):
        automaton.add_word(encoded)
    automaton.make_automaton()

    def remove_duplicates(texts: pa.RecordBatch) -> dict:
        words = Words.of(texts["text"])
        word_strings = words.vocabulary.to_numpy(zero_copy_only=False)[
            words.codes
        ].tolist()
        is_removed = np.zeros(len(word_strings), bool)
        documents = zip(
            _encode_words_as_chars(words),
            words.bounds.tolist(),
            texts["doc_order"].tolist(),
            texts["tie"].tolist(),
        )
        for encoded, text_offset, doc_order, tiebreaker in (
            documents if first_positions else ()
        ):
            for end_index, length in automaton.iter(encoded):
                start = end_index + 1 - length
                span = slice(text_offset + start, text_offset + end_index + 1)
                # Different words can hash to the same character, so verify the match against the actual words.
                if first_positions.get(" ".join(word_strings[span])) not in (
                    None,
                    (doc_order, tiebreaker, start),
                ):
                    is_removed[span] = True
        return {"doc_id": texts["doc_id"], **_remove_words(words, is_removed)}

    return remove_duplicates


def _remove_words(words: Words, is_removed: np.ndarray) -> dict:
    cumulative_removed = lengths_to_bounds(is_removed)[words.bounds]
    text_indices = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    run_starts, run_ends = find_runs(text_indices, is_removed)
    run_starts, run_ends = (
        run_starts[is_removed[run_starts]],
        run_ends[is_removed[run_starts]],
    )
    text_offsets = words.bounds[text_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [run_starts - text_offsets, run_ends + 1 - text_offsets], ["start", "end"]
    )
    return {
        "text": words.joined(
            np.flatnonzero(~is_removed), words.bounds - cumulative_removed
        ),
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(cumulative_removed),
        "spans": lists(np.searchsorted(run_starts, words.bounds), spans),
    }
