"""Exact substring deduplication using a sparse suffix array built by prefix doubling.

Ranking the suffix at every byte would shuffle about 20 times the corpus size per doubling round. Instead, each
window of `length` bytes selects a content-defined *anchor* (a minimizer) near its start. Identical windows select
the same anchor, so only the suffixes at anchors need ranking, about one byte in 32.

1. Rank suffixes by a fingerprint of their leading bytes.
2. Pair each rank with that of an anchor near the end of its ranked prefix, then sort and re-rank the pairs,
   doubling the offset. A suffix is done once it is unique or shares `length` bytes with another.
3. Duplicate spans start and end between anchors, so compare those edge windows byte for byte within each rank.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.expressions import evaluate_once
from tablesync.functions.names import unique_column_name
from tablesync.llm.arrays import (
    RollingHash,
    find_minimizers,
    find_text_indices,
    to_byte_buffer,
    find_runs,
    splitmix64,
    assign_window_ids,
    window_starts,
)
from tablesync.llm.corpus import (
    select_id_and_text,
    map_groups,
    map_texts,
    materialised,
    split_by_hash_filter,
    text_digest,
)
from tablesync.operators.joins import skew_join
from tablesync.sinks.workspace import stage, stage_measured

# The windows that selected the anchor at `start` cover bytes `first` to `end`, which are known to occur at least
# `copies` times. `next` is the anchor whose rank is used to extend this anchor's prefix.
_ANCHOR_SCHEMA = "text_no long, start int, first int, end int, next int, copies long, fingerprint long"
_CONTEXT_SCHEMA = (
    "text_no long, first int, copies long, rank long, crowded boolean, context binary"
)
_SPAN_SCHEMA = "text_no long, start int, end int"


@dataclass(frozen=True)
class SubstringDedupOptions:
    """Options for substring deduplication.

    Attributes:
        length: Minimum length in bytes of a duplicate substring to remove.
        task_suffixes: Number of suffixes a task compares at a time. The windows of a rank that exceeds this
            limit are distributed across all tasks instead, with the same result.
    """

    length: int = 200
    task_suffixes: int = 50_000

    def __post_init__(self):
        if self.length < 4:
            raise ValueError("length must be at least 4")

    @property
    def choices(self) -> int:
        """Number of candidate anchor offsets at the start of each window."""
        return min(self.length // 3, 64)

    @property
    def gram(self) -> int:
        """Size in bytes of the n-gram hashed at each candidate offset to select the anchor."""
        return min(self.length // 12 + 1, 8)

    @property
    def first_offset(self) -> int:
        """Minimum distance between paired anchors in the first doubling round."""
        return max(self.choices * 2 // 5, 1)

    @property
    def first_prefix(self) -> int:
        """Initial prefix length in bytes. It determines the next anchor and fits in every window sharing this anchor."""
        return self.first_offset + self.choices + self.gram - 1


def remove_duplicate_spans(
    documents: DataFrame, options: SubstringDedupOptions = SubstringDedupOptions()
) -> DataFrame:
    """Remove every byte covered by a substring of `options.length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Substrings never
    cross document boundaries.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal removed UTF-8 byte ranges, sorted and
    end-exclusive) and `kept` (the remaining bytes; a span boundary may split a character). Null text is treated as
    empty. IDs do not affect matching and may be null or duplicated; a duplicate row counts as another occurrence.
    Other columns are ignored, and empty input produces empty output. A task's memory use is proportional to its
    longest text.
    """
    with_spans = _with_duplicate_spans(select_id_and_text(documents), "spans", options)
    remaining_bytes = evaluate_once(
        F.col("text").cast("binary"),
        lambda data: _bytes_outside_spans(data, F.col("spans")),
    )
    return with_spans.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def deduplicate_substrings(
    documents: DataFrame, options: SubstringDedupOptions = SubstringDedupOptions()
) -> DataFrame:
    """Remove duplicate substrings from `text` as in `remove_duplicate_spans`, preserving all other columns.

    A character split by a span boundary is removed entirely. Documents left empty or whitespace-only are dropped.
    Documents without duplicates pass through unchanged, even if their text is null or empty.
    """
    spans_col = unique_column_name(documents, "spans")
    is_unchanged = F.size(spans_col) == 0
    remaining_bytes = evaluate_once(
        F.col("text").cast("binary"),
        lambda data: _bytes_outside_spans(
            data, _expand_to_char_boundaries(data, F.col(spans_col))
        ),
    )
    cleaned_text = F.when(is_unchanged, F.col("text")).otherwise(
        remaining_bytes.cast("string")
    )
    # Drop rows with explode, because a row filter would be pushed down and recompute each cleaned text.
    filtered_text = F.explode(
        F.filter(F.array(cleaned_text), lambda text: is_unchanged | text.rlike(r"\S"))
    )
    return (
        _with_duplicate_spans(documents, spans_col, options)
        .withColumn("text", filtered_text)
        .drop(spans_col)
    )


def _with_duplicate_spans(
    documents: DataFrame, spans_col: str, options: SubstringDedupOptions
) -> DataFrame:
    digest_col = unique_column_name(documents, "digest")
    duplicate_spans = _repeated_spans(documents, options)
    candidates, non_candidates = split_by_hash_filter(
        documents, F.xxhash64("text"), duplicate_spans.select("text_hash")
    )
    joined = candidates.join(
        duplicate_spans.select("digest", "spans").toDF(digest_col, spans_col),
        text_digest() == F.col(digest_col),
        "left",
    )
    empty_spans = F.array().cast(duplicate_spans.schema["spans"].dataType)
    return (
        joined.drop(digest_col)
        .withColumn(spans_col, F.coalesce(spans_col, empty_spans))
        .union(non_candidates.withColumn(spans_col, empty_spans))
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans, joined as unvalidated strings since `array_join` rejects binary."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand both ends of each span to the nearest UTF-8 character boundary."""

    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = F.sequence(offset, offset + 3 * direction)
        return F.get(
            F.filter(
                candidates,
                lambda pos: ~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
            ),
            0,
        )

    return F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        ),
    )


@materialised
def _repeated_spans(documents: DataFrame, options: SubstringDedupOptions) -> DataFrame:
    """Return the `digest`, `text_hash` and `spans` to remove for each text that contains duplicate spans."""
    distinct_texts = (
        documents.filter(F.octet_length("text") >= options.length)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )
    id_exprs = {
        "digest": text_digest(),
        "text_hash": F.xxhash64("text"),
        "text_no": F.monotonically_increasing_id(),
    }
    texts = stage(distinct_texts.withColumns(id_exprs), "texts")
    anchors = map_texts(
        texts.select("text_no", "copies", "text"),
        partial(_find_anchors, options),
        _ANCHOR_SCHEMA,
    )
    suffixes = _ranked(anchors, ["fingerprint"], mostly_unique=True)
    interiors = _long_shared_prefixes(suffixes, options)
    spans = _merged(
        interiors.unionByName(_repeated_edges(suffixes, interiors, texts, options))
    )
    spans_by_text = spans.groupBy("text_no").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return spans_by_text.join(texts, "text_no").select("digest", "text_hash", "spans")


def _find_anchors(options: SubstringDedupOptions, texts: pa.RecordBatch) -> dict:
    data, bounds = to_byte_buffer(texts["text"])
    fingerprints = RollingHash(splitmix64(np.arange(256)).take(data))
    minimizers = find_minimizers(fingerprints.sliding(options.gram), options.choices)
    windows = window_starts(bounds, options.length)
    first_window, last_window = (
        windows[index] for index in find_runs(minimizers[windows])
    )
    end = last_window + options.length
    text_indices = find_text_indices(bounds, first_window)

    # Periodic text has one anchor per period, all with identical context. Collapse each run to its first anchor.
    run_first, run_last = find_runs(
        text_indices, fingerprints.between(first_window, end)
    )
    first_window = first_window[run_first]
    end = end[run_last]
    text_indices = text_indices[run_first]
    start = minimizers[first_window]
    text_offsets = bounds[text_indices]
    return {
        "text_no": texts["text_no"].take(text_indices),
        "start": start - text_offsets,
        "first": first_window - text_offsets,
        "end": end - text_offsets,
        "next": minimizers[start + options.first_offset] - text_offsets,
        "copies": texts["copies"].to_numpy()[text_indices] * (run_last - run_first + 1),
        "fingerprint": fingerprints.between(start, start + options.first_prefix).view(
            np.int64
        ),
    }


@materialised
def _ranked(
    suffixes: DataFrame, keys: list[str], mostly_unique: bool = False
) -> DataFrame:
    """Replace the key columns with their sort `rank` and its row count (`peers`), dropping unique suffixes.

    Keys are aggregated before sorting and the join back can be split across tasks, so hot keys are not a bottleneck.
    """
    suffixes = stage(suffixes, "suffixes")
    key_counts = suffixes.groupBy(*keys).agg(
        F.sum("copies").alias("occurrences"), F.count("*").alias("peers")
    )
    sorted_keys = stage(
        key_counts.filter("occurrences > 1").drop("occurrences"), "shared_keys"
    ).orderBy(*keys)
    ranks = stage(
        sorted_keys.withColumn("rank", F.monotonically_increasing_id()), "ranks"
    )
    if mostly_unique:
        suffixes, _ = split_by_hash_filter(
            suffixes, F.xxhash64(*keys), ranks.select(F.xxhash64(*keys))
        )
    return suffixes.join(ranks, keys).drop(*keys)


@materialised
def _long_shared_prefixes(
    suffixes: DataFrame, options: SubstringDedupOptions
) -> DataFrame:
    """Run prefix doubling and return the spans of the prefixes that are still duplicated at full length."""
    prefixes = suffixes.select(
        "text_no",
        "start",
        "next",
        "copies",
        "rank",
        (F.col("start") + options.first_prefix).alias("end"),
    )
    is_full_length = F.col("end") - F.col("start") >= options.length
    offset = options.first_offset
    min_prefix_length = options.first_prefix
    spans = []
    while min_prefix_length < options.length:
        left = prefixes.filter(~is_full_length).alias("left")
        right = prefixes.alias("right")
        pairs = left.join(
            right, F.expr("left.text_no = right.text_no AND left.next = right.start")
        ).selectExpr(
            "left.text_no",
            "left.start",
            "right.next",
            "right.end",
            # A periodic run's count only holds for its initial prefix; a longer one may extend past the run.
            "1L AS copies",
            "left.rank AS left_rank",
            "right.rank AS right_rank",
        )
        prefixes = _ranked(pairs, ["left_rank", "right_rank"])
        spans.append(prefixes.filter(is_full_length).select("text_no", "start", "end"))
        min_prefix_length = min_prefix_length + offset
        offset = 2 * offset
    known_duplicates = suffixes.filter("copies > 1").select(
        "text_no", F.col("first").alias("start"), "end"
    )
    return _merged(reduce(DataFrame.unionByName, spans, known_duplicates))


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    text_window = Window.partitionBy("text_no").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.count_if("after_gap").over(
        text_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    islands = (
        spans.withColumn("after_gap", F.col("start") > max_previous_end)
        .withColumn("gaps", gap_count)
        .groupBy("text_no", "gaps")
    )
    return islands.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "gaps"
    )


def _find_unresolved_ranks(suffixes: DataFrame, interiors: DataFrame) -> DataFrame:
    """Return the ranks with a window that is not fully covered by the spans found so far."""
    windows = suffixes.select("text_no", F.col("first").alias("start"), "end", "rank")
    spans_first_window = (
        Window.partitionBy("text_no")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    max_span_end = F.max(F.when(F.isnull("rank"), F.col("end")).otherwise(0)).over(
        spans_first_window
    )
    combined = windows.unionByName(interiors, allowMissingColumns=True).withColumn(
        "reach", max_span_end
    )
    return combined.filter("end > reach").select("rank").distinct()


@materialised
def _repeated_edges(
    suffixes: DataFrame,
    interiors: DataFrame,
    texts: DataFrame,
    options: SubstringDedupOptions,
) -> DataFrame:
    """Compare the windows of unresolved ranks and return the spans of those that occur more than once."""
    unresolved = skew_join(
        suffixes, _find_unresolved_ranks(suffixes, interiors), ["rank"], "left_semi"
    )
    request = F.struct(
        "first",
        F.least("end", F.col("start") + options.length).alias("end"),
        "copies",
        "rank",
        (F.col("peers") > options.task_suffixes).alias("crowded"),
    )
    requests = stage(
        unresolved.groupBy("text_no").agg(F.collect_list(request).alias("requests")),
        "requests",
    )
    candidates, _ = split_by_hash_filter(
        texts, F.xxhash64("text_no"), requests.select(F.xxhash64("text_no"))
    )
    extracted = map_texts(
        candidates.select("text_no", "text").join(requests, "text_no"),
        _extract_contexts,
        _CONTEXT_SCHEMA,
    )
    contexts, metrics = stage_measured(extracted, "contexts", count=F.count("*"))

    bucket = F.pmod(
        F.xxhash64("rank"), metrics["count"] * 4 // options.task_suffixes + 1
    )
    buckets = (
        contexts.filter("NOT crowded").withColumn("bucket", bucket).groupBy("bucket")
    )
    duplicate_spans = map_groups(
        buckets, partial(_compare_windows, options.length), _SPAN_SCHEMA
    )
    return duplicate_spans.unionByName(
        _compare_windows_by_shuffle(contexts.filter("crowded"), options.length)
    )


def _extract_contexts(texts: pa.RecordBatch) -> dict:
    data, bounds = to_byte_buffer(texts["text"])
    requests = texts["requests"].flatten()
    text_indices = np.repeat(np.arange(len(texts)), texts["requests"].value_lengths())
    starts, ends = (
        (bounds[text_indices] + requests.field(name).to_numpy()).tolist()
        for name in ("first", "end")
    )
    batch_bytes = data.tobytes()
    return {
        "text_no": texts["text_no"].take(text_indices),
        **{
            name: requests.field(name)
            for name in ("first", "copies", "rank", "crowded")
        },
        "context": [batch_bytes[start:end] for start, end in zip(starts, ends)],
    }


def _compare_windows(length: int, contexts: pa.RecordBatch) -> dict:
    data, bounds = to_byte_buffer(contexts["context"])
    windows = window_starts(bounds, length)
    context_indices = find_text_indices(bounds, windows)
    copies = contexts["copies"].to_numpy()[context_indices]
    is_duplicate = np.zeros(len(windows), bool)
    # Equal windows must share their first byte, so group by it and copy out only one group at a time.
    first_bytes = data[windows]
    for byte in np.unique(first_bytes):
        group_indices = np.flatnonzero(first_bytes == byte)
        window_ids = assign_window_ids(data, windows[group_indices], length)
        is_duplicate[group_indices] = (
            np.bincount(window_ids, copies[group_indices])[window_ids] > 1
        )
    run_first, run_last = find_runs(context_indices, is_duplicate)
    run_first, run_last = (
        run_first[is_duplicate[run_first]],
        run_last[is_duplicate[run_first]],
    )
    offsets = (contexts["first"].to_numpy() - bounds[:-1])[context_indices[run_first]]
    return {
        "text_no": contexts["text_no"].take(context_indices[run_first]),
        "start": windows[run_first] + offsets,
        "end": windows[run_last] + offsets + length,
    }


def _compare_windows_by_shuffle(contexts: DataFrame, length: int) -> DataFrame:
    """Find duplicates like `_compare_windows`, but shuffle individual windows for ranks too large for one task."""
    offset = F.col("offset")
    windows = contexts.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("context") - length))
    ).select(
        "text_no",
        "copies",
        (F.col("first") + offset).alias("start"),
        F.unhex(F.sha1(F.substring("context", offset + 1, length))).alias("window"),
    )
    duplicate_hashes = (
        windows.groupBy("window")
        .agg(F.sum("copies").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicate_windows = skew_join(windows, duplicate_hashes, ["window"], "left_semi")
    return duplicate_windows.select(
        "text_no", "start", (F.col("start") + length).alias("end")
    )
