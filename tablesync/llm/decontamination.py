"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Documents and items are converted to templates, with a typed placeholder for each such *slot*, and joined on the hashes
of their template windows. Aligned windows count as a match only if their names and units map one-to-one, as they do
when new values are substituted into a question. Numbers are exempt, since two of them are often equal by chance. A
slot may span several words, so "Mara buys 12" has the same template as "Mary Ann buys twenty-five". Texts are also
compared in lowercase without templating, since names cannot be identified in an all-caps copy.

*Boilerplate* (a stock phrase), such as an instruction that many items start with, does not identify any one item. It
is looked up only in documents that already match another window of the item, and never counts as a leak on its own.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.names import unique_column_name
from tablesync.llm.arrays import (
    RollingHash,
    lengths_to_bounds,
    lists,
    find_text_indices,
    expand_ranges,
    splitmix64,
    window_starts,
)
from tablesync.llm.corpus import (
    id_hash,
    select_id_and_text,
    map_texts,
    materialised,
    row_digest,
    split_by_hash_filter,
    text_digest,
    text_or_empty,
)
from tablesync.llm.tokens import DIGIT, SIGN, Tokens, isin_hashes, token_hashes
from tablesync.operators.joins import skew_join
from tablesync.sinks.workspace import stage, stage_measured

# English number words, and units of length, mass, volume, time, money, temperature and data.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
"""
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
    mile miles mph mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros percent degree degrees celsius fahrenheit kb mb gb tb
"""

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
# Separators that merge two tokens of the same type into one slot, as in New York, twenty-five, 3/4 and 10:30.
_JOINERS = [ord(char) for char in " -/:"]
_WINDOW_SCHEMA = "templated boolean, start long, fingerprint long, slots array<long>"
_ITEM_WINDOW_SCHEMA = (
    f"item_id long, item_key binary, template long, n_tokens long, {_WINDOW_SCHEMA}"
)
_WINDOW_KEY = ["fingerprint", "templated"]
_ITEM_VARIANT_KEY = ["item_key", "templated"]
_DOC_ITEM_KEY = ["row_key", "doc_id", "item_key", "item_id"]

# The bitmap filter prunes almost all document windows before the join. It is capped at 16 MB; a benchmark that
# saturates it only increases the false positive rate.
_FILTER_BITS_PER_WINDOW = 1024
_MAX_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class TemplateOptions:
    """Criteria for detecting a leaked item. In a template, a slot is one token regardless of its word count.

    Attributes:
        window: The number of tokens per window. A shorter item forms a single window of its own length.
        min_literals: The minimum number of non-slot tokens per window. See `find_short_items` for items with fewer.
        min_tokens: The minimum number of item tokens that matching windows must cover, both overall and excluding
            boilerplate. If an item has fewer, all must match. An item that is entirely boilerplate must match in full.
        min_consistency: The minimum fraction of slot value pairs that must map one-to-one. Values below 1 allow
            two names or units to be equal by chance on one side.
        numbers, units: The words treated as slots of these types, in addition to digits and signs such as % and $.
        stock_uses: A window is boilerplate if it occurs in more than this many items. Items that share a template
            count once.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_consistency: float = 0.8
    numbers: str = NUMBER_WORDS
    units: str = UNIT_WORDS
    stock_uses: int = 16


@materialised
def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    options: TemplateOptions = TemplateOptions(),
) -> DataFrame:
    """Return one row for each pair of a document and a `benchmark` item (`item_id`, `text`) that it contains.

    The columns are `row_key` (a digest of id and text), `doc_id`, `item_id`, `coverage` (the fraction of the item's
    tokens matched) and `changed_slots` (0 for a verbatim copy). Matching ignores case and punctuation. Null and empty
    texts never match; all others are scanned in full. Ids may be null or duplicated on both sides, and rows are
    deduplicated by id and text. Other columns are ignored, and either table may be empty.
    """
    lengths = F.collect_set(F.least("n_tokens", F.lit(options.window)))
    item_windows = _build_item_windows(_prepare_items(benchmark), options)
    item_windows, metrics = stage_measured(
        item_windows, "item_windows", windows=F.count("*"), lengths=lengths
    )
    keyed_docs = select_id_and_text(documents).withColumn(
        "row_key", row_digest(text_digest())
    )
    extract_candidates = partial(
        _extract_windows,
        options,
        metrics["lengths"],
        _build_window_bitmap(item_windows, metrics["windows"]),
    )
    doc_windows = map_texts(
        keyed_docs, extract_candidates, f"doc_id long, row_key binary, {_WINDOW_SCHEMA}"
    ).distinct()
    doc_windows = doc_windows.withColumnsRenamed(
        {"start": "found_at", "slots": "found_slots"}
    )
    matches = _matched_tokens(
        _join_matching_windows(doc_windows, item_windows, options), options
    )

    has_min_tokens = F.col("matched") >= F.least("n_tokens", F.lit(options.min_tokens))
    leaks = matches.filter(
        has_min_tokens & (F.col("matched_own") >= F.col("needed_own"))
    )
    coverage = F.col("matched") / F.col("n_tokens")
    changed_slots = F.max_by("changed", F.struct(coverage, ~F.col("templated")))
    return (
        leaks.groupBy(*_DOC_ITEM_KEY)
        .agg(F.max(coverage).alias("coverage"), changed_slots.alias("changed_slots"))
        .drop("item_key")
    )


def find_short_items(
    benchmark: DataFrame, options: TemplateOptions = TemplateOptions()
) -> DataFrame:
    """Return the `item_id` and `text` of items, such as "Yes.", that are too short for `find_leaks` to detect."""
    items = _prepare_items(benchmark)
    return items.join(
        _build_item_windows(items, options), "item_key", "left_anti"
    ).drop("item_key")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    options: TemplateOptions = TemplateOptions(),
) -> DataFrame:
    """Summarize the results of `find_leaks` for every input row.

    Return `doc_id`, `contaminated`, `n_items`, and the `coverage`, `item_id` and `changed_slots` of the item with
    the highest coverage, breaking ties by highest id. A clean document has coverage 0 and a null item.
    """
    leaks_by_doc = find_leaks(documents, benchmark, options).groupBy("row_key")
    best_match = F.max(F.struct("coverage", "item_id", "changed_slots"))
    leak_summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    doc_keys = select_id_and_text(documents).select(
        "doc_id", row_digest(text_digest()).alias("row_key")
    )
    return doc_keys.join(leak_summary, "row_key", "left").select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("best.coverage").alias("coverage"),
        "best.item_id",
        "best.changed_slots",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    options: TemplateOptions = TemplateOptions(),
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, preserving all input columns regardless of their names."""
    key_column = unique_column_name(documents, "row_key")
    leaks = find_leaks(documents, benchmark, options)
    candidate_docs, clean_docs = split_by_hash_filter(
        documents, id_hash(), leaks.select(id_hash())
    )
    contaminated_keys = leaks.select(F.col("row_key").alias(key_column))
    return clean_docs.union(
        candidate_docs.join(
            contaminated_keys,
            row_digest(text_digest()) == F.col(key_column),
            "left_anti",
        )
    )


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    item_key = row_digest(text_digest(), "item_id").alias("item_key")
    return benchmark.select(
        F.col("item_id").cast("long"), text_or_empty(), item_key
    ).distinct()


def _build_item_windows(items: DataFrame, options: TemplateOptions) -> DataFrame:
    return map_texts(
        items,
        partial(_extract_windows, options, range(1, options.window), None),
        _ITEM_WINDOW_SCHEMA,
    )


def _covered_tokens(starts: Column, options: TemplateOptions) -> Column:
    """Return the distinct token positions covered by the item windows that begin at `starts`."""
    end_offset = F.least("n_tokens", F.lit(options.window)) - 1
    return F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + end_offset))
        )
    )


def _annotate_boilerplate(
    item_windows: DataFrame, options: TemplateOptions
) -> DataFrame:
    """Add each window's item-specific token positions (`own`) and the number required for a leak (`needed_own`).

    Only windows flagged as `leads` generate candidate document-item pairs. These are the non-boilerplate windows, or
    the item's rarest window if all are boilerplate.
    """
    frequencies = item_windows.groupBy(_WINDOW_KEY).agg(
        F.count_distinct("template").alias("uses")
    )
    counted_windows = skew_join(item_windows, frequencies, _WINDOW_KEY)
    is_boilerplate = F.col("uses") > options.stock_uses
    variant_stats = counted_windows.groupBy(*_ITEM_VARIANT_KEY, "n_tokens").agg(
        F.size(_covered_tokens(F.collect_list("start"), options)).alias("n_covered"),
        _covered_tokens(
            F.collect_list(F.when(is_boilerplate, F.col("start"))), options
        ).alias("stock"),
        F.min_by("start", F.struct("uses", "start")).alias("rarest"),
    )
    n_specific = F.col("n_covered") - F.size("stock")
    tokens = _covered_tokens(F.array("start"), options)
    return counted_windows.join(variant_stats, [*_ITEM_VARIANT_KEY, "n_tokens"]).select(
        *item_windows.drop("template").columns,
        (~is_boilerplate | (F.col("start") == F.col("rarest"))).alias("leads"),
        F.when(n_specific > 0, F.array_except(tokens, "stock"))
        .otherwise(tokens)
        .alias("own"),
        F.when(n_specific > 0, F.least(n_specific, F.lit(options.min_tokens)))
        .otherwise(F.col("n_covered"))
        .alias("needed_own"),
    )


def _join_matching_windows(
    doc_windows: DataFrame, item_windows: DataFrame, options: TemplateOptions
) -> DataFrame:
    """Join matching document and item windows, skipping document-item pairs that share only non-lead boilerplate."""
    annotated_windows = _annotate_boilerplate(item_windows, options)
    annotated_windows, metrics = stage_measured(
        annotated_windows, "marked_windows", stock=F.count_if(~F.col("leads"))
    )
    if not metrics["stock"]:
        return doc_windows.join(annotated_windows, _WINDOW_KEY)
    doc_windows = stage(doc_windows, "found")
    hits = stage(
        doc_windows.join(annotated_windows.filter("leads"), _WINDOW_KEY), "hits"
    )
    boilerplate_candidates = skew_join(
        hits.select("row_key", *_ITEM_VARIANT_KEY).distinct(),
        annotated_windows.filter("NOT leads"),
        _ITEM_VARIANT_KEY,
    )
    return hits.unionByName(
        boilerplate_candidates.join(doc_windows, ["row_key", *_WINDOW_KEY])
    )


def _matched_tokens(hits: DataFrame, options: TemplateOptions) -> DataFrame:
    """Count tokens `matched` with consistent slots, and slots `changed`, per document and plain or templated item."""
    group_key = [*_DOC_ITEM_KEY, "templated", "n_tokens", "needed_own"]
    # Hits with the same document-to-item offset form one occurrence, so the item's length bounds the collected lists.
    occurrences = hits.groupBy(
        *group_key, (F.col("found_at") - F.col("start")).alias("shift")
    ).agg(
        F.collect_set("start").alias("starts"),
        F.array_distinct(F.flatten(F.collect_list("own"))).alias("own"),
        F.array_distinct(
            F.flatten(F.collect_list(F.arrays_zip("slots", "found_slots")))
        ).alias("pairings"),
    )
    non_numeric_pairs = F.filter("pairings", lambda pair: pair["slots"] % 2 == 0)
    conflicts = F.size(non_numeric_pairs) - F.least(
        *(
            F.size(F.array_distinct(non_numeric_pairs[side]))
            for side in ("slots", "found_slots")
        )
    )
    changed_slots = F.size(
        F.filter("pairings", lambda pair: pair["slots"] != pair["found_slots"])
    )
    consistent_matches = occurrences.filter(
        F.size("pairings") - conflicts >= options.min_consistency * F.size("pairings")
    )
    zipped_positions = F.arrays_zip(_covered_tokens(F.col("starts"), options), "own")
    tokens = consistent_matches.select(
        *group_key,
        changed_slots.alias("changed"),
        F.inline(zipped_positions).alias("token", "own_token"),
    )
    return tokens.groupBy(*group_key).agg(
        F.size(F.collect_set("token")).alias("matched"),
        F.size(F.collect_set("own_token")).alias("matched_own"),
        F.max("changed").alias("changed"),
    )


def _build_window_bitmap(windows: DataFrame, count: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by the low bits of each window's hash."""
    n_bits = min(
        max(1 << (count * _FILTER_BITS_PER_WINDOW).bit_length(), 64), _MAX_FILTER_BITS
    )
    word_index = F.shiftright(F.col("fingerprint").bitwiseAND(n_bits - 1), 6).alias(
        "word"
    )
    nonzero_words = (
        windows.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _classify_slot_types(options: TemplateOptions, tokens: Tokens) -> np.ndarray:
    """Classify each token independently of its context, so a passage gets the same types wherever it appears."""
    is_number = (tokens.kinds == DIGIT) | isin_hashes(
        tokens.hashes, token_hashes(options.numbers)
    )
    is_unit = (tokens.kinds == SIGN) | isin_hashes(
        tokens.hashes, token_hashes(options.units)
    )
    return np.select(
        [is_number, is_unit, tokens.capitalised], [_NUMBER, _UNIT, _NAME], _LITERAL
    )


def _build_templates(
    options: TemplateOptions, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge multi-word slots and return the resulting token types, token values and text bounds."""
    types = _classify_slot_types(options, tokens)
    merge_candidates = 1 + np.flatnonzero(
        (types[1:] == types[:-1]) & (types[1:] != _LITERAL)
    )
    previous_ends = tokens.ends[merge_candidates - 1]
    merged_indices = merge_candidates[
        (tokens.starts[merge_candidates] == previous_ends + 1)
        & np.isin(tokens.points[previous_ends], _JOINERS)
    ]
    start_indices = np.delete(np.arange(len(types)), merged_indices)
    return (
        types[start_indices],
        np.add.reduceat(tokens.hashes, start_indices),
        np.searchsorted(start_indices, tokens.bounds),
    )


def _extract_windows(
    options: TemplateOptions,
    lengths: Iterable[int],
    bitmap: np.ndarray | None,
    texts: pa.RecordBatch,
) -> dict:
    """Extract plain and templated windows from `texts`, with slot values whose lowest bit is set for numbers.

    Windows of the shorter `lengths` are extracted along with the full-size ones. For documents, windows of every
    length are filtered by `bitmap`. For items, `bitmap` is None and a shorter window must span the entire item.
    """
    # Replace ß with "ss" to match its uppercase form, SS.
    tokens = Tokens(
        [normalize("NFKC", text).replace("ß", "ss") for text in texts["text"].tolist()]
    )
    types, values, template_bounds = _build_templates(options, tokens)
    is_slot = types != _LITERAL

    # Append the templates after the plain texts and process them as additional texts.
    symbols = np.append(
        tokens.hashes,
        np.where(is_slot, splitmix64(np.arange(_NAME + 1))[types], values),
    )
    bounds = np.append(tokens.bounds, len(tokens.hashes) + template_bounds[1:])
    slot_offsets = np.append(
        np.zeros(len(tokens.hashes), np.int64), lengths_to_bounds(is_slot)
    )
    rolling_hash, windows = RollingHash(symbols), []
    for length in sorted({*lengths, options.window}):
        starts = window_starts(bounds, length)
        hashes = rolling_hash.sliding(length).view(np.int64)
        if bitmap is not None:
            bits = bitmap[hashes >> 6 & len(bitmap) - 1] >> (hashes & 63) & 1
            starts = starts[bits[starts] == 1]
        elif length < options.window:
            starts = bounds[:-1][np.diff(bounds) == length]
        slot_counts = slot_offsets[starts + length] - slot_offsets[starts]
        has_min_literals = length - slot_counts >= min(
            options.min_literals, options.window
        )
        windows.append(
            np.stack([starts, slot_counts, hashes[starts]])[:, has_min_literals]
        )
    starts, slot_counts, hashes = np.concatenate(windows, axis=1)

    tagged_values = (values << 1 | (types == _NUMBER))[is_slot]
    text_indices = find_text_indices(bounds, starts)
    slots = tagged_values[expand_ranges(slot_offsets[starts], slot_counts)]
    template_hashes = rolling_hash.between(
        bounds[len(texts) : -1], bounds[len(texts) + 1 :]
    ).view(np.int64)
    return {
        **{
            name: texts[name].take(text_indices % len(texts))
            for name in texts.schema.names
            if name != "text"
        },
        "templated": text_indices >= len(texts),
        "start": starts - bounds[text_indices],
        "n_tokens": np.diff(bounds)[text_indices],
        "template": template_hashes[text_indices % len(texts)],
        "fingerprint": hashes,
        "slots": lists(lengths_to_bounds(slot_counts), slots.view(np.int64)),
    }
