"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Each text gets a signature (the minima of many universal hashes over its shingles), split into bands. Distinct
   texts that match on a whole band share a bucket, and only those texts are ever shuffled.
2. Overlapping buckets are bundled so that a text is shuffled once rather than once per band. Within a bundle, texts
   that share a bucket are verified on their signatures and then on their full shingle sets. Texts that are
   already connected are not compared, and each task emits only a spanning forest.
3. The large-star/small-star algorithm computes connected components from the edges.

A bucket too large for one task is split into blocks that share a pivot text. Only the texts outside its largest
component are then compared with the other blocks, so no edge is lost. Pages built from one template collide in a
bucket without meeting the threshold; an exact prefix filter prunes those pairs, within a task and across blocks.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.names import unique_column_name
from tablesync.llm.arrays import (
    RollingHash,
    Words,
    lengths_to_bounds,
    lists,
    find_text_indices,
    expand_ranges,
    to_byte_buffer,
    splitmix64,
    assign_window_ids,
    window_starts,
)
from tablesync.llm.components import connected_components
from tablesync.llm.corpus import (
    select_id_and_text,
    map_groups,
    map_texts,
    materialised,
    row_digest,
    split_by_hash_filter,
    text_digest,
)
from tablesync.llm.prefixes import PrefixIndex, find_prefix_candidates
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import get_latest_rows, deduplicate
from tablesync.sinks.workspace import stage, stage_measured

_SKETCH_SCHEMA = "digest binary, text_hash long, doc_id long, weight long, n_shingles long, buckets array<long>"
_CANDIDATE_SCHEMA = "text_no long, text string, buckets array<long>, signature binary"
# Bytes added to each text's weight, which limits a block of very short texts to a few thousand rows.
_TEXT_OVERHEAD = 2048
# A pair is pruned when its signature agreement is this many standard deviations below the threshold.
_SIGNATURE_MARGIN = 5.5
# Below this many texts, comparing signatures is cheaper than sorting shingles by frequency. Both find the same edges.
_MIN_INDEXED_TEXTS = 64


@dataclass(frozen=True)
class MinHashOptions:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: The number of consecutive words in a shingle.
        min_percent: The minimum Jaccard similarity for two shingle sets to be linked, in percent.
        bands, band_rows: A pair with similarity s shares no bucket with probability (1 - s^band_rows)^bands. For
            the defaults that is 5 in ten million at the threshold, and far less above it.
        block_bytes: How much text one task compares at a time. It does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 6
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Counts must be positive, and min_percent between 1 and 100"
            )

    @property
    def hash_count(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> float:
        """The number of matching signature values a pair needs before its full shingle sets are compared."""
        threshold = self.min_percent / 100
        return self.hash_count * threshold - _SIGNATURE_MARGIN * math.sqrt(
            self.hash_count * threshold * (1 - threshold)
        )


def find_near_duplicates(
    documents: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Cluster documents into connected components by shingle set similarity.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle
    becomes a single shingle. A null or blank text has no shingles and is never linked.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest ID in its cluster) and
    `kept` (whether that is the row's ID). Rows are linked by text only, so rows sharing an ID may be in different
    clusters, and duplicate rows get the same result. A null ID is kept only if all IDs in its cluster are null. Other
    columns are ignored, and empty input gives empty output. Task memory is proportional to the task's longest text.
    """
    rows = select_id_and_text(documents).select("doc_id", text_digest().alias("digest"))
    component = F.when(F.col("n_shingles") > 0, F.col("keeper.doc_id")).otherwise(
        F.col("doc_id")
    )
    return rows.join(_keepers(documents, options), "digest").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by `find_near_duplicates`.

    The row with the smallest ID is kept, nulls last; ties are broken by hashes of the text and the other columns.
    Documents with null or blank text are retained, but deduplicated on ID and text.
    """
    key_col = unique_column_name(documents, "key")
    marker_col = unique_column_name(documents, "place")
    representatives = (
        _keepers(documents, options).filter("digest = keeper.digest").select("keeper.*")
    )
    markers = representatives.select(
        row_digest(F.col("digest")).alias(key_col), F.lit(True).alias(marker_col)
    )
    # The window group limit drops duplicate rows before the shuffle, and the join reuses that shuffle.
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct(documents["*"]).cast("string"))
    )
    ranked = documents.withColumn(key_col, row_digest(text_digest())).withColumn(
        marker_col, F.row_number().over(dedup_window)
    )
    marked = (
        ranked.filter(F.col(marker_col) == 1)
        .drop(marker_col)
        .join(markers, key_col, "left")
    )
    return marked.filter(
        F.col(marker_col) | F.isnull("text") | ~F.col("text").rlike(r"\S")
    ).drop(key_col, marker_col)


@materialised
def _keepers(documents: DataFrame, options: MinHashOptions) -> DataFrame:
    """Return each distinct text's `digest`, `n_shingles` and `keeper` (its cluster representative's ID and digest)."""
    rows = select_id_and_text(documents).withColumns(
        {"digest": text_digest(), "text_hash": F.xxhash64("text")}
    )
    deduplicated = get_latest_rows(
        map_texts(rows, partial(_compute_sketches, options), _SKETCH_SCHEMA),
        ["digest"],
        [F.bitwise_not("doc_id")],
    )
    sketches = stage(
        deduplicated.withColumn("text_no", F.monotonically_increasing_id()), "sketches"
    )
    labelled = _with_component(sketches, _find_components(rows, sketches, options))
    candidate = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")
    representatives = labelled.groupBy("component").agg(
        F.min(candidate).alias("keeper")
    )
    return skew_join(labelled, representatives, ["component"]).select(
        "digest", "n_shingles", "keeper"
    )


def _with_component(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Add each text's `component`, defaulting to its own `text_no` if it has no edges."""
    joined = texts.join(
        components.withColumnRenamed("node", "text_no"), "text_no", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "text_no"))


def _find_components(
    rows: DataFrame, sketches: DataFrame, options: MinHashOptions
) -> DataFrame:
    members, metrics = stage_measured(
        _bundle_buckets(sketches, options),
        "bundles",
        split=F.count_if(F.col("blocks") > 1),
    )
    texts = _stage_candidates(
        rows, sketches.join(members, "text_no", "left_semi"), options
    )
    hashed_block = F.array(F.pmod(F.xxhash64("text_no", "bundle"), "blocks"))
    blocks = F.when(
        F.col("text_no") == F.col("pivot"), _index_sequence(F.col("blocks"))
    ).otherwise(hashed_block)
    assignments = members.withColumn("block", F.explode(blocks))
    tiles = assignments.select(
        "text_no",
        F.col("text_no").alias("component"),
        F.xxhash64("bundle", "block").alias("tile"),
    )
    components = connected_components(_find_verified_edges(tiles, texts, options))
    if not metrics["split"]:
        return components
    split_members = _with_component(members.filter("blocks > 1"), components)
    linkable = _linkable(
        texts.join(split_members.select("text_no", "component").distinct(), "text_no"),
        options,
    )
    tiles = _build_unmerged_tiles(
        stage(split_members.join(linkable, "text_no", "left_semi"), "split"), options
    )
    return connected_components(
        components.union(_find_verified_edges(tiles, texts, options))
    )


@materialised
def _linkable(texts: DataFrame, options: MinHashOptions) -> DataFrame:
    """Return the `text_no` of each text that may be similar to a text in another component."""
    schema = "text_no long, component long, size long, shingle long"
    shingles = map_texts(
        texts.select("text_no", "component", "text"),
        partial(_explode_shingles, options),
        schema,
    )
    return find_prefix_candidates(stage(shingles, "shingles"), options.min_percent)


def _stage_candidates(
    rows: DataFrame, sketches: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Stage the texts for the given sketches with their signatures, which are cheaper to recompute than to store."""
    candidate_keys = stage(sketches.select("text_no", "digest", "text_hash"), "wanted")
    prefiltered, _ = split_by_hash_filter(
        rows, F.col("text_hash"), candidate_keys.select("text_hash")
    )
    texts = deduplicate(prefiltered.select("digest", "text"), ["digest"])
    candidates = texts.join(candidate_keys, "digest").select("text_no", "text")
    return stage(
        map_texts(candidates, partial(_compute_sketches, options), _CANDIDATE_SCHEMA),
        "candidates",
    )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


@materialised
def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts, each with the bucket's minimum `text_no` as `lowest`."""
    members = sketches.select("text_no", "weight", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("text_no").alias("lowest"), F.count("*").alias("size")
    )
    return members.join(
        stage(buckets.filter("size > 1").drop("size"), "buckets"), "bucket"
    )


def _bundle_buckets(sketches: DataFrame, options: MinHashOptions) -> DataFrame:
    """Assign each shared bucket to a single bundle, and return each bundle's texts, `blocks` count and `pivot`.

    A bundle's ID is the minimum `text_no` within two hops of a bucket. A bundle that would exceed the block size is
    split back into its buckets, since their texts may have little in common.
    """
    members = _shared_buckets(sketches)
    text_labels = members.groupBy("text_no").agg(F.min("lowest").alias("home"))
    bucket_labels = (
        members.join(text_labels, "text_no")
        .groupBy("bucket")
        .agg(F.min("home").alias("home"))
    )
    labelled = stage(
        skew_join(members.drop("lowest"), bucket_labels, ["bucket"]), "named"
    )
    weights = (
        labelled.drop("bucket")
        .distinct()
        .groupBy("home")
        .agg(F.sum("weight").alias("total"))
    )
    bundle = F.when(F.col("total") <= options.block_bytes, F.col("home")).otherwise(
        F.col("bucket")
    )
    bundled = skew_join(labelled, weights, ["home"]).select(
        bundle.alias("bundle"), "text_no", "weight"
    )
    bundled = stage(bundled.distinct(), "bundled")
    layouts = bundled.groupBy("bundle").agg(
        F.ceil(F.sum("weight") / options.block_bytes).alias("blocks"),
        F.min_by("text_no", F.xxhash64("bundle", "text_no")).alias("pivot"),
    )
    return skew_join(bundled, layouts, ["bundle"])


def _build_unmerged_tiles(members: DataFrame, options: MinHashOptions) -> DataFrame:
    """Pair each block of texts outside a bundle's largest component with every other block of the bundle."""
    component_weights = members.groupBy("bundle", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(F.struct("weight", "component"))
    layouts = component_weights.groupBy("bundle").agg(
        largest["component"].alias("main"),
        F.ceil(largest["weight"] / options.block_bytes).alias("main_blocks"),
        F.ceil((F.sum("weight") - largest["weight"]) / options.block_bytes).alias(
            "stray_blocks"
        ),
    )
    in_main = F.col("component") == F.col("main")
    unmerged_blocks = F.col("stray_blocks")
    id_hash = F.xxhash64("text_no")
    assignments = skew_join(
        members, layouts.filter(unmerged_blocks > 0), ["bundle"]
    ).select(
        "bundle",
        "text_no",
        "component",
        F.when(in_main, unmerged_blocks + F.pmod(id_hash, "main_blocks"))
        .otherwise(F.pmod(id_hash, unmerged_blocks))
        .alias("own"),
        F.explode(
            _index_sequence(
                F.when(in_main, unmerged_blocks).otherwise(
                    unmerged_blocks + F.col("main_blocks")
                )
            )
        ).alias("other"),
    )
    tile = F.xxhash64("bundle", F.least("own", "other"), F.greatest("own", "other"))
    return assignments.filter("own != other").select(
        "text_no", "component", tile.alias("tile")
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, options: MinHashOptions
) -> DataFrame:
    tile_texts = tiles.join(texts, "text_no")
    return map_groups(
        tile_texts.groupBy("tile"),
        partial(_link_tile, options),
        "node long, component long",
    )


def _build_shingle_sets(
    options: MinHashOptions, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as collision-free batch-local IDs and as hashes, plus per-text bounds."""
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    # Pad non-empty texts that are shorter than a shingle so they produce exactly one.
    padding = np.where(lengths > 0, np.maximum(options.shingle_words - lengths, 0), 0)
    pad_offsets = np.repeat(words.bounds[1:], padding)
    bounds = lengths_to_bounds(lengths + padding)
    starts = window_starts(bounds, options.shingle_words)
    shingle_ids = assign_window_ids(
        np.insert(words.codes, pad_offsets, -1), starts, options.shingle_words
    )
    hashes = np.zeros(len(shingle_ids), np.uint64)
    hashes[shingle_ids] = RollingHash(
        np.insert(words.hashes(), pad_offsets, 1)
    ).sliding(options.shingle_words)[starts]

    packed_keys = np.sort(find_text_indices(bounds, starts) << 32 | shingle_ids)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    shingle_ids = packed_keys & 0xFFFFFFFF
    return (
        shingle_ids,
        hashes[shingle_ids],
        np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32),
    )


def _explode_shingles(options: MinHashOptions, texts: pa.RecordBatch) -> dict:
    _, hashes, bounds = _build_shingle_sets(options, texts["text"])
    sizes = np.diff(bounds)
    text_columns = {
        "text_no": texts["text_no"].to_numpy(),
        "component": texts["component"].to_numpy(),
        "size": sizes,
    }
    return {
        **{name: np.repeat(values, sizes) for name, values in text_columns.items()},
        "shingle": hashes.view(np.int64),
    }


def _compute_sketches(options: MinHashOptions, texts: pa.RecordBatch) -> dict:
    _, hashes, bounds = _build_shingle_sets(options, texts["text"])
    sizes = np.diff(bounds)
    starts = bounds[:-1][sizes > 0]
    # Multiply-add-shift hashing: a strongly universal family on 32-bit keys (Dietzfelbinger, 1996).
    keys = splitmix64(hashes) >> 32
    values = np.empty_like(hashes)
    factors, addends = splitmix64(np.arange(2 * options.hash_count)).reshape(2, -1)
    min_hashes = np.empty((len(starts), options.hash_count), np.uint64)
    for column, (factor, addend) in enumerate(zip(factors, addends)):
        np.add(np.multiply(keys, factor, out=values), addend, out=values)
        min_hashes[:, column] = np.minimum.reduceat(values, starts)

    signatures = np.zeros((len(texts), options.hash_count), np.uint8)
    signatures[sizes > 0] = (min_hashes >> 32).astype(np.uint8)
    buckets = (
        splitmix64(min_hashes).reshape(-1, options.band_rows).sum(axis=1).view(np.int64)
    )
    return {
        **dict(zip(texts.schema.names, texts.columns)),
        "weight": pc.binary_length(texts["text"]).to_numpy() + np.int64(_TEXT_OVERHEAD),
        "n_shingles": sizes,
        "buckets": lists(lengths_to_bounds((sizes > 0) * options.bands), buckets),
        "signature": [signature.tobytes() for signature in signatures],
    }


def _link_tile(options: MinHashOptions, texts: pa.RecordBatch) -> dict:
    """Link each text's component to the smallest component ID reachable through verified pairs in the tile."""
    initial_labels = texts["component"].to_numpy()
    buckets = texts["buckets"].flatten().to_numpy().reshape(len(texts), -1)
    signatures = to_byte_buffer(texts["signature"])[0].reshape(len(texts), -1)
    shingles, _, bounds = _build_shingle_sets(options, texts["text"])
    sizes = np.diff(bounds)
    last_seen_in = np.full(shingles.max() + 1, -1, np.int32)
    labels = initial_labels.copy()
    prefix_index = (
        PrefixIndex(shingles, bounds, options.min_percent)
        if len(texts) >= _MIN_INDEXED_TEXTS
        else None
    )
    by_size = np.argsort(sizes, kind="stable")
    for rank, current in enumerate(by_size[1:].tolist(), 1):
        candidates = prefix_index and prefix_index.partners(
            current, limit=rank + sizes[current]
        )
        candidates = by_size[:rank] if candidates is None else candidates
        candidates = candidates[labels[candidates] != labels[current]]
        if not len(candidates):
            continue
        candidates = candidates[(buckets[candidates] == buckets[current]).any(axis=1)]
        agreement = (signatures[candidates] == signatures[current]).sum(axis=1)
        candidates = candidates[
            np.argsort(-agreement)[
                : np.count_nonzero(agreement >= options.min_agreement)
            ]
        ]
        last_seen_in[shingles[bounds[current] : bounds[current + 1]]] = current
        # Verify the best candidate first: once it is linked, the rest of its component can be skipped.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[labels[batch] != labels[current]]
            if len(batch):
                is_shared = (
                    last_seen_in[shingles[expand_ranges(bounds[batch], sizes[batch])]]
                    == current
                )
                n_shared = np.add.reduceat(
                    is_shared, lengths_to_bounds(sizes[batch])[:-1], dtype=np.int64
                )
                matches = batch[
                    100 * n_shared
                    >= options.min_percent * (sizes[batch] + sizes[current] - n_shared)
                ]
                labels_to_merge = labels[np.append(matches, current)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return {
        "node": initial_labels[labels != initial_labels],
        "component": labels[labels != initial_labels],
    }
