"""Prefix filtering for Jaccard similarity (Xiao et al., 2008), which prunes candidate pairs with no false negatives.

With shingles globally ordered by ascending frequency, two sets that meet the similarity threshold share a shingle near
the start of both: within the *short prefix* of the smaller set and the *long prefix* of the other. Pages that share
only boilerplate start with their unique shingles, so they produce no candidate pairs.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.arrays import lengths_to_bounds, expand_ranges
from tablesync.operators.joins import skew_join
from tablesync.sinks.workspace import stage

ArrayOrColumn = np.ndarray | Column


def _in_long_prefix(
    place: ArrayOrColumn, size: ArrayOrColumn, percent: int
) -> ArrayOrColumn:
    return 100 * (size - place) >= percent * size


def _in_short_prefix(
    place: ArrayOrColumn, size: ArrayOrColumn, percent: int
) -> ArrayOrColumn:
    return (100 + percent) * (size - place) >= 2 * percent * size


class PrefixIndex:
    """Inverted index from short-prefix shingles to a task's sets. `shingles` holds zero-based ids, grouped by set."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray, percent: int):
        sizes = np.diff(bounds)
        frequencies = np.bincount(shingles)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        ranks = np.empty_like(frequencies)
        ranks[np.argsort(frequencies)] = np.arange(len(frequencies))
        sorted_ranks = np.sort(set_ids << 32 | ranks[shingles]) & 0xFFFFFFFF
        positions = np.arange(len(set_ids)) - bounds[set_ids]
        is_long, is_short = (
            in_prefix(positions, sizes[set_ids], percent)
            for in_prefix in (_in_long_prefix, _in_short_prefix)
        )
        self._probes = sorted_ranks[is_long]
        self._probe_bounds = lengths_to_bounds(is_long)[bounds]
        self._holders = set_ids[is_short][np.argsort(sorted_ranks[is_short])]
        self._counts = np.bincount(sorted_ranks[is_short], minlength=len(frequencies))
        self._starts = lengths_to_bounds(self._counts)

    def partners(self, set_id: int, limit: int) -> np.ndarray | None:
        """Return candidate matches for `set_id`, including every similar set of equal or smaller size.

        Returns None if the lookup would scan more than `limit` index entries.
        """
        probes = self._probes[
            self._probe_bounds[set_id] : self._probe_bounds[set_id + 1]
        ]
        counts = self._counts[probes]
        return (
            np.unique(self._holders[expand_ranges(self._starts[probes], counts)])
            if counts.sum() <= limit
            else None
        )


def find_prefix_candidates(shingles: DataFrame, percent: int) -> DataFrame:
    """Return the `text_no` of each set that has a candidate match in another `component` after prefix filtering.

    Expects a staged DataFrame with one row per distinct `shingle` of each text, along with the `size` of its set.
    """
    position = (
        F.row_number().over(Window.partitionBy("text_no").orderBy("count", "shingle"))
        - 1
    )
    ranked = skew_join(
        shingles, shingles.groupBy("shingle").count(), ["shingle"]
    ).withColumn("place", position)
    is_long, is_short = (
        in_prefix(F.col("place"), F.col("size"), percent)
        for in_prefix in (_in_long_prefix, _in_short_prefix)
    )
    prefixes = ranked.filter(is_long).select(
        "text_no", "component", "shingle", is_short.alias("is_short")
    )
    prefixes = stage(prefixes, "prefixes")

    def min_max(value: Column) -> Column:
        return F.array(F.min(value), F.max(value))

    component = F.col("component")
    component_ranges = prefixes.groupBy("shingle").agg(
        min_max(component).alias("in_long"),
        min_max(F.when(F.col("is_short"), component)).alias("in_short"),
    )
    matches_other_component = (
        "exists(if(is_short, in_long, in_short), other -> other != component)"
    )
    return (
        skew_join(prefixes, component_ranges, ["shingle"])
        .filter(matches_other_component)
        .select("text_no")
        .distinct()
    )
