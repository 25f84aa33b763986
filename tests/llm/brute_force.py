"""Brute-force reference implementations of the corpus operators, over lists of `(doc_id, text)`."""

import math
import re
import unicodedata
from collections import Counter
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(symbols, length: int) -> list:
    symbols = symbols if isinstance(symbols, bytes) else tuple(symbols)
    return [
        symbols[start : start + length] for start in range(len(symbols) - length + 1)
    ]


def coverage_mask(size: int, starts, length: int) -> list[bool]:
    mask = [False] * size
    for start in starts:
        mask[start : start + length] = [True] * length
    return mask


def remove_repeated_substrings(rows, length: int = 200) -> list[tuple]:
    """Remove every occurrence of a repeated substring. Return (id, byte count, removed span count, kept bytes) rows."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, data in encoded for window in sliding_windows(data, length)
    )
    results = []
    for doc_id, data in encoded:
        starts = [
            start
            for start, window in enumerate(sliding_windows(data, length))
            if counts[window] > 1
        ]
        removal_mask = coverage_mask(len(data), starts, length)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def remove_passages(rows, length: int = 20) -> list[tuple]:
    """Keep only the first occurrence of each passage. Return (id, kept text, word count, removed word count) rows."""
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words = split_words(text)
        windows = enumerate(sliding_windows(words, length))
        duplicate_starts = [
            i
            for i, window in windows
            if first_seen.setdefault(window, (doc_id, i)) != (doc_id, i)
        ]
        kept_words = [
            word
            for word, is_removed in zip(
                words, coverage_mask(len(words), duplicate_starts, length)
            )
            if not is_removed
        ]
        results.append(
            (doc_id, " ".join(kept_words), len(words), len(words) - len(kept_words))
        )
    return results


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups.update(dict.fromkeys(groups[dst], groups[src]))
    return {node: min(group) for node, group in groups.items()}


def near_duplicates(rows, shingle_words: int, min_percent: int = 80) -> list[tuple]:
    """Cluster by all-pairs Jaccard similarity. Return (id, shingle count, component id, keep flag) rows."""
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").translate(LOWER_CASE))
        shingles[doc_id] = (
            set(sliding_windows(words, min(shingle_words, len(words))))
            if words
            else set()
        )

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        )

    component_ids = components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def quality_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams.

    The last element is whether the text fails the base quality filter.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 8))
    starts = [
        start
        for start, window in enumerate(sliding_windows(words, 8))
        if counts[window] > 1
    ]
    repeated_words = sum(coverage_mask(len(words), starts, 8))
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def severity(text: str | None) -> float:
    """Return the maximum of the four low-quality signals, each normalized by its standard threshold."""
    n_words, word_chars, symbols, repeated_lines, *_ = quality_counts(text)
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    uppercase_chars = sum(unicodedata.category(char) == "Lu" for char in text or "")
    adjacent_repeats = sum(word == previous for word, previous in zip(words[1:], words))
    signals = [
        (symbols, n_words, 0.1),
        (repeated_lines, len(lines), 0.3),
        (uppercase_chars, word_chars, 0.3),
    ]
    return max(
        count / max(total, 1) / threshold
        for count, total, threshold in [*signals, (adjacent_repeats, n_words, 0.25)]
    )


def calibrate_leniency(
    good_severities: list[float], leniencies, risk: float, error_rate: float
) -> float | None:
    """Return the lowest leniency at which a binomial test bounds the false rejection rate by `risk`, or None."""
    best_leniency, count = None, len(good_severities)
    for leniency in sorted(leniencies, reverse=True):
        rejections = range(sum(value > leniency for value in good_severities) + 1)
        if (
            sum(
                math.comb(count, k) * risk**k * (1 - risk) ** (count - k)
                for k in rejections
            )
            > error_rate
        ):
            break
        best_leniency = leniency
    return best_leniency


def jump_hash(key: int, shard_count: int) -> int:
    shard = next_shard = 0
    while next_shard < shard_count:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def match_site_rule(url: str | None, rules) -> tuple:
    """Return the URL's host and path, followed by the longest matching rule and its verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(LOWER_CASE), slash + path
    matching_rules = [
        (site + prefix, verdict)
        for site, prefix, verdict in rules
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )
