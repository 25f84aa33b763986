"""Detect license texts and notices in documents using patience alignment.

A candidate span is aligned with a template as in a patience diff: words that occur once in each are anchors,
the longest increasing subsequence of anchors is kept, and the gaps between them are aligned recursively.
*Coverage* is the fraction of template words matched, so matching tolerates filled-in names, comment markers,
rewrapped lines and small edits.

Candidate spans come from template phrases (word n-grams) that appear in order in the document, at any distance,
so insertions of any length are tolerated too. Short notices are also aligned around a rare cue word.
"""

import tomllib
from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from importlib.resources import files
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablesync.llm.arrays import RollingHash, find_text_indices, find_runs
from tablesync.llm.corpus import select_id_and_text, map_texts
from tablesync.llm.tokens import Tokens, isin_hashes, token_hashes

_MATCH_SCHEMA = (
    "license string, family string, coverage double, start long, end long, n_words long"
)
_LICENSES_SCHEMA = f"doc_id long, licenses array<struct<{_MATCH_SCHEMA}>>"

# A candidate span extends past its outermost matched word by this many tokens per remaining template word, plus a
# fixed slack.
_SEARCH_MARGIN = 1.5
_SLACK_WORDS = 3
_PHRASE_WORDS = 4
# An insertion of more words than this starts a new passage. Also the minimum length of any passage but the longest.
_PASSAGE_WORDS = 8


@dataclass(frozen=True)
class Template:
    """One text variant of a license.

    Attributes:
        license: The SPDX identifier, if the license has one.
        family: The reuse category, such as `permissive` or `copyleft`.
        text: The license text or notice to match.
        required: Words that distinguish the text from similar ones; a match must contain all of them. Documents are
            aligned around each occurrence of the first, which should be a rare word. Optional for long texts.
    """

    license: str
    family: str
    text: str
    required: str = ""

    def __post_init__(self):
        required = token_hashes(self.required)
        words = token_hashes(self.text)
        if (
            not (len(required) or len(words) >= _PASSAGE_WORDS)
            or not np.isin(required, words).all()
        ):
            raise ValueError(
                f"A template of {self.license} must require some of its own words"
            )


class _CompiledTemplate:
    """A hashed template: its `words`, its `required` words, and the phrases that occur only once, with their offsets."""

    def __init__(self, template: Template):
        self.template = template
        self.words = token_hashes(template.text)
        self.required = token_hashes(template.required)
        phrases, offsets, counts = np.unique(
            _hash_phrases(self.words), return_index=True, return_counts=True
        )
        self.phrases = phrases[counts == 1]
        self.places = offsets[counts == 1]


class _Match(NamedTuple):
    """An alignment of `n_words` across token `passages`. Its `merit` score is matched minus missing and inserted words."""

    merit: int
    passages: list[slice]
    n_words: int
    wording: _CompiledTemplate


def get_common_templates() -> list[Template]:
    """Load the bundled templates for the notices and terms of widely used licenses."""

    def load_template(entry: dict) -> Template:
        if "text" not in entry:
            full_text = (
                files(__package__) / "license_texts" / f"{entry['license']}.txt"
            ).read_text(encoding="utf-8")
            entry["text"] = (
                full_text.partition(entry.pop("until"))[0]
                if "until" in entry
                else full_text
            )
        return Template(**entry)

    catalog = tomllib.loads(
        (files(__package__) / "license_templates.toml").read_text(encoding="utf-8")
    )
    return list(map(load_template, catalog["template"]))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each document for license templates (the common ones by default), without a shuffle.

    Returns one row per input row: `doc_id`, and `licenses` in text order, each with `license`, `family`,
    `coverage`, its code point range and the `n_words` matched. When matches overlap, the highest-scoring one is
    kept, with ties going to the earlier template. Null or empty texts have no matches; others are scanned in full. IDs
    are passed through, so they may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    compiled_templates = list(
        map(
            _CompiledTemplate,
            get_common_templates() if templates is None else templates,
        )
    )
    phrases = np.unique(
        np.concatenate(
            [token_hashes(""), *(compiled.phrases for compiled in compiled_templates)]
        )
    )
    return map_texts(
        select_id_and_text(documents),
        partial(_scan_texts, compiled_templates, phrases, min_coverage),
        _LICENSES_SCHEMA,
    )


def align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the (text, template) offset pairs matched by patience alignment, increasing in both offsets."""
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        in_text, in_template = _find_unique_word_offsets(
            text, text_range
        ), _find_unique_word_offsets(template, template_range)
        anchors = _longest_increasing_subsequence(
            [
                (in_text[word], in_template[word])
                for word in in_text
                if word in in_template
            ]
        )
        if not anchors:
            pairs += _match_prefix_and_suffix(
                text, template, text_range, template_range
            )
            continue
        pairs += anchors
        bounds = [
            (text_range.start - 1, template_range.start - 1),
            *anchors,
            (text_range.stop, template_range.stop),
        ]
        inner_gaps = (
            (range(a + 1, c), range(b + 1, d))
            for (a, b), (c, d) in zip(bounds, bounds[1:])
        )
        gaps += filter(all, inner_gaps)
    return sorted(pairs)


def _find_unique_word_offsets(words: Sequence[Hashable], offsets: range) -> dict:
    """Map each word that occurs exactly once in the range to its offset, in order of appearance."""
    seen = {}
    for offset in offsets:
        seen[words[offset]] = None if words[offset] in seen else offset
    return {word: offset for word, offset in seen.items() if offset is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _match_prefix_and_suffix(
    text: Sequence, template: Sequence, text_range: range, template_range: range
) -> list[tuple[int, int]]:
    """Match the common prefix and suffix of a gap that has no anchor."""
    pairs = []
    for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
        while (
            text_range
            and template_range
            and text[text_range[end]] == template[template_range[end]]
        ):
            pairs.append((text_range[end], template_range[end]))
            text_range = text_range[rest]
            template_range = template_range[rest]
    return pairs


def _hash_phrases(words: np.ndarray) -> np.ndarray:
    return RollingHash(words).sliding(_PHRASE_WORDS)


def _candidate_span(
    tokens: Tokens, template_length: int, first: tuple[int, int], last: tuple[int, int]
) -> range:
    """Return the token range that may contain a template, given its first and last matched offset pairs."""
    text_index = find_text_indices(tokens.bounds, first[0])
    start = first[0] - int(first[1] * _SEARCH_MARGIN) - _SLACK_WORDS
    end = last[0] + int((template_length - last[1]) * _SEARCH_MARGIN) + _SLACK_WORDS
    return range(
        max(start, tokens.bounds[text_index]), min(end, tokens.bounds[text_index + 1])
    )


def _find_spans_by_cues(
    tokens: Tokens, cues: np.ndarray, compiled: _CompiledTemplate
) -> Iterator[range]:
    for word in compiled.required[:1]:
        for offset in np.flatnonzero(compiled.words == word).tolist():
            for cue in cues[tokens.hashes[cues] == word].tolist():
                yield _candidate_span(
                    tokens, len(compiled.words), (cue, offset), (cue, offset)
                )


def _find_spans_by_phrases(
    tokens: Tokens, starts: np.ndarray, phrases: np.ndarray, compiled: _CompiledTemplate
) -> Iterator[range]:
    """Yield the span of each text's longest in-order chain of template phrases, then search before and after it."""
    in_template = isin_hashes(phrases, compiled.phrases)
    matches = list(
        zip(
            starts[in_template].tolist(),
            compiled.places[
                np.searchsorted(compiled.phrases, phrases[in_template])
            ].tolist(),
        )
    )
    pending = [
        matches[first : last + 1]
        for first, last in zip(
            *find_runs(find_text_indices(tokens.bounds, starts[in_template]))
        )
    ]
    while pending:
        segment = pending.pop()
        chain = _longest_increasing_subsequence(segment)
        if len(chain) > _PASSAGE_WORDS - _PHRASE_WORDS:
            yield _candidate_span(tokens, len(compiled.words), chain[0], chain[-1])
            pending += _bisect_phrase_matches(
                segment[: bisect_left(segment, chain[0])]
            ) + [segment[bisect_left(segment, chain[-1]) + 1 :]]


def _bisect_phrase_matches(matches: list[tuple[int, int]]) -> list[list]:
    """Split the phrase matches of a heavily repeated template between two copies, to avoid quadratic search time."""
    n_matches = len(matches)
    n_distinct = len({offset for _, offset in matches})
    if n_matches <= 4 * n_distinct:
        return [matches]
    split_point = max(
        range(n_matches // 4, n_matches - n_matches // 4),
        key=lambda index: matches[index - 1][1] - matches[index][1],
    )
    return [matches[:split_point], matches[split_point:]]


def _split_alignment(pairs: list[tuple[int, int]]) -> list[list]:
    """Split an alignment at long insertions and drop short, spurious passages, always keeping the longest."""
    insertion_lengths = (
        after[0] - before[0] - (after[1] - before[1])
        for before, after in pairwise(pairs)
    )
    bounds = [
        0,
        *(
            index
            for index, length in enumerate(insertion_lengths, 1)
            if length > _PASSAGE_WORDS
        ),
        len(pairs),
    ]
    passages = [pairs[start:end] for start, end in pairwise(bounds)]
    return [passage for passage in passages if len(passage) >= _PASSAGE_WORDS] or [
        max(passages, key=len)
    ]


def _match_template(
    tokens: Tokens, candidate: range, compiled: _CompiledTemplate, min_coverage: float
) -> _Match | None:
    text_words = tokens.hashes[candidate.start : candidate.stop].tolist()
    template_words = compiled.words.tolist()
    if (Counter(text_words) & Counter(template_words)).total() / len(
        template_words
    ) < min_coverage:
        return None
    passages = _split_alignment(align(text_words, template_words))
    matched = [template_words[offset] for passage in passages for _, offset in passage]
    if (
        not matched
        or len(matched) / len(template_words) < min_coverage
        or not set(matched).issuperset(compiled.required.tolist())
    ):
        return None
    spans = [
        slice(candidate[passage[0][0]], candidate[passage[-1][0]] + 1)
        for passage in passages
    ]
    n_missing = len(template_words) - len(matched)
    n_inserted = sum(span.stop - span.start for span in spans) - len(matched)
    return _Match(len(matched) - n_missing - n_inserted, spans, len(matched), compiled)


def _find_matches(
    wordings: list[_CompiledTemplate],
    known: np.ndarray,
    min_coverage: float,
    tokens: Tokens,
) -> Iterator[_Match]:
    cue_words = np.concatenate(
        [tokens.hashes[:0], *(compiled.required[:1] for compiled in wordings)]
    )
    cues = np.flatnonzero(isin_hashes(tokens.hashes, cue_words))
    phrases = _hash_phrases(tokens.hashes)
    starts = np.flatnonzero(pc.is_in(phrases, pa.array(known)))
    for compiled in wordings:
        spans = [
            *_find_spans_by_cues(tokens, cues, compiled),
            *_find_spans_by_phrases(tokens, starts, phrases[starts], compiled),
        ]
        yield from filter(
            None,
            (
                _match_template(tokens, span, compiled, min_coverage)
                for span in dict.fromkeys(spans)
            ),
        )


def _scan_texts(
    wordings: list[_CompiledTemplate],
    known: np.ndarray,
    min_coverage: float,
    texts: pa.RecordBatch,
) -> dict:
    tokens = Tokens(texts["text"].tolist())
    is_covered = np.zeros(len(tokens.hashes), bool)
    selected = []
    for match in sorted(
        _find_matches(wordings, known, min_coverage, tokens),
        key=lambda match: -match.merit,
    ):
        if not any(is_covered[passage].any() for passage in match.passages):
            for passage in match.passages:
                is_covered[passage] = True
            selected.append(match)

    licenses = [[] for _ in range(len(texts))]
    for _, passages, n_words, compiled in sorted(
        selected, key=lambda match: match.passages[0].start
    ):
        text_index = find_text_indices(tokens.bounds, passages[0].start)
        template = compiled.template
        text_start = tokens.text_starts[text_index]
        start = tokens.starts[passages[0].start] - text_start
        end = tokens.ends[passages[-1].stop - 1] - text_start
        licenses[text_index].append(
            (
                template.license,
                template.family,
                n_words / len(compiled.words),
                start,
                end,
                n_words,
            )
        )
    return {"doc_id": texts["doc_id"], "licenses": licenses}
