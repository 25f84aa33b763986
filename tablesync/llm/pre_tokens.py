"""Split texts into pre-tokens, the spans that BPE merges never cross.

Running a regex allocates a string per match, which costs as much as the merging itself. Matches of the default pattern
are determined by the classes of adjacent characters, so they are computed with vectorized array operations instead.
"""

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tablesync.llm.arrays import lists, to_byte_buffer

# The default pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the pattern's matches in each text as UTF-8 bytes. Texts must not be null."""
    if pattern != SPLIT_PATTERN:
        return pa.array(
            _find_matches(pattern, texts.tolist()), pa.list_(pa.large_binary())
        )
    data, bounds = to_byte_buffer(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    offsets = char_starts[
        _mark_token_boundaries(code_points, np.searchsorted(char_starts, bounds))
    ]
    matches = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return lists(np.searchsorted(offsets, bounds), matches)


def _find_matches(pattern: str, texts: list[str]) -> list[list[str]]:
    """Find all matches in each text, using a regex engine that recognises the same Unicode letters as tiktoken's."""
    splitter = Split(Regex(pattern), "removed", invert=True)
    return [[match for match, _ in splitter.pre_tokenize_str(text)] for text in texts]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, matching each distinct value only once."""
    alphabet = [*range(0x80), *np.unique(code_points[code_points >= 0x80]).tolist()]
    class_lookup = np.full(alphabet[-1] + 1, _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        (matched_chars,) = _find_matches(pattern, ["".join(map(chr, alphabet))])
        class_lookup[list(map(ord, matched_chars))] = char_class
    return class_lookup[code_points]


def _mark_token_boundaries(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each match of the default pattern, plus the end of the last text."""
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[bounds] = True
    is_token_boundary = is_text_boundary.copy()
    classes = _classify_code_points(code_points)
    # A match is a run of one character class, including its leading space.
    is_token_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split a whitespace run before its last character, unless the run ends the text.
    is_token_boundary[:-2] |= (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_boundary[:-1])
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            match_starts = match_starts[~is_text_boundary[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        (
            is_token_boundary[match_starts + 1],
            is_token_boundary[match_starts + 1 + len(suffix)],
        ) = (False, True)
    return is_token_boundary
