"""Case- and punctuation-insensitive tokenization into words and numbers, for matching reformatted text."""

import unicodedata

import numpy as np

from tablesync.llm.arrays import RollingHash, lengths_to_bounds, splitmix64

GAP, LETTER, DIGIT, SIGN, IDEOGRAPH = range(5)


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return IDEOGRAPH if unicodedata.east_asian_width(char) == "W" else LETTER
    if category[0] == "N":
        return DIGIT
    return SIGN if category == "Sc" or char in "%°" else GAP


class Tokens:
    """The tokens of a batch of texts: runs of letters, numbers such as 1,250.5, unit symbols and ideographs.

    Attributes:
        points: Code points of all texts, with a newline after each text.
        text_starts: Offset of each text in `points`.
        starts, ends: Range of each token in `points`.
        bounds: Index of each text's first token, followed by the total token count.
        kinds: Type of each token: `LETTER`, `DIGIT`, `SIGN` or `IDEOGRAPH`.
        capitalised: Whether each token starts with an uppercase letter followed by a non-uppercase one, as in a name.
        hashes: Hash of each lowercased token.
    """

    def __init__(self, texts: list[str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.text_starts = lengths_to_bounds([len(text) + 1 for text in texts])
        counts = np.bincount(self.points)
        unique_points = np.flatnonzero(counts)

        def build_lookup(values: np.ndarray) -> np.ndarray:
            lookup = np.zeros(len(counts), values.dtype)
            lookup[unique_points] = values
            return lookup

        char_kinds = build_lookup(
            np.array([_classify_char(chr(point)) for point in unique_points], np.uint8)
        )[self.points]
        between_digits = 1 + np.flatnonzero(
            (char_kinds[:-2] == DIGIT) & (char_kinds[2:] == DIGIT)
        )
        char_kinds[
            between_digits[np.isin(self.points[between_digits], [ord("."), ord(",")])]
        ] = DIGIT
        boundaries = np.flatnonzero(
            (np.diff(char_kinds, prepend=np.uint8(GAP)) != 0) | (char_kinds >= SIGN)
        )
        is_token = char_kinds[boundaries[:-1]] != GAP
        self.starts = boundaries[:-1][is_token]
        self.ends = boundaries[1:][is_token]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.kinds = char_kinds[self.starts]

        lowercase_points = np.array(
            [ord(chr(point).lower()[0]) for point in unique_points], np.intp
        )
        is_uppercase = build_lookup(lowercase_points != unique_points)
        first_chars = self.points[self.starts]
        second_chars = self.points[self.starts + 1]
        self.capitalised = (
            is_uppercase[first_chars]
            & ~is_uppercase[second_chars]
            & (self.ends - self.starts > 1)
        )
        self._fingerprints = RollingHash(
            build_lookup(splitmix64(lowercase_points))[self.points]
        )
        self.hashes = splitmix64(self._fingerprints.between(self.starts, self.ends))

    def stems(self, length: int) -> np.ndarray:
        """Return a hash of the first `length` characters of each lowercased token."""
        return self._fingerprints.between(
            self.starts, np.minimum(self.starts + length, self.ends)
        )


def token_hashes(text: str) -> np.ndarray:
    """Return the token hashes of a single text."""
    return Tokens([text]).hashes


def isin_hashes(hashes: np.ndarray, target_hashes: np.ndarray) -> np.ndarray:
    """Test membership like `numpy.isin`, but prefilter to avoid sorting all hashes when few of them match."""
    prefix_filter = np.zeros(1 << 16, bool)
    prefix_filter[target_hashes >> 48] = True
    is_match = prefix_filter[(hashes >> 48).view(np.int64)]
    is_match[is_match] = np.isin(hashes[is_match], target_hashes)
    return is_match
