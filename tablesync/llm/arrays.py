"""Vectorized array operations that run on executors over batches of concatenated texts.

`bounds` always holds the start offset of each text, followed by the total length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_BASE = 0xD6E8FEB86659FD93
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_text_indices(bounds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each offset."""
    return np.searchsorted(bounds, offsets, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into one flat array of their offsets."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def window_starts(bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start offset of every sliding window that does not cross a text boundary."""
    return expand_ranges(bounds[:-1], np.maximum(np.diff(bounds) - window_size + 1, 0))


def find_runs(*labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run in which all label arrays are constant."""
    is_boundary = np.ones(len(labels[0]) + 1, bool)
    is_boundary[1:-1] = np.any([label[1:] != label[:-1] for label in labels], axis=0)
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def lists(bounds: np.ndarray, values) -> pa.ListArray:
    """Split flat values at `bounds` into one list per text."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and bounds of a string or binary array, which must not contain nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit values using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def assign_window_ids(
    symbols: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Assign zero-based IDs so that two windows share an ID if and only if their contents are equal."""
    if not len(starts):
        return np.zeros(0, np.int32)
    windows = np.ascontiguousarray(
        np.lib.stride_tricks.sliding_window_view(symbols, window_size)[starts]
    )
    window_bytes = pa.Array.from_buffers(
        pa.binary(window_size * symbols.itemsize),
        len(starts),
        [None, pa.py_buffer(windows)],
    )
    return window_bytes.dictionary_encode().indices.to_numpy()


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    Selection depends only on content, so identical spans of text get the same minimizers at any position.
    """
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


class RollingHash:
    """64-bit polynomial hash over arbitrary ranges of a sequence of uniformly distributed 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(len(symbols), _BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(np.full(len(symbols) + 1, _INVERSE_BASE, np.uint64))

    def between(self, starts, ends) -> np.ndarray:
        """Return the hash of each half-open range [start, end)."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of `window_size` symbols."""
        return self.between(slice(None, -window_size), slice(window_size, None))


@dataclass(frozen=True)
class Words:
    """A batch of texts split on ASCII whitespace, dictionary-encoded as `codes` that index into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Drop the empty strings produced by leading or trailing whitespace.
        is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_nonempty],
            lengths_to_bounds(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word. Unlike codes, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def joined(self, offsets: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Join the words at `offsets` into space-separated strings, one per segment of `bounds`."""
        return pc.binary_join(
            lists(bounds, self.vocabulary.cast(pa.string()).take(self.codes[offsets])),
            " ",
        )
