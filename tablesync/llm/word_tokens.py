"""Tokenization with a per-word cache, for `tokenizers` definitions whose tokens never cross word boundaries.

A tokenizer spends most of its time on normalisation and pre-tokenization. Words of plain letters skip both: each letter
is mapped as the tokenizer would map it, and the word goes directly to the model. All other words use the full pipeline.
"""

import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from tablesync.llm.arrays import lengths_to_bounds, lists, to_byte_buffer
from tablesync.llm.corpus import select_id_and_text, map_texts

# Token IDs are stored as little-endian unsigned 32-bit integers, which a trainer can memory-map directly.
TOKEN_TYPE = np.dtype("<u4")

# ASCII and Latin-1 letters.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_LETTERS = "".join(re.findall(_PLAIN_LETTER, bytes(range(256)).decode("latin-1")))
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = f" It's  two\twords...\n\n12 lines . {_PLAIN_LETTERS} {'é'.join(_PUNCTUATION)} {'a'.join(_PUNCTUATION)}b"

_MAX_REMEMBERED = 300_000
# Each batch rehashes the cached words, which is worthwhile only if the batch has more words than the cache.
_BATCH_BYTES = 8 << 20
_WORDS_PER_CALL = 256


class WordTokenizer:
    """Tokenizes DataFrames using a JSON definition, which must drop whitespace and split words from punctuation."""

    def __init__(self, definition: str):
        if not _CachingEncoder(definition, 0).agrees_on(_PROBE_TEXT):
            raise ValueError(
                "This tokenizer gives other ids word by word than for a whole text"
            )
        self._definition = definition

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "WordTokenizer":
        """Load a `tokenizers` file. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, documents: DataFrame, eos_token_id: int) -> DataFrame:
        """Return `doc_id` and binary `tokens` for each row: the token IDs of its text, followed by `eos_token_id`.

        Null or empty text yields only `eos_token_id`. Texts and words may have any length. Document IDs are passed
        through, so they may be null or duplicated. Other columns are ignored, and empty input yields empty output.
        """
        encoder = _CachingEncoder(self._definition, eos_token_id)
        return map_texts(
            select_id_and_text(documents),
            encoder.encode_words,
            "doc_id long, tokens binary",
            _BATCH_BYTES,
        )


class _CachingEncoder:
    """Encodes one task's texts, caching the token IDs of previously seen words."""

    def __init__(self, definition: str, eos_token_id: int):
        self._definition = definition
        self._end_id = eos_token_id
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode_words(self, batch: pa.RecordBatch) -> dict:
        ids, bounds = self._ids(batch["text"])
        ids_with_eos = np.insert(ids, bounds[1:], self._end_id).astype(
            TOKEN_TYPE, copy=False
        )
        tokens = _split_at_offsets(
            ids_with_eos, (bounds + np.arange(len(bounds))) * TOKEN_TYPE.itemsize
        )
        return {"doc_id": batch["doc_id"], "tokens": tokens.cast(pa.binary())}

    def agrees_on(self, text: str) -> bool:
        return (
            self._ids(pa.array([text]))[0].tolist()
            == self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> list[str]:
        """The normalised, pre-tokenized form of each plain letter, indexed by code point."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess_letter(letter: str) -> str:
            letter = normalizer.normalize_str(letter) if normalizer else letter
            return (
                "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
                if pre_tokenizer
                else letter
            )

        return [
            preprocess_letter(char) if char in _PLAIN_LETTERS else char
            for char in map(chr, range(256))
        ]

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        (data, bounds), cache_size = to_byte_buffer(texts), len(self._known)
        word_offsets = _word_starts(data, bounds)
        # The dictionary lists cached words first, then new words in order of first occurrence.
        dict_encoded = pa.concat_arrays(
            [self._known, _split_at_offsets(data, word_offsets)]
        ).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self._known_ids, self._encoded(dict_encoded.dictionary[cache_size:])]
        )
        self._known, self._known_ids = (
            dict_encoded.dictionary[:_MAX_REMEMBERED],
            ids_by_word[:_MAX_REMEMBERED],
        )
        ids = ids_by_word.take(dict_encoded.indices[cache_size:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, bounds)],
        )

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        words = pc.ascii_ltrim_whitespace(words.cast(pa.large_string()))
        is_plain = pc.match_substring_regex(words, rf"\A{_PLAIN_LETTER}+\z").to_numpy(
            zero_copy_only=False
        )
        chunks = [self._known_ids[:0]]
        for subset, encode in (
            (words.filter(~is_plain), self._by_tokenizer),
            (words.filter(is_plain), self._by_model),
        ):
            subset = subset.to_numpy(zero_copy_only=False).tolist()
            chunks += (
                encode(subset[i : i + _WORDS_PER_CALL])
                for i in range(0, len(subset), _WORDS_PER_CALL)
            )
        return pa.concat_arrays(chunks).take(
            is_plain.argsort(kind="stable").argsort(kind="stable")
        )

    def _by_tokenizer(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return lists(lengths_to_bounds(token_counts), np.array(encoding.ids, np.uint32))

    def _by_model(self, words: list[str]) -> pa.ListArray:
        tokens = list(
            map(
                self._tokenizer.model.tokenize,
                " ".join(words).translate(self._spellings).split(" "),
            )
        )
        ids = [token.id for token in chain.from_iterable(tokens)]
        return lists(
            lengths_to_bounds(list(map(len, tokens))), np.array(ids, np.uint32)
        )


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return UTF-8 split offsets: at `bounds`, before ASCII whitespace, and between a plain letter and punctuation."""
    space_class = 1
    punct_class = 2
    class_table = bytearray(256)
    for byte_class, members in (
        (space_class, b" \t\n\v\f\r"),
        (punct_class, _PUNCTUATION.encode()),
    ):
        for byte in members:
            class_table[byte] = byte_class
    byte_class = np.frombuffer(data.tobytes().translate(class_table) + b"\0", np.uint8)
    is_boundary = byte_class == space_class
    punct_offsets = np.flatnonzero(byte_class[2:] == punct_class) + 2
    # UTF-8 encodes a Latin-1 letter as 0xC3 followed by its code point minus 64.
    previous_code_points = data[punct_offsets - 1] + np.where(
        data[punct_offsets - 2] == 0xC3, 64, 0
    )
    is_boundary[
        punct_offsets[np.isin(previous_code_points, list(map(ord, _PLAIN_LETTERS)))]
    ] = True
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
