"""Byte-level BPE encoding and decoding with sentencepiece.

A token rank file is converted directly to a sentencepiece model, without training. Each byte maps to one
character, and each token becomes a piece made of those characters, scored by its negative rank. As a result,
sentencepiece merges the same pairs in the same order as byte-level BPE.
"""

import base64
import os
import struct
from collections.abc import Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablesync.llm.arrays import lengths_to_bounds, lists, to_byte_buffer
from tablesync.llm.corpus import select_id_and_text, map_texts
from tablesync.llm.pre_tokens import SPLIT_PATTERN, split_texts

# Map bytes to characters starting at U+0100, which have no special meaning to sentencepiece.
_BYTE_CHAR_OFFSET = 0x100
_BYTE_TO_CHAR = "".join(chr(_BYTE_CHAR_OFFSET + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_MAX_REMEMBERED = 200_000
# Every batch rehashes the cached pre-tokens, so caching only pays off if a batch has more pre-tokens than the cache.
_BATCH_BYTES = 2 << 20
_PRE_TOKENS_PER_LINE = 16
_DECODE_BATCH_ROWS = 256

# Field numbers and enum values of sentencepiece's ModelProto.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


def _encode_protobuf_message(fields: Mapping[int, int | float | bytes]) -> bytes:
    """Serialize fields in the Protocol Buffers wire format."""
    message = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            message += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            message += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            message += _encode_varint(field_number << 3) + _encode_varint(value)
    return message


def _bytes_to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def _chars_to_bytes(letters: str) -> bytes:
    return letters.translate(_CHAR_TO_BYTE).encode("latin-1")


def _get_pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.unk_id())))


def _serialise_model(tokens: list[bytes]) -> bytes:
    """Serialize a BPE model with identity normalization. Piece IDs equal token ranks, and `<unk>` comes last."""
    piece_texts = (_bytes_to_chars(token).encode() for token in tokens)
    pieces = [
        {_PIECE_TEXT: piece_text, _PIECE_SCORE: -float(rank)}
        for rank, piece_text in enumerate(piece_texts)
    ]
    pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _TYPE_UNKNOWN})
    trainer = {_TRAINER_MODEL_TYPE: _MODEL_TYPE_BPE}
    normalizer = {
        _NORMALIZER_NAME: b"identity",
        _ADD_DUMMY_PREFIX: False,
        _REMOVE_EXTRA_WHITESPACES: False,
        _ESCAPE_WHITESPACES: False,
    }
    settings = _encode_protobuf_message(
        {
            _MODEL_TRAINER: _encode_protobuf_message(trainer),
            _MODEL_NORMALIZER: _encode_protobuf_message(normalizer),
        }
    )
    return (
        b"".join(
            _encode_protobuf_message({_MODEL_PIECES: _encode_protobuf_message(piece)})
            for piece in pieces
        )
        + settings
    )


class _Encoder:
    """Per-task text encoder. Caches the token IDs of pre-tokens, since most pre-tokens repeat frequently."""

    def __init__(
        self, processor: SentencePieceProcessor, tokens: pa.Array, pattern: str
    ):
        self._processor = processor
        self._pattern = pattern
        # A pre-token in the vocabulary encodes to a single token, even if no sequence of merges produces it.
        self._known = tokens.cast(pa.large_binary())
        self._known_ids = lists(
            np.arange(len(tokens) + 1), np.arange(len(tokens), dtype=np.int32)
        )
        self._capacity = len(tokens) + _MAX_REMEMBERED

    def encode_texts(self, batch: pa.RecordBatch) -> dict:
        pre_tokens = split_texts(batch["text"], self._pattern)
        num_cached = len(self._known)
        # The dictionary lists cached pre-tokens first, then new ones in order of first occurrence.
        dict_encoded = pa.concat_arrays(
            [self._known, pre_tokens.flatten()]
        ).dictionary_encode()
        distinct_ids = pa.concat_arrays(
            [self._known_ids, self._merged(dict_encoded.dictionary[num_cached:])]
        )
        self._known, self._known_ids = (
            dict_encoded.dictionary[: self._capacity],
            distinct_ids[: self._capacity],
        )
        ids = distinct_ids.take(dict_encoded.indices[num_cached:])
        bounds = ids.offsets.to_numpy()[pre_tokens.offsets.to_numpy()]
        return {"doc_id": batch["doc_id"], "token_ids": lists(bounds, ids.values)}

    def _merged(self, pre_tokens: pa.Array) -> pa.ListArray:
        """BPE-encode pre-tokens in batched lines. An out-of-vocabulary separator prevents merges between them."""
        data, bounds = to_byte_buffer(pre_tokens)
        chars = str(
            np.insert(data.astype("<u2") + _BYTE_CHAR_OFFSET, bounds[1:], ord("|")),
            "utf-16-le",
        )
        line_bounds = [
            *(bounds + np.arange(len(bounds)))[::_PRE_TOKENS_PER_LINE].tolist(),
            len(chars),
        ]
        encoded_lines = self._processor.encode(
            [chars[start:end] for start, end in pairwise(line_bounds)], num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded_lines), np.int32)
        sep_indices = np.flatnonzero(ids == self._processor.unk_id())
        return lists(
            np.append(0, sep_indices - np.arange(len(sep_indices))),
            np.delete(ids, sep_indices),
        )


def _decode_token_ids(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Decode each list of token IDs by concatenating the bytes of its tokens."""
    bounds = pa.array(
        lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            bounds, tokens.take(ids.flatten()), mask=ids.is_null()
        ),
        b"",
    )


class Tokenizer:
    """Byte-level BPE tokenizer for DataFrames, defined by a vocabulary in rank order and a split pattern."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        unique_tokens = set(tokens) - {b""}
        if len(unique_tokens) != len(tokens) or not unique_tokens.issuperset(
            bytes([byte]) for byte in range(256)
        ):
            raise ValueError(
                "A vocabulary needs all 256 bytes, and no empty or repeated token"
            )
        self._processor = SentencePieceProcessor(model_proto=_serialise_model(tokens))
        self._tokens = pa.array(
            map(_chars_to_bytes, _get_pieces(self._processor)), pa.binary()
        )
        self._pattern = pattern

    @classmethod
    def from_rank_file(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one Base64 token and its rank per line. `directory` defaults to `$TOKENIZER_DIR`."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as rank_file:
            ranked_tokens = sorted(
                (int(rank), base64.b64decode(token))
                for token, rank in map(bytes.split, rank_file)
            )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"The ranks in {name} must count from 0 without gaps")
        return cls([token for _, token in ranked_tokens], pattern)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `token_ids` for each row, without shuffling or adding special tokens.

        Null or empty text yields no tokens. There is no length limit on texts or words. `doc_id` is passed through,
        so it may be null or duplicated. Other columns are ignored, and empty input yields an empty DataFrame.
        """
        encoder = _Encoder(self._processor, self._tokens, self._pattern)
        return map_texts(
            select_id_and_text(documents),
            encoder.encode_texts,
            _ENCODED_SCHEMA,
            _BATCH_BYTES,
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Return the output of `encode` plus a `decoded` column with the token IDs decoded back to bytes.

        Both steps run in one Python worker, whereas chaining `encode` and `decode` uses two workers per task.
        """
        encoder = _Encoder(self._processor, self._tokens, self._pattern)
        tokens = self._tokens

        def encode_and_decode(batch: pa.RecordBatch) -> dict:
            encoded = encoder.encode_texts(batch)
            return {
                **encoded,
                "decoded": _decode_token_ids(tokens, encoded["token_ids"]),
            }

        return map_texts(
            select_id_and_text(documents),
            encode_and_decode,
            f"{_ENCODED_SCHEMA}, decoded binary",
            _BATCH_BYTES,
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token IDs to bytes. A null array or element yields null; an unknown ID raises an error."""
        tokens = self._tokens

        @F.arrow_udf("binary")
        def decode_ids(ids: pa.Array) -> pa.Array:
            chunks = (
                ids[start : start + _DECODE_BATCH_ROWS]
                for start in range(0, len(ids), _DECODE_BATCH_ROWS)
            )
            return pa.chunked_array(
                (_decode_token_ids(tokens, chunk) for chunk in chunks), pa.binary()
            ).combine_chunks()

        return decode_ids(token_ids)
