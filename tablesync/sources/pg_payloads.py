"""Decodes the variable-length fields of PostgreSQL frames inside Spark tasks.

A cell's offset in a row image depends on the lengths of all preceding cells, which SQL expressions handle
poorly. Decoding is therefore vectorized with NumPy across all frames of an Arrow batch, one column at a time.
"""

import re
import struct
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

IMAGES_TYPE = pa.struct(
    {
        "well_formed": pa.bool_(),
        "old_cells": pa.list_(pa.string()),
        "old_unchanged": pa.list_(pa.int32()),
        "new_cells": pa.list_(pa.string()),
        "new_unchanged": pa.list_(pa.int32()),
    }
)
_COLUMN_FIELDS = {
    "flags": pa.int32(),
    "column_name": pa.string(),
    "type_oid": pa.int32(),
    "typmod": pa.int32(),
}
RELATION_TYPE = pa.struct(
    {
        "schema_name": pa.string(),
        "table_name": pa.string(),
        "identity": pa.int32(),
        "columns": pa.list_(pa.struct(_COLUMN_FIELDS)),
    }
)

# Tag and relation id, then schema, table, replica identity and column count.
_RELATION_HEADER = re.compile(rb"R.{4}([^\0]*)\0([^\0]*)\0(.{3})", re.DOTALL)
# Key flag, name, then type OID and type modifier.
_RELATION_COLUMN = re.compile(rb"(.)([^\0]*)\0(.{8})", re.DOTALL)

# A change frame's first marker follows its tag and relation id.
_MARKER_OFFSET = 5
# Zero padding appended to the batch, so that reading a header past the end of the last frame stays in bounds.
_PADDING = np.zeros(16, np.uint8)


def _parse_relation(payload: bytes) -> tuple | None:
    match = header = _RELATION_HEADER.match(payload)
    if not header:
        return None
    identity, column_count = struct.unpack(">bh", header[3])
    columns = []
    try:
        while len(columns) < column_count and (
            match := _RELATION_COLUMN.match(payload, match.end())
        ):
            columns.append(
                (ord(match[1]), match[2].decode(), *struct.unpack(">ii", match[3]))
            )
        schema = header[1].decode() or "public"
        table = header[2].decode()
    except UnicodeDecodeError:
        return None
    return (schema, table, identity, columns) if len(columns) == column_count else None


def read_relations(payloads: pa.Array) -> pa.Array:
    """Decode a batch of frames into `RELATION_TYPE`, with null for invalid frames.

    Relation frames repeat in the log, so each distinct payload is parsed only once.
    """
    encoded = payloads.dictionary_encode()
    relations = pa.array(
        [_parse_relation(payload) for payload in encoded.dictionary.to_pylist()],
        RELATION_TYPE,
    )
    return relations.take(encoded.indices)


class _Images(NamedTuple):
    """One decoded row image per frame, with its end offset and whether it is well formed."""

    cells: pa.Array
    unchanged: pa.Array
    end: np.ndarray
    ok: np.ndarray


def _read_integers(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Read the signed big-endian integer at each offset."""
    return np.ndarray(len(data) - width + 1, f">i{width}", data, strides=(1,))[
        offsets
    ].astype(np.int64)


def _list_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _find_invalid_utf8(texts: pa.Array, start: int = 0) -> list[int]:
    """Return the indexes of invalid UTF-8 values, bisecting so that Arrow checks valid ranges in bulk."""
    try:
        texts.cast(pa.string())
        return []
    except pa.ArrowInvalid:
        mid = len(texts) // 2
        return (
            _find_invalid_utf8(texts[:mid], start)
            + _find_invalid_utf8(texts[mid:], start + mid)
            if mid
            else [start]
        )


def _read_text_cells(
    data: np.ndarray, spans: np.ndarray, is_text: np.ndarray
) -> pa.Array:
    """Copy the byte spans of the text cells out of the batch; other cells are null."""
    offsets = np.append(spans[is_text].ravel(), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    texts_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return texts_and_gaps.take(pa.array(2 * (np.cumsum(is_text) - 1), mask=~is_text))


def _read_images(
    data: np.ndarray, start: np.ndarray, limit: np.ndarray, has_image: np.ndarray
) -> _Images:
    """Decode the row image at offset `start` for every frame where `has_image` is true."""
    cell_counts = _read_integers(data, start, 2)
    well_formed = ~has_image | ((cell_counts >= 0) & (start + 2 + cell_counts <= limit))
    cell_counts = np.where(has_image & well_formed, cell_counts, 0)
    cursor = np.where(has_image, start + 2, start)
    first_cell_idx = _list_offsets(cell_counts)
    kinds = np.zeros(first_cell_idx[-1], np.uint8)
    spans = np.zeros((first_cell_idx[-1], 2), np.int64)

    active_frames = np.flatnonzero(cell_counts)
    for column_idx in range(cell_counts.max(initial=0)):
        active_frames = active_frames[cell_counts[active_frames] > column_idx]
        offset = cursor[active_frames]
        kind = data[offset]
        is_text = kind == ord("t")
        length = _read_integers(data, offset + 1, 4)
        end = np.where(is_text, offset + 5 + length, offset + 1)
        has_valid_header = (
            (is_text & (length >= 0)) | (kind == ord("n")) | (kind == ord("u"))
        )
        is_valid = has_valid_header & (end <= limit[active_frames])
        well_formed[active_frames[~is_valid]] = False
        active_frames = active_frames[is_valid]
        cell_idx = first_cell_idx[active_frames] + column_idx
        kinds[cell_idx], spans[cell_idx, 0], spans[cell_idx, 1] = (
            kind[is_valid],
            offset[is_valid] + 5,
            end[is_valid],
        )
        cursor[active_frames] = end[is_valid]

    cell_to_frame = np.repeat(np.arange(len(start)), cell_counts)
    is_text = kinds == ord("t")
    texts = _read_text_cells(data, spans, is_text)
    if invalid_idx := _find_invalid_utf8(texts):
        well_formed[cell_to_frame[invalid_idx]] = is_text[invalid_idx] = False
        texts = _read_text_cells(data, spans, is_text)

    unchanged_idx = np.flatnonzero(kinds == ord("u"))
    unchanged_columns = pa.array(
        unchanged_idx - first_cell_idx[cell_to_frame[unchanged_idx]], pa.int32()
    )
    unchanged_offsets = _list_offsets(
        np.bincount(cell_to_frame[unchanged_idx], minlength=len(start))
    )
    null_mask = pa.array(~(has_image & well_formed))
    return _Images(
        pa.ListArray.from_arrays(
            first_cell_idx, texts.cast(pa.string()), mask=null_mask
        ),
        pa.ListArray.from_arrays(unchanged_offsets, unchanged_columns, mask=null_mask),
        cursor,
        well_formed,
    )


def read_change_images(payloads: pa.Array) -> pa.Array:
    """Decode a batch of change frames into `IMAGES_TYPE`.

    Null and unchanged cells both decode to null; the `unchanged` lists hold the zero-based indexes of the latter.
    """
    payloads = payloads.fill_null(b"").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = payloads.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        payloads.offset : payloads.offset + len(payloads) + 1
    ]
    data = np.concatenate([np.frombuffer(data_buffer or b"", np.uint8), _PADDING])
    start, limit = offsets[:-1], offsets[1:]

    marker_offset = start + _MARKER_OFFSET
    is_insert, is_update, is_delete = (
        (data[start] == ord(tag)) & (marker_offset < limit) for tag in "IUD"
    )
    has_old = (is_update | is_delete) & np.isin(data[marker_offset], list(b"KO"))
    old = _read_images(data, marker_offset + 1, limit, has_old)
    marker_offset = np.where(has_old, old.end, marker_offset)
    has_new = (is_insert | is_update) & old.ok & (data[marker_offset] == ord("N"))
    new = _read_images(data, marker_offset + 1, limit, has_new)

    well_formed = old.ok & new.ok & np.where(is_delete, has_old, has_new)
    arrays = [pa.array(well_formed), old.cells, old.unchanged, new.cells, new.unchanged]
    return pa.StructArray.from_arrays(arrays, fields=list(IMAGES_TYPE))


def check_change_images(payloads: pa.Array) -> pa.Array:
    """Return whether each change frame in a batch is well formed, without returning the decoded cells."""
    return read_change_images(payloads).field("well_formed")


# Serialize this module with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
