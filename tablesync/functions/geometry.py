"""Conversion of MySQL's geometry format (a little-endian SRID followed by 2D WKB) to GeoJSON."""

import json
import math
import struct
import sys
from io import BytesIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# WKB geometry type codes.
_TYPE_NAMES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}
_NESTING_DEPTHS = {"Point": 0, "LineString": 1, "Polygon": 2}
_POINT_PATTERN = r"\[(-?[0-9][^,\[\]]*),([^,\[\]]+)\]"
_BYTE_ORDERS = {b"\x00": ">", b"\x01": "<"}

_GEOMETRY_SCHEMA = pa.struct(
    {
        "srid": pa.int32(),
        "geometry_type": pa.string(),
        "geojson": pa.string(),
        "point_count": pa.int32(),
        **dict.fromkeys(["min_x", "min_y", "max_x", "max_y"], pa.float64()),
    }
)


def _unpack(stream: BytesIO, fmt: str) -> tuple:
    return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))


def _read_coordinates(
    stream: BytesIO, byte_order: str, depth: int, points: list
) -> list | tuple:
    if depth:
        (count,) = _unpack(stream, byte_order + "I")
        return [
            _read_coordinates(stream, byte_order, depth - 1, points)
            for _ in range(count)
        ]
    point = _unpack(stream, byte_order + "dd")
    # WKB encodes an empty point as two NaNs.
    if all(map(math.isnan, point)):
        return []
    points.append(point)
    return point


def _read_geometry(stream: BytesIO, points: list) -> dict:
    """Read one WKB geometry, appending its coordinate pairs to `points`."""
    byte_order = _BYTE_ORDERS[stream.read(1)]
    type_name = _TYPE_NAMES[_unpack(stream, byte_order + "I")[0]]
    if type_name in _NESTING_DEPTHS:
        return {
            "type": type_name,
            "coordinates": _read_coordinates(
                stream, byte_order, _NESTING_DEPTHS[type_name], points
            ),
        }
    (count,) = _unpack(stream, byte_order + "I")
    members = [_read_geometry(stream, points) for _ in range(count)]
    if type_name == "GeometryCollection":
        return {"type": type_name, "geometries": members}
    if any("Multi" + member["type"] != type_name for member in members):
        raise ValueError(f"A {type_name} holds a member of another type")
    return {
        "type": type_name,
        "coordinates": [member["coordinates"] for member in members],
    }


def _decode_cell(cell: str) -> tuple | None:
    points = []
    try:
        stream = BytesIO(bytes.fromhex(cell))
        (srid,) = _unpack(stream, "<i")
        geometry = _read_geometry(stream, points)
        geojson = json.dumps(geometry, allow_nan=False, separators=(",", ":"))
    except (KeyError, ValueError, RecursionError, struct.error):
        return None
    axes = list(zip(*points))
    bounds = [*map(min, axes), *map(max, axes)] or [None] * 4
    return srid, geometry["type"], geojson, len(points), *bounds


def describe_geometries(cells: pa.Array) -> pa.Array:
    """Decode a batch of hex geometries, once per distinct value, since logs repeat the geometry on every row change."""
    encoded = cells.dictionary_encode()
    geometries = pa.array(
        [_decode_cell(cell) for cell in encoded.dictionary.to_pylist()],
        _GEOMETRY_SCHEMA,
    )
    return geometries.take(encoded.indices)


def decode_geometry(cell: Column) -> Column:
    """Decode a hex geometry into a struct of SRID, type, GeoJSON, point count and bounding box, or null if invalid."""
    return F.arrow_udf(describe_geometries, from_arrow_type(_GEOMETRY_SCHEMA))(cell)


def summarize_geojson(geojson: Column) -> dict[str, Column]:
    """Extract the type, point count and bounding box from `decode_geometry` GeoJSON. All are null for null input."""
    xs, ys = (
        F.regexp_extract_all(geojson, F.lit(_POINT_PATTERN), axis).cast("array<double>")
        for axis in (1, 2)
    )
    return {
        "geometry_type": F.get_json_object(geojson, "$.type"),
        "point_count": F.array_size(xs),
        "min_x": F.array_min(xs),
        "min_y": F.array_min(ys),
        "max_x": F.array_max(xs),
        "max_y": F.array_max(ys),
    }


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
