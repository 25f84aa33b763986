"""Decodes individual frames of PostgreSQL's logical replication protocol (pgoutput, version 1).

A frame's first byte is its tag, and its integers are big-endian and signed. Fields at fixed offsets are read
by built-in expressions; row images and table schemas by `tablesync.sources.pg_payloads`.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablesync.functions.sql import build_in_predicate
from tablesync.operators.drift import layout_id
from tablesync.sources import pg_payloads

# Microseconds from the Unix epoch to the PostgreSQL epoch, 2000-01-01.
PG_EPOCH_MICROS = 946_684_800_000_000

# Begin, Commit, Relation; Insert, Update, Delete; Truncate, Type, Origin, Stream start, Message.
CONTROL_TAGS = "BCR"
CHANGE_TAGS = "IUD"
SKIPPED_TAGS = "TYOSM"

# The offset and width of each fixed field, in bytes.
_RELATION_ID = (1, 4)
_BEGIN_LSN = (1, 8)
_BEGIN_TIME = (9, 8)
_BEGIN_XID = (17, 4)
_COMMIT_LSN, _COMMIT_TIME = (2, 8), (18, 8)
_TRUNCATE_COUNT = (1, 4)
_TRUNCATE_FIRST_ID = (6, 4)


def has_tag(tags: str) -> Column:
    """Return whether a frame's tag is one of the characters in `tags`."""
    return F.expr(build_in_predicate("tag", tags))


def _read_integer(offset: int, width: int) -> Column:
    value_sql = f"bigint(conv(hex(substring(payload, {offset + 1}, {width})), 16, -10))"
    shift_bits = 64 - 8 * width
    return F.expr(
        f"int(shiftright(shiftleft({value_sql}, {shift_bits}), {shift_bits}))"
        if shift_bits
        else value_sql
    )


def _read_timestamp(offset: int, width: int) -> Column:
    return F.timestamp_micros(
        F.try_add(_read_integer(offset, width), F.lit(PG_EPOCH_MICROS))
    )


def _decode_with_udf(decode: Callable, return_type: pa.DataType, tags: str) -> Column:
    # Marked nondeterministic, or Spark would inline the UDF into every later filter and decode each frame twice.
    decode_udf = F.arrow_udf(decode, from_arrow_type(return_type)).asNondeterministic()
    return decode_udf(F.when(has_tag(tags), F.col("payload")))


def first_byte() -> Column:
    """Return the tag as an integer from 0 to 255, or null for an empty frame."""
    return F.pmod(_read_integer(0, 1), 256)


def is_marker() -> Column:
    """Return whether a frame is a Begin or Commit that is long enough to contain all of its fields."""
    begin_size = sum(_BEGIN_XID)
    commit_size = sum(_COMMIT_TIME)
    return F.expr(
        f"tag = 'B' AND length(payload) >= {begin_size} OR tag = 'C' AND length(payload) >= {commit_size}"
    )


def defect_reason(well_formed: Column) -> Column:
    """Return the reason a frame was not decoded, or null if it is well formed."""
    return (
        F.when(well_formed, None)
        .when(has_tag(CONTROL_TAGS + CHANGE_TAGS), "malformed")
        .when(has_tag(SKIPPED_TAGS), "skipped")
        .when(F.length("payload") == 0, "empty")
        .otherwise("unknown_tag")
    )


def tag_frames(frames: DataFrame) -> DataFrame:
    """Project landed frames to `seq`, `lsn`, `payload`, `tag` and, where a frame has one, `relation_id`."""
    tag = F.substring("payload", 1, 1).cast("string").alias("tag")
    relation_id = F.when(has_tag("R" + CHANGE_TAGS), _read_integer(*_RELATION_ID))
    return frames.select("seq", "lsn", "payload", tag).withColumn(
        "relation_id", relation_id
    )


def with_images(frames: DataFrame) -> DataFrame:
    """Add `well_formed` and the old and new row images of change frames. Apply any filters before calling this."""
    images = _decode_with_udf(
        pg_payloads.read_change_images, pg_payloads.IMAGES_TYPE, CHANGE_TAGS
    )
    return frames.withColumn("_images", images).select(*frames.columns, "_images.*")


def filter_well_formed_changes(frames: DataFrame) -> DataFrame:
    """Return the well-formed change frames, dropping `payload` to keep it out of later shuffles."""
    well_formed = _decode_with_udf(
        pg_payloads.check_change_images, pa.bool_(), CHANGE_TAGS
    )
    return frames.where(has_tag(CHANGE_TAGS)).where(well_formed).drop("payload")


def _marker_fields() -> dict[str, Column]:
    is_begin, is_commit = has_tag("B"), has_tag("C")
    return {
        "xid": F.when(is_begin, _read_integer(*_BEGIN_XID)),
        "commit_ts": F.when(is_begin, _read_timestamp(*_BEGIN_TIME)).when(
            is_commit, _read_timestamp(*_COMMIT_TIME)
        ),
    }


def _decode_relation() -> Column:
    return _decode_with_udf(pg_payloads.read_relations, pg_payloads.RELATION_TYPE, "R")


def decode_markers(frames: DataFrame) -> DataFrame:
    """Decode the well-formed Begin and Commit frames among tagged frames, entirely in the JVM."""
    return frames.where(is_marker()).withColumns(_marker_fields()).drop("payload")


def decode_relations(frames: DataFrame) -> DataFrame:
    """Decode the well-formed Relation frames among tagged frames."""
    decoded = (
        frames.where(has_tag("R"))
        .withColumn("relation", _decode_relation())
        .where("relation IS NOT NULL")
    )
    return decoded.withColumn("layout_id", layout_id("relation_id", "relation")).drop(
        "payload"
    )


def explode_truncated_relations(frames: DataFrame) -> DataFrame:
    """Explode tagged Truncate frames into one row per `relation_id`. Incomplete frames produce no rows."""
    (offset, width), count = _TRUNCATE_FIRST_ID, _read_integer(*_TRUNCATE_COUNT).cast(
        "bigint"
    )
    is_complete = (
        has_tag("T") & (count > 0) & (F.length("payload") >= offset + width * count)
    )
    positions = F.when(
        is_complete,
        F.sequence(
            F.lit(offset + 1), (offset + width * count).cast("int"), F.lit(width)
        ),
    )
    encoded_ids = F.transform(
        positions, lambda position: F.substring("payload", position, width)
    )
    exploded = frames.select(
        "seq", "lsn", "tag", F.explode(encoded_ids).alias("payload")
    )
    return exploded.withColumn("relation_id", _read_integer(0, width)).drop("payload")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode each landed frame independently. Invalid and skipped frames are kept, with the reason in `defect`."""
    decoded = with_images(tag_frames(frames.select("seq", "lsn", "payload").distinct()))
    decoded = decoded.withColumns({**_marker_fields(), "relation": _decode_relation()})
    well_formed = F.col("well_formed") | F.isnotnull("relation") | is_marker()
    message_lsn = F.when(has_tag("B"), _read_integer(*_BEGIN_LSN)).when(
        has_tag("C"), _read_integer(*_COMMIT_LSN)
    )
    first_marker = F.substring("payload", sum(_RELATION_ID) + 1, 1).cast("string")
    derived_columns = {
        "tag": F.make_valid_utf8("tag"),
        "defect": defect_reason(well_formed),
        "message_lsn": message_lsn,
        "old_kind": F.when(F.isnotnull("old_cells"), first_marker),
    }
    return decoded.withColumns(derived_columns).selectExpr(
        "* EXCEPT (well_formed, relation)", "relation.*"
    )


def format_image(cells_column: str, unchanged_column: str) -> Column:
    """Format a row image as `|`-separated cells with their protocol markers: `n`, `u`, or `t` plus the text."""

    def format_cell(cell: Column, index: Column) -> Column:
        missing_marker = F.when(
            F.array_contains(unchanged_column, index), "u"
        ).otherwise("n")
        return F.coalesce(F.concat(F.lit("t"), cell), missing_marker)

    return F.array_join(F.transform(cells_column, format_cell), "|")
