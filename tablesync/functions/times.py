"""Time arithmetic in UTC, independent of the session's time zone. Durations are in microseconds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.errors import ConfigurationError
from tablesync.functions.expressions import ColumnOrName, integer_divide

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = "1970-01-01T00:00:00Z"

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def micros_of(moment: str) -> int:
    """Convert an ISO 8601 date or timestamp to Unix microseconds, assuming UTC if it has no offset."""
    try:
        parsed = datetime.fromisoformat(moment)
    except ValueError as error:
        raise ConfigurationError(
            f"{moment!r} is not a date or time such as 2024-10-01T12:00:00Z"
        ) from error
    tz_aware = parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    return (tz_aware - datetime.fromisoformat(EPOCH)) // timedelta(microseconds=1)


def timestamp_literal(moment: str) -> Column:
    """Build a timestamp literal from an ISO 8601 date or timestamp."""
    return F.timestamp_micros(F.lit(micros_of(moment)))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset. Return null for any other input."""
    return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0).try_cast("timestamp")


def floor_time(timestamp: ColumnOrName, unit: int) -> Column:
    """Round a timestamp down to a multiple of `unit`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, unit))


def shift_time(timestamp: ColumnOrName, duration: int) -> Column:
    """Add `duration` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration between two timestamps in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration between two timestamps in whole seconds."""
    return integer_divide(micros_between(start, end), SECOND)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        integer_divide(F.unix_micros(floor_time(timestamp, DAY)), DAY).cast("int")
    )


def format_local_timestamp(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss[.ffffff]` in the given time zone."""
    utc_timestamp = F.expr("TIMESTAMP_NTZ'1970-01-01'") + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(timestamp)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp).cast("string")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC."""
    return F.concat(
        F.translate(format_local_timestamp(timestamp), " ", "T"), F.lit("Z")
    )
