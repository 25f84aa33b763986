"""Conversions between integer log positions and PostgreSQL LSN or MySQL binlog notation."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.errors import ConfigurationError

_OFFSET_BITS = 32


def parse_pg_position(text: str | None) -> int | None:
    """Parse a PostgreSQL LSN such as `16/B374D848`. Return None if `text` is None."""
    if text is None:
        return None
    match = re.fullmatch(r"([0-9a-fA-F]+)/([0-9a-fA-F]+)", text.strip())
    if not match:
        raise ConfigurationError(
            f"{text!r} is not a PostgreSQL log position such as 16/B374D848"
        )
    return (int(match[1], 16) << _OFFSET_BITS) + int(match[2], 16)


def format_pg_lsn(lsn: Column) -> Column:
    """Format an integer position in PostgreSQL LSN notation."""
    return F.format_string(
        "%X/%08X",
        F.shiftrightunsigned(lsn, _OFFSET_BITS),
        F.pmod(lsn, 1 << _OFFSET_BITS),
    )


def parse_binlog_position(text: str | None) -> int | None:
    """Parse a MySQL binlog position such as `binlog.000003:157`. Return None if `text` is None."""
    if text is None:
        return None
    match = re.fullmatch(r".*\.(\d+):(\d+)", text.strip())
    if not match:
        raise ConfigurationError(
            f"{text!r} is not a binary log position such as binlog.000003:157"
        )
    return (int(match[1]) << _OFFSET_BITS) + int(match[2])


def binlog_position(log_file: Column, offset: Column) -> Column:
    """Pack a binlog file number and offset into one integer, so that files sort numerically rather than by name."""
    file_number = F.substring_index(log_file, ".", -1).try_cast("bigint")
    return F.shiftleft(file_number, _OFFSET_BITS) + offset


def in_range(position: Column, after: int | None, until: int | None) -> Column:
    """Check whether a position is in (`after`, `until`]. Adjacent half-open ranges have no gaps or overlaps."""
    is_after = F.lit(True) if after is None else position > after
    return is_after if until is None else is_after & (position <= until)
