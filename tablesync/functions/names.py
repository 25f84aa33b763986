"""Helpers for avoiding column name collisions. Names are compared case-insensitively, as in Spark."""

import re
from collections.abc import Hashable, Iterable, Mapping
from zlib import crc32

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Return a helper column name that is not used in any of the given DataFrames."""
    existing_names = {
        column.lower() for input_df in (df, *other_dfs) for column in input_df.columns
    }
    while name in existing_names:
        name += "_"
    return name


def fallback_column_name(name: str) -> str:
    """Return a sanitized, hash-suffixed column name for a field whose name is invalid or collides (ignoring case)."""
    return re.sub(r"\W", "_", name) + f"_{crc32(name.encode()):x}"


def resolve_name_collisions(
    preferred: Mapping[Hashable, str], reserved: Iterable[str], stored: Iterable[str]
) -> dict:
    """Map each field to its preferred name or a fallback. Stored names take precedence, then lowercase ones."""
    stored_casing = {name.lower(): name for name in stored}
    used_names = {name.lower() for name in reserved}
    resolved_names = {}
    for field, name in sorted(
        preferred.items(), key=lambda entry: (entry[1].swapcase(), entry[0])
    ):
        if stored_casing.get(name.lower(), name) != name:
            name = fallback_column_name(name)
        while name.lower() in used_names:
            name = fallback_column_name(name)
        used_names.add(name.lower())
        resolved_names[field] = name
    return resolved_names
