"""Case-sensitive glob matching for table names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Globs = str | Sequence[str] | None

_TOKEN_PATTERN = re.compile(r"\[(?P<negated>!?+)(?P<members>.[^\]]*)\]|.", re.DOTALL)
_CHAR_RANGE_PATTERN = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_WILDCARDS = {"*": ".*", "?": "."}


def _escape(char: str) -> str:
    return char if char.isalnum() or char == "_" else f"\\x{{{ord(char):x}}}"


def _to_java_regex(token: re.Match) -> str:
    """Translate a glob character or character class to Java regex. `fnmatch.translate` emits syntax Java lacks."""
    if token["members"] is None:
        return _WILDCARDS.get(token[0]) or _escape(token[0])
    ranges = [
        (low, high or low)
        for low, high in _CHAR_RANGE_PATTERN.findall(token["members"])
    ]
    char_class = "".join(
        f"{_escape(low)}-{_escape(high)}" for low, high in ranges if low <= high
    )
    if not char_class:
        return "." if token["negated"] else "(?!)"
    return f"[{'^' if token['negated'] else ''}{char_class}]"


def matches_any(name: Column, globs: Globs) -> Column:
    """Check whether the full name matches any glob (`*`, `?`, `[a-z]`, `[!a-z]`). The result is never null."""
    patterns = [globs] if isinstance(globs, str) else list(globs or ())
    if not patterns:
        return F.lit(False)
    regex = "|".join(_TOKEN_PATTERN.sub(_to_java_regex, glob) for glob in patterns)
    return name.isNotNull() & name.rlike(rf"(?s)\A(?:{regex})\z")
