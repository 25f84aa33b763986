"""API pagination strategies.

Each strategy computes the next page in two ways: in Python for the fetch task, and as a column expression for
the job that validates landed pages. Both take the `page_ref`, the page's record count and the value of the
response field named by `member`, and return None or null on the last page.

If the response also reports the total record count, in the field named by `total`, all `remaining` pages are known
up front and can be fetched in parallel.
"""

import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PageNumber:
    """Page number pagination, starting at 1 and stopping at the first empty page."""

    param: str = "page"
    total: str | None = "total_count"
    first = "1"
    member = None

    def remaining(self, page_ref: str, record_count: int, total: int) -> range:
        """Return the remaining page numbers based on the first page's size, or an empty range on later pages."""
        return (
            range(2, -(-total // record_count) + 1)
            if page_ref == self.first
            else range(0)
        )

    def following(
        self, page_ref: str, record_count: int, member_value: object
    ) -> str | None:
        """Return the next page number."""
        return str(int(page_ref) + 1) if record_count else None

    def following_column(
        self, page_ref: Column, record_count: Column, member_value: Column
    ) -> Column:
        """Build the column expression equivalent of `following`."""
        return F.when(
            record_count > 0,
            F.try_add(page_ref.try_cast("bigint"), F.lit(1)).cast("string"),
        )


@dataclass(frozen=True)
class Offset:
    """Offset pagination, advancing by `step` until a page is empty or the total in `member`, if any, is reached."""

    step: int
    member: str | None = "total"
    param: str = "startAt"
    first = "0"

    @property
    def total(self) -> str | None:
        """The response field that holds the total record count, which is the same as `member`."""
        return self.member

    def remaining(self, page_ref: str, record_count: int, total: int) -> range:
        """Return the remaining offsets below `total`."""
        return range(int(page_ref) + self.step, total, self.step)

    def following(
        self, page_ref: str, record_count: int, member_value: object
    ) -> str | None:
        """Return the next offset."""
        offset = int(page_ref) + self.step
        is_last = record_count == 0 or (
            isinstance(member_value, int) and offset >= member_value
        )
        return None if is_last else str(offset)

    def following_column(
        self, page_ref: Column, record_count: Column, member_value: Column
    ) -> Column:
        """Build the column expression equivalent of `following`."""
        offset = F.try_add(page_ref.try_cast("bigint"), F.lit(self.step))
        is_last = (record_count == 0) | (offset >= member_value.try_cast("bigint"))
        return F.when(is_last, None).otherwise(offset.cast("string"))


@dataclass(frozen=True)
class Token:
    """Token pagination. The `member` field holds the next token to send as `param`, or a URL if `param` is None."""

    member: str
    param: str | None = None
    first = ""
    total = None

    def following(
        self, page_ref: str, record_count: int, member_value: object
    ) -> str | None:
        """Return the next page token or URL."""
        return None if member_value is None else str(member_value)

    def following_column(
        self, page_ref: Column, record_count: Column, member_value: Column
    ) -> Column:
        """Build the column expression equivalent of `following`."""
        return member_value


Paging = PageNumber | Offset | Token

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
