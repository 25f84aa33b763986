"""Feed definitions for the GitHub and Jira APIs: record paths, primary keys and pagination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.errors import SelectionError
from tablesync.functions.expressions import case_when
from tablesync.functions.sql import build_in_predicate
from tablesync.sources.paging import Offset, PageNumber, Paging, Token


@dataclass(frozen=True)
class Feed:
    """Configuration for one API resource.

    Attributes:
        list_member: The response field that holds the records, or None if the body is a top-level array.
        key: The primary key field.
        cursor: The path of the timestamp field used for incremental loads.
        depth: The number of nesting levels to flatten into columns.
        times: The columns to parse as timestamps. Other string columns stay strings, regardless of their names.
        parent: The parent feed. This feed is fetched once per parent record.
        parent_column: The response column that holds the parent record's key.
        replaced: Whether every sync is a full refresh of the feed.
    """

    name: str
    paging: Paging
    list_member: str | None = None
    key: str = "id"
    cursor: str | None = None
    depth: int = 0
    times: Sequence[str] = ()
    parent: str | None = None
    parent_column: str | None = None
    replaced: bool = False


@dataclass(frozen=True)
class Api:
    """An API's feeds and sync settings.

    Attributes:
        context: The request context columns stored with each response.
        scope: The context columns that, together with the feed, identify a cursor.
        all_or_nothing: Whether a failed fetch invalidates the whole sync. Otherwise, it only blocks its own cursor.
    """

    feeds: Sequence[Feed]
    context: Sequence[str] = ()
    scope: Sequence[str] = ()
    all_or_nothing: bool = False

    def __getitem__(self, name: str) -> Feed:
        for feed in self.feeds:
            if feed.name == name:
                return feed
        raise SelectionError(f"There is no feed named {name}")

    def only(self, *names: str) -> "Api":
        """Return a copy of this API with only the named feeds."""
        return replace(self, feeds=[self[name] for name in dict.fromkeys(names)])

    def has(self, predicate: Callable[[Feed], object] = bool) -> Column:
        """Build a filter for rows whose `feed` satisfies `predicate`. Matches all of this API's feeds by default."""
        return F.expr(
            build_in_predicate(
                "feed", (feed.name for feed in self.feeds if predicate(feed))
            )
        )

    def per_feed(self, build_expr: Callable[[Feed], Column | None]) -> Column:
        """Build a CASE expression on `feed` that is null wherever `build_expr` returns None."""
        cases = {feed.name: build_expr(feed) for feed in self.feeds}
        return case_when(
            "feed", {name: value for name, value in cases.items() if value is not None}
        )


# The fields that GitHub documents as timestamps.
_GITHUB_TIMES = (
    "created_at",
    "updated_at",
    "pushed_at",
    "run_started_at",
    "started_at",
    "completed_at",
    "closed_at",
    "merged_at",
    "commit__author__date",
    "commit__committer__date",
)


def _github_feed(name: str, **kwargs) -> Feed:
    return Feed(name, PageNumber(), depth=2, times=_GITHUB_TIMES, **kwargs)


GITHUB = Api(
    feeds=[
        _github_feed("repositories"),
        _github_feed("commits", key="sha", cursor="commit.committer.date"),
        _github_feed("workflow_runs", list_member="workflow_runs", cursor="created_at"),
        _github_feed(
            "workflow_jobs",
            list_member="jobs",
            parent="workflow_runs",
            parent_column="run_id",
        ),
        _github_feed("pull_requests", cursor="updated_at"),
    ],
    context=["repo", "run_id"],
    scope=["repo"],
)

JIRA = Api(
    feeds=[
        Feed(
            "issues",
            Token("nextPageToken", param="nextPageToken"),
            list_member="issues",
            cursor="fields.updated",
            depth=1,
            times=("fields__created", "fields__updated", "fields__resolutiondate"),
        ),
        Feed(
            "issue_changelogs",
            Offset(100),
            list_member="values",
            times=("created",),
            parent="issues",
            parent_column="issue_id",
        ),
        Feed("issue_fields", Offset(50), list_member="values", replaced=True),
        Feed("statuses", Token("nextPage"), list_member="values", replaced=True),
        Feed("users", Offset(50, member=None), key="accountId", replaced=True),
    ],
    context=["issue_id"],
    all_or_nothing=True,
)

ALL_FEEDS = Api([*GITHUB.feeds, *JIRA.feeds], context=[*GITHUB.context, *JIRA.context])
