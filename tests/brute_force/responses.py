"""In-memory parsing and deduplication of landed API responses and their records."""

import json
from datetime import UTC, datetime
from functools import cache
from types import SimpleNamespace

from tests.brute_force.tables import load

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
GITHUB = "github_pages"
JIRA = "jira_pages"
LOOKUPS = "jira_lookup_pages"
LIST_MEMBERS = {
    "workflow_runs": "workflow_runs",
    "workflow_jobs": "jobs",
    "issues": "issues",
}
LIST_MEMBERS |= dict.fromkeys(
    ["issue_changelogs", "issue_fields", "statuses"], "values"
)
KEYS = {"commits": "sha", "users": "accountId"}
CURSORS = {
    "commits": "commit.committer.date",
    "workflow_runs": "created_at",
    "pull_requests": "updated_at",
}
CURSOR_PATHS = {**CURSORS, "issues": "fields.updated"}


class RawJsonFloat(float):
    """A JSON number with a fraction or exponent that preserves its original text."""

    def __init__(self, text):
        self.text = text


def get(value, path):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def items(value, path):
    nested_value = get(value, path)
    return nested_value if isinstance(nested_value, list) else []


def text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else getattr(value, "text", json.dumps(value))
    )


def kind(value):
    json_types = {
        type(None): "null",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "list",
    }
    return json_types.get(type(value), "number")


def parse_timestamp(value):
    try:
        parsed = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.tzinfo else None


def fields(record, paths):
    """Return the values at the space-separated paths, parsing those prefixed with `@` as timestamps."""
    return [
        (
            parse_timestamp(get(record.body, path[1:]))
            if path[0] == "@"
            else get(record.body, path)
        )
        for path in paths.split()
    ]


def _parse_response(row):
    try:
        document = json.loads(row.body, parse_float=RawJsonFloat)
    except ValueError:
        document, raw_records, error = None, None, "invalid_json"
    else:
        raw_records = (
            get(document, LIST_MEMBERS[row.feed])
            if row.feed in LIST_MEMBERS
            else document
        )
        error = None if isinstance(raw_records, list) else "no_list"
    error = {0: "no_answer", 200: error}.get(row.http_status, "http_error")
    metadata = {name: value for name, value in vars(row).items() if name != "body"}
    parsed_records = [
        SimpleNamespace(
            **metadata,
            body=body,
            key=text(body.get(KEYS.get(row.feed, "id"))),
            time=(
                parse_timestamp(get(body, CURSOR_PATHS[row.feed]))
                if row.feed in CURSOR_PATHS
                else None
            ),
        )
        for body in ([] if error else raw_records)
        if isinstance(body, dict)
    ]
    return SimpleNamespace(
        **metadata,
        document=document,
        listed=raw_records,
        problem=error,
        records=parsed_records,
    )


@cache
def responses(folder, *names):
    """Return deduplicated responses, ordered so that the latest version of each record comes last."""
    unique_rows = {
        (row.sync_no, row.response_id, name): row
        for name in names
        for row in load(folder, name)
    }
    return [_parse_response(row) for _, row in sorted(unique_rows.items())]


def records(folder, *names):
    return [
        record for response in responses(folder, *names) for record in response.records
    ]


def get_failed_responses(pages):
    """Return the responses for pages that were never fetched successfully."""
    successful_keys = {
        (page.feed, page.fetch_id, page.page_ref) for page in pages if not page.problem
    }
    return [
        page
        for page in pages
        if (page.feed, page.fetch_id, page.page_ref) not in successful_keys
    ]


def deduplicate_records(record_versions, feed=None):
    latest_by_key = {
        (record.feed, record.key): record
        for record in record_versions
        if record.key is not None
    }
    return [record for record in latest_by_key.values() if feed in (None, record.feed)]


def get_latest_records(folder, name, feed=None):
    return deduplicate_records(records(folder, name), feed)
