"""Reference implementations of the jobs that process full listings and the commit graph."""

from datetime import UTC, timedelta

from tests.brute_force import responses, tables
from tests.brute_force.responses import (
    EPOCH,
    GITHUB,
    LOOKUPS,
    get,
    parse_timestamp,
    text,
)

QUERIES = {
    "commits": ("commits", "page=1&per_page=100&since={}"),
    "workflow_runs": ("actions/runs", "created=>={}&page=1&per_page=100"),
    "pull_requests": (
        "pulls",
        "direction=desc&page=1&per_page=100&sort=updated&state=all",
    ),
}
NAME_FIELDS = {
    "repositories": "full_name",
    "issue_fields": "name",
    "statuses": "name",
    "users": "displayName",
}


def listings(folder, feed):
    pages = (
        page
        for page in responses.responses(folder, GITHUB, LOOKUPS)
        if page.feed == feed
    )
    for sync_no, sync_pages in tables.group_by(
        pages, lambda page: page.sync_no
    ).items():
        if not responses.get_failed_responses(sync_pages):
            yield sync_no, [record for page in sync_pages for record in page.records]


def github_request_plan(folder):
    cursors = {
        (row.repo, row.feed): parse_timestamp(row.cursor_value)
        for row in tables.load(folder, "feed_cursors")
    }
    for _, records in list(listings(folder, "repositories"))[-1:]:
        for repo in {text(record.body.get("full_name")) for record in records} - {None}:
            for feed, (path, query) in QUERIES.items():
                cursor = cursors.get((repo, feed))
                since = (
                    EPOCH
                    if cursor in (None, EPOCH)
                    else cursor.astimezone(UTC) - timedelta(days=1)
                )
                yield repo, feed, since, f"/repos/{repo}/{path}", query.format(
                    f"{since:%Y-%m-%dT%H:%M:%SZ}"
                )


def listing_change_capture(folder):
    for feed, name_field in NAME_FIELDS.items():
        previous = {}
        for sync_no, records in listings(folder, feed):
            current = {
                record.key: record.body
                for record in responses.deduplicate_records(records)
            }
            for key in previous.keys() | current.keys():
                old, new = previous.get(key), current.get(key)
                names = text(get(old, name_field)), text(get(new, name_field))
                if old is None or new is None:
                    yield feed, key, sync_no, "I" if old is None else "D", None, *names
                elif changed_fields := sorted(
                    field for field in old | new if old.get(field) != new.get(field)
                ):
                    yield feed, key, sync_no, "U", ",".join(changed_fields), *names
            previous = current


def commit_first_deployment(folder):
    commits = {
        commit.key: commit
        for commit in responses.get_latest_records(folder, GITHUB, "commits")
    }
    deployments, first_deployments = [], {}
    for run in responses.get_latest_records(folder, GITHUB, "workflow_runs"):
        name, conclusion, deployed_at, head_sha = responses.fields(
            run, "name conclusion @updated_at head_sha"
        )
        if (name, conclusion) == ("deploy", "success") and deployed_at:
            deployments.append((deployed_at, int(run.key), head_sha))
    for deployed_at, run_id, head_sha in sorted(deployments):
        stack = [head_sha]
        while stack:
            if (sha := stack.pop()) in commits and sha not in first_deployments:
                first_deployments[sha] = run_id, deployed_at
                stack += [
                    get(parent, "sha")
                    for parent in responses.items(commits[sha].body, "parents")
                ]
    for sha, commit in commits.items():
        run_id, deployed_at = first_deployments.get(sha, (None, None))
        lead_seconds = (
            int((deployed_at - commit.time).total_seconds())
            if deployed_at and commit.time
            else None
        )
        yield sha, commit.repo, commit.time, run_id, deployed_at, lead_seconds
