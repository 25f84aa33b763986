"""Brute-force reference implementations of the issue, pull request, workflow job and commit reports."""

import math
import re
from datetime import UTC, timedelta

from tests.brute_force.responses import (
    GITHUB,
    JIRA,
    LOOKUPS,
    fields,
    get,
    items,
    kind,
    get_latest_records,
    text,
)
from tests.brute_force.tables import group_by


def jira_custom_fields(folder):
    field_metadata = {
        record.key: fields(record, "name schema.type")
        for record in get_latest_records(folder, LOOKUPS, "issue_fields")
    }
    for issue in get_latest_records(folder, JIRA, "issues"):
        for field_id, value in (issue.body.get("fields") or {}).items():
            if field_id.startswith("customfield_") and value is not None:
                strings = (
                    [item for item in value if isinstance(item, str)]
                    if kind(value) == "list"
                    else []
                )
                text_by_kind = {
                    "number": None,
                    "object": text(get(value, "value")),
                    "list": ",".join(strings),
                }
                numeric_value = float(value) if kind(value) == "number" else None
                value_columns = (
                    kind(value),
                    numeric_value,
                    text_by_kind.get(kind(value), text(value)),
                )
                yield issue.key, field_id, *field_metadata.get(
                    field_id, (None, None)
                ), *value_columns


def issue_status_intervals(folder):
    changelogs = group_by(
        get_latest_records(folder, JIRA, "issue_changelogs"),
        lambda entry: entry.issue_id,
    )
    for issue in get_latest_records(folder, JIRA, "issues"):
        transitions = sorted(
            (
                created,
                int(entry.key),
                index,
                get(item, "fromString"),
                get(item, "toString"),
            )
            for entry in changelogs[issue.key]
            for created in filter(None, fields(entry, "@created"))
            for index, item in enumerate(items(entry.body, "items"))
            if get(item, "field") == "status"
        )
        created, status = fields(issue, "@fields.created fields.status.name")
        intervals = [
            (transitions[0][3] if transitions else status, created),
            *((t[4], t[0]) for t in transitions),
        ]
        for interval_no, (status_name, entered_at) in enumerate(intervals, 1):
            exited_at = (
                intervals[interval_no][1] if interval_no < len(intervals) else None
            )
            duration_ms = (
                (exited_at - entered_at) // timedelta(milliseconds=1)
                if exited_at and entered_at
                else None
            )
            yield issue.key, interval_no, status_name, entered_at, exited_at, duration_ms


def issue_code_links(folder):
    issues_by_key = group_by(
        get_latest_records(folder, JIRA, "issues"), lambda issue: issue.body.get("key")
    )
    for feed, path in (("commits", "commit.message"), ("pull_requests", "title")):
        for record in get_latest_records(folder, GITHUB, feed):
            issue_keys = re.findall(
                r"(?<![A-Za-z0-9])[A-Z][A-Z]+-[0-9]+(?![A-Za-z0-9])",
                get(record.body, path) or "",
            )
            for issue_key in set(issue_keys):
                for issue in issues_by_key[issue_key]:
                    yield feed, record.key, issue.key, issue_key, record.repo, get(
                        issue.body, "fields.status.name"
                    )


def find_root(parents, node):
    """Return (topmost known node, depth, its missing parent if any) for `node`, or all None on a cycle."""
    visited = {node}
    while parents[node] in parents:
        node = parents[node]
        if node in visited:
            return None, None, None
        visited.add(node)
    return node, len(visited) - 1, parents[node]


def issue_hierarchy_roots(folder):
    parents = {
        issue.key: get(issue.body, "fields.parent.id")
        for issue in get_latest_records(folder, JIRA, "issues")
    }
    for issue in parents:
        root, depth, missing_parent = find_root(parents, issue)
        yield issue, root, depth, (
            "ring"
            if root is None
            else "rooted" if missing_parent is None else "dangling"
        )


def commit_first_parent_depth(folder):
    commits = get_latest_records(folder, GITHUB, "commits")
    parents = {
        commit.key: get(next(iter(items(commit.body, "parents")), None), "sha")
        for commit in commits
    }
    return [(sha, *find_root(parents, sha)) for sha in parents]


def seconds(record, start, end):
    start, end = fields(record, f"@{start} @{end}")
    return (
        int((end - start).total_seconds()) if start and end and end >= start else None
    )


def pull_request_lead_times(folder):
    def get_repo_and_week(pr):
        merge_date = fields(pr, "@merged_at")[0].astimezone(UTC).date()
        return pr.repo, merge_date - timedelta(days=merge_date.weekday())

    prs = get_latest_records(folder, GITHUB, "pull_requests")
    merged_prs = [
        pr for pr in prs if seconds(pr, "created_at", "merged_at") is not None
    ]
    for key, group in group_by(merged_prs, get_repo_and_week).items():
        lead_times = sorted(seconds(pr, "created_at", "merged_at") for pr in group)
        authors = {get(pr.body, "user.id") for pr in group} - {None}
        yield *key, len(group), len(authors), *(
            lead_times[math.ceil(len(lead_times) * p / 100) - 1] for p in (50, 90)
        )


def workflow_job_health(folder):
    runs = {
        run.key: fields(run, "repository.full_name name")
        for run in get_latest_records(folder, GITHUB, "workflow_runs")
    }
    jobs = [
        job
        for job in get_latest_records(folder, GITHUB, "workflow_jobs")
        if job.body.get("status") == "completed"
    ]
    jobs = [job for job in jobs if text(job.body.get("run_id")) in runs]
    for key, group in group_by(
        jobs, lambda job: (*runs[text(job.body["run_id"])], job.body.get("name"))
    ).items():
        results = group_by(
            (fields(job, "conclusion run_id run_attempt") for job in group),
            lambda result: result[0],
        )
        flaky_runs = {
            failed_run
            for _, failed_run, failed_attempt in results["failure"]
            for _, passed_run, passed_attempt in results["success"]
            if failed_run == passed_run
            and None not in (failed_attempt, passed_attempt)
            and passed_attempt > failed_attempt
        }
        queued_seconds = sum(
            seconds(job, "created_at", "started_at") or 0 for job in group
        )
        running_seconds = sum(
            seconds(job, "started_at", "completed_at") or 0 for job in group
        )
        yield *key, len(group), len(results["failure"]), len(
            flaky_runs
        ), queued_seconds, running_seconds
