"""Brute-force reference implementations of the API syncs, replayed sequentially."""

from datetime import timedelta

from tests.brute_force import responses as landed
from tests.brute_force.responses import (
    CURSORS,
    EPOCH,
    GITHUB,
    JIRA,
    LOOKUPS,
    fields,
    get,
    items,
    deduplicate_records,
)
from tests.brute_force.tables import group_by

FULL_REFRESH_FEEDS = {
    "issue_fields": "schema.type",
    "statuses": "statusCategory",
    "users": "emailAddress",
}


def github_synced_records(folder, lookback_days=1):
    cursors, synced = {}, []
    for pages in group_by(
        landed.responses(folder, GITHUB), lambda page: page.sync_no
    ).values():
        keyed = [
            record
            for page in pages
            for record in page.records
            if record.key is not None
        ]
        cutoffs = {
            scope: cursor - timedelta(days=lookback_days)
            for scope, cursor in cursors.items()
        }
        incremental = [
            r
            for r in keyed
            if r.feed in CURSORS
            and r.time
            and r.time >= cutoffs.get((r.repo, r.feed), EPOCH)
        ]
        run_ids = {
            record.key for record in incremental if record.feed == "workflow_runs"
        }
        synced += incremental + [
            r
            for r in keyed
            if r.feed == "repositories"
            or r.feed == "workflow_jobs"
            and r.run_id in run_ids
        ]
        failed_scopes = {
            (page.repo, page.feed) for page in landed.get_failed_responses(pages)
        }
        for record in incremental:
            if (scope := (record.repo, record.feed)) not in failed_scopes:
                cursors[scope] = max(cursors.get(scope, record.time), record.time)
    return synced


def jira_synced_records(folder, *names):
    cursor, synced, lookups = EPOCH, [], {}
    for pages in group_by(
        landed.responses(folder, *names), lambda page: page.sync_no
    ).values():
        if landed.get_failed_responses(pages):
            continue
        keyed = [
            record
            for page in pages
            for record in page.records
            if record.key is not None
        ]
        cutoff = cursor.replace(second=0, microsecond=0)
        issues = [
            record
            for record in keyed
            if record.feed == "issues" and record.time and record.time >= cutoff
        ]
        ids = {issue.key for issue in issues}
        synced += issues + [
            record
            for record in keyed
            if record.feed == "issue_changelogs" and record.issue_id in ids
        ]
        cursor = max([cursor, *(issue.time for issue in issues)])
        for feed in FULL_REFRESH_FEEDS.keys() & {page.feed for page in pages}:
            lookups[feed] = [
                record for page in pages if page.feed == feed for record in page.records
            ]
    return sum(lookups.values(), deduplicate_records(synced))


def state(record):
    status, fallback = fields(record, "status state")
    return fallback if status is None else status


def api_sync(folder):
    synced = [
        *deduplicate_records(github_synced_records(folder)),
        *jira_synced_records(folder, JIRA, LOOKUPS),
    ]
    for key, records in group_by(
        synced, lambda record: (record.feed, record.sync_no)
    ).items():
        yield *key, len(records)


def github_sync(folder):
    for record in deduplicate_records(github_synced_records(folder)):
        yield record.feed, record.key, record.sync_no, record.repo, state(record)


def github_repositories(folder):
    paths = "id full_name owner.login private archived language stargazers_count @updated_at custom_properties.team"
    for record in deduplicate_records(github_synced_records(folder), "repositories"):
        yield *fields(record, paths), record.sync_no


def github_commits(folder):
    for record in deduplicate_records(github_synced_records(folder), "commits"):
        details = fields(record, "commit.author.email commit.message author.login")
        yield record.key, record.repo, record.sync_no, record.time, *details, len(
            items(record.body, "parents")
        )


def github_workflow_runs(folder):
    paths = "repository.full_name name head_sha status conclusion run_attempt @created_at @updated_at"
    for record in deduplicate_records(github_synced_records(folder), "workflow_runs"):
        yield int(record.key), record.sync_no, *fields(record, paths)


def github_workflow_jobs(folder):
    paths = "run_id run_attempt name status conclusion @started_at @completed_at"
    for record in deduplicate_records(github_synced_records(folder), "workflow_jobs"):
        yield int(record.key), record.sync_no, *fields(record, paths), len(
            items(record.body, "steps")
        )


def github_pull_requests(folder):
    paths = "number state title user.login head.repo.full_name @created_at @updated_at @merged_at"
    for record in deduplicate_records(github_synced_records(folder), "pull_requests"):
        yield int(record.key), record.repo, record.sync_no, *fields(record, paths)


def jira_sync(folder):
    label_paths = {"issues": "fields.summary", "users": "displayName"}
    for record in jira_synced_records(folder, JIRA, LOOKUPS):
        label = get(record.body, label_paths.get(record.feed, "name"))
        yield record.feed, record.key, record.sync_no, (
            record.issue_id if record.feed == "issue_changelogs" else label
        )


def jira_issues(folder):
    paths = (
        "key fields.summary @fields.created @fields.updated @fields.resolutiondate renderedFields.description "
        "fields.status.name fields.assignee.accountId"
    )
    for record in deduplicate_records(jira_synced_records(folder, JIRA), "issues"):
        yield record.key, record.sync_no, *fields(record, paths)


def jira_issue_changelogs(folder):
    for record in deduplicate_records(
        jira_synced_records(folder, JIRA), "issue_changelogs"
    ):
        changes = items(record.body, "items")
        details = (
            *fields(record, "@created author.accountId"),
            len(changes),
            get(changes and changes[0], "field"),
        )
        yield record.key, record.issue_id, record.sync_no, *details


def jira_lookups(folder):
    for record in jira_synced_records(folder, LOOKUPS):
        name = "displayName" if record.feed == "users" else "name"
        yield record.feed, record.key, record.sync_no, *fields(
            record, f"{name} {FULL_REFRESH_FEEDS[record.feed]}"
        )


def stream_page_upsert(folder):
    for record in landed.get_latest_records(folder, GITHUB):
        yield record.feed, record.key, record.sync_no, record.response_id, record.repo, state(
            record
        ), record.time


jira_sync_late_failure = jira_sync
