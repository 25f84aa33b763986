"""Reference implementations of the individual steps of an API sync."""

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
    parse_timestamp,
    kind,
    text,
)
from tests.brute_force.syncs import github_synced_records
from tests.brute_force.tables import group_by, load

NEXT_PAGE_FIELDS = {"issues": "nextPageToken", "statuses": "nextPage"}
PAGE_SIZES = {"issue_changelogs": 100, "issue_fields": 50, "users": 50}


def next_page(page):
    if page.feed in NEXT_PAGE_FIELDS:
        return get(page.document, NEXT_PAGE_FIELDS[page.feed])
    next_ref = int(page.page_ref) + PAGE_SIZES.get(page.feed, 1)
    total = get(page.document, "total") if page.feed in PAGE_SIZES else None
    return (
        None
        if not page.listed or total is not None and next_ref >= total
        else str(next_ref)
    )


def paged_scan(folder):
    valid_pages = [
        page
        for page in landed.responses(folder, GITHUB, JIRA, LOOKUPS)
        if not page.problem
    ]
    for (feed, fetch_id), pages in group_by(
        valid_pages, lambda page: (page.feed, page.fetch_id)
    ).items():
        unvisited = {page.page_ref: page for page in pages}
        page_ref, visited = (
            "" if feed in NEXT_PAGE_FIELDS else "0" if feed in PAGE_SIZES else "1"
        ), []
        while page_ref in unvisited:
            visited.append(unvisited.pop(page_ref))
            page_ref = next_page(visited[-1])
        scanned_records = [
            (page_no, record.key)
            for page_no, page in enumerate(visited, 1)
            for record in page.records
        ]
        for record_no, page_and_key in enumerate(scanned_records, 1):
            yield feed, fetch_id, record_no, *page_and_key, page_ref is None


def fetch_failures(folder):
    pages = landed.responses(folder, GITHUB, JIRA, LOOKUPS)
    for page_key, attempts in group_by(
        pages, lambda page: (page.feed, page.fetch_id, page.page_ref)
    ).items():
        if failed := [attempt for attempt in attempts if attempt.problem]:
            yield *page_key, failed[-1].sync_no, len(failed), len(failed) < len(
                attempts
            ), failed[-1].http_status, failed[-1].problem


def parent_fanout(folder):
    job_pages = [
        page
        for page in landed.responses(folder, GITHUB)
        if page.feed == "workflow_jobs"
    ]
    pages_by_run = group_by(job_pages, lambda page: (page.sync_no, page.run_id))
    runs = {
        (r.sync_no, r.key): r
        for r in landed.records(folder, GITHUB)
        if r.feed == "workflow_runs" and r.key
    }
    for run_key, run in runs.items():
        pages = pages_by_run[run_key]
        outcome = (
            "not_fetched"
            if not pages
            else "failed" if landed.get_failed_responses(pages) else "ok"
        )
        for job_id in {
            int(job.key) for page in pages for job in page.records if job.key
        } or [None]:
            yield run.sync_no, int(run.key), job_id, *fields(
                run, "repository.full_name name"
            ), outcome


def read_saved_cursors(folder):
    return {
        (row.repo, row.feed): parse_timestamp(row.cursor_value)
        for row in load(folder, "feed_cursors")
    }


def incremental_lookback(folder):
    cursors = read_saved_cursors(folder)
    records = [
        record
        for record in landed.records(folder, GITHUB)
        if record.key and record.time
    ]
    for (repo, feed, key), versions in group_by(
        records, lambda record: (record.repo, record.feed, record.key)
    ).items():
        cursor = cursors.get((repo, feed))
        lower_bound = EPOCH if cursor in (None, EPOCH) else cursor - timedelta(days=1)
        if (latest_time := max(version.time for version in versions)) >= lower_bound:
            yield repo, feed, key, lower_bound, latest_time


def cursor_checkpoints(folder):
    cursors = read_saved_cursors(folder)
    pages = landed.responses(folder, GITHUB)
    last_sync_pages = [
        page
        for page in pages
        if page.sync_no == pages[-1].sync_no and page.feed in CURSORS
    ]
    pages_by_scope = group_by(last_sync_pages, lambda page: (page.repo, page.feed))
    for scope in {*cursors, *pages_by_scope}:
        old_cursor, scope_pages = cursors.get(scope), pages_by_scope[scope]
        timestamps = [
            record.time
            for page in scope_pages
            for record in page.records
            if record.key and record.time
        ]
        if not scope_pages or landed.get_failed_responses(scope_pages):
            yield *scope, old_cursor, old_cursor, (
                "failed" if scope_pages else "not_fetched"
            )
        elif timestamps and (old_cursor is None or max(timestamps) > old_cursor):
            yield *scope, old_cursor, max(timestamps), "advanced"
        else:
            yield *scope, old_cursor, old_cursor, "unchanged"


def bisect_window(seconds, start, end, cap):
    in_window = [second for second in seconds if start <= second < end]
    if len(in_window) >= cap and end - start > 1:
        yield from bisect_window(in_window, start, (start + end) // 2, cap)
        yield from bisect_window(in_window, (start + end) // 2, end, cap)
    elif in_window:
        yield start, end, len(in_window), len(in_window) >= cap


def capped_window_split(folder):
    for repo, runs in group_by(
        landed.get_latest_records(folder, GITHUB, "workflow_runs"), lambda run: run.repo
    ).items():
        seconds = [int(run.time.timestamp()) for run in runs if run.time]
        yield from (
            (cap, repo, *window)
            for cap in (1000, 10)
            for window in bisect_window(seconds, 0, 2**31, cap)
        )


def lookback_misses(folder):
    for days in (0, 1, 2, 7):
        synced_records = github_synced_records(folder, days)
        for feed in CURSORS:
            latest = {
                record.key: fields(record, "@updated_at")
                for record in landed.get_latest_records(folder, GITHUB, feed)
            }
            stored = landed.deduplicate_records(synced_records, feed)
            stale_count = sum(
                fields(record, "@updated_at") != latest[record.key] for record in stored
            )
            loads = {
                (record.sync_no, record.key)
                for record in synced_records
                if record.feed == feed
            }
            if latest:
                yield days, feed, len(latest), len(latest) - len(
                    stored
                ), stale_count, len(loads) - len(stored)


def walk_json(obj, depth, path=()):
    """Yield (path, value) for each field of a JSON object, recursing into nested objects up to `depth` levels."""
    for name, value in obj.items():
        yield (*path, name), value
        if isinstance(value, dict) and len(path) < depth:
            yield from walk_json(value, depth, (*path, name))


def feed_schema_inference(folder):
    samples = [
        (record.feed, ".".join(path), kind(value), record.sync_no)
        for record in landed.records(folder, GITHUB, JIRA, LOOKUPS)
        for path, value in walk_json(record.body, float("inf"))
    ]
    for field, field_samples in group_by(samples, lambda sample: sample[:2]).items():
        by_type = group_by(field_samples, lambda sample: sample[2])
        for json_type, type_samples in by_type.items():
            sync_nos = [sample[3] for sample in type_samples]
            yield *field, json_type, len(type_samples), min(sync_nos), max(
                sync_nos
            ), len(by_type.keys() - {"null"}) > 1


def flatten_nested(folder):
    for record in landed.get_latest_records(folder, GITHUB) + landed.get_latest_records(
        folder, JIRA
    ):
        depth = {"issues": 1, "issue_changelogs": 0}.get(record.feed, 2)
        for path, value in walk_json(record.body, depth):
            if kind(value) in ("string", "number", "boolean"):
                yield record.feed, record.key, "__".join(path), kind(value), text(value)
            elif value is not None and len(path) > depth:
                yield record.feed, record.key, "__".join(path), "json", None


def child_tables(folder):
    for record in landed.get_latest_records(folder, GITHUB):
        for name, value in record.body.items():
            for index, element in enumerate(value if isinstance(value, list) else []):
                candidates = (
                    text(get(element, field)) for field in ("sha", "login", "name")
                )
                label = (
                    element
                    if isinstance(element, str)
                    else next((c for c in candidates if c is not None), None)
                )
                yield f"{record.feed}__{name}", record.key, index, label
