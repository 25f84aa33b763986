"""Tracks MySQL failovers in a capture that records the source server of each event.

A *term* is a period during which one server was read. Binlog positions are only comparable on the same server, so
changes are ordered first by their term number, the *epoch*. A server's first term begins when its first event lands,
and a *failback* to that server starts another. A failback can only be detected from arrival order, where it looks the
same as a late-arriving row from an old server. Failbacks are therefore tracked only for a reader that lands its events
in the order it read them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.errors import LogOrderError
from tablesync.session import collect_metadata
from tablesync.sources.binlog import is_row_event


class Term(NamedTuple):
    """A period of reading from `server`, starting at the landing time `since`, in Unix microseconds."""

    since: int
    server: str


def register_new_terms(
    known_terms: Sequence[Term], events: DataFrame, detect_failbacks: bool = False
) -> list[Term]:
    """Return `known_terms` followed by the terms that begin in `events`. Known terms keep their epochs.

    This scans the events' servers and landing times once, plus once per new term with `detect_failbacks`.
    """
    terms, pending_terms = list(known_terms), _find_first_terms(
        events, {term.server for term in known_terms}
    )
    while candidates := pending_terms[:1] + (
        _find_next_failback(events, terms) if detect_failbacks else []
    ):
        terms.append(min(candidates))
        pending_terms = [term for term in pending_terms if term != terms[-1]]
    return terms


def event_epoch(terms: Sequence[Term], server_column: str) -> Column:
    """Return an event's epoch: its server's latest term as of its landing time, or else that server's first term."""
    cases, seen_servers = [], set()
    for epoch, term in enumerate(terms):
        is_in_term = F.col(server_column) == term.server
        if term.server in seen_servers:
            is_in_term &= F.unix_micros("landed_at") >= term.since
        seen_servers.add(term.server)
        cases.append(F.when(is_in_term, epoch))
    return F.coalesce(*reversed(cases), F.lit(0))


def _find_first_terms(events: DataFrame, known_servers: set[str]) -> list[Term]:
    is_anonymous = is_row_event() & F.isnull("gtid")
    server_stats = events.groupBy("server_uuid").agg(
        F.min(F.unix_micros("landed_at")), F.some(is_anonymous)
    )
    server_stats = collect_metadata(server_stats, "servers")
    if invalid_servers := [
        server for server, _, has_anonymous in server_stats if has_anonymous
    ]:
        raise LogOrderError(
            f"Changes without a transaction id cannot be followed to another server: {invalid_servers}"
        )
    return sorted(
        Term(since, server)
        for server, since, _ in server_stats
        if server not in known_servers
    )


def _find_next_failback(events: DataFrame, terms: list[Term]) -> list[Term]:
    """Find the next failback term, if any: the first event from a previous server after the current term began."""
    previous_servers = {
        term.server for term in terms if term.server != terms[-1].server
    }
    if not previous_servers:
        return []
    is_after_term_start = F.col("landed_at") > F.timestamp_micros(
        F.lit(terms[-1].since)
    )
    failback_events = events.filter(
        is_after_term_start & F.col("server_uuid").isin(sorted(previous_servers))
    )
    (first_event,) = failback_events.agg(
        F.min(F.struct(F.unix_micros("landed_at"), "server_uuid"))
    ).first()
    return [Term(*first_event)] if first_event else []
