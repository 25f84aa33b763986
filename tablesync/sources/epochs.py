"""Detect failovers in a binlog that does not record which server it was read from.

In that case, only GTIDs and event timestamps reveal a failover. If the new server's log positions continue above
those of the previous servers, they still order the changes. If the positions reset, the server starts a new *epoch*,
and changes are ordered by epoch first, then by position.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablesync.errors import LogOrderError
from tablesync.functions.expressions import case_when
from tablesync.session import collect_metadata


class Server(NamedTuple):
    """A server's epoch, with the highest LSN and the time range of its processed events."""

    epoch: int
    last_lsn: int
    first_time: int
    last_time: int


Servers = Mapping[str, Server]


def event_epoch(servers: Servers) -> Column:
    """Return the epoch of an event from `gtid.with_gtid`, inferred from its timestamp if the server is unknown."""
    epoch_by_time = F.lit(0)
    for epoch, first_time in sorted(
        (server.epoch, server.first_time) for server in servers.values() if server.epoch
    ):
        epoch_by_time = F.when(F.col("event_ts") >= first_time, epoch).otherwise(
            epoch_by_time
        )
    return case_when(
        "server_uuid",
        {uuid: server.epoch for uuid, server in servers.items()},
        epoch_by_time,
    )


def register_new_servers(servers: Servers, new_events: DataFrame) -> dict[str, Server]:
    """Return the server state updated with the events from `gtid.filter_unexecuted`.

    Late-arriving transactions from a known server are allowed. Raises `LogOrderError` if positions, GTIDs and
    timestamps leave the order of changes ambiguous, for example after a failback to an earlier server.
    """
    events = new_events.dropna(subset=["server_uuid", "lsn"])
    latest_uuid = max(servers, key=servers.get, default=None)
    is_overlap = F.col("lsn") <= (servers[latest_uuid].last_lsn if servers else None)
    server_stats = events.groupBy("server_uuid").agg(
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.min("event_ts").alias("first_time"),
        F.max("event_ts").alias("last_time"),
        F.max(F.when(is_overlap, F.col("event_ts"))).alias("time_below"),
    )
    server_stats = sorted(
        collect_metadata(server_stats, "servers"),
        key=lambda row: (row.first_time, row.first_lsn),
    )

    registry = dict(servers)
    for stats in (row for row in server_stats if row.server_uuid in servers):
        if (
            stats.server_uuid != latest_uuid
            and stats.time_below is not None
            and stats.time_below > servers[latest_uuid].last_time
        ):
            raise _log_order_error(stats)
        saved = servers[stats.server_uuid]
        updates = {
            "last_lsn": max(saved.last_lsn, stats.last_lsn),
            "last_time": max(saved.last_time, stats.last_time),
        }
        registry[stats.server_uuid] = saved._replace(**updates)
    for stats in (row for row in server_stats if row.server_uuid not in servers):
        epoch = max((server.epoch for server in registry.values()), default=0)
        peers = {
            uuid: server for uuid, server in registry.items() if server.epoch == epoch
        }
        overlaps_loaded = stats.time_below is not None and latest_uuid in peers
        epoch += overlaps_loaded or _starts_new_log(stats, peers, events)
        registry[stats.server_uuid] = Server(
            epoch, stats.last_lsn, stats.first_time, stats.last_time
        )

    last_epoch, last_time = max(
        ((server.epoch, server.last_time) for server in registry.values()),
        default=(0, 0),
    )
    for stats in server_stats:
        if (
            registry[stats.server_uuid].epoch < last_epoch
            and stats.last_time > last_time
        ):
            raise _log_order_error(stats)
    return registry


def _starts_new_log(stats: Row, peers: Servers, events: DataFrame) -> bool:
    """Return whether a new server starts its own log rather than interleaving events in its peers' log."""
    overlapping = {
        uuid: server
        for uuid, server in peers.items()
        if server.last_lsn >= stats.first_lsn
    }
    if not overlapping:
        return False
    if all(stats.first_time > server.last_time for server in overlapping.values()):
        return True
    server_df = events.filter(F.col("server_uuid") == stats.server_uuid)
    if (
        server_df.select("lsn")
        .intersect(events.filter(F.col("server_uuid").isin(*overlapping)).select("lsn"))
        .isEmpty()
    ):
        return False
    if any(stats.first_time <= server.first_time for server in overlapping.values()):
        raise _log_order_error(stats)
    return True


def _log_order_error(stats: Row) -> LogOrderError:
    return LogOrderError(
        f"The log doesn't show when server {stats.server_uuid} took over. "
        "Land the server that was read with each event, and replicate that capture through its failovers."
    )
