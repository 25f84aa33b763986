"""Roll back a sync that failed after it was partially loaded.

For APIs where one failed fetch invalidates a sync, there is no signal that the final response has landed. Each run
therefore loads the available responses and saves the resulting table versions with its progress. If a later response
invalidates a loaded sync, all tables are restored to the last run before that sync and subsequent syncs are reloaded.
Restoring a version copies no data. Interrupted runs are also rolled back, as their syncs may have failed since.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.errors import SelectionError
from tablesync.operators.evolve import union_all
from tablesync.plans.feed_tables import FeedTables
from tablesync.sinks.files import Folder
from tablesync.sinks.table import Table

logger = logging.getLogger(__name__)

_METADATA_TABLES = ["cursors", "errors", "sync_outcomes"]
_COUNTS_SCHEMA = "sync_no int, responses bigint"


class RestorePoints:
    """A destination's table versions after each completed run, stored in the state of its `progress` table."""

    def __init__(self, tables: FeedTables, progress: Table):
        self._tables, self._progress = tables, progress

    def versions(self) -> dict:
        """Return the current table versions, to be saved in the progress state as a restore point."""
        return {
            "versions": {
                name: self._tables.own_table(name).version
                for name in self._table_names()
            }
        }

    def return_to_last(self) -> None:
        """Roll back all writes made since progress was last saved, or create a restore point if there is none."""
        if "versions" not in self._progress.state:
            self._progress.save_state(self.versions())
            return
        for name in self._table_names():
            self._tables.own_table(name).restore(
                self._progress.state["versions"].get(name, 0)
            )

    def note_outcomes(self, timeline: DataFrame, first_sync: int | None) -> None:
        """Record the failure status and starting cursors of each sync from `first_sync` onward."""
        table = self._tables.own_table("sync_outcomes")
        outcomes = _extract_sync_outcomes(timeline)
        table.replace(
            table.read(outcomes.schema)
            .filter(F.col("sync_no") < first_sync)
            .unionByName(outcomes)
        )

    def first_spoiled(self, timeline: DataFrame) -> int | None:
        """Return the first loaded sync that `timeline` now shows as failed or as starting from a different cursor."""
        current_outcomes = _extract_sync_outcomes(timeline)
        loaded_outcomes = (
            self._tables.own_table("sync_outcomes")
            .read(current_outcomes.schema)
            .filter("NOT failed")
            .drop("failed")
        )
        join_keys = [name for name in loaded_outcomes.columns if name != "cursor"]
        joined = current_outcomes.join(
            loaded_outcomes.withColumnRenamed("cursor", "loaded_from"), join_keys
        )
        return (
            joined.filter("failed OR NOT cursor <=> loaded_from")
            .agg(F.min("sync_no"))
            .first()[0]
        )

    def return_to_before(self, sync_no: int, landed_counts: DataFrame) -> None:
        """Roll back to the latest restore point before `sync_no` whose data directories all still exist.

        `landed_counts` holds the `responses` count per `sync_no`. Raises `SelectionError` without changing anything
        if there is no such restore point or if responses that would need reloading are no longer available.
        """
        candidates = (
            self._progress.at(version)
            for version in range(self._progress.version, 0, -1)
        )
        restore_point = next(
            (progress for progress in candidates if self._is_before(progress, sync_no)),
            None,
        )
        if restore_point is None or self._would_lose_responses(
            restore_point, landed_counts
        ):
            raise SelectionError(
                f"Sync {sync_no} must be taken back, but {self._tables.destination} cannot be rebuilt from before it. "
                "Land its earlier responses again, or sync into a new destination."
            )
        logger.warning("Taking back sync %d of %s", sync_no, self._tables.destination)
        self._progress.restore(restore_point.version)
        self.return_to_last()

    def _is_before(self, progress: Table, sync_no: int) -> bool:
        if (
            "versions" not in progress.state
            or progress.state.get("last_sync", sync_no - 1) >= sync_no
        ):
            return False
        tables = (
            self._tables.own_table(name).at(version)
            for name, version in progress.state["versions"].items()
        )
        return progress.is_whole() and all(table.is_whole() for table in tables)

    def _would_lose_responses(
        self, restore_point: Table, landed_counts: DataFrame
    ) -> bool:
        loaded_counts = self._progress.read(_COUNTS_SCHEMA).withColumnRenamed(
            "responses", "loaded"
        )
        counts = union_all(
            [loaded_counts, restore_point.read(_COUNTS_SCHEMA), landed_counts]
        ).groupBy("sync_no")
        return (
            not counts.agg(
                F.expr("max(loaded) > zeroifnull(max(responses)) AS is_lost")
            )
            .filter("is_lost")
            .isEmpty()
        )

    def _table_names(self) -> list[str]:
        feed_names = Folder(self._tables.spark, self._tables.destination).names_in(
            "tables"
        )
        return [*_METADATA_TABLES, *(f"tables/{name}" for name in feed_names)]


def _extract_sync_outcomes(timeline: DataFrame) -> DataFrame:
    return timeline.filter("sync_no IS NOT NULL").drop("next_cursor")
