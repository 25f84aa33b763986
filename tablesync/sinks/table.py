"""A file-based destination table with atomic commits, so an interrupted load cannot corrupt it.

Spark cannot merge into Parquet, and a job must not overwrite its own input. Every write therefore goes to a new
folder and then commits a manifest, which lists the table's current folders together with the writing job's
checkpoint state. A read is a plain scan of those folders. Nothing is overwritten.

Appended rows are partitioned by load, so the manifest only needs a load count. Merged rows use Spark bucketing,
so only the incoming batch is shuffled. Each bucket is processed by one task, so a skewed (`crowded`) key, whose
history alone would exceed a bucket, is stored separately in many files that only merges containing that key read.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.errors import ConcurrentWriteError, ConfigurationError, SelectionError
from tablesync.functions.names import unique_column_name
from tablesync.operators.evolve import (
    conform_to_schema,
    evolve_schema,
    union_all,
    widen_to_schema,
)
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import (
    MergeRule,
    merge_in_place,
    merge_load,
    resolve_merge_conflicts,
    drop_tombstones,
)
from tablesync.session import collect_metadata, create_empty_df
from tablesync.sinks.files import Folder
from tablesync.sinks.parts import (
    FILE_FORMATS,
    Bucketing,
    Layout,
    Part,
    group_by_layout,
    scan_buckets,
    scan_paths,
    split_parts,
    write_buckets,
)
from tablesync.sinks.workspace import stage

# Spark's own limit is 100,000.
MAX_BUCKETS = 65_536

# A batch is skewed if any bucket receives more than this multiple of the average row count.
_MAX_SKEW_FACTOR = 1.5


@dataclass(frozen=True)
class TableOptions:
    """Write options for a table.

    Attributes:
        file_format: `parquet`, or `json` for JSON Lines.
        conflicts_to_text: Cast a column to string on a lossy type change instead of failing.
        buckets: Minimum number of buckets for merged rows, which are bucketed by key. A merge rewrites only the
            buckets that its keys hash to, with one task per bucket.
        bucket_rows: Maximum average rows per bucket before the bucket count doubles. That merge shuffles the whole
            table, as does the first merge after `buckets` changes. A key with more rows is treated as skewed.
    """

    file_format: str = "parquet"
    conflicts_to_text: bool = False
    buckets: int = 4
    bucket_rows: int = 500_000

    def __post_init__(self):
        if self.file_format not in FILE_FORMATS:
            raise ConfigurationError(f"file_format must be one of {list(FILE_FORMATS)}")
        if not 1 <= self.buckets <= MAX_BUCKETS or self.bucket_rows < 1:
            raise ConfigurationError(
                f"buckets must be between 1 and {MAX_BUCKETS}, and bucket_rows at least 1"
            )


@dataclass(frozen=True)
class _BatchStats:
    """A batch's row count per bucket (`buckets`) and the hashes of the known skewed keys it contains (`crowded`)."""

    bucketing: Bucketing
    buckets: Counter[int] = field(default_factory=Counter)
    crowded: frozenset[int] = frozenset()

    @property
    def is_even(self) -> bool:
        """Whether the batch can be shuffled to its buckets as is, without a hot key causing a straggler task."""
        return (
            max(self.buckets.values(), default=0) * self.bucketing.count
            <= _MAX_SKEW_FACTOR * self.buckets.total()
        )


@dataclass(frozen=True)
class _LoadScope:
    """The stored parts, grouped by how a load affects them.

    Attributes:
        touches: Buckets that the load's keys hash to.
        spares: Buckets that the load does not affect.
        apart: Separately stored skewed keys that are absent from the load.
        loose: All other parts: appended rows, rows with outdated bucketing, and skewed keys present in the load.
    """

    bucketing: Bucketing
    touches: list[Part]
    spares: list[Part]
    apart: list[Part]
    loose: list[Part]


class Table:
    """A single-writer table. Each write takes `state`, which is committed atomically with its rows.

    Pass `version` to time travel to an earlier version, provided that its folders are still retained.

    Attributes:
        schema: The union of the columns of all loads, each with its widest type.
        state: The state that the writing job committed with its loads.
        parts: The table's data folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: TableOptions = TableOptions(),
        version: int | None = None,
    ):
        self.spark = spark
        self.options = options
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.version = self._newest_version() if version is None else version
        self.schema = StructType()
        self.state = {}
        self.parts = []
        if self.version:
            manifest = json.loads(self._folder.read_text(_manifest_path(self.version)))
            self.schema = StructType.fromJson(manifest["schema"])
            self.state = manifest["state"]
            self.parts = list(map(Part.from_json, manifest["parts"]))

    @property
    def exists(self) -> bool:
        """Whether any load, even an empty one, has been written."""
        return bool(self.schema.names)

    def at(self, version: int) -> "Table":
        """Return the table as of the given version. Version 0 precedes the first write."""
        return Table(self.spark, self.path, self.options, version)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Return the current rows. If `schema` is given, conform to it and treat a missing table as empty."""
        if not self.exists and schema is None:
            raise SelectionError(f"No table has been written at {self.path}")
        if not self.exists:
            return create_empty_df(self.spark, schema)
        rows = drop_tombstones(self.read_with_tombstones())
        return rows if schema is None else conform_to_schema(rows, schema)

    def read_with_tombstones(self) -> DataFrame:
        """Return the current rows plus the tombstones, marked `_removed`, that guard against late-arriving rows."""
        return self._scan(self.parts, self.schema)

    def read_appended(self) -> DataFrame:
        """Return the rows appended since the last merge."""
        return self._scan([part for part in self.parts if part.loads], self.schema)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Stage the rows and tombstones for the given merge keys, using bucket pruning. `keys` is read twice."""
        if not self.exists:
            return keys.limit(0)
        schema = self.schema_with(keys)
        lookup_keys = widen_to_schema(keys, schema).select(keys.columns)
        bucketing = self._bucketing(keys.columns, schema)
        stats = self._arrivals(lookup_keys, bucketing)
        scope = self._reach(stats)
        with self._bucket_scans(scope.touches, schema) as scans:
            aligned_keys = bucketing.align(
                lookup_keys if stats.is_even else lookup_keys.distinct()
            )
            matches = [
                rows.join(aligned_keys, keys.columns, "left_semi") for rows in scans
            ]
            matches.append(
                skew_join(
                    self._scan(scope.loose, schema),
                    lookup_keys.distinct(),
                    keys.columns,
                    "left_semi",
                )
            )
            return stage(union_all(matches), "stored")

    def schema_with(self, rows: DataFrame) -> StructType:
        """Return the evolved schema that the table would have after loading `rows`."""
        return evolve_schema(self.schema, rows.schema, self.options.conflicts_to_text)

    def append(self, rows: DataFrame, state: dict | None = None) -> None:
        """Append rows, writing them with their own schema."""
        self._publish(self.schema_with(rows), self._with_load(self.parts, rows), state)

    def replace(self, rows: DataFrame, state: dict | None = None) -> None:
        """Replace the table's entire contents with `rows`."""
        self._publish(rows.schema.toNullable(), self._with_load([], rows), state)

    def replace_appended(self, rows: DataFrame) -> None:
        """Replace the rows returned by `read_appended` with `rows`."""
        self._publish(
            self.schema_with(rows),
            self._with_load([part for part in self.parts if part.buckets], rows),
        )

    def merge(
        self,
        rows: DataFrame,
        rule: MergeRule,
        state: dict | None = None,
        reduced: bool = False,
        keys: DataFrame | None = None,
    ) -> None:
        """Apply `rows` to the table as upserts and deletes by merge key.

        The keys are read in a separate pass first, so stage expensive or nondeterministic input, or pass a cheaper
        source as `keys`. A batch that is evenly distributed across buckets, such as a snapshot, is shuffled once.
        Other batches are first deduplicated by key, unless `reduced` indicates that they already are.
        """
        schema = self.schema_with(rows)
        stats = self._arrivals_of_merge(
            widen_to_schema(rows if keys is None else keys, schema), rule.keys
        )
        scope = self._reach(stats)
        batch = widen_to_schema(rows, schema)
        if not reduced and (scope.loose or not stats.is_even):
            batch = resolve_merge_conflicts([batch], rule)
            reduced = True
        is_new_col = unique_column_name(batch, "_is_new")
        skewed_parts = scope.apart
        if scope.loose:
            batch = merge_load(self._scan(scope.loose, schema), batch, rule, is_new_col)
        else:
            batch = batch.withColumn(is_new_col, F.lit(True))
        if skewed_hashes := self._crowded_keys(scope, schema):
            is_skewed = ~F.col(is_new_col) & scope.bucketing.per_key.number().isin(
                skewed_hashes
            )
            skewed_parts = [
                *skewed_parts,
                self._write_buckets(
                    batch.filter(is_skewed).drop(is_new_col), scope.bucketing.per_key
                ),
            ]
            batch = batch.filter(~is_skewed)
        with self._bucket_scans(scope.touches, schema) as scans:
            merged = scope.bucketing.align(batch)
            if scans or not reduced:
                # A union preserves the partitioning that its inputs share. Spark detects this only if the shuffled
                # input comes first, and never for a single bucket.
                merged = union_all(
                    [
                        merged,
                        *(rows.withColumn(is_new_col, F.lit(False)) for rows in scans),
                    ]
                )
                merged = merge_in_place(
                    merged if scope.bucketing.count > 1 else merged.coalesce(1),
                    rule,
                    is_new_col,
                )
            # Tombstones guard against late-arriving rows, which can only be rejected if the rule defines an ordering.
            output_rows = merged if rule.order else drop_tombstones(merged)
            new_part = self._write_buckets(
                output_rows.drop(is_new_col), scope.bucketing
            )
        if any(
            set(new_part.buckets).intersection(unaffected_part.buckets)
            for unaffected_part in scope.spares
        ):
            raise ConcurrentWriteError(
                f"The load for {self.path} had other keys when it was read again"
            )
        self._publish(schema, [*skewed_parts, *scope.spares, new_part], state)

    def save_state(self, state: dict) -> None:
        """Commit state without changing the data."""
        self._publish(self.schema, self.parts, state)

    def is_whole(self) -> bool:
        """Return whether all data folders of this version still exist."""
        return all(
            self._folder.has(part.subfolder(partition_id))
            for part in self.parts
            for partition_id in part.numbers
        )

    def restore(self, version: int) -> None:
        """Restore the data, schema and state of an earlier version without copying any rows."""
        target = self.at(version)
        if (target.schema, target.parts, target.state) == (
            self.schema,
            self.parts,
            self.state,
        ):
            return
        if not target.is_whole():
            raise SelectionError(
                f"Version {version} of {self.path} has lost some of its folders"
            )
        self._commit(target.schema, target.parts, target.state)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded data and interrupted loads, which are safe to delete once no job reads them."""
        in_use = {
            part.subfolder(partition_id)
            for part in self.parts
            for partition_id in part.numbers
        }
        # A running job may be writing the next load into the latest part of each layout.
        in_use |= {
            group[-1].subfolder(group[-1].loads)
            for group in group_by_layout(self.parts)
            if group[-1].loads
        }
        part_folders = (
            f"data/{name}"
            for name in self._folder.names_in("data")
            if int(name.split("-")[0]) <= self.version
        )
        folders = (
            folder
            for part_folder in part_folders
            for folder in self._subfolders(part_folder) or [part_folder]
        )
        return [f"{self.path}/{folder}" for folder in folders if folder not in in_use]

    def purge(self) -> list[str]:
        """Delete only the `unused_folders` written by this instance, and return the remaining ones."""
        return [
            path
            for path in self.unused_folders()
            if not self._folder.remove_own(path[len(self.path) + 1 :])
        ]

    def _bucketing(self, keys: Sequence[str], schema: StructType) -> Bucketing:
        """Build the bucketing spec, reusing the stored count if it is the configured count times a power of two."""
        stored_counts = {
            part.layout.bucketing.count for part in self.parts if part.buckets
        }
        valid_counts = {
            self.options.buckets << exponent
            for exponent in range(MAX_BUCKETS.bit_length())
        }
        key_types = [schema[key].dataType.simpleString() for key in keys]
        return Bucketing(
            list(keys),
            key_types,
            max(stored_counts & valid_counts, default=self.options.buckets),
        )

    def _arrivals_of_merge(self, rows: DataFrame, keys: Sequence[str]) -> _BatchStats:
        """Compute stats for the batch plus any stored rows to rebucket, doubling the bucket count as needed."""
        bucketing = self._bucketing(keys, rows.schema)
        keys_to_bucket = rows.select(*keys)
        scope = self._reach(_BatchStats(bucketing))
        if scope.loose:
            keys_to_bucket = keys_to_bucket.union(
                self._scan(scope.loose, rows.schema).select(*keys)
            )
        stats = self._arrivals(keys_to_bucket, bucketing)
        row_count = stats.buckets.total() + sum(part.row_count for part in scope.spares)
        while (
            bucketing.count * self.options.bucket_rows < row_count
            and bucketing.count * 2 <= MAX_BUCKETS
        ):
            bucketing = replace(bucketing, count=bucketing.count * 2)
        return (
            stats
            if bucketing == stats.bucketing
            else self._arrivals(keys_to_bucket, bucketing)
        )

    def _arrivals(self, keys: DataFrame, bucketing: Bucketing) -> _BatchStats:
        """Aggregate batch stats on the executors, collecting one row per bucket and skewed key for any task count."""
        skewed_hashes = [
            bucket
            for part in self._parts_in(bucketing.per_key)
            for bucket in part.buckets
        ]
        key_hash = bucketing.per_key.number()
        group_cols = bucketing.number().alias("bucket"), F.when(
            key_hash.isin(skewed_hashes), key_hash
        ).alias("crowded")
        counts = collect_metadata(
            keys.select(*group_cols).groupBy("bucket", "crowded").count(), "buckets"
        )
        rows_per_bucket = Counter()
        for bucket, _, count in counts:
            rows_per_bucket[bucket] += count
        return _BatchStats(
            bucketing,
            rows_per_bucket,
            frozenset(row.crowded for row in counts) - {None},
        )

    def _reach(self, stats: _BatchStats) -> _LoadScope:
        bucketing = stats.bucketing
        affected, unaffected = split_parts(self._parts_in(bucketing), stats.buckets)
        affected_skewed, unaffected_skewed = split_parts(
            self._parts_in(bucketing.per_key), stats.crowded
        )
        unaligned = [
            part
            for part in self.parts
            if part.layout.bucketing not in (bucketing, bucketing.per_key)
        ]
        return _LoadScope(
            bucketing,
            affected,
            unaffected,
            unaffected_skewed,
            loose=[*affected_skewed, *unaligned],
        )

    def _parts_in(self, bucketing: Bucketing) -> list[Part]:
        return [part for part in self.parts if part.layout.bucketing == bucketing]

    def _crowded_keys(self, scope: _LoadScope, schema: StructType) -> list[int]:
        """Return the hashes of the keys with more than `bucket_rows` rows in `scope.loose`.

        At most one hash is collected per `bucket_rows` rows.
        """
        if sum(part.row_count for part in scope.loose) <= self.options.bucket_rows:
            return []
        counts = (
            self._scan(scope.loose, schema)
            .groupBy(scope.bucketing.per_key.number().alias("key_hash"))
            .count()
        )
        skewed_keys = counts.filter(F.col("count") > self.options.bucket_rows)
        return [row.key_hash for row in collect_metadata(skewed_keys, "crowded keys")]

    def _scan(self, parts: list[Part], schema: StructType) -> DataFrame:
        scans = [
            widen_to_schema(rows, schema)
            for group in group_by_layout(parts)
            for rows in scan_paths(self.spark, self.path, group)
        ]
        return union_all(scans or [create_empty_df(self.spark, schema)])

    @contextmanager
    def _bucket_scans(
        self, parts: list[Part], schema: StructType
    ) -> Iterator[list[DataFrame]]:
        with ExitStack() as stack:
            scans = (
                stack.enter_context(scan_buckets(self.spark, self.path, group))
                for group in group_by_layout(parts)
            )
            yield [widen_to_schema(rows, schema) for rows in scans]

    def _new_part(
        self, rows: DataFrame, partition_col: str, bucketing: Bucketing | None = None
    ) -> Part:
        schema_json = rows.schema.toNullable().jsonValue()
        layout = Layout(
            self.options.file_format,
            schema_json,
            unique_column_name(rows, partition_col),
            bucketing,
        )
        return Part(f"data/{self.version + 1:08d}-{uuid4().hex[:12]}", layout)

    def _with_load(self, parts: list[Part], rows: DataFrame) -> list[Part]:
        """Write rows as the next partition of the latest part with the same layout, and return the updated parts.

        Starts a new part if none matches or an interrupted load has already claimed that partition.
        """
        part = self._new_part(rows, "load")
        latest_part = next(
            (
                existing
                for existing in reversed(parts)
                if existing.layout == part.layout
            ),
            None,
        )
        if latest_part and self._folder.claim(
            claimed_folder := latest_part.subfolder(latest_part.loads)
        ):
            part = latest_part
        else:
            self._folder.claim(claimed_folder := part.folder)
        observation = Observation()
        writer = rows.observe(
            observation, F.count("*").alias("row_count")
        ).write.options(**part.layout.options)
        writer.save(
            f"{self.path}/{part.subfolder(part.loads)}", part.layout.file_format
        )
        if not observation.get["row_count"]:
            self._folder.remove_own(claimed_folder)
            return parts
        updated_part = replace(
            part,
            loads=part.loads + 1,
            row_count=part.row_count + observation.get["row_count"],
        )
        return [*(other for other in parts if other is not part), updated_part]

    def _write_buckets(self, aligned_rows: DataFrame, bucketing: Bucketing) -> Part:
        part = self._new_part(aligned_rows, "bucket", bucketing)
        observation = Observation()
        self._folder.claim(part.folder)
        observed_rows = aligned_rows.observe(
            observation, F.count("*").alias("row_count")
        )
        write_buckets(observed_rows, f"{self.path}/{part.folder}", part.layout)
        buckets = {
            int(folder.rpartition("=")[2]) for folder in self._subfolders(part.folder)
        }
        return replace(
            part,
            buckets=sorted(buckets),
            row_count=observation.get["row_count"] if buckets else 0,
        )

    def _subfolders(self, part_folder: str) -> list[str]:
        return [
            f"{part_folder}/{name}"
            for name in self._folder.names_in(part_folder)
            if "=" in name
        ]

    def _publish(
        self, schema: StructType, parts: list[Part], state: dict | None = None
    ) -> None:
        self._commit(
            schema,
            [part for part in parts if part.numbers],
            {**self.state, **(state or {})},
        )

    def _commit(self, schema: StructType, parts: list[Part], state: dict) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "state": state,
            "parts": list(map(asdict, parts)),
        }
        if not self._folder.publish_text(
            _manifest_path(self.version + 1), json.dumps(manifest)
        ):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {self.version}"
            )
        self.version, self.schema, self.state, self.parts = (
            self.version + 1,
            schema,
            state,
            parts,
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on manifests being numbered without gaps."""
        version, step = 0, 1
        while step:
            if self._folder.has(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def to_folder_name(name: str | None) -> str:
    """Escape a schema or table name for use as a folder name."""
    return (
        re.sub(r"\W", lambda match: f"-{ord(match[0]):x}-", name, flags=re.ASCII)
        if name
        else "-unnamed"
    )


def _manifest_path(version: int) -> str:
    return f"_versions/{version:08d}.json"
