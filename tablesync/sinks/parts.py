"""Storage layout and I/O for a table's data folders, by path or through the bucket-aware Spark catalog."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.sql import literal, quote

# Spark's default JSON formats would truncate timestamps to milliseconds.
FILE_FORMATS = {
    "parquet": {},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    },
}

# Spark config key for the database that holds temporary bucketed tables during a merge.
SCRATCH_DATABASE_SETTING = "spark.tablesync.scratchDatabase"


@dataclass(frozen=True)
class Bucketing:
    """A bucket spec using Spark's hash of the keys. Includes the key types because widening a key changes its hash.

    If `count` is None, each hash value gets its own subfolder, which multiple tasks can write and read.
    """

    keys: list[str]
    types: list[str]
    count: int | None

    @property
    def per_key(self) -> "Bucketing":
        """A copy with one subfolder per key hash, for keys with too many rows to share a bucket."""
        return replace(self, count=None)

    def number(self) -> Column:
        """Returns an expression for each row's bucket number."""
        key_hash = f"hash({', '.join(map(quote, self.keys))})"
        return F.expr(f"pmod({key_hash}, {self.count})" if self.count else key_hash)

    def align(self, df: DataFrame) -> DataFrame:
        """Repartitions by the bucket keys so that each row goes to the task that reads and writes its bucket."""
        return df.repartition(self.count, *map(quote, self.keys))


@dataclass(frozen=True)
class Layout:
    """The storage layout of data files. The `partition` column numbers their subfolders and is not in the schema."""

    file_format: str
    columns: dict
    partition: str
    bucketing: Bucketing | None = None

    @property
    def schema(self) -> StructType:
        """The schema of the data files."""
        return StructType.fromJson(self.columns)

    @property
    def options(self) -> dict[str, str]:
        """The reader and writer options for the file format."""
        return FILE_FORMATS[self.file_format]


@dataclass(frozen=True)
class Part:
    """A table's data folder and its active partitions: either the first `loads` loads or the listed `buckets`.

    `row_count` is an estimate once some of the buckets have been replaced.
    """

    folder: str
    layout: Layout
    row_count: int = 0
    loads: int = 0
    buckets: list[int] = field(default_factory=list)

    @classmethod
    def from_json(cls, data: dict) -> "Part":
        """Deserializes a part from the output of `dataclasses.asdict`."""
        bucketing = data["layout"]["bucketing"]
        layout = Layout(
            **data["layout"] | {"bucketing": bucketing and Bucketing(**bucketing)}
        )
        return cls(**data | {"layout": layout})

    @property
    def numbers(self) -> Sequence[int]:
        """The load or bucket numbers of the active partitions."""
        return self.buckets or range(self.loads)

    def subfolder(self, number: int) -> str:
        """Returns the path of a load or bucket, relative to the table root."""
        return f"{self.folder}/{self.layout.partition}={number}"

    def only(self, buckets: Iterable[int]) -> "Part":
        """Returns a copy restricted to the given buckets, with the row count scaled proportionally."""
        selected = sorted(buckets)
        return replace(
            self,
            buckets=selected,
            row_count=self.row_count * len(selected) // len(self.buckets),
        )


def group_by_layout(parts: Iterable[Part]) -> list[list[Part]]:
    """Groups parts by layout so that each group can be read in one scan. Skips parts with no files."""
    groups = {}
    for part in parts:
        if part.numbers:
            groups.setdefault(repr(part.layout), []).append(part)
    return list(groups.values())


def split_parts(
    parts: Sequence[Part], buckets: Iterable[int]
) -> tuple[list[Part], list[Part]]:
    """Splits bucketed parts into two lists, covering the given buckets and the remaining buckets."""
    selected = set(buckets)
    matched_parts = [
        part.only(overlap)
        for part in parts
        if (overlap := selected.intersection(part.buckets))
    ]
    return matched_parts, [
        part.only(remaining)
        for part in parts
        if (remaining := set(part.buckets) - selected)
    ]


def scan_paths(
    spark: SparkSession, root: str, alike: list[Part]
) -> Iterator[DataFrame]:
    """Yields path-based scans of parts that share a layout. Partition pruning excludes uncommitted loads."""
    layout = alike[0].layout
    reader = spark.read.format(layout.file_format).options(**layout.options)
    if layout.bucketing:
        paths = [
            f"{root}/{part.subfolder(bucket)}"
            for part in alike
            for bucket in part.buckets
        ]
        yield reader.schema(layout.schema).load(paths)
        return
    for part in alike:
        df = reader.schema(layout.schema.add(layout.partition, "integer")).load(
            f"{root}/{part.folder}"
        )
        yield df.filter(f"{layout.partition} < {part.loads}").drop(layout.partition)


@contextmanager
def scan_buckets(
    spark: SparkSession, root: str, alike: list[Part]
) -> Iterator[DataFrame]:
    """Yields a bucketed scan that Spark treats as partitioned by key. Actions must run inside the `with` block."""
    layout = alike[0].layout
    with _temp_table_name(spark) as table_name:
        create_external_table(
            spark, table_name, root, layout, f"{layout.partition} int", layout.bucketing
        )
        folders = {
            f"{layout.partition}={bucket}": part.subfolder(bucket)
            for part in alike
            for bucket in part.buckets
        }
        add_partitions(spark, table_name, root, folders)
        yield spark.table(table_name).drop(layout.partition)


def write_buckets(partitioned_df: DataFrame, path: str, layout: Layout) -> None:
    """Writes each bucket to its own subfolder of a new folder, using Spark's bucket file naming convention."""
    bucketing = layout.bucketing
    writer = partitioned_df.withColumn(
        layout.partition, bucketing.number()
    ).write.partitionBy(layout.partition)
    if not bucketing.count:
        writer.save(path, layout.file_format, **layout.options)
        return
    with _temp_table_name(partitioned_df.sparkSession) as table_name:
        writer.bucketBy(bucketing.count, bucketing.keys)
        writer.saveAsTable(table_name, layout.file_format, path=path, **layout.options)


def create_external_table(
    spark: SparkSession,
    name: str,
    root: str,
    layout: Layout,
    partition_schema: str,
    bucketing: Bucketing | None = None,
) -> None:
    """Registers files as an external table. Dropping the table or a partition does not delete the files."""
    options = ", ".join(
        f"{key} {literal(value)}"
        for key, value in {**layout.options, "path": root}.items()
    )
    definition = f"USING {layout.file_format} OPTIONS ({options}) PARTITIONED BY ({partition_schema})"
    if bucketing:
        definition += f" CLUSTERED BY ({', '.join(map(quote, bucketing.keys))}) INTO {bucketing.count} BUCKETS"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({layout.schema.toDDL()}) {definition}"
    )


def add_partitions(
    spark: SparkSession, table_name: str, root: str, folders: Mapping[str, str]
) -> None:
    """Adds partitions to an external table. `folders` maps each SQL partition spec to a subfolder of `root`."""
    if folders:
        clauses = (
            f"PARTITION ({spec}) LOCATION {literal(f'{root}/{folder}')}"
            for spec, folder in folders.items()
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(clauses)}")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"{spark.conf.get(SCRATCH_DATABASE_SETTING, 'spark_catalog.default')}.tablesync_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
