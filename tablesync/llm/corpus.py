"""DataFrame steps that the corpus operators share."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.functions.names import unique_column_name
from tablesync.llm.arrays import lengths_to_bounds, find_runs
from tablesync.sinks.workspace import new_temp_path, temporary_workspace

# Tasks work on this much text at a time, plus one document, so their arrays stay in the processor's cache.
BATCH_BYTES = 512 << 10

_BITMAP_WORD_BITS = 21

_SCRATCH_SPARK_CONF = {
    # Each step ends in a written table, so its shuffle files need not wait for a garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_conf_lock = Lock()
_running_steps: Counter[SparkSession] = Counter()
_original_confs: dict[SparkSession, dict[str, str]] = {}

BatchFunction = Callable[[pa.RecordBatch], dict]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads `<folder>/<name>.parquet`, a file or a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """The text of a document; a null counts as empty."""
    return F.coalesce("text", F.lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Only the id and the text, so that no other column can clash with an operator's own."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty())


def text_digest() -> Column:
    """Stands for a text in joins."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def id_hash() -> Column:
    """A hash of a document's id that doesn't depend on its integer type."""
    return F.xxhash64(F.col("doc_id").cast("long"))


def row_digest(digest: Column, id_name: str = "doc_id") -> Column:
    """Tells rows apart by id and text digest, as ids alone may be null or repeat."""
    return F.concat(digest, F.concat_ws("", id_name).cast("binary"))


def split_by_hash_filter(
    rows: DataFrame, row_hash: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Splits rows, without a shuffle, into those whose 64-bit hash may be among the `wanted` ones and the rest.

    A join then has to move only the first part. The hashes are broadcast as a bitmap of at most two million
    longs; the fuller it gets, the more rows land in the first part needlessly.
    """

    def word_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - _BITMAP_WORD_BITS)

    def bit_of(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    word = unique_column_name(rows, "word")
    bits = unique_column_name(rows, "bits")
    bitmap = wanted.groupBy(word_of(wanted[0]).alias(word)).agg(
        F.bit_or(bit_of(wanted[0])).alias(bits)
    )
    is_set = (word_of(row_hash) == F.col(word)) & (
        F.col(bits).bitwiseAND(bit_of(row_hash)) != 0
    )
    return rows.join(F.broadcast(bitmap), is_set, "left_semi"), rows.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )


@contextmanager
def _use_scratch_conf(spark: SparkSession) -> Iterator[None]:
    """Settings belong to the whole session, so the first of overlapping steps sets them and the last restores them."""
    with _conf_lock:
        if not _running_steps[spark]:
            _original_confs[spark] = _swap_conf(spark, _SCRATCH_SPARK_CONF)
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                _swap_conf(spark, _original_confs.pop(spark))


def _swap_conf(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return before


def materialised(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Makes a step write its result to the shared folder, and remove whatever it staged on the way.

    Only one step's intermediate data takes up disk at a time, and a lost executor costs no finished step.
    """

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = new_temp_path(spark, step.__name__.strip("_"))
        with _use_scratch_conf(spark), temporary_workspace(spark):
            result = step(rows, *args, **kwargs)
            result.write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a list of columns in SQL."""
    return to_arrow_schema(StructType.fromDDL(columns))


def split_batch(batch: pa.RecordBatch, *labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cuts a batch wherever a label changes."""
    return (batch[first : last + 1] for first, last in zip(*find_runs(*labels)))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows into parts of about `batch_bytes` of `text`."""
    for batch in batches:
        yield from split_batch(
            batch,
            lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // batch_bytes,
        )


def map_texts(
    rows: DataFrame, work: BatchFunction, columns: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Applies `work`, which returns the `columns` as arrays by name, to small batches of rows with a `text`."""
    schema = ddl_to_arrow_schema(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(work(batch), schema=schema)
            for batch in split_batches_by_size(batches, batch_bytes)
        )

    run.__name__ = getattr(work, "func", work).__name__
    return rows.mapInArrow(run, columns)


def map_groups(groups: GroupedData, work: BatchFunction, columns: str) -> DataFrame:
    """Applies `work` to each group as one batch. The caller keeps the groups small."""
    schema = ddl_to_arrow_schema(columns)

    def run(group: pa.Table) -> pa.Table:
        return pa.table(work(group.combine_chunks().to_batches()[0]), schema=schema)

    run.__name__ = getattr(work, "func", work).__name__
    return groups.applyInArrow(run, columns)
