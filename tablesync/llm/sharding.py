"""Stable sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in expressions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.names import unique_column_name
from tablesync.session import shuffle_partitions
from tablesync.sinks.workspace import stage

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = (1 << 32) - 1
# Its halves, the lower one signed, so that no product with 32 bits overflows a long.
_HIGH = (_MULTIPLIER >> 32) + 1
_LOW = (_MULTIPLIER & _LOW_32_BITS_MASK) - (1 << 32)
# A key jumps ln(shards) times on average. Needing more than this is less likely than 1e-50, and fails the job.
_MAX_JUMPS = 128


def jump_hash(key: Column, shard_count: int) -> Column:
    """The shard of a 64-bit key, from 0. One more shard takes its fair share of keys and moves no others."""
    if not 0 < shard_count < 1 << 31:
        raise ValueError("shard_count must be a positive 32-bit integer")

    def state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(now: Column, _: Column) -> Column:
        low = now["low"] * _LOW + 1
        high = (
            F.shiftright(low, 32)
            + (now["high"] * _LOW).bitwiseAND(_LOW_32_BITS_MASK)
            + now["low"] * _HIGH
        ).bitwiseAND(_LOW_32_BITS_MASK)
        target = F.floor(
            (now["target"] + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        )
        jumped = state(high, low.bitwiseAND(_LOW_32_BITS_MASK), now["target"], target)
        return F.when(now["target"] < shard_count, jumped).otherwise(now)

    def land(last: Column) -> Column:
        return F.when(
            last["target"] < shard_count, F.raise_error("Too many jumps")
        ).otherwise(last["shard"])

    start = state(
        F.shiftrightunsigned(key, 32),
        key.bitwiseAND(_LOW_32_BITS_MASK),
        F.lit(0),
        F.lit(0),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(shard_count, _MAX_JUMPS))), start, jump, land
    ).cast("int")


def get_shard_id(key: Column | str, shard_count: int) -> Column:
    """The shard of a key of any type. It depends on nothing but its value and the count; nulls share a shard."""
    return jump_hash(_key_hash(key), shard_count)


def _key_hash(key: Column | str) -> Column:
    """Integers hash alike whatever their width. The optimizer knows the type, and keeps only one branch."""
    key = F.col(key) if isinstance(key, str) else key
    is_narrow = F.typeof(key).isin("tinyint", "smallint", "int")
    return F.when(is_narrow, F.xxhash64(key.cast("string").cast("long"))).otherwise(
        F.xxhash64(key)
    )


def assign_shards(
    rows: DataFrame,
    shard_count: int,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    task_rows: int = 100_000,
) -> DataFrame:
    """Adds each row's `shard`, and its `slot` there: gapless from 0, in the order of a hash of key and `ties`.

    Each shard is numbered in slices of that order, so no task holds a whole shard. More than `task_rows` rows that
    are equal in key and `ties` come last in their shard, and are numbered in pieces of about that size. The slots
    don't depend on the partitioning. Rows with a null or repeated key all get slots of their own; those equal in
    the `ties` too take theirs in any order. Other columns pass through, but `shard` and `slot` are replaced. No
    rows give no rows.
    """
    lot, salt, part, piece, before = (
        unique_column_name(rows, name)
        for name in ("lot", "salt", "part", "piece", "before")
    )
    drawn = {
        "shard": get_shard_id(key, shard_count),
        lot: F.xxhash64(F.lit("slot"), _key_hash(key), *ties),
        salt: F.xxhash64(F.monotonically_increasing_id()),
    }
    # Staged, a row has the same salt when it is counted and when it is numbered, also after a task is retried.
    salted = stage(rows.withColumns(drawn), "salted")
    pieces = salted.groupBy(lot).agg(F.ceil(F.count("*") / task_rows).alias(piece))
    crowded = stage(pieces.filter(F.col(piece) > 1), "crowded")
    part_bits = shuffle_partitions(rows.sparkSession).bit_length()
    cuts = {
        part: F.when(F.isnull(piece), F.shiftright(lot, 64 - part_bits)).otherwise(
            F.col(lot)
        ),
        piece: F.zeroifnull(F.pmod(salt, piece) + 1),
    }
    placed = salted.join(crowded, lot, "left").withColumns(cuts)
    one_slice = ["shard", part, piece]

    earlier_slices = Window.partitionBy("shard").orderBy(F.col(piece) > 0, part, piece)
    counts = placed.groupBy(one_slice).count()
    offsets = counts.select(
        *one_slice, (F.sum("count").over(earlier_slices) - F.col("count")).alias(before)
    )
    in_slice = F.row_number().over(
        Window.partitionBy(one_slice).orderBy(lot, key, *ties)
    )
    slotted = placed.join(offsets, one_slice, "left").withColumn(
        "slot", F.col(before) + in_slice - 1
    )
    return slotted.drop(lot, salt, part, piece, before)


def write_shards(
    rows: DataFrame, path: str, shard_count: int, key: str = "doc_id"
) -> None:
    """Writes rows as Parquet below a new folder, in `shard=N` subfolders. Large shards get several files.

    A column `shard` of the rows is replaced, and no rows give a folder without subfolders.
    """
    placed = rows.withColumn("shard", get_shard_id(key, shard_count))
    placed.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
