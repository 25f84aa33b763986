"""Pack tokenized documents into training sequences with little padding.

Spark splits the documents into pieces that fit the context window, then counts and ranks the pieces of each length. A
packing plan solved from those counts maps each rank to a position. Only the final join shuffles the tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.expressions import integer_divide
from tablesync.llm.corpus import materialised
from tablesync.llm.packing_plan import PackingOptions, Slot, plan_slots
from tablesync.llm.ranks import with_group_rank
from tablesync.llm.word_tokens import TOKEN_TYPE
from tablesync.session import collect_metadata, create_metadata_df

_SLOT_SCHEMA = ", ".join(f"{name} long" for name in Slot._fields)


def pack_tokens(
    encoded: DataFrame, options: PackingOptions = PackingOptions()
) -> DataFrame:
    """Assign every token to exactly one sequence, given `doc_id` and binary `tokens` from `WordTokenizer.encode`.

    Returns one row per piece: `doc_id`, its `start` in the document, `length`, `tokens`, the document's length as
    `doc_tokens`, and `sequence_id` and `offset`, both zero-based and without gaps.

    The result is independent of row order and partitioning: pieces of equal length are ordered by a hash of their id
    and content. Rows with null or duplicate ids are packed like any others, without deduplication. Documents may have
    any length, and those with null or empty tokens produce no pieces. Other columns are ignored, and empty input
    produces empty output.
    """
    pieces = _cut(encoded, options.window)
    return _split_at_sequence_ends(
        pieces.join(_addresses(pieces, options), "piece_id", "left"), options.window
    )


def assemble_sequences(
    pieces: DataFrame, options: PackingOptions = PackingOptions(), pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_tokens` into one row per `sequence_id`.

    Each row has the unpadded `length`, the `tokens`, and the `offset`, `doc_id`, `start` and `length` of its `pieces`
    for building attention masks. Tokens are padded to the window size unless their count is a power of two.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "tokens")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("length") == 1, 0)
        .otherwise(options.window - F.col("length"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(TOKEN_TYPE.itemsize, "little").hex()), pad_length
        )
    )
    concatenated = F.aggregate(
        "pieces.tokens", F.lit(b""), lambda acc, tokens: F.concat(acc, tokens)
    )
    return grouped.select(
        "sequence_id",
        "length",
        F.concat(concatenated, padding).alias("tokens"),
        F.transform("pieces", lambda piece: piece.dropFields("tokens")).alias("pieces"),
    )


def _slice_tokens(start: Column, length: Column) -> Column:
    token_size = TOKEN_TYPE.itemsize
    return F.substring(
        "tokens",
        (start * token_size + 1).cast("int"),
        (length * token_size).cast("int"),
    ).alias("tokens")


@materialised
def _cut(encoded: DataFrame, window: int) -> DataFrame:
    """Split each document into window-sized pieces, followed by any remainder."""
    start = F.col("start")
    doc_tokens = F.col("doc_tokens")
    length = F.least(doc_tokens - start, F.lit(window))
    token_count = integer_divide(F.length("tokens"), TOKEN_TYPE.itemsize)
    with_counts = encoded.select(
        F.col("doc_id").cast("long"), "tokens", token_count.alias("doc_tokens")
    )
    starts = F.when(doc_tokens > 0, F.sequence(F.lit(0), doc_tokens - 1, F.lit(window)))
    return (
        with_counts.withColumn("start", F.explode(starts))
        .select(
            "doc_id",
            "start",
            length.alias("length"),
            _slice_tokens(start, length),
            "doc_tokens",
        )
        .withColumns(
            {
                "lot": F.xxhash64("doc_id", "doc_tokens", "tokens"),
                "piece_id": F.monotonically_increasing_id(),
            }
        )
    )


@materialised
def _addresses(pieces: DataFrame, options: PackingOptions) -> DataFrame:
    """Assign each `piece_id` an `address`: the offset of its first token in the concatenation of all sequences."""
    histogram = collect_metadata(
        pieces.groupBy("length").count(), "lengths", options.window
    )
    # Small enough to broadcast: a few patterns per length, each with fewer than sqrt(2 * window) distinct lengths.
    slots = F.broadcast(
        create_metadata_df(
            pieces.sparkSession, plan_slots(dict(histogram), options), _SLOT_SCHEMA
        )
    )
    sort_columns = ["lot", "doc_id", "start"]
    return (
        with_group_rank(
            pieces.select("piece_id", "length", *sort_columns), "length", sort_columns
        )
        .join(slots, "length")
        .withColumn("turn", F.col("position") - F.col("first"))
        .filter("turn >= 0 AND turn < count")
        .selectExpr(
            "piece_id",
            "base + turn div copies * stride + turn % copies * length AS address",
        )
    )


def _split_at_sequence_ends(pieces: DataFrame, window: int) -> DataFrame:
    """Convert each piece's `address` to a sequence id and offset. Any overflow starts the next sequence."""
    skipped = F.col("skipped")
    free_space = window - F.col("address") % window
    split_offsets = F.when(
        F.col("length") > free_space, F.array(F.lit(0), free_space)
    ).otherwise(F.array(F.lit(0)))
    address = F.col("address") + skipped
    length = F.least(F.col("length") - skipped, window - address % window)
    return pieces.withColumn("skipped", F.explode(split_offsets)).select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        length.alias("length"),
        _slice_tokens(skipped, length),
        "doc_tokens",
        integer_divide(address, window).alias("sequence_id"),
        (address % window).alias("offset"),
    )
