"""Predefined reports. Each applies one operator to a full table in a data directory and summarizes each row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.bpe import Tokenizer
from tablesync.llm.corpus import read_table, text_or_empty
from tablesync.llm.decontamination import flag_contaminated
from tablesync.llm.licenses import scan_licenses
from tablesync.llm.minhash import MinHashOptions, find_near_duplicates
from tablesync.llm.packing import pack_tokens
from tablesync.llm.passages import remove_recurring_passages
from tablesync.llm.quality import evaluate_quality
from tablesync.llm.sharding import assign_shards, get_shard_id
from tablesync.llm.suffix_array import remove_duplicate_spans
from tablesync.llm.toxicity import score_toxicity, train_toxicity
from tablesync.llm.urls import RULE_SCHEMA, classify_urls
from tablesync.llm.word_tokens import WordTokenizer
from tablesync.session import create_metadata_df

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SHARD_COUNT = 40

# Site-specific rules as (host, path, verdict).
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Keywords that flag a host as advertising, adult, gambling or spam. Applied only when no site rule matches.
BLOCKED_HOST_WORDS = [
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
]


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    tokenizer = Tokenizer.from_rank_file(VOCABULARY_FILE)
    return tokenizer.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, then score each document and list its offending sentences."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
        F.to_json("offending").alias("offending_sentences"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their word bigrams and flag the one to keep in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashOptions(shingle_words=2)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site `rule`, falling back to a blocklist `host_pattern`."""
    templates = ("{}.*", "{}-*", "*-{}.*", "*-{}-*")
    patterns = [
        (template.format(word), "", "block", 0)
        for word in BLOCKED_HOST_WORDS
        for template in templates
    ]
    rules = create_metadata_df(
        spark, [*((*rule, 1) for rule in SITE_RULES), *patterns], RULE_SCHEMA
    )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("priority") == 1, F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("priority") == 0, F.col("rule")).alias("host_pattern"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings, returning each document's removal counts and a digest of what remains."""
    return remove_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different values."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses, with the family, coverage and position of the longest match by word count."""
    best_match = F.get(
        F.filter("licenses", lambda match: match["n_words"] == F.col("most_words")), 0
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    scanned = scanned.withColumn(
        "most_words", F.array_max("licenses.n_words")
    ).withColumn("best", best_match)
    return scanned.select(
        "doc_id",
        F.size("licenses").alias("n_matches"),
        "best.*",
        F.array_join(F.array_distinct("licenses.license"), ",").alias("all_licenses"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard by ID, and report its assignment if one more shard were added."""
    # Each record has a 16-byte header.
    record_size = (F.octet_length(text_or_empty()).cast("long") + 16).alias("size")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", record_size, F.crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(records, SHARD_COUNT, ties=["text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        get_shard_id("doc_id", SHARD_COUNT + 1).alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and apply per-language thresholds validated against the labels."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "severity", "leniency"
    )


def recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of any 20-word passage, returning removal counts and a digest of each cleaned text."""
    cleaned = remove_recurring_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each chunk's position and a checksum of its token IDs."""
    encoded = WordTokenizer.from_file(WORD_VOCABULARY_FILE).encode(
        read_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID
    )
    return pack_tokens(encoded).select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
