"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

FOLDER contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage consumes the full output of the
previous one. All stages except the last preserve their input columns, regardless of name, and all handle null
values, duplicate rows, texts of any length and empty tables.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.bpe import Tokenizer
from tablesync.llm.corpus import materialised, read_table
from tablesync.llm.decontamination import drop_contaminated
from tablesync.llm.minhash import drop_near_duplicates
from tablesync.llm.quality import drop_low_quality
from tablesync.llm.queries import VOCABULARY_FILE
from tablesync.llm.suffix_array import deduplicate_substrings
from tablesync.session import build_session
from tablesync.sinks.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates (80% overlap of five-word shingles).

    Null ids sort last, and ties are broken by row hash. Texts without words are kept, apart from duplicate rows.
    """
    return drop_near_duplicates(docs)


def deduplicate_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings, and drop documents that become empty as a result.

    Texts that were already null or empty are kept, as is any remaining text, however short. If present, `n_chars` is
    recomputed, and is null for a null text.
    """
    deduplicated = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts and other texts with the same id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, token count and SHA-256 of the decoded text. Null text has no tokens."""
    summary = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        Tokenizer.from_rank_file(VOCABULARY_FILE)
        .round_trip(docs)
        .withColumns(summary)
        .drop("decoded")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_strings),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    return _training_tokens(read_table(spark, sf_dir, "documents"), sf_dir)


@materialised
def _training_tokens(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, (_, final_stage_fn) = STAGES
    for name, stage_fn in filter_stages:
        docs = stage(stage_fn(docs.sparkSession, docs, sf_dir), name)
    return final_stage_fn(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
