"""Small sample corpora. All texts are synthetic test data."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.session import create_metadata_df

SYLLABLES = "ka lo mi ren su ta vo ne pä shi dor é".split()

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_NAMES = """
    address before bits carried component copies count Digest key kept leniency lot part piece place row_key salt
    score severity spans start stratum text_no tie token_ids turn winner word a.b x`y
""".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (903, "one"),
    (904, "\x00 \x0b\x1c  😀 end\r\n"),
]


def words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random words, grouped into ten-word sentences."""
    return " ".join(
        word + "." * (i % 10 == 9) for i, word in enumerate(words(seed, n_words))
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def generate_repetitive_rows(seed: int) -> list[tuple]:
    """Generate exact and near duplicates, texts sharing a passage, and periodic texts, with shuffled ids."""
    rng = Random(seed)
    passage = generate_text(seed, 70)
    original = generate_text(seed + 1, 400)
    texts = [original] * 3 + [apply_random_edits(original, i, i) for i in range(1, 12)]
    for i in range(30):
        excerpt = passage[rng.randrange(60) : len(passage) - rng.randrange(60)]
        texts.append(
            generate_text(100 + i, i * 3) + excerpt + generate_text(200 + i, i % 7 * 9)
        )
    texts += ["a" * size for size in (199, 200, 201, 900)] + [
        "b" * 200,
        "c" * 201,
        "ho hum " * 80,
        "é " * 21,
    ]
    texts += [
        f"{generate_text(300, 30)} {generate_text(301, 13) * 9} {generate_text(302, 50)} {generate_text(300, 30)}"
    ]
    texts += ["".join(rng.choices(["x ", "y "], k=150)) for _ in range(4)]
    return [*zip(rng.sample(range(-20, 200), len(texts)), texts), *EDGE_CASE_ROWS]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_metadata_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def read_table_rows(
    data_dir: Path | str, table_name: str, *columns: str
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
