"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = "an be ci do el fa gu hi jo ka lé mü no pa ri so tu ve".split()

# Nulls, blanks, duplicate rows and IDs, multibyte characters, and a text larger than any buffer.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a text without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "two texts"),
    (9006, "żółć 漢字 🙂  　  x\x00y  it's <|endoftext|> "),
    (-9007, "z" * 150_000),
]

# Column names that the operators use internally.
CONFLICTING_NAMES = (
    "row key node item number record block bucket score label length offset size copies kept"
    " n_tokens turn copy"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.random()}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_NAMES if name not in df.columns}
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
