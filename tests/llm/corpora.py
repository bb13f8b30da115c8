"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "size",
        "words",
        "ticket",
        "hash",
        "bytes",
        "bucket",
        "block",
        "group",
        "others",
        "kept",
        "rate",
    ),
    *("copies", "toxic", "terms", "count", "score", "ids", "shard", "languages", "a.b"),
)


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "to", "mi", "ren", "sul", "bo"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and a duplicate ID."""
    rng = random.Random(0)
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\r\x0b\x0c ", "en", None),
        (None, generate_text(rng, 30), "en", "b"),
        (None, None, None, None),
        *[(4, generate_text(rng, 40), "en", "b")] * 2,
        (5, generate_text(rng, 25), "de", "B"),
        (5, generate_text(rng, 35), "de", "\U0001f600"),
        (6, generate_text(rng, 150_000), "en", "￮"),
        (7, "x" * 300_000, "en", "a"),
        (8, "12 34 -- !!", "en", "a"),
        (9, "\x00 İKK no break  \U0001f600 中文", "de", ""),
        (-(2**63), "one", "en", "a"),
        (2**63 - 1, "ONE", "en", "a"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))
