"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the integers from 0 up to but not including ``stop``. Unlike ``sequence``, it never counts down."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of the DataFrame, quoting names so that dots and backticks are safe."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is expanded with a generator, so it is evaluated once per row no matter how often its fields are used.
    """
    field_names = df.select(struct_column).schema[0].dataType.names
    return df.select(
        *all_columns(df.drop(*field_names)), F.inline(F.array(struct_column))
    )
