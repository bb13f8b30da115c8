"""Normalization of free text in job postings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace found in job board data: tab through carriage return, Unicode spaces, the line and paragraph
# separators and the byte order mark. Spark's built-in trim and \s cover only some of these.
WHITESPACE_PATTERN = r"[\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

# The lookbehind ensures each whitespace run is tried only once, which keeps matching linear in the text length.
_TRIM_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z"
)


def fold(text: Column) -> Column:
    """Trim and lowercase the text."""
    return F.lower(F.regexp_replace(text, _TRIM_PATTERN, ""))


def slug(text: Column) -> Column:
    """Convert the text to an identifier: ``' New  York '`` becomes ``'new_york'``."""
    return F.regexp_replace(fold(text), f"{WHITESPACE_PATTERN}+", "_")


def split_on_commas(text: Column) -> Column:
    """Split on commas, keeping blank elements. Null or empty text returns an empty array."""
    return F.when(text != "", F.split(text, ",")).otherwise(F.array())
