"""Parse years of experience from the free text of a job posting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prefmatch.functions.conditions import null_as_false
from prefmatch.functions.text import WHITESPACE_PATTERN

# Default experience bounds, used when a posting does not specify them.
MIN_YEARS = 0
MAX_YEARS = 99

# Degree abbreviations that mark a posting as a student job.
STUDENT_PATTERN = r"B\.Sc|M\.Sc"

# Experience patterns in order of precedence: "3-5", "5+" and a standalone digit.
YEARS_RANGE_PATTERN = (
    rf"(?<![0-9])([0-9]++){WHITESPACE_PATTERN}*+-{WHITESPACE_PATTERN}*+([0-9]++)"
)
YEARS_PLUS_PATTERN = r"(?<![0-9])([0-9]++)\+"
SINGLE_DIGIT_PATTERN = r"(?<![A-Za-z0-9_])([0-9])(?![A-Za-z0-9_])"

MAX_BIGINT = 2**63 - 1


def has_student_marker(text: Column) -> Column:
    return null_as_false(text.rlike(STUDENT_PATTERN))


def parse_experience_years(text: Column) -> Column:
    """Parse the text into a struct of ``rule_name``, ``min_exp`` and ``max_exp``.

    Uses the leftmost match of the highest-precedence pattern found anywhere in the text. Reversed ranges are
    not reordered, and values that overflow a bigint are clamped to ``MAX_BIGINT``.
    """

    def extract_years(pattern: str, group: int = 1) -> Column:
        return F.coalesce(
            F.regexp_extract(text, pattern, group).try_cast("bigint"), F.lit(MAX_BIGINT)
        )

    def build_result(rule_name: str, min_exp: Column, max_exp: Column) -> Column:
        return F.struct(
            F.lit(rule_name).alias("rule_name"),
            min_exp.alias("min_exp"),
            max_exp.alias("max_exp"),
        )

    default_min = F.lit(MIN_YEARS).cast("bigint")
    default_max = F.lit(MAX_YEARS).cast("bigint")
    return (
        F.when(
            text.rlike(YEARS_RANGE_PATTERN),
            build_result(
                "range",
                extract_years(YEARS_RANGE_PATTERN),
                extract_years(YEARS_RANGE_PATTERN, 2),
            ),
        )
        .when(
            text.rlike(YEARS_PLUS_PATTERN),
            build_result("plus", extract_years(YEARS_PLUS_PATTERN), default_max),
        )
        .when(
            text.rlike(SINGLE_DIGIT_PATTERN),
            build_result(
                "single",
                extract_years(SINGLE_DIGIT_PATTERN),
                extract_years(SINGLE_DIGIT_PATTERN),
            ),
        )
        .otherwise(build_result("default", default_min, default_max))
    )
