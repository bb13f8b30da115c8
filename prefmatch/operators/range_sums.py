"""Sums over a range join, implemented as an equi-join.

Counting the jobs within each user's experience range is a range join, which Spark would run as a nested loop. Here
the bounds are split into hexadecimal digits. One number is less than another if they share a prefix and its next
digit is smaller, which holds at exactly one position. Intervals are therefore pre-aggregated by digit and prefix,
and each range joins to the sums that share its prefixes: at most 256 per join key, regardless of the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGIT_BITS = 4
_SHIFTS = range(0, 64, _DIGIT_BITS)
_JOIN_KEYS = ["start_shift", "start_prefix", "end_shift", "end_prefix"]


def sum_weights_in_ranges(ranges: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each distinct range, sum the weights of the intervals with ``low <= start`` and ``end <= high``.

    ``ranges`` has the columns ``low`` and ``high``; ``intervals`` has ``start``, ``end`` and ``weight``. All are
    bigint, and either pair of bounds may be inverted. The result has ``low``, ``high`` and ``weight``; ranges
    that contain no interval are omitted.
    """
    distinct_intervals = intervals.groupBy("start", "end").agg(
        F.sum("weight").alias("weight")
    )
    partial_sums = (
        _explode_digit_prefixes(distinct_intervals, "start", "end")
        .filter(_can_be_larger("start_cut", "start_shift"))
        .groupBy(*_JOIN_KEYS, "start_cut", "end_cut")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        _explode_digit_prefixes(ranges.select("low", "high").distinct(), "low", "high")
        .filter(_can_be_larger("high_cut", "end_shift"))
        .join(partial_sums.hint("merge"), _JOIN_KEYS)
        .filter(
            _is_at_most("low_cut", "start_cut", "start_shift")
            & _is_at_most("end_cut", "high_cut", "end_shift")
        )
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("weight"))
    )


def _explode_digit_prefixes(df: DataFrame, lower_col: str, upper_col: str) -> DataFrame:
    """Explode to one row per pair of digit positions, with each bound truncated at that digit and the prefix before it."""
    shifts = F.sequence(F.lit(_SHIFTS[0]), F.lit(_SHIFTS[-1]), F.lit(_DIGIT_BITS))
    for bound, column in (("start", lower_col), ("end", upper_col)):
        shift = F.col(f"{bound}_shift")
        truncated = F.call_function("shiftright", F.col(column), shift)
        prefix = F.when(shift == _SHIFTS[-1], 0).otherwise(
            F.shiftright(truncated, _DIGIT_BITS)
        )
        df = df.withColumn(f"{bound}_shift", F.explode(shifts))
        df = df.withColumns({f"{column}_cut": truncated, f"{bound}_prefix": prefix})
    return df


def _can_be_larger(truncated_col: str, shift_col: str) -> Column:
    """Exclude zero digits, such as leading zeros, as no digit is smaller. Always keep the signed first digit and the last."""
    return F.col(shift_col).isin(_SHIFTS[0], _SHIFTS[-1]) | (
        F.col(truncated_col) % 2**_DIGIT_BITS != 0
    )


def _is_at_most(left_col: str, right_col: str, shift_col: str) -> Column:
    """Check that the left value is smaller at this digit, or equal if this is the last digit."""
    return F.expr(
        f"{left_col} < {right_col} OR ({shift_col} = 0 AND {left_col} = {right_col})"
    )
