"""Null-safe array helpers. Predicates return true or false, never null.

A null array is treated as empty. A null element counts toward the length but never matches a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prefmatch.functions.conditions import null_as_false


def is_empty(items: Column) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0)) == 0


def contains_value(items: Column, value: Column | str | int) -> Column:
    return null_as_false(F.array_contains(items, value))


def has_overlap(left: Column, right: Column) -> Column:
    return null_as_false(F.arrays_overlap(left, right))


def sorted_distinct(items: Column) -> Column:
    """Return the distinct non-null elements in ascending order, so that equal sets produce equal arrays."""
    return F.coalesce(
        F.sort_array(F.array_except(items, F.array(F.lit(None)))), F.array()
    )


def fingerprint(items: Column) -> Column:
    """Return a SHA-224 hash that identifies the array."""
    return F.sha2(F.to_json(items), 224)


def any_between(values: Column, low: Column, high: Column) -> Column:
    """Return whether a ``sorted_distinct`` array has an element between ``low`` and ``high``, inclusive.

    ``exists`` would be simpler, but a lambda disables code generation for the enclosing join. The minimum and
    maximum decide most cases; the next element after ``low`` is needed only when ``low`` falls between two elements.
    """
    min_value = F.get(values, 0)
    max_value = F.try_element_at(values, F.lit(-1))
    insertion_index = (
        F.array_position(F.sort_array(F.array_append(values, low)), low) - 1
    )
    next_value = F.get(values, insertion_index.cast("int"))
    first_at_least_low = (
        F.when(min_value >= low, min_value)
        .when(F.array_contains(values, low), low)
        .otherwise(next_value)
    )
    return null_as_false(F.when(max_value >= low, first_at_least_low) <= high)


def format_list(items: Column) -> Column:
    """Format the array as a comma-separated string for display, leaving null elements blank."""
    return F.coalesce(F.array_join(items, ", ", ""), F.lit(""))
