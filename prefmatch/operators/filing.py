"""Index users and jobs by join key, so that any pair that satisfies a list rule shares a key.

For each rule, a row has two kinds of index entries: values and tags. A matching pair shares either values or one tag.

==============  ==================================
Row             Entries
==============  ==================================
wildcard user   ``ANY_JOB``
other user      its values and ``ANY_USER``
wildcard job    ``ANY_JOB`` and ``ANY_USER``
other job       its values and ``ANY_JOB``
==============  ==================================

A pair that shares several values is joined once per value, and detecting those duplicates is superlinear in the
list length. To avoid that cost, a long list can be replaced with its own tag, which is added to all overlapping rows.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from prefmatch.functions.json_values import JSON_OPTIONS
from prefmatch.functions.lists import fingerprint, is_empty, sorted_distinct
from prefmatch.functions.reuse import built_once
from prefmatch.operators.joins import skew_aware_join
from prefmatch.operators.rules import ListRule
from prefmatch.sources.folders import materialize

USER, JOB = "user", "job"

# Value keys start with a digit, so they can't collide with tags.
ANY_JOB = "*job"
ANY_USER = "*user"

# For lists up to this length, each exploded row has its own copy of the values that precede its key.
MAX_SLICED_LIST_LENGTH = 64

# Long lists are inlined as query literals if they have at most this many values in total. Otherwise they are joined.
MAX_INLINE_VALUES = 500

# They are also joined if any value exceeds this many bytes, since Spark repeats literals in every plan description.
MAX_LITERAL_LENGTH = 128


def values_of(rule: ListRule, side: str) -> str:
    """Return the name of the column that holds the side's sorted, distinct values."""
    return f"_{rule.name}_{side}_values"


def tags_of(rule: ListRule, side: str) -> str:
    return f"_{rule.name}_{side}_tags"


def join_key_name(rule: ListRule) -> str:
    """Return the name of the rule's join key column."""
    return f"_{rule.name}"


def value_key(value: Column) -> Column:
    """Encode a value as a join key. The length prefix keeps concatenated keys unambiguous."""
    return F.concat(F.length(value), F.lit(":"), value)


def with_index_entries(
    df: DataFrame, rules: Sequence[ListRule], side: str
) -> DataFrame:
    """Add the values and tags columns for each rule."""
    build_entries = _user_entries if side == USER else _job_entries
    columns_by_rule = (
        zip((values_of(rule, side), tags_of(rule, side)), build_entries(rule))
        for rule in rules
    )
    return df.withColumns(
        {
            name: column
            for rule_columns in columns_by_rule
            for name, column in rule_columns
        }
    )


def explode_join_keys(
    entries: DataFrame, rules: Sequence[ListRule], side: str
) -> DataFrame:
    """Explode to one row per combination of join keys (one key per rule), keeping only the values before each key.

    A pair's first common value is the only key at which the two sides' remaining values are disjoint, so duplicates
    can be detected without a shuffle. This still holds if one side keeps all its values, as long lists do to avoid
    being copied. In that case, that side must not be shuffled and the other side must have no long lists.
    """
    for rule in rules:
        values = values_of(rule, side)
        tags = tags_of(rule, side)
        entries = (
            entries.select(
                "*", F.posexplode(F.concat(values, tags)).alias("_place", "_entry")
            )
            .withColumns(_join_key_columns(join_key_name(rule), values))
            .drop(tags, "_place", "_entry")
        )
    return entries


def replace_long_lists_with_tags(
    users: DataFrame, jobs: DataFrame, rules: Sequence[ListRule], max_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the user and job entries with every list longer than ``max_length`` replaced by a tag.

    The cost is linear in the list length. Both inputs are read several times, so they should be materialized.
    """
    sides = {USER: users, JOB: jobs}
    rule_sides = [
        (rule, side, other_side)
        for side, other_side in ((JOB, USER), (USER, JOB))
        for rule in rules
    ]
    long_values = {
        (rule, side): _explode_long_lists(sides[side], rule, side, max_length)
        for rule, side, _ in rule_sides
    }
    inline_rows = _collect_if_inlinable(reduce(DataFrame.union, long_values.values()))
    for rule, side, other_side in rule_sides:
        if inline_rows is None:
            if long_values[rule, side].isEmpty():
                continue
            sides[other_side] = _add_tags_by_join(
                sides[other_side],
                rule,
                other_side,
                long_values[rule, side].drop("_column").distinct(),
            )
        elif rule_rows := [
            row for row in inline_rows if row["_column"] == values_of(rule, side)
        ]:
            sides[other_side] = _add_tags_inline(
                sides[other_side], rule, other_side, rule_rows
            )
        else:
            continue
        values = F.col(values_of(rule, side))
        tags = F.col(tags_of(rule, side))
        is_long = F.size(values) > max_length
        sides[side] = sides[side].withColumns(
            {
                values_of(rule, side): F.when(is_long, F.array()).otherwise(values),
                tags_of(rule, side): F.when(
                    is_long, F.array_append(tags, _list_tag(rule, side))
                ).otherwise(tags),
            }
        )
    return sides[USER], sides[JOB]


def _list_tag(rule: ListRule, side: str) -> Column:
    return F.concat(F.lit(f"*{side}:"), fingerprint(F.col(values_of(rule, side))))


def _explode_long_lists(
    entries: DataFrame, rule: ListRule, side: str, max_length: int
) -> DataFrame:
    """Explode long lists to one row per ``_value``, with the list's ``_tag`` and source ``_column``."""
    values = values_of(rule, side)
    long_lists = entries.filter(f"size({values}) > {max_length}").select(
        _list_tag(rule, side).alias("_tag"), values
    )
    return long_lists.selectExpr(
        f"'{values}' AS _column", "_tag", f"explode({values}) AS _value"
    )


def _collect_if_inlinable(long_values: DataFrame) -> list[Row] | None:
    """Collect the rows, or return None if they are too many or too large to inline. Oversized values are never fetched."""
    size_limited = long_values.withColumn(
        "_value",
        F.when(F.octet_length("_value") <= MAX_LITERAL_LENGTH, F.col("_value")),
    )
    rows = size_limited.orderBy("_tag").take(MAX_INLINE_VALUES + 1)
    return (
        rows
        if len(rows) <= MAX_INLINE_VALUES
        and all(row["_value"] is not None for row in rows)
        else None
    )


def _add_tags_inline(
    entries: DataFrame, rule: ListRule, side: str, long_values: Sequence[Row]
) -> DataFrame:
    """Append to each row the tags of the long lists that it overlaps, using a small inlined map."""
    values_by_tag = defaultdict(list)
    for row in long_values:
        values_by_tag[row["_tag"]].append(row["_value"])
    tag_map = F.from_json(
        F.lit(json.dumps(values_by_tag)), "map<string, array<string>>", JSON_OPTIONS
    )
    overlapping = F.map_filter(
        tag_map, lambda _, items: F.arrays_overlap(values_of(rule, side), items)
    )
    return entries.withColumn(
        tags_of(rule, side), F.concat(tags_of(rule, side), F.map_keys(overlapping))
    )


def _add_tags_by_join(
    entries: DataFrame, rule: ListRule, side: str, long_values: DataFrame
) -> DataFrame:
    """Append a copy of each row for every long list that it overlaps, with that list's tag as its only entry."""
    values = values_of(rule, side)
    hashed = entries.withColumn("_list", fingerprint(F.col(values)))
    lists_by_value = (
        hashed.select("_list", values)
        .distinct()
        .select("_list", F.explode(values).alias("_value"))
    )
    list_tags = materialize(
        skew_aware_join(lists_by_value, long_values, ["_value"])
        .drop("_value")
        .distinct(),
        "links",
    )
    tag_only_cols = {
        values: _string_array().cast("array<string>"),
        tags_of(rule, side): F.array("_tag"),
    }
    tagged = (
        skew_aware_join(hashed, list_tags, ["_list"])
        .withColumns(tag_only_cols)
        .select(*entries.columns)
    )
    return entries.union(materialize(tagged, "tagged"))


@built_once
def _user_entries(rule: ListRule) -> tuple[Column, Column]:
    user_values = F.col(rule.user_list)
    is_wildcard = rule.user_wildcard(user_values)
    tags = F.when(is_wildcard, _string_array(ANY_JOB))
    if rule.job_wildcard is not None:
        tags = tags.when(~is_empty(user_values), _string_array(ANY_USER))
    return sorted_distinct(F.when(~is_wildcard, user_values)), tags.otherwise(
        _string_array()
    )


@built_once
def _job_entries(rule: ListRule) -> tuple[Column, Column]:
    job_values = F.col(rule.job_list)
    tags = _string_array(ANY_JOB)
    if rule.job_wildcard is None:
        return sorted_distinct(job_values), tags
    is_wildcard = rule.job_wildcard(job_values)
    return sorted_distinct(F.when(~is_wildcard, job_values)), F.when(
        is_wildcard, _string_array(ANY_JOB, ANY_USER)
    ).otherwise(tags)


@built_once
def _join_key_columns(key: str, values: str) -> dict[str, Column]:
    entry, position = F.col("_entry"), F.col("_place")
    is_value = position < F.size(values)
    prefix = F.slice(values, 1, F.when(is_value, position).otherwise(0))
    return {
        key: F.when(is_value, value_key(entry)).otherwise(entry),
        values: F.when(
            is_value & (F.size(values) > MAX_SLICED_LIST_LENGTH), F.col(values)
        ).otherwise(prefix),
    }


def _string_array(*keys: str) -> Column:
    return F.array(*map(F.lit, keys))
