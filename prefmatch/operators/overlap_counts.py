"""Exact counts of the user-job pairs that pass a set of rules, without enumerating the pairs.

With a rule or two waived, a fixed fraction of all pairs passes, so the result grows quadratically. Instead,
jobs are pre-aggregated and users are joined to the counts. By inclusion-exclusion, the number of jobs sharing a
value with the list ``[a, b]`` is ``N(a) + N(b) - N(a and b)``. Each such term is a join key, and both sides are
aggregated by key and traits before the join, so even a skewed key with a third of all rows reduces to a few counts.

Trait rules are applied one at a time, each on the distinct values of only the traits it reads. Their cost is
therefore additive rather than multiplicative, and each user term finally joins to a single row of counts.
Terms and counts are materialized between steps. Otherwise they form one large plan, which Spark copies at every shuffle.

A list has exponentially many subsets, so one longer than ``MAX_SUBSET_LIST_LENGTH`` becomes a single term instead,
which is also added to every row that overlaps it. That cost scales with those rows times the distinct long lists.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import all_of, any_of
from prefmatch.functions.reuse import built_once
from prefmatch.operators import filing
from prefmatch.operators.filing import (
    ANY_JOB,
    JOB,
    USER,
    join_key_name,
    tags_of,
    values_of,
)
from prefmatch.operators.joins import broadcast_or_merge, lookup
from prefmatch.operators.layout import repartition_if_small
from prefmatch.operators.rules import ListRule, Rule, list_rules, get_trait_rules
from prefmatch.sources.folders import materialize

MAX_SUBSET_LIST_LENGTH = 8

# Above this average number of term combinations per row, it is worth pruning terms that occur on only one side.
TERM_PRUNING_THRESHOLD = 100

# User-side tag for a waived rule, which matches all jobs.
_WAIVED = "*waived"


def count_pairs(
    users: DataFrame,
    jobs: DataFrame,
    group_cols: Sequence[str],
    rule_sets: Mapping[str, Sequence[Rule]],
) -> DataFrame:
    """For each group of users, count the pairs that pass each named rule set.

    ``group_cols`` are user columns, such as the id or status. The result has those and one column per rule set. A group
    whose counts are all 0 may be omitted. ``users`` is read several times, so it should be materialized.
    """
    if not all(map(list_rules, rule_sets.values())):
        raise ValueError(
            "Each tally needs a list rule; without one every user would meet every job."
        )
    rules = list(chain.from_iterable(rule_sets.values()))
    join_rules = list_rules(rules)
    trait_rules = get_trait_rules(rules)
    waivable = [
        rule
        for rule in join_rules
        if any(rule not in rule_set for rule_set in rule_sets.values())
    ]
    join_keys = [join_key_name(rule) for rule in join_rules]
    waived_cols = [f"_{rule.name}_waived" for rule in waivable]
    user_traits = _unique(*(rule.user_traits for rule in trait_rules))

    users = _select_index_entries(
        users, join_rules, USER, _unique(group_cols, user_traits)
    )
    jobs = materialize(
        _select_index_entries(
            jobs, join_rules, JOB, _unique(*(rule.job_traits for rule in trait_rules))
        ),
        "jobs",
    )
    users = users.withColumns(
        {
            tags_of(rule, USER): F.array_append(tags_of(rule, USER), _WAIVED)
            for rule in waivable
        }
    )
    user_terms, job_terms = _build_terms(
        *filing.replace_long_lists_with_tags(
            users, jobs, join_rules, MAX_SUBSET_LIST_LENGTH
        ),
        join_rules,
    )

    # A term applies to a rule set only if both waive exactly the same list rules.
    applies_to = {
        name: all_of(
            F.col(flag) == (rule not in rule_set)
            for rule, flag in zip(waivable, waived_cols)
        )
        for name, rule_set in rule_sets.items()
    }
    user_terms = (
        user_terms.withColumns(
            {
                flag: F.col(join_key_name(rule)) == _WAIVED
                for rule, flag in zip(waivable, waived_cols)
            }
        )
        .filter(any_of(applies_to.values()))
        .replace(_WAIVED, ANY_JOB, join_keys)
    )

    # From here on, each rule set's column holds the number of jobs that pass its rules applied so far.
    job_counts = job_terms.groupBy(*job_terms.drop("_sign").columns).agg(
        *(F.count("*").alias(name) for name in rule_sets)
    )
    job_counts = materialize(job_counts, "sums")
    user_terms = materialize(_join_aggregates(user_terms, job_counts, "semi"), "asks")
    for num_applied, rule in enumerate(trait_rules, start=1):
        user_cols = _unique(
            join_keys, *(r.user_traits for r in trait_rules[:num_applied])
        )
        remaining_job_traits = _unique(
            *(r.job_traits for r in trait_rules[num_applied:])
        )
        evaluated = _join_aggregates(
            user_terms.select(*user_cols).distinct(), job_counts
        ).withColumn("_passes", rule.verdict())
        passing = {
            name: F.when(F.col("_passes") | (rule not in rule_set), F.col(name))
            for name, rule_set in rule_sets.items()
        }
        job_counts = evaluated.groupBy(*user_cols, *remaining_job_traits).agg(
            *(F.sum(count).alias(name) for name, count in passing.items())
        )
        job_counts = materialize(job_counts, "sums")

    totals = (
        F.zeroifnull(
            F.sum(F.when(applies_to[name], F.col("_sign") * F.col(name)))
        ).alias(name)
        for name in rule_sets
    )
    return _join_aggregates(user_terms, job_counts).groupBy(*group_cols).agg(*totals)


def _select_index_entries(
    df: DataFrame, rules: Sequence[ListRule], side: str, keep_cols: Sequence[str]
) -> DataFrame:
    entry_cols = (
        name_fn(rule, side) for rule in rules for name_fn in (values_of, tags_of)
    )
    return filing.with_index_entries(df, rules, side).select(*keep_cols, *entry_cols)


def _build_terms(
    users: DataFrame, jobs: DataFrame, rules: Sequence[ListRule]
) -> tuple[DataFrame, DataFrame]:
    """Explode both sides to one row per combination of terms (one term per rule), with its ``_sign``."""
    entries = {USER: users, JOB: jobs}
    subset_counts = (
        df.select(2 ** sum(F.size(values_of(rule, side)) for rule in rules))
        for side, df in entries.items()
    )
    should_prune = (
        DataFrame.union(*subset_counts).toDF("n").agg(F.avg("n")).first()[0] or 0
    ) > TERM_PRUNING_THRESHOLD
    terms = {
        side: repartition_if_small(df).withColumn("_sign", F.lit(1))
        for side, df in entries.items()
    }
    for rule in rules:
        terms = {side: _explode_terms(df, rule, side) for side, df in terms.items()}
        if should_prune:
            shared_terms = broadcast_or_merge(_find_shared_terms(entries, rule))
            terms = {
                side: df.join(shared_terms, join_key_name(rule), "left_semi")
                for side, df in terms.items()
            }
    return terms[USER], terms[JOB]


def _find_shared_terms(entries: Mapping[str, DataFrame], rule: ListRule) -> DataFrame:
    key = F.col(join_key_name(rule))
    user_terms, job_terms = (
        _explode_terms(df.withColumn("_sign", F.lit(1)), rule, side).select(
            key, F.lit(side == USER).alias("is_user")
        )
        for side, df in entries.items()
    )
    all_terms = (
        user_terms.union(job_terms)
        .groupBy(key)
        .agg((F.min("is_user") < F.max("is_user")).alias("on_both"))
    )
    # A waived rule uses _WAIVED on the user side and ANY_JOB on the job side, so neither tag can be pruned.
    return materialize(
        all_terms.filter(F.col("on_both") | key.isin(_WAIVED, ANY_JOB)).select(key),
        "terms",
    )


def _explode_terms(entries: DataFrame, rule: ListRule, side: str) -> DataFrame:
    """Explode to one row per term. A positive ``_term`` is a bitmask over the values; any other is a negated tag index."""
    values = values_of(rule, side)
    tags = tags_of(rule, side)
    subset_count = F.expr(f"shiftleft(1, size({values})) - 1")
    terms = F.when(
        subset_count + F.size(tags) > 0, F.sequence(1 - F.size(tags), subset_count)
    )
    return (
        entries.withColumn(values, F.transform(values, filing.value_key))
        .withColumn("_term", F.explode(terms))
        .withColumns(_term_columns(join_key_name(rule), values, tags))
        .drop(values, tags, "_term")
    )


@built_once
def _term_columns(key: str, values: str, tags: str) -> dict[str, Column]:
    term, sign = F.col("_term"), F.col("_sign")
    members = (
        F.when(F.bit_get(term, F.lit(pos)) == 1, F.get(values, pos))
        for pos in range(MAX_SUBSET_LIST_LENGTH)
    )
    return {
        key: F.when(term > 0, F.concat_ws("", *members)).otherwise(F.get(tags, -term)),
        "_sign": F.when((term > 0) & (F.bit_count(term) % 2 == 0), -sign).otherwise(
            sign
        ),
    }


def _join_aggregates(
    user_terms: DataFrame, job_counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the join keys and the user traits that the counts are grouped by. Traits may be null.

    The merge hint is needed because Spark would estimate either exploded side from its small source files and broadcast it.
    """
    return lookup(
        user_terms,
        job_counts.hint("merge"),
        [name for name in user_terms.columns if name in job_counts.columns],
        how,
    )


def _unique(*names: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(chain(*names)))
