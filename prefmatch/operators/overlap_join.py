"""An equi-join that finds all user-job pairs that pass a set of rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import all_of, any_of
from prefmatch.operators import filing
from prefmatch.operators.filing import (
    JOB,
    USER,
    explode_join_keys,
    join_key_name,
    values_of,
    with_index_entries,
)
from prefmatch.operators.joins import (
    get_broadcast_limit,
    bundle_copies,
    fits_broadcast,
    salted_join,
    explode_duplicates,
)
from prefmatch.operators.layout import estimate_size_bytes
from prefmatch.operators.rules import ListRule, Rule, list_rules, get_trait_rules
from prefmatch.sources.folders import materialize


def overlap_join(
    users: DataFrame, jobs: DataFrame, rules: Sequence[Rule], keep_copies: bool = True
) -> DataFrame:
    """Return one row, with the columns of both sides, for each user-job pair that passes all the rules.

    Each row is exploded to every combination of its join keys, one key per list rule, so the join only yields pairs
    that pass all the list rules. A pair is kept on its first shared key if it also passes the trait rules. Duplicate
    job rows are joined only once and restored in the result unless ``keep_copies`` is false.

    The two sides must not have a column name in common.
    """
    join_rules = list_rules(rules)
    if not join_rules:
        raise ValueError(
            "A list rule is needed to join on; without one every user would meet every job."
        )

    pairs = _join_on_keys(
        users, jobs, join_rules, bundle_copies if keep_copies else DataFrame.distinct
    )
    first_key_conditions = [
        ~F.arrays_overlap(values_of(rule, USER), values_of(rule, JOB))
        for rule in join_rules
    ]
    matches = pairs.filter(
        all_of(
            [
                *first_key_conditions,
                *(rule.verdict() for rule in get_trait_rules(rules)),
            ]
        )
    )
    return (explode_duplicates(matches) if keep_copies else matches).select(
        *users.columns, *jobs.columns
    )


def _join_on_keys(
    users: DataFrame,
    jobs: DataFrame,
    rules: Sequence[ListRule],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Broadcast whichever side is small enough after exploding its keys, or fall back to a salted join.

    A side is materialized before it is read a second time, to avoid repeating its parsing and cleaning.
    """
    join_keys = [join_key_name(rule) for rule in rules]

    def with_join_keys(df: DataFrame, side: str) -> DataFrame:
        return explode_join_keys(with_index_entries(df, rules, side), rules, side)

    # Sizing the jobs before deduplication is conservative and avoids a shuffle.
    if _fits_broadcast_after_explode(jobs, rules, JOB):
        return with_join_keys(users, USER).join(
            F.broadcast(with_join_keys(deduplicate(jobs), JOB)), join_keys
        )

    users = materialize(users, "users")
    if _fits_broadcast_after_explode(users, rules, USER):
        return F.broadcast(with_join_keys(users, USER)).join(
            with_join_keys(deduplicate(jobs), JOB), join_keys
        )

    entries = with_index_entries(users, rules, USER), with_index_entries(
        materialize(deduplicate(jobs), "jobs"), rules, JOB
    )
    users, jobs = filing.replace_long_lists_with_tags(
        *entries, rules, filing.MAX_SLICED_LIST_LENGTH
    )
    return salted_join(
        explode_join_keys(users, rules, USER),
        explode_join_keys(jobs, rules, JOB),
        join_keys,
    )


def _fits_broadcast_after_explode(
    df: DataFrame, rules: Sequence[ListRule], side: str
) -> bool:
    """Check if a side fits once exploded. Long lists never fit, and inputs already over the limit are not scanned."""
    if estimate_size_bytes(df) > get_broadcast_limit(df.sparkSession):
        return False
    list_cols = [values_of(rule, side) for rule in rules]
    is_long = any_of(F.size(name) > filing.MAX_SLICED_LIST_LENGTH for name in list_cols)
    # Truncate long lists to one value, which is enough for the flag to survive the explode.
    truncated = {
        name: F.when(is_long, F.slice(name, 1, 1)).otherwise(F.col(name))
        for name in list_cols
    }
    flagged = with_index_entries(df, rules, side).withColumns(
        {"_is_long": is_long, **truncated}
    )
    return fits_broadcast(explode_join_keys(flagged, rules, side), unless="_is_long")
