"""The two types of matching rule.

A rule is declared once and used in three ways: ``overlap_join`` finds the pairs that pass it,
``count_pairs`` counts them without enumerating them, and ``verdict`` evaluates it on an already joined pair.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from prefmatch.functions.conditions import first_matching_label
from prefmatch.functions.lists import is_empty, has_overlap


def _never(_: Column) -> Column:
    return F.lit(False)


@dataclass(frozen=True)
class ListRule:
    """A rule requiring a user's list and a job's list to overlap, unless either is a wildcard.

    A user wildcard matches every job. A job wildcard matches every user whose list is not empty.
    """

    name: str
    user_list: str
    job_list: str
    user_wildcard: Callable[[Column], Column] = _never
    job_wildcard: Callable[[Column], Column] | None = None

    def verdict(self) -> Column:
        user_values = F.col(self.user_list)
        job_values = F.col(self.job_list)
        passes = self.user_wildcard(user_values) | has_overlap(user_values, job_values)
        if self.job_wildcard is None:
            return passes
        return passes | (~is_empty(user_values) & self.job_wildcard(job_values))


@dataclass(frozen=True)
class TraitRule:
    """An arbitrary predicate on low-cardinality columns, such as status or years. It must never be null."""

    name: str
    user_traits: tuple[str, ...]
    job_traits: tuple[str, ...]
    verdict: Callable[[], Column]


Rule = ListRule | TraitRule


def list_rules(rules: Iterable[Rule]) -> list[ListRule]:
    return [rule for rule in dict.fromkeys(rules) if isinstance(rule, ListRule)]


def get_trait_rules(rules: Iterable[Rule]) -> list[TraitRule]:
    return [rule for rule in dict.fromkeys(rules) if isinstance(rule, TraitRule)]


def get_cumulative_rules(rules: Sequence[Rule]) -> dict[str, Sequence[Rule]]:
    """Map each rule's name to the rules up to and including it, starting at the first list rule."""
    return {
        rule.name: rules[:count]
        for count, rule in enumerate(rules, start=1)
        if list_rules(rules[:count])
    }


def verdict_name(rule: Rule) -> str:
    return f"{rule.name}_ok"


def verdict_columns(rules: Iterable[Rule]) -> dict[str, Column]:
    return {verdict_name(rule): rule.verdict() for rule in rules}


def first_failed_rule(rules: Iterable[Rule]) -> Column:
    """Return the name of the first failing rule, or null. Requires the columns from ``verdict_columns``."""
    return first_matching_label(
        {rule.name: ~F.col(verdict_name(rule)) for rule in rules}
    )
