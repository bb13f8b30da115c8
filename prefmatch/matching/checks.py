"""Evaluate requested user-posting pairs against the lenient rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import first_matching_label
from prefmatch.matching import lenient
from prefmatch.matching.postings import rename_job_list_columns
from prefmatch.operators.joins import lookup
from prefmatch.operators.overlap_counts import count_pairs
from prefmatch.operators.rules import (
    ListRule,
    first_failed_rule,
    get_cumulative_rules,
    verdict_columns,
)
from prefmatch.sources.folders import materialize

# Outcomes from worst to best: unknown user or posting, the first failed rule, or a full match.
UNKNOWN, MATCHED = "unknown", "matched"
OUTCOMES = (UNKNOWN, *(rule.name for rule in lenient.RULES), MATCHED)

# Postings with at most this many versions are evaluated pairwise, by joining each check to every version.
MAX_PAIRWISE_VERSIONS = 16

_SAME_POSTING = ListRule("posting", "asked_for", "posted_as")


class PairChecker:
    """Materializes profiles and postings once and reuses them to evaluate batches of checks.

    A posting may have several versions, and a check returns the best outcome across them. For skewed postings
    with many versions, the versions that pass each rule are counted instead of being joined to every check.
    """

    def __init__(self, profiles: DataFrame, postings: DataFrame):
        versions = (
            rename_job_list_columns(postings)
            .drop("job_title", "job_url")
            .withColumnRenamed("job_id", "source_url")
        )
        self._profiles = materialize(profiles, "profiles")
        self._versions = materialize(
            versions.dropna(subset="source_url").distinct(), "postings"
        )
        skewed_keys = (
            self._versions.groupBy("source_url")
            .count()
            .filter(F.col("count") > MAX_PAIRWISE_VERSIONS)
        )
        self._crowded = (
            None
            if skewed_keys.isEmpty()
            else materialize(skewed_keys, "crowded-postings")
        )

    def outcomes(self, checks: DataFrame) -> DataFrame:
        """Return each check with its ``outcome``."""
        user_checks = lookup(checks, self._profiles, ["user_id"], "inner")
        if self._crowded is None:
            results = _check_pairwise(user_checks, self._versions, checks.columns)
        else:
            regular_versions, skewed_versions = (
                lookup(self._versions, self._crowded, ["source_url"], how)
                for how in ("anti", "semi")
            )
            skewed_checks = lookup(user_checks, self._crowded, ["source_url"], "semi")
            results = _check_pairwise(
                user_checks, regular_versions, checks.columns
            ).union(_check_by_counts(skewed_checks, skewed_versions, checks.columns))

        outcomes = F.lit(list(OUTCOMES))
        best_outcome = F.element_at(
            outcomes, F.max(F.array_position(outcomes, F.col("outcome"))).cast("int")
        )
        all_results = results.union(checks.withColumn("outcome", F.lit(UNKNOWN)))
        return all_results.groupBy(*checks.columns).agg(best_outcome.alias("outcome"))


def _check_pairwise(
    user_checks: DataFrame, versions: DataFrame, check_columns: list[str]
) -> DataFrame:
    pairs = lookup(user_checks, versions, ["source_url"], "inner").withColumns(
        verdict_columns(lenient.RULES)
    )
    return pairs.select(
        *check_columns,
        F.coalesce(first_failed_rule(lenient.RULES), F.lit(MATCHED)).alias("outcome")
    )


def _check_by_counts(
    user_checks: DataFrame, versions: DataFrame, check_columns: list[str]
) -> DataFrame:
    pass_counts = count_pairs(
        user_checks.withColumn(_SAME_POSTING.user_list, F.array("source_url")),
        versions.withColumn(_SAME_POSTING.job_list, F.array("source_url")),
        check_columns,
        get_cumulative_rules((_SAME_POSTING, *lenient.RULES)),
    )
    outcome = first_matching_label(
        {rule.name: F.col(rule.name) == 0 for rule in lenient.RULES}, MATCHED
    )
    return pass_counts.select(*check_columns, outcome.alias("outcome"))
