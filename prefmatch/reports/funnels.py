"""Funnel reports of candidates rejected per rule. Counts are exact over all pairs and use aggregated job counts."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import first_matching_label
from prefmatch.matching import lenient, strict
from prefmatch.matching.postings import rename_job_list_columns
from prefmatch.operators.overlap_counts import count_pairs
from prefmatch.operators.rules import get_cumulative_rules
from prefmatch.operators.totals import sum_by_keys, build_dimension_grid, row_count
from prefmatch.reports.experience import with_experience_match_counts
from prefmatch.sources.folders import materialize
from prefmatch.vocabulary import STATUSES


def match_funnel(profiles: DataFrame, postings: DataFrame) -> DataFrame:
    """Return five rows of pair counts: one per first failing lenient rule, and one for pairs that pass all four."""
    profiles = materialize(lenient.canonicalize_profiles(profiles), "profiles")
    stage_counts = count_pairs(
        profiles,
        rename_job_list_columns(postings),
        [],
        get_cumulative_rules(lenient.RULES),
    )
    remaining = [
        F.col("all_pairs"),
        *(F.col(rule.name) for rule in lenient.RULES),
        F.lit(0),
    ]
    outcomes = [*(rule.name for rule in lenient.RULES), "matched"]
    stages = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(outcome).alias("outcome"),
            (before - after).alias("pairs"),
        )
        for stage, (outcome, (before, after)) in enumerate(
            zip(outcomes, pairwise(remaining)), start=1
        )
    )
    return (
        stage_counts.withColumn("all_pairs", row_count(profiles) * row_count(postings))
        .select("all_pairs", F.inline(F.array(*stages)))
        .select(
            "stage",
            "outcome",
            "pairs",
            F.try_divide("pairs", "all_pairs").alias("share"),
        )
    )


def strict_funnel(preferences: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """Per user status, count pairs by their first failing strict rule, and the pairs that pass all four."""
    remaining = [
        F.col("users") * row_count(jobs_clean),
        *(F.col(rule.name) for rule in strict.RULES),
    ]
    stages = zip(strict.RULES, pairwise(remaining))
    failures = (
        (before - after).alias(f"failed_{rule.name}")
        for rule, (before, after) in stages
    )
    stage_counts = _count_strict_funnel_stages(preferences, jobs_clean, ["status"])
    return stage_counts.select(
        "status", "users", *failures, remaining[-1].alias("matched")
    )


def unmatched_users(preferences: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """Return users with no strict match, the rule that rejected their last candidates, and that candidate count."""
    rule_names = [rule.name for rule in strict.RULES]
    candidate_count = F.coalesce(
        *(F.nullifzero(name) for name in reversed(rule_names)), row_count(jobs_clean)
    )
    blocking_rule = first_matching_label(
        {name: F.col(name) == 0 for name in rule_names}
    )
    return (
        _count_strict_funnel_stages(preferences, jobs_clean, ["user_id", "status"])
        .filter(F.col(rule_names[-1]) == 0)
        .select(
            "user_id",
            "status",
            blocking_rule.alias("blocking_rule"),
            candidate_count.alias("candidates"),
        )
    )


def rule_relaxation_gains(preferences: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """For each user, count the matched job rows and the additional matches from disabling each strict rule."""
    users = materialize(strict.prepare_users(preferences), "users")
    relaxed_rules = {
        excluded.name: [rule for rule in strict.RULES if rule != excluded]
        for excluded in strict.RULES
    }
    counts = count_pairs(
        users,
        strict.prepare_jobs(jobs_clean),
        ["user_id"],
        {"matched": strict.RULES, **relaxed_rules},
    )
    gains = (
        (F.col(name) - F.col("matched")).alias(f"gain_{name}") for name in relaxed_rules
    )
    return sum_by_keys(["user_id"], counts, users.select("user_id")).select(
        "user_id", "matched", *gains
    )


def match_volume(preferences: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """Count the users and the strict matches that a run would produce, per status.

    The count is exact and does not materialize the matches, so it is safe to use as a size check before a
    run whose output may be too large.
    """
    users = materialize(
        strict.prepare_users(preferences.filter(F.col("status").isin(*STATUSES))),
        "users",
    )
    return sum_by_keys(
        ["status"],
        users.select("status", F.lit(1).alias("users")),
        count_pairs(
            users,
            strict.prepare_jobs(jobs_clean),
            ["status"],
            {"matches": strict.RULES},
        ),
        build_dimension_grid(users.sparkSession, status=STATUSES),
    )


def _count_strict_funnel_stages(
    preferences: DataFrame, jobs_clean: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Per group, count ``users`` and the pairs remaining after each rule, in a column named after that rule."""
    users = materialize(strict.prepare_users(preferences), "users")
    jobs = strict.prepare_jobs(jobs_clean)
    first_stage = with_experience_match_counts(users, jobs).select(
        *group_keys,
        F.lit(1).alias("users"),
        F.col("job_rows").alias(strict.EXPERIENCE.name),
    )
    return sum_by_keys(
        group_keys,
        first_stage,
        count_pairs(users, jobs, group_keys, get_cumulative_rules(strict.RULES)),
    )
