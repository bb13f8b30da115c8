"""Reports that explain why a user-job pair does or does not match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import all_of, first_matching_label
from prefmatch.functions.lists import format_list
from prefmatch.matching import lenient, strict
from prefmatch.matching.postings import rename_job_list_columns
from prefmatch.matching.profiles import user_preferences
from prefmatch.operators.joins import (
    skew_aware_join,
    bundle_copies,
    lookup,
    explode_duplicates,
)
from prefmatch.operators.layout import repartition_if_small, with_columns_once
from prefmatch.operators.rules import first_failed_rule, verdict_columns, verdict_name
from prefmatch.sources.folders import materialize
from prefmatch.vocabulary import PAIR_KEYS


def explain_matches(
    checks: DataFrame, profiles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Evaluate the lenient rules for each check and posting row. Results after the first failure are null."""
    valid_checks = checks.dropna(subset=["user_id", "source_url"]).withColumnRenamed(
        "source_url", "job_id"
    )
    requested_jobs = lookup(
        rename_job_list_columns(postings),
        valid_checks.select("job_id").distinct(),
        ["job_id"],
        "left_semi",
    )
    with_users = lookup(
        repartition_if_small(valid_checks), profiles, ["user_id"], "inner"
    )
    pairs = skew_aware_join(
        with_users, bundle_copies(requested_jobs), ["job_id"]
    ).withColumns(verdict_columns(lenient.RULES))

    names = list(map(verdict_name, lenient.RULES))
    rule_results = (
        F.when(all_of(map(F.col, names[:i])), F.col(name)).alias(name)
        for i, name in enumerate(names)
    )
    return explode_duplicates(pairs).select(
        "check_id",
        *PAIR_KEYS,
        "full_name",
        "job_title",
        format_list(F.col("domains")).alias("user_domains"),
        format_list(F.col("locations")).alias("user_locations"),
        format_list(F.col("job_domains")).alias("job_domains"),
        format_list(F.col("job_locations")).alias("job_locations"),
        *rule_results,
        first_failed_rule(lenient.RULES).alias("failed_rule"),
    )


def explain_strict_matches(
    stored_matches: DataFrame, preferences: DataFrame, jobs_clean: DataFrame
) -> DataFrame:
    """Evaluate each strict rule independently per stored match and job row, using the current profile."""
    # Split the generated code, which is too large for the JVM to compile when fused with the joins.
    users = with_columns_once(strict.prepare_users(preferences), _split=F.lit(True))
    with_users = lookup(
        repartition_if_small(stored_matches.select(*PAIR_KEYS)),
        users,
        ["user_id"],
        "inner",
    )
    pairs = skew_aware_join(
        with_users,
        bundle_copies(strict.prepare_jobs(jobs_clean).drop("job_url")),
        ["job_id"],
    )
    rule_results = verdict_columns(strict.RULES)
    return explode_duplicates(pairs.withColumns(rule_results)).select(
        *PAIR_KEYS, "job_title", "status", *rule_results
    )


def stale_stored_matches(
    stored_matches: DataFrame, users_raw: DataFrame, jobs_clean: DataFrame
) -> DataFrame:
    """Return stored matches that the strict rules no longer produce, with the first applicable reason."""
    preferences = materialize(user_preferences(users_raw), "preferences")
    stale_matches = stored_matches.join(
        strict.match_distinct_jobs(preferences, jobs_clean),
        list(PAIR_KEYS),
        "left_anti",
    )

    active_users = preferences.select("user_id", F.lit(True).alias("is_active"))
    users = (
        users_raw.select(F.col("document_id").alias("user_id"))
        .join(active_users, "user_id", "left")
        .fillna(False)
    )
    open_jobs = (
        jobs_clean.select("job_id").distinct().withColumn("is_open", F.lit(True))
    )
    reasons = {
        "user_gone": F.isnull("is_active"),
        "user_inactive": ~F.col("is_active"),
        "job_closed": F.isnull("is_open"),
    }
    return lookup(
        lookup(stale_matches, users, ["user_id"]), open_jobs, ["job_id"]
    ).select(
        *PAIR_KEYS,
        first_matching_label(reasons, "rules").alias("reason"),
        F.col("status").alias("stored_status"),
        "matched_timestamp",
    )
