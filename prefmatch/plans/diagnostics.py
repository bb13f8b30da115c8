"""Diagnostics that explain why pairs do or don't match, per pair and in aggregate."""

from pyspark.sql import DataFrame, SparkSession

from prefmatch.plans.inputs import Inputs
from prefmatch.reports import experience, explanations, funnels


def explain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lenient rule results for each requested user-posting pair, up to the first failing rule."""
    inputs = Inputs(spark, data_dir)
    return explanations.explain_matches(
        inputs.pair_checks, inputs.profiles(), inputs.postings()
    )


def explain_strict_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate each strict rule for every stored match, using the current profile and job."""
    inputs = Inputs(spark, data_dir)
    return explanations.explain_strict_matches(
        inputs.matched_jobs, inputs.preferences(), inputs.jobs_clean
    )


def stale_stored_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored matches that are no longer valid, with the reason. Runs never delete them."""
    inputs = Inputs(spark, data_dir)
    return explanations.stale_stored_matches(
        inputs.matched_jobs, inputs.users_raw, inputs.jobs_clean
    )


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all user-posting pairs by first failing lenient rule, along with those that pass."""
    inputs = Inputs(spark, data_dir)
    return funnels.match_funnel(inputs.profiles(), inputs.postings())


def strict_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user status, count all user-job pairs by first failing strict rule, along with those that pass."""
    inputs = Inputs(spark, data_dir)
    return funnels.strict_funnel(inputs.preferences(), inputs.jobs_clean)


def unmatched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who match no job, with the strict rule that filters out their last candidates."""
    inputs = Inputs(spark, data_dir)
    return funnels.unmatched_users(inputs.preferences(), inputs.jobs_clean)


def rule_relaxation_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional jobs each user would match if one strict rule were waived."""
    inputs = Inputs(spark, data_dir)
    return funnels.rule_relaxation_gains(inputs.preferences(), inputs.jobs_clean)


def estimate_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the strict matches a run will find per status, to size the run in advance."""
    inputs = Inputs(spark, data_dir)
    return funnels.match_volume(inputs.preferences(), inputs.jobs_clean)


def level_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each experienced user, count the jobs that list a level within the user's experience range."""
    inputs = Inputs(spark, data_dir)
    return experience.level_range_counts(inputs.preferences(), inputs.jobs_clean)


def interval_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw posting, count the non-student users whose experience range overlaps the posting's."""
    inputs = Inputs(spark, data_dir)
    return experience.interval_overlap_counts(inputs.profiles(), inputs.jobs_raw)
