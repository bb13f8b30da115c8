"""Query plans for strict and lenient matching, and for matches that are due for notification."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prefmatch.matching import changes, cooldown, lenient, reposts, strict, switching
from prefmatch.plans.inputs import DEFAULT_DATE, Inputs


def due_matches(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Return strict matches that are due for notification, excluding those in cooldown."""
    inputs = Inputs(spark, data_dir)
    return cooldown.due_matches(inputs.matches(), inputs.match_history, as_of)


def strict_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match users to cleaned jobs on experience, location, domain and leadership."""
    inputs = Inputs(spark, data_dir)
    return strict.strict_matches(inputs.preferences(), inputs.jobs_clean)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match users to cleaned jobs on location and domain only, with the overlap count for each."""
    inputs = Inputs(spark, data_dir)
    return strict.candidate_pairs(inputs.preferences(), inputs.jobs_clean)


def matches_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct strict matches with their last send timestamp, if any."""
    inputs = Inputs(spark, data_dir)
    return cooldown.matches_with_history(inputs.matches(), inputs.match_history)


def held_matches(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Return strict matches that are in cooldown, with their next due date."""
    inputs = Inputs(spark, data_dir)
    return cooldown.held_matches(inputs.matches(), inputs.match_history, as_of)


def never_notified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of strict matches that have never been sent."""
    inputs = Inputs(spark, data_dir)
    return cooldown.get_unsent_matches(inputs.matches(), inputs.match_history)


def rematch_changed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict matches added or removed by profile changes."""
    inputs = Inputs(spark, data_dir)
    return changes.rematch_changed_profiles(
        inputs.users_raw, inputs.profile_changes, inputs.jobs_clean
    )


def lenient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match users to raw postings using the lenient rules, which treat an empty list as a wildcard."""
    inputs = Inputs(spark, data_dir)
    return lenient.lenient_matches(inputs.profiles(), inputs.postings())


def lenient_due_matches(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Return matches that would be due under the lenient rules, applying cooldowns from the existing log."""
    inputs = Inputs(spark, data_dir)
    matches = lenient.match_distinct_postings(inputs.profiles(), inputs.postings())
    return switching.lenient_due_matches(
        matches, inputs.jobs_clean, inputs.match_history, as_of
    )


def due_once_per_group(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Deduplicate due lenient matches by repost group, so a user is notified once across all of a job's URLs."""
    inputs = Inputs(spark, data_dir)
    profiles = inputs.profiles()
    postings = inputs.postings()
    groups = reposts.group_reposts(inputs.jobs_raw)
    return switching.deduplicate_due_matches_by_group(
        profiles, postings, groups, inputs.jobs_clean, inputs.match_history, as_of
    )


def rule_set_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-job pairs matched by exactly one of the two rule sets."""
    inputs = Inputs(spark, data_dir)
    return switching.rule_set_disagreement(
        inputs.preferences(), inputs.jobs_clean, inputs.profiles(), inputs.postings()
    )
