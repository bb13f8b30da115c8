"""Strict matching rules used for notifications: match ``user_preferences`` against cleaned jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.lists import (
    any_between,
    contains_value,
    is_empty,
    has_overlap,
    sorted_distinct,
)
from prefmatch.functions.reuse import built_once
from prefmatch.matching.postings import rename_job_list_columns
from prefmatch.operators.overlap_join import overlap_join
from prefmatch.operators.rules import ListRule, TraitRule
from prefmatch.vocabulary import (
    BEGINNER,
    EXPERIENCED,
    MANAGEMENT_INTERESTS,
    MANAGEMENT_ONLY,
    NO_MANAGEMENT,
    REMOTE,
    STATUSES,
    STUDENT,
)

# Default years-of-experience range for experienced users who did not specify one.
OPEN_RANGE = (0, 100)

MATCH_COLUMNS = ("user_id", "job_id", "job_title", "job_url", "status")


def prepare_users(preferences: DataFrame) -> DataFrame:
    """Add the derived columns that the rules use, so they are computed once per user instead of once per pair.

    - ``studies_for`` is a student's degree.
    - ``low_years`` and ``high_years`` bound the experience levels accepted by a beginner or an experienced user.
    - ``takes_individual``, ``takes_own_levels`` and ``takes_any_level`` indicate which roles the user accepts:
      individual contributor, one of their selected management levels, or any management level.
    """
    return preferences.withColumns(_user_traits())


def prepare_jobs(jobs_clean: DataFrame) -> DataFrame:
    """Select the job columns that the rules use, normalized so that equivalent requirements compare equal.

    ``student_degrees`` is empty unless the job is for students. ``levels`` and ``leads_as`` are the distinct
    experience and leadership levels, and ``is_individual`` is true if the job lists no leadership level.
    """
    return rename_job_list_columns(jobs_clean).select(
        "job_id", "job_title", "job_url", "job_locations", "job_domains", *_job_traits()
    )


@built_once
def _user_traits() -> dict[str, Column]:
    status = F.col("status")
    interest = F.when(status != EXPERIENCED, NO_MANAGEMENT).otherwise(
        F.coalesce("management_interest", F.lit(""))
    )

    def experience_bound(bound_col: str, default: int) -> Column:
        return F.when(status == BEGINNER, 0).when(
            status == EXPERIENCED, F.coalesce(bound_col, F.lit(default))
        )

    return {
        "studies_for": F.when(status == STUDENT, F.col("degree")),
        "low_years": experience_bound("min_experience", OPEN_RANGE[0]),
        "high_years": experience_bound("max_experience", OPEN_RANGE[1]),
        "takes_individual": interest != MANAGEMENT_ONLY,
        "takes_own_levels": interest != NO_MANAGEMENT,
        "takes_any_level": ~interest.isin(*MANAGEMENT_INTERESTS),
    }


@built_once
def _job_traits() -> tuple[Column, ...]:
    return (
        sorted_distinct(
            F.when(F.col("is_student_job"), F.col("required_degrees"))
        ).alias("student_degrees"),
        sorted_distinct(F.col("experience_levels")).alias("levels"),
        is_empty(F.col("leadership_levels")).alias("is_individual"),
        sorted_distinct(F.col("leadership_levels")).alias("leads_as"),
    )


@built_once
def _matches_experience() -> Column:
    """Match students to student jobs for their degree, and other users to jobs within their experience range."""
    in_range = any_between(F.col("levels"), F.col("low_years"), F.col("high_years"))
    return in_range | contains_value(F.col("student_degrees"), F.col("studies_for"))


@built_once
def _matches_leadership() -> Column:
    matches_level = F.col("takes_own_levels") & has_overlap(
        F.col("management_level"), F.col("leads_as")
    )
    return F.when(F.col("is_individual"), F.col("takes_individual")).otherwise(
        F.col("takes_any_level") | matches_level
    )


def _is_remote(locations: Column) -> Column:
    return contains_value(locations, REMOTE)


EXPERIENCE = TraitRule(
    "experience",
    user_traits=("studies_for", "low_years", "high_years"),
    job_traits=("student_degrees", "levels"),
    verdict=_matches_experience,
)
LOCATION = ListRule(
    "location",
    "locations",
    "job_locations",
    user_wildcard=_is_remote,
    job_wildcard=_is_remote,
)
DOMAIN = ListRule("domain", "domains", "job_domains", user_wildcard=is_empty)
LEADERSHIP = TraitRule(
    "leadership",
    user_traits=(
        "takes_individual",
        "takes_own_levels",
        "takes_any_level",
        "management_level",
    ),
    job_traits=("is_individual", "leads_as"),
    verdict=_matches_leadership,
)
RULES = (EXPERIENCE, LOCATION, DOMAIN, LEADERSHIP)


def strict_matches(preferences: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """Return one row per user and job row that satisfy all four rules. Duplicate job rows yield duplicate matches."""
    return overlap_join(
        _get_eligible_users(preferences), prepare_jobs(jobs_clean), RULES
    ).select(*MATCH_COLUMNS)


def match_distinct_jobs(
    preferences: DataFrame, jobs_clean: DataFrame, *extra_cols: str
) -> DataFrame:
    """Like ``strict_matches``, but skip duplicate job rows. Intended for callers that deduplicate the result.

    A match can still appear twice if two versions of a job differ only in their requirements. Those duplicates
    are left for the caller's next shuffle to remove. ``extra_cols`` lists additional user columns to keep.
    """
    pairs = overlap_join(
        _get_eligible_users(preferences),
        prepare_jobs(jobs_clean),
        RULES,
        keep_copies=False,
    )
    return pairs.select(*MATCH_COLUMNS, *extra_cols)


def candidate_pairs(preferences: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """Return the user-job pairs that satisfy the location and domain rules, with counts of their shared values."""
    distinct_cols = (
        sorted_distinct(F.col(name)).alias(f"distinct_{name}")
        for name in ("locations", "domains")
    )
    users = preferences.select("user_id", "locations", "domains", *distinct_cols)
    jobs = rename_job_list_columns(jobs_clean).select(
        "job_id", "job_locations", "job_domains"
    )

    def count_shared(rule: ListRule) -> Column:
        return F.coalesce(
            F.array_size(
                F.array_intersect(f"distinct_{rule.user_list}", rule.job_list)
            ),
            F.lit(0),
        )

    return overlap_join(users, jobs, (LOCATION, DOMAIN)).select(
        "user_id",
        "job_id",
        count_shared(LOCATION).alias("shared_locations"),
        count_shared(DOMAIN).alias("shared_domains"),
    )


def _get_eligible_users(preferences: DataFrame) -> DataFrame:
    """Return the prepared users whose status can satisfy the experience rule."""
    return prepare_users(preferences.filter(F.col("status").isin(*STATUSES)))
