"""Lenient rules for matching ``stated_preferences`` against normalized postings. Cleaned jobs are not required.

An empty list on either side is a wildcard, experience is an interval, and a student's degree is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import null_as_false
from prefmatch.functions.lists import contains_value, is_empty
from prefmatch.functions.reuse import built_once
from prefmatch.matching.postings import rename_job_list_columns
from prefmatch.operators.overlap_join import overlap_join
from prefmatch.operators.rules import ListRule, TraitRule
from prefmatch.vocabulary import (
    MANAGEMENT_AND_INDIVIDUAL,
    MANAGEMENT_ONLY,
    NO_MANAGEMENT,
    REMOTE,
    STUDENT,
)

MATCH_COLUMNS = ("user_id", "job_id", "job_title", "job_url")


@built_once
def _experience_fits() -> Column:
    """Match students to student jobs, and other users to jobs with an overlapping experience range."""
    years_overlap = (F.col("min_years") <= F.col("max_exp")) & (
        F.col("max_years") >= F.col("min_exp")
    )
    return null_as_false(
        F.when(F.col("status") == STUDENT, F.col("is_student_job")).otherwise(
            years_overlap
        )
    )


@built_once
def _leadership_fits() -> Column:
    """Check the job's leadership level against the user's management preferences.

    Non-leadership jobs match all but management-only users. A missing interest is treated as no management.
    """
    interest = F.coalesce("management_interest", F.lit(""))
    level = F.col("leadership_level")
    accepts_level = F.when(
        interest.isin(MANAGEMENT_ONLY, MANAGEMENT_AND_INDIVIDUAL),
        contains_value(F.col("management_level"), level),
    ).otherwise(~interest.isin("", NO_MANAGEMENT))
    return F.when(level != "", accepts_level).otherwise(interest != MANAGEMENT_ONLY)


def _is_location_wildcard(locations: Column) -> Column:
    return is_empty(locations) | contains_value(locations, REMOTE)


DOMAIN = ListRule(
    "domain", "domains", "job_domains", user_wildcard=is_empty, job_wildcard=is_empty
)
EXPERIENCE = TraitRule(
    "experience",
    user_traits=("status", "min_years", "max_years"),
    job_traits=("is_student_job", "min_exp", "max_exp"),
    verdict=_experience_fits,
)
LOCATION = ListRule(
    "location",
    "locations",
    "job_locations",
    user_wildcard=_is_location_wildcard,
    job_wildcard=_is_location_wildcard,
)
LEADERSHIP = TraitRule(
    "leadership",
    user_traits=("management_interest", "management_level"),
    job_traits=("leadership_level",),
    verdict=_leadership_fits,
)
RULES = (DOMAIN, EXPERIENCE, LOCATION, LEADERSHIP)


def canonicalize_profiles(profiles: DataFrame) -> DataFrame:
    """Reduce profiles to the values the rules use, so that equivalent users have identical traits."""
    is_student = F.equal_null("status", F.lit(STUDENT))
    year_columns = (
        F.when(~is_student, F.col(bound)).alias(bound)
        for bound in ("min_years", "max_years")
    )
    list_columns = (rule.user_list for rule in (DOMAIN, LOCATION))
    return profiles.select(
        F.when(is_student, STUDENT).alias("status"),
        *year_columns,
        *list_columns,
        *LEADERSHIP.user_traits
    )


def lenient_matches(profiles: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per user-posting pair that passes all four rules. Duplicate postings produce duplicate rows."""
    return overlap_join(profiles, rename_job_list_columns(postings), RULES).select(
        *MATCH_COLUMNS
    )


def match_distinct_postings(
    profiles: DataFrame, postings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Like ``lenient_matches``, but deduplicate postings and include the user's status.

    A match can still appear twice if two versions of a posting differ only in their requirements.
    ``extra_columns`` lists additional columns to select from either side.
    """
    pairs = overlap_join(
        profiles, rename_job_list_columns(postings), RULES, keep_copies=False
    )
    return pairs.select(*MATCH_COLUMNS, "status", *extra_columns)
