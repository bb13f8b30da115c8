"""Tests for each branch of the strict and lenient rules, using variations of a matching user-job pair."""

import pytest

from prefmatch.functions.conditions import all_of
from prefmatch.matching import lenient, strict
from prefmatch.matching.postings import rename_job_list_columns, normalize_jobs
from prefmatch.matching.profiles import stated_preferences, user_preferences
from prefmatch.matching.taxonomy import Taxonomy
from prefmatch.sources import schemas
from prefmatch.sources.default_catalog import default_catalog
from tests.builders import ABSENT, make_df, job, posting, profile

STUDENT = {"status": "student_position"}
MANAGER = {"managementInterest": "management_only"}
MANAGER_OR_INDIVIDUAL = {"managementInterest": "management_and_individual"}
FOR_BACHELORS = {"is_student_job": True, "required_degrees": ["B.Sc"]}
TEAM_LEAD = {"leadership_levels": ["team_lead"]}
DIRECTOR = {"leadership_levels": ["director"]}

# Each case is (profile overrides, job overrides, expected strict match, expected lenient match).
CASES = {
    "unchanged": ({}, {}, True, True),
    "level at the upper bound": ({}, {"experience_levels": [5]}, True, True),
    "level above the range": ({}, {"experience_levels": [6]}, False, False),
    "levels around the range": ({}, {"experience_levels": [1, 7]}, False, True),
    "level after a gap": ({}, {"experience_levels": [9, 1, 5]}, True, True),
    "swapped bounds": ({"minExperience": 5, "maxExperience": 3}, {}, True, False),
    "one missing bound opens both": (
        {"maxExperience": ABSENT},
        {"experience_levels": [0]},
        True,
        False,
    ),
    "open range ends at 100": (
        {"maxExperience": ABSENT},
        {"experience_levels": [101]},
        False,
        False,
    ),
    "null bound": ({"minExperience": None}, {}, True, True),
    "bounds as text": ({"minExperience": "3", "maxExperience": "5"}, {}, True, True),
    "fractional bound": ({"maxExperience": 4.5}, {}, False, True),
    "unknown status": ({"status": "other"}, {}, False, True),
    "beginner and level 0": (
        {"status": "no_experience_position"},
        {"experience_levels": [0]},
        True,
        False,
    ),
    "beginner without level 0": ({"status": "no_experience_position"}, {}, False, True),
    "student with the degree": (STUDENT, FOR_BACHELORS, True, True),
    "student with another degree": (
        STUDENT | {"degree": "M.Sc"},
        FOR_BACHELORS,
        False,
        True,
    ),
    "student and an ordinary job": (
        STUDENT,
        {"required_degrees": ["B.Sc"]},
        False,
        False,
    ),
    "another town": ({}, {"locations": ["rome"]}, False, False),
    "remote job": ({}, {"locations": ["remote"]}, True, True),
    "user without locations": (
        {"locations": []},
        {"locations": ["remote"]},
        False,
        True,
    ),
    "user with a null location": (
        {"locations": [None]},
        {"locations": ["remote"]},
        True,
        True,
    ),
    "job without locations": ({}, {"locations": []}, False, True),
    "remote user": ({"locations": ["remote"]}, {"locations": []}, True, True),
    "another domain": ({}, {"domains": ["sales"]}, False, False),
    "user without domains": ({"domains": []}, {"domains": ["sales"]}, True, True),
    "user with a null domain": ({"domains": [None]}, {}, False, False),
    "job without domains": ({}, {"domains": []}, False, True),
    "unwanted leadership": ({}, TEAM_LEAD, False, False),
    "manager and no leadership": (MANAGER, {}, False, False),
    "manager at own level": (MANAGER, TEAM_LEAD, True, True),
    "either and no leadership": (MANAGER_OR_INDIVIDUAL, {}, True, True),
    "either at another level": (MANAGER_OR_INDIVIDUAL, DIRECTOR, False, False),
    "no stated interest": ({"managementInterest": ABSENT}, DIRECTOR, True, False),
    "interest of false": ({"managementInterest": False}, DIRECTOR, True, False),
    "interest of zero": ({"managementInterest": 0}, DIRECTOR, True, False),
    "interest of zero as a fraction": (
        {"managementInterest": -0.0},
        DIRECTOR,
        True,
        False,
    ),
    "interest of false in quotes": (
        {"managementInterest": "false"},
        DIRECTOR,
        True,
        True,
    ),
    "interest of zero in quotes": ({"managementInterest": "0"}, DIRECTOR, True, True),
    "interest of a half": ({"managementInterest": 0.5}, DIRECTOR, True, True),
    "unknown interest": ({"managementInterest": "undecided"}, DIRECTOR, True, True),
    "student who wants to manage": (
        STUDENT | MANAGER,
        FOR_BACHELORS | TEAM_LEAD,
        False,
        True,
    ),
}


def as_posting(clean: dict) -> dict:
    """Convert a clean job record to the equivalent raw job board posting."""
    experience_text = (
        f"{min(clean['experience_levels'])}-{max(clean['experience_levels'])} years"
    )
    return posting(
        clean["job_id"],
        locations=", ".join(clean["locations"]),
        job_scope=", ".join(clean["domains"]),
        experience_level=(
            f"B.Sc student, {experience_text}"
            if clean["is_student_job"]
            else experience_text
        ),
        leadership_level="".join(clean["leadership_levels"]),
    )


@pytest.fixture(scope="module")
def inputs(spark):
    """Build one user, clean job and normalized posting per case, with the case name as their ID."""
    jobs = [job(name, **case[1]) for name, case in CASES.items()]
    return (
        make_df(
            spark,
            schemas.USERS_RAW,
            [(name, profile(**case[0])) for name, case in CASES.items()],
        ),
        make_df(spark, schemas.JOBS_CLEAN, jobs),
        normalize_jobs(
            make_df(spark, schemas.JOBS_RAW, map(as_posting, jobs)),
            Taxonomy.load(default_catalog(spark)),
        ),
    )


def matched_cases(pairs_df) -> list[str]:
    return sorted(
        row.user_id
        for row in pairs_df.select("user_id", "job_id").collect()
        if row.user_id == row.job_id
    )


def filter_pairs_by_rules(users_df, jobs_df, rules):
    return users_df.join(jobs_df, users_df.user_id == jobs_df.job_id).filter(
        all_of(rule.verdict() for rule in rules)
    )


def test_strict_rules(inputs):
    users_raw_df, jobs_df, _ = inputs
    users_df = user_preferences(users_raw_df)
    expected = sorted(name for name, case in CASES.items() if case[2])
    assert matched_cases(strict.strict_matches(users_df, jobs_df)) == expected
    assert (
        matched_cases(
            filter_pairs_by_rules(
                strict.prepare_users(users_df),
                strict.prepare_jobs(jobs_df),
                strict.RULES,
            )
        )
        == expected
    )


def test_lenient_rules(inputs):
    users_raw_df, _, postings_df = inputs
    users_df = stated_preferences(users_raw_df)
    expected = sorted(name for name, case in CASES.items() if case[3])
    assert matched_cases(lenient.lenient_matches(users_df, postings_df)) == expected
    assert (
        matched_cases(
            filter_pairs_by_rules(
                users_df, rename_job_list_columns(postings_df), lenient.RULES
            )
        )
        == expected
    )
