"""Tests for parsing user profile documents. The malformed documents are synthetic."""

import pytest
from pyspark.sql import functions as F

from prefmatch.matching.profiles import (
    classify_documents,
    stated_preferences,
    user_preferences,
)
from prefmatch.sources import schemas
from prefmatch.sources.readers import Dataset
from tests.builders import ABSENT, make_df, profile
from tests.comparing import assert_same_rows


@pytest.fixture
def documents(spark):
    return lambda data: make_df(spark, schemas.USERS_RAW, [("u", data)])


@pytest.mark.parametrize(
    ("data", "verdict"),
    [
        (None, "no_data"),
        ("", "bad_json"),
        ("null", "bad_json"),
        (f"[{profile()}]", "bad_json"),
        (profile()[:-1], "bad_json"),
        (profile() + " trailing", "bad_json"),
        (profile() + ",1]", "bad_json"),
        (profile().replace('"', "'"), "bad_json"),
        (profile(state="Completed"), "incomplete"),
        (profile(state="onboarding", minExperience="many"), "incomplete"),
        ('{"joined": {"state": "completed"}}', "incomplete"),
        (profile(minExperience=2.5), "bad_bound"),
        (profile(minExperience=3.0), "bad_bound"),
        (profile(maxExperience=""), "bad_bound"),
        (profile(maxExperience=" 3"), "bad_bound"),
        (profile(maxExperience=2**63), "bad_bound"),
        (profile(maxExperience={"years": 2.5}), "ok"),
        (r'{"state": "\u0063ompleted"}', "ok"),
        ('{"state": "paused", "state": "completed"}', "ok"),
        (f"\n{profile()} ", "ok"),
    ],
)
def test_classifies_documents(documents, data, verdict):
    assert classify_documents(documents(data)).collect() == [("u", data, verdict)]


@pytest.mark.parametrize(
    ("stated", "strict", "lenient"),
    [
        ((3, 5), (3, 5), (3, 5)),
        ((5, 3), (3, 5), (5, 3)),
        (("+3", "05"), (3, 5), (3, 5)),
        ((5, ABSENT), (None, None), (5, None)),
        ((None, 5), (None, None), (0, 5)),
        (([3], 5), (None, None), (None, 5)),
        (("", 2.5), None, (0, 2.5)),
        ((True, "NaN"), None, (None, None)),
    ],
)
def test_parses_experience_bounds_for_each_rule_set(documents, stated, strict, lenient):
    users_df = documents(profile(minExperience=stated[0], maxExperience=stated[1]))
    assert (
        user_preferences(users_df).select("min_experience", "max_experience").first()
        == strict
    )
    assert (
        stated_preferences(users_df).select("min_years", "max_years").first() == lenient
    )


def test_strips_quotes_only_from_degree_and_management_interest(documents):
    quoted_json = profile(
        status='"x"',
        degree='""B.Sc"',
        managementInterest='"no_management"',
        locations=['"paris"'],
    )
    user = user_preferences(documents(quoted_json)).first()
    assert (user.status, user.locations) == ('"x"', ['"paris"'])
    assert (user.degree, user.management_interest) == ("B.Sc", "no_management")


def test_array_like_string_is_not_parsed_as_array(documents):
    mistyped_json = profile(
        status='["a"]', degree=["a"], domains='["a"]', locations=["b", None, "b", 7]
    )
    user = user_preferences(documents(mistyped_json)).first()
    assert (user.status, user.degree, user.domains, user.locations) == (
        '["a"]',
        None,
        None,
        ["b", None, "b", "7"],
    )


OVERSIZED_JSON_FIELDS = {
    "long_string": '"bio": "' + "x" * 21_000_000 + '"',
    "long_number": '"visits": ' + "9" * 1001,
    "deep_nesting": '"tree": ' + "[" * 1001 + "]" * 1001,
    "long_key": '"' + "k\\n" * 50_001 + '" : "value"',
    "repeated_key": '"device": {"id": 1, "id": 2}',
}


@pytest.mark.parametrize("field", OVERSIZED_JSON_FIELDS)
def test_ignores_unrelated_field_of_any_size_or_structure(documents, field):
    padded_df = documents(f"{{{OVERSIZED_JSON_FIELDS[field]}, {profile()[1:]}")
    assert (
        user_preferences(padded_df).collect()
        == user_preferences(documents(profile())).collect()
    )


def test_thousand_digit_bound_is_classified_as_bad_bound(documents):
    assert (
        classify_documents(documents(profile(maxExperience=10**1001))).first().verdict
        == "bad_bound"
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_fallback_parser_matches_primary_parser(spark, request, folder):
    users_df = Dataset(spark, request.getfixturevalue(folder)).users_raw
    fallback_df = users_df.withColumn(
        "data", F.regexp_replace("data", r'\A\s*\{(?=\s*")', '{"twice": 1, "twice": 2,')
    )
    for parse in (user_preferences, stated_preferences, classify_documents):
        assert_same_rows(parse(fallback_df).drop("data"), parse(users_df).drop("data"))
