"""Test the cooldown rules that determine when a match can be resent."""

from datetime import date, timedelta

import pytest

from prefmatch.delivery.upkeep import compact_history
from prefmatch.matching.cooldown import due_matches, held_matches
from prefmatch.plans import matches as plans
from prefmatch.plans.inputs import Inputs
from prefmatch.reports.cooldowns import cooldown_replay, cooldown_violations
from prefmatch.sources import schemas
from tests.builders import at, make_df, job, profile, write_tables
from tests.comparing import assert_same_rows

TODAY = date(2024, 2, 1)
MATCH_SCHEMA = "user_id string, job_id string, status string"


def make_history(spark, *timestamps: str | None):
    return make_df(
        spark,
        schemas.MATCH_HISTORY,
        [("u", "j", timestamp and at(timestamp)) for timestamp in timestamps],
    )


@pytest.mark.parametrize(
    ("status", "sends", "due_on"),
    [
        ("student_position", [], None),
        ("student_position", [None], None),
        ("student_position", ["2024-01-28 23:59:59.999999"], None),
        ("student_position", ["2024-01-29 00:00:00"], date(2024, 2, 2)),
        ("no_experience_position", ["2024-01-29 23:59:59"], date(2024, 2, 2)),
        ("experience_position", ["2024-01-17 23:59:59.999999"], None),
        ("experience_position", ["2024-01-18 00:00:00"], date(2024, 2, 2)),
        ("experience_position", ["2024-01-31", None, "2024-01-01"], date(2024, 2, 15)),
        ("student_position", ["2024-02-05"], date(2024, 2, 9)),
    ],
)
def test_match_is_either_due_or_in_cooldown(spark, status, sends, due_on):
    matches_df = make_df(spark, MATCH_SCHEMA, [("u", "j", status)] * 2)
    history_df = make_history(spark, *sends)
    assert due_matches(matches_df, history_df, TODAY).count() == (0 if due_on else 1)
    assert [
        row.due_on for row in held_matches(matches_df, history_df, TODAY).collect()
    ] == ([due_on] if due_on else [])


@pytest.mark.parametrize(
    ("cooldowns", "is_due"),
    [
        (
            {
                "student_position": 30,
                "no_experience_position": 0,
                "experience_position": 0,
            },
            True,
        ),
        (
            {
                "student_position": 31,
                "no_experience_position": 0,
                "experience_position": 0,
            },
            False,
        ),
        ({"experience_position": 1}, False),
    ],
)
def test_lookback_window_covers_custom_cooldowns(spark, cooldowns, is_due):
    matches_df = make_df(spark, MATCH_SCHEMA, [("u", "j", "student_position")])
    assert (
        due_matches(
            matches_df, make_history(spark, "2024-01-01"), TODAY, cooldowns
        ).count()
        == is_due
    )


def test_integer_job_ids_in_history_are_compared_as_strings(spark, tmp_path):
    jobs = [job("7"), job("007"), job("seven")]
    write_tables(
        tmp_path,
        users_raw=[("u", profile())],
        jobs_clean=jobs,
        legacy_history=[("u", 7, at("2024-01-31"))],
    )
    (tmp_path / "legacy_history.parquet").rename(tmp_path / "match_history.parquet")
    assert sorted(
        row.job_id for row in plans.due_matches(spark, str(tmp_path)).collect()
    ) == ["007", "seven"]


def test_history_compaction_preserves_due_matches(spark, awkward_dir, tmp_path):
    data = Inputs(spark, awkward_dir)
    matches_df = data.matches()
    compacted_df = compact_history(data.match_history, TODAY, f"{tmp_path}/once")
    assert any(
        path.name.startswith("sent_date=") for path in (tmp_path / "once").iterdir()
    )
    assert_same_rows(
        compact_history(compacted_df, TODAY, f"{tmp_path}/twice"), compacted_df
    )
    for day in (TODAY, TODAY + timedelta(days=5)):
        assert_same_rows(
            due_matches(matches_df, compacted_df, day),
            due_matches(matches_df, data.match_history, day),
        )


def test_cooldown_replay_has_no_violations_and_is_idempotent(spark, awkward_dir):
    data = Inputs(spark, awkward_dir)
    replayed_df = cooldown_replay(data.match_history, data.preferences())
    assert cooldown_violations(replayed_df, data.preferences()).isEmpty()
    assert_same_rows(cooldown_replay(replayed_df, data.preferences()), replayed_df)
