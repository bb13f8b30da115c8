"""Tests for incremental runs that apply profile changes and read the last-sent table, including failure recovery."""

import pytest

from prefmatch.delivery.cycle import CycleFailed
from prefmatch.delivery.stores import Stores
from prefmatch.sources.readers import Dataset
from prefmatch.streaming.incremental import IncrementalCycles
from prefmatch.vocabulary import BEGINNER, EXPERIENCED
from tests.builders import at, job, profile, write_tables
from tests.comparing import rows
from tests.failures import failing_writes

FIRST = at("2024-02-01 12:00")
SECOND = at("2024-02-05 12:00")

# Only the user who has become a beginner is past their cooldown at the second run.
EXPECTED_SENDS = {
    (FIRST, "steady", "j", EXPERIENCED, None, 2): 1,
    (FIRST, "changing", "j", EXPERIENCED, None, 2): 1,
    (SECOND, "changing", "j", BEGINNER, FIRST, 2): 1,
}


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    folder = write_tables(
        tmp_path,
        users_raw=[
            ("steady", profile()),
            ("changing", profile()),
            ("invalid", profile(maxExperience="many")),
        ],
        profile_changes=[
            (1, "changing", "update", SECOND, profile(status=BEGINNER)),
            (2, "changing", "delete", at("2024-02-05 12:01"), None),
        ],
        jobs_clean=[
            job(job_title=title, experience_levels=[0, 4])
            for title in ("Coder", "Developer")
        ],
    )
    return Dataset(spark, folder)


def run(data: Dataset, run_time) -> IncrementalCycles:
    """Run one cycle with a new instance that reloads the state, as a scheduled process would."""
    cycles = IncrementalCycles(
        data.users_raw, Stores.within(data), f"{data.folder}/state"
    )
    cycles.run(data.profile_changes, data.jobs_clean, run_time)
    return cycles


def test_cooldowns_use_status_at_run_time_without_scanning_match_history(data):
    for run_time in (FIRST, SECOND, SECOND):
        cycles = run(data, run_time)
    assert rows(cycles.sends()) == EXPECTED_SENDS
    assert rows(cycles.last_sent.result()) == {
        ("steady", "j", FIRST): 1,
        ("changing", "j", SECOND): 1,
    }
    assert rows(cycles.stores.rejected_profiles.read().select("document_id")) == {
        ("invalid",): 2
    }
    files = cycles.stores.read_sends(cycles.stores.history).inputFiles()
    assert files and not any("match_history" in file for file in files)


@pytest.mark.parametrize("table", ["grounds", "match_history"])
def test_next_run_completes_failed_run(data, table):
    with failing_writes(table), pytest.raises(CycleFailed):
        run(data, FIRST)
    assert rows(run(data, SECOND).sends()) == EXPECTED_SENDS


@pytest.mark.parametrize("table", ["documents", "last_sent"])
def test_failed_run_can_be_retried(data, table):
    run(data, FIRST)
    with failing_writes(table), pytest.raises(CycleFailed):
        run(data, SECOND)
    assert rows(run(data, SECOND).sends()) == EXPECTED_SENDS
