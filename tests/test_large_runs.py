"""Tests that batch runs and streams minimize shuffles when the data is too large to broadcast."""

from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from prefmatch.delivery import cycle, upkeep
from prefmatch.delivery.cycle import CycleFailed, run_schedule
from prefmatch.delivery.stores import Stores
from prefmatch.delivery.takeover import run_takeover
from prefmatch.operators.joins import BROADCAST_LIMIT_SETTING
from prefmatch.sources import schemas
from prefmatch.sources.folders import releasing_working_folders
from prefmatch.sources.readers import Dataset
from prefmatch.sources.tables import Table
from prefmatch.streaming.incremental import IncrementalCycles
from prefmatch.streaming.matching import CycleStream
from prefmatch.streaming.monitoring import UnloggedMatchStream
from tests.builders import at, make_df, job, profile, write_tables
from tests.comparing import rows
from tests.failures import failing_writes
from tests.plans import find_plan_nodes, walk_plan

pytestmark = pytest.mark.usefixtures("without_broadcasts")

LONG_AGO = at("2023-11-01")
RECENTLY = at("2024-01-30")
NOW = at("2024-02-01 12:00")


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    """One user with a new job listed under two titles, a job due for a resend and a job still in cooldown."""
    jobs = [
        job("new"),
        job("new", job_title="Coder"),
        job("again"),
        job("held"),
        job(None),
    ]
    write_tables(
        tmp_path,
        users_raw=[("u", profile())],
        jobs_clean=jobs,
        profile_changes=[],
        legacy_history=[],
    )
    data = Dataset(spark, str(tmp_path))
    history = [("u", "again", LONG_AGO), ("u", "held", RECENTLY), ("u", "new", None)]
    make_df(spark, schemas.MATCH_HISTORY, history).write.parquet(
        data.path("match_history")
    )
    stored_matches = [("u", "again", "saved", "Old", "old", LONG_AGO, "mine")]
    make_df(spark, schemas.MATCHED_JOBS, stored_matches).write.parquet(
        data.path("matched_jobs")
    )
    return data


def shuffled_tables(df: DataFrame) -> set[str]:
    """Return the names of directories scanned upstream of a shuffle and their parents, truncated at the first dash."""
    shuffles = (
        exchange
        for exchange in find_plan_nodes(df, "Exchange")
        if exchange.nodeName() == "Exchange"
    )
    scans = (
        node
        for shuffle in shuffles
        for node in walk_plan(shuffle)
        if "parquet" in node.nodeName()
    )
    paths = (
        Path(scan.relation().location().rootPaths().head().toString()) for scan in scans
    )
    return {
        folder.stem.partition("-")[0]
        for path in paths
        for folder in (path, path.parent)
    }


@pytest.fixture
def shuffled_for(monkeypatch) -> dict[str, set[str]]:
    """Map each target table to the ``shuffled_tables`` of all appends to it."""
    shuffled_by_target = defaultdict(set)
    original_append = Table.append

    def spy_append(table: Table, df: DataFrame, *args) -> None:
        shuffled_by_target[Path(table.folder).stem] |= shuffled_tables(df)
        original_append(table, df, *args)

    monkeypatch.setattr(Table, "append", spy_append)
    return shuffled_by_target


def test_staged_rows_are_not_reshuffled_even_after_restart(data, shuffled_for):
    cycles = IncrementalCycles(
        data.users_raw, Stores.within(data), f"{data.folder}/state"
    )
    with failing_writes("matched_jobs"), pytest.raises(CycleFailed):
        cycles.run(data.profile_changes, data.jobs_clean, NOW)
    cycles.run(data.profile_changes, data.jobs_clean, NOW)
    assert "outbox" not in shuffled_for["grounds"] | shuffled_for["matched_jobs"]
    sends_df = cycles.sends().select("job_id", "previous_sent", "history_added")
    assert rows(sends_df) == {("new", None, 2): 1, ("again", LONG_AGO, 1): 1}
    stored_df = data.matched_jobs.select("job_id", "title", "note")
    assert rows(stored_df) == {
        ("new", "Developer", None): 1,
        ("again", "Developer", "mine"): 1,
    }


def test_schedule_shuffles_matches_once_for_all_runs(data, shuffled_for):
    run_times = [NOW, at("2024-02-01 18:00"), at("2024-02-16")]
    runs_df = run_schedule(
        data.users_raw, data.jobs_clean, Stores.within(data), run_times
    )
    assert (
        "match_history" in shuffled_for["outbox"]
        and "matches" not in shuffled_for["outbox"]
    )
    experienced_df = runs_df.filter("status = 'experience_position'").orderBy(
        "run_time"
    )
    assert experienced_df.select("synced", "first_time").collect() == [
        (3, 2),
        (0, 0),
        (4, 0),
    ]


def test_micro_batch_joins_only_history_for_its_own_jobs(spark, data, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "1", BROADCAST_LIMIT_SETTING: "5000"}
    )
    stream = CycleStream(
        data.users_raw, Stores.within(data), f"{data.folder}/stream", lambda: NOW
    )
    for label, job_ids in (("first", {"again", "held"}), ("second", {"again", "new"})):
        with releasing_working_folders(spark), patch.object(
            cycle, "due_matches", wraps=cycle.due_matches
        ) as due_spy:
            stream.process(data.jobs_clean.filter(f"job_id IN {tuple(job_ids)}"), label)
            assert {
                row.job_id for row in due_spy.call_args.args[1].collect()
            } == job_ids
    written_df = stream.result().select(
        "job_id", "stored_status", "matched_timestamp", "history_added"
    )
    assert rows(written_df) == {("again", "new", NOW, 1): 1, ("new", "new", NOW, 2): 1}
    assert rows(data.matched_jobs.select("job_id", "note")) == {
        ("again", "mine"): 1,
        ("new", None): 1,
    }


def test_takeover_repairs_snapshot_without_reshuffling_migrated_store(data):
    with patch.object(
        upkeep, "lost_writes", wraps=upkeep.lost_writes
    ) as lost_writes_spy:
        run_takeover(data, Stores.within(data), NOW)
    files = lost_writes_spy.call_args.args[0].inputFiles()
    assert files and all(Path(file).parent.name.endswith("snapshot") for file in files)
    assert rows(data.matched_jobs.select("job_id", "matched_timestamp", "note")) == {
        ("new", NOW, None): 1,
        ("again", NOW, "mine"): 1,
        ("held", RECENTLY, None): 1,
    }


def test_history_is_appended_without_shuffle_and_reconciles_matches_across_batches(
    spark, tmp_path, shuffled_for
):
    stream = UnloggedMatchStream(spark, f"{tmp_path}/stream")
    for label, stored_ids, logged_ids in (
        ("first", "abc", "bdd"),
        ("second", "de", "aa"),
    ):
        Path(folder := f"{tmp_path}/inbox-{label}").mkdir()
        write_tables(
            Path(folder),
            matched_jobs=[
                {"user_id": "u", "job_id": job_id, "matched_timestamp": NOW}
                for job_id in stored_ids
            ],
            match_history=[
                ("u", "e", RECENTLY),
                *(("u", job_id, NOW) for job_id in logged_ids),
            ],
        )
        batch = Dataset(spark, folder)
        stream.process(stream.combine(batch.matched_jobs, batch.match_history), label)
    assert not shuffled_for["logged"]
    assert rows(stream.result()) == {("u", "c", NOW): 1, ("u", "e", NOW): 1}
