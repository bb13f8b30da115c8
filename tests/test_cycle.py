"""Test the matching cycle's writes to the stores, including recovery from partial failures."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from prefmatch.delivery.cycle import CycleFailed, run_cycle, run_schedule
from prefmatch.delivery.stores import Stores
from prefmatch.delivery.upkeep import repair_stored_matches
from prefmatch.sources import schemas
from prefmatch.sources.readers import Dataset
from prefmatch.sources.tables import KeyedTable
from tests.builders import at, make_df, job, profile, write_tables
from tests.comparing import assert_same_rows, rows
from tests.failures import failing_writes
from tests.plans import shuffled_folders

NOW = at("2024-02-01 12:00")


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    """Build a dataset where one valid user matches a job with two titles, a duplicated job and a job with a null ID."""
    users = [("u", profile()), ("invalid", profile(maxExperience="many"))]
    jobs = [
        job("a", job_title="Coder"),
        job("a"),
        job("b", job_title=None),
        job("b", job_title=None),
        job(None),
    ]
    return Dataset(spark, write_tables(tmp_path, users_raw=users, jobs_clean=jobs))


def run(data: Dataset, run_time=NOW) -> dict:
    report_df = run_cycle(
        data.spark,
        data.path("users_raw"),
        data.path("jobs_clean"),
        Stores.within(data),
        run_time,
    )
    return report_df.first().asDict()


def get_store_file_mtimes(data: Dataset) -> dict[Path, int]:
    files = (
        file
        for name in ("matched_jobs", "match_history")
        for file in Path(data.path(name)).rglob("*")
    )
    return {file: file.stat().st_mtime_ns for file in files}


def assert_sent_once(data: Dataset) -> None:
    assert rows(data.match_history) == {("u", "a", NOW): 2, ("u", "b", NOW): 1}
    assert rows(data.matched_jobs.drop("url")) == {
        ("u", "a", "new", "Developer", NOW, None): 1,
        ("u", "b", "new", None, NOW, None): 1,
    }


def test_first_run_creates_stores_and_quarantines_invalid_rows(data):
    report = run(data)
    assert tuple(report.values()) == ("synced", 3, 1, 2, 0, 2, 3)
    assert_sent_once(data)
    stores = Stores.within(data)
    assert stores.rejected_profiles.read().select(
        "document_id", "verdict"
    ).collect() == [("invalid", "bad_bound")]
    assert stores.rejected_matches.read().select("user_id", "job_id").collect() == [
        ("u", None)
    ]


def test_upsert_resets_match_and_preserves_unmanaged_columns(spark, data):
    matched_at = at("2023-12-01")
    existing = [
        ("u", job_id, "viewed", "Old", "old", matched_at, "mine")
        for job_id in ("b", "closed")
    ]
    make_df(spark, schemas.MATCHED_JOBS, existing).withColumn(
        "stars", F.lit(5)
    ).write.parquet(data.path("matched_jobs"))
    report = run(data)
    assert (report["inserted"], report["updated"], report["stored_rows"]) == (1, 1, 3)
    assert rows(Stores.within(data).matches.read().drop("user_id", "url")) == {
        ("a", "new", "Developer", NOW, None, None): 1,
        ("b", "new", None, NOW, "mine", 5): 1,
        ("closed", "viewed", "Old", matched_at, "mine", 5): 1,
    }


def test_supports_legacy_history_with_integer_ids(spark, data):
    write_tables(Path(data.folder), jobs_clean=[job("7"), job("8")])
    make_df(spark, schemas.LEGACY_HISTORY, [("u", 7, at("2024-01-31"))]).write.parquet(
        data.path("match_history")
    )
    run(data)
    assert rows(data.match_history) == {
        ("u", "7", at("2024-01-31")): 1,
        ("u", "8", NOW): 1,
    }


def test_rejects_single_file_store(data):
    write_tables(Path(data.folder), matched_jobs=[])
    with pytest.raises(ValueError, match="single file"):
        run(data)


def test_rerun_and_empty_run_leave_stores_unchanged(data):
    first_report = run(data)
    mtimes = get_store_file_mtimes(data)
    assert run(data) == first_report
    later_report = run(data, at("2024-02-01 18:00"))
    assert tuple(later_report.values()) == ("empty", 0, 1, 0, 0, 2, 3)
    assert get_store_file_mtimes(data) == mtimes


def test_matches_are_resent_the_day_after_cooldown_ends(data):
    run_times = [NOW, at("2024-02-15 23:59"), at("2024-02-16 00:00")]
    runs_df = run_schedule(
        data.users_raw, data.jobs_clean, Stores.within(data), run_times
    )
    experienced_df = runs_df.filter("status = 'experience_position'").orderBy(
        "run_time"
    )
    assert experienced_df.select("synced", "first_time").collect() == [
        (3, 3),
        (0, 0),
        (3, 0),
    ]
    assert_same_rows(
        run_schedule(data.users_raw, data.jobs_clean, Stores.within(data), run_times),
        runs_df,
    )


@pytest.mark.parametrize(
    ("table", "step"),
    [
        ("outbox", "find the due matches"),
        ("matched_jobs", "store the matches"),
        ("match_history", "log the sends"),
    ],
)
def test_failed_run_reports_step_and_completes_on_retry(data, table, step):
    with failing_writes(table), pytest.raises(CycleFailed, match=step):
        run(data)
    assert run(data)["inserted"] == 2
    assert_sent_once(data)


def test_retry_sends_original_matches_after_jobs_change(data):
    with failing_writes("match_history"), pytest.raises(CycleFailed):
        run(data)
    write_tables(Path(data.folder), jobs_clean=[job("c")])
    run(data)
    assert_sent_once(data)


def test_next_run_completes_failed_run_without_resending(data):
    with failing_writes("match_history"), pytest.raises(CycleFailed):
        run(data)
    assert run(data, at("2024-02-01 18:00"))["outcome"] == "empty"
    assert_sent_once(data)


def test_missing_input_raises_cycle_error(spark, tmp_path):
    with pytest.raises(CycleFailed, match="open the inputs"):
        run(Dataset(spark, write_tables(tmp_path, jobs_clean=[job()])))


def test_malformed_document_is_quarantined_with_its_id(data):
    write_tables(Path(data.folder), users_raw=[("cut", profile()[:-1]), ("none", None)])
    run(data)
    assert Stores.within(data).rejected_profiles.read().collect() == [
        ("cut", profile()[:-1], "bad_json")
    ]


@pytest.mark.parametrize(
    "partitions", [["status"], ["job_id"], ["office", "matched_timestamp"]]
)
def test_partitioned_store_preserves_values_across_run_repair_and_compaction(
    spark, data, partitions
):
    existing = [
        ("v", job_id, "viewed", "Old", "old", at("2023-12-01"), "mine")
        for job_id in ("007", "8")
    ]
    existing_df = make_df(
        spark, schemas.MATCHED_JOBS, [*existing, ("v", "9")]
    ).withColumn("office", F.lit("01"))
    existing_df.write.partitionBy(*partitions).parquet(data.path("matched_jobs"))
    make_df(
        spark, schemas.MATCH_HISTORY, [("lost", "a", at("2024-01-01"))]
    ).write.parquet(data.path("match_history"))

    assert run(data)["stored_rows"] == 5
    stores = Stores.within(data)
    assert (
        repair_stored_matches(
            stores.matches, data.match_history, data.jobs_clean, NOW, "repair"
        ).count()
        == 1
    )
    assert_same_rows(stores.matches.read().filter("user_id = 'v'"), existing_df)
    stores.matches.compact()
    assert_same_rows(
        Stores.within(data).matches.read().filter("user_id = 'v'"), existing_df
    )


def test_history_partitioned_by_job_id_preserves_leading_zeros(spark, data):
    history_df = make_df(spark, schemas.MATCH_HISTORY, [("u", "007", NOW)])
    history_df.write.partitionBy("job_id").parquet(data.path("match_history"))
    assert_same_rows(data.match_history, history_df)
    assert_same_rows(Stores.within(data).history.read(), history_df)


def test_rejects_history_without_sent_timestamp_column(spark, data):
    make_df(spark, "user_id string, job_id string", [("u", "a")]).write.parquet(
        data.path("match_history")
    )
    with pytest.raises(ValueError, match="lacks the columns sent_timestamp"):
        data.match_history.count()
    with pytest.raises(CycleFailed, match="find the due matches"):
        run(data)


def test_large_run_does_not_shuffle_snapshot(spark, data, without_broadcasts):
    existing = [
        ("u", job_id, "viewed", "Old", "old", at("2023-12-01"), "mine")
        for job_id in ("b", "closed")
    ]
    make_df(spark, schemas.MATCHED_JOBS, existing).write.parquet(
        data.path("matched_jobs")
    )
    run(data)
    with patch.object(
        KeyedTable, "append", autospec=True, side_effect=KeyedTable.append
    ) as append_spy:
        assert tuple(run(data, at("2024-03-01")).values()) == (
            "synced",
            3,
            1,
            0,
            2,
            3,
            6,
        )
    matches = Stores.within(data).matches
    for df in (append_spy.call_args.args[1], matches.read(), matches.stored_keys()):
        assert any("snapshot" in file for file in df.inputFiles())
        assert not any("snapshot" in folder for folder in shuffled_folders(df))
    assert rows(matches.read().select("job_id", "note")) == {
        ("a", None): 1,
        ("b", "mine"): 1,
        ("closed", "mine"): 1,
    }
