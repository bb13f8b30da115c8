"""Tests for migrating existing partitioned stores and legacy match history."""

from pathlib import Path

import pytest

from prefmatch.delivery.cycle import CycleFailed
from prefmatch.delivery.stores import Stores
from prefmatch.delivery.takeover import run_takeover
from prefmatch.sources import schemas
from prefmatch.sources.readers import Dataset
from tests.builders import at, make_df, job, profile, write_tables
from tests.comparing import rows
from tests.failures import failing_writes

LONG_AGO = at("2023-11-01")
RECENTLY = at("2024-01-30")
NOW = at("2024-02-01 12:00")


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    """Build a dataset where job 1 is due again, job 2's recent send is only in legacy history, and job 3 is closed."""
    legacy_rows = [
        ("u", 1, LONG_AGO),
        ("u", 2, RECENTLY),
        ("u", 2, RECENTLY),
        ("u", None, LONG_AGO),
    ]
    write_tables(
        tmp_path,
        users_raw=[("u", profile())],
        jobs_clean=[job("1"), job("2")],
        legacy_history=legacy_rows,
    )
    data = Dataset(spark, str(tmp_path))
    stored_rows = [
        ("u", job_id, "saved", "Old", "old", LONG_AGO, "mine", "007")
        for job_id in ("1", "3")
    ]
    schema = schemas.columns(schemas.MATCHED_JOBS, shelf=schemas.TEXT)
    make_df(spark, schema, stored_rows).write.partitionBy("status", "shelf").parquet(
        data.path("matched_jobs")
    )
    return data


def test_takeover_recovers_from_failure_preserves_stored_values_and_is_idempotent(
    spark, data
):
    make_df(spark, schemas.MATCH_HISTORY, [("u", "1", LONG_AGO)]).write.parquet(
        data.path("match_history")
    )
    with failing_writes("matched_jobs"), pytest.raises(CycleFailed, match="repair"):
        run_takeover(data, Stores.within(data), NOW)

    for run_time in (NOW, at("2024-02-01 13:00")):
        stores = Stores.within(data)
        run_takeover(data, stores, run_time)
        assert rows(stores.history.read()) == {
            ("u", "1", LONG_AGO): 1,
            ("u", "2", RECENTLY): 1,
            ("u", "1", NOW): 1,
        }
        assert rows(stores.matches.read().drop("url")) == {
            ("u", "1", "new", "Developer", NOW, "mine", "007"): 1,
            ("u", "2", "new", "Developer", RECENTLY, None, None): 1,
            ("u", "3", "saved", "Old", LONG_AGO, "mine", "007"): 1,
        }
        assert set(rows(stores.rejected_sends.read())) == {("u", None, LONG_AGO)}


def test_history_without_sent_timestamp_fails_before_any_write(spark, data):
    make_df(spark, "user_id string, job_id string", [("u", "1")]).write.parquet(
        data.path("match_history")
    )
    paths_before = set(Path(data.folder).rglob("*"))
    with pytest.raises(CycleFailed) as exc_info:
        run_takeover(data, Stores.within(data), NOW)
    assert "sent_timestamp" in str(exc_info.value.__cause__)
    assert set(Path(data.folder).rglob("*")) == paths_before
