"""Tests that each streaming job matches its batch equivalent, even if a micro-batch fails midway and is retried."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from prefmatch.delivery.cycle import CycleFailed, Run, run_cycle
from prefmatch.delivery.stores import Stores
from prefmatch.functions.times import utc_date, utc_hour
from prefmatch.matching.changes import get_latest_changes
from prefmatch.matching.cooldown import due_matches, last_sent
from prefmatch.matching.profiles import user_preferences
from prefmatch.matching.strict import strict_matches
from prefmatch.matching.taxonomy import Taxonomy
from prefmatch.plans import audits, diagnostics, matches
from prefmatch.plans.inputs import DEFAULT_TIME, Inputs
from prefmatch.sources import schemas, tables
from prefmatch.sources.default_catalog import default_catalog
from prefmatch.streaming.job import StreamJob, read_file_stream
from prefmatch.streaming.matching import (
    CheckFunnelStream,
    CycleStream,
    LenientMatchStream,
    ProfileMatchStream,
)
from prefmatch.streaming.monitoring import (
    DailySendsStream,
    LastSentStream,
    UnloggedMatchStream,
)
from prefmatch.vocabulary import PAIR_KEYS
from tests.builders import make_df, posting, profile
from tests.comparing import assert_same_rows
from tests.failures import failing_writes


@pytest.fixture
def data(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def stream_through(data, tmp_path):
    """Return a runner that streams tables in three parts, restarting the job after a write failure in the second."""

    def run_stream(
        make_job: Callable[[str], StreamJob], *table_names: str, failing: str
    ) -> StreamJob:
        def write_and_process_part(part: int) -> StreamJob:
            job = make_job(f"{tmp_path}/job")
            for name in table_names:
                table = pq.read_table(data.path(name))
                Path(tmp_path, name).mkdir(exist_ok=True)
                pq.write_table(
                    table.take(list(range(part, len(table), 3))),
                    f"{tmp_path}/{name}/{part}.parquet",
                )
            sources = zip(table_names, job.reads)
            streams = (
                read_file_stream(job.spark, f"{tmp_path}/{name}", schema, 1)
                for name, schema in sources
            )
            job.start(*streams).awaitTermination()
            return job

        write_and_process_part(0)
        with failing_writes(failing), pytest.raises(
            StreamingQueryException, match="Made-up failure"
        ):
            write_and_process_part(1)
        return write_and_process_part(2)

    return run_stream


def distinct_pairs(matches_df):
    return matches_df.select(*PAIR_KEYS).dropna().distinct()


def daily_sends(history_df):
    grouped = history_df.groupBy(
        utc_date(F.col("sent_timestamp")).alias("sent_date"), "job_id"
    )
    return grouped.agg(
        F.count("*").alias("log_rows"),
        F.count_distinct("user_id", "sent_timestamp").alias("sends"),
    )


def test_cycles(data, stream_through):
    stores = Stores.working_copy(data)

    def make_job(job_dir: str) -> CycleStream:
        return CycleStream(data.users_raw, stores, job_dir, lambda: DEFAULT_TIME)

    result_df = stream_through(make_job, "jobs_clean", failing="match_history").result()
    due_df = matches.due_matches(data.spark, data.folder)
    assert_same_rows(result_df.select(*PAIR_KEYS), distinct_pairs(due_df))
    assert (
        result_df.join(due_df.groupBy(*PAIR_KEYS).count(), list(PAIR_KEYS))
        .filter("history_added > count")
        .isEmpty()
    )
    assert_same_rows(
        stores.rejected_matches.read().drop("run_time").distinct(),
        due_df.filter("job_id IS NULL"),
    )


def test_lenient_matches(data, stream_through):
    job = stream_through(
        lambda job_dir: LenientMatchStream(data.users_raw, data.taxonomy(), job_dir),
        "jobs_raw",
        failing="matches",
    )
    batch_df = matches.lenient_matches(data.spark, data.folder)
    assert_same_rows(job.result().select(*PAIR_KEYS), distinct_pairs(batch_df))
    assert job.result().subtract(batch_df).isEmpty()


@pytest.mark.parametrize("failing", ["documents", "matches"])
def test_profile_matches(data, stream_through, failing):
    job = stream_through(
        lambda job_dir: ProfileMatchStream(data.jobs_clean, job_dir),
        "profile_changes",
        failing=failing,
    )
    users_df = user_preferences(
        get_latest_changes(data.profile_changes).filter("NOT deleted")
    )
    assert_same_rows(
        job.result(),
        strict_matches(users_df, data.jobs_clean)
        .select(*PAIR_KEYS, "status")
        .dropna()
        .distinct(),
    )


def test_check_funnel(data, stream_through):
    def make_job(job_dir: str) -> CheckFunnelStream:
        return CheckFunnelStream(
            data.users_raw, data.jobs_raw, data.taxonomy(), job_dir
        )

    job = stream_through(make_job, "pair_checks", failing="hourly")
    funnel_order = [
        "unknown",
        "domain",
        "experience",
        "location",
        "leadership",
        "matched",
    ]
    expected = {
        row.check_id: "unknown" for row in data.pair_checks.select("check_id").collect()
    }
    for row in diagnostics.explain_matches(data.spark, data.folder).collect():
        expected[row.check_id] = max(
            expected[row.check_id], row.failed_rule or "matched", key=funnel_order.index
        )

    answers_df = job.answers.read()
    assert sorted(answers_df.select("check_id", "outcome").collect()) == sorted(
        expected.items()
    )
    hourly_groups = answers_df.groupBy(
        utc_hour(F.col("asked_at")).alias("hour_start"), "outcome"
    )
    assert_same_rows(job.result(), hourly_groups.agg(F.count("*").alias("checks")))


def test_last_sent(data, stream_through):
    job = stream_through(
        lambda job_dir: LastSentStream(data.spark, job_dir),
        "match_history",
        failing="last_sent",
    )
    assert_same_rows(
        job.result(),
        audits.last_sent(data.spark, data.folder).drop("log_rows").dropna(),
    )


@pytest.mark.parametrize("failing", ["seen", "daily"])
def test_daily_sends(data, stream_through, failing):
    job = stream_through(
        lambda job_dir: DailySendsStream(data.spark, job_dir),
        "match_history",
        failing=failing,
    )
    assert_same_rows(job.result(), daily_sends(data.match_history.dropna()))


def test_unlogged_matches(data, stream_through):
    job = stream_through(
        lambda job_dir: UnloggedMatchStream(data.spark, job_dir),
        "matched_jobs",
        "match_history",
        failing="unconfirmed",
    )
    stored_df = data.matched_jobs.select(*PAIR_KEYS, "matched_timestamp").dropna()
    assert_same_rows(job.result(), stored_df.subtract(data.match_history))


def test_monitors_stay_consistent_with_stores_across_cycles_write_failure_and_compaction(
    spark, data, tmp_path
):
    stores = Stores.working_copy(data)
    last_sent_job = LastSentStream(spark, f"{tmp_path}/latest")
    daily_job = DailySendsStream(spark, f"{tmp_path}/daily")
    unlogged_job = UnloggedMatchStream(spark, f"{tmp_path}/unlogged")

    def run_cycle_on_day(day: int) -> None:
        run_cycle(
            spark,
            data.path("users_raw"),
            data.path("jobs_clean"),
            stores,
            DEFAULT_TIME + timedelta(day),
        )

    def catch_up_and_compare() -> None:
        last_sent_job.catch_up(stores.history)
        daily_job.catch_up(stores.history)
        unlogged_job.catch_up(stores.matches, stores.history)
        history_df = stores.history.read().dropna()
        stored_df = stores.matches.read().select(*PAIR_KEYS, "matched_timestamp")
        assert_same_rows(last_sent_job.result(), last_sent(history_df).drop("log_rows"))
        assert_same_rows(daily_job.result(), daily_sends(history_df))
        assert_same_rows(unlogged_job.result(), stored_df.dropna().subtract(history_df))

    run_cycle_on_day(0)
    with failing_writes("match_history"), pytest.raises(CycleFailed):
        run_cycle_on_day(20)
    catch_up_and_compare()
    run_cycle_on_day(20)
    stores.history.compact()
    stores.matches.compact()

    # The stream lags by one write, but must still give the same result as reading the history table.
    stream_backed_stores = replace(stores, read_sends=last_sent_job.read_sends)
    as_of = DEFAULT_TIME + timedelta(25)
    Run(stream_backed_stores, "later").stage(data.matches(), as_of)
    expected_df = due_matches(data.matches(), stores.history.read(), as_of.date())
    assert_same_rows(stores.outbox.written("later").drop("run_time"), expected_df)
    catch_up_and_compare()

    with pytest.raises(ValueError, match="is a store"):
        read_file_stream(spark, stores.history.folder, *last_sent_job.reads)
    new_daily_job = DailySendsStream(spark, f"{tmp_path}/newcomer")
    query = new_daily_job.follow(stores.history, every="1 second")
    while not query.lastProgress:
        query.awaitTermination(1)
    query.stop()
    assert_same_rows(new_daily_job.result(), daily_job.result())


def test_many_small_batches_bound_directories_read_and_preserve_result(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_SNAPSHOT", 3)
    users_df = make_df(spark, schemas.USERS_RAW, [("u", profile())])
    job = LenientMatchStream(
        users_df, Taxonomy.load(default_catalog(spark)), str(tmp_path)
    )
    for i in range(7):
        job.process(
            make_df(spark, schemas.JOBS_RAW, [posting(f"p{i}"), posting(f"p{i // 2}")]),
            f"b{i}",
        )
        for table in (job.matches, job.matched_postings):
            assert len({Path(file).parent for file in table.read().inputFiles()}) < 3
    assert sorted(job.result().select(*PAIR_KEYS).collect()) == [
        ("u", f"p{i}") for i in range(7)
    ]
