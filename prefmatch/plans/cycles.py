"""Sandboxed matching cycles: full runs against working copies of the data folder's two stores."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from prefmatch.delivery import cycle
from prefmatch.delivery.stores import Stores
from prefmatch.matching import cooldown
from prefmatch.plans.inputs import DEFAULT_DATE, DEFAULT_TIME, Inputs
from prefmatch.sources.folders import create_working_folder
from prefmatch.streaming.incremental import IncrementalCycles

# Run offsets: immediately, later the same day, and as each of the two cooldowns expires.
SCHEDULE = (timedelta(0), timedelta(hours=6), timedelta(days=4), timedelta(days=15))

# Run offsets for one week, with a run every two or three days.
WEEK = (timedelta(0), timedelta(days=2), timedelta(days=4), timedelta(days=7))


def run_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Count the rows a run would sync and reject, without writing anything."""
    data = Inputs(spark, data_dir)
    return cycle.summarize_run(
        cooldown.due_matches(data.matches(), data.match_history, as_of)
    )


def run_cycle(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_TIME
) -> DataFrame:
    """Run one full cycle, from matching through both writes, and return its one-row report."""
    data = Inputs(spark, data_dir)
    return cycle.run_cycle(
        spark,
        data.path("users_raw"),
        data.path("jobs_clean"),
        Stores.working_copy(data),
        run_time,
    )


def scheduled_cycles(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_TIME,
    schedule: Sequence[timedelta] = SCHEDULE,
) -> DataFrame:
    """Run several cycles in sequence to show pairs being resent as their cooldowns expire."""
    data = Inputs(spark, data_dir)
    run_times = [run_time + offset for offset in schedule]
    return cycle.run_schedule(
        data.users_raw, data.jobs_clean, Stores.working_copy(data), run_times
    )


def incremental_cycles(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_TIME,
    schedule: Sequence[timedelta] = WEEK,
) -> DataFrame:
    """Return the sends from a week of incremental runs that apply profile changes and maintain a last-sent table."""
    data = Inputs(spark, data_dir)
    job = IncrementalCycles(
        data.users_raw,
        Stores.working_copy(data),
        create_working_folder(spark, "incremental"),
    )
    for offset in sorted(schedule):
        job.run(data.profile_changes, data.jobs_clean, run_time + offset)
    return job.sends()


def upsert_matched_jobs(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_TIME
) -> DataFrame:
    """Upsert a run's due pairs and return the stored matches. User notes and all other rows are preserved."""
    run = _stage_run(Inputs(spark, data_dir), run_time)
    run.quarantine_unstorable()
    run.store_matches()
    return run.stores.matches.read()


def append_history(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_TIME
) -> DataFrame:
    """Append a row for each match sent by a run and return the notification log."""
    run = _stage_run(Inputs(spark, data_dir), run_time)
    run.log_sends()
    return run.stores.history.read()


def _stage_run(data: Inputs, run_time: datetime) -> cycle.Run:
    run = cycle.Run.at(Stores.working_copy(data), run_time)
    run.stage(data.matches(), run_time)
    return run
