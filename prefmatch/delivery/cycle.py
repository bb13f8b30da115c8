"""The scheduled job: match users to jobs, hold back recent sends, store the matches and log the sends.

The two stores share no transaction, and the log is both input and output. So a run first saves its due rows
in the outbox, and both stores are written from there under the run's label. However often a run is stopped
and started again, each store gets exactly those rows, exactly once.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from prefmatch.delivery.documents import validate_profiles
from prefmatch.delivery.stores import (
    Stores,
    build_history_records,
    build_matched_job_records,
)
from prefmatch.functions.times import in_utc, timestamp_literal
from prefmatch.matching.cooldown import COOLDOWNS, Cooldowns, due_matches
from prefmatch.matching.strict import match_distinct_jobs
from prefmatch.operators.joins import (
    filter_by_values,
    fits_broadcast,
    is_estimated_small,
)
from prefmatch.operators.layout import get_shuffle_task_count
from prefmatch.operators.totals import sum_by_keys, build_dimension_grid
from prefmatch.sources import schemas
from prefmatch.sources.buckets import materialize_bucketed
from prefmatch.sources.folders import materialize
from prefmatch.sources.readers import scan
from prefmatch.sources.tables import CHANGE, INSERTED, UPDATED
from prefmatch.vocabulary import PAIR_KEYS, STATUSES


class CycleFailed(RuntimeError):
    """Raised when a run fails. Retrying it or starting the next run completes any pending writes."""

    def __init__(self, label: str, step: str):
        super().__init__(f"Run {label} failed to {step}.")
        self.label = label
        self.step = step


class Run:
    """A single run of the matching cycle. Each step is idempotent and is a no-op once completed."""

    def __init__(self, stores: Stores, label: str):
        self.stores = stores
        self.label = label
        self._job_ids: DataFrame | None = None

    @classmethod
    def at(cls, stores: Stores, run_time: datetime) -> "Run":
        """Create a run whose label is its UTC timestamp."""
        return cls(stores, f"{in_utc(run_time):%Y%m%dT%H%M%S-%f}")

    @classmethod
    def unlogged(cls, stores: Stores) -> "Run | None":
        """Return the latest staged run if it has no history records (it was interrupted or had nothing to send)."""
        label = stores.outbox.last_label()
        return cls(stores, label) if label and not stores.history.has(label) else None

    def is_staged(self) -> bool:
        return self.stores.outbox.has(self.label)

    def admit(self, users_raw: DataFrame) -> DataFrame:
        """Return the preferences of eligible users and quarantine profiles with invalid bounds."""
        with self.step("read the profiles"):
            return validate_profiles(
                users_raw, self.stores.rejected_profiles, self.label
            )

    def confine_to(self, jobs: DataFrame) -> None:
        """Declare that the run matches only these jobs, to avoid shuffling either store's rows for other jobs."""
        job_ids = jobs.select("job_id").distinct()
        self._job_ids = job_ids if fits_broadcast(job_ids) else None

    def stage(
        self, matches: DataFrame, run_time: datetime, cooldowns: Cooldowns = COOLDOWNS
    ) -> None:
        """Write due matches to the outbox, first completing the previous run so its sends count toward cooldowns.

        Joining to a large history table requires a shuffle on the user-job key. The output is bucketed on the
        same key so later steps avoid another shuffle.
        """
        if (
            previous_run := Run.unlogged(self.stores)
        ) and previous_run.label != self.label:
            previous_run.deliver()
        with self.step("find the due matches"):
            sends = self.stores.read_sends(self.stores.history)
            num_buckets = (
                0
                if is_estimated_small(sends)
                else get_shuffle_task_count(sends.sparkSession)
            )
            partitioned = (
                matches.repartition(num_buckets, *PAIR_KEYS) if num_buckets else matches
            )
            due_df = due_matches(
                partitioned,
                filter_by_values(sends, self._job_ids),
                in_utc(run_time).date(),
                cooldowns,
            )
            self.stores.outbox.append(
                due_df.withColumn("run_time", timestamp_literal(run_time)),
                self.label,
                num_buckets,
            )

    def deliver(self) -> None:
        """Write the staged rows to the stores. History is written last because it marks the run as complete."""
        self.quarantine_unstorable()
        self.store_matches()
        self.log_sends()

    def quarantine_unstorable(self) -> None:
        with self.step("quarantine the matches without a job id"):
            if self._counts.rejected:
                self.stores.rejected_matches.append(
                    self._due.filter(F.isnull("job_id")), self.label
                )

    def store_matches(self) -> None:
        with self.step("store the matches"):
            if self._counts.synced:
                self.stores.matches.merge(
                    build_matched_job_records(self.sendable), self.label, self._job_ids
                )

    def log_sends(self) -> None:
        with self.step("log the sends"):
            if self._counts.synced:
                self.stores.history.append(
                    build_history_records(self.sendable), self.label
                )

    def report(self) -> DataFrame:
        """Return a single row with the run's write counts and the row counts read back from both stores."""
        changes = self.stores.matches.written(self.label)
        store_counts = sum_by_keys(
            [],
            changes.select(
                *(
                    (F.col(CHANGE) == kind).cast("int").alias(kind)
                    for kind in (INSERTED, UPDATED)
                )
            ),
            self.stores.matches.stored_keys().select(F.lit(1).alias("stored_rows")),
            self.stores.history.read().select(F.lit(1).alias("history_rows")),
        )
        count_cols = (
            F.lit(self._counts[name]).cast("bigint").alias(name)
            for name in ("synced", "rejected")
        )
        return store_counts.select(
            F.lit(self._counts.outcome).alias("outcome"), *count_cols, "*"
        )

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Wrap any exception in the block in a ``CycleFailed`` identifying this run and step."""
        try:
            yield
        except Exception as error:
            raise CycleFailed(self.label, name) from error

    @property
    def sendable(self) -> DataFrame:
        """Staged rows with a non-null job ID, which are written to both stores."""
        return self._due.filter(F.isnotnull("job_id"))

    @property
    def _due(self) -> DataFrame:
        return self.stores.outbox.written(self.label)

    @cached_property
    def _counts(self) -> Row:
        return summarize_run(self._due).first()


def summarize_run(due_df: DataFrame) -> DataFrame:
    """Return a single row with the outcome and the ``synced`` and ``rejected`` (null job ID) row counts."""
    counts = due_df.agg(
        F.count("job_id").alias("synced"),
        F.count_if(F.isnull("job_id")).alias("rejected"),
    )
    return counts.select(
        F.when(F.col("synced") > 0, "synced").otherwise("empty").alias("outcome"), "*"
    )


def run_cycle(
    spark: SparkSession,
    users_path: str,
    jobs_path: str,
    stores: Stores,
    run_time: datetime,
    cooldowns: Cooldowns = COOLDOWNS,
    file_format: str = "parquet",
) -> DataFrame:
    """Run the cycle once and return its report. Raises ``CycleFailed`` if a read or write fails.

    ``run_time`` identifies the run, so calling again with the same value resumes it instead of starting a new one.
    """
    run = Run.at(stores, run_time)
    if not run.is_staged():
        with run.step("open the inputs"):
            users_raw = scan(spark, users_path, schemas.USERS_RAW, file_format)
            jobs_clean = scan(spark, jobs_path, schemas.JOBS_CLEAN, file_format)
        preferences = run.admit(users_raw)
        with run.step("match the users"):
            matches = match_distinct_jobs(preferences, jobs_clean)
        run.stage(matches, run_time, cooldowns)
    run.deliver()
    return run.report()


def run_schedule(
    users_raw: DataFrame,
    jobs_clean: DataFrame,
    stores: Stores,
    run_times: Sequence[datetime],
    cooldowns: Cooldowns = COOLDOWNS,
) -> DataFrame:
    """Run one cycle per run time, in chronological order, against the same stores with fixed users and jobs.

    Matches are computed once; only cooldown filtering differs between runs. Returns, per run and user status,
    the number of ``synced`` rows and how many of those belong to a user-job pair's first send (``first_time``).
    """
    run_times = sorted(set(map(in_utc, run_times)))
    runs = [Run.at(stores, run_time) for run_time in run_times]
    prior_history = stores.history.before(*(run.label for run in runs)).read()
    spark = users_raw.sparkSession
    matches = match_distinct_jobs(runs[0].admit(users_raw), jobs_clean)
    if is_estimated_small(prior_history):
        matches = materialize(matches, "matches")
    else:
        matches = materialize_bucketed(
            matches, "matches", PAIR_KEYS, get_shuffle_task_count(spark)
        )
    for run, run_time in zip(runs, run_times):
        run.stage(matches, run_time, cooldowns)
        run.deliver()

    keys = ["run_time", "status"]
    sends = reduce(DataFrame.union, (run.sendable for run in runs))
    prior_pairs = (
        prior_history.dropna(subset="sent_timestamp").select(*PAIR_KEYS).distinct()
    )
    is_first = F.col("run_time") == F.min("run_time").over(
        Window.partitionBy(*PAIR_KEYS)
    )
    return sum_by_keys(
        keys,
        sends.select(*keys, F.lit(1).alias("synced")),
        sends.join(prior_pairs, list(PAIR_KEYS), "left_anti").select(
            *keys, is_first.cast("int").alias("first_time")
        ),
        build_dimension_grid(spark, run_time=run_times, status=STATUSES),
    )
