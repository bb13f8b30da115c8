"""Scheduled runs that maintain their inputs incrementally instead of reprocessing both logs each time.

The state kept between runs is each user's latest document, updated from the profile change log, and each pair's
latest send, updated from the notification log that the runs write. That log is read in full only once, at the start.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.delivery.cycle import Run
from prefmatch.delivery.documents import DocumentSnapshot
from prefmatch.delivery.stores import Stores
from prefmatch.functions.times import timestamp_literal
from prefmatch.matching.cooldown import COOLDOWNS, Cooldowns, join_history
from prefmatch.matching.strict import match_distinct_jobs
from prefmatch.operators.joins import prefilter_by_keys
from prefmatch.sources import schemas
from prefmatch.sources.folders import releasing_working_folders
from prefmatch.sources.schemas import TEXT, TIME
from prefmatch.sources.tables import Table
from prefmatch.streaming.monitoring import LastSentStream
from prefmatch.vocabulary import PAIR_KEYS

SEND_DECISION_SCHEMA = schemas.columns(
    run_time=TIME, user_id=TEXT, job_id=TEXT, status=TEXT, previous_sent=TIME
)


class IncrementalCycles:
    """Incremental matching cycles over the given stores, with state in one shared folder. Reuse the folder to resume.

    ``users_raw`` is the initial snapshot of the documents, before any changes are applied.
    """

    def __init__(
        self,
        users_raw: DataFrame,
        stores: Stores,
        folder: str,
        cooldowns: Cooldowns = COOLDOWNS,
    ):
        self.spark = users_raw.sparkSession
        self.documents = DocumentSnapshot(
            self.spark, f"{folder}/documents", seed=users_raw
        )
        self.last_sent = LastSentStream(self.spark, f"{folder}/sends")
        self.grounds = Table(
            self.spark, f"{folder}/grounds", SEND_DECISION_SCHEMA, order=["run_time"]
        )
        self.stores = replace(stores, read_sends=self.last_sent.read_sends)
        self.cooldowns = cooldowns

    def run(self, changes: DataFrame, jobs_clean: DataFrame, run_time: datetime) -> Run:
        """Apply the changes up to ``run_time`` and run the cycle. Raises ``CycleFailed`` if a step fails.

        Run times must be non-decreasing. Late and duplicate changes are allowed. After a failure, either a retry or
        the next run completes the staged work.
        """
        run = Run.at(self.stores, run_time)
        with releasing_working_folders(self.spark):
            if not run.is_staged():
                if pending_run := Run.unlogged(self.stores):
                    self._finish(pending_run)
                self._stage(run, changes, jobs_clean, run_time)
            self._finish(run)
        return run

    def sends(self) -> DataFrame:
        """Return each run's logged pairs, with the user's status at run time and the pair's previous send time."""
        logged_sends = self.stores.history.appended().withColumnRenamed(
            "sent_timestamp", "run_time"
        )
        send_counts = logged_sends.groupBy("run_time", *PAIR_KEYS).agg(
            F.count("*").alias("history_added")
        )
        return self.grounds.read().join(send_counts, ["run_time", *PAIR_KEYS])

    def _stage(
        self, run: Run, changes: DataFrame, jobs_clean: DataFrame, run_time: datetime
    ) -> None:
        with run.step("apply the profile changes"):
            self.documents.apply(
                changes.filter(F.col("changed_at") <= timestamp_literal(run_time)),
                run.label,
            )
        self._follow_log(run)
        preferences = run.admit(self.documents.read())
        with run.step("match the users"):
            matches = match_distinct_jobs(preferences, jobs_clean)
        run.stage(matches, run_time, self.cooldowns)

    def _finish(self, run: Run) -> None:
        """Record the send decisions, then deliver. Order matters: the last-sent table is updated after delivery."""
        with run.step("record the previous sends"):
            pairs = run.sendable.select("run_time", *PAIR_KEYS, "status").distinct()
            previous_sends = prefilter_by_keys(
                self.stores.read_sends(self.stores.history), pairs, PAIR_KEYS
            )
            self.grounds.append(
                join_history(pairs, previous_sends).toDF(*SEND_DECISION_SCHEMA.names),
                run.label,
            )
        run.deliver()
        self._follow_log(run)

    def _follow_log(self, run: Run) -> None:
        with run.step("follow the log"):
            self.last_sent.catch_up(self.stores.history)
