"""Streaming jobs that match incoming postings, profile changes and pair check requests."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.delivery.cycle import Run
from prefmatch.delivery.documents import DocumentSnapshot, get_live_documents
from prefmatch.delivery.stores import Stores, preferred_listing
from prefmatch.functions.times import utc_hour
from prefmatch.matching import lenient, strict
from prefmatch.matching.checks import PairChecker
from prefmatch.matching.cooldown import COOLDOWNS, Cooldowns
from prefmatch.matching.postings import rename_job_list_columns, normalize_jobs
from prefmatch.matching.profiles import stated_preferences, user_preferences
from prefmatch.matching.taxonomy import Taxonomy
from prefmatch.operators.joins import lookup
from prefmatch.operators.user_index import UserIndex
from prefmatch.sources import schemas
from prefmatch.sources.folders import materialize
from prefmatch.sources.schemas import NUMBER, TEXT, TIME
from prefmatch.sources.tables import KeyedTable, AggregateTable, Table
from prefmatch.streaming.job import StreamJob
from prefmatch.vocabulary import PAIR_KEYS

# Maximum number of IDs to look up with an IN filter, which enables data skipping on a sorted table.
SMALL_BATCH_THRESHOLD = 1000


class CycleStream(StreamJob):
    """Runs the matching cycle on each micro-batch of cleaned jobs. The notification log prevents duplicate sends.

    Profiles are loaded, and invalid ones quarantined, once at initialization. Only incoming jobs are
    matched, so changed profiles and expired cooldowns still require the scheduled cycle.
    """

    reads = (schemas.JOBS_CLEAN,)

    def __init__(
        self,
        users_raw: DataFrame,
        stores: Stores,
        folder: str,
        clock: Callable[[], datetime] = partial(datetime.now, UTC),
        cooldowns: Cooldowns = COOLDOWNS,
    ):
        super().__init__(users_raw.sparkSession, folder)
        self.stores = stores
        self.clock = clock
        self.cooldowns = cooldowns
        self._users = UserIndex(
            Run.at(stores, clock()).admit(users_raw), strict.LOCATION
        )

    def process(self, batch: DataFrame, label: str) -> None:
        run = Run(self.stores, label)
        if not run.is_staged():
            run.confine_to(batch)
            preferences = self._users.candidates(rename_job_list_columns(batch))
            run.stage(
                strict.match_distinct_jobs(preferences, batch),
                self.clock(),
                self.cooldowns,
            )
        run.deliver()

    def result(self) -> DataFrame:
        return self.stores.delivered()


class LenientMatchStream(StreamJob):
    """Matches incoming raw postings and emits each user-job pair once, even if a posting is redelivered."""

    reads = (schemas.JOBS_RAW,)

    def __init__(self, users_raw: DataFrame, taxonomy: Taxonomy, folder: str):
        super().__init__(users_raw.sparkSession, folder)
        self._users = UserIndex(
            materialize(stated_preferences(users_raw), "profiles"), lenient.LOCATION
        )
        self._taxonomy = taxonomy
        schema = schemas.columns(
            user_id=TEXT, job_id=TEXT, job_title=TEXT, job_url=TEXT
        )
        self.matches = Table(self.spark, f"{folder}/matches", schema, order=["job_id"])
        self.matched_postings = Table(
            self.spark,
            f"{folder}/postings",
            schemas.columns(job_id=TEXT),
            order=["job_id"],
        )

    def process(self, batch: DataFrame, label: str) -> None:
        postings = normalize_jobs(batch.dropna(subset="source_url"), self._taxonomy)
        profiles = self._users.candidates(rename_job_list_columns(postings))
        pairs = (
            lenient.match_distinct_postings(profiles, postings)
            .groupBy(*PAIR_KEYS)
            .agg(preferred_listing())
        )
        new_pairs = pairs.join(
            self._emitted_before(batch), list(PAIR_KEYS), "left_anti"
        )
        self.matches.append(new_pairs.select(*PAIR_KEYS, "listing.*"), label)
        self.matched_postings.append(
            self.matches.written(label).select("job_id").distinct(), label
        )

    def _emitted_before(self, batch: DataFrame) -> DataFrame:
        """Read existing matches only for the batch's previously matched postings, as no others can yield duplicates."""
        batch_job_ids = batch.select(F.col("source_url").alias("job_id"))
        previously_matched = (
            self.matched_postings.read()
            .join(batch_job_ids, "job_id", "left_semi")
            .distinct()
        )
        job_ids = [
            row.job_id for row in previously_matched.take(SMALL_BATCH_THRESHOLD + 1)
        ]
        if len(job_ids) > SMALL_BATCH_THRESHOLD:
            return lookup(
                self.matches.read(), previously_matched, ["job_id"], "left_semi"
            )
        return self.matches.read().filter(F.col("job_id").isin(job_ids))

    def result(self) -> DataFrame:
        return self.matches.read()


class ProfileMatchStream(StreamJob):
    """Maintains users' strict matches from profile changes, handling late, duplicate and out-of-order events."""

    reads = (schemas.PROFILE_CHANGES,)

    def __init__(self, jobs_clean: DataFrame, folder: str):
        super().__init__(jobs_clean.sparkSession, folder)
        self._jobs = jobs_clean.dropna(subset="job_id")
        self.documents = DocumentSnapshot(self.spark, f"{folder}/documents")
        schema = schemas.columns(user_id=TEXT, job_id=TEXT, status=TEXT)
        self.matches = KeyedTable(
            self.spark,
            f"{folder}/matches",
            schema,
            keys=["user_id"],
            one_row_per_key=False,
        )

    def process(self, batch: DataFrame, label: str) -> None:
        changed_docs = self.documents.apply(batch, label)
        matches = strict.match_distinct_jobs(
            user_preferences(get_live_documents(changed_docs)), self._jobs
        )
        changed_users = changed_docs.select(F.col("document_id").alias("user_id"))
        self.matches.replace(
            matches.select(*PAIR_KEYS, "status").distinct(),
            label,
            clearing=changed_users,
        )

    def result(self) -> DataFrame:
        return self.matches.read()


class CheckFunnelStream(StreamJob):
    """Evaluates user-posting check requests and counts the outcomes by request hour."""

    reads = (schemas.PAIR_CHECKS,)

    def __init__(
        self, users_raw: DataFrame, jobs_raw: DataFrame, taxonomy: Taxonomy, folder: str
    ):
        super().__init__(users_raw.sparkSession, folder)
        self._checker = PairChecker(
            stated_preferences(users_raw), normalize_jobs(jobs_raw, taxonomy)
        )
        answer_schema = schemas.columns(schemas.PAIR_CHECKS, outcome=TEXT)
        self.answers = Table(
            self.spark, f"{folder}/answers", answer_schema, order=["asked_at"]
        )
        self.hourly = AggregateTable(
            self.spark,
            f"{folder}/hourly",
            schemas.columns(hour_start=TIME, outcome=TEXT, checks=NUMBER),
            keys=["hour_start", "outcome"],
            combine={"checks": F.sum},
        )

    def process(self, batch: DataFrame, label: str) -> None:
        self.answers.append(self._checker.outcomes(batch), label)
        hourly_columns = {"hour_start": utc_hour(F.col("asked_at")), "checks": F.lit(1)}
        self.hourly.merge(
            self.answers.written(label).withColumns(hourly_columns), label
        )

    def result(self) -> DataFrame:
        return self.hourly.read()
