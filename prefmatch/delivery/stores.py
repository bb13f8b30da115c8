"""Output tables and record builders for the matching cycle."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prefmatch.sources import schemas
from prefmatch.sources.folders import create_working_folder
from prefmatch.sources.readers import Dataset, history_store, match_store
from prefmatch.sources.schemas import TEXT, TIME
from prefmatch.sources.tables import KeyedTable, Table
from prefmatch.vocabulary import PAIR_KEYS, UNREAD

DUE_ROWS_SCHEMA = schemas.columns(
    user_id=TEXT, job_id=TEXT, job_title=TEXT, job_url=TEXT, status=TEXT, run_time=TIME
)
REJECTED_PROFILES_SCHEMA = schemas.columns(schemas.USERS_RAW, verdict=TEXT)


@dataclass(frozen=True)
class Stores:
    """The match and history stores, plus the outbox and quarantine tables written by each run.

    ``read_sends`` reads the history for a run. It may omit rows but must return the latest for each user-job pair.
    """

    matches: KeyedTable
    history: Table
    outbox: Table
    rejected_matches: Table
    rejected_profiles: Table
    rejected_sends: Table
    read_sends: Callable[[Table], DataFrame] = Table.read

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        matches_folder: str,
        history_folder: str,
        runs_folder: str,
        matches_seed: DataFrame | None = None,
        history_seed: DataFrame | None = None,
    ) -> "Stores":
        """Open the stores in the given directories. A missing directory is treated as an empty store."""
        return cls(
            matches=match_store(
                spark, matches_folder, matches_seed
            ).with_stored_columns(),
            history=history_store(spark, history_folder, history_seed),
            outbox=Table(
                spark, f"{runs_folder}/outbox", DUE_ROWS_SCHEMA, bucket_keys=PAIR_KEYS
            ),
            rejected_matches=Table(
                spark, f"{runs_folder}/rejected_matches", DUE_ROWS_SCHEMA
            ),
            rejected_profiles=Table(
                spark, f"{runs_folder}/rejected_profiles", REJECTED_PROFILES_SCHEMA
            ),
            rejected_sends=Table(
                spark, f"{runs_folder}/rejected_sends", schemas.LEGACY_HISTORY
            ),
        )

    @classmethod
    def within(cls, data: Dataset) -> "Stores":
        """Open the stores in the data directory, so writes are visible to queries on that dataset."""
        return cls.at(
            data.spark,
            data.path("matched_jobs"),
            data.path("match_history"),
            f"{data.folder}/runs",
        )

    @classmethod
    def working_copy(cls, data: Dataset) -> "Stores":
        """Create stores in a working directory, seeded from the dataset. The originals are not modified."""
        folder = create_working_folder(data.spark, "stores")
        matches_path, history_path, runs_path = (
            f"{folder}/{name}" for name in ("matched_jobs", "match_history", "runs")
        )
        return cls.at(
            data.spark,
            matches_path,
            history_path,
            runs_path,
            data.matched_jobs,
            data.match_history,
        )

    def delivered(self) -> DataFrame:
        """Return the stored match and the number of appended history rows for each user-job pair sent by a run."""
        history_counts = (
            self.history.appended()
            .groupBy(*PAIR_KEYS)
            .agg(F.count("*").alias("history_added"))
        )
        stored_matches = self.matches.look_up(
            history_counts, ["status", "matched_timestamp", "title", "url"]
        )
        return stored_matches.withColumnRenamed("status", "stored_status").select(
            *PAIR_KEYS,
            "stored_status",
            "matched_timestamp",
            "title",
            "url",
            "history_added",
        )


def preferred_listing() -> Column:
    """Resolve conflicting listings by taking the maximum (``job_title``, ``job_url``), so both come from one row."""
    return F.max(F.struct("job_title", "job_url")).alias("listing")


def build_matched_job_records(due_df: DataFrame) -> DataFrame:
    """Build one match record per due user-job pair, reset to unread and with the job's current title and URL."""
    return (
        due_df.groupBy(*PAIR_KEYS, "run_time")
        .agg(preferred_listing())
        .select(
            *PAIR_KEYS,
            F.lit(UNREAD).alias("status"),
            F.col("listing.job_title").alias("title"),
            F.col("listing.job_url").alias("url"),
            F.col("run_time").alias("matched_timestamp"),
        )
    )


def build_history_records(due_df: DataFrame) -> DataFrame:
    """Build one history record per due row. A user-job pair that is due under two titles is logged twice."""
    return due_df.select(*PAIR_KEYS, F.col("run_time").alias("sent_timestamp"))
