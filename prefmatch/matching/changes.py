"""Process the profile change log and compute its effect on user documents and their matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.matching.profiles import user_preferences
from prefmatch.matching.strict import match_distinct_jobs
from prefmatch.vocabulary import PAIR_KEYS

DELETE = "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per document, by timestamp then id. Non-delete changes replace the whole document."""
    deleted = (F.col("change_type") == DELETE).alias("deleted")
    latest = F.max(F.struct("changed_at", "change_id", deleted, "data")).alias("latest")
    return changes.groupBy("document_id").agg(latest).select("document_id", "latest.*")


def drop_stale_changes(latest_changes: DataFrame, stored_docs: DataFrame) -> DataFrame:
    """Keep only changes newer than the stored document version, so late-arriving changes can't overwrite it."""
    versions = stored_docs.join(latest_changes, "document_id", "left_semi").select(
        "document_id", F.struct("changed_at", "change_id").alias("stored_version")
    )
    is_newer = F.isnull("stored_version") | (
        F.struct("changed_at", "change_id") > F.col("stored_version")
    )
    return (
        latest_changes.join(versions, "document_id", "left")
        .filter(is_newer)
        .drop("stored_version")
    )


def rematch_changed_profiles(
    users_raw: DataFrame, changes: DataFrame, jobs_clean: DataFrame
) -> DataFrame:
    """Return the strict matches that users gain or lose as a result of the changes.

    Only changed users are rematched. Their old and new documents are matched in a single pass over the jobs.
    """
    before = user_preferences(
        users_raw.join(
            changes.select("document_id").distinct(), "document_id", "left_semi"
        )
    )
    after = user_preferences(get_latest_changes(changes).filter(~F.col("deleted")))
    versions = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    matches = match_distinct_jobs(
        versions, jobs_clean.filter(F.isnotnull("job_id")), "is_after"
    )
    return (
        matches.groupBy(*PAIR_KEYS)
        .agg(
            F.bool_or(~F.col("is_after")).alias("before"),
            F.bool_or("is_after").alias("after"),
        )
        .filter(F.col("before") != F.col("after"))
        .select(
            *PAIR_KEYS,
            F.when(F.col("after"), "gained").otherwise("lost").alias("effect")
        )
    )
