"""Store maintenance and export jobs. Results are written to a working folder and read back."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from prefmatch.delivery import erasure, exports, upkeep
from prefmatch.delivery.documents import DocumentSnapshot
from prefmatch.delivery.stores import Stores
from prefmatch.plans.inputs import DEFAULT_DATE, DEFAULT_TIME, Inputs
from prefmatch.sources.folders import create_working_folder


def apply_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all creates, updates and deletes from the change log and return the user document snapshot."""
    inputs = Inputs(spark, data_dir)
    snapshot = DocumentSnapshot(
        spark, create_working_folder(spark, "documents"), seed=inputs.users_raw
    )
    snapshot.apply(inputs.profile_changes, "changes")
    return snapshot.read()


def migrate_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy integer-keyed log into the notification log without duplicating sends present in both."""
    inputs = Inputs(spark, data_dir)
    folder = create_working_folder(spark, "migration")
    output_path = f"{folder}/history"
    quarantine_path = f"{folder}/quarantine"
    return upkeep.migrate_legacy_history(
        inputs.match_history, inputs.legacy_history, output_path, quarantine_path
    )


def compact_history(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Compact the log to the sends that can still suppress a notification, partitioned by date."""
    output_path = f"{create_working_folder(spark, 'compaction')}/history"
    return upkeep.compact_history(
        Inputs(spark, data_dir).match_history, as_of, output_path
    )


def repair_stored_matches(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_TIME
) -> DataFrame:
    """Backfill and return the matches whose send was logged but never written to the store."""
    inputs = Inputs(spark, data_dir)
    store = Stores.working_copy(inputs).matches
    return upkeep.repair_stored_matches(
        store, inputs.match_history, inputs.jobs_clean, run_time, "repair"
    )


def erase_removed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the stored matches and logged sends of users without an account, returning an audit record per user."""
    return erasure.erase_removed_users(
        Inputs(spark, data_dir), create_working_folder(spark, "erasure")
    )


def export_user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored matches as one nested JSON document per user, newest match first."""
    output_path = f"{create_working_folder(spark, 'export')}/users"
    return exports.export_user_matches(
        Inputs(spark, data_dir).matched_jobs, output_path
    )


def export_match_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored matches as paginated JSON, so documents stay small however many matches a user has."""
    output_path = f"{create_working_folder(spark, 'export')}/pages"
    return exports.export_match_pages(Inputs(spark, data_dir).matched_jobs, output_path)


def user_digests(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Build a digest of each user's top ten due jobs, ranking never-sent jobs first."""
    inputs = Inputs(spark, data_dir)
    return exports.build_user_digests(inputs.matches(), inputs.match_history, as_of)
