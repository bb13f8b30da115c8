"""Apply change log updates to user documents and validate them before matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefmatch.matching.changes import get_latest_changes, drop_stale_changes
from prefmatch.matching.profiles import (
    filter_valid_profiles,
    rejected_profiles,
    screen_profiles,
)
from prefmatch.sources import schemas
from prefmatch.sources.folders import materialize
from prefmatch.sources.schemas import FLAG, NUMBER, TIME
from prefmatch.sources.tables import KeyedTable, Table

VERSIONED_DOCUMENTS_SCHEMA = schemas.columns(
    schemas.USERS_RAW, changed_at=TIME, change_id=NUMBER, deleted=FLAG
)


def validate_profiles(users_raw: DataFrame, quarantine: Table, label: str) -> DataFrame:
    """Quarantine malformed documents and profiles with invalid bounds, and return the valid users' preferences.

    The parsed profiles are materialized so the quarantine write and all downstream reads share a single parse.
    """
    parsed_profiles = materialize(screen_profiles(users_raw), "profiles")
    quarantine.append(rejected_profiles(parsed_profiles), label)
    return filter_valid_profiles(parsed_profiles)


class DocumentSnapshot:
    """The latest version of each user document, with its change metadata.

    Deletes are retained as tombstones so a late-arriving older change cannot restore a deleted user.
    ``seed`` provides the initial documents, which any change overrides.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: DataFrame | None = None):
        self._versions = KeyedTable(
            spark, folder, VERSIONED_DOCUMENTS_SCHEMA, seed, keys=["document_id"]
        )

    def apply(self, changes: DataFrame, label: str) -> DataFrame:
        """Upsert a batch of changes, which may be out of order or duplicated, and return the applied versions."""
        applied_changes = self._versions.read().filter(F.isnotnull("changed_at"))
        self._versions.replace(
            drop_stale_changes(get_latest_changes(changes), applied_changes), label
        )
        return self._versions.written(label)

    def read(self) -> DataFrame:
        """Return the current documents. ``changed_at`` is null for unmodified seed documents."""
        return get_live_documents(self._versions.read())


def get_live_documents(versions: DataFrame) -> DataFrame:
    return versions.filter(~F.equal_null("deleted", F.lit(True))).select(
        "document_id", "data", "changed_at"
    )
