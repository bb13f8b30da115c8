"""Erase the data of users who no longer have an account. Regular runs never delete this data.

Stores retain previous writes, so soft-deleted rows would remain on disk. The tables are instead rewritten to new
files that never contain the removed users' rows. The original directories are not modified: their owner must
replace them with the new ones and delete them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import any_of
from prefmatch.matching.changes import get_latest_changes
from prefmatch.operators.joins import broadcast_if_small, lookup
from prefmatch.operators.totals import sum_by_keys
from prefmatch.sources import folders, schemas
from prefmatch.sources.readers import Dataset, history_store, match_store
from prefmatch.sources.tables import Table

# Erasure reasons: the user's latest change is a delete, or the user is in neither the documents nor the change log.
DELETED, UNKNOWN = "deleted", "unknown"

# Maps each table containing user data to its row count column in the erasure report.
COUNTED_AS = {
    "matched_jobs": "stored_rows",
    "match_history": "history_rows",
    "legacy_history": "legacy_rows",
}


class ErasureVerificationError(RuntimeError):
    """The rewritten tables contain a removed user or have wrong row counts for a retained user. Do not use them."""


def erase_removed_users(data: Dataset, target: str) -> DataFrame:
    """Copy the stored matches and both history tables to a new directory without removed users, and verify the result.

    Returns one report row per removed user who had data, with the ``reason`` and the number of rows erased from each
    table, including duplicates. Users with a malformed or incomplete document, or whose account was recreated after
    a delete, are retained. Retained rows keep all their columns. Missing tables are treated as empty.
    """
    tables = _read_tables(data)
    accounts = _get_account_states(data.users_raw, data.profile_changes)
    reason = (
        F.when(F.isnull("deleted"), UNKNOWN)
        .when(F.col("deleted"), DELETED)
        .alias("reason")
    )
    user_counts = _count_rows_per_user(tables).join(accounts, "user_id", "left")
    audit_df = folders.materialize(
        user_counts.select("user_id", reason, *COUNTED_AS.values()), "ledger"
    )
    erasure_report = audit_df.filter(F.isnotnull("reason"))

    removed_users = broadcast_if_small(erasure_report.select("user_id"))
    target_data = Dataset(data.spark, target)
    for name, df in tables.items():
        lookup(df, removed_users, ["user_id"], "left_anti").write.parquet(
            target_data.path(name)
        )
    _verify_row_counts(target_data, audit_df.filter(F.isnull("reason")))
    return erasure_report


def _read_tables(data: Dataset) -> dict[str, DataFrame]:
    stores = (
        match_store(data.spark, data.path("matched_jobs")),
        history_store(data.spark, data.path("match_history")),
        Table(
            data.spark,
            data.path("legacy_history"),
            schemas.LEGACY_HISTORY,
            required=schemas.LEGACY_HISTORY.names,
        ),
    )
    return dict(zip(COUNTED_AS, map(_read_with_all_columns, stores), strict=True))


def _read_with_all_columns(store: Table) -> DataFrame:
    if folders.is_file(store.spark, store.folder):
        return store.spark.read.parquet(store.folder)
    return store.with_stored_columns().read()


def _get_account_states(users_raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every past or present account ID with its current ``deleted`` flag, without reading document payloads."""
    latest_changes = get_latest_changes(changes.withColumn("data", F.lit(""))).select(
        "document_id", "deleted"
    )
    states = latest_changes.union(users_raw.select("document_id", F.lit(False)))
    return states.groupBy(F.col("document_id").alias("user_id")).agg(
        F.bool_or("deleted").alias("deleted")
    )


def _count_rows_per_user(tables: Mapping[str, DataFrame]) -> DataFrame:
    indicator_dfs = (
        df.select("user_id", F.lit(1).alias(COUNTED_AS[name]))
        for name, df in tables.items()
    )
    return sum_by_keys(["user_id"], *indicator_dfs)


def _verify_row_counts(target_data: Dataset, expected_counts: DataFrame) -> None:
    """Verify that each retained user's row count is unchanged in every table and that no other users have rows."""
    negated_counts = expected_counts.select(
        "user_id", *((-F.col(name)).alias(name) for name in COUNTED_AS.values())
    )
    count_diffs = sum_by_keys(
        ["user_id"], _count_rows_per_user(_read_tables(target_data)), negated_counts
    )
    if mismatch_count := count_diffs.filter(
        any_of(F.col(name) != 0 for name in COUNTED_AS.values())
    ).count():
        raise ErasureVerificationError(
            f"The tables in {target_data.folder} have too many or too few rows of {mismatch_count} users."
        )
