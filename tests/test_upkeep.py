"""Tests that repairs, migrations and profile changes are idempotent."""

from prefmatch.delivery.documents import DocumentSnapshot
from prefmatch.delivery.stores import Stores
from prefmatch.delivery.upkeep import migrate_legacy_history, repair_stored_matches
from prefmatch.plans.inputs import DEFAULT_TIME
from prefmatch.sources.readers import Dataset
from prefmatch.vocabulary import PAIR_KEYS
from tests.comparing import assert_same_rows


def test_repair_changes_only_returned_pairs(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    store = Stores.working_copy(data).matches
    repaired_df = repair_stored_matches(
        store, data.match_history, data.jobs_clean, DEFAULT_TIME, "first"
    )
    assert not repaired_df.isEmpty()
    assert_same_rows(
        store.read(),
        data.matched_jobs.join(repaired_df, list(PAIR_KEYS), "left_anti").union(
            repaired_df
        ),
    )
    assert repair_stored_matches(
        store, data.match_history, data.jobs_clean, DEFAULT_TIME, "second"
    ).isEmpty()


def test_migration_quarantines_null_job_ids_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    migrated_df = migrate_legacy_history(
        data.match_history, data.legacy_history, f"{tmp_path}/once", f"{tmp_path}/aside"
    )
    rerun_df = migrate_legacy_history(
        migrated_df, data.legacy_history, f"{tmp_path}/twice", f"{tmp_path}/aside_again"
    )
    assert_same_rows(rerun_df.drop("origin"), migrated_df.drop("origin"))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/aside"),
        data.legacy_history.filter("job_id IS NULL"),
    )


def test_profile_changes_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    bulk_snapshot, incremental_snapshot = (
        DocumentSnapshot(spark, f"{tmp_path}/{name}", data.users_raw)
        for name in ("once", "parts")
    )
    bulk_snapshot.apply(data.profile_changes, "all")
    incremental_snapshot.apply(data.profile_changes.filter("change_id >= 500"), "later")
    incremental_snapshot.apply(
        data.profile_changes.filter("change_id < 500"), "earlier"
    )
    assert incremental_snapshot.apply(data.profile_changes, "again").isEmpty()
    assert_same_rows(incremental_snapshot.read(), bulk_snapshot.read())
