"""Tests for erasing the data of users whose account no longer exists."""

from unittest.mock import patch

import pytest

from prefmatch.delivery import erasure
from prefmatch.delivery.erasure import (
    COUNTED_AS,
    ErasureVerificationError,
    erase_removed_users,
)
from prefmatch.delivery.stores import Stores
from prefmatch.sources import schemas
from prefmatch.sources.readers import Dataset
from tests import awkward
from tests.builders import at, make_df, write_tables
from tests.comparing import rows

EARLIER = at("2024-01-01")
LATER = at("2024-01-02")


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    """Match history with an extra partition column and a later append, without matched jobs or legacy history."""
    changes = [
        (1, "left", "delete", EARLIER),
        (3, "back", "delete", EARLIER),
        (2, "back", "create", LATER),
    ]
    data = Dataset(
        spark,
        write_tables(
            tmp_path,
            users_raw=[("left", "{}"), ("blank", None)],
            profile_changes=changes,
        ),
    )
    sends = [
        (user_id, "j", EARLIER, "mail")
        for user_id in ("left", "back", "blank", "stranger")
    ]
    history_df = make_df(
        spark, schemas.columns(schemas.MATCH_HISTORY, channel=schemas.TEXT), sends
    )
    history_df.write.partitionBy("channel").parquet(data.path("match_history"))
    appended_df = make_df(
        spark, schemas.MATCH_HISTORY, [("left", "j", None), ("back", "j", LATER)]
    )
    Stores.within(data).history.append(appended_df, "later")
    return data


def test_erasure_covers_all_appends_and_preserves_extra_columns(spark, data):
    receipts = erase_removed_users(data, f"{data.folder}/erased")
    assert rows(receipts) == {
        ("left", "deleted", 0, 2, 0): 1,
        ("stranger", "unknown", 0, 1, 0): 1,
    }
    assert rows(spark.read.parquet(f"{data.folder}/erased/match_history.parquet")) == {
        ("back", "j", EARLIER, "mail"): 1,
        ("back", "j", LATER, None): 1,
        ("blank", "j", EARLIER, "mail"): 1,
    }


@pytest.mark.parametrize("kept", ["user_id <> 'left'", "user_id = 'back'"])
def test_verification_fails_on_extra_or_missing_rows(data, kept):
    with patch.object(erasure, "lookup", lambda df, *_: df.filter(kept)), pytest.raises(
        ErasureVerificationError
    ):
        erase_removed_users(data, f"{data.folder}/erased")


def test_erasure_removes_rows_from_all_files_and_is_idempotent(
    spark, awkward_dir, tmp_path, without_broadcasts
):
    data = Dataset(spark, awkward_dir)
    erased = Dataset(spark, str(tmp_path))
    receipts = erase_removed_users(data, erased.folder).collect()
    removed_ids = {receipt.user_id for receipt in receipts}
    for name, count_col in COUNTED_AS.items():
        before, after = rows(getattr(data, name)), rows(
            spark.read.parquet(erased.path(name), recursiveFileLookup=True)
        )
        assert after == {
            row: count for row, count in before.items() if row[0] not in removed_ids
        }
        assert (
            sum(receipt[count_col] for receipt in receipts)
            == before.total() - after.total()
            > 0
        )

    write_tables(
        tmp_path,
        **{
            name: awkward.generate_tables()[name]
            for name in ("users_raw", "profile_changes")
        },
    )
    assert erase_removed_users(erased, f"{tmp_path}/again").isEmpty()
