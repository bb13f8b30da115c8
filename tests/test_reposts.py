"""Tests that due matches are deduplicated to one per user and repost group."""

from prefmatch.matching.switching import MAX_URLS_PER_JOB
from prefmatch.plans.matches import due_once_per_group
from tests.builders import at, job, posting, profile, write_tables
from tests.comparing import rows

LONG_AGO = at("2023-11-01")
RECENTLY = at("2024-01-30")


def collect_due_matches(spark, base_dir, postings: list[dict], jobs: list[dict]):
    data_dir = write_tables(
        base_dir,
        users_raw=[(user_id, profile()) for user_id in ("new", "told", "reminded")],
        jobs_raw=postings,
        jobs_clean=jobs,
        match_history=[("told", "j", RECENTLY), ("reminded", "j", LONG_AGO)],
    )
    return rows(
        due_once_per_group(spark, data_dir).select(
            "user_id", "group_id", "job_id", "postings", "last_sent"
        )
    )


def test_send_of_non_matching_posting_applies_cooldown_to_whole_group(spark, tmp_path):
    non_matching = [
        posting("a", url=url, locations="Oslo") for url in ("first", "second")
    ]
    reposts = [posting(page, url="second") for page in ("b", "b", "c", "", None)]
    assert collect_due_matches(
        spark, tmp_path, non_matching + reposts, [job(job_url="first")]
    ) == {
        ("new", "a", "b", 2, None): 1,
        ("reminded", "a", "b", 2, LONG_AGO): 1,
    }


def test_job_id_in_many_groups_applies_cooldown_to_each_group(
    spark, tmp_path, without_broadcasts
):
    pages = [f"p{i}" for i in range(2 * MAX_URLS_PER_JOB)]
    actual = collect_due_matches(
        spark,
        tmp_path,
        [posting(page, url=page) for page in pages],
        [job(job_url=page) for page in pages],
    )
    last_sent = {"new": None, "reminded": LONG_AGO}
    assert actual == {
        (user_id, page, page, 1, sent_at): 1
        for page in pages
        for user_id, sent_at in last_sent.items()
    }
