"""Impact analysis for switching from the strict rules to the lenient rules.

The two rule sets use different job ids, so jobs are compared by application URL.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.matching.cooldown import COOLDOWNS, Cooldowns, is_due
from prefmatch.matching.lenient import match_distinct_postings
from prefmatch.matching.strict import match_distinct_jobs
from prefmatch.operators.joins import skew_aware_join, lookup
from prefmatch.sources.folders import materialize
from prefmatch.vocabulary import PAIR_KEYS

# For a job id with at most this many URLs, the send history is simply replicated to each URL.
MAX_URLS_PER_JOB = 8


def lenient_due_matches(
    matches: DataFrame,
    jobs_clean: DataFrame,
    history: DataFrame,
    as_of: date,
    cooldowns: Cooldowns = COOLDOWNS,
) -> DataFrame:
    """Return the distinct lenient matches that are due, based on the sends of all cleaned jobs with the same URL."""
    with_last_sent = _join_last_sent_by_url("job_url", matches, jobs_clean, history)
    return (
        with_last_sent.filter(is_due(as_of, cooldowns))
        .select(*matches.columns)
        .distinct()
    )


def deduplicate_due_matches_by_group(
    profiles: DataFrame,
    postings: DataFrame,
    groups: DataFrame,
    jobs_clean: DataFrame,
    history: DataFrame,
    as_of: date,
    cooldowns: Cooldowns = COOLDOWNS,
) -> DataFrame:
    """Return the due lenient matches, deduplicated to one row per user and repost group (see ``group_reposts``).

    A send for any URL in a group puts the whole group in cooldown, whether or not that posting matches the user.
    The ``postings`` column counts the group's matching source URLs, and the smallest one represents the group.
    Postings without a source URL have no group and are dropped. Groups are joined before matching, while there
    is still only one row per posting.
    """
    group_ids = groups.select(F.col("source_url").alias("job_id"), "group_id")
    grouped_postings = materialize(
        lookup(postings, group_ids, ["job_id"], "inner"), "grouped-postings"
    )
    # Postings with the same application URL belong to the same group, so this has one row per URL.
    url_groups = (
        grouped_postings.filter(F.col("job_url") != "")
        .select("job_url", "group_id")
        .distinct()
    )
    display_cols = ("job_id", "job_title", "job_url", "status")
    # Without the repartition, the distinct count would shuffle the matches by source URL and then again by group.
    deduplicated = (
        match_distinct_postings(profiles, grouped_postings, "group_id")
        .repartition("user_id", "group_id")
        .groupBy("user_id", "group_id")
        .agg(
            F.min(F.struct(*display_cols)).alias("shown"),
            F.count_distinct("job_id").alias("postings"),
        )
        .select("user_id", "group_id", "shown.*", "postings")
    )
    grouped_jobs = lookup(jobs_clean, url_groups, ["job_url"], "inner")
    return _join_last_sent_by_url(
        "group_id", deduplicated, grouped_jobs, history
    ).filter(is_due(as_of, cooldowns))


def rule_set_disagreement(
    preferences: DataFrame,
    jobs_clean: DataFrame,
    profiles: DataFrame,
    postings: DataFrame,
) -> DataFrame:
    """Return the user-URL pairs matched by only one rule set, limited to URLs present in both job tables."""
    urls = (
        jobs_clean.select("job_url")
        .distinct()
        .join(postings.select("job_url").distinct(), "job_url")
    )
    shared_urls = materialize(urls.filter(F.col("job_url") != ""), "shared-addresses")
    strict = match_distinct_jobs(
        preferences, lookup(jobs_clean, shared_urls, ["job_url"], "left_semi")
    )
    lenient = match_distinct_postings(
        profiles, lookup(postings, shared_urls, ["job_url"], "left_semi")
    )
    return (
        strict.select("user_id", "job_url", F.lit(True).alias("is_strict"))
        .union(lenient.select("user_id", "job_url", F.lit(False)))
        .groupBy("user_id", "job_url")
        .agg(
            F.bool_or("is_strict").alias("strict"),
            F.bool_or(~F.col("is_strict")).alias("lenient"),
        )
        .filter(F.col("strict") != F.col("lenient"))
        .select(
            "user_id",
            "job_url",
            F.when(F.col("strict"), "strict").otherwise("lenient").alias("matched_by"),
        )
    )


def _join_last_sent_by_url(
    key_col: str, matches: DataFrame, jobs: DataFrame, history: DataFrame
) -> DataFrame:
    """Add ``last_sent``: the user's latest send of any job with the same ``key_col`` (URL or group id) as the match.

    Each link between a job id and a key is joined in the direction with the lower fan-out. Usually the id's sends
    are replicated to its keys. For an id with many keys that would blow up the send history, so the matches for
    those keys look up the id's sends instead.
    """
    links = materialize(_build_job_url_links(jobs, key_col), "address-links")
    regular_links, skewed_links = (
        links.filter(F.col("crowded") == flag).drop("crowded") for flag in (False, True)
    )
    sends = history.filter(F.isnotnull("sent_timestamp"))
    sends_by_key = lookup(sends, regular_links, ["job_id"], "inner")
    if not skewed_links.isEmpty():
        matches = materialize(matches, "lenient-matches")
        lookup_pairs = skew_aware_join(
            matches.select("user_id", key_col).distinct(), skewed_links, [key_col]
        )
        latest_sends = sends.groupBy(*PAIR_KEYS).agg(
            F.max("sent_timestamp").alias("sent_timestamp")
        )
        sends_by_key = sends_by_key.unionByName(
            lookup_pairs.join(latest_sends, list(PAIR_KEYS))
        )

    last_sent = sends_by_key.groupBy("user_id", key_col).agg(
        F.max("sent_timestamp").alias("last_sent")
    )
    return matches.join(last_sent, ["user_id", key_col], "left")


def _build_job_url_links(jobs: DataFrame, key_col: str) -> DataFrame:
    """Return the distinct pairs of ``job_id`` and ``key_col``.

    A pair is ``crowded`` if its job id's fan-out exceeds both ``MAX_URLS_PER_JOB`` and its key's fan-out.
    """
    links = (
        jobs.filter(F.isnotnull("job_id") & (F.col(key_col) != ""))
        .select("job_id", key_col)
        .distinct()
    )
    with_counts = links
    for group_col, count_col in (("job_id", "addresses"), (key_col, "ids")):
        hot_keys = (
            links.groupBy(group_col)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > MAX_URLS_PER_JOB)
        )
        with_counts = lookup(with_counts, hot_keys, [group_col]).fillna({count_col: 0})
    return with_counts.select(
        "job_id", key_col, (F.col("addresses") > F.col("ids")).alias("crowded")
    )
