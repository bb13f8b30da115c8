"""Recommend open jobs that the matching rules miss, using collaborative filtering on user likes.

Pairwise user comparison would be quadratic, so MinHash assigns each user to a few cohorts (the ``circle`` column):
one per hash function, keyed by the liked job with the lowest hash. Each hash function puts two users in the same
cohort with probability equal to the Jaccard similarity of their likes. Each cohort ranks the jobs its members liked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.delivery.stores import preferred_listing
from prefmatch.matching.strict import match_distinct_jobs
from prefmatch.operators.joins import lookup
from prefmatch.operators.windows import top_n_per_group, with_row_number
from prefmatch.sources.folders import materialize
from prefmatch.vocabulary import LIKED, PAIR_KEYS

SUGGESTIONS = 10
HASH_FUNCTIONS = 8

# Smoothing term added to each cohort's size, so that very small cohorts don't get inflated scores.
DOUBT = 2

# Cohort rankings are joined to users in pages of this many jobs.
PAGE_SIZE = 32


def recommend_jobs(
    stored_matches: DataFrame,
    preferences: DataFrame,
    jobs_clean: DataFrame,
    limit: int = SUGGESTIONS,
) -> DataFrame:
    """Return the top open jobs for each active user, excluding their strict matches and stored matches.

    ``score`` is the highest smoothed share of members who liked the job across the user's cohorts, and
    ``because_of`` is the liked job that identifies that cohort.
    """
    preferences = materialize(preferences, "preferences")
    likes = stored_matches.filter(F.col("status").isin(*LIKED)).select(*PAIR_KEYS)
    listings = (
        jobs_clean.dropna(subset="job_id").groupBy("job_id").agg(preferred_listing())
    )
    known_pairs = stored_matches.select(*PAIR_KEYS).union(
        match_distinct_jobs(preferences, jobs_clean).select(*PAIR_KEYS)
    )

    recommendations = get_top_recommendations(
        likes, listings.select("job_id"), known_pairs, limit
    )
    active_user_recommendations = recommendations.join(
        preferences, "user_id", "left_semi"
    )
    return lookup(active_user_recommendations, listings, ["job_id"], "inner").select(
        "user_id", "slot", "job_id", "listing.*", "score", "because_of"
    )


def get_top_recommendations(
    likes: DataFrame,
    open_jobs: DataFrame,
    known_pairs: DataFrame,
    limit: int = SUGGESTIONS,
) -> DataFrame:
    """Return the ``limit`` highest-scoring open jobs for each user with likes, excluding ``known_pairs``.

    For a user with n known jobs, the top results are within the first ``limit`` + n of each cohort's ranking.
    Reading only that far gives the same result as a full scan, even when a cohort contains a third of all users.
    """
    members = materialize(_get_cohort_members(likes), "circle-members")
    ranking = _rank_jobs_by_cohort(
        members, lookup(likes, open_jobs, ["job_id"], "left_semi")
    )
    known_pairs = materialize(known_pairs.distinct(), "known-pairs")

    known_counts = known_pairs.groupBy("user_id").agg(F.count("*").alias("known_jobs"))
    ranked_counts = ranking.groupBy("circle").agg(F.count("*").alias("ranked_jobs"))
    max_rank = F.least(limit + F.coalesce("known_jobs", F.lit(0)), "ranked_jobs")
    page_requests = lookup(
        lookup(members, known_counts, ["user_id"]), ranked_counts, ["circle"], "inner"
    ).select(
        "user_id",
        "circle",
        F.explode(F.sequence(F.lit(1), F.ceil(max_rank / PAGE_SIZE))).alias("page"),
    )
    candidates = (
        lookup(
            page_requests,
            ranking.withColumn("page", F.ceil(F.col("place") / PAGE_SIZE)),
            ["circle", "page"],
            "inner",
        )
        .join(known_pairs, list(PAIR_KEYS), "left_anti")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max(F.struct("score", F.col("circle").alias("because_of"))).alias("best")
        )
        .select(*PAIR_KEYS, "best.*")
    )
    return top_n_per_group(
        candidates, ["user_id"], [F.desc("score")], "job_id", limit
    ).drop("group_size")


def _get_cohort_members(likes: DataFrame) -> DataFrame:
    minhash_job_ids = (
        F.min_by("job_id", F.xxhash64(F.lit(seed), "job_id"))
        for seed in range(HASH_FUNCTIONS)
    )
    user_cohorts = likes.groupBy("user_id").agg(
        F.array_distinct(F.array(*minhash_job_ids)).alias("circles")
    )
    return user_cohorts.select("user_id", F.explode("circles").alias("circle"))


def _rank_jobs_by_cohort(members: DataFrame, open_job_likes: DataFrame) -> DataFrame:
    cohort_sizes = members.groupBy("circle").agg(F.count("*").alias("members"))
    like_counts = (
        lookup(open_job_likes, members, ["user_id"], "inner")
        .groupBy("circle", "job_id")
        .count()
    )
    score = F.col("count") / (F.col("members") + DOUBT)
    scored = lookup(like_counts, cohort_sizes, ["circle"], "inner").select(
        "circle", "job_id", score.alias("score")
    )
    return with_row_number(
        scored, ["circle"], [F.desc("score"), F.asc("job_id")], "place"
    )
