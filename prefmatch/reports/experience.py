"""Match counts for the experience rules alone, computed without joining users to jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.experience import MAX_BIGINT
from prefmatch.matching import strict
from prefmatch.matching.postings import with_experience_years
from prefmatch.operators.joins import broadcast_or_merge, lookup
from prefmatch.operators.range_sums import sum_weights_in_ranges
from prefmatch.sources.folders import materialize
from prefmatch.vocabulary import EXPERIENCED, STUDENT


def level_range_counts(preferences: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """For each experienced user, count the job rows with a level in their experience range."""
    experienced_users = strict.prepare_users(
        preferences.filter(F.col("status") == EXPERIENCED)
    )
    users = materialize(
        experienced_users.select("user_id", "low_years", "high_years"), "user-years"
    )
    counts = _count_jobs_by_experience_range(users, strict.prepare_jobs(jobs_clean))
    return lookup(users, counts, ["low_years", "high_years"]).fillna({"job_rows": 0})


def with_experience_match_counts(users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``job_rows`` to prepared users: the number of prepared jobs that pass the strict experience rule."""
    degrees = jobs.select(F.explode("student_degrees").alias("studies_for"))
    by_degree = degrees.groupBy("studies_for").agg(F.count("*").alias("job_rows"))
    by_years = materialize(
        _count_jobs_by_experience_range(users, jobs), "jobs-by-years"
    )
    counts = broadcast_or_merge(
        by_years.unionByName(by_degree, allowMissingColumns=True)
    )
    return lookup(users, counts, strict.EXPERIENCE.user_traits).fillna({"job_rows": 0})


def interval_overlap_counts(profiles: DataFrame, jobs_raw: DataFrame) -> DataFrame:
    """For each posting, count the non-student users whose experience range overlaps the posting's."""
    postings = with_experience_years(jobs_raw).select(
        F.col("source_url").alias("job_id"), "min_exp", "max_exp"
    )
    # Posting years are integers, so min_exp <= max_years is equivalent to min_exp <= floor(max_years).
    intervals = (
        profiles.filter(~F.equal_null("status", F.lit(STUDENT)))
        .filter(F.isnotnull("max_years") & (F.col("min_years") <= MAX_BIGINT))
        .select(
            F.floor("max_years").alias("start"),
            F.ceil("min_years").alias("end"),
            F.lit(1).alias("weight"),
        )
    )
    counts = sum_weights_in_ranges(
        postings.drop("job_id").toDF("low", "high"), intervals
    ).toDF("min_exp", "max_exp", "users")
    return lookup(postings, counts, ["min_exp", "max_exp"]).fillna({"users": 0})


def _count_jobs_by_experience_range(users: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count the job rows with at least one level in each distinct experience range.

    If a range contains k of a job's levels, it also contains exactly k - 1 intervals between adjacent levels.
    Weighting each level +1 and each such interval -1 therefore counts the job once.
    """

    def build_interval(start: Column, weight: int) -> Column:
        return F.struct(
            start.alias("start"),
            F.col("level").alias("end"),
            (F.col("count") * weight).alias("weight"),
        )

    levels = (
        jobs.groupBy("levels")
        .count()
        .select("*", F.posexplode("levels").alias("place", "level"))
    )
    level_intervals = F.array(
        build_interval(F.col("level"), 1),
        build_interval(F.get("levels", F.col("place") - 1), -1),
    )
    intervals = levels.select(F.inline(level_intervals)).dropna()
    ranges = users.select("low_years", "high_years").dropna().toDF("low", "high")
    return sum_weights_in_ranges(ranges, intervals).toDF(
        "low_years", "high_years", "job_rows"
    )
