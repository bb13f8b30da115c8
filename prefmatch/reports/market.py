"""Reports on user demand, job supply and job reach."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.lists import sorted_distinct
from prefmatch.matching.cooldown import COOLDOWNS, Cooldowns, is_due, last_sent
from prefmatch.matching.taxonomy import Taxonomy
from prefmatch.operators.joins import skew_aware_join
from prefmatch.operators.totals import sum_by_keys, build_dimension_grid
from prefmatch.sources.folders import materialize
from prefmatch.vocabulary import BEGINNER, EXPERIENCED, PAIR_KEYS, STUDENT

# Placeholder category and domain for jobs with no domain in the taxonomy.
NO_DOMAIN = "(none)"

_ROLLUP_KEYS = ["grain", "category", "domain_id"]


def supply_demand(preferences: DataFrame, jobs_clean: DataFrame) -> DataFrame:
    """Return the user count, job count and users-per-job ratio for each location and domain combination."""

    def explode_locations_and_domains(df: DataFrame) -> DataFrame:
        by_location = df.withColumn(
            "location", F.explode(sorted_distinct(F.col("locations")))
        )
        return by_location.withColumn(
            "domain_id", F.explode(sorted_distinct(F.col("domains")))
        )

    keys = ["location", "domain_id"]
    demand = explode_locations_and_domains(preferences).select(
        *keys, F.lit(1).alias("users")
    )
    exploded_jobs = explode_locations_and_domains(jobs_clean.dropna(subset="job_id"))
    supply = exploded_jobs.groupBy(*keys).agg(F.count_distinct("job_id").alias("jobs"))
    return sum_by_keys(keys, demand, supply).withColumn(
        "users_per_job", F.try_divide("users", "jobs")
    )


def job_reach(
    matches: DataFrame,
    jobs_clean: DataFrame,
    history: DataFrame,
    as_of: date,
    cooldowns: Cooldowns = COOLDOWNS,
) -> DataFrame:
    """For each open job, count matched users by status, users due for notification and users ever notified."""
    status = F.col("status")
    pairs = (
        matches.groupBy(*PAIR_KEYS)
        .agg(F.first(status).alias("status"))
        .join(last_sent(history), list(PAIR_KEYS), "full")
    )
    counts = pairs.groupBy("job_id").agg(
        F.count_if(status == STUDENT).alias("students"),
        F.count_if(status == BEGINNER).alias("beginners"),
        F.count_if(status == EXPERIENCED).alias("experienced"),
        F.count_if(F.isnotnull(status) & is_due(as_of, cooldowns)).alias("due_users"),
        F.count("last_sent").alias("notified_users"),
    )
    return (
        jobs_clean.select("job_id")
        .dropna()
        .distinct()
        .join(counts, "job_id", "left")
        .fillna(0)
    )


def due_by_category(
    due_matches: DataFrame, jobs_clean: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Count distinct due pairs, users and jobs per domain, per category and overall.

    A job can belong to several domains, so the counts are not additive. Each job is assigned a set of rollup
    groups, bounded by the taxonomy size, and counts once in each. This fan-out happens after the join, where
    adaptive query execution cannot detect it, so the pairs of a popular job are distributed across tasks.
    """
    pairs = materialize(due_matches.select(*PAIR_KEYS).dropna().distinct(), "due-pairs")
    rollup_groups = materialize(_job_rollup_groups(jobs_clean, taxonomy), "headings")
    per_job = (
        pairs.groupBy("job_id")
        .agg(F.count("*").alias("pairs"))
        .join(rollup_groups.hint("merge"), "job_id")
    )
    per_user = skew_aware_join(pairs, rollup_groups, ["job_id"]).select(
        "user_id", F.inline("headings")
    )
    return sum_by_keys(
        _ROLLUP_KEYS,
        per_job.select(F.inline("headings"), "pairs", F.lit(1).alias("jobs")),
        per_user.groupBy(*_ROLLUP_KEYS).agg(F.count_distinct("user_id").alias("users")),
        build_dimension_grid(due_matches.sparkSession, grain=["total"]),
    ).select(*_ROLLUP_KEYS, "pairs", "users", "jobs")


def _job_rollup_groups(jobs_clean: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    def build_group(grain: str, category: Column, domain_id: Column) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"),
            category.alias("category"),
            domain_id.alias("domain_id"),
        )

    null_str = F.lit(None).cast("string")
    no_domain = F.lit(NO_DOMAIN)
    jobs = taxonomy.with_categories(jobs_clean, "domains", "categories")
    known_domain = F.when(
        F.isnotnull("category"),
        build_group("domain", F.col("category"), F.col("domain_id")),
    )
    domains = F.when(F.size("known") > 0, F.col("known")).otherwise(
        F.array(build_group("domain", no_domain, no_domain))
    )
    categories = F.array_distinct(
        F.transform(
            domains,
            lambda domain: build_group("category", domain["category"], null_str),
        )
    )
    return (
        jobs.select(
            "job_id",
            F.inline_outer(F.arrays_zip("domains", "categories")).alias(
                "domain_id", "category"
            ),
        )
        .groupBy("job_id")
        .agg(F.collect_set(known_domain).alias("known"))
        .select(
            "job_id",
            F.concat(
                domains, categories, F.array(build_group("total", null_str, null_str))
            ).alias("headings"),
        )
    )
