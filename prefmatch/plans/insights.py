"""Job market reports and machine learning jobs that complement rule-based matching."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from prefmatch.learning import domains, interest, recommendations, segments
from prefmatch.matching import cooldown
from prefmatch.plans.inputs import DEFAULT_DATE, Inputs
from prefmatch.reports import market

# Matches stored within this many days before the as-of date are scored; the model is trained on older ones.
RECENT_DAYS = 7


def supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interested users and available jobs for each combination of location and domain."""
    inputs = Inputs(spark, data_dir)
    return market.supply_demand(inputs.preferences(), inputs.jobs_clean)


def job_reach(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Count the matched, due and already notified users for each job."""
    inputs = Inputs(spark, data_dir)
    return market.job_reach(
        inputs.matches(), inputs.jobs_clean, inputs.match_history, as_of
    )


def due_by_category(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Roll up due notifications by job domain, with subtotals per category and a grand total."""
    inputs = Inputs(spark, data_dir)
    due_matches = cooldown.due_matches(inputs.matches(), inputs.match_history, as_of)
    return market.due_by_category(due_matches, inputs.jobs_clean, inputs.taxonomy())


def predict_job_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a domain from each job title, so that postings without a known scope need not match every domain."""
    return domains.predict_job_domains(Inputs(spark, data_dir).postings())


def predict_match_interest(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_DATE
) -> DataFrame:
    """Predict the probability of user interest in each recently stored match, for ranking."""
    inputs = Inputs(spark, data_dir)
    cutoff = datetime.combine(as_of - timedelta(days=RECENT_DAYS), time.min)
    return interest.predict_match_interest(
        inputs.matched_jobs, inputs.preferences(), inputs.jobs_clean, cutoff
    )


def recommend_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten open jobs per user that the rules miss but similar users saved or applied to."""
    inputs = Inputs(spark, data_dir)
    return recommendations.recommend_jobs(
        inputs.matched_jobs, inputs.preferences(), inputs.jobs_clean
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into segments by experience, domains and management interest."""
    return segments.cluster_users(Inputs(spark, data_dir).preferences())


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and typical user of each segment, for tuning rules and cooldowns per segment."""
    return segments.describe_segments(user_segments(spark, data_dir))
