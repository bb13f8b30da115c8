"""Rank matches by predicted user interest, learned from feedback on earlier matches."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.conditions import first_matching_label
from prefmatch.functions.lists import contains_value, is_empty, has_overlap
from prefmatch.functions.times import timestamp_literal
from prefmatch.matching import strict
from prefmatch.operators.joins import lookup
from prefmatch.sources.folders import materialize
from prefmatch.vocabulary import LIKED, PAIR_KEYS, NOT_LIKED, REMOTE

# Feature hashing fixes the number of model weights, regardless of the data's cardinality.
NUM_HASHED_FEATURES = 2**12

# Differences in years of experience are clipped to this magnitude.
MAX_YEARS_GAP = 6

# Scores are rounded to this many decimals; further digits would depend on task completion order.
SCORE_DECIMALS = 6


def predict_match_interest(
    stored_matches: DataFrame,
    preferences: DataFrame,
    jobs_clean: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Score matches stored at or after ``cutoff`` with the probability that the user saves or applies to the job.

    A logistic regression is trained on feedback for matches stored before the cutoff. All features are
    categorical, so identical examples are aggregated into weighted rows before training. ``label`` is the
    user's actual feedback, if any, and does not affect the score.
    """
    features = _feature_columns()
    examples = _join_user_and_job(
        stored_matches.dropna(subset="matched_timestamp"), preferences, jobs_clean
    ).select(
        *PAIR_KEYS,
        "label",
        (F.col("matched_timestamp") >= timestamp_literal(cutoff)).alias("is_recent"),
        *(feature.cast("string").alias(name) for name, feature in features.items()),
    )
    examples = materialize(examples, "interest-examples")
    recent_examples = examples.filter("is_recent")
    labelled_history = examples.filter(~F.col("is_recent") & F.isnotnull("label"))
    training_data = materialize(
        labelled_history.groupBy("label", *features).count(), "interest-training"
    )
    if training_data.isEmpty():
        return recent_examples.select(*PAIR_KEYS, "label", F.lit(0.5).alias("score"))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    model = Pipeline(
        stages=[
            hasher,
            LogisticRegression(weightCol="count", regParam=0.01, maxIter=20),
        ]
    ).fit(training_data)
    score = F.bround(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return model.transform(recent_examples).select(
        *PAIR_KEYS, "label", score.alias("score")
    )


def _join_user_and_job(
    stored_matches: DataFrame, preferences: DataFrame, jobs_clean: DataFrame
) -> DataFrame:
    """Return one labelled row per stored match, left-joined to its user and a single version of its job."""
    status = F.col("status")
    label = F.when(status.isin(*LIKED), 1).when(status.isin(*NOT_LIKED), 0)
    requirements = F.max(
        F.struct("job_domains", "job_locations", "levels", "is_individual")
    ).alias("job")
    jobs = (
        strict.prepare_jobs(jobs_clean)
        .groupBy("job_id")
        .agg(requirements)
        .select("job_id", "job.*")
    )
    labelled = stored_matches.select(
        *PAIR_KEYS, "matched_timestamp", label.alias("label")
    )
    return lookup(
        lookup(labelled, strict.prepare_users(preferences), ["user_id"]),
        jobs,
        ["job_id"],
    )


def _feature_columns() -> dict[str, Column]:
    """Build the job, user and user-job fit features. Input arrays are ordered by priority, highest first."""
    user_domains = F.col("domains")
    job_domains = F.col("job_domains")
    primary_user_domain = F.get(user_domains, 0)
    primary_job_domain = F.get(job_domains, 0)
    domain_fit = {
        "both_first": primary_user_domain == primary_job_domain,
        "user_first": contains_value(job_domains, primary_user_domain),
        "job_first": contains_value(user_domains, primary_job_domain),
        "shared": has_overlap(user_domains, job_domains),
        "job_unknown": is_empty(job_domains),
        "user_open": is_empty(user_domains),
    }
    location_fit = {
        "job_remote": contains_value(F.col("job_locations"), REMOTE),
        "user_remote": contains_value(F.col("locations"), REMOTE),
        "shared": has_overlap(F.col("locations"), F.col("job_locations")),
    }

    def bucket_years_gap(job_years: Column, user_years: Column) -> Column:
        difference = job_years - user_years
        return F.when(
            F.abs(difference) > MAX_YEARS_GAP, F.signum(difference) * MAX_YEARS_GAP
        ).otherwise(F.floor(difference))

    job_min = F.array_min("levels").cast("double")
    job_max = F.array_max("levels").cast("double")
    user_min = F.col("low_years").cast("double")
    user_max = F.col("high_years").cast("double")
    return {
        "user_status": F.col("status"),
        "job_domain": primary_job_domain,
        "domain_fit": first_matching_label(domain_fit, "none"),
        "location_fit": first_matching_label(location_fit, "none"),
        "leadership_fit": F.concat_ws("/", "management_interest", "is_individual"),
        "entry_years_apart": bucket_years_gap(job_min, user_min),
        "middle_years_apart": bucket_years_gap(
            (job_min + job_max) / 2, (user_min + user_max) / 2
        ),
    }
