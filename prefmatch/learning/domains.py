"""Predict a job posting's domain from its title.

The model is a decision list. Each unigram and bigram maps to the domain it most often occurs with, and a title
is classified by its most reliable feature. The model is an ordinary DataFrame, so the vocabulary can scale
with the data, and it stores only ratios of counts, so results are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.operators.joins import lookup

# Titles whose length is a multiple of this value are held out of training to measure accuracy.
HOLDOUT_MODULUS = 5

# Additive smoothing: extra misses counted for every feature, so that rare features are not overconfident.
RELIABILITY_SMOOTHING = 2


def is_held_out(title: Column) -> Column:
    return F.length(title) % HOLDOUT_MODULUS == 0


def fit_title_features(postings: DataFrame) -> DataFrame:
    """Learn a ``domain_id`` and ``reliability`` for each title feature (``clue``) from postings with known domains."""
    labelled = postings.filter(F.isnotnull("job_title") & (F.size("domains") > 0))
    # The extra null label counts each posting once, regardless of how many domains it has.
    labels = F.array_append(F.array_distinct("domains"), F.lit(None).cast("string"))
    feature_counts = (
        _extract_title_features(labelled.groupBy("job_title", "domains").count())
        .withColumn("domain_id", F.explode(labels))
        .groupBy("clue", "domain_id")
        .agg(F.sum("count").alias("seen"))
    )
    top_domain = F.max(F.when(F.isnotnull("domain_id"), F.struct("seen", "domain_id")))
    return feature_counts.groupBy("clue").agg(
        top_domain["domain_id"].alias("domain_id"),
        (top_domain["seen"] / (F.max("seen") + RELIABILITY_SMOOTHING)).alias(
            "reliability"
        ),
    )


def predict_domains(titles: DataFrame, fitted_features: DataFrame) -> DataFrame:
    """Predict a ``domain_id`` for each distinct ``job_title``. The prediction is null only if the model is empty."""
    matched_features = lookup(
        _extract_title_features(titles.select("job_title").dropna().distinct()),
        fitted_features,
        ["clue"],
    )
    return matched_features.groupBy("job_title").agg(
        F.max(F.struct("reliability", "domain_id"))["domain_id"].alias("domain_id")
    )


def predict_job_domains(postings: DataFrame) -> DataFrame:
    """Train on the titles outside the holdout set and predict a domain for every title."""
    held_out = is_held_out(F.col("job_title"))
    predictions = predict_domains(
        postings, fit_title_features(postings.filter(~held_out))
    )
    return predictions.select("job_title", held_out.alias("held_out"), "domain_id")


def _extract_title_features(titles: DataFrame) -> DataFrame:
    """Explode each title into its distinct features, plus an empty fallback feature that maps to the most common domain."""
    words = F.regexp_extract_all(F.lower("job_title"), F.lit(r"[\p{L}\p{N}]+"), 0)
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda word, next_word: F.concat_ws(" ", word, next_word),
    )
    features = F.array_distinct(F.concat(F.array(F.lit("")), "words", bigrams))
    return (
        titles.withColumn("words", words)
        .withColumn("clue", F.explode(features))
        .drop("words")
    )
