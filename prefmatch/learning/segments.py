"""Cluster users by their preferences, so that rules and cooldowns can be tuned per segment."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    PCA,
    HashingTF,
    Normalizer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.functions.lists import sorted_distinct
from prefmatch.matching.strict import OPEN_RANGE
from prefmatch.sources.folders import materialize
from prefmatch.vocabulary import EXPERIENCED, MANAGEMENT_INTERESTS, STATUSES

NUM_SEGMENTS = 12

# Domains are hashed to a fixed number of dimensions and then reduced with PCA, so that domains that
# users often list together end up close to each other.
DOMAIN_DIMENSIONS = 256
NUM_DOMAIN_COMPONENTS = 4

# Experience is scaled as years / (years + YEARS_SCALE), giving each extra year diminishing weight with no hard cap.
YEARS_SCALE = 10

_BOUND_COLUMNS = ("min_experience", "max_experience")
_PROFILE_COLUMNS = ("status", *_BOUND_COLUMNS, "management_interest", "domains")


def cluster_users(preferences: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each user a k-means ``segment`` and return it with the preferences used for clustering.

    Users with identical preferences are aggregated into one weighted point before training.
    """
    profiles = preferences.select("user_id", *_PROFILE_COLUMNS).withColumn(
        "domains", sorted_distinct(F.col("domains"))
    )
    users = materialize(profiles, "users")
    categorical_features = _categorical_features()
    experience_features = _experience_features()
    features = categorical_features | experience_features
    weighted_profiles = (
        users.withColumns(features).groupBy(*features, "domains").count()
    )
    # Seeded initialization picks centroids by position, so sort to make the row order independent of file names.
    points = materialize(weighted_profiles.orderBy(*features, "domains"), "points")
    if points.count() < 2:
        return users.select("user_id", F.lit(0).alias("segment"), *_PROFILE_COLUMNS)

    stages = [
        HashingTF(
            inputCol="domains", outputCol="domain_counts", numFeatures=DOMAIN_DIMENSIONS
        ),
        PCA(inputCol="domain_counts", outputCol="themes", k=NUM_DOMAIN_COMPONENTS),
        Normalizer(inputCol="themes", outputCol="domain_mix"),
        VectorAssembler(inputCols=list(experience_features), outputCol="years"),
        StandardScaler(inputCol="years", outputCol="standard_years"),
        VectorAssembler(
            inputCols=[*categorical_features, "standard_years", "domain_mix"],
            outputCol="features",
        ),
        # The block solver fails when there are fewer distinct points than segments.
        KMeans(
            k=segments,
            solver="row",
            weightCol="count",
            predictionCol="segment",
            maxIter=15,
            tol=0.01,
            seed=0,
        ),
    ]
    model = Pipeline(stages=stages).fit(points)
    return model.transform(users.withColumns(features)).select(
        "user_id", "segment", *_PROFILE_COLUMNS
    )


def describe_segments(segmented_users: DataFrame) -> DataFrame:
    """Summarize each segment's size, median experience bounds, and most common status, interest and domain.

    A bound is null if most users in the segment leave it unset.
    """
    summary = segmented_users.groupBy("segment").agg(F.count("*").alias("users"))
    for bound in _BOUND_COLUMNS:
        counts = segmented_users.groupBy("segment", bound).count()
        has_enough_values = 2 * F.sum(
            F.when(F.isnotnull(bound), F.col("count"))
        ) >= F.sum("count")
        median = F.when(has_enough_values, F.percentile(bound, 0.5, F.col("count")))
        summary = summary.join(
            counts.groupBy("segment").agg(median.alias(bound)), "segment"
        )
    categorical_columns = {
        name: F.col(name) for name in ("status", "management_interest")
    } | {"domain_id": F.explode("domains")}
    for name, column in categorical_columns.items():
        counts = (
            segmented_users.select("segment", column.alias(name))
            .dropna()
            .groupBy("segment", name)
            .count()
        )
        modes = counts.groupBy("segment").agg(
            F.max(F.struct("count", name))[name].alias(name)
        )
        summary = summary.join(modes, "segment", "left")
    return summary


def _experience_features() -> dict[str, Column]:
    """Scale experience bounds. Unset bounds default to ``OPEN_RANGE`` for experienced users, as in matching, else to 0."""
    features = {}
    for bound, default in zip(_BOUND_COLUMNS, OPEN_RANGE):
        years = (
            F.when(_has_open_bounds(), default)
            .otherwise(F.zeroifnull(bound))
            .cast("double")
        )
        features[f"scaled_{bound}"] = years / (F.abs(years) + YEARS_SCALE)
    return features


def _categorical_features() -> dict[str, Column]:
    categories = {"status": STATUSES, "management_interest": MANAGEMENT_INTERESTS}
    one_hot = {
        f"is_{value}": F.equal_null(name, F.lit(value))
        for name, values in categories.items()
        for value in values
    }
    return one_hot | {"has_open_bounds": _has_open_bounds()}


def _has_open_bounds() -> Column:
    return F.equal_null("status", F.lit(EXPERIENCED)) & F.isnull("min_experience")
