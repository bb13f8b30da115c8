"""Tests for the ML models, evaluated on held-out data."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from prefmatch.learning import recommendations
from prefmatch.learning.domains import is_held_out, predict_job_domains
from prefmatch.learning.interest import predict_match_interest
from prefmatch.learning.segments import NUM_SEGMENTS, describe_segments, cluster_users
from prefmatch.matching.profiles import user_preferences
from prefmatch.plans import insights
from prefmatch.plans.inputs import Inputs
from prefmatch.sources import schemas
from prefmatch.vocabulary import LIKED, PAIR_KEYS
from tests.builders import at, make_df, profile
from tests.comparing import assert_same_rows, rows

CUTOFF = at("2024-01-25")
PAIR_SCHEMA = "user_id string, job_id string"


@pytest.mark.parametrize(
    ("folder", "least"), [("medium_dir", 0.45), ("large_dir", 0.70)]
)
def test_domain_accuracy_on_held_out_titles_meets_threshold(
    spark, request, folder, least
):
    postings = Inputs(spark, request.getfixturevalue(folder)).postings()
    held_out_df = postings.join(predict_job_domains(postings), "job_title").where(
        "held_out AND size(domains) > 0"
    )
    assert (
        held_out_df.agg(
            F.avg(F.array_contains("domains", F.col("domain_id")).cast("int"))
        ).first()[0]
        >= least
    )


def test_predicts_domain_for_every_title_without_label_leakage(spark, awkward_dir):
    postings = Inputs(spark, awkward_dir).postings()
    predictions_df = predict_job_domains(postings)
    assert_same_rows(
        predictions_df.dropna().select("job_title"),
        postings.select("job_title").dropna().distinct(),
    )
    relabeled_domains = F.when(
        is_held_out(F.col("job_title")), F.lit(["other"])
    ).otherwise(F.col("domains"))
    assert_same_rows(
        predict_job_domains(postings.withColumn("domains", relabeled_domains)),
        predictions_df,
    )


def test_predicted_domain_is_null_without_training_examples(spark):
    unusable_rows = [("Nurse", ["care"]), ("Cook", []), (None, ["care"])]
    postings = make_df(spark, "job_title string, domains array<string>", unusable_rows)
    assert rows(predict_job_domains(postings)) == {
        ("Nurse", True, None): 1,
        ("Cook", False, None): 1,
    }


def test_interest_roc_auc_on_recent_matches_meets_threshold(spark, large_dir):
    scored_pdf = insights.predict_match_interest(spark, large_dir).dropna().toPandas()
    num_positives = (scored_pdf.label == 1).sum()
    num_negatives = (scored_pdf.label == 0).sum()
    area_under_roc = (
        scored_pdf.score.rank()[scored_pdf.label == 1].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert area_under_roc >= 0.65


def test_scores_each_recent_match_once_without_label_leakage(spark, awkward_dir):
    data = Inputs(spark, awkward_dir)
    is_recent = F.col("matched_timestamp") >= F.lit(CUTOFF)
    relabeled_df = data.matched_jobs.withColumn(
        "status", F.when(is_recent, "saved").otherwise(F.col("status"))
    )
    scored_df, rescored_df = (
        predict_match_interest(
            matches_df, data.preferences(), data.jobs_clean, CUTOFF
        ).drop("label")
        for matches_df in (data.matched_jobs, relabeled_df)
    )
    assert_same_rows(rescored_df, scored_df)
    recent_df = data.matched_jobs.where(is_recent)
    assert_same_rows(
        scored_df.where("score BETWEEN 0 AND 1").select(*PAIR_KEYS),
        recent_df.select(*PAIR_KEYS),
    )


def test_recommendation_recall_beats_popularity_baseline(spark, large_dir):
    data = Inputs(spark, large_dir)
    open_jobs_df = data.jobs_clean.select("job_id").dropna().distinct()
    is_liked = F.col("status").isin(*LIKED)
    is_test_row = F.equal_null(
        is_liked & (F.pmod(F.xxhash64(*PAIR_KEYS), F.lit(5)) == 0), F.lit(True)
    )
    train_df = data.matched_jobs.where(~is_test_row)
    # Only open jobs not matched by the rules can be recommended, and only to active users with other likes.
    eligible_df = (
        data.matched_jobs.where(is_test_row)
        .join(open_jobs_df, "job_id")
        .join(train_df.where(is_liked), "user_id", "left_semi")
        .join(data.preferences(), "user_id", "left_semi")
        .join(data.matches(), list(PAIR_KEYS), "left_anti")
    )
    held_out = rows(eligible_df.select(*PAIR_KEYS))

    recommended = rows(
        recommendations.recommend_jobs(
            train_df, data.preferences(), data.jobs_clean
        ).select(*PAIR_KEYS)
    )
    like_counts_df = (
        train_df.where(is_liked).join(open_jobs_df, "job_id").groupBy("job_id").count()
    )
    popular = {
        row.job_id for row in like_counts_df.orderBy(F.desc("count"), "job_id").take(10)
    }
    assert len(held_out & recommended) > max(
        0.1 * len(held_out), 3 * sum(job_id in popular for _, job_id in held_out)
    )


def test_top_recommendations_do_not_depend_on_page_size(spark, monkeypatch):
    rng = random.Random(3)
    likes = {
        (f"u{user}", f"j{int(rng.paretovariate(0.5)) % 90}")
        for user in range(60)
        for _ in range(6)
    }
    known_pairs = likes | {
        (f"u{user}", f"j{rng.randrange(90)}") for user in range(60) for _ in range(user)
    }
    likes_df = make_df(spark, PAIR_SCHEMA, likes)
    inputs = (
        likes_df,
        likes_df.select("job_id").distinct(),
        make_df(spark, PAIR_SCHEMA, known_pairs),
    )
    monkeypatch.setattr(recommendations, "PAGE_SIZE", 1)
    small_page_df = recommendations.get_top_recommendations(*inputs, limit=3)
    monkeypatch.setattr(recommendations, "PAGE_SIZE", 1000)
    assert_same_rows(
        small_page_df, recommendations.get_top_recommendations(*inputs, limit=3)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_recommends_only_open_unmatched_jobs(spark, request, folder):
    data = Inputs(spark, request.getfixturevalue(folder))
    known_pairs = rows(data.matches().select(*PAIR_KEYS)) + rows(
        data.matched_jobs.select(*PAIR_KEYS)
    )
    listings = rows(data.jobs_clean.select("job_id", "job_title", "job_url"))
    recs_by_user = defaultdict(list)
    for row in insights.recommend_jobs(spark, data.folder).orderBy("slot").collect():
        assert (row.user_id, row.job_id) not in known_pairs
        assert (row.job_id, row.job_title, row.job_url) in listings
        recs_by_user[row.user_id].append(row)

    assert recs_by_user
    assert recs_by_user.keys() <= {row.user_id for row in data.preferences().collect()}
    for user_recs in recs_by_user.values():
        assert [row.slot for row in user_recs] == list(range(1, 11))[: len(user_recs)]
        assert user_recs == sorted(user_recs, key=lambda row: (-row.score, row.job_id))


def test_clustering_recovers_user_personas(spark):
    personas = {
        "student": {
            "status": "student_position",
            "domains": ["art"],
            "minExperience": 0,
        },
        "manager": {
            "managementInterest": "management_only",
            "domains": ["sales"],
            "minExperience": 12,
        },
        "coder": {},
    }
    users = [
        (f"{name}{years}", profile(**prefs, maxExperience=years))
        for name, prefs in personas.items()
        for years in range(5)
    ]
    segmented_df = cluster_users(
        user_preferences(make_df(spark, schemas.USERS_RAW, users)), segments=3
    )
    assert rows(
        describe_segments(segmented_df).select(
            "users", "status", "management_interest", "domain_id"
        )
    ) == {
        (5, "student_position", "no_management", "art"): 1,
        (5, "experience_position", "management_only", "sales"): 1,
        (5, "experience_position", "no_management", "software"): 1,
    }


def test_clusters_users_by_experience_alone_and_reports_original_values(spark):
    experience_ranges = [(0, 1), (5, 8), (20, 30), (None, None)]
    users = [
        (
            f"{low}-{offset}",
            profile(minExperience=low, maxExperience=high and high + offset),
        )
        for low, high in experience_ranges
        for offset in (-1, 0, 1)
    ]
    segmented_df = cluster_users(
        user_preferences(make_df(spark, schemas.USERS_RAW, users)), segments=4
    )
    summary_df = describe_segments(segmented_df).select(
        "users", "min_experience", "max_experience"
    )
    assert rows(summary_df) == {(3, *bounds): 1 for bounds in experience_ranges}


def test_clusters_users_without_domains_by_remaining_features(spark):
    users = [
        ("a", profile(domains=[])),
        ("b", profile(domains=None, status="student_position")),
    ]
    segmented_df = cluster_users(
        user_preferences(make_df(spark, schemas.USERS_RAW, users))
    )
    assert segmented_df.select("segment").distinct().count() == 2


def test_every_valid_profile_gets_one_segment(spark, awkward_dir):
    segmented_df = insights.user_segments(spark, awkward_dir).where(
        F.col("segment").between(0, NUM_SEGMENTS - 1)
    )
    assert_same_rows(
        segmented_df.select("user_id"),
        Inputs(spark, awkward_dir).preferences().select("user_id"),
    )
