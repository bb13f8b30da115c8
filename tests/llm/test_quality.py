"""Test quality scoring with weak supervision over labeling rules."""

import random

import pytest
from pyspark.sql import functions as F

from prefmatch.llm import queries
from prefmatch.llm.quality import RULES, LabelingRule, fit_label_model, judge_quality
from tests.builders import make_df


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(1)
    good_accuracies = [0.99, 0.95, 0.9, 0.97, 0.6]
    bad_accuracies = [0.7, 0.9, 0.8, 0.5, 0.45]

    def sample_counts(is_good: bool) -> list[int]:
        """Generate one row of rule inputs, where a count of 0 votes good, 1 abstains and 2 votes bad."""
        votes = (
            (rng.random() < accuracy) == is_good
            for accuracy in (good_accuracies if is_good else bad_accuracies)
        )
        return [
            1,
            *(
                1 if rng.random() < 0.2 else 0 if voted_good else 2
                for voted_good in votes
            ),
        ]

    df = make_df(
        spark,
        "one int, a int, b int, c int, d int, e int",
        (sample_counts(n % 4 > 0) for n in range(40_000)),
    )
    model = fit_label_model(
        df, [LabelingRule(name, name, "one", good_at=0, bad_at=2) for name in "abcde"]
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(good_accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(bad_accuracies, abs=0.03)


def test_predictions_match_held_out_labels_despite_noisy_rule(spark, large_dir):
    noisy_rule = LabelingRule(
        "wordy_lines", "n_words", "n_lines", good_at=40, bad_at=41
    )
    scored_df = judge_quality(
        queries.read_table(spark, large_dir, "documents"), [*RULES, noisy_rule]
    )
    labelled_df = scored_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).filter("NOT base_failed")
    rates = (
        F.avg(condition.cast("int"))
        for condition in (F.col("kept"), F.size("objections") == 0)
    )
    (_, bad_keep_rate, _), (_, good_keep_rate, good_pass_all_rate) = sorted(
        labelled_df.groupBy("quality").agg(*rates).collect()
    )
    assert good_pass_all_rate < 0.8
    assert good_keep_rate > 0.99
    assert bad_keep_rate < 0.05


def test_scores_all_edge_case_rows(odd_docs):
    scored = judge_quality(odd_docs).collect()
    assert len(scored) == odd_docs.count()
    assert all(
        0 <= row.probability <= 1 and not (row.base_failed and row.kept)
        for row in scored
    )
    assert {
        (row.n_words, row.base_failed, row.kept)
        for row in scored
        if row.doc_id in (1, 2, 3)
    } == {(0, True, False)}


def test_empty_input_returns_no_rows(no_docs):
    assert judge_quality(no_docs).collect() == []
