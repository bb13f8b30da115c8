"""Tests for data mixing: source targets, sampling rates and copy counts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from prefmatch.llm import mixing
from prefmatch.llm.mixing import (
    ShareConstraint,
    round_robin_weights,
    weights_by_source,
    plan_mix,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import documents


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus skewed toward one source, with heavy-tailed lengths and more French in the small sources."""
    rng, records = random.Random(1), []
    for source, count, french_share in (
        ("hot", 3000, 0.1),
        ("mid", 900, 0.3),
        ("tiny", 40, 0.5),
        (None, 700, 0.2),
    ):
        for _ in range(count):
            lang = "fr" if rng.random() < french_share else "en"
            records.append(
                (len(records), "w " * int(rng.lognormvariate(3, 1)), lang, source)
            )
    return documents(spark, records)


def test_sources_meet_targets_and_capped_source_budget_is_redistributed(docs):
    mix = plan_mix(docs, weights_by_source({"hot": 1, "mid": 2, "tiny": 2, None: 1}))
    decisions = mix.decisions().toPandas()
    sources = decisions.groupby(decisions.source.fillna("null")).agg(
        {"taken": "sum", "target": "max", "size": "sum"}
    )
    words_per_weight = (sources["size"].sum() - 3 * sources["size"].tiny) / 4
    assert sources.target.tolist() == pytest.approx(
        [
            words_per_weight,
            2 * words_per_weight,
            words_per_weight,
            3 * sources["size"].tiny,
        ]
    )
    assert (sources.taken - sources.target).abs().max() <= 5
    assert ((decisions.copies - decisions.rate).abs() < 1).all()
    assert decisions.copies.max() == 3

    hot = decisions[decisions.source == "hot"]
    assert hot.taken.sum() / hot.copies.sum() == pytest.approx(
        hot["size"].mean(), rel=0.15
    )
    expected_copies = Counter(
        {(row.doc_id,): row.copies for row in decisions.itertuples()}
    )
    assert rows(mix.documents().select("doc_id")) == expected_copies


def test_copy_counts_are_independent_of_partitioning(docs):
    original, repartitioned = (
        plan_mix(df, round_robin_weights(1, 2)).decisions()
        for df in (docs, docs.repartition(5))
    )
    assert_same_rows(
        original.select("doc_id", "copies"), repartitioned.select("doc_id", "copies")
    )


def test_share_constraints_are_met_by_exponential_tilting(docs):
    constraints = [
        ShareConstraint(F.col("lang") == "fr", 0.45),
        ShareConstraint(F.length("text") > 100, 0.5),
    ]
    mix = plan_mix(
        docs, weights_by_source({"hot": 3, "tiny": 0.05}, others=1.5), constraints
    )
    cells = mix.cells.toPandas()
    sampled_words = cells.words * cells.rate
    indicators = np.stack(cells.meets)
    assert sampled_words @ indicators / sampled_words.sum() == pytest.approx(
        [0.45, 0.5], abs=1e-5
    )
    sampled_by_source = sampled_words.groupby(cells.source, dropna=False).transform(
        "sum"
    )
    assert sampled_by_source.tolist() == pytest.approx(cells.target.tolist(), rel=1e-5)

    # Optimality conditions: a single set of Lagrange multipliers must reproduce all rates, including capped ones.
    design_matrix = np.column_stack(
        [
            indicators,
            *(cells.source.fillna("") == name for name in ("hot", "mid", "tiny", "")),
        ]
    )
    is_uncapped = (cells.rate < 3).to_numpy()
    multipliers = np.linalg.lstsq(
        design_matrix[is_uncapped], np.log(cells.rate[is_uncapped])
    )[0]
    assert not is_uncapped.all()
    assert np.minimum(np.exp(design_matrix @ multipliers), 3) == pytest.approx(
        cells.rate.to_numpy()
    )


def test_raises_on_infeasible_share_constraints(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_ITERATIONS", 3)
    with pytest.raises(ValueError, match="can't be met"):
        plan_mix(
            docs, round_robin_weights(1), [ShareConstraint(F.col("lang") == "de", 0.5)]
        )


def test_preserves_edge_case_rows_and_excludes_zero_weight_source(odd_docs):
    mixed = plan_mix(
        odd_docs, weights_by_source({"b": 0}, others=1), budget=3
    ).documents()
    eligible_rows = rows(odd_docs.where("source != 'b'"))
    assert mixed.columns == odd_docs.columns
    assert rows(mixed) == eligible_rows + eligible_rows + eligible_rows


def test_empty_input_produces_empty_mix(no_docs):
    mix = plan_mix(
        no_docs,
        round_robin_weights(1, 2, 3),
        [ShareConstraint(F.col("lang") == "fr", 0.5)],
    )
    assert mix.decisions().collect() == mix.documents().collect() == []
