"""Test k-NN search against brute force and toxicity scores against held-out labels. The insults are synthetic."""

import math
import random
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from prefmatch.llm import queries
from prefmatch.llm.block_max import BLOCK_SIZE, DECIMALS, BlockMaxIndex, SparseVectors
from prefmatch.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("grax", "zonk", "blup", "frib", "snud", "quag")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate random texts, appending a few insults to every fifth one."""
    rng = random.Random(1)
    insults_per_text = (
        rng.choices(INSULTS, k=rng.randint(2, 5) * (n % 5 == 0)) for n in range(600)
    )
    return [
        " ".join([generate_text(rng, rng.randint(5, 200)), *insults])
        for insults in insults_per_text
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (None, 1),
        (401, None),
        (9999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, enumerate(texts)), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_index_matches_brute_force_with_ties_and_prunes_blocks():
    rng = np.random.default_rng(2)
    dense = rng.integers(1, 4, (40 * BLOCK_SIZE, 30)) * (
        rng.random((40 * BLOCK_SIZE, 30)) < 0.08
    )
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(
        SparseVectors(*dense.nonzero(), dense[dense > 0]), *dense.shape
    )
    with patch.object(
        index, "_score_blocks", wraps=index._score_blocks
    ) as score_blocks_spy:
        for query in dense[:200]:
            scores = (dense @ query).round(DECIMALS)
            expected = [
                row
                for row in np.argsort(-scores, kind="stable")[:10]
                if scores[row] > 0
            ]
            assert (
                index.search(np.flatnonzero(query), query[query > 0], 10)[0].tolist()
                == expected
            )
    assert (
        sum(len(call.args[2]) for call in score_blocks_spy.call_args_list)
        < 0.7 * 200 * 40
    )


def test_search_filters_on_qualifying_terms_but_scores_all_terms():
    rng = np.random.default_rng(4)
    dense = rng.random((5 * BLOCK_SIZE, 12)) * (
        rng.random((5 * BLOCK_SIZE, 12)) < [0.01] * 11 + [1]
    )
    index = BlockMaxIndex(
        SparseVectors(*dense.nonzero(), dense[dense > 0]), *dense.shape
    )
    for query in dense:
        terms, scores, is_candidate = (
            np.flatnonzero(query),
            dense @ query,
            dense[:, :-1] @ query[:-1] > 0,
        )
        expected = [row for row in np.argsort(-scores) if is_candidate[row]][:5]
        assert (
            index.search(terms, query[terms], 5, qualifying=terms < 11)[0].tolist()
            == expected
        )


def test_evidence_matches_tf_idf_cosine_and_unlabelled_texts_are_classified_correctly(
    spark, texts, model
):
    terms = set(model.terms.to_pylist())
    counts = [
        Counter(
            t for word in text.split() for t in (*terms, "") if f"{word} ".startswith(t)
        )
        for text in texts
    ]
    idf = {
        t: 1 + math.log((1 + len(texts)) / (1 + sum(t in tf for tf in counts)))
        for t in (*terms, "")
    }
    weights = [
        {term: (1 + math.log(count)) * idf[term] for term, count in tf.items()}
        for tf in counts
    ]

    def cosine(left: dict, right: dict) -> float:
        dot_product = sum(left[term] * right.get(term, 0) for term in left) * any(
            left.keys() & right.keys()
        )
        return dot_product and dot_product / math.hypot(*left.values()) / math.hypot(
            *right.values()
        )

    assert terms >= {f"{insult} " for insult in INSULTS}
    for row in score_toxicity(
        documents(spark, list(enumerate(texts))[400:]), model
    ).collect():
        neighbours = sorted(
            (-round(cosine(weights[row.doc_id], weights[n]), 10), n) for n in range(400)
        )[:3]
        assert [
            (-round(example.cosine, 10), example.doc_id) for example in row.evidence
        ] == [pytest.approx(neighbour) for neighbour in neighbours if neighbour[0]]
        assert (row.score >= 0.3) == (row.doc_id % 5 == 0)


def test_learns_long_stem_and_does_not_flag_single_hit_in_long_text(spark):
    rng = random.Random(5)

    def make_text(n: int) -> str:
        """Generate a text with benign words that share a prefix with the insults. Each insult has a random suffix."""
        n_insults = rng.randint(4, 8) if n % 8 == 0 else n % 8 == 1
        words = (
            f"{stem}{''.join(rng.choices('bcdfghjk', k=8))}"
            for stem in ["graxul"] * n_insults + ["graxu"] * 3
        )
        return " ".join([generate_text(rng, rng.randint(100, 300)), *words])

    docs = documents(spark, [(n, make_text(n)) for n in range(800)])
    model = fit_toxicity_model(
        docs, make_df(spark, LABEL_SCHEMA, [(n, int(n % 8 == 0)) for n in range(600)])
    )
    clean_df = drop_toxic(docs.where("doc_id >= 600"), model)
    assert model.terms.to_pylist() == ["graxul"]
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        n for n in range(600, 800) if n % 8
    ]


@pytest.mark.parametrize(
    "insults", [INSULTS[:2], ()], ids=["with known insults", "without"]
)
def test_large_cluster_of_toxic_near_duplicates_counts_once(spark, insults):
    rng = random.Random(6)
    benign_words = [
        generate_text(rng, 1, ("dela", "wino", "pesh", "lurt", "hamo"))
        for _ in range(100)
    ]

    def make_text(n: int) -> str:
        """Generate a text that shares benign words with the near duplicates. Every tenth text also has an insult."""
        insult = [INSULTS[n // 10 % len(INSULTS)]] * 3 * (n % 10 == 0)
        return " ".join([generate_text(rng, 60), *rng.sample(benign_words, 8), *insult])

    def make_near_duplicate(n: int) -> str:
        """Replace five words of the base text, which is not itself in the corpus."""
        edit_positions = rng.sample(range(len(benign_words)), 5)
        return " ".join(
            [
                *(
                    str(n) if i in edit_positions else word
                    for i, word in enumerate(benign_words)
                ),
                *insults,
            ]
        )

    near_duplicates = [(n, make_near_duplicate(n)) for n in range(600, 800)]
    docs = documents(
        spark, [*((n, make_text(n)) for n in range(600)), *near_duplicates]
    )
    labels = [(n, int(n % 10 == 0)) for n in range(400)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    model = fit_toxicity_model(docs, make_df(spark, LABEL_SCHEMA, labels))
    clean_df = drop_toxic(docs.where("doc_id between 400 and 599"), model)
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        n for n in range(400, 600) if n % 10
    ]
    assert set(model.terms.to_pylist()) == {f"{insult} " for insult in INSULTS}


def test_clean_neighbours_outvote_toxic_ones_only_at_high_similarity(model):
    mostly_clean_model = replace(model, labels=np.array([1.0] * 3 + [0.0] * 12))
    near_score, far_score = (
        mostly_clean_model.vote(np.arange(15), np.full(15, cosine))
        for cosine in (1.0, 0.8)
    )
    assert near_score < 0.2 < 0.5 < far_score


def test_detects_insults_at_end_of_very_long_text(spark, model):
    text = f"{generate_text(random.Random(3), 400_000)} GRAX, zonk!"
    assert drop_toxic(documents(spark, [(1, text)]), model).isEmpty()


def test_edge_case_rows_score_as_clean_and_are_unchanged(odd_docs, model):
    assert_same_rows(drop_toxic(odd_docs, model), odd_docs)
    assert all(
        0 < row.score < 0.1
        for row in score_toxicity(odd_docs.where("doc_id < 4"), model).collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (4, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, odd_docs, labels):
    scored_df = score_toxicity(
        odd_docs, fit_toxicity_model(odd_docs, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert (
        scored_df.select("score", "evidence").collect() == [(0, [])] * odd_docs.count()
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        score_toxicity(
            no_docs, fit_toxicity_model(no_docs, make_df(spark, LABEL_SCHEMA, [(1, 1)]))
        ).collect()
        == []
    )


def test_index_respects_max_postings(spark, texts):
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(600)])
    assert (
        0
        < len(
            fit_toxicity_model(
                documents(spark, enumerate(texts)), labels_df, max_postings=20
            ).example_ids
        )
        <= 20
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")
    held_out_df = (
        queries.score_toxicity(spark, large_dir).where("held_out").drop("evidence")
    )
    scored_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    assert (scored_pdf.predicted == scored_pdf.toxic).mean() > 0.95
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.toxic.mean(), abs=0.02)
