"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from prefmatch.llm.near_duplicates import (
    BLOCK_SHINGLES,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from prefmatch.llm.sketches import (
    EMPTY_BIN,
    build_shingle_sets,
    compute_similarity_sketches,
)
from tests.comparing import rows
from tests.llm.corpora import documents, generate_text


def brute_force_clusters(texts: list[str], width: int) -> Counter:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        for words in tokenized
    ]
    clusters = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if clusters[i] != clusters[j] and 100 * len(
            shingles[i] & shingles[j]
        ) >= 80 * len(shingles[i] | shingles[j]):
            low, high = sorted((clusters[i], clusters[j]))
            clusters = [
                low if cluster_id == high else cluster_id for cluster_id in clusters
            ]
    return Counter(
        (n, len(shingles[n]), cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(clusters)
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate variants near the similarity threshold, a chain of edits, exact duplicates and unrelated texts."""
    rng = random.Random(1)

    def replace_words(text: str, n_edits: int) -> str:
        words = text.split()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = generate_text(rng, 1)
        return " ".join(words)

    base = generate_text(rng, 80)
    chain = [generate_text(rng, 120)]
    variants = [replace_words(base, rng.randint(0, 9)) for _ in range(150)]
    for _ in range(40):
        chain.append(replace_words(chain[-1], 2))
    corpus = [
        *variants,
        *(replace_words(text, 1) for text in variants[:60]),
        *chain,
        *[base.upper()] * 30,
    ]
    corpus += [generate_text(rng, rng.randint(1, 9)) for _ in range(80)]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    ("width", "block_shingles"), [(5, BLOCK_SHINGLES), (2, 2000), (5, 2000)]
)
def test_clusters_match_brute_force_for_any_block_size(
    spark, texts, request, width, block_shingles
):
    if width == 2:
        request.getfixturevalue("without_broadcasts")
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(width), block_shingles
    )
    assert rows(clusters_df) == brute_force_clusters(texts, width)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "A b\tc d\ne f", "p q r s", "p q r s t", "É", "é"]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(2)
    )
    assert [row.component_id for row in sorted(clusters_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("shared", [1, 10, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(shared):
    ranges = [range(start, start + 2 * shared) for start in (0, shared)]
    pairs = pa.array(
        " ".join(f"{trial}-{n}" for n in word_ids)
        for trial in range(60)
        for word_ids in ranges
    )
    sketches = compute_similarity_sketches(build_shingle_sets(pairs, 1), 256)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.015)
    assert estimates.std() < 1.25 * np.sqrt(2 / 9 / 256)


def test_find_near_duplicates_handles_edge_case_rows(odd_docs):
    clusters_df = find_near_duplicates(odd_docs)
    assert clusters_df.count() == odd_docs.count()
    assert clusters_df.filter("NOT kept").collect() == [(2**63 - 1, 1, -(2**63), False)]
    assert rows(
        clusters_df.filter("n_shingles = 0").select("component_id")
    ) == dict.fromkeys([(1,), (2,), (3,), (None,)], 1)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert rows(deduplicated_df) <= rows(odd_docs)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, None, -(2**63), *range(1, 10)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
