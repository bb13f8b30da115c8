"""Test the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from prefmatch.llm.neighbours import InvertedFiles, build_index
from tests.builders import make_df
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(1)
    permutations = np.array([rng.permutation(20)[:5] for _ in range(50)], np.int16)
    ranks = np.full((50, 20), 5)
    np.put_along_axis(ranks, permutations, np.arange(5), axis=1)
    assert (
        InvertedFiles(permutations, 20).footrule(permutations[0])
        == abs(ranks - ranks[0]).sum(axis=1)
    ).all()


@pytest.mark.parametrize("kind", ["even", "long_and_short", "one_dense_cluster"])
def test_recall_across_multiple_shards(spark, kind):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(6000, 32))
    if kind == "long_and_short":
        matrix *= rng.lognormal(0, 1, (6000, 1))
    if kind == "one_dense_cluster":
        matrix[:2000] = matrix[0] + 0.05 * matrix[:2000]
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    index = build_index(vectors_df, shard_rows=2000)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert index.recall(queries_df, 10) >= 0.95

    scores = matrix @ matrix[100]
    expected = [row for row in np.argsort(-scores).tolist() if row != 100][:10]
    actual = (
        index.search_exactly(queries_df.filter("vec_id = 100"), 10)
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in actual] == [
        (row, pytest.approx(scores[row])) for row in expected
    ]


def test_ties_are_broken_by_smallest_id(spark):
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [(n, [0.1, 0.7, 0.3] if n % 3 else [-1, n, 0]) for n in range(900)],
    )
    neighbours_df = build_index(vectors_df).search(
        make_df(spark, VECTOR_SCHEMA, [(2, [1.0, 0.0, 1.0])]), 4
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        1,
        4,
        5,
        7,
    ]


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    valid = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, -1.0, 5.0]),
        (3, [9.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark, VECTOR_SCHEMA, [*valid, (None, [1.0]), *enumerate(invalid, start=10)]
        )
    )
    assert sorted(build_index(vectors_df).search(vectors_df, 5).collect()) == [
        *[(1, 1, 2, 3), (1, 2, 3, -3)],
        *[(2, 1, 1, 3), (2, 2, 3, -3)],
        *[(3, 1, 1, -3), (3, 2, 2, -3)],
    ]


def test_search_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert build_index(vectors_df).search(queries_df, 3).collect() == []
