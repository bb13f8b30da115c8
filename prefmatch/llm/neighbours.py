"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots, and is added to each pivot's posting list with that
rank. A query reads only the posting lists of its own nearest pivots to get Spearman's footrule distance to every
vector. Candidates are then reranked by exact score in that order, in batches of doubling size, until a whole batch
yields no better neighbour. The number of candidates is therefore adaptive rather than fixed.

The index is hash-partitioned by id into shards of bounded size, regardless of the vector distribution, and each block
of queries is run against every shard. Pivots capture only direction, so each footrule distance is mapped to an
estimated cosine similarity and multiplied by the vector's norm.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prefmatch.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from prefmatch.operators.layout import get_shuffle_task_count
from prefmatch.sources.folders import materialize

# Pivot count, vectors sampled per pivot for pivot selection, and fraction of the pivots stored in each permutation.
NUM_PIVOTS = 1024
SAMPLE_PER_PIVOT = 4
PERMUTATION_SHARE = 1 / 8

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 1024

# Size of the first reranking batch, as a multiple of k.
FIRST_BATCH_PER_NEIGHBOUR = 4

_CandidateFinder = Callable[
    [pa.Table, np.ndarray, np.ndarray, np.ndarray],
    Iterator[tuple[np.ndarray, np.ndarray]],
]


@dataclass(frozen=True)
class Pivots:
    directions: np.ndarray

    @classmethod
    def spread_over(cls, sample: np.ndarray, n_pivots: int) -> "Pivots":
        """Select pivots by farthest-first traversal, since pivots that are close together are redundant."""
        directions = sample / np.hypot.reduce(sample, axis=1, keepdims=True, initial=0)
        max_similarity = np.full(len(sample), -np.inf)
        selected = []
        for _ in range(min(n_pivots, len(sample))):
            selected.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, directions @ directions[selected[-1]]
            )
        return cls(directions[selected])

    @property
    def depth(self) -> int:
        return math.ceil(len(self.directions) * PERMUTATION_SHARE)

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        n_dims = min(vectors.shape[1], self.directions.shape[1])
        similarities = vectors[:, :n_dims] @ self.directions[:, :n_dims].T
        return np.argsort(-similarities, axis=1)[:, : self.depth].astype(np.int16)

    def cosine_by_distance(self) -> np.ndarray:
        """Build a lookup table from footrule distance to cosine similarity by quantile mapping over pivot pairs."""
        permutations = self.permutations(self.directions)
        index = InvertedFiles(permutations, len(self.directions))
        distances = np.sort(
            [index.footrule(permutation) for permutation in permutations[: self.depth]],
            axis=None,
        )
        cosines = -np.sort(
            -self.directions[: self.depth] @ self.directions.T, axis=None
        )
        return np.interp(
            np.arange(self.depth * (self.depth + 1) + 1), distances, cosines
        )


class InvertedFiles:
    """Posting lists mapping each pivot to the vectors whose permutation contains it, weighted by depth minus rank."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._size, self._depth = permutations.shape
        rows, ranks = np.divmod(
            np.argsort(permutations, axis=None, kind="stable"), self._depth
        )
        offsets = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )[1:-1]
        self._rows, self._leads = np.split(rows, offsets), np.split(
            (self._depth - ranks).astype(np.int16), offsets
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance to every vector. Missing pivots are ranked one past the last position."""
        pivots = permutation.tolist()
        rows = np.concatenate([self._rows[pivot] for pivot in pivots])
        weights = [
            np.minimum(self._leads[pivot], self._depth - rank)
            for rank, pivot in enumerate(pivots)
        ]
        overlap = np.bincount(rows, np.concatenate(weights), self._size).astype(np.intp)
        return self._depth * (self._depth + 1) - 2 * overlap


@dataclass(frozen=True)
class PermutationIndex:
    """Sharded vector index. ``entries`` holds the ``embedding``, ``permutation`` and ``shard`` of each ``vec_id``."""

    entries: DataFrame
    pivots: Pivots
    n_shards: int

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Queries are ``(vec_id, embedding)`` rows, validated like the indexed vectors, and never match their own id.
        Ties are broken by smallest id. If there are fewer than ``k`` candidates, all are returned.
        """
        pivots = self.pivots
        cosines = pivots.cosine_by_distance() if pivots.depth else None

        def find_top_k(
            shard: pa.Table,
            vectors: np.ndarray,
            query_vecs: np.ndarray,
            self_rows: np.ndarray,
        ) -> Iterator[tuple]:
            permutations = (
                pc.list_flatten(shard["permutation"]).to_numpy().reshape(len(shard), -1)
            )
            index = InvertedFiles(permutations, len(pivots.directions))
            norms = np.linalg.norm(vectors, axis=1)
            for query, permutation, self_row in zip(
                query_vecs, pivots.permutations(query_vecs), self_rows
            ):
                order = np.argsort(-cosines[index.footrule(permutation)] * norms)
                yield _rerank(
                    vectors,
                    query,
                    order[order != self_row],
                    k,
                    FIRST_BATCH_PER_NEIGHBOUR * k,
                )

        return self._by_blocks(queries, k, find_top_k)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact nearest neighbours by brute-force search."""

        def find_top_k(
            _: pa.Table,
            vectors: np.ndarray,
            query_vecs: np.ndarray,
            self_rows: np.ndarray,
        ) -> Iterator[tuple]:
            for query, self_row in zip(query_vecs, self_rows):
                yield _rerank(
                    vectors,
                    query,
                    np.flatnonzero(np.arange(len(vectors)) != self_row),
                    k,
                    len(vectors),
                )

        return self._by_blocks(queries, k, find_top_k)

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of ``search`` against exact search, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        ground_truth = self.search_exactly(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))
        ).first()[0]

    def _by_blocks(
        self, queries: DataFrame, k: int, find_top_k: _CandidateFinder
    ) -> DataFrame:
        def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            query_ids = block["vec_id"].to_numpy()
            if not len(ids) or not len(query_ids):
                return pa.table(
                    {"query_id": query_ids[:0], "vec_id": ids[:0], "score": np.empty(0)}
                )
            stacked = _to_matrix(
                pa.chunked_array(shard["embedding"].chunks + block["embedding"].chunks)
            )
            self_rows = (
                pc.index_in(block["vec_id"], pa.array(ids)).fill_null(-1).to_numpy()
            )
            rows, scores = zip(
                *find_top_k(shard, stacked[: len(ids)], stacked[len(ids) :], self_rows)
            )
            hit_query_ids = np.repeat(query_ids, list(map(len, rows)))
            return pa.table(
                {
                    "query_id": hit_query_ids,
                    "vec_id": ids[np.concatenate(rows)],
                    "score": np.concatenate(scores),
                }
            )

        queries = materialize(_filter_valid_vectors(queries), "queries")
        n_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))

        def replicate_and_group(df: DataFrame, replica_col: str, n_replicas: int):
            replicated = df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            return replicated.repartition(
                get_shuffle_task_count(df.sparkSession), "shard", "block"
            ).groupBy("shard", "block")

        query_blocks = replicate_and_group(
            _with_hash_bucket(queries, "block", n_blocks), "shard", self.n_shards
        )
        cogrouped = replicate_and_group(self.entries, "block", n_blocks).cogroup(
            query_blocks
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return (
            cogrouped.applyInArrow(
                search_cell, "query_id long, vec_id long, score double"
            )
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(F.col("rank") <= k)
        )


def build_index(
    vectors: DataFrame, n_pivots: int = NUM_PIVOTS, shard_rows: int = SHARD_ROWS
) -> PermutationIndex:
    """Build an index over all ``(vec_id, embedding)`` rows. Only pivot selection uses a sample, which is hash-based.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or non-finite value.
    Duplicate ids are resolved by keeping the smallest vector. Shorter vectors are zero-padded. Other columns are
    ignored, and empty input produces an index that returns no results.
    """
    if not 0 < n_pivots <= np.iinfo(np.int16).max:
        raise ValueError("The number of pivots must be from 1 to 32767.")
    valid_df = materialize(_filter_valid_vectors(vectors), "vectors")
    sample = (
        valid_df.select("embedding")
        .distinct()
        .orderBy(F.xxhash64("embedding"))
        .limit(SAMPLE_PER_PIVOT * n_pivots)
    )
    pivots = Pivots.spread_over(_to_matrix(sample.toArrow()["embedding"]), n_pivots)

    @F.arrow_udf("array<short>")
    def permutation_udf(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            pivots.permutations(_to_matrix(embeddings)).ravel(),
            np.full(len(embeddings), pivots.depth),
        )

    n_shards = max(1, math.ceil(valid_df.count() / shard_rows))
    entries = _with_hash_bucket(valid_df, "shard", n_shards).withColumn(
        "permutation", permutation_udf("embedding")
    )
    return PermutationIndex(materialize(entries, "index"), pivots, n_shards)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_valid = F.forall(embedding, lambda x: F.abs(x) < math.inf) & F.exists(
        embedding, lambda x: x != 0
    )
    grouped = vectors.filter(F.isnotnull("vec_id") & is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.min(embedding).alias("embedding"))


def _with_hash_bucket(vectors: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
    return vectors.withColumn(
        bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _rerank(
    vectors: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    k: int,
    batch_size: int,
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` rows and scores, scoring ``candidates`` in doubling batches until a batch adds none."""
    rows = candidates[:0]
    scores = np.empty(0)
    offset = 0
    while offset < len(candidates):
        batch_rows = candidates[offset : offset + batch_size]
        # Unlike a matrix product, this gives identical vectors exactly the same score regardless of row position.
        batch_scores = (vectors[batch_rows] * query).sum(axis=1)
        if len(rows) == k:
            meets_cutoff = batch_scores >= scores[-1]
            if not meets_cutoff.any():
                break
            batch_rows = batch_rows[meets_cutoff]
            batch_scores = batch_scores[meets_cutoff]
        rows = np.concatenate([rows, batch_rows])
        scores = np.concatenate([scores, batch_scores])
        top_k = np.lexsort((rows, -scores))[:k]
        rows = rows[top_k]
        scores = scores[top_k]
        offset = offset + batch_size
        batch_size = offset
    return rows, scores
