"""An inverted index for exact top-k dot product search that skips most postings.

Indexed vectors are split into blocks, and each term stores its maximum weight per block. This gives an upper bound
on a query's score in each block. Blocks are scored in descending order of bound until none can reach the current
top k (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).
"""

from typing import NamedTuple

import numpy as np

from prefmatch.llm.batches import concat_ranges

BLOCK_SIZE = 128

# Scores are compared at this many decimals, so that identical vectors tie regardless of summation order.
DECIMALS = 12


class SparseVectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format, sorted by row and then by term."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """A block-max index over ``size`` vectors with positive weights."""

    def __init__(self, vectors: SparseVectors, size: int, n_terms: int):
        # Group vectors by their highest-weighted term, which keeps most upper bounds low.
        top_terms = np.zeros(size, np.int64)
        weight_order = np.argsort(vectors.weights, kind="stable")
        top_terms[vectors.rows[weight_order]] = vectors.terms[weight_order]
        self._row_at = np.argsort(top_terms, kind="stable")
        blocks, positions = np.divmod(
            np.argsort(self._row_at)[vectors.rows], BLOCK_SIZE
        )

        self._n_blocks = -(-size // BLOCK_SIZE)
        term_block_ids = vectors.terms * self._n_blocks + blocks
        order = np.argsort(term_block_ids, kind="stable")
        self._places = positions[order].astype(np.int16)
        self._weights = vectors.weights[order]
        self._starts = np.searchsorted(
            term_block_ids[order], np.arange(n_terms * self._n_blocks + 1)
        ).astype(np.int32)
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima, (vectors.terms, blocks), vectors.weights)

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        qualifying: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and scores of the top ``k`` vectors sharing a term with the query. Ties go to the lowest row.

        If the ``qualifying`` mask is given, a vector must share a term it selects. Other terms still add to the score.
        """
        qualifying = np.ones(len(terms), bool) if qualifying is None else qualifying
        upper_bounds = (
            weights @ self._maxima[terms] * self._maxima[terms[qualifying]].any(axis=0)
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending_blocks):
            new_rows, new_scores = self._score_blocks(
                terms, weights, pending_blocks[:batch_size], qualifying
            )
            if len(rows) == k:
                is_candidate = new_scores >= scores[-1]
                new_rows = new_rows[is_candidate]
                new_scores = new_scores[is_candidate]
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-DECIMALS
                ]
        return rows, scores

    def _score_blocks(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        blocks: np.ndarray,
        qualifying: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_ids = (blocks[:, None] + terms * self._n_blocks).ravel()
        lengths = self._starts[term_block_ids + 1] - self._starts[term_block_ids]
        postings = concat_ranges(self._starts[term_block_ids], lengths)
        products = self._weights[postings] * np.repeat(
            np.tile(weights, len(blocks)), lengths
        )
        positions = (
            np.repeat(
                np.arange(len(term_block_ids)) // len(terms) * BLOCK_SIZE, lengths
            )
            + self._places[postings]
        )
        scores = np.bincount(positions, products)
        hits = np.flatnonzero(
            np.bincount(positions[np.repeat(np.tile(qualifying, len(blocks)), lengths)])
        )
        return self._row_at[
            blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE
        ], scores[hits].round(DECIMALS)
