"""Toxicity scoring with a weighted k-nearest-neighbours classifier that returns the nearest examples as evidence.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. A few words can make a long text toxic, and
similarity over the full vocabulary would measure its topic instead, so supervised feature selection keeps only the
terms that best discriminate toxic examples. A term is a word prefix, up to the whole word plus a trailing space, so
stem lengths are also learned from the labels. The empty prefix, which matches every word, is an extra term that
encodes text length. It lets the similarity distinguish a single hit in a long text from many hits in a short one.

Each neighbour votes for its label with a weight that decays with distance. Votes are converted to probabilities by
Platt scaling (Platt, 1999): a logistic curve fitted to the examples' leave-one-out votes.

Near-duplicates are not independent evidence that their terms matter, so each group counts as one example during
feature selection and calibration. Its members share that sample weight, and each can still be a neighbour.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from prefmatch.llm.batches import (
    to_list_array,
    prepare_arrow_batches,
    split_letter_words,
    apply_text_udf,
    run_starts,
    slice_by_bytes,
)
from prefmatch.llm.block_max import BlockMaxIndex, SparseVectors
from prefmatch.llm.columns import all_columns, text_or_empty, with_struct_fields
from prefmatch.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from prefmatch.sources.folders import materialize

THRESHOLD = 0.3
NUM_NEIGHBOURS = 15
NUM_EVIDENCE_EXAMPLES = 3
TERM_LENGTHS = range(3, 11)

# Model size limits: sampled labelled documents, selected terms, and index postings.
MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000
MAX_POSTINGS = 2_000_000

# Use two-word shingles, since a few edits change most of the longer shingles in a short text.
# The original may be unlabelled, and two copies that are 80% similar to it may be only 60% similar to each other.
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=2, percent=60)

# The z-score for the lower bound on a term's toxic rate. Lift is (lower bound - base rate) / (1 - base rate).
STANDARD_ERRORS = 2.0

# A toxic example supports its top term if it reaches LEAST_LIFT, and a few more terms if they reach SURE_LIFT.
LEAST_LIFT, SURE_LIFT = 0.25, 0.7
TERMS_PER_EXAMPLE = 4

# Additional terms need this fraction of the top term's log-likelihood ratio, and every term needs the minimum support.
MIN_STRENGTH_RATIO = 0.25
MIN_TERM_SUPPORT = 2

# A vote's weight is its cosine similarity raised to this power. Clean votes decay faster because a clean example
# provides no evidence about terms it doesn't contain.
TOXIC_POWER, CLEAN_POWER = 2, 16

# Prior towards clean, equivalent to this many identical examples, so a few distant neighbours have little effect.
PRIOR_WEIGHT = 1.0

_RESULT_SCHEMA = (
    "score double, evidence array<struct<doc_id long, toxic double, cosine double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: terms and their IDF, indexed examples sorted by id, and calibration coefficients.

    The empty term is not stored in ``terms``. Its id is ``len(terms)`` and its IDF is 1.
    """

    terms: pa.Array
    idf: np.ndarray
    example_ids: np.ndarray
    labels: np.ndarray
    index: BlockMaxIndex
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def nearest(
        self, texts: pa.Array, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row index, nearest examples sharing a term, cosines) for each text containing a selected term."""
        vectors = _tf_idf(_count_terms(texts, self.terms), self.idf)
        for start, stop in pairwise([*run_starts(vectors.rows), len(vectors.rows)]):
            terms = vectors.terms[start:stop]
            weights = vectors.weights[start:stop]
            yield vectors.rows[start], *self.index.search(
                terms, weights, k, qualifying=terms < len(self.terms)
            )

    def vote(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        labels = self.labels[examples]
        toxic = cosines**TOXIC_POWER @ labels
        clean = cosines**CLEAN_POWER @ (1 - labels)
        return toxic / (toxic + clean + PRIOR_WEIGHT)

    def score(self, texts: pa.Array) -> dict:
        votes = np.zeros(len(texts))
        evidence_counts = np.zeros(len(texts), np.int64)
        evidence_indices = [np.empty(0, np.int64)]
        evidence_cosines = [np.empty(0)]
        for row, examples, cosines in self.nearest(texts, self.neighbours):
            votes[row], evidence_counts[row] = self.vote(examples, cosines), min(
                len(examples), NUM_EVIDENCE_EXAMPLES
            )
            evidence_indices.append(examples[:NUM_EVIDENCE_EXAMPLES])
            evidence_cosines.append(cosines[:NUM_EVIDENCE_EXAMPLES])
        examples = np.concatenate(evidence_indices)
        evidence = pa.record_batch(
            {
                "doc_id": self.example_ids[examples],
                "toxic": self.labels[examples],
                "cosine": np.concatenate(evidence_cosines),
            }
        )
        return {
            "score": _logistic(self.intercept + self.slope * votes),
            "evidence": to_list_array(evidence.to_struct_array(), evidence_counts),
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_postings: int = MAX_POSTINGS,
) -> ToxicityModel:
    """Fit a model on documents ``(doc_id, text)`` and binary labels ``(doc_id, toxic)``.

    The examples are a hash-based sample of at most ``max_examples`` labelled documents with at most ``max_postings``
    postings in total. Document frequencies are computed over all documents, labelled or not. Null ids and null
    labels are ignored. Identical texts are deduplicated to the smallest id, and conflicting labels are averaged.
    Near-duplicates remain separate examples, and those with the same label share a total weight of 1.
    """
    examples = _with_sample_weights(_sample_examples(docs, labels, max_examples))
    terms = _select_supported_terms(
        examples, _rank_discriminative_terms(examples, max_terms)
    )
    idf = _compute_idf(docs, terms)

    def extract_term_counts(texts: pa.Array) -> dict:
        counts = _count_terms(texts, terms)
        lengths = np.bincount(counts.rows, minlength=len(texts))
        return {
            "terms": to_list_array(counts.terms, lengths),
            "counts": to_list_array(counts.weights, lengths),
        }

    cumulative_postings = F.sum(F.size("terms")).over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    indexed = (
        with_struct_fields(
            examples,
            apply_text_udf(
                extract_term_counts, "terms array<long>, counts array<long>"
            ),
        )
        .filter(F.size("terms") > 0)
        .select(
            "doc_id", "toxic", "terms", "counts", cumulative_postings.alias("postings")
        )
        .filter(F.col("postings") <= max_postings)
        .orderBy("doc_id", "terms", "counts")
        .toArrow()
    )
    entries = (
        pc.list_flatten(indexed[name]).to_numpy() for name in ("terms", "counts")
    )
    rows = np.repeat(
        np.arange(len(indexed)), pc.list_value_length(indexed["terms"]).to_numpy()
    )
    index = BlockMaxIndex(
        _tf_idf(SparseVectors(rows, *entries), idf), len(indexed), len(idf)
    )
    model = ToxicityModel(
        terms,
        idf,
        indexed["doc_id"].to_numpy(),
        indexed["toxic"].to_numpy(),
        index,
        num_neighbours,
    )
    return _calibrate_model(model, examples)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``evidence`` (the nearest examples, most similar first).

    No shuffle is needed, and each result depends only on the row's full ``text``. A text with no selected terms,
    including a null or empty one, gets no evidence and the minimum score. If the model was fitted without toxic
    examples, every score is 0. Ties are broken by the smaller example id. Existing ``score`` and ``evidence``
    columns are replaced; all other columns are preserved.
    """
    return with_struct_fields(
        prepare_arrow_batches(docs), apply_text_udf(model.score, _RESULT_SCHEMA)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    scored = score_toxicity(
        docs.select(F.struct(*all_columns(docs)).alias("row"), "text"), model
    )
    return scored.filter(F.col("score") < threshold).select("row.*")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("double")).dropna()
    ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    sampled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(ordered_labels.limit(max_examples)), "doc_id"
    )
    deduplicated = sampled.groupBy("text").agg(
        F.min("doc_id").cast("long").alias("doc_id"), F.avg("toxic").alias("toxic")
    )
    return materialize(prepare_arrow_batches(deduplicated), "examples")


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add ``is_toxic``, the near-duplicate ``group``, and the sample ``weight`` to each example.

    Within a group, the weights sum to 1 for each class. This keeps a toxic edit of a heavily duplicated clean
    text from being outweighed by the clean copies.
    """
    examples = examples.withColumn("is_toxic", F.col("toxic") >= 0.5)
    groups = find_near_duplicates(examples, NEAR_DUPLICATE_SIMILARITY).select(
        "doc_id", F.col("component_id").alias("group")
    )
    members = examples.select("doc_id", "is_toxic").join(groups.distinct(), "doc_id")
    group_weights = members.groupBy("group", "is_toxic").agg(
        (1 / F.count("*")).alias("weight")
    )
    weights = materialize(
        members.join(F.broadcast(group_weights), ["group", "is_toxic"]).distinct(),
        "weights",
    )
    return examples.join(F.broadcast(weights), ["doc_id", "is_toxic"])


def _rank_discriminative_terms(examples: DataFrame, max_terms: int) -> list[Row]:
    """Return terms with sufficient ``lift``, by descending ``strength`` (log-likelihood ratio of the toxic rate)."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            words = split_letter_words(chunk["text"])
            prefixes = _word_prefixes(
                words.vocabulary, TERM_LENGTHS
            ).dictionary_encode()
            terms, term_ids = (
                prefixes.dictionary,
                prefixes.indices.fill_null(-1).to_numpy(),
            )
            counts = _build_count_vectors(
                words.rows,
                term_ids.reshape(len(TERM_LENGTHS), -1)[:, words.ids],
                len(terms),
            )
            frequencies = (
                _sublinear_tf(counts.weights) * chunk["weight"].to_numpy()[counts.rows]
            )
            weights = {
                "n": frequencies,
                "toxic": frequencies * chunk["toxic"].to_numpy()[counts.rows],
            }
            sums = {
                name: np.bincount(counts.terms, values, len(terms)).astype(float)
                for name, values in weights.items()
            }
            yield pa.record_batch({"term": terms, **sums})

    base_rate = (
        examples.agg(F.sum(F.col("weight") * F.col("toxic")) / F.sum("weight")).first()[
            0
        ]
        or 0.0
    )
    if not 0 < base_rate < 1:
        return []
    n = F.col("n")
    toxic = F.col("toxic")
    z = STANDARD_ERRORS
    # Lower bound of the Wilson score interval for the toxic rate.
    lower_bound = (
        toxic + z * z / 2 - z * F.sqrt(toxic * (n - toxic) / n + z * z / 4)
    ) / (n + z * z)
    outcomes = ((toxic, base_rate), (n - toxic, 1 - base_rate))
    log_ratio = sum(
        F.zeroifnull(observed * F.log(observed / (n * rate)))
        for observed, rate in outcomes
    )
    ranked_terms = (
        examples.mapInArrow(count_prefixes, "term string, n double, toxic double")
        .groupBy("term")
        .agg(F.sum(n).alias("n"), F.sum(toxic).alias("toxic"))
        .select(
            "term",
            ((lower_bound - base_rate) / (1 - base_rate)).alias("lift"),
            F.round(log_ratio, 6).alias("strength"),
        )
        .filter(F.col("lift") >= LEAST_LIFT)
        .orderBy(F.desc("strength"), F.length("term").desc(), "term")
        .limit(max_terms * len(TERM_LENGTHS))
        .collect()
    )
    return list(islice(_drop_prefix_overlaps(ranked_terms), max_terms))


def _drop_prefix_overlaps(ranked_terms: Iterable[Row]) -> Iterator[Row]:
    """Drop terms that are a prefix or extension of an already selected term, so each word matches at most one."""
    selected_terms, selected_prefixes = set(), set()
    for row in ranked_terms:
        prefixes = {row.term[:length] for length in TERM_LENGTHS}
        if row.term not in selected_prefixes and selected_terms.isdisjoint(prefixes):
            selected_terms.add(row.term)
            selected_prefixes |= prefixes
            yield row


def _select_supported_terms(examples: DataFrame, ranked_terms: list[Row]) -> pa.Array:
    """Select the terms that rank among the strongest in multiple toxic examples.

    This filters out spurious correlations: a word that appears only in toxic texts by chance is outranked by the
    words that make them toxic. Each near-duplicate group contributes at most 1 to a term's support.
    """
    terms = pa.array([row.term for row in ranked_terms], pa.string())
    # The trailing zeros are for the empty term, which is never selected.
    rank_limits = np.array(
        [
            *(
                TERMS_PER_EXAMPLE if row.lift >= SURE_LIFT else 1
                for row in ranked_terms
            ),
            0,
        ]
    )
    strengths = np.array([*(row.strength for row in ranked_terms), 0])

    def select_top_terms(texts: pa.Array) -> dict:
        counts = _count_terms(texts, terms)
        top_indices = np.searchsorted(counts.rows, counts.rows)
        strength = strengths[counts.terms]
        is_top = np.arange(len(counts.rows)) - top_indices < rank_limits[counts.terms]
        is_top &= strength >= MIN_STRENGTH_RATIO * strength[top_indices]
        return {
            "terms": to_list_array(
                counts.terms[is_top],
                np.bincount(counts.rows[is_top], minlength=len(texts)),
            )
        }

    top_terms = with_struct_fields(
        examples.filter("is_toxic"),
        apply_text_udf(select_top_terms, "terms array<long>"),
    )
    support_counts = (
        top_terms.select("group", F.explode("terms").alias("term"))
        .distinct()
        .groupBy("term")
        .count()
    )
    supported = support_counts.filter(F.col("count") >= MIN_TERM_SUPPORT)
    return terms.take(
        pa.array(sorted(row.term for row in supported.collect()), pa.int64())
    )


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(len(terms), np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"])
        ):
            frequencies += np.bincount(
                _count_terms(texts, terms).terms, minlength=len(terms)
            )[: len(terms)]
        yield pa.record_batch({"term": np.arange(len(terms)), "docs": frequencies})

    partial_counts = prepare_arrow_batches(
        docs.select(text_or_empty().alias("text"))
    ).mapInArrow(count_docs_per_term, "term long, docs long")
    frequencies = np.array(
        [
            total
            for _, total in sorted(partial_counts.groupBy("term").sum("docs").collect())
        ]
    )
    return np.append(1 + np.log((1 + docs.count()) / (1 + frequencies)), 1.0)


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling on leave-one-out votes. Only the vote histogram is collected to the driver."""

    def compute_leave_one_out_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            votes = np.zeros(len(chunk))
            doc_ids = chunk["doc_id"].to_numpy()
            for row, neighbours, cosines in model.nearest(
                chunk["text"], model.neighbours + 1
            ):
                other_indices = np.flatnonzero(
                    model.example_ids[neighbours] != doc_ids[row]
                )[: model.neighbours]
                votes[row] = model.vote(
                    neighbours[other_indices], cosines[other_indices]
                )
            yield pa.record_batch(
                {
                    "vote": votes.round(2),
                    "toxic": chunk["toxic"],
                    "weight": chunk["weight"],
                }
            )

    example_votes = examples.mapInArrow(
        compute_leave_one_out_votes, "vote double, toxic double, weight double"
    )
    totals = (
        F.round(F.sum(column), 6)
        for column in (F.col("weight"), F.col("weight") * F.col("toxic"))
    )
    histogram = sorted(example_votes.groupBy("vote").agg(*totals).collect())
    votes, n, toxic = np.array(histogram, float).reshape(-1, 3).T
    if not toxic.any():
        return replace(model, intercept=-np.inf)

    # Apply add-one label smoothing so the coefficients stay finite when the votes separate the classes perfectly.
    clean = n - toxic
    smoothed_targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (
        clean.sum() + 2
    )
    design = np.column_stack([np.ones_like(votes), votes])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(design @ coefficients)
        hessian = design.T @ (design * (n * fitted * (1 - fitted))[:, None])
        coefficients += np.linalg.lstsq(
            hessian, design.T @ (smoothed_targets - n * fitted)
        )[0]
    return replace(model, intercept=coefficients[0], slope=max(coefficients[1], 0.0))


def _word_prefixes(vocabulary: pa.Array, lengths: Iterable[int]) -> pa.Array:
    """Return the prefixes of each space-terminated word, grouped by length, with null where the word is too short."""
    padded = pc.binary_join_element_wise(vocabulary.cast(pa.string()), " ", "")
    sizes = pc.utf8_length(padded).to_numpy()
    return pa.concat_arrays(
        [
            pc.if_else(sizes >= n, pc.utf8_slice_codeunits(padded, 0, n), None)
            for n in lengths
        ]
    )


def _count_terms(texts: pa.Array, terms: pa.Array) -> SparseVectors:
    """Count the terms in each text, with the empty term last. Texts containing none of ``terms`` are omitted."""
    words = split_letter_words(texts)
    term_ids = _lookup_term_ids(words.vocabulary, terms)[words.ids]
    row_has_term = np.bincount(words.rows[term_ids >= 0], minlength=len(texts)).astype(
        bool
    )[words.rows]
    term_ids = term_ids[row_has_term]
    return _build_count_vectors(
        words.rows[row_has_term],
        np.stack([term_ids, np.full_like(term_ids, len(terms))]),
        len(terms) + 1,
    )


def _lookup_term_ids(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the id of the term each word starts with, or -1. A shortest-prefix prefilter removes nearly all words."""
    candidates = pc.indices_nonzero(
        pc.is_in(
            *(
                _word_prefixes(values, TERM_LENGTHS[:1])
                for values in (vocabulary, terms)
            )
        )
    )
    matches = (
        pc.index_in(_word_prefixes(vocabulary.take(candidates), TERM_LENGTHS), terms)
        .fill_null(-1)
        .to_numpy()
    )
    term_ids = np.full(len(vocabulary), -1)
    term_ids[candidates.to_numpy()] = matches.reshape(len(TERM_LENGTHS), -1).max(axis=0)
    return term_ids


def _build_count_vectors(
    rows: np.ndarray, term_ids: np.ndarray, n_terms: int
) -> SparseVectors:
    """Count terms per row. Each word has an entry in ``rows`` and a column in ``term_ids``, where -1 means no term."""
    entries, counts = np.unique(
        (rows * n_terms + term_ids)[term_ids >= 0], return_counts=True
    )
    return SparseVectors(*np.divmod(entries, max(n_terms, 1)), counts)


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors."""
    weights = _sublinear_tf(counts.weights) * idf[counts.terms]
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(counts.rows, weights**2))[counts.rows]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
