"""Language identification with support for multilingual documents.

A document is modelled as a bag of words, each drawn from one language, with word likelihoods computed from byte
n-grams. Expectation-maximisation (EM) estimates the document's mixture proportions over all languages. Languages are
then selected greedily in descending order of proportion, each only if its log-likelihood gain exceeds a penalty
(based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014).

A background component, ``und``, has a uniform n-gram distribution and absorbs words that fit no trained language.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    prepare_arrow_batches,
    split_letter_words,
    apply_text_udf,
    concat_ranges,
    run_sums,
    mix64,
    slice_by_bytes,
    string_bytes,
)
from prefmatch.llm.columns import all_columns, text_or_empty, with_struct_fields

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)

# N-grams are hashed into a table with at most this many cells across all languages, which bounds the model size.
MODEL_CELLS = 1 << 22
MAX_BUCKETS = 1 << 18
SMOOTHING = 0.01

# Floor on a word's likelihood relative to its most likely language, since any word may be a name or a loanword.
MIN_WORD_LIKELIHOOD = 1e-4

EM_ITERATIONS = 12

# Log-likelihood gain required to add another language: a fixed penalty plus a penalty per word in the document.
PENALTY, PENALTY_PER_WORD = 12.0, 0.05

MIN_SHARE = 0.5

_RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages in code-point order, with one row of n-gram log-probabilities each, plus one for ``und``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> dict:
        words = split_letter_words(texts)
        lengths = np.bincount(words.rows, minlength=len(texts))
        likelihoods = self._word_likelihoods(words.vocabulary).take(words.ids, axis=1)
        shares = _select_languages(likelihoods, lengths)

        is_identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        monolingual_loglik = run_sums(np.log(likelihoods), lengths).astype(np.float64)
        posterior = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
        confidence = (posterior * (shares > 0)).sum(axis=0) / posterior.sum(axis=0)
        # Predict the trained language with the largest share, falling back to the highest monolingual likelihood.
        trained_langs = slice(max(1, len(self.languages)))
        top_lang = np.where(shares > 0, shares, monolingual_loglik)[
            trained_langs
        ].argmax(axis=0)

        labels = pa.array([*self.languages, UNDETERMINED])
        rows, lang_ids = np.nonzero((shares * is_identifiable).T)
        order = np.lexsort((-shares[lang_ids, rows], rows))
        mixture = pa.record_batch(
            {
                "lang": labels.take(lang_ids[order]),
                "share": shares[lang_ids, rows][order],
            }
        )
        return {
            "lang_pred": labels.take(
                np.where(is_identifiable, top_lang, len(self.languages))
            ),
            "score": np.minimum(shares[top_lang, np.arange(len(texts))] * confidence, 1)
            * is_identifiable,
            "languages": to_list_array(
                mixture.to_struct_array(), np.bincount(rows, minlength=len(texts))
            ),
        }

    def _word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return language-by-word likelihoods relative to each word's maximum, averaging overlapping n-gram orders."""
        lengths, ngrams = _ngram_buckets(vocabulary, self.log_probabilities.shape[1])
        byte_log_probs = sum(
            self.log_probabilities.take(bucket_ids, axis=1) for bucket_ids in ngrams
        )
        word_log_probs = run_sums(byte_log_probs, lengths) / len(NGRAM_ORDERS)
        return np.maximum(
            np.exp(word_log_probs - word_log_probs.max(axis=0)),
            np.float32(MIN_WORD_LIKELIHOOD),
        )


def fit_language_model(train_df: DataFrame) -> LanguageModel:
    """Fit a model to the n-gram counts of ``(text, lang)`` rows. Rows with no language or no letters are ignored."""
    train_df = train_df.filter(F.isnotnull("lang")).select(
        text_or_empty().alias("text"), F.col("lang").cast("string")
    )
    num_languages = train_df.agg(F.count_distinct("lang")).first()[0]
    num_buckets = max(1, min(MAX_BUCKETS, MODEL_CELLS // (num_languages + 1)))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in slice_by_bytes(texts):
                    counts[language] = counts.get(language, 0) + _ngram_counts(
                        texts[rows], num_buckets
                    )
        for language, count in counts.items():
            seen = np.flatnonzero(count)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "count": count[seen],
                }
            )

    counts_df = prepare_arrow_batches(train_df).mapInArrow(
        count_ngrams, "lang string, bucket long, count double"
    )
    totals = (
        counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages) + 1, num_buckets))
    lang_ids = pc.index_in(totals["lang"], pa.array(languages, totals["lang"].type))
    counts[lang_ids.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    counts[-1] = 1
    probabilities = (1 - SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / num_buckets
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the detected ``languages`` with their shares, largest first.

    The score is the predicted language's share of the words times the confidence in the selected languages. No
    shuffle is required, and each result depends only on the row's full ``text``. Text that is null or has no letters
    is labelled ``und`` with a score of 0, as is all text if the model has no trained languages. Ties are broken by
    the code-point order of the languages. Other columns are preserved unless they share a name with an output column.
    """
    # Each slice holds a likelihood per word and language, so use smaller slices when there are many languages.
    slice_bytes = max(1, SLICE_BYTES // (1 + len(model.languages) // 8))
    return with_struct_fields(
        prepare_arrow_batches(docs),
        apply_text_udf(model.identify, _RESULT_SCHEMA, slice_bytes),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return, unchanged, the rows whose ``wanted`` languages have a combined share of at least ``min_share``.

    ``wanted`` defaults to all trained languages. Because shares are summed, a text in three wanted languages passes
    even if none of them reaches the threshold alone. Text without letters has no language.
    """
    identified = identify_languages(
        docs.select(F.struct(*all_columns(docs)).alias("row"), "text"), model
    )
    matched = F.filter(
        "languages",
        lambda x: x["lang"].isin(list(model.languages if wanted is None else wanted)),
    )
    total_share = F.aggregate(matched, F.lit(0.0), lambda acc, x: acc + x["share"])
    return identified.filter(total_share >= min_share).select("row.*")


def _ngram_buckets(
    vocabulary: pa.Array, num_buckets: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each word's byte length and, per n-gram order, the hash bucket of the n-gram ending at each byte.

    Each word gets a trailing space, which counts towards its length. Zero padding marks word-initial n-grams.
    """
    word_bytes, lengths = string_bytes(
        pc.binary_join_element_wise(vocabulary.cast(pa.string()), " ", "")
    )
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    packed = np.zeros(len(word_bytes), np.int64)
    buckets_by_order = []
    for lag in range(max(NGRAM_ORDERS)):
        packed = packed << 8 | np.roll(word_bytes, lag) * (positions >= lag)
        if lag + 1 in NGRAM_ORDERS:
            buckets_by_order.append(
                ((mix64(packed << 3 | lag) >> 32) * num_buckets >> 32).astype(np.intp)
            )
    return lengths, buckets_by_order


def _ngram_counts(texts: pa.Array, num_buckets: int) -> np.ndarray:
    words = split_letter_words(texts)
    lengths, ngrams = _ngram_buckets(words.vocabulary, num_buckets)
    occurrences = np.repeat(np.bincount(words.ids, minlength=len(lengths)), lengths)
    return sum(
        np.bincount(bucket_ids, occurrences, num_buckets) for bucket_ids in ngrams
    ).astype(np.float64)


def _select_languages(likelihoods: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Greedily select each document's languages and return language-by-document shares, 0 where not selected.

    The full mixture gives an upper bound on any subset's likelihood, so most documents stop after the first language.
    """
    num_components = len(likelihoods)
    doc_indices = np.arange(len(lengths))
    uniform_shares = np.full(
        (num_components, len(lengths)), 1 / num_components, np.float32
    )
    proportions, max_loglik = _run_em(
        likelihoods, lengths, uniform_shares, EM_ITERATIONS
    )
    ranking = np.argsort(-proportions, axis=0, kind="stable")
    top_one_hot = (np.arange(num_components)[:, None] == ranking[0]).astype(np.float32)
    shares, loglik = _run_em(likelihoods, lengths, top_one_hot, iterations=0)
    penalty = PENALTY + PENALTY_PER_WORD * lengths
    for candidate in ranking[1:]:
        can_improve = max_loglik - loglik > penalty
        if not can_improve.any():
            break
        selected = shares > 0
        selected[candidate, doc_indices] = True
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, lengths), axis=1
        )
        initial_shares = (proportions * selected).compress(can_improve, axis=1)
        trial_shares, trial_loglik = _run_em(
            active_likelihoods, lengths[can_improve], initial_shares, EM_ITERATIONS
        )
        accepted = trial_loglik - loglik[can_improve] > penalty[can_improve]
        improved = doc_indices[can_improve][accepted]
        shares[:, improved], loglik[improved] = (
            trial_shares[:, accepted],
            trial_loglik[accepted],
        )
    return shares.astype(np.float64)


def _run_em(
    likelihoods: np.ndarray, lengths: np.ndarray, shares: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over all documents and return their shares and the resulting log-likelihoods.

    The number of iterations is fixed, so a document's result does not depend on the others in its batch.
    """
    for _ in range(iterations):
        responsibility = np.repeat(shares, lengths, axis=1)
        responsibility *= likelihoods
        responsibility /= responsibility.sum(axis=0)
        shares = run_sums(responsibility, lengths) / np.maximum(lengths, 1).astype(
            np.float32
        )
        # Flush tiny shares to zero to avoid subnormal floats, which are slow to multiply.
        shares[shares < 1e-12] = 0
    return shares, run_sums(
        np.log((np.repeat(shares, lengths, axis=1) * likelihoods).sum(axis=0)), lengths
    )
