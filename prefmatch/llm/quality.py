"""Document quality scoring with heuristic rules combined by weak supervision.

Each rule votes that a document is good or bad, or abstains. No labels are needed: expectation-maximisation (EM)
estimates each rule's accuracy on good and bad documents from the agreement between rules (Dawid and Skene, 1979).
Documents are then scored by their posterior probability of being good, so a single noisy rule can't reject a
document as it would if all rules had to pass.

Documents with the same votes are indistinguishable to the model. Spark counts each vote pattern over the whole
corpus, and EM iterates on those counts, of which there are at most ``3 ** len(rules)``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.llm.columns import (
    WORD_PATTERN,
    index_range,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from prefmatch.operators.layout import repartition_if_small
from prefmatch.sources.folders import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard filters: the minimum word count, and the maximum percentage of words in repeated n-grams (n = WINDOW_WORDS).
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# The most frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "in", "a", "is", "that", "for", "with"),
    *("der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "nicht"),
    *("le", "la", "les", "de", "des", "et", "un", "une", "du", "dans"),
    *("el", "los", "las", "que", "y", "en", "del", "se", "por", "con"),
)

# Label model priors, weighted by a pseudo-count of PRIOR_VOTES. Each rule targets one kind of low-quality text, so
# it passes nearly all good documents but catches only some bad ones.
PRIOR_ACCURACY_ON_GOOD = 0.99
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_GOOD_SHARE = 0.8
PRIOR_VOTES = 10
MAX_ITERATIONS = 500


class LabelingRule(NamedTuple):
    """Threshold rule on ``count / per``: votes good up to ``good_at``, bad from ``bad_at``, and abstains in between.

    If ``bad_at`` is less than ``good_at``, the direction is reversed and low ratios are bad. The rule also abstains
    when the denominator is below ``least``, because the ratio is then unreliable.
    """

    name: str
    count: str
    per: str
    good_at: float
    bad_at: float
    least: int = 1

    def vote(self) -> Column:
        sign = 1 if self.bad_at > self.good_at else -1
        ratio = F.when(
            F.col(self.per) >= self.least, sign * F.try_divide(self.count, self.per)
        )
        return (
            F.when(ratio >= sign * self.bad_at, BAD)
            .when(ratio <= sign * self.good_at, GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols", "n_words", good_at=0.05, bad_at=0.2),
    LabelingRule("letters", "n_letters", "word_chars", good_at=0.92, bad_at=0.75),
    LabelingRule("plain_words", "n_plain_words", "n_words", good_at=0.85, bad_at=0.7),
    LabelingRule(
        "function_words",
        "n_function_words",
        "n_words",
        good_at=0.08,
        bad_at=0.04,
        least=MIN_WORDS,
    ),
    LabelingRule("capitals", "n_capitals", "n_letters", good_at=0.1, bad_at=0.4),
    LabelingRule(
        "punctuation_runs", "n_punctuation_runs", "n_words", good_at=0.02, bad_at=0.2
    ),
    LabelingRule("long_words", "word_chars", "n_words", good_at=8, bad_at=14),
    LabelingRule("stutters", "n_stutters", "n_words", good_at=0.05, bad_at=0.3),
    LabelingRule("variety", "n_distinct_words", "n_words", good_at=0.3, bad_at=0.15),
    LabelingRule(
        "repeated_lines", "n_dup_lines", "n_lines", good_at=0.1, bad_at=0.5, least=4
    ),
    LabelingRule(
        "repeated_passages", "n_repeat_words", "n_words", good_at=0.1, bad_at=0.3
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model: the fraction of good documents, and each rule's accuracy on good and bad documents."""

    rules: Sequence[LabelingRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the log-likelihood ratios of each rule's good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior_logit, good_llrs, bad_llrs = self.log_odds()
        vote_llrs = (
            F.when(votes[i] == GOOD, good_llr)
            .when(votes[i] == BAD, bad_llr)
            .otherwise(0.0)
            for i, (good_llr, bad_llr) in enumerate(
                zip(good_llrs.tolist(), bad_llrs.tolist())
            )
        )
        return 1 / (1 + F.exp(-sum(vote_llrs, F.lit(prior_logit))))


def judge_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return text counts, ``base_failed``, ``kept``, ``probability`` and ``objections`` per ``(doc_id, text)`` row.

    A document is kept if it passes both hard filters and its probability of being good is at least
    ``min_probability``. ``objections`` lists the rules that voted it bad.

    A null or empty text has zero counts and fails. Every row is scored, even if its id is null or duplicated, and
    other columns are ignored. Empty input returns an empty result.
    """
    counts = materialize(compute_text_counts(docs), "counts")
    model = fit_label_model(counts, rules)
    n_words, votes = F.col("n_words"), F.col("votes")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    violations = F.filter(
        F.lit([rule.name for rule in rules]), lambda _, i: votes[i] == BAD
    )
    scored = counts.withColumn("votes", _votes(rules)).withColumn(
        "probability", model.probability(votes)
    )
    is_kept = ~failed & (F.col("probability") >= min_probability)
    result_cols = (
        failed.alias("base_failed"),
        is_kept.alias("kept"),
        "probability",
        violations.alias("objections"),
    )
    return scored.select(*counts.columns, *result_cols)


def fit_label_model(
    counts: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies with EM from their votes on all rows returned by ``compute_text_counts``."""
    patterns = sorted(counts.groupBy(_votes(rules)).count().collect())
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rules))
    n_docs = np.array([count for _, count in patterns], float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    voted = votes != ABSTAIN

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + PRIOR_VOTES * prior) / (trials + PRIOR_VOTES)

    # Initialise with "all rules must pass" to fix which of the two latent classes is the good one.
    posterior = 1.0 - voted_bad.any(axis=1)
    for _ in range(MAX_ITERATIONS):
        n_good = n_docs * posterior
        n_bad = n_docs * (1 - posterior)
        acc_good = smooth_rate(
            n_good @ voted_good, n_good @ voted, PRIOR_ACCURACY_ON_GOOD
        )
        # Clamp to chance level: a rule may be uninformative, but its votes are never inverted.
        acc_bad = np.maximum(
            smooth_rate(n_bad @ voted_bad, n_bad @ voted, PRIOR_ACCURACY_ON_BAD),
            1 - acc_good,
        )
        model = LabelModel(
            rules,
            float(smooth_rate(n_good.sum(), n_docs.sum(), PRIOR_GOOD_SHARE)),
            acc_good,
            acc_bad,
        )
        prior_logit, good_llrs, bad_llrs = model.log_odds()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-(prior_logit + voted_good @ good_llrs + voted_bad @ bad_llrs))
        )
        if np.allclose(previous, posterior, rtol=0, atol=1e-9):
            break
    return model


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts that the rules vote on, in a single scan with no shuffle."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    text_parts = F.struct(
        extract_words(text).alias("words"), non_blank_lines.alias("lines")
    )
    df = with_struct_fields(
        repartition_if_small(docs.select("doc_id", text_or_empty().alias("text"))),
        text_parts,
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeated")),
        "n_lines": F.size(lines),
        "n_letters": F.length(F.regexp_replace(F.concat_ws("", words), r"\P{L}+", "")),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_punctuation_runs": count_matches(r"[!?#*$%&=~]{2,}"),
        "n_plain_words": count_matches(
            r"""(?<!\S)["'(]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+["')]?[.,;:!?]?(?!\S)"""
        ),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(*FUNCTION_WORDS))
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    count_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return _with_repeated_windows(df).select("doc_id", *count_cols)


def _votes(rules: Sequence[LabelingRule]) -> Column:
    return F.array(*(rule.vote() for rule in rules))


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeated``: the sorted start positions of the n-grams of ``words`` that occur more than once.

    Most texts have no repeats and are ruled out by comparing n-gram hashes. For the rest, the n-grams themselves
    are sorted so that duplicates are adjacent.
    """
    words = F.col("words")
    sorted_ngrams = F.col("ordered")
    starts = index_range(F.size(words) - (WINDOW_WORDS - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(sorted_ngrams, i - 1)["window"], F.get(sorted_ngrams, i + 1)["window"]
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    has_duplicate_hash = F.size(F.array_distinct(hashes)) < F.size(starts)
    sort_expr = F.when(
        has_duplicate_hash, F.sort_array(F.transform(starts, build_ngram_struct))
    )
    df = with_struct_fields(df, F.struct(sort_expr.alias("ordered")))
    return with_struct_fields(
        df,
        F.struct(
            F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]).alias(
                "repeated"
            )
        ),
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlapping words once."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.zeroifnull(F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x))
