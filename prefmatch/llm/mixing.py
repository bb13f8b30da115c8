"""Resample sources to target mixture weights using entropy balancing.

Each document gets a sampling rate, its expected number of copies. Among all rates that meet the word count targets,
the chosen ones minimise the KL divergence from the corpus's original distribution of words (Hainmueller, "Entropy
Balancing for Causal Effects", 2012). The solution is an exponential tilt,

    rate = min(max_copies, exp(multiplier of the source + multipliers of the conditions that the document meets)),

and Newton's method finds the multipliers by minimising the convex dual. Entropy is computed over words rather than
documents, so the tilt is not biased towards short or long documents.

Documents with the same source and the same conditions form a cell (stratum) and share a rate, so the corpus is read
once and the solver iterates over cells. This scales to any number of sources: their block of the Hessian is diagonal
and is eliminated on the executors, so the driver only solves a system with one row per condition.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefmatch.llm.columns import all_columns, index_range, text_or_empty, extract_words
from prefmatch.operators.joins import broadcast_if_small, lookup
from prefmatch.operators.layout import repartition_if_small
from prefmatch.operators.windows import with_row_number
from prefmatch.sources.folders import materialize

# The solver has converged when every target is met within this relative tolerance.
TOLERANCE = 1e-6
MAX_ITERATIONS = 60

# A cell at the rate cap has zero curvature. Use a small value instead so that a source can always move off the cap.
CEILING_CURVATURE = 0.1

# Approximate sampling bucket size, which grows to sqrt(n) for a large cell of n documents. Rounding processes only
# one bucket per cell document by document.
STRETCH_DOCUMENTS = 256

_CELL = ["source", "meets"]

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


class ShareConstraint(NamedTuple):
    """Requires documents matching ``condition`` to make up ``fraction`` of the words in the mix."""

    condition: Column
    fraction: float


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, defaulting to ``others``. The key ``None`` matches a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.equal_null("source", F.lit(source)), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(others))))

    return add_weights


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to the sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, [], [F.col("source").asc_nulls_last()], "place"
        )
        weight = F.lit(list(map(float, weights)))[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``cells`` holds each cell's ``rate`` and identifies the documents that get an extra copy."""

    docs: DataFrame
    placement: Sequence[Column]
    sizes: DataFrame
    cells: DataFrame

    def decisions(self) -> DataFrame:
        """Return each input row's word count, source size and target, sampled word count, rate and copy count."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        copies_df = self._with_copies(self.sizes)
        return copies_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "rate",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, repeated once per copy."""
        keyed_df = self.docs.select(
            F.struct(*all_columns(self.docs)).alias("row"), *self.placement
        )
        return (
            self._with_copies(keyed_df)
            .select("row", F.explode(index_range(F.col("copies"))))
            .select("row.*")
        )

    def _with_copies(self, keyed_df: DataFrame) -> DataFrame:
        bucket = _sampling_bucket()
        boundary_bucket = F.col("last_stretch")
        is_selected = (bucket == boundary_bucket) & F.array_contains(
            "winners", F.col("ticket")
        )
        extra_copy = F.when((bucket < boundary_bucket) | is_selected, 1).otherwise(0)
        joined = lookup(keyed_df, broadcast_if_small(self.cells), _CELL)
        return joined.withColumn("copies", (F.floor("rate") + extra_copy).cast("int"))


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    shares: Sequence[ShareConstraint] = (),
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` documents totalling ``budget`` times the input word count.

    The budget is allocated to sources by weight. Each source is capped at ``max_copies`` times its word count, and
    the excess is redistributed to the others. Each cell's sampled word count is within half a document of the count
    implied by its rate, and sampling is deterministic for a given input and seed. Raises ``ValueError`` if the
    ``shares`` constraints are infeasible.

    Null text has zero words, and documents without words are still sampled at their cell's rate. A null source is
    treated as a separate source, and a null condition as false. Rows with the same id and text are all counted, but
    are rounded together as one document. Other columns pass through unchanged. Empty input produces an empty mix.
    """
    indicators = [F.when(share.condition, 1.0).otherwise(0.0) for share in shares]
    key_cols = [
        F.col("source"),
        F.array(*indicators).cast("array<double>").alias("meets"),
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("ticket"),
    ]
    size = F.size(extract_words(text_or_empty())).cast("bigint").alias("size")
    sizes = materialize(
        repartition_if_small(docs).select("doc_id", size, *key_cols), "sizes"
    )
    cells = materialize(
        sizes.groupBy(*_CELL).agg(
            F.sum("size").alias("words"), F.count("*").alias("docs")
        ),
        "cells",
    )
    sources = weight_fn(
        cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    targets = compute_capped_targets(
        materialize(sources, "sources"), budget, max_copies
    )
    rates = solve_sampling_rates(
        lookup(cells, targets, ["source"]),
        [share.fraction for share in shares],
        max_copies,
    )
    return MixPlan(
        docs,
        key_cols,
        sizes,
        materialize(lookup(rates, _round_rates(sizes, rates), _CELL), "mix"),
    )


def compute_capped_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` word count, capped at ``max_copies`` times its size.

    Uses water-filling: targets are weights times a common scale, which grows until uncapped sources absorb the excess.
    """
    weight = F.col("weight")
    cap = max_copies * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-14):
            return sources.select(
                "source", "source_size", F.least(weight * scale, cap).alias("target")
            )
        scale = next_scale


def solve_sampling_rates(
    cells: DataFrame, fractions: Sequence[float], max_copies: int
) -> DataFrame:
    """Add ``rate`` to ``(source, meets, words, source_size, target)`` cells using Newton's method on the dual."""
    target = F.col("target")
    max_rate = float(max_copies)
    # Excluded and fully capped sources have boundary solutions, so their rates are fixed rather than optimised.
    fixed_rate = F.when(target <= 0, 0.0).when(
        target >= max_rate * F.col("source_size"), max_rate
    )
    rate = F.coalesce(fixed_rate, F.least(F.exp("tilt"), F.lit(max_rate)))
    curvature_scale = F.when(fixed_rate.isNotNull(), 0.0).when(
        F.col("tilt") > math.log(max_rate), CEILING_CURVATURE
    )
    sample_size = F.col("words") * rate
    state = cells.withColumn("tilt", F.lit(0.0))
    for _ in range(MAX_ITERATIONS):
        state = materialize(state, "tilts")
        evaluated = state.withColumns(
            {
                "taken": sample_size,
                "curvature": sample_size * curvature_scale.otherwise(1.0),
            }
        )
        error, next_state = _newton_step(evaluated, fractions)
        if error <= TOLERANCE:
            return state.select(*cells.columns, rate.alias("rate"))
        state = next_state.select(*state.columns)
    raise ValueError(
        f"The shares can't be met with at most {max_copies} copies of a document."
    )


def _newton_step(
    cells: DataFrame, fractions: Sequence[float]
) -> tuple[float, DataFrame]:
    """Return the maximum relative target error and the cells with ``tilt`` updated by one damped Newton step.

    The gradient of the dual is each target's residual. Each Hessian entry is the total curvature of the cells shared
    by two targets.
    """
    indices = range(len(fractions))
    meets = F.col("meets")
    sampled = F.col("taken")
    curvature = F.col("curvature")
    residual = F.col("lacking")
    sources = cells.groupBy("source").agg(
        F.max("target").alias("target"),
        (F.max("target") - F.sum(sampled)).alias("lacking"),
        F.nullifzero(F.sum(curvature)).alias("curvature"),
        *(F.sum(sampled * meets[i]).alias(f"met_{i}") for i in indices),
        *(
            F.sum(curvature * meets[i] * meets[j]).alias(f"common_{i}_{j}")
            for i in indices
            for j in indices
        ),
    )
    diagonal = [F.col(f"common_{i}_{i}") for i in indices]
    coupling = [F.zeroifnull(diagonal[i] / curvature) for i in indices]
    share_residuals = [
        fractions[i] * F.col("target") - F.col(f"met_{i}") for i in indices
    ]
    share_errors = [
        F.try_divide(F.abs(F.sum(share_residuals[i])), F.sum("target")) for i in indices
    ]
    error, gradient, hessian = sources.agg(
        F.greatest(
            F.lit(0.0), F.max(F.try_divide(F.abs(residual), "target")), *share_errors
        ),
        F.array(*(F.sum(share_residuals[i] - coupling[i] * residual) for i in indices)),
        F.array(
            *(
                F.sum(F.col(f"common_{i}_{j}") - coupling[i] * diagonal[j])
                for i in indices
                for j in indices
            )
        ),
    ).first()

    deltas = [0.0] * len(fractions)
    if fractions and error > TOLERANCE:
        direction = np.linalg.lstsq(
            np.reshape(hessian, (len(fractions), -1)), gradient, rcond=1e-10
        )[0]
        deltas = (direction / max(1.0, np.abs(direction).max())).tolist()
    # exp() grows faster than its linear approximation, so damp positive steps with log1p to avoid overshooting.
    step = F.zeroifnull(residual / curvature)
    source_delta = F.when(step > 0, F.log1p(step)).otherwise(
        F.greatest(step, F.lit(-1.0))
    )
    source_delta -= sum(coupling[i] * deltas[i] for i in indices)
    joined = lookup(
        cells, sources.select("source", source_delta.alias("move")), ["source"]
    )
    return error, joined.withColumn(
        "tilt",
        F.col("tilt") + F.col("move") + sum(meets[i] * deltas[i] for i in indices),
    )


def _sampling_bucket() -> Column:
    """Return a document's bucket within its cell, derived from its sampling hash (``ticket``)."""
    return F.pmod(
        F.xxhash64("ticket"),
        F.ceil(F.least(F.sqrt("docs"), F.col("docs") / STRETCH_DOCUMENTS)),
    )


def _round_rates(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """Round rates by finding each cell's boundary bucket (``last_stretch``) and its selected hashes (``winners``).

    A cell of n documents is hashed into at most sqrt(n) buckets, which get an extra copy in order until the quota from
    the fractional part of the rate is exhausted. Only the boundary bucket, where that happens, is collected to an array.
    """
    size = F.col("size")
    remaining_quota = F.col("wanted")
    quotas = rates.select(
        *_CELL, "docs", (F.col("words") * (F.col("rate") % 1)).alias("quota")
    )
    bucketed = lookup(
        sizes.filter(size > 0), broadcast_if_small(quotas), _CELL
    ).withColumn("last_stretch", _sampling_bucket())
    preceding_words = (
        F.sum(size).over(Window.partitionBy(*_CELL).orderBy("last_stretch")) - size
    )
    boundary_buckets = (
        bucketed.groupBy(*_CELL, "quota", "last_stretch")
        .agg(F.sum(size).alias("size"))
        .withColumn("wanted", F.col("quota") - preceding_words)
        .filter((remaining_quota > 0) & (remaining_quota <= size))
        .select(*_CELL, "last_stretch", "wanted")
    )
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct(size, "ticket")), asc=False
    )
    return (
        lookup(bucketed, boundary_buckets, [*_CELL, "last_stretch"], "inner")
        .groupBy(*boundary_buckets.columns, "ticket")
        .agg(F.sum(size).alias("size"))
        .groupBy(*boundary_buckets.columns)
        .agg(sorted_candidates.alias("entrants"), F.sum(size).alias("size"))
        .select(
            *_CELL,
            "last_stretch",
            _sample_extra_copies(F.col("entrants"), size, remaining_quota).alias(
                "winners"
            ),
        )
    )


def _sample_extra_copies(candidates: Column, words: Column, wanted: Column) -> Column:
    """Sample documents totalling about ``wanted`` of the candidates' ``words`` and return their sampling hashes.

    Candidates must be sorted longest first. Each is selected with probability remaining quota / remaining words, unless
    the shorter documents after it could compensate for only one of the two outcomes. The final rounding error is
    therefore determined by the shortest documents.
    """

    def make_state(wanted: Column, words: Column, selected: Column) -> Column:
        return F.struct(
            wanted.alias("wanted"), words.alias("words"), selected.alias("winners")
        )

    def sample(state: Column, candidate: Column) -> Column:
        words_left = state["words"] - candidate["size"]
        quota_left = state["wanted"] - candidate["size"]
        excess = F.greatest(-quota_left, F.lit(0.0))
        shortfall = F.greatest(state["wanted"] - words_left, F.lit(0.0))
        is_drawn = (candidate["ticket"] / 2.0**64 + 0.5) * state["words"] < state[
            "wanted"
        ]
        is_selected = F.when(excess == shortfall, is_drawn).otherwise(
            excess < shortfall
        )
        selected_state = make_state(
            quota_left,
            words_left,
            F.concat(state["winners"], F.array(candidate["ticket"])),
        )
        return F.when(is_selected, selected_state).otherwise(
            make_state(state["wanted"], words_left, state["winners"])
        )

    return F.aggregate(
        candidates, make_state(wanted, words, F.array().cast("array<bigint>")), sample
    )["winners"]
