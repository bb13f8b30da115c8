"""License notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a given fraction of the template's distinct words. Blocks are
sliding windows with 50% overlap that are at least twice as long as the template, so every notice is fully contained
in some block, regardless of line wrapping or comment markers.

Words are ordered by ascending corpus frequency. Three filters then prune nearly all candidate pairs with no false
negatives (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008):

- Length filter: a block must contain at least as many template words as the required overlap.
- Prefix filter: the prefixes of the two sets must share a word, so an equi-join on prefix words finds all candidates.
- Positional filter: enough words must follow the first shared word on both sides.
"""

import math
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prefmatch.functions.conditions import all_of
from prefmatch.llm.columns import (
    ascii_lower,
    index_range,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from prefmatch.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from prefmatch.operators.layout import repartition_if_small
from prefmatch.sources.folders import materialize

# Matches a word in lowercased text: a run of digits, letters a-z and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MIN_CONTAINMENT = 0.9

# Minimum stride between blocks, in words. Longer templates use higher powers of this value.
MIN_STRIDE = 8


class _WordSet(NamedTuple):
    """A template's distinct words, the minimum overlap required for a match, and its block stride."""

    template: LicenseTemplate
    words: frozenset[str]
    needed: int
    stride: int


class LicenseScan(NamedTuple):
    """Scan results: ``documents`` has one row per input row, and ``matches`` one per matching block-template pair."""

    documents: DataFrame
    matches: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = MIN_CONTAINMENT,
) -> LicenseScan:
    """Scan ``(doc_id, text)`` rows for license phrases and templates.

    ``documents`` contains ``n_words``, the number of phrase matches (``n_base``), the start positions of the first
    and last phrase match (``first_word``, ``last_word``), the phrase labels (``base_labels``), the union of phrase
    and template labels (``labels``), and the highest containment (``score``), where a phrase match counts as 1.
    ``matches`` contains ``doc_id``, the block's word range from ``start`` to ``end`` (exclusive), the ``template``
    index, its ``label`` and the ``containment``.

    Null text is treated as empty: it has no labels, null positions and a score of 0. Each row is scanned
    independently, even if its id is null or duplicated, and other columns are ignored. If templates in a family tie,
    all their labels are included. Empty input produces empty results.
    """
    word_sets = [_build_word_set(template, containment) for template in templates]
    scanned = materialize(_scan_documents(docs, word_sets, phrases), "blocks")
    matches = _similarity_join(
        scanned.select("row", "doc_id", F.inline("blocks")), word_sets
    )

    template_labels = (
        _keep_best_per_family(matches)
        .groupBy("row")
        .agg(
            F.collect_set("label").alias("found"),
            F.max("containment").alias("containment"),
        )
    )
    base_labels = F.col("base_labels")
    documents = scanned.join(template_labels, "row", "left").select(
        "doc_id",
        *(
            F.col(name).cast("bigint")
            for name in ("n_words", "n_base", "first_word", "last_word")
        ),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(base_labels, F.coalesce("found", base_labels))),
            ",",
        ).alias("labels"),
        F.greatest("containment", (F.col("n_base") > 0).cast("double")).alias("score"),
    )
    end = (F.col("start") + 2 * F.col("stride")).alias("end")
    return LicenseScan(
        documents,
        matches.select("doc_id", "start", end, "template", "label", "containment"),
    )


def tokenize_license_text(text: str) -> list[str]:
    """Tokenize a template or phrase using the same rules as for documents."""
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _build_word_set(template: LicenseTemplate, containment: float) -> _WordSet:
    words = tokenize_license_text(template.text)
    if not words or not 0 < containment <= 1:
        raise ValueError(
            "Each template needs a word, and the containment must be above 0 and at most 1."
        )
    stride = MIN_STRIDE
    while stride < len(words):
        stride *= MIN_STRIDE
    return _WordSet(
        template,
        frozenset(words),
        math.ceil(round(containment * len(set(words)), 9)),
        stride,
    )


def _scan_documents(
    docs: DataFrame, word_sets: Sequence[_WordSet], phrases: Mapping[str, str]
) -> DataFrame:
    """Assign each document a ``row`` id and extract its phrase matches and candidate ``blocks`` in a single pass."""
    words, positions = F.col("words"), F.col("places")
    texts = repartition_if_small(docs.select("doc_id", "text"))
    tokenized = with_struct_fields(
        texts,
        F.struct(
            extract_words(ascii_lower(text_or_empty()), LICENSE_WORD_PATTERN).alias(
                "words"
            )
        ),
    )
    matches = F.concat(
        *(
            _find_phrase_positions(words, tokenize_license_text(phrase), label)
            for phrase, label in phrases.items()
        )
    )
    strides = sorted({ws.stride for ws in word_sets})
    blocks = (
        _candidate_blocks(
            words, stride, [ws for ws in word_sets if ws.stride == stride]
        )
        for stride in strides
    )
    return with_struct_fields(tokenized, F.struct(matches.alias("places"))).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(words).alias("n_words"),
        F.size(positions).alias("n_base"),
        F.array_min(positions["start"]).alias("first_word"),
        F.array_max(positions["start"]).alias("last_word"),
        F.array_distinct(positions["label"]).alias("base_labels"),
        F.concat(*blocks).alias("blocks"),
    )


def _find_phrase_positions(words: Column, phrase: Sequence[str], label: str) -> Column:
    def matches_at(start: Column) -> Column:
        return all_of(
            F.get(words, start + offset) == word for offset, word in enumerate(phrase)
        )

    search_length = F.when(F.array_contains(words, phrase[0]), F.size(words)).otherwise(
        0
    )
    starts = F.filter(index_range(search_length), matches_at)
    return F.transform(
        starts,
        lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
    )


def _candidate_blocks(
    words: Column, stride: int, word_sets: Sequence[_WordSet]
) -> Column:
    """Return the blocks for one stride that pass the length filter, each reduced to its distinct template words."""
    vocabulary = sorted(frozenset().union(*(ws.words for ws in word_sets)))

    def build_block(start: Column) -> Column:
        in_vocab = F.filter(
            F.slice(words, start + 1, 2 * stride), lambda word: word.isin(vocabulary)
        )
        return F.struct(
            F.lit(stride).alias("stride"),
            start.alias("start"),
            F.array_distinct(in_vocab).alias("words"),
        )

    min_overlap = min(ws.needed for ws in word_sets)
    blocks = F.transform(index_range(F.size(words), stride), build_block)
    return F.filter(blocks, lambda block: F.size(block["words"]) >= min_overlap)


def _similarity_join(blocks: DataFrame, word_sets: Sequence[_WordSet]) -> DataFrame:
    """Return each matching block-template pair once. Collected and broadcast data is bounded by the templates' size."""
    word_counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    vocabulary = frozenset().union(*(ws.words for ws in word_sets))
    words_by_frequency = sorted(
        vocabulary, key=lambda word: (word_counts.get(word, 0), word)
    )
    prefixes = _build_template_prefixes(
        blocks.sparkSession, word_sets, words_by_frequency
    )

    words = F.col("words")
    min_overlap = F.col("needed")
    shared = F.col("shared")
    # array_intersect preserves the order of its first argument.
    position_in_block = F.array_position(
        F.array_intersect(F.lit(words_by_frequency), words), F.col("word")
    )
    candidates = (
        blocks.withColumn("word", F.explode(words))
        .join(F.broadcast(prefixes), ["stride", "word"])
        .filter(
            (F.size(words) >= min_overlap)
            & (F.size(words) - position_in_block + 1 >= min_overlap)
        )
    )
    return (
        candidates.withColumn("shared", F.array_intersect("template_words", words))
        .filter((F.get(shared, 0) == F.col("word")) & (F.size(shared) >= min_overlap))
        .withColumns(
            {
                "overlap": F.size(shared),
                "containment": F.size(shared) / F.size("template_words"),
            }
        )
    )


def _build_template_prefixes(
    spark: SparkSession, word_sets: Sequence[_WordSet], word_order: Sequence[str]
) -> DataFrame:
    """Return one row per template and prefix ``word``: a word followed by enough others to reach the minimum overlap."""
    rows = (
        F.struct(
            F.lit(index).alias("template"),
            F.lit(ws.template.label).alias("label"),
            F.lit(ws.template.family).alias("family"),
            F.lit(ws.stride).alias("stride"),
            F.lit(ws.needed).alias("needed"),
            F.split(
                F.lit(" ".join(word for word in word_order if word in ws.words)), " "
            ).alias("template_words"),
        )
        for index, ws in enumerate(word_sets)
    )
    prefix = F.slice(
        "template_words", 1, F.size("template_words") - F.col("needed") + 1
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .withColumn("word", F.explode(prefix))
    )


def _keep_best_per_family(matches: DataFrame) -> DataFrame:
    """Keep matches that no template in the same family outscores in the same or an overlapping block."""
    match_score = F.struct("containment", "overlap")
    block_index = (F.col("start") / F.col("stride")).cast("bigint")
    overlap_window = (
        Window.partitionBy("row", "family", "stride")
        .orderBy(block_index)
        .rangeBetween(-1, 1)
    )
    return matches.withColumn(
        "is_best", match_score == F.max(match_score).over(overlap_window)
    ).filter("is_best")
