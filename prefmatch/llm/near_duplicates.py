"""Near-duplicate clustering with similarity sketches, LSH banding and exact verification on the full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are hashed into one bucket per sketch band, and
every pair in a bucket is either compared or already connected. Buckets are never capped and candidate pairs are never
materialized: documents are partitioned into blocks of bounded size that co-locate likely duplicates, and each task
compares its texts and returns only the edges that merge groups.

1. Each block is verified independently, along with the leader (smallest id) of each of its buckets. This resolves
   small groups, and connects a very large group in linear work because all its blocks share the same leaders.
2. In buckets that still span several groups, outliers (members outside the largest group) are verified against every
   block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.llm.batches import (
    to_list_array,
    prepare_arrow_batches,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    run_sums,
    mix64,
)
from prefmatch.llm.columns import all_columns, text_or_empty
from prefmatch.llm.sketches import (
    compute_band_keys,
    build_shingle_sets,
    compute_similarity_sketches,
)
from prefmatch.operators.components import connected_components
from prefmatch.operators.joins import skew_aware_join, broadcast_if_small, lookup
from prefmatch.operators.layout import get_shuffle_task_count
from prefmatch.sources.folders import materialize

# Target shingles per block. Each document adds a fixed overhead, which bounds the size of blocks of tiny documents.
BLOCK_SHINGLES = 400_000
DOCUMENT_SHINGLES = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With the default bands, a pair at exactly 80 percent similarity is missed about three times in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_bins: int = 6

    def sketch(self, texts: pa.Array) -> dict:
        sets = build_shingle_sets(texts, self.shingle_words)
        band_keys = compute_band_keys(
            compute_similarity_sketches(sets, self.bands * self.band_bins), self.bands
        )
        digest = np.column_stack(
            [
                run_sums(mix64(hashes), sets.sizes)
                for hashes in (sets.hashes, ~sets.hashes)
            ]
        )
        return {
            "n_shingles": sets.sizes,
            "digest": to_list_array(
                digest.view(np.int64).ravel(), np.full(len(texts), 2)
            ),
            "buckets": to_list_array(
                band_keys.ravel(), np.full(len(texts), self.bands)
            ),
        }

    def link(self, cell: pa.Table) -> pa.Table:
        """Return edges that merge the groups of similar ``(group, text, buckets)`` rows sharing a bucket."""
        sizes, shingles, _ = build_shingle_sets(
            cell["text"].combine_chunks(), self.shingle_words
        )
        offsets = lengths_to_offsets(sizes)
        in_row = np.zeros(shingles.max(initial=0) + 1, np.int32)
        bucket_index = _SharedBucketIndex(cell["buckets"].combine_chunks())
        old_groups = cell["group"].to_numpy()
        groups = old_groups.copy()
        for row in range(len(cell)):
            is_similar_size = 100 * np.minimum(
                sizes, sizes[row]
            ) >= self.percent * np.maximum(sizes, sizes[row])
            candidates = row + np.flatnonzero(
                (is_similar_size & (groups != groups[row]) & (sizes > 0))[row:]
            )
            if not len(candidates) or not len(
                candidates := candidates[bucket_index.of(row)[candidates]]
            ):
                continue
            row_shingles = shingles[offsets[row] : offsets[row + 1]]
            in_row[row_shingles] = 1
            overlap = run_sums(
                in_row[shingles[concat_ranges(offsets[candidates], sizes[candidates])]],
                sizes[candidates],
            ).astype(np.int64)
            in_row[row_shingles] = 0
            matches = candidates[
                100 * overlap
                >= self.percent * (sizes[candidates] + sizes[row] - overlap)
            ]
            if len(matches):
                groups_to_merge = groups[np.append(matches, row)]
                groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
        return pa.table(
            {
                "node": old_groups[old_groups != groups],
                "other": groups[old_groups != groups],
            }
        )


class _SharedBucketIndex:
    """Inverted index for finding the rows of a cell that share a bucket with a given row."""

    def __init__(self, buckets: pa.ListArray):
        self._buckets = buckets.flatten().dictionary_encode().indices.to_numpy()
        self._bounds = lengths_to_offsets(buckets.value_lengths().to_numpy())
        self._members = pc.list_parent_indices(buckets).to_numpy()[
            np.argsort(self._buckets)
        ]
        self._sizes = np.bincount(self._buckets)
        self._starts = lengths_to_offsets(self._sizes)

    def of(self, row: int) -> np.ndarray:
        row_buckets = self._buckets[self._bounds[row] : self._bounds[row + 1]]
        shares_bucket = np.zeros(len(self._bounds) - 1, bool)
        shares_bucket[
            self._members[
                concat_ranges(self._starts[row_buckets], self._sizes[row_buckets])
            ]
        ] = True
        return shares_bucket


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``(doc_id, text)`` row.

    The component id is the smallest id in the connected component, and the document with that id is kept. A null or
    blank text has no shingles and matches nothing. Rows that share an id are treated as one document with the edges
    of all its texts. A row with a null id matches nothing and is kept, with a null component id. Other columns are
    ignored, and empty input returns an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sketch = apply_text_udf(
        config.sketch, "n_shingles long, digest array<long>, buckets array<long>"
    )
    sketches = materialize(
        prepare_arrow_batches(docs).select("doc_id", F.inline(F.array(sketch))),
        "sketches",
    )

    valid_docs = sketches.filter((F.col("n_shingles") > 0) & F.isnotnull("doc_id"))
    aggs = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    unique_docs = materialize(
        valid_docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *aggs),
        "originals",
    )
    exact_matches = lookup(
        valid_docs,
        unique_docs.select("digest", F.col("doc_id").alias("other")),
        ["digest"],
        "inner",
    )

    members = _get_bucket_members(unique_docs)
    texts = _join_candidate_texts(members, docs)
    members = _assign_blocks(members, block_shingles)
    with_leaders = members.select(
        F.col("block").alias("cell"),
        F.explode(F.array("doc_id", "leader")).alias("doc_id"),
    )
    edges = _verify_candidates(
        with_leaders.withColumn("group", F.col("doc_id")), texts, config
    )
    components = connected_components(
        edges.union(exact_matches.select("doc_id", "other"))
    )
    components = materialize(components.select("node", "smallest"), "groups")

    grouped = _merge_groups(sketches.withColumn("group", F.col("doc_id")), components)
    unresolved = _find_unresolved_members(
        _merge_groups(members.withColumn("group", F.col("doc_id")), components)
    )
    if not unresolved.isEmpty():
        assignments = _assign_outlier_cells(
            _assign_blocks(unresolved, block_shingles, F.max("is_stray"))
        )
        grouped = _merge_groups(
            grouped,
            connected_components(_verify_candidates(assignments, texts, config)),
        )
    is_kept = F.equal_null("doc_id", "group").alias("kept")
    return grouped.select(
        "doc_id", "n_shingles", F.col("group").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group. Ties between rows with the kept id are broken by row hash."""
    duplicates = (
        find_near_duplicates(docs, config)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    duplicates = materialize(duplicates.drop("count"), "duplicates")
    rows = docs.select("doc_id", F.struct(*all_columns(docs)).alias("row"))
    unique_rows = rows.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    if (repeated_ids := duplicates.filter("kept")).isEmpty():
        return unique_rows.select("row.*")
    canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduped = (
        rows.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(canonical_row)
    )
    return unique_rows.union(deduped).select("row.*")


def _get_bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return one row per document and shared ``bucket``, with the bucket's smallest id as ``leader``."""
    exploded = unique_docs.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared = (
        exploded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    shared = materialize(shared.drop("n"), "buckets")
    return materialize(exploded.join(broadcast_if_small(shared), "bucket"), "members")


def _join_candidate_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each candidate's ``text`` and shared ``buckets``. This is the second and final scan of the corpus."""
    candidates = materialize(
        members.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets")),
        "candidates",
    )
    texts = docs.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    return materialize(texts.join(candidates, "doc_id"), "texts")


def _assign_blocks(
    members: DataFrame, block_shingles: int, *extra_keys: Column
) -> DataFrame:
    """Add a ``block`` that co-locates documents by smallest leader and ``extra_keys``, salting oversized keys."""
    load = F.col("load")
    doc_loads = members.groupBy("doc_id").agg(
        F.xxhash64(F.min("leader"), *extra_keys).alias("home"),
        (F.max("n_shingles") + DOCUMENT_SHINGLES).alias("load"),
    )
    salt_counts = doc_loads.groupBy("home").agg(
        F.ceil(2 * F.sum(load) / block_shingles).alias("parts")
    )
    n_blocks = doc_loads.agg(F.ceil(F.sum(load) / block_shingles)).scalar()
    block = F.pmod(
        F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), F.col("parts"))), n_blocks
    )
    blocks = lookup(doc_loads, salt_counts, ["home"]).select(
        "doc_id", block.alias("block")
    )
    return materialize(members.join(blocks, "doc_id"), "blocks")


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare texts within each cell of the ``(cell, doc_id, group)`` assignments and return edges between groups."""
    cells = (
        assignments.distinct()
        .join(texts, "doc_id")
        .repartition(get_shuffle_task_count(texts.sparkSession), "cell")
    )
    return cells.groupBy("cell").applyInArrow(
        lambda cell: config.link(cell), "node long, other long"
    )


def _merge_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` with the smallest id in its connected component."""
    joined = lookup(
        df, components.select(F.col("node").alias("group"), "smallest"), ["group"]
    )
    return joined.withColumn("group", F.coalesce("smallest", "group")).drop("smallest")


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several groups and blocks, flagging outliers as ``is_stray``.

    Leaders are excluded because they have already been compared with every member of their buckets.
    """
    non_leaders = members.filter(F.col("doc_id") != F.col("leader"))
    is_unresolved = (F.count("*") > 1) & (F.min("first") < F.max("last"))
    buckets = (
        non_leaders.groupBy("bucket", "group")
        .agg(
            F.count("*").alias("n"),
            F.min("block").alias("first"),
            F.max("block").alias("last"),
        )
        .groupBy("bucket")
        .agg(F.max_by("group", "n").alias("main"), is_unresolved.alias("open"))
        .filter("open")
    )
    unresolved = lookup(non_leaders, buckets, ["bucket"], "inner").withColumn(
        "is_stray", F.col("group") != F.col("main")
    )
    return materialize(unresolved.drop("block", "main", "open"), "unsettled")


def _assign_outlier_cells(members: DataFrame) -> DataFrame:
    """Assign documents to cells, one per block pair, so each outlier is compared with all members of its bucket."""
    outliers = members.filter("is_stray")

    def assign_cells(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            left,
            right.select("bucket", F.col("block").alias("host")).distinct(),
            ["bucket"],
        )
        cell = F.xxhash64(F.least("block", "host"), F.greatest("block", "host"))
        return joined.select(cell.alias("cell"), "doc_id", "group")

    return assign_cells(members, outliers).union(assign_cells(outliers, members))
