"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard holds the rows whose key hash starts with the shard's bit prefix. A bucket over the byte limit splits on the
next bit without affecting other buckets. As a result, shards are random samples of the corpus, a key maps directly
to its shard, and when the corpus grows, rows either stay in their shard or move to one of its descendants.

A bucket id is an integer: a leading 1 bit followed by the prefix. The root is 1, and n has children 2n and 2n + 1.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefmatch.llm.columns import all_columns, text_or_empty
from prefmatch.operators.joins import broadcast_if_small, lookup
from prefmatch.operators.layout import get_shuffle_task_count
from prefmatch.operators.windows import with_row_number
from prefmatch.sources.folders import materialize

# Small enough for a data loader to shuffle by shard and hold several shards in memory.
SHARD_BYTES = 16 * 1024 * 1024

HASH_BITS = 62

# Split levels resolved per pass over the row sizes, beyond the minimum depth implied by the total size.
BITS_PER_PASS = 3


def assign_shards(
    docs: DataFrame, limit_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add a ``shard`` column to every row, with at most ``limit_bytes`` of UTF-8 text per shard.

    A shard name is ``h`` plus its hash prefix, such as ``h0110``. Rows with equal keys cannot be split by hash, so if
    they exceed the limit they go to overflow shards ``h0110-0``, ``h0110-1`` and so on. Null is treated as a regular
    key. A shard exceeds the limit only when it holds a single oversized text. Null text counts as zero bytes. An
    existing ``shard`` column is replaced, and empty input produces no shards.
    """
    hashed = docs.select(
        F.struct(*all_columns(docs.drop("shard"))).alias("row"),
        key_hash(F.col(key)).alias("hash"),
        F.octet_length(text_or_empty()).cast("bigint").alias("bytes"),
    )
    directory = build_directory(materialize(hashed.drop("row"), "sizes"), limit_bytes)
    bucketed = _assign_buckets(hashed, directory)
    name = _bucket_name(F.col("bucket"))
    if directory.filter(F.isnotnull("rows_per_shard")).isEmpty():
        return bucketed.select("row.*", name.alias("shard"))

    regular = bucketed.filter(F.isnull("rows_per_shard"))
    overflow = bucketed.filter(F.isnotnull("rows_per_shard")).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    order_by = [F.xxhash64(F.to_json("row")), F.col("serial")]
    numbered = with_row_number(
        materialize(overflow, "overflow"), ["bucket"], order_by, "number", "bigint"
    )
    overflow_name = F.concat_ws("-", name, F.expr("(number - 1) DIV rows_per_shard"))
    return regular.select("row.*", name.alias("shard")).union(
        numbered.select("row.*", overflow_name.alias("shard"))
    )


def write_shards(
    docs: DataFrame, folder: str, limit_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write each shard as one Parquet file in ``folder/shard=<name>`` and return a DataFrame over the output."""
    spark = docs.sparkSession
    sharded = assign_shards(docs, limit_bytes, key)
    sharded.repartition(get_shuffle_task_count(spark), "shard").write.partitionBy(
        "shard"
    ).parquet(folder, compression="zstd")
    return spark.read.schema(sharded.schema).parquet(folder)


def lookup_by_key(shards: DataFrame, value: object, key: str = "doc_id") -> DataFrame:
    """Look up rows in written shards by key (None matches null). Only the matching bucket's files are read."""
    key_literal = F.lit(value).cast(shards.schema[key].dataType)
    partition_filter = _bucket_name(key_hash(key_literal)).startswith(
        F.substring_index("shard", "-", 1)
    )
    return shards.filter(partition_filter & F.equal_null(key, key_literal))


def key_hash(key: Column) -> Column:
    """Hash a key to its bucket id at the maximum depth."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS) + (1 << HASH_BITS)


def build_directory(sizes: DataFrame, limit_bytes: int) -> DataFrame:
    """Return each leaf ``bucket`` with its ``depth``, ``bytes`` and ``rows``, given ``(hash, bytes)`` rows.

    ``rows_per_shard`` is set for oversized buckets whose rows all share one hash. Each pass aggregates only the rows
    of buckets that are still oversized, so later passes are cheap.
    """
    if limit_bytes < 1:
        raise ValueError("The limit must be at least one byte.")
    must_split = (F.col("bytes") > limit_bytes) & (F.col("lowest") < F.col("highest"))
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 1
    min_depth = 0
    max_depth = min(
        max(0, math.ceil(math.log2(total_bytes / limit_bytes))) + BITS_PER_PASS,
        HASH_BITS,
    )
    leaves = []
    while True:
        tree = materialize(
            _aggregate_bucket_sizes(sizes, min_depth, max_depth), "buckets"
        )
        parents = tree.filter(must_split).select(F.col("bucket").alias("parent"))
        with_parents = tree.join(
            parents, F.shiftright("bucket", 1) == F.col("parent"), "left"
        )
        leaves.append(
            with_parents.filter(
                ~must_split & (F.isnotnull("parent") | (F.col("depth") == min_depth))
            )
        )
        pending = tree.filter(must_split & (F.col("depth") == max_depth)).select(
            "bucket"
        )
        if pending.isEmpty():
            break
        in_pending_bucket = _ancestor_bucket("hash", HASH_BITS - max_depth) == F.col(
            "bucket"
        )
        sizes = materialize(
            sizes.join(broadcast_if_small(pending), in_pending_bucket, "left_semi"),
            "sizes",
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)

    needs_overflow = (F.col("bytes") > limit_bytes) & (F.col("rows") > 1)
    rows_per_shard = F.when(
        needs_overflow, F.greatest(F.floor(limit_bytes / F.col("largest")), F.lit(1))
    )
    buckets = reduce(DataFrame.union, leaves).withColumn(
        "rows_per_shard", rows_per_shard
    )
    return materialize(
        buckets.select("bucket", "depth", "bytes", "rows", "rows_per_shard"),
        "directory",
    )


def _aggregate_bucket_sizes(
    sizes: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Aggregate bucket sizes once at ``max_depth``, then roll them up to every depth from ``min_depth`` on."""
    deepest_buckets = sizes.groupBy(
        _ancestor_bucket("hash", HASH_BITS - max_depth).alias("deepest")
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("rows"),
        F.max("bytes").alias("largest"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    aggregations = {
        "bytes": F.sum,
        "rows": F.sum,
        "largest": F.max,
        "lowest": F.min,
        "highest": F.max,
    }
    return (
        deepest_buckets.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            "depth", _ancestor_bucket("deepest", f"{max_depth} - depth").alias("bucket")
        )
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
    )


def _assign_buckets(hashed: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up each row's ``bucket`` by hash prefix in a single equi-join.

    The index has about as many slots as there are buckets. Shallower buckets span several slots and deeper
    ones share a slot, so a few very deep buckets don't grow the index exponentially.
    """
    slot_bits = directory.count().bit_length()
    first_slot = F.expr(
        f"shiftright(shiftleft(bucket, {HASH_BITS} - depth), {HASH_BITS - slot_bits})"
    )
    extra_slots = F.expr(f"shiftleft(1L, greatest({slot_bits} - depth, 0)) - 1")
    index = directory.select(
        F.explode(F.sequence(first_slot, first_slot + extra_slots)).alias("slot"),
        "bucket",
        "depth",
        "rows_per_shard",
    )
    with_slots = hashed.withColumn(
        "slot", _ancestor_bucket("hash", HASH_BITS - slot_bits)
    )
    candidates = lookup(with_slots, broadcast_if_small(index), ["slot"], "inner")
    return candidates.filter(
        _ancestor_bucket("hash", f"{HASH_BITS} - depth") == F.col("bucket")
    )


def _bucket_name(bucket: Column) -> Column:
    return F.concat(F.lit("h"), F.substr(F.bin(bucket), F.lit(2)))


def _ancestor_bucket(bucket_col: str, levels: int | str) -> Column:
    return F.expr(f"shiftright({bucket_col}, {levels})")
