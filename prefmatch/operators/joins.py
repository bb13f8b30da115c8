"""Equi-joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructField

from prefmatch.functions.conditions import all_of
from prefmatch.operators.layout import (
    estimate_size_bytes,
    get_min_heap_bytes,
    get_shuffle_task_count,
)
from prefmatch.sources.folders import materialize, get_shared_root

# Maximum broadcast size, in bytes of uncompressed rows. Unless overridden by this setting, it is a small
# fraction of the smallest heap, capped at MAX_BROADCAST_BYTES.
BROADCAST_LIMIT_SETTING = "spark.prefmatch.broadcastLimitBytes"
BROADCAST_HEAP_FRACTION = 1 / 32
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Assumed maximum ratio of in-memory size to on-disk size.
DECOMPRESSION_FACTOR = 16

# Each split of a hot key is this many times smaller than the average task workload, so that tasks stay balanced.
SPLITS_PER_TASK = 8

# Maximum number of duplicate rows that one bundle represents.
BUNDLE_SIZE = 256


def lookup(
    frame: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits skewed partitions.
    Splitting requires both sides to be shuffled for the join, which Spark would skip for a table just grouped
    by the same keys. Null-safe keys hash differently, so they force that shuffle.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = all_of(F.equal_null(key, alias) for key, alias in key_aliases.items())
    return frame.join(
        lookup_table.withColumnsRenamed(key_aliases), condition, how
    ).drop(*key_aliases.values())


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    The right side is measured first and broadcast if it fits the limit, so that no key is concentrated in one
    task. Otherwise the hot keys are salted. Salting reads both sides twice, so they are materialized first.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    return salted_join(materialize(left, "left"), materialize(right, "right"), keys)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size fits the limit. Larger DataFrames are left to a shuffle join."""
    return F.broadcast(frame) if fits_broadcast(frame) else frame


def broadcast_or_merge(frame: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but fall back to a merge hint so that Spark can't broadcast based on file size."""
    return F.broadcast(frame) if fits_broadcast(frame) else frame.hint("merge")


def prefilter_by_keys(
    frame: DataFrame, key_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter rows to the keys in ``key_values`` ahead of a join. Best effort: unmatched rows may remain.

    A small key set can be broadcast to drop rows before the shuffle. A large one would only add another shuffle.
    """
    return (
        frame.join(key_values, list(keys), "left_semi")
        if is_estimated_small(key_values)
        else frame
    )


def filter_by_values(frame: DataFrame, values: DataFrame | None) -> DataFrame:
    """Keep the rows that match ``values``, which must be small enough to broadcast. If it is None, keep all rows."""
    return (
        frame
        if values is None
        else frame.join(F.broadcast(values), values.columns, "left_semi")
    )


def is_estimated_small(frame: DataFrame) -> bool:
    """Return whether file sizes suggest that the DataFrame can be broadcast. This is an estimate and runs no job."""
    return estimate_size_bytes(frame) * DECOMPRESSION_FACTOR <= get_broadcast_limit(
        frame.sparkSession
    )


def fits_broadcast(frame: DataFrame, unless: str = "false") -> bool:
    """Run a Spark job to check that the DataFrame fits the broadcast limit and that no row matches ``unless``.

    The plans for larger data need the shared directory, so fail fast if it is missing, even while the data is small.
    """
    get_shared_root(frame.sparkSession)
    limit = get_broadcast_limit(frame.sparkSession)
    if limit <= 0:
        return False
    row_size_sql = " + ".join(map(_field_size_sql, frame.schema.fields))
    total_bytes, is_disqualified = frame.selectExpr(
        f"sum({row_size_sql})", f"bool_or({unless})"
    ).first()
    return (total_bytes or 0) <= limit and not is_disqualified


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, or 0 if the session has automatic broadcast joins disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    configured_limit = spark.conf.get(BROADCAST_LIMIT_SETTING, None)
    return int(
        configured_limit
        or min(BROADCAST_HEAP_FRACTION * get_min_heap_bytes(spark), MAX_BROADCAST_BYTES)
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join through a shuffle, salting hot keys so that the output is spread roughly evenly across tasks.

    AQE sees only a join's input bytes, not its output rows. Here each hot key is spread over a grid of salts:
    a left row is replicated across one grid row and a right row across one grid column, so each pair joins in
    exactly one cell. Salts are row hashes, so a retried task sends its rows to the same partitions.
    """
    salt_factors = F.broadcast(compute_salt_factors(left, right, keys))
    salt_cols = ["_left_salt", "_right_salt"]

    def add_salts(frame: DataFrame, side: str, other_side: str) -> DataFrame:
        splits, other_splits = (
            F.coalesce(f"_{name}_pieces", F.lit(1)) for name in (side, other_side)
        )
        salted = frame.join(
            salt_factors, F.xxhash64(*keys) == F.col("_key_hash"), "left"
        ).select(
            *frame.columns,
            F.pmod(F.xxhash64(*frame.columns), splits).alias(f"_{side}_salt"),
            F.explode(F.sequence(F.lit(0), other_splits - 1)).alias(
                f"_{other_side}_salt"
            ),
        )
        # An explicit partition count stops AQE from coalescing partitions whose input is small.
        return salted.repartition(
            get_shuffle_task_count(frame.sparkSession), *keys, *salt_cols
        )

    joined = add_salts(left, "left", "right").join(
        add_salts(right, "right", "left").hint("merge"), [*keys, *salt_cols]
    )
    return joined.drop(*salt_cols)


def compute_salt_factors(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the number of splits on each side for every hot key.

    A key is hot if it accounts for more than 1/n of the join's work, so there are fewer than n hot keys at any
    data size; n is ``SPLITS_PER_TASK`` times the number of tasks. The split counts are proportional to the
    key's row counts on the two sides, which minimizes replication.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    key_hashes = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    left_count = F.col("lefts")
    right_count = F.col("rights")
    cost = F.col("work")
    key_costs = (
        key_hashes.groupBy("_key_hash")
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
        .withColumn(
            "work", left_count.cast("double") * right_count + left_count + right_count
        )
    )
    target_cost = key_costs.agg(
        F.sum(cost) / (SPLITS_PER_TASK * get_shuffle_task_count(left.sparkSession))
    ).scalar()
    num_cells = F.col("cells")
    left_splits = F.least(
        num_cells, F.ceil(F.sqrt(num_cells * (left_count + 1.0) / (right_count + 1.0)))
    )
    return (
        key_costs.withColumn("cells", F.ceil(cost / target_cost))
        .filter(num_cells > 1)
        .select(
            "_key_hash",
            left_splits.alias("_left_pieces"),
            F.ceil(num_cells / left_splits).alias("_right_pieces"),
        )
    )


def bundle_copies(frame: DataFrame) -> DataFrame:
    """Collapse duplicate rows into numbered bundles, each with its row count in ``copies``.

    A join then evaluates each bundle once instead of once per duplicate. Identical rows would all get the same
    salt, whereas the bundles of a large group have different numbers and spread across partitions.
    """
    total, offset = F.col("copies"), F.col("bundle")
    return (
        frame.groupBy(*frame.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), total - 1, F.lit(BUNDLE_SIZE)))
        )
        .withColumn("copies", F.least(total - offset, F.lit(BUNDLE_SIZE)).cast("int"))
    )


def explode_duplicates(frame: DataFrame) -> DataFrame:
    """Expand each bundle back into ``copies`` duplicate rows."""
    return frame.withColumn(
        "bundle", F.explode(F.array_repeat("bundle", F.col("copies")))
    ).drop("bundle", "copies")


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that slightly overestimates the field's size in a Spark row, in bytes."""
    column = f"`{field.name}`"
    match field.dataType:
        case StringType() | BinaryType():
            size_sql = f"octet_length({column})"
        case AtomicType():
            size_sql = "0"
        case ArrayType(elementType=StringType()):
            size_sql = (
                f"16L * array_size({column}) + octet_length(concat_ws('', {column}))"
            )
        case ArrayType(elementType=AtomicType()):
            size_sql = f"8L * array_size({column})"
        case _:
            size_sql = f"octet_length(to_json({column}))"
    return f"16L + coalesce({size_sql}, 0)"
