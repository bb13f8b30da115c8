"""Helpers for partitioning expensive per-row work and avoiding its recomputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Up to this much input per core, a shuffle takes about a second, and files may have too few row groups to use all cores.
SMALL_BYTES_PER_CORE = 16 * 1024 * 1024

# Minimum compressed input size that justifies a separate task.
LEAST_BYTES_PER_TASK = 96 * 1024

# Target compressed input per partition, small enough for a task to hold several copies of each row in memory.
PORTION_BYTES = 2 * 1024 * 1024

# An estimate that implies more partitions than this means that the optimizer does not know the size.
MOST_PORTIONS = 100_000


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(partitions, spark.sparkContext.defaultParallelism)


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes, in bytes."""
    context = spark._jsc.sc()
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if context.isLocal()
        else min(driver_heap, context.executorMemory() * 1024 * 1024)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. It runs no Spark job and may be inaccurate."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across the cores. A large one is already read in parallel and is not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(cores, size_bytes // LEAST_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > 1 and size_bytes <= cores * SMALL_BYTES_PER_CORE
        else df
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle into small partitions ahead of a fan-out step, scaling the partition count with the input file size.

    AQE would size the partitions by that step's input bytes, ignoring the fan-out.
    """
    spark = df.sparkSession
    partitions = estimate_size_bytes(df) // PORTION_BYTES
    num_tasks = (
        max(partitions, spark.sparkContext.defaultParallelism)
        if partitions <= MOST_PORTIONS
        else get_shuffle_task_count(spark)
    )
    return df.repartition(num_tasks, *keys)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Catalyst inlines a column's expression into every filter that it pushes down, so a document would be
    reparsed for each predicate on it. Wrapping the columns in a generator blocks that predicate pushdown.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_once", struct_col)
        .select("*", F.inline(F.array("_once")))
        .drop("_once")
    )
