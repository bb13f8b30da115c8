"""Two-stage window functions that avoid sorting a skewed group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefmatch.functions.times import utc_hour
from prefmatch.operators.joins import lookup
from prefmatch.operators.layout import get_shuffle_task_count
from prefmatch.sources.folders import materialize


def with_previous_time(
    df: DataFrame, group_cols: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the previous timestamp in each row's group, or null. A group's timestamps must be distinct and non-null.

    The lag is first computed within hourly buckets. Only the first row of each hour then needs the rest of its
    group, so the group-level window receives at most one row per hour.
    """
    hour_window = Window.partitionBy(*group_cols, "_hour").orderBy(time_col)
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Previous timestamps found so far are distinct, so only the first rows of each hour (still null) share a partition.
    cross_hour_window = Window.partitionBy(*group_cols, output_col).orderBy(time_col)
    return (
        df.withColumn("_hour", utc_hour(F.col(time_col)))
        .withColumns(
            {
                output_col: F.lag(time_col).over(hour_window),
                "_last_in_hour": F.max(time_col).over(full_hour_window),
            }
        )
        .withColumn(
            output_col,
            F.coalesce(output_col, F.lag("_last_in_hour").over(cross_hour_window)),
        )
        .drop("_hour", "_last_in_hour")
    )


def distinct_times_with_previous(
    df: DataFrame, group_cols: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Return each group's distinct timestamps, each with the previous one. Assumes only a few run times per hour.

    Duplicates are removed before the shuffle by hour, and the group-level window receives only one row per hour.
    """
    by_hour = df.dropna(subset=time_col).groupBy(
        *group_cols, utc_hour(F.col(time_col)).alias("_hour")
    )
    previous_hour_max = F.lag(F.array_max("_times")).over(
        Window.partitionBy(*group_cols).orderBy("_hour")
    )
    return (
        by_hour.agg(F.sort_array(F.collect_set(time_col)).alias("_times"))
        .withColumn("_before_hour", previous_hour_max)
        .select("*", F.posexplode("_times").alias("_place", time_col))
        .select(
            *group_cols,
            time_col,
            F.coalesce(F.get("_times", F.col("_place") - 1), "_before_hour").alias(
                output_col
            )
        )
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    tiebreaker_col: str,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``slot`` and the full ``group_size``.

    ``tiebreaker_col`` must be unique within a group. Its hash salts the group into buckets, and only
    the top rows of each bucket reach the group-level window.
    """
    salt = F.pmod(
        F.xxhash64(tiebreaker_col), F.lit(get_shuffle_task_count(df.sparkSession))
    )
    rank = F.col("slot")

    def get_top_rows(
        candidates: DataFrame, keys: Sequence[str], row_weight: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by, tiebreaker_col)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = candidates.withColumns(
            {
                "group_size": F.sum(row_weight).over(full_window),
                "slot": F.row_number().over(window),
            }
        )
        return ranked.filter(rank <= limit)

    top_per_bucket = get_top_rows(
        df.withColumn("_part", salt), [*group_cols, "_part"], F.lit(1)
    ).drop("_part")
    return get_top_rows(
        top_per_bucket, group_cols, F.when(rank == 1, F.col("group_size"))
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    data_type: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group. The ordering must have no ties.

    Range partitioning splits the data evenly, spreading a group over several partitions if needed. Rows are
    numbered within their partition and offset by the group's row count in earlier partitions. The partitions are
    materialized because their boundaries are sampled and could differ between two reads.

    The output type defaults to int, like ``row_number``. Use bigint if a group could overflow it.
    """
    range_partitioned = df.repartitionByRange(*group_cols, *order_by)
    materialized = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    keys = [*group_cols, "_slice"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - F.col("count")
    offsets = (
        materialized.groupBy(*keys)
        .count()
        .select(*keys, preceding_count.alias("_offset"))
        .filter(F.col("_offset") > 0)
    )
    locally_numbered = materialized.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    row_number = (F.col(output_col) + F.coalesce("_offset", F.lit(0))).cast(data_type)
    return (
        lookup(locally_numbered, offsets, keys)
        .withColumn(output_col, row_number)
        .drop("_slice", "_offset")
    )
