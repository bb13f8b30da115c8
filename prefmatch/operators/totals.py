"""Helpers for combining counts from multiple sources."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column by key across all DataFrames, with 0 where a key has no value.

    This replaces a chain of outer joins with one aggregation, which is partially aggregated before the shuffle and
    treats null as a regular key.
    """
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*totals)


def build_dimension_grid(spark: SparkSession, **dimensions: Iterable) -> DataFrame:
    """Build the Cartesian product of a few fixed dimensions, so that reports include rows with zero counts."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.select(*dimensions)


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery that can be used in any other DataFrame."""
    return df.agg(F.count("*")).scalar()
