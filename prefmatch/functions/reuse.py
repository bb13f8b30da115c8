"""Memoization of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the column expressions a function returns for the lifetime of the Spark application.

    Each column operation makes several JVM calls, so building a full match expression takes most of a second,
    which a stream would pay in every micro-batch. Columns are not bound to data, so they are safe to reuse.
    """

    @lru_cache
    def cached_build(_: SparkContext, *args) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
