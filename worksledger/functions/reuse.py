"""Caching for column expressions, which require one JVM call per node to build."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache an expression builder's results, keyed by its arguments and the active SparkContext.

    Only use this for expressions that reference columns by name, which hold no data and are not bound to a DataFrame.
    """
    cached_build = cache(lambda _spark_context, *args, **kwargs: build(*args, **kwargs))

    @wraps(build)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
