"""Cache large column expressions across batches, since building them takes hundreds of JVM calls."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize `build` per SparkContext. Arguments must be plain, hashable values."""

    @lru_cache(maxsize=64)
    def cached_build(_context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
