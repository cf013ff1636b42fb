"""Column-expression helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import SparkContext

_MEMO: dict[tuple, Any] = {}


def memo(key: tuple, build: Callable[[], Any]) -> Any:
    """Build a set of column expressions once per Spark context.

    Expressions here name columns and are resolved only when used in a
    plan, so one copy serves every DataFrame; building them is many small
    calls into the JVM, which would otherwise repeat for every query."""
    sc = SparkContext._active_spark_context
    full = (id(sc), *key)
    if full not in _MEMO:
        _MEMO[full] = build()
    return _MEMO[full]
