"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, lit, transform, when

ColumnOrName = Column | str

P = ParamSpec("P")
T = TypeVar("T")


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def reusable(build: Callable[P, T]) -> Callable[P, T]:
    """Memoize an expression builder per SparkContext. Calls with ``Column`` arguments bypass the cache.

    Building each expression node requires a JVM call, and a rule chain has hundreds of nodes.
    """
    cached_build = lru_cache(maxsize=128)(
        lambda _context, *args, **kwargs: build(*args, **kwargs)
    )

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    A separate projection is not enough, because Catalyst inlines it into every pushed-down filter.
    """
    return transform(array(value), lambda x: func(x))[0]


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def collect_matching_names(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return an array of the names from the ``(condition, name)`` pairs whose condition is true, in order."""
    return array_compact(array(*[when(condition, name) for condition, name in cases]))
