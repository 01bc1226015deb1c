"""Catalog of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from careatlas.queries import (
    access,
    browsing,
    cleaning,
    curation,
    estimates,
    labels,
    landing,
    linkage,
    publishing,
    quality,
    reconciliation,
    statistics,
)

_QUERY_MODULES = (
    landing,
    cleaning,
    curation,
    publishing,
    browsing,
    statistics,
    reconciliation,
    access,
    quality,
    labels,
    linkage,
    estimates,
)


class Query(NamedTuple):
    """A query function, its one-line description, and the equivalent DuckDB SQL, if any."""

    run: Callable[..., DataFrame]
    purpose: str
    sql: str | None


QUERIES = {
    name: Query(
        function,
        function.__doc__.splitlines()[0],
        getattr(module, f"{name.upper()}_SQL", None),
    )
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
