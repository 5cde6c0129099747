"""Discover the built-in queries and look them up by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tradesieve.queries import (
    alerts,
    audit,
    dashboard,
    deliveries,
    exposure,
    history,
    loading,
    models,
    quality,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    validation,
    audit,
    quality,
    dashboard,
    alerts,
    history,
    exposure,
    deliveries,
    models,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def get_library_queries() -> dict[str, Query]:
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
