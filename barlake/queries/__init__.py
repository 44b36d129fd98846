"""Predefined queries. Each takes a SparkSession and a snapshot folder, and returns a DataFrame.

A query that modifies stored data runs on a fresh copy in the shared checkpoint folder; the snapshot itself
is read-only. Where a query can be expressed in SQL, a ``<QUERY>_SQL`` constant in the same module provides
a simple reference implementation in DuckDB's dialect, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    "ingestion",
    "layers",
    "drills",
    "analysis",
    "indicators",
    "market",
    "quality",
    "records",
    "streams",
    "models",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in _TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
