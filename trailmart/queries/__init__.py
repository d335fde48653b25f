"""Named queries: functions of ``(spark, data_dir)`` over a directory of the nine Parquet tables.

Queries that can be expressed in SQL have an equivalent DuckDB SQL constant next to them. The
library never runs that SQL; it is an independent reference implementation for tests and readers.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

_MODULES = (
    "web",
    "features",
    "audiences",
    "campaigns",
    "mart",
    "topic",
    "sales",
    "matrix",
    "films",
    "graphs",
    "estimates",
    "monitoring",
    "streams",
    "models",
)


def named_queries() -> dict[str, Callable]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Callable:
    """Look up a query by name, raising ``ValueError`` if it is unknown."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; use one of {', '.join(sorted(queries))}"
        )
    return queries[name]
