"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output accept an optional ``output_dir``, which defaults to a new directory in
the cluster's shared scratch space. A query's ``*_SQL`` constant, if present, holds the equivalent
DuckDB SQL used to verify its result independently.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{m.name}")
        for m in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and not name.endswith("_sql")
    }


def check_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
