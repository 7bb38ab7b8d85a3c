"""Named queries over a data directory: each is a function of ``(spark, data_dir)``.

A query that can be expressed in plain SQL is followed by a reference statement, ``<NAME>_SQL``. It
is written for DuckDB, for clarity rather than speed, and the tests check the query against it.

Queries that write data use temporary storage. To persist their output, run the underlying job from
`shelfcast.plans` or `shelfcast.streaming` with your own output path.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Query:
    """A query function with its description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def catalog() -> dict[str, Query]:
    """Discover the public functions in this package's modules and return them as named queries."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ == module_info.name and not name.startswith("_"):
                purpose = inspect.getdoc(func).splitlines()[0]
                queries[name] = Query(
                    func, purpose, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(queries.items()))
