"""Registry of named queries, each taking a SparkSession and a directory of Parquet tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

# Every public function in the `queries` module of one of these packages is a named query.
PACKAGES = (
    "plans",
    "sources",
    "operators",
    "audits",
    "analytics",
    "streaming",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries, keyed by name."""
    module = import_module(f"tollgate.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
