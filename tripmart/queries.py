"""Discovery of built-in queries: functions that take a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from functools import partial
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tripmart.periods import Month

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "reports",
    "quality",
    "fleet",
    "streaming",
    "network",
    "estimates",
    "models",
)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def discover_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    queries = {}
    for package in (import_module(f"tripmart.{name}") for name in QUERY_PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            queries |= get_module_queries(import_module(module_info.name))
    return queries


def bind_month(query: Query, month: Month) -> Query:
    """Bind a query's reporting period parameter to ``month``, overriding its default."""
    parameters = inspect.signature(query).parameters
    for name, period in (
        ("month", month),
        ("days", month.days),
        ("run_date", month.first_day),
    ):
        if name in parameters:
            return partial(query, **{name: period})
    raise ValueError(f"{query.__name__} doesn't report on one month")
