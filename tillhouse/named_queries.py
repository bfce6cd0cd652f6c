"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "staging",
    "warehouse",
    "quality",
    "reports",
    "dashboards",
    "incremental",
    "streaming",
    "models",
    "plans",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of an area's `queries` module. Each takes a SparkSession and a data directory."""
    module = import_module(f"tillhouse.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
