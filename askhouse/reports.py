"""Registry of built-in reports, each a function that takes a SparkSession and a location."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "metrics",
    "operators",
    "quality",
    "analytics",
    "graph",
    "sketches",
    "learning",
)


def all_reports() -> dict[str, Report]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"askhouse.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
