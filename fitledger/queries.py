"""Registry of built-in queries. Each query takes a SparkSession and the directory containing the project's tables."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "operators",
    "configs",
    "models",
    "plans",
    "tracking",
    "monitoring",
    "streaming",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"fitledger.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
