"""Discovery of built-in queries, each a function that takes a SparkSession and an input data directory."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

_QUERY_PACKAGES = (
    "operators",
    "plans",
    "quality",
    "reports",
    "messages",
    "streaming",
    "models",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"ticketmill.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in public_functions(module).items()
    }


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module`, excluding imported ones."""
    members = inspect.getmembers(module, inspect.isfunction)
    return {
        name: member
        for name, member in members
        if member.__module__ == module.__name__ and name[0] != "_"
    }
