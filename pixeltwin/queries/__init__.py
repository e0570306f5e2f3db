"""Predefined queries over a dataset directory (see ``sources.tables``). Each takes ``(spark, data_dir)``.

Queries that run a job write its output under the session's checkpoint directory and return the stored result.
Constants named ``..._SQL`` are brute-force DuckDB reference queries that the tests compare results against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return, by name, every public function in this package that takes ``data_dir`` and returns a DataFrame."""
    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }
