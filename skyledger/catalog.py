"""Discover the query functions defined in a package."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(package: str) -> dict[str, Query]:
    """Return a subpackage's functions whose first parameters are ``(spark, data_dir)``, by name."""
    root = importlib.import_module(f"skyledger.{package}")
    return {
        name: function
        for module in pkgutil.iter_modules(root.__path__, f"{root.__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
