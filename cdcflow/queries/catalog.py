"""Query discovery by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(package: str = __package__) -> dict[str, Query]:
    """Return the public functions in a package's modules that take ``spark``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    ):
        for name, member in vars(importlib.import_module(module.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.name
            )
            if (
                is_module_function
                and name[0] != "_"
                and "spark" in inspect.signature(member).parameters
            ):
                queries[name] = member
    return queries
