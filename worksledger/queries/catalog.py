"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from worksledger import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the subpackages of ``worksledger.queries``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.ispkg:
            functions = inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            )
            registry |= {
                name: query
                for name, query in functions
                if query.__module__ == module_info.name and name[0] != "_"
            }
    return registry
