"""Discover the named queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from rollcall import plans


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose signatures start with ``spark, tables``."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "tables"] and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))
