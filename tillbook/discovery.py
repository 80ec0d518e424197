"""Discovery of built-in queries: public functions whose first parameters are (spark, data_dir)."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

RETAIL_PACKAGES = (
    "analytics",
    "baskets",
    "cleaning",
    "deliveries",
    "drilldowns",
    "estimates",
    "models",
    "plans",
    "quality",
    "streaming",
    "warehouse",
)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every retail query as `<package>.<function>`, such as `analytics.revenue_cube`."""
    queries = {}
    for package in RETAIL_PACKAGES:
        for module_info in pkgutil.iter_modules(
            import_module(f"tillbook.{package}").__path__
        ):
            module = import_module(f"tillbook.{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_query = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_query
                    and function.__module__ == module.__name__
                    and not name.startswith("_")
                ):
                    queries[f"{package}.{name}"] = function
    return queries
