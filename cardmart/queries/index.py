"""Registry of the predefined queries."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    "cleaning",
    "uploads",
    "quality",
    "dimensions",
    "loads",
    "reports",
    "portfolio",
    "accounts",
    "networks",
    "sketches",
    "models",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (
        importlib.import_module(f"{__package__}.{topic}") for topic in TOPIC_MODULES
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
