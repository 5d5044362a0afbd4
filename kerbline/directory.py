"""Discovery of the named queries that run on a directory of landed tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "ingest",
    "plans",
    "reports",
    "quality",
    "streaming",
    "network",
    "estimates",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in each package's ``queries`` module that take ``data_dir``, keyed by name."""
    return {
        name: function
        for package in _PACKAGES
        for name, function in inspect.getmembers(
            import_module(f"kerbline.{package}.queries"), inspect.isfunction
        )
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
