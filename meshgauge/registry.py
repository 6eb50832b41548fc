"""Registry of snapshot queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "kpis",
    "dashboard",
    "audits",
    "proposals",
    "history",
    "graphs",
    "streaming",
    "sketches",
    "models",
)


def discover_snapshot_queries() -> dict[str, Query]:
    """Return all query functions by name. Each takes a session and a snapshot folder."""
    modules = (import_module(f"meshgauge.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
