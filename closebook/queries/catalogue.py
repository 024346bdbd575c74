"""Registry of queries by name, for the CLI and for tools that run every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.queries import (
    builds,
    drills,
    feeds,
    instruments,
    loads,
    models,
    operations,
    quality,
    research,
    restatements,
    runs,
    streams,
    universe,
)

_QUERY_MODULES = (
    loads,
    builds,
    runs,
    restatements,
    drills,
    feeds,
    instruments,
    operations,
    quality,
    universe,
    research,
    models,
    streams,
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
