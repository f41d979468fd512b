"""Query discovery: every public function defined in a query module is a named query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobforecast.plans import (
    evaluation,
    extraction,
    families,
    files,
    forests,
    linear,
    preparation,
    profiling,
    serving,
    steps,
    streams,
    traffic,
    tuning,
)

QUERY_MODULES = (
    extraction,
    traffic,
    files,
    preparation,
    profiling,
    linear,
    evaluation,
    tuning,
    families,
    forests,
    serving,
    streams,
    steps,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in module order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
