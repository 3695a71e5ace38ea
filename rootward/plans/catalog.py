"""Registry of all reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rootward.plans import (
    changes,
    costs,
    estimates,
    hierarchy,
    layers,
    levels,
    manufacturing,
    org,
    outline,
    quality,
    rebuilds,
    spending,
)

_REPORT_MODULES = (
    hierarchy,
    levels,
    costs,
    outline,
    spending,
    changes,
    quality,
    layers,
    rebuilds,
    manufacturing,
    org,
    estimates,
)


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
