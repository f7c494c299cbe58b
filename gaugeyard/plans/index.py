"""Discover the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeyard.plans import (
    loads,
    readings,
    requests,
    series,
    spans,
    stages,
    streams,
    tables,
    upkeep,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions annotated to return a DataFrame, keyed by name."""
    modules = (
        loads,
        streams,
        upkeep,
        tables,
        requests,
        series,
        spans,
        readings,
        stages,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
