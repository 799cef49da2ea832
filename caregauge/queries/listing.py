"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caregauge.queries import (
    benchmark_steps,
    benchmarks,
    observations,
    report_steps,
    reports,
    scorecards,
    sheet_steps,
    sheets,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reports,
    observations,
    benchmarks,
    sheets,
    scorecards,
    streams,
    report_steps,
    benchmark_steps,
    sheet_steps,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the query modules that are annotated to return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
