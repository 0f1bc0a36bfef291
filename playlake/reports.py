"""Registry of all jobs and reports that run on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlake.plans.audience import queries as audience
from playlake.plans.ingestion import queries as ingestion
from playlake.plans.models import queries as models
from playlake.plans.performance import queries as performance
from playlake.plans.quality import queries as quality
from playlake.plans.retention import queries as retention
from playlake.plans.serving import queries as serving
from playlake.plans.warehouse import queries as warehouse
from playlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    warehouse,
    quality,
    serving,
    retention,
    performance,
    audience,
    models,
    streaming,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
