"""Registry of the query entry points in all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.analyses import queries as analyses
from roadmetrics.models import queries as models
from roadmetrics.plans import queries as plans
from roadmetrics.quality import queries as quality
from roadmetrics.sources import queries as sources
from roadmetrics.streaming import queries as streaming
from roadmetrics.timeseries import queries as timeseries
from roadmetrics.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            sources,
            warehouse,
            analyses,
            plans,
            quality,
            timeseries,
            streaming,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
