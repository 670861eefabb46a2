"""Registry of built-in queries by name. Each takes a SparkSession and a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.incremental import queries as incremental
from ordermill.metrics import queries as metrics
from ordermill.models import queries as models
from ordermill.plans import queries as plans
from ordermill.quality import queries as quality
from ordermill.reports import queries as reports
from ordermill.sources import queries as sources
from ordermill.streaming import queries as streaming

type Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        sources,
        models,
        plans,
        quality,
        metrics,
        reports,
        incremental,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
