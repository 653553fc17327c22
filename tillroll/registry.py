"""Registry of queries by name. Each query takes a SparkSession and a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.audits import queries as audits
from tillroll.incremental import queries as incremental
from tillroll.mining import queries as mining
from tillroll.models import queries as models
from tillroll.plans import queries as jobs
from tillroll.plans import steps
from tillroll.reports import queries as reports
from tillroll.sources import queries as sources
from tillroll.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        jobs,
        sources,
        audits,
        incremental,
        streaming,
        reports,
        mining,
        models,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
