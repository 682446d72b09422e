"""Registry of queries by name. Each takes a SparkSession and an export or warehouse folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import queries as incremental
from tillhouse.inspection import cleaning_steps, mart_steps
from tillhouse.models import queries as models
from tillhouse.networks import queries as networks
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

_MODULES = (
    plans,
    quality,
    incremental,
    streaming,
    reports,
    networks,
    models,
    cleaning_steps,
    mart_steps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
