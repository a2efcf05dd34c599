"""Registry of built-in queries by name. Each takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedhouse.analytics import queries as analytics
from feedhouse.feeds import queries as feeds
from feedhouse.models import queries as models
from feedhouse.plans import queries as plans
from feedhouse.quality import queries as quality
from feedhouse.serving import queries as serving
from feedhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (models, feeds, quality, serving, plans, streaming, analytics)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
