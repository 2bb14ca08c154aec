"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import (
    flows,
    intake,
    learning,
    live_feed,
    live_zones,
    offices,
    places,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        live_feed,
        live_zones,
        intake,
        offices,
        places,
        trends,
        flows,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}
