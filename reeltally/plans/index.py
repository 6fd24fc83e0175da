"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import collection, history, keyed_table, streams, topic, warehouse

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: function
        for module in (collection, topic, streams, keyed_table, warehouse, history)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
