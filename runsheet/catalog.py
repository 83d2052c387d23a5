"""Named query catalog. Each query takes a session and a table folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runsheet.clinical import queries as clinical
from runsheet.learning import queries as learning
from runsheet.mart import queries as mart
from runsheet.plans import queries as plans
from runsheet.quality import queries as quality
from runsheet.reports import queries as reports
from runsheet.staging import queries as staging
from runsheet.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            staging,
            mart,
            plans,
            quality,
            reports,
            clinical,
            learning,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
