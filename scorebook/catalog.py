"""Registry of named queries, built from the public functions in each ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.audits import queries as audits
from scorebook.plans.daily import queries as daily
from scorebook.plans.injuries import queries as injuries
from scorebook.plans.loading import queries as loading
from scorebook.plans.models import queries as models
from scorebook.plans.reports import queries as reports
from scorebook.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (daily, loading, injuries, audits, reports, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
