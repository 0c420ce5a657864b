"""Registry of built-in queries by name. Each takes a SparkSession and a data folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import queries as jobs
from tillhouse.models import queries as models
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.sketches import queries as sketches
from tillhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (jobs, quality, reports, sketches, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
