"""Reconcile staging with the source after missed, repeated or premature runs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import day_of
from tillhouse.jobs.ingest import ingest_days
from tillhouse.operators.days import compare_days, get_distinct_days
from tillhouse.schemas import SourceTable
from tillhouse.session import materialize
from tillhouse.sources.inputs import Source
from tillhouse.warehouse import Warehouse


def resync(
    source: Source, warehouse: Warehouse, table: SourceTable, days: Collection[date]
) -> DataFrame:
    """Re-ingest the ``days`` on which staging differs from the source and return the pre-resync comparison."""
    comparison = compare_days(
        source.read(table, days), warehouse.staging(table).from_source(days), day_of()
    )
    comparison = materialize(comparison, "compared-days")
    ingest_days(
        source,
        warehouse,
        get_distinct_days(comparison.filter("differ"), "date"),
        tables=[table],
    )
    return comparison
