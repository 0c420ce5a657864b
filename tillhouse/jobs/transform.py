"""Daily transform job: rebuild the dimensions, then write day partitions of the fact table and then the five marts."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import (
    day_of,
    is_in_days,
    get_processing_date,
    get_processing_dates,
)
from tillhouse.jobs.ingest import ingest_range
from tillhouse.jobs.steps import RERUN, RESUME, RunOptions, Step, run_stages
from tillhouse.operators.days import compare_days
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.fact import build_fact, compute_fact_measures, should_join_by_day
from tillhouse.plans.marts import MARTS, Mart
from tillhouse.schemas import PRODUCTS, TRANSACTIONS
from tillhouse.session import cached, run_in_parallel
from tillhouse.sources.inputs import Source
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

FACT_STEP = "fact"


@dataclass(frozen=True)
class Transform:
    """Builds a warehouse's dimensions, fact table and marts from ``staging``.

    ``as_of`` enables point-in-time processing: each day uses only the rows created by the end of that
    day. ``dimensions`` and ``marts`` restrict the job to a subset of the tables.
    """

    staging: Source
    warehouse: Warehouse
    options: RunOptions = RERUN
    as_of: bool = False
    dimensions: Sequence[Dimension] = DIMENSIONS
    marts: Sequence[Mart] = MARTS

    def run(self, days: Sequence[date]) -> list[Step]:
        """Process ``days`` with one job per table. Return the steps that ran."""
        with closing(self._stages(sorted(days))) as stages:
            return run_stages("transform", self.warehouse, stages, self.options)

    def audit(self, days: Sequence[date] | None = None) -> DataFrame:
        """Reconcile each stored mart, day by day, against a version recomputed from the stored fact table."""
        measures = compute_fact_measures(self.warehouse.fact.read(days))

        def reconcile_mart(mart: Mart) -> DataFrame:
            expected = mart.label(mart.figures(measures), self._names(mart.dimension))
            return compare_days(
                expected, self.warehouse.mart(mart).read(days), col("date")
            )

        return union_with_label(
            {mart.name: reconcile_mart(mart) for mart in self.marts}, label="mart"
        )

    def _stages(self, days: list[date]) -> Iterator[list[Step]]:
        yield [
            Step(dim.name, days, partial(self._write_dimension, dim))
            for dim in self.dimensions
        ]
        yield [Step(FACT_STEP, days, self._write_fact)]
        if not self.marts:
            return
        # Plan the marts after the fact write so that they read the newly written files.
        measures = compute_fact_measures(
            self.warehouse.fact.read(self._open_mart_days(days))
        )
        with ExitStack() as caches:

            def cache_reused(refs: Counter, build: Callable[..., DataFrame]) -> dict:
                return {
                    key: (
                        caches.enter_context(cached(build(key)))
                        if refs[key] > 1
                        else build(key)
                    )
                    for key in refs
                }

            metrics = cache_reused(
                Counter(mart.figures for mart in self.marts),
                lambda plan: plan(measures),
            )
            lookups = cache_reused(
                Counter(mart.dimension for mart in self.marts), self._names
            )
            yield [
                Step(
                    mart.name,
                    days,
                    partial(
                        self._write_mart,
                        mart,
                        metrics[mart.figures],
                        lookups[mart.dimension],
                    ),
                )
                for mart in self.marts
            ]

    def _open_mart_days(self, days: list[date]) -> set[date]:
        if not self.options.resume:
            return set(days)
        return {
            day
            for mart in self.marts
            for day in self.warehouse.ledger.pending(mart.name, days)
        }

    def _write_dimension(self, dimension: Dimension, days: Sequence[date]) -> None:
        staged = self.staging.read(dimension.source)
        if self.as_of:
            # Reprocessing old days must not roll the dimension back past the latest processed day.
            cutoff_date = max({*days, *self.warehouse.ledger.finished(dimension.name)})
            staged = staged.filter(day_of() <= lit(cutoff_date))
        self.warehouse.dimension(dimension).replace(dimension.build(staged))

    def _write_fact(self, days: Sequence[date]) -> None:
        transactions = self.staging.read(TRANSACTIONS, days)
        products = self.staging.read(PRODUCTS)
        join_by_day = should_join_by_day(transactions, products)
        fact = build_fact(transactions, products, self.as_of, join_by_day)
        self.options.store(
            self.warehouse.fact,
            fact,
            days,
            join_by_day or self.warehouse.fact.is_grouped(fact),
        )

    def _write_mart(
        self, mart: Mart, metrics: DataFrame, lookup: DataFrame, days: Sequence[date]
    ) -> None:
        mart_df = mart.label(metrics.filter(is_in_days(col("date"), days)), lookup)
        self.options.store(self.warehouse.mart(mart), mart_df, days)

    def _names(self, dimension: Dimension) -> DataFrame:
        if self.as_of:
            return dimension.history(self.staging.read(dimension.source))
        return self.warehouse.dimension(dimension).read()


def rebuild_dimensions(
    staging: Source, warehouse: Warehouse, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[str, Exception]:
    """Overwrite each dimension atomically and return any errors by name. A failed dimension is left unchanged."""

    def rebuild(dimension: Dimension) -> Exception | None:
        try:
            warehouse.dimension(dimension).replace(
                dimension.build(staging.read(dimension.source))
            )
        except Exception as error:
            log.error(
                "%s keeps its old rows: its rebuild failed with %s",
                dimension.name,
                type(error).__name__,
            )
            return error
        return None

    errors = run_in_parallel(
        warehouse.spark, [partial(rebuild, dimension) for dimension in dimensions]
    )
    return {
        dimension.name: error
        for dimension, error in zip(dimensions, errors, strict=True)
        if error
    }


def transform(
    staging: Source,
    warehouse: Warehouse,
    logical_date: date,
    options: RunOptions = RERUN,
) -> list[Step]:
    """Process the day before ``logical_date``. ``staging`` is usually the warehouse itself."""
    return Transform(staging, warehouse, options).run(
        [get_processing_date(logical_date)]
    )


def backfill(
    source: Source,
    warehouse: Warehouse,
    first_logical_date: date,
    last_logical_date: date,
    options: RunOptions = RESUME,
) -> list[Step]:
    """Backfill a date range, with the same result as running ingest and transform for each logical date in order."""
    ingest_steps = ingest_range(
        source, warehouse, first_logical_date, last_logical_date, options
    )
    if options.max_steps is not None:
        options = replace(options, max_steps=options.max_steps - len(ingest_steps))
    days = get_processing_dates(first_logical_date, last_logical_date)
    return ingest_steps + Transform(warehouse, warehouse, options, as_of=True).run(days)
