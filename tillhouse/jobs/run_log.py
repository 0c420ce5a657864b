"""Catch-up and replay jobs driven by the scheduler's daily run log."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, row_number

from tillhouse.functions.dates import FIRST_LOGICAL_DATE, created_on, day_of
from tillhouse.jobs.steps import RESUME, RunOptions, Step
from tillhouse.jobs.transform import Transform
from tillhouse.operators.days import get_distinct_days
from tillhouse.operators.joins import skew_join
from tillhouse.plans.marts import MARTS, Mart
from tillhouse.plans.sales import filter_not_null
from tillhouse.sources.inputs import Source
from tillhouse.sources.staging import StagingTable
from tillhouse.warehouse import Warehouse


def _is_successful_run(job_name: str) -> Column:
    return (col("job_name") == job_name) & (col("run_state") == "success")


def get_successful_runs(runs: DataFrame, job_name: str) -> DataFrame:
    """Return a job's successful runs with the ``date`` that each one processed."""
    return runs.filter(_is_successful_run(job_name)).withColumn(
        "date", date_sub("logical_date", 1)
    )


def get_last_logical_date(runs: DataFrame) -> date:
    """Return the latest successfully ingested logical date, or ``FIRST_LOGICAL_DATE``. Unaffected by misdated rows."""
    return (
        get_successful_runs(runs, "ingest").agg(F.max("logical_date")).first()[0]
        or FIRST_LOGICAL_DATE
    )


def find_missed_transforms(
    runs: DataFrame, first_logical_date: date = FIRST_LOGICAL_DATE
) -> DataFrame:
    """Return the logical dates, with their data dates, that were ingested successfully but never transformed."""
    ingested = get_successful_runs(runs, "ingest").filter(
        col("logical_date") >= lit(first_logical_date)
    )
    missed = ingested.join(
        runs.filter(_is_successful_run("transform")).select("logical_date"),
        "logical_date",
        "left_anti",
    )
    return missed.select("logical_date", "date").distinct()


def catch_up(
    runs: DataFrame, staging: Source, warehouse: Warehouse, options: RunOptions = RESUME
) -> list[Step]:
    """Transform the missed days. They are recorded in the ledger, so a second call runs no steps."""
    days = get_distinct_days(find_missed_transforms(runs), "date")
    return Transform(staging, warehouse, replace(options, resume=True)).run(days)


def _group_days_by_run_number(runs: DataFrame) -> list[list[date]]:
    """Return the days with at least one run, the days with at least two, and so on.

    Runs for different days are independent, so each group can be replayed as one job.
    """
    run_counts = runs.groupBy("date").count().collect()
    max_runs = max((count for _, count in run_counts), default=0)
    return [
        sorted(day for day, count in run_counts if count > run_index)
        for run_index in range(max_runs)
    ]


def replay_ingest_runs(
    runs: DataFrame, source_df: DataFrame, staging: StagingTable
) -> None:
    """Replay each successful ingest by appending the rows for its day that had arrived by its start time.

    Each row's ``staged_at`` is the start time of the run that appended it.
    """
    ingest_runs = filter_not_null(get_successful_runs(runs, "ingest"), "started_at")
    run_number_col = row_number().over(
        Window.partitionBy("date").orderBy("started_at", "run_id")
    )
    numbered_runs = ingest_runs.select(
        "date", col("started_at").alias("staged_at"), run_number_col.alias("wave")
    )
    had_arrived = (
        col("arrived_at") <= col("staged_at")
        if "arrived_at" in source_df.columns
        else None
    )
    for run_number, days in enumerate(_group_days_by_run_number(ingest_runs), start=1):
        batch_df = source_df.filter(created_on(days)).withColumn("date", day_of())
        staging.append(
            skew_join(
                batch_df,
                numbered_runs.filter(col("wave") == run_number),
                ["date"],
                condition=had_arrived,
            )
        )


def replay_transform_runs(
    runs: DataFrame,
    staging: Source,
    warehouse: Warehouse,
    marts: tuple[Mart, ...] = MARTS,
) -> None:
    """Replay each successful transform: append its day's fact rows, then mart rows aggregated over the entire day."""
    dimensions = tuple(dict.fromkeys(mart.dimension for mart in marts))
    job = Transform(
        staging, warehouse, RunOptions(append=True), dimensions=dimensions, marts=marts
    )
    for days in _group_days_by_run_number(get_successful_runs(runs, "transform")):
        job.run(days)
