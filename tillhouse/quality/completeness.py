"""Completeness checks for missing days, hours and transactions. Rows are first aggregated by day or hour."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    hour,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tillhouse.functions.dates import OPENING_DAY, day_of, day_start
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.jobs.run_log import get_successful_runs
from tillhouse.operators.days import fill_missing_days
from tillhouse.operators.joins import skew_join
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.sales import deduplicate_transactions, filter_not_null
from tillhouse.sources.landing import landing_path

_HOURS_PER_DAY = 24


def _union_timestamps(tables: Mapping[str, DataFrame]) -> DataFrame:
    return filter_not_null(
        union_with_label(
            {name: df.select("created_at") for name, df in tables.items()}
        ),
        "created_at",
    )


def build_extract_calendar(
    tables: Mapping[str, DataFrame], start_date: date = OPENING_DAY
) -> DataFrame:
    """Return the row count and landing folder, if any, for each table and day up to the last day with data."""
    in_range = _union_timestamps(tables).filter(
        col("created_at") >= day_start(start_date)
    )
    counts = in_range.groupBy("table_name", day_of().alias("process_date")).count()
    dates = counts.agg(sequence(lit(start_date), F.max("process_date")).alias("days"))
    calendar = dates.select(
        explode("days").alias("process_date"),
        explode(lit(list(tables))).alias("table_name"),
    )
    has_data = col("count").isNotNull()
    return calendar.join(counts, ["table_name", "process_date"], "left").select(
        "table_name",
        date_add("process_date", 1).alias("logical_date"),
        "process_date",
        zeroifnull("count").alias("row_count"),
        has_data.alias("has_data"),
        when(has_data, landing_path(col("table_name"), col("process_date"))).alias(
            "landing_folder"
        ),
    )


def compute_hourly_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the number of non-empty hourly batches, the longest gap and the peak hour per table and day."""
    hourly = (
        _union_timestamps(tables)
        .groupBy("table_name", day_of().alias("date"), hour("created_at").alias("hour"))
        .count()
    )
    daily = hourly.groupBy("table_name", "date").agg(
        F.sum("count").alias("row_count"),
        sort_array(collect_list("hour")).alias("hours"),
        max_by("hour", struct("count", -col("hour"))).alias("peak_hour"),
    )
    filled_hours = coalesce("hours", array())
    gaps = zip_with(
        array_prepend(filled_hours, -1),
        array_append(filled_hours, _HOURS_PER_DAY),
        lambda previous_hour, next_hour: next_hour - previous_hour - 1,
    )
    return fill_missing_days(daily, ["table_name"]).select(
        "table_name",
        "date",
        zeroifnull("row_count").alias("row_count"),
        size(filled_hours).alias("hours_filled"),
        array_max(gaps).alias("longest_gap"),
        "peak_hour",
    )


def find_missed_transactions(transactions: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each day's transactions missed by its last successful ingest, and report when the last row arrived."""
    last_runs = (
        get_successful_runs(runs, "ingest")
        .groupBy("date")
        .agg(F.max("started_at").alias("last_run_at"))
    )
    deduplicated = deduplicate_transactions(
        transactions, [], ["quantity", "arrived_at"]
    )
    by_arrival = deduplicated.groupBy(day_of().alias("date"), "arrived_at")
    batch_totals = by_arrival.agg(
        count("*").alias("rows"), F.sum("quantity").alias("quantity")
    )
    is_missed = col("last_run_at").isNull() | (col("arrived_at") > col("last_run_at"))
    by_date = skew_join(batch_totals, last_runs, ["date"], "left").groupBy(
        "date", "last_run_at"
    )
    return by_date.agg(
        sum_or_zero("rows").alias("transaction_count"),
        sum_or_zero(when(is_missed, col("rows"))).alias("missed_count"),
        sum_or_zero(when(is_missed, col("quantity"))).alias("missed_units"),
        F.max("arrived_at").alias("complete_at"),
    )


def compute_arrival_curve(transactions: DataFrame) -> DataFrame:
    """Compute the share of each day's transactions received within ``wait_days``, to gauge the wait for late data."""
    deduplicated = deduplicate_transactions(transactions, ["arrived_at"])
    wait_days = greatest(datediff(day_of("arrived_at"), day_of()), lit(0))
    counts = deduplicated.groupBy(
        day_of().alias("date"), wait_days.alias("wait_days")
    ).agg(count("*").alias("arrivals"))
    date_window = Window.partitionBy("date")
    cumulative_arrivals = F.sum("arrivals").over(date_window.orderBy("wait_days"))
    return counts.withColumn(
        "arrived_share", cumulative_arrivals / F.sum("arrivals").over(date_window)
    )
